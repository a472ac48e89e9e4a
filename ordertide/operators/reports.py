"""Weekly reports built from the fact tables.

All reports group on keys that start with ``store``, so stores never mix.
Aggregations use Spark's partial (map-side) aggregation, so even a store or
SKU holding a large share of the rows is pre-aggregated in every task before
the shuffle. Null currency is its own group and sorts last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide import schema
from ordertide.operators.common import conform, count_true, join_null_safe

EXPLANATION = (
    "Order current totals and estimated net line sales answer different questions, so they "
    "differ: order totals include shipping, tax, order-level discounts, manual adjustments, "
    "rounding and refunds that are not allocated to lines, while line sales cover products "
    "only. Books are kept by the former; how a product sells shows in the latter: order totals "
    "serve finance, line totals serve product analysis."
)


def weekly_measures() -> list[F.Column]:
    """The eleven weekly measures over order fact rows."""
    return [
        F.count("order_id").alias("gross_orders"),
        count_true("is_net_order").alias("net_orders"),
        count_true("is_cancelled").alias("cancelled_orders"),
        count_true("is_fully_refunded").alias("fully_refunded_orders"),
        count_true("is_zero_current_total").alias("zero_current_total_orders"),
        F.sum("gross_total").alias("gross_sales"),
        F.sum("current_total").alias("current_net_sales"),
        F.sum("refund_amount").alias("refunds"),
        F.sum("gross_items").alias("gross_items"),
        F.sum("refunded_items").alias("refunded_items"),
        F.sum("net_items").alias("net_items"),
    ]


def weekly_summary(order_audit: DataFrame, sort: bool = True) -> DataFrame:
    """Counts, sales, refunds and units per store, reporting week and currency."""
    out = conform(order_audit.groupBy("store", "week", "currency").agg(*weekly_measures()),
                  schema.WEEKLY_SUMMARY)
    return out.orderBy("store", "week", F.asc_nulls_last("currency")) if sort else out


def sku_weekly_detail(line_audit: DataFrame, sort: bool = True) -> DataFrame:
    """Distinct orders, units and line sales per store, week, currency, SKU, title and variant.

    The distinct order count is exact; Spark first shuffles on the group and
    order id, which also spreads a hot SKU over many tasks.
    """
    keys = ["store", "week", "currency", "sku", "product_title", "variant_title"]
    agg = line_audit.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("order_count_containing_sku"),
        *[F.sum(c).alias(c) for c in ("gross_quantity", "refunded_quantity", "net_quantity",
                                      "gross_line_sales", "discounted_line_sales",
                                      "estimated_net_line_sales")])
    out = conform(agg, schema.SKU_WEEKLY_DETAIL)
    if sort:
        out = out.orderBy("store", "week", "sku", F.asc_nulls_last("currency"),
                          "product_title", "variant_title")
    return out


def weekly_line_totals(line_audit: DataFrame) -> DataFrame:
    """Estimated net and discounted line sales per store, week and currency."""
    agg = line_audit.groupBy("store", "week", "currency").agg(
        F.sum("estimated_net_line_sales").alias("sku_estimated_net_line_sales"),
        F.sum("discounted_line_sales").alias("sku_discounted_line_sales"),
        F.count(F.lit(1)).alias("line_rows"))
    return conform(agg, schema.WEEKLY_LINE_TOTALS)


def line_sums() -> list[F.Column]:
    """Line sales of whole orders, over orders from :func:`ordertide.operators.facts.with_line_sums`."""
    return [F.sum("estimated_net_line_sales").alias("sku_estimated_net_line_sales"),
            F.sum("discounted_line_sales").alias("sku_discounted_line_sales")]


def orders_reconciliation(orders: DataFrame, sort: bool = True) -> DataFrame:
    """The weekly reconciliation in one aggregation, since all lines of an order share its week and currency."""
    weeks = orders.groupBy("store", "week", "currency").agg(*weekly_measures(), *line_sums())
    return _explained(weeks, sort)


def weekly_reconciliation(summary: DataFrame, line_totals: DataFrame, sort: bool = True) -> DataFrame:
    """The weekly reconciliation from a summary and line totals that exist already.

    The join moves one row per store, week and currency; a week without lines
    gets zero line totals.
    """
    lt = line_totals.select("store", "week", "currency", "sku_estimated_net_line_sales",
                            "sku_discounted_line_sales")
    return _explained(join_null_safe(summary, lt, ["store", "week", "currency"], "left"), sort)


def _explained(weeks: DataFrame, sort: bool) -> DataFrame:
    est = F.coalesce(F.col("sku_estimated_net_line_sales").cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    disc = F.coalesce(F.col("sku_discounted_line_sales").cast("decimal(28,4)"), F.lit(0).cast("decimal(28,4)"))
    out = (weeks.withColumn("sku_estimated_net_line_sales", est)
           .withColumn("sku_discounted_line_sales", disc)
           .withColumn("difference_current_total_vs_sku_net",
                       F.col("current_net_sales").cast("decimal(28,4)") - F.col("sku_estimated_net_line_sales"))
           .withColumn("explanation", F.lit(EXPLANATION)))
    out = conform(out, schema.WEEKLY_RECONCILIATION)
    return out.orderBy("store", "week", F.asc_nulls_last("currency")) if sort else out
