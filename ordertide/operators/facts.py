"""Order and line fact tables.

Each current, in-window order document becomes one typed order row; each of
its line items becomes one line row carrying the order's week and flags.
Per-order work (parsing, refund folds, unit totals) happens in one narrow
pass over the document before any shuffle, so the only shuffle is the one
that picks each order's current version, and it moves already-pruned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide import schema
from ordertide.functions.money import MONEY, parse_money, parse_quantity
from ordertide.functions.refunds import (gross_items, refund_amount, refund_lines,
                                         refunded_items, refunded_units_for)
from ordertide.functions.timefmt import local_wall_clock, wall_clock_text, week_start
from ordertide.operators.common import conform
from ordertide.operators.documents import (attach_store_windows, current_versions,
                                           keep_inside_window, with_created_instant)

# Order amounts: report column and the document field it is read from.
ORDER_MONEY = [
    ("gross_total", "total_price"),
    ("current_total", "current_total_price"),
    ("subtotal_price", "subtotal_price"),
    ("current_subtotal_price", "current_subtotal_price"),
    ("total_discounts", "total_discounts"),
    ("current_total_discounts", "current_total_discounts"),
    ("total_tax", "total_tax"),
    ("current_total_tax", "current_total_tax"),
]

ORDER_FLAGS = ["is_cancelled", "is_fully_refunded", "is_zero_current_total", "is_net_order"]
ORDER_IDENTITY = ["store", "week", "created_at_paris", "order_name", "order_id", "financial_status"]


def typed_orders(docs: DataFrame, configs: DataFrame, with_lines: bool = False,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed documents (any sync, any window) with typed order-level columns.

    Keeps ``name``, ``sync_id``, ``created_utc`` and the window bounds for the
    version and window filters. With ``with_lines`` the line items and the
    order's flattened refund lines are kept for :func:`line_facts`; ``keep``
    names further document columns to carry along unchanged.

    Amounts, refunds and units are typed straight over the scan, before the
    join with the store configuration, so Parquet reads only the nested
    fields they use.
    """
    cols = [
        "store", "name", "sync_id", "created_at",
        F.col("name").alias("order_name"),
        F.col("id").alias("order_id"),
        "financial_status", "cancelled_at", "currency",
        *[parse_money(src).alias(out) for out, src in ORDER_MONEY],
        parse_money(F.col("total_shipping_price_set")["shop_money"]["amount"]).alias("shipping_amount"),
        refund_amount("refunds").alias("refund_amount"),
        gross_items("line_items").alias("gross_items"),
        refunded_items("refunds").alias("refunded_items"),
    ]
    if with_lines:
        cols += ["line_items", refund_lines("refunds").alias("refund_lines")]
    cols += [c for c in keep if not (with_lines and c == "line_items")]
    d = with_created_instant(attach_store_windows(docs.select(*cols), configs))
    local = local_wall_clock(F.col("created_utc"), F.col("reporting_tz"))
    out = d.select(
        "*", week_start(local.cast("date")).alias("week"), wall_clock_text(local).alias("created_at_paris")
    ).drop("reporting_tz", "configured_currency", "window_start_local", "window_end_local", "window_end_utc",
           "created_at")
    return out.withColumns(order_flags())


def order_flags() -> dict[str, F.Column]:
    """The four classification flags; they overlap and never exclude an order from sums."""
    cancelled = F.coalesce(F.col("cancelled_at"), F.lit("")) != ""
    fully_refunded = (F.col("gross_total") > 0) & (F.col("refund_amount") >= F.col("gross_total"))
    zero = F.col("current_total") <= 0
    return {
        "net_items": F.greatest(F.col("gross_items") - F.col("refunded_items"), F.lit(0)),
        "is_cancelled": cancelled,
        "is_fully_refunded": fully_refunded,
        "is_zero_current_total": zero,
        "is_net_order": ~(cancelled | fully_refunded | zero),
    }


def current_orders(docs: DataFrame, configs: DataFrame, with_lines: bool = False,
                   on_bad_time: str = "error", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed current versions of in-window orders: the shared input of both fact tables."""
    typed = typed_orders(docs, configs, with_lines=with_lines, keep=keep)
    return keep_inside_window(current_versions(typed), on_bad_time=on_bad_time)


def in_window_documents(docs: DataFrame, configs: DataFrame, on_bad_time: str = "error") -> DataFrame:
    """Raw current in-window document rows (copies included) with ``created_utc`` and window bounds."""
    d = with_created_instant(attach_store_windows(docs, configs))
    return keep_inside_window(current_versions(d), on_bad_time=on_bad_time)


def order_audit(docs: DataFrame, configs: DataFrame, on_bad_time: str = "error") -> DataFrame:
    """Order fact table: one row per current in-window document row (copies each count)."""
    return conform(current_orders(docs, configs, on_bad_time=on_bad_time), schema.ORDER_AUDIT)


def _discounted(quantity: F.Column, price: F.Column, discount: F.Column) -> F.Column:
    return ((quantity * price).cast(MONEY) - discount).cast(MONEY)


def _prorated(discounted: F.Column, net: F.Column, gross: F.Column) -> F.Column:
    """A line's sales for the units that were not refunded, rounded once (half away from zero), so multiplied before divided."""
    share = F.round(discounted * net.cast("decimal(20,0)") / gross.cast("decimal(20,0)"), 6)
    return F.when(gross > 0, share).otherwise(F.lit(0)).cast("decimal(18,6)")


def with_line_sums(orders: DataFrame) -> DataFrame:
    """Typed orders (kept ``with_lines``) with the discounted and estimated net sales of their lines summed up in the row."""
    def amounts(li: F.Column) -> F.Column:
        quantity = parse_quantity(li["quantity"])
        return F.struct(quantity.alias("gross"), refunded_units_for(li["id"], F.col("refund_lines")).alias("refunded"),
                        parse_money(li["price"]).alias("price"), parse_money(li["total_discount"]).alias("discount"))

    def sales(a: F.Column) -> F.Column:
        return F.struct(_discounted(a["gross"], a["price"], a["discount"]).alias("discounted"),
                        F.greatest(a["gross"] - a["refunded"], F.lit(0)).alias("net"), a["gross"].alias("gross"))

    lines = F.transform(F.transform(F.coalesce("line_items", F.array()), amounts), sales)
    sums = F.aggregate(lines, F.struct(F.lit(0).cast("decimal(28,4)").alias("d"), F.lit(0).cast("decimal(28,6)").alias("e")),
                       lambda total, x: F.struct((total["d"] + x["discounted"]).cast("decimal(28,4)").alias("d"),
                                                 (total["e"] + _prorated(x["discounted"], x["net"], x["gross"])).cast("decimal(28,6)").alias("e")))
    return orders.withColumn("line_sums", sums).select("*", F.col("line_sums.d").alias("discounted_line_sales"),
                                                       F.col("line_sums.e").alias("estimated_net_line_sales")).drop("line_sums")


def line_facts(orders: DataFrame) -> DataFrame:
    """Explode typed orders (kept ``with_lines``) into typed line rows."""
    lines = orders.select("*", F.explode("line_items").alias("li")).drop("line_items")
    qty = parse_quantity(F.col("li")["quantity"])
    refunded = refunded_units_for(F.col("li")["id"], F.col("refund_lines"))
    out = lines.select(
        *ORDER_IDENTITY, *ORDER_FLAGS[:4], "currency",
        F.col("li")["id"].alias("line_item_id"),
        F.coalesce(F.col("li")["sku"], F.lit("")).alias("sku"),
        F.coalesce(F.col("li")["title"], F.lit("")).alias("product_title"),
        F.coalesce(F.col("li")["variant_title"], F.lit("")).alias("variant_title"),
        qty.alias("gross_quantity"),
        refunded.alias("refunded_quantity"),
        parse_money(F.col("li")["price"]).alias("unit_price"),
        parse_money(F.col("li")["total_discount"]).alias("line_discount"),
    )
    gross_sales = (F.col("gross_quantity") * F.col("unit_price")).cast(MONEY)
    discounted = _discounted(F.col("gross_quantity"), F.col("unit_price"), F.col("line_discount"))
    net_qty = F.greatest(F.col("gross_quantity") - F.col("refunded_quantity"), F.lit(0))
    return (out.withColumn("net_quantity", net_qty)
            .withColumn("gross_line_sales", gross_sales)
            .withColumn("discounted_line_sales", discounted)
            .withColumn("estimated_net_line_sales", _prorated(F.col("discounted_line_sales"), F.col("net_quantity"), F.col("gross_quantity"))))


def line_audit(docs: DataFrame, configs: DataFrame, on_bad_time: str = "error") -> DataFrame:
    """Line fact table: one row per line item of each current in-window document row."""
    orders = current_orders(docs, configs, with_lines=True, on_bad_time=on_bad_time)
    return conform(line_facts(orders), schema.LINE_AUDIT)
