"""Reports derived from the fact tables and the weekly summary.

Every function takes report DataFrames and returns one; aggregations are
partial (map-side) so hot stores and SKUs are pre-aggregated before shuffles,
and windows partition on keys whose groups are bounded by weeks or SKUs,
never by the number of orders.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.timefmt import parse_instant, utc_wall_clock, week_start
from ordertide.operators.common import conform, count_true, join_null_safe
from ordertide.operators.documents import store_windows, window_position
from ordertide.operators.reports import line_sums, weekly_measures

_SUMMARY_MEASURES = """
gross_orders bigint, net_orders bigint, cancelled_orders bigint, fully_refunded_orders bigint,
zero_current_total_orders bigint, gross_sales decimal(28,4), current_net_sales decimal(28,4),
refunds decimal(28,4), gross_items bigint, refunded_items bigint, net_items bigint
"""
_MEASURE_NAMES = ["gross_orders", "net_orders", "cancelled_orders", "fully_refunded_orders",
                  "zero_current_total_orders", "gross_sales", "current_net_sales", "refunds",
                  "gross_items", "refunded_items", "net_items"]

# Week used as x = 0 when fitting weekly trends.
TREND_ORIGIN = "2024-12-30"


def local_day(order_audit: DataFrame) -> F.Column:
    return F.to_date(F.substring("created_at_paris", 1, 10))


def all_stores_weekly_rollup(weekly_summary: DataFrame) -> DataFrame:
    """Weekly measures added over all stores per week and currency, never converting currencies."""
    agg = weekly_summary.groupBy("week", "currency").agg(
        F.count_distinct("store").alias("stores"), *[F.sum(c).alias(c) for c in _MEASURE_NAMES])
    return conform(agg, "week date, currency string, stores bigint, " + _SUMMARY_MEASURES.replace(
        "decimal(28,4)", "decimal(38,4)"))


def monthly_summary(order_audit: DataFrame) -> DataFrame:
    """The weekly measures per local calendar month."""
    month = F.trunc(local_day(order_audit), "month")
    agg = order_audit.withColumn("month", month).groupBy("store", "month", "currency").agg(*weekly_measures())
    return conform(agg, "store string, month date, currency string, " + _SUMMARY_MEASURES)


def daily_order_summary(order_audit: DataFrame) -> DataFrame:
    """Orders, sales, refunds and net units per store, local day and currency."""
    agg = order_audit.withColumn("day", local_day(order_audit)).groupBy("store", "day", "currency").agg(
        F.count(F.lit(1)).alias("orders"), count_true("is_net_order").alias("net_orders"),
        F.sum("gross_total").alias("gross_sales"), F.sum("current_total").alias("current_net_sales"),
        F.sum("refund_amount").alias("refunds"), F.sum("net_items").alias("net_items"))
    return conform(agg, """store string, day date, currency string, orders bigint, net_orders bigint,
        gross_sales decimal(28,4), current_net_sales decimal(28,4), refunds decimal(28,4), net_items bigint""")


def weekly_summary_filled(weekly_summary: DataFrame, configs: DataFrame) -> DataFrame:
    """Weekly summary with zero rows for every window week without orders.

    Weeks come from each store's configured window and currencies from its
    summary rows (or its configured currency), so the frame grows with stores
    and weeks, not with orders.
    """
    weeks = configs.select(
        "store", F.explode(F.sequence(week_start(F.to_date(F.substring("window_start_local", 1, 10))),
                                      week_start(F.to_date(F.substring("window_end_local", 1, 10))),
                                      F.expr("INTERVAL 1 WEEK"))).alias("week"))
    seen = weekly_summary.select("store", "currency").distinct()
    cfg = configs.select("store", F.col("currency").alias("cfg_currency"))
    currencies = (cfg.join(seen.withColumn("has", F.lit(True)), "store", "left")
                  .select("store", F.when(F.col("has"), F.col("currency"))
                          .otherwise(F.col("cfg_currency")).alias("currency")))
    frame = weeks.join(currencies, "store")
    j = join_null_safe(frame, weekly_summary.withColumn("__present", F.lit(True)),
                       ["store", "week", "currency"], "left")
    zeroed = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in _MEASURE_NAMES]
    out = j.select("store", "week", "currency", F.col("__present").isNull().alias("filled"), *zeroed)
    return conform(out, "store string, week date, currency string, filled boolean, " + _SUMMARY_MEASURES)


def top_skus_per_week(sku_weekly_detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling SKU rows per store, week and currency by estimated net sales."""
    w = Window.partitionBy("store", "week", "currency").orderBy(
        F.desc("estimated_net_line_sales"), "sku", "product_title", "variant_title")
    ranked = sku_weekly_detail.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return conform(ranked, """store string, week date, currency string, rank int, sku string,
        product_title string, variant_title string, estimated_net_line_sales decimal(28,6),
        net_quantity bigint, order_count_containing_sku bigint""")


def sku_cumulative_sales(sku_weekly_detail: DataFrame) -> DataFrame:
    """Weekly and running totals of estimated net sales and net units per SKU."""
    weekly = sku_weekly_detail.groupBy("store", "currency", "sku", "week").agg(
        F.sum("estimated_net_line_sales").cast("decimal(28,6)").alias("week_estimated_net"),
        F.sum("net_quantity").alias("week_net_quantity"))
    w = (Window.partitionBy("store", "currency", "sku").orderBy("week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (weekly.withColumn("cumulative_estimated_net", F.sum("week_estimated_net").over(w))
           .withColumn("cumulative_net_quantity", F.sum("week_net_quantity").over(w)))
    return conform(out, """store string, currency string, sku string, week date,
        week_estimated_net decimal(28,6), week_net_quantity bigint,
        cumulative_estimated_net decimal(38,6), cumulative_net_quantity bigint""")


def weekly_net_sales_change(weekly_summary: DataFrame) -> DataFrame:
    """Change of current net sales against the same store and currency seven days earlier."""
    w = (Window.partitionBy("store", "currency").orderBy(F.unix_date("week")).rangeBetween(-7, -7))
    prev = F.sum("current_net_sales").over(w).cast("decimal(28,4)")
    out = weekly_summary.select("store", "week", "currency", "current_net_sales",
                                prev.alias("previous_net_sales"))
    change = F.col("current_net_sales") - F.col("previous_net_sales")
    ratio = F.when(F.col("previous_net_sales") != 0,
                   F.col("change").cast("double") / F.col("previous_net_sales").cast("double"))
    out = out.withColumn("change", change).withColumn("change_ratio", ratio)
    return conform(out, """store string, week date, currency string, current_net_sales decimal(28,4),
        previous_net_sales decimal(28,4), change decimal(29,4), change_ratio double""")


def _named_skus(line_audit: DataFrame) -> DataFrame:
    return line_audit.filter(F.col("sku") != "")


def sku_refund_rates(line_audit: DataFrame) -> DataFrame:
    """Units refunded over units sold per store and SKU across the whole window."""
    agg = _named_skus(line_audit).groupBy("store", "sku").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("gross_quantity").alias("gross_quantity"),
        F.sum("refunded_quantity").alias("refunded_quantity"))
    rate = F.when(F.col("gross_quantity") != 0,
                  F.col("refunded_quantity").cast("double") / F.col("gross_quantity").cast("double"))
    return conform(agg.withColumn("refund_rate", rate), """store string, sku string, orders bigint,
        gross_quantity bigint, refunded_quantity bigint, refund_rate double""")


def items_bucket(items: F.Column) -> F.Column:
    return (F.when(items < 10, items.cast("string"))
            .when(items < 20, F.lit("10-19"))
            .when(items < 50, F.lit("20-49"))
            .otherwise(F.lit("50+")))


def order_size_histogram(order_audit: DataFrame) -> DataFrame:
    """Orders, net orders and gross sales per store and bucket of items per order."""
    agg = order_audit.withColumn("items_bucket", items_bucket(F.col("gross_items"))).groupBy(
        "store", "items_bucket").agg(F.count(F.lit(1)).alias("orders"),
                                     count_true("is_net_order").alias("net_orders"),
                                     F.sum("gross_total").alias("gross_sales"))
    return conform(agg, """store string, items_bucket string, orders bigint, net_orders bigint,
        gross_sales decimal(28,4)""")


def discount_share_by_week(line_audit: DataFrame) -> DataFrame:
    """Share of weekly gross line sales given away as line discounts."""
    agg = line_audit.groupBy("store", "week", "currency").agg(
        F.count(F.lit(1)).alias("lines"), count_true(F.col("line_discount") != 0).alias("discounted_lines"),
        F.sum("gross_line_sales").alias("gross_line_sales"), F.sum("line_discount").alias("line_discount"))
    share = F.when(F.col("gross_line_sales") != 0,
                   F.col("line_discount").cast("double") / F.col("gross_line_sales").cast("double"))
    return conform(agg.withColumn("discount_share", share), """store string, week date, currency string,
        lines bigint, discounted_lines bigint, gross_line_sales decimal(28,4),
        line_discount decimal(28,4), discount_share double""")


def sku_first_last_week(line_audit: DataFrame) -> DataFrame:
    """First and last week with sales, weeks sold, lines and units per store and SKU."""
    agg = _named_skus(line_audit).groupBy("store", "sku").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.count_distinct("week").alias("weeks_sold"), F.count(F.lit(1)).alias("lines"),
        F.sum("gross_quantity").alias("gross_quantity"))
    return conform(agg, """store string, sku string, first_week date, last_week date, weeks_sold bigint,
        lines bigint, gross_quantity bigint""")


def sku_order_reach_approx(line_audit: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Approximate distinct orders per SKU weekly row with a HyperLogLog sketch.

    One partial aggregation with no shuffle on order id. Most rows have few
    orders: their sketch is a short list, which is exact and takes little
    memory, and only large ones grow to ``2 ** lg_registers`` registers, which
    keep them within a few percent.
    """
    keys = ["store", "week", "currency", "sku", "product_title", "variant_title"]
    agg = line_audit.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_registers)).alias("approx_orders"))
    return conform(agg, """store string, week date, currency string, sku string, product_title string,
        variant_title string, approx_orders bigint""")


def order_value_quantiles_approx(order_audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order gross totals (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("gross_total", [0.5, 0.9, 0.99], accuracy)
    agg = order_audit.groupBy("store", "week", "currency").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    out = agg.select("store", "week", "currency", "orders", F.col("q")[0].alias("p50"),
                     F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    return conform(out, """store string, week date, currency string, orders bigint, p50 decimal(18,4),
        p90 decimal(18,4), p99 decimal(18,4)""")


def sku_heavy_hitters(line_audit: DataFrame, support: float = 0.01) -> DataFrame:
    """SKUs on at least ``support`` of a store's lines, with their line counts.

    Counts come from one partially aggregated group-by, so they are exact and
    well within any approximation bound; store totals come from the per-SKU
    counts, not from lines, and no task holds all of one store's SKUs.
    """
    per_sku = line_audit.groupBy("store", "sku").agg(F.count(F.lit(1)).alias("approx_lines"))
    # One row per store, so the totals are broadcast to the per-SKU counts.
    totals = per_sku.groupBy("store").agg(F.sum("approx_lines").alias("store_lines"))
    out = (per_sku.join(F.broadcast(totals), "store")
           .filter(F.col("approx_lines") >= F.lit(support) * F.col("store_lines"))
           .withColumn("share", F.col("approx_lines").cast("double") / F.col("store_lines").cast("double")))
    return conform(out, "store string, sku string, approx_lines bigint, store_lines bigint, share double")


def weekly_net_sales_trend(weekly_summary: DataFrame) -> DataFrame:
    """Least-squares line through weekly current net sales per store and currency."""
    x = (F.datediff("week", F.lit(TREND_ORIGIN).cast("date")) / 7).cast("double")
    y = F.col("current_net_sales").cast("double")
    agg = weekly_summary.select("store", "currency", x.alias("x"), y.alias("y")).groupBy("store", "currency").agg(
        F.count(F.lit(1)).alias("weeks"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"), F.corr("x", "y").alias("r"),
        F.var_pop("y").alias("vy"))
    out = (agg.filter(F.col("weeks") >= 2)
           .withColumn("r2", F.when(F.col("vy") > 0, F.col("r") * F.col("r"))))
    return conform(out, "store string, currency string, weeks bigint, intercept double, slope double, r2 double")


def reconciliation_gap_outliers(reconciliation: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Weeks whose reconciliation gap is far from the store's median gap (robust z-score on MAD)."""
    w = Window.partitionBy("store", "currency")
    x = F.col("difference_current_total_vs_sku_net").cast("double")
    d = reconciliation.select("store", "week", "currency", x.alias("difference"))
    d = d.withColumn("median_difference", F.median("difference").over(w))
    d = d.withColumn("mad", F.median(F.abs(F.col("difference") - F.col("median_difference"))).over(w))
    scale = F.lit(1.4826) * F.col("mad")
    out = (d.filter((F.col("mad") > 0) & (F.abs(F.col("difference") - F.col("median_difference"))
                                          > F.lit(threshold) * scale))
           .withColumn("score", (F.col("difference") - F.col("median_difference")) / scale))
    return conform(out, """store string, week date, currency string, difference double,
        median_difference double, score double""")


def reconciliation_gap_breakdown(orders: DataFrame) -> DataFrame:
    """Split each week's reconciliation gap into shipping, current tax and a residual; ``orders`` carry their line sums."""
    weeks = orders.groupBy("store", "week", "currency").agg(
        F.sum("current_total").alias("current_net_sales"), F.sum("shipping_amount").alias("shipping"),
        F.sum("current_total_tax").alias("current_tax"), *line_sums())
    diff = (F.col("current_net_sales").cast("decimal(28,4)") - F.col("sku_estimated_net_line_sales").cast("decimal(28,6)")).cast("decimal(29,6)")
    out = weeks.withColumn("difference_current_total_vs_sku_net", diff)
    out = out.withColumn("residual", (F.col("difference_current_total_vs_sku_net") - F.col("shipping")
                                      - F.col("current_tax")).cast("decimal(31,6)"))
    out = out.withColumn("residual_share", F.when(
        F.col("current_net_sales") != 0,
        F.col("residual").cast("double") / F.col("current_net_sales").cast("double")))
    return conform(out, """store string, week date, currency string,
        difference_current_total_vs_sku_net decimal(29,6), shipping decimal(28,4),
        current_tax decimal(28,4), residual decimal(31,6), residual_share double""")


def order_flag_combinations(order_audit: DataFrame) -> DataFrame:
    """Orders and sales per week and combination of the three exclusion flags."""
    agg = order_audit.groupBy("store", "week", "is_cancelled", "is_fully_refunded",
                              "is_zero_current_total").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_total").alias("gross_sales"),
        F.sum("current_total").alias("current_net_sales"), F.sum("refund_amount").alias("refunds"))
    return conform(agg, """store string, week date, is_cancelled boolean, is_fully_refunded boolean,
        is_zero_current_total boolean, orders bigint, gross_sales decimal(28,4),
        current_net_sales decimal(28,4), refunds decimal(28,4)""")


def financial_status_breakdown(order_audit: DataFrame) -> DataFrame:
    """Weekly orders, net and fully refunded orders, sales and refunds per financial status."""
    agg = order_audit.groupBy("store", "week", "financial_status").agg(
        F.count(F.lit(1)).alias("orders"), count_true("is_net_order").alias("net_orders"),
        count_true("is_fully_refunded").alias("fully_refunded_orders"),
        F.sum("gross_total").alias("gross_sales"), F.sum("current_total").alias("current_net_sales"),
        F.sum("refund_amount").alias("refunds"))
    return conform(agg, """store string, week date, financial_status string, orders bigint,
        net_orders bigint, fully_refunded_orders bigint, gross_sales decimal(28,4),
        current_net_sales decimal(28,4), refunds decimal(28,4)""")


def utc_local_week_shift(current_orders: DataFrame) -> DataFrame:
    """Orders whose local reporting week differs from the week of their UTC date."""
    utc_week = week_start(F.to_date(utc_wall_clock(F.col("created_utc"))))
    out = current_orders.withColumn("utc_week", utc_week).filter(F.col("week") != F.col("utc_week"))
    return conform(out, """store string, order_name string, created_utc timestamp,
        created_at_paris string, week date, utc_week date""")


def current_total_drift(order_audit: DataFrame) -> DataFrame:
    """Orders whose current total is not gross total minus successful refunds, floored at 0."""
    expected = F.greatest(F.col("gross_total") - F.col("refund_amount"), F.lit(0)).cast("decimal(19,4)")
    out = order_audit.withColumn("expected_current", expected)
    out = out.withColumn("drift", (F.col("current_total") - F.col("expected_current")).cast("decimal(20,4)"))
    return conform(out.filter(F.col("drift") != 0), """store string, week date, order_name string,
        financial_status string, gross_total decimal(18,4), refund_amount decimal(18,4),
        current_total decimal(18,4), expected_current decimal(19,4), drift decimal(20,4)""")


def order_total_consistency(order_audit: DataFrame) -> DataFrame:
    """Orders whose total is not subtotal plus tax plus shipping."""
    gap = (F.col("gross_total") - (F.col("subtotal_price") + F.col("total_tax") + F.col("shipping_amount")))
    out = order_audit.withColumn("gap", gap.cast("decimal(19,4)")).filter(F.col("gap") != 0)
    return conform(out, """store string, week date, order_name string, gross_total decimal(18,4),
        subtotal_price decimal(18,4), total_tax decimal(18,4), shipping_amount decimal(18,4), gap decimal(19,4)""")


def over_refunded_lines(line_audit: DataFrame) -> DataFrame:
    """Lines whose refunded units exceed the units sold."""
    out = line_audit.filter(F.col("refunded_quantity") > F.col("gross_quantity")).withColumn(
        "excess", F.col("refunded_quantity") - F.col("gross_quantity"))
    return conform(out, """store string, week date, order_name string, line_item_id bigint, sku string,
        gross_quantity bigint, refunded_quantity bigint, excess bigint""")


def currency_anomalies(order_audit: DataFrame, configs: DataFrame) -> DataFrame:
    """Orders whose currency is missing or differs (as exact text) from the store's currency."""
    cfg = configs.select("store", F.col("currency").alias("configured_currency"))
    j = order_audit.join(cfg, "store")
    odd = j.filter(F.col("currency").isNull() | (F.col("currency") != F.col("configured_currency")))
    agg = odd.groupBy("store", "currency", "configured_currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_total").alias("gross_sales"),
        F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    return conform(agg, """store string, currency string, configured_currency string, orders bigint,
        gross_sales decimal(28,4), first_week date, last_week date""")


def sku_spelling_variants(line_audit: DataFrame) -> DataFrame:
    """SKU codes that differ only in case or surrounding white space.

    Letters whose upper case is more than one character, such as ß, stay as they are.
    """
    letters = F.split(F.regexp_replace(F.col("sku"), r"(?U)^\s+|\s+$", ""), "")
    norm = F.array_join(F.transform(letters, lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c)), "")
    agg = _named_skus(line_audit).withColumn("sku_norm", norm).groupBy("store", "sku_norm").agg(
        F.array_sort(F.collect_set("sku")).alias("sku_list"), F.count(F.lit(1)).alias("lines"),
        F.sum("estimated_net_line_sales").alias("estimated_net_line_sales"))
    out = agg.withColumn("spellings", F.size("sku_list")).filter(F.col("spellings") >= 2)
    return conform(out, """store string, sku_norm string, spellings int, sku_list array<string>,
        lines bigint, estimated_net_line_sales decimal(28,6)""")


@F.pandas_udf(T.IntegerType())
def _distinct_nfc(titles: pd.Series) -> pd.Series:
    return titles.map(lambda arr: len({unicodedata.normalize("NFC", t) for t in arr})).astype("int32")


def sku_title_variants(line_audit: DataFrame) -> DataFrame:
    """SKUs sold under several product titles, and how many remain after Unicode NFC normalisation.

    Titles are gathered per SKU by a partially aggregated set, so only the
    distinct titles of each SKU reach Python for normalisation.
    """
    agg = _named_skus(line_audit).groupBy("store", "sku").agg(
        F.array_sort(F.collect_set("product_title")).alias("product_titles"),
        F.count(F.lit(1)).alias("lines"))
    out = agg.withColumn("titles", F.size("product_titles")).filter(F.col("titles") >= 2)
    out = out.withColumn("titles_nfc", _distinct_nfc("product_titles"))
    return conform(out, """store string, sku string, titles int, titles_nfc int,
        product_titles array<string>, lines bigint""")


def sku_rename_timeline(line_audit: DataFrame) -> DataFrame:
    """For each SKU sold under several product titles, the first and last week of each title.

    Lines are first reduced to one row per store, SKU and title by a partially
    aggregated group-by; the per-SKU title count then runs over those few rows,
    so a SKU with many lines never gathers its lines in one task.
    """
    per_title = _named_skus(line_audit).groupBy("store", "sku", "product_title").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("lines"))
    titles = F.count(F.lit(1)).over(Window.partitionBy("store", "sku"))
    out = per_title.withColumn("titles", titles).filter(F.col("titles") >= 2)
    return conform(out, """store string, sku string, product_title string, titles bigint,
        first_week date, last_week date, lines bigint""")


def reporting_window_filter(current_docs: DataFrame, configs: DataFrame) -> DataFrame:
    """Every current document placed before, inside or after its store's window."""
    j = current_docs.join(store_windows(configs), "store")
    j = j.withColumn("created_utc", parse_instant("created_at")).withColumn("position", window_position())
    return conform(j, """store string, name string, created_utc timestamp, window_start_utc timestamp,
        window_end_utc timestamp, position string""")
