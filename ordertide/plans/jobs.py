"""Report jobs over a data folder.

Each job takes a Spark session and a folder holding the landed tables
(``shop_orders``, ``order_pages``, ``store_configs``, ``extract_slices`` as
``<name>.parquet``) and returns a DataFrame; nothing runs until the caller
acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import analytics, baskets, coverage, extraction, facts, models, quality, refund_timing, reports, versions
from ordertide.operators.documents import current_versions
from ordertide.sources import pages as pages_ops
from ordertide.sources import tables
from ordertide.sources.landed import landed_documents


def _landed(spark: SparkSession, data_dir: str, with_pages: bool = False) -> DataFrame:
    pages = tables.order_pages(spark, data_dir) if with_pages else None
    return landed_documents(tables.shop_orders(spark, data_dir), pages)


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per current in-window landed order document."""
    return facts.order_audit(tables.shop_orders(spark, data_dir), tables.store_configs(spark, data_dir))


def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line item of each current in-window order, with refunds and proration."""
    return facts.line_audit(tables.shop_orders(spark, data_dir), tables.store_configs(spark, data_dir))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly order counts, sales, refunds and units per store and currency."""
    return reports.weekly_summary(order_audit(spark, data_dir))


def sku_weekly_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly SKU breakdown per store, currency, SKU, title and variant."""
    return reports.sku_weekly_detail(line_audit(spark, data_dir))


def weekly_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated net and discounted line sales per store, week and currency."""
    return reports.weekly_line_totals(line_audit(spark, data_dir))


def _orders_with_line_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    current = facts.current_orders(tables.shop_orders(spark, data_dir), tables.store_configs(spark, data_dir), with_lines=True)
    return facts.with_line_sums(current)


def weekly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly summary next to weekly line totals, with the gap between them explained."""
    return reports.orders_reconciliation(_orders_with_line_sums(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return facts.current_orders(tables.shop_orders(spark, data_dir), tables.store_configs(spark, data_dir),
                                keep=keep)


def _orders_with_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current orders with the SKUs of their lines as ``line_skus``, for reports that need nothing else of the lines."""
    docs = tables.shop_orders(spark, data_dir).withColumn("line_skus", F.col("line_items")["sku"])
    return facts.current_orders(docs, tables.store_configs(spark, data_dir), keep=("line_skus",))


def _current_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed rows of each order's largest sync, in or out of the window."""
    return current_versions(tables.shop_orders(spark, data_dir))


def all_stores_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly measures summed over stores per week and currency."""
    return analytics.all_stores_weekly_rollup(reports.weekly_summary(order_audit(spark, data_dir), sort=False))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly measures per local calendar month."""
    return analytics.monthly_summary(order_audit(spark, data_dir))


def daily_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sales, refunds and net units per local day."""
    return analytics.daily_order_summary(order_audit(spark, data_dir))


def weekly_summary_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly summary with zero rows for window weeks without orders."""
    summary = reports.weekly_summary(order_audit(spark, data_dir), sort=False)
    return analytics.weekly_summary_filled(summary, tables.store_configs(spark, data_dir))


def top_skus_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling SKU rows per store, week and currency."""
    return analytics.top_skus_per_week(reports.sku_weekly_detail(line_audit(spark, data_dir), sort=False))


def sku_cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of estimated net sales and units per SKU."""
    return analytics.sku_cumulative_sales(reports.sku_weekly_detail(line_audit(spark, data_dir), sort=False))


def weekly_net_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of current net sales."""
    return analytics.weekly_net_sales_change(reports.weekly_summary(order_audit(spark, data_dir), sort=False))


def sku_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of units refunded per store and SKU."""
    return analytics.sku_refund_rates(line_audit(spark, data_dir))


def order_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of items per store."""
    return analytics.order_size_histogram(order_audit(spark, data_dir))


def discount_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of weekly gross line sales given as line discounts."""
    return analytics.discount_share_by_week(line_audit(spark, data_dir))


def sku_first_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling lifetime of each SKU per store."""
    return analytics.sku_first_last_week(line_audit(spark, data_dir))


def sku_order_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders per weekly SKU row."""
    return analytics.sku_order_reach_approx(line_audit(spark, data_dir))


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of order gross totals per store, week and currency."""
    return analytics.order_value_quantiles_approx(order_audit(spark, data_dir))


def sku_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs on at least one percent of a store's lines."""
    return analytics.sku_heavy_hitters(line_audit(spark, data_dir))


def weekly_net_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of weekly current net sales."""
    return analytics.weekly_net_sales_trend(reports.weekly_summary(order_audit(spark, data_dir), sort=False))


def reconciliation_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose reconciliation gap is far from the store's usual gap."""
    return analytics.reconciliation_gap_outliers(weekly_reconciliation(spark, data_dir))


def reconciliation_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation gap split into shipping, current tax and a residual."""
    return analytics.reconciliation_gap_breakdown(_orders_with_line_sums(spark, data_dir))


def order_flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly orders per combination of the exclusion flags."""
    return analytics.order_flag_combinations(order_audit(spark, data_dir))


def financial_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly orders and sales per financial status."""
    return analytics.financial_status_breakdown(order_audit(spark, data_dir))


def utc_local_week_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose local week differs from their UTC week."""
    return analytics.utc_local_week_shift(_orders(spark, data_dir))


def current_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose current total disagrees with gross total minus refunds."""
    return analytics.current_total_drift(order_audit(spark, data_dir))


def order_total_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total is not subtotal plus tax plus shipping."""
    return analytics.order_total_consistency(order_audit(spark, data_dir))


def over_refunded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with more units refunded than sold."""
    return analytics.over_refunded_lines(line_audit(spark, data_dir))


def currency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a missing currency or one other than the store's."""
    return analytics.currency_anomalies(order_audit(spark, data_dir), tables.store_configs(spark, data_dir))


def sku_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU codes that differ only in case or surrounding white space."""
    return analytics.sku_spelling_variants(line_audit(spark, data_dir))


def sku_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs sold under several product titles."""
    return analytics.sku_title_variants(line_audit(spark, data_dir))


def sku_rename_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week each product title of a multi-title SKU was sold."""
    return analytics.sku_rename_timeline(line_audit(spark, data_dir))


def reporting_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current document placed before, inside or after its store's window."""
    return analytics.reporting_window_filter(_current_docs(spark, data_dir), tables.store_configs(spark, data_dir))


def refund_transactions_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund transaction of current in-window orders, marked if it counts."""
    return quality.refund_transactions_flat(_orders(spark, data_dir, keep=("refunds",)))


def refund_transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly refund transactions by normalised kind and status."""
    return quality.refund_transaction_mix(refund_transactions_flat(spark, data_dir))


def refunded_units_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded units per order and line id, and whether the id is on the order."""
    return quality.refunded_units_by_line(_orders(spark, data_dir, keep=("line_items", "refunds")))


def money_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparsable money values per store and field."""
    docs = facts.in_window_documents(tables.shop_orders(spark, data_dir), tables.store_configs(spark, data_dir))
    return quality.money_parse_audit(docs)


def order_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents with the problems found in them."""
    return quality.order_document_validation(_current_docs(spark, data_dir), tables.store_configs(spark, data_dir))


def landed_page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order documents decoded from successful API responses."""
    return pages_ops.decoded_page_summary(tables.order_pages(spark, data_dir))


def undecodable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful API responses whose body cannot be decoded."""
    return pages_ops.page_quarantine(tables.order_pages(spark, data_dir))


def order_version_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version per store and order name over the landed table and decoded pages."""
    return versions.order_version_merge(_landed(spark, data_dir, with_pages=True))


def duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders landed more than once in the same sync."""
    return versions.duplicate_order_rows(_landed(spark, data_dir, with_pages=True))


def order_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between consecutive versions of orders."""
    return versions.order_version_changes(tables.shop_orders(spark, data_dir))


def store_landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows, orders, versions and repeats per store."""
    return versions.store_landing_inventory(tables.shop_orders(spark, data_dir), tables.store_configs(spark, data_dir))


def late_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that landed in a later sync than expected."""
    return versions.late_landed_orders(tables.shop_orders(spark, data_dir), tables.extract_slices(spark, data_dir))


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing order numbers per store."""
    return versions.order_number_gaps(_landed(spark, data_dir, with_pages=True).select("store", "name"))


def extract_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices a restart of the latest sync still has to fetch."""
    return extraction.extract_resume_plan(tables.extract_slices(spark, data_dir))


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each store's sync went."""
    return extraction.sync_run_summary(tables.extract_slices(spark, data_dir))


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time ranges no finished slice covers."""
    return extraction.window_coverage_gaps(tables.extract_slices(spark, data_dir))


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """API responses by outcome per store and sync."""
    return extraction.api_response_audit(tables.order_pages(spark, data_dir))


def retry_wait_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required wait and fatality of every failed API response."""
    return extraction.retry_wait_schedule(tables.order_pages(spark, data_dir))


def extract_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per second of each store's sync."""
    return extraction.extract_throughput(tables.order_pages(spark, data_dir))


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each slice's page chain got."""
    return extraction.page_chain_walk(tables.order_pages(spark, data_dir))


def slice_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished slices whose reported count differs from the landed documents."""
    return extraction.slice_count_reconciliation(tables.extract_slices(spark, data_dir),
                                                 _landed(spark, data_dir, with_pages=True))


def extract_slice_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time slices of each store's window holding at most 1000 orders each."""
    return extraction.extract_slice_plan(tables.shop_orders(spark, data_dir), tables.store_configs(spark, data_dir))


def refund_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out orders scored by a model of ending cancelled or fully refunded."""
    return models.scored_orders(models.features_of_orders(_orders_with_skus(spark, data_dir)))


def weekly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next four weeks of current net sales per store and currency."""
    return models.weekly_sales_forecast(reports.weekly_summary(order_audit(spark, data_dir), sort=False))


def refunds_by_refund_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful refunds in the week they were made, to match them with payouts."""
    return refund_timing.refunds_by_refund_week(_orders(spark, data_dir, keep=("refunds",)), tables.refund_events(spark, data_dir),
                                                tables.store_configs(spark, data_dir))


def refund_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to refund per store, to tell when a week's figures have settled."""
    return refund_timing.refund_lag_distribution(_orders(spark, data_dir, keep=("refunds",)), tables.refund_events(spark, data_dir))


def stale_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders refunded after their document last landed, or never landed, to be fetched again."""
    return refund_timing.stale_order_documents(_landed(spark, data_dir, with_pages=True), tables.refund_events(spark, data_dir),
                                               tables.store_configs(spark, data_dir))


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SKUs in the same orders, and how much more often than by chance."""
    lines = _orders_with_skus(spark, data_dir).select("store", "order_name", F.explode("line_skus").alias("sku"))
    return baskets.skus_bought_together(lines)


def store_week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether finished extraction slices cover each store week, to mark incomplete summary rows."""
    return coverage.store_week_coverage(tables.extract_slices(spark, data_dir), tables.store_configs(spark, data_dir))
