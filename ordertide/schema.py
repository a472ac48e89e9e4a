"""Declared schemas of the landed tables and of the report tables.

Landed order documents keep money, quantities and times as text, exactly as
the order API sends them, so nothing is lost before the typed normalisation
in :mod:`ordertide.functions`. Schemas are always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One element of ``line_items`` in an order document.
LINE_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("variant_title", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("total_discount", T.StringType()),
])

TRANSACTION = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.StringType()),
])

REFUND_LINE = T.StructType([
    T.StructField("line_item_id", T.LongType()),
    T.StructField("quantity", T.StringType()),
])

REFUND = T.StructType([
    T.StructField("transactions", T.ArrayType(TRANSACTION)),
    T.StructField("refund_line_items", T.ArrayType(REFUND_LINE)),
])

SHIPPING_SET = T.StructType([
    T.StructField("shop_money", T.StructType([T.StructField("amount", T.StringType())])),
])

# The order document: the fields the reports read, in API order.
DOCUMENT_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("cancelled_at", T.StringType()),
    T.StructField("financial_status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_price", T.StringType()),
    T.StructField("current_total_price", T.StringType()),
    T.StructField("subtotal_price", T.StringType()),
    T.StructField("current_subtotal_price", T.StringType()),
    T.StructField("total_discounts", T.StringType()),
    T.StructField("current_total_discounts", T.StringType()),
    T.StructField("total_shipping_price_set", SHIPPING_SET),
    T.StructField("current_total_tax", T.StringType()),
    T.StructField("total_tax", T.StringType()),
    T.StructField("line_items", T.ArrayType(LINE_ITEM)),
    T.StructField("refunds", T.ArrayType(REFUND)),
]
DOCUMENT = T.StructType(DOCUMENT_FIELDS)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_FIELDS]

# A landed document: the order document plus where and when it landed.
SHOP_ORDERS = T.StructType(DOCUMENT_FIELDS + [
    T.StructField("store", T.StringType()),
    T.StructField("sync_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STORE_CONFIGS = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("shop_domain", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("reporting_tz", T.StringType()),
    T.StructField("window_start_local", T.StringType()),
    T.StructField("window_end_local", T.StringType()),
    T.StructField("api_version", T.StringType()),
    T.StructField("page_limit", T.IntegerType()),
])

ORDER_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("sync_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("link_header", T.StringType()),
    T.StructField("retry_after", T.StringType()),
    T.StructField("body", T.StringType()),
])

EXTRACT_SLICES = T.StructType([
    T.StructField("slice_run_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("sync_id", T.LongType()),
    T.StructField("slice_no", T.IntegerType()),
    T.StructField("slice_start", T.TimestampType()),
    T.StructField("slice_end", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("pages_fetched", T.IntegerType()),
    T.StructField("orders_fetched", T.LongType()),
    T.StructField("error", T.StringType()),
])

TABLE_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "store_configs": STORE_CONFIGS,
    "order_pages": ORDER_PAGES,
    "extract_slices": EXTRACT_SLICES,
}

# Report tables: column name and Spark SQL type, in published order.
ORDER_AUDIT = """
store string, week date, created_at_paris string, order_name string, order_id bigint,
financial_status string, is_cancelled boolean, is_fully_refunded boolean,
is_zero_current_total boolean, is_net_order boolean, cancelled_at string, currency string,
gross_total decimal(18,4), current_total decimal(18,4), subtotal_price decimal(18,4),
current_subtotal_price decimal(18,4), total_discounts decimal(18,4),
current_total_discounts decimal(18,4), shipping_amount decimal(18,4), total_tax decimal(18,4),
current_total_tax decimal(18,4), refund_amount decimal(18,4), gross_items bigint,
refunded_items bigint, net_items bigint
"""

LINE_AUDIT = """
store string, week date, created_at_paris string, order_name string, order_id bigint,
financial_status string, is_cancelled boolean, is_fully_refunded boolean,
is_zero_current_total boolean, is_net_order boolean, currency string, line_item_id bigint,
sku string, product_title string, variant_title string, gross_quantity bigint,
refunded_quantity bigint, net_quantity bigint, unit_price decimal(18,4),
gross_line_sales decimal(18,4), line_discount decimal(18,4),
discounted_line_sales decimal(18,4), estimated_net_line_sales decimal(18,6)
"""

WEEKLY_MEASURES = """
gross_orders bigint, net_orders bigint, cancelled_orders bigint, fully_refunded_orders bigint,
zero_current_total_orders bigint, gross_sales decimal(28,4), current_net_sales decimal(28,4),
refunds decimal(28,4), gross_items bigint, refunded_items bigint, net_items bigint
"""

WEEKLY_SUMMARY = "store string, week date, currency string, " + WEEKLY_MEASURES

SKU_WEEKLY_DETAIL = """
store string, week date, currency string, sku string, product_title string,
variant_title string, order_count_containing_sku bigint, gross_quantity bigint,
refunded_quantity bigint, net_quantity bigint, gross_line_sales decimal(28,4),
discounted_line_sales decimal(28,4), estimated_net_line_sales decimal(28,6)
"""

WEEKLY_LINE_TOTALS = """
store string, week date, currency string, sku_estimated_net_line_sales decimal(28,6),
sku_discounted_line_sales decimal(28,4), line_rows bigint
"""

WEEKLY_RECONCILIATION = WEEKLY_SUMMARY + """,
sku_estimated_net_line_sales decimal(28,6), sku_discounted_line_sales decimal(28,4),
difference_current_total_vs_sku_net decimal(29,6), explanation string
"""

REPORT_TABLES = {
    "order_audit": ORDER_AUDIT,
    "line_audit": LINE_AUDIT,
    "weekly_summary": WEEKLY_SUMMARY,
    "sku_weekly_detail": SKU_WEEKLY_DETAIL,
    "weekly_reconciliation": WEEKLY_RECONCILIATION,
}


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """Split a ``name type, name type`` list into pairs, respecting nested types."""
    out, depth, cur = [], 0, ""
    for ch in ddl.strip():
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    pairs = []
    for item in out:
        name, typ = item.strip().split(None, 1)
        pairs.append((name, typ.strip()))
    return pairs
