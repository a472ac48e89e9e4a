"""Nine small order documents with hand-derived report values.

The orders are made up for the tests. Each one pins down a rule: clock
changes, refunds split over several records, junk money, null currency,
null ids, over-refunds and refund lines that match no line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schema import DOCUMENT, DOCUMENT_COLUMNS

GOLDEN_ORDERS = r"""
{"id":1,"name":"#1","created_at":"2025-01-06T10:00:00+01:00","cancelled_at":null,"financial_status":"paid","currency":"EUR","total_price":"54.00","current_total_price":"54.00","subtotal_price":"45.00","current_subtotal_price":"45.00","total_discounts":"5.00","current_total_discounts":"5.00","total_tax":"5.00","current_total_tax":"5.00","total_shipping_price_set":{"shop_money":{"amount":"4.00"}},"line_items":[{"id":11,"sku":"A","title":"Tee","variant_title":"M","quantity":2,"price":"20.00","total_discount":"5.00"},{"id":12,"sku":"B","title":"Cap","variant_title":null,"quantity":1,"price":"10.00","total_discount":"0.00"}],"refunds":[]}
{"id":2,"name":"#2","created_at":"2025-01-05T23:30:00Z","currency":"EUR","total_price":"50.00","current_total_price":"16.66","line_items":[{"id":21,"sku":"A","title":"Tee","variant_title":"M","quantity":3,"price":"20.00","total_discount":"10.00"}],"refunds":[{"transactions":[{"kind":"refund","status":"success","amount":"16.67"},{"kind":"refund","status":"failure","amount":"5.00"}],"refund_line_items":[{"line_item_id":21,"quantity":1}]},{"transactions":[{"kind":"REFUND","status":"Success","amount":"16.67"},{"kind":"void","status":"success","amount":"7.00"}],"refund_line_items":[{"line_item_id":21,"quantity":1}]}]}
{"id":3,"name":"#3","created_at":"2025-01-05T23:59:59+01:00","cancelled_at":"2025-01-20T09:00:00+01:00","currency":"EUR","total_price":"20.00","current_total_price":"0.00","line_items":[{"id":31,"sku":"A","title":"Tee","variant_title":"M","quantity":1,"price":"20.00"}],"refunds":[{"transactions":[{"kind":"refund","status":"success","amount":"20.00"}],"refund_line_items":[{"line_item_id":31,"quantity":1}]}]}
{"id":4,"name":"#4","created_at":"2025-01-08T12:00:00+01:00","cancelled_at":"2025-01-08T13:00:00+01:00","currency":"EUR","total_price":"40.00","current_total_price":"40.00","line_items":[{"id":41,"sku":"A","title":"Tee","variant_title":"M","quantity":1,"price":"20.00"},{"id":42,"sku":"A","title":"Tee","variant_title":"M","quantity":1,"price":"20.00"}]}
{"id":5,"name":"#5","created_at":"2025-01-09T12:00:00+01:00","currency":"EUR","total_price":"50.00","current_total_price":"40.00","line_items":[{"id":51,"sku":"B","title":"Cap","variant_title":"","quantity":1,"price":"10.00"},{"id":52,"sku":"A","title":"Tee v2","variant_title":"M","quantity":2,"price":"20.00"}],"refunds":[{"transactions":[{"kind":"refund","status":"success","amount":"10.00"}]},{"refund_line_items":[{"line_item_id":51,"quantity":3},{"line_item_id":999,"quantity":1}]}]}
{"id":6,"name":"#6","created_at":"2025-01-10T12:00:00+01:00","cancelled_at":"","currency":"USD","total_price":"9.00","current_total_price":"9.00","line_items":null,"refunds":null}
{"id":7,"name":"#7","created_at":"2025-01-11T12:00:00+01:00","currency":null,"total_price":"abc","current_total_price":"","total_shipping_price_set":"n/a","line_items":[{"id":71,"quantity":null,"price":"5.00","total_discount":"2.00"},{"id":72,"sku":"C","title":"Sock","quantity":"2","price":3.5}]}
{"id":8,"name":"#8","created_at":"2025-03-30T22:30:00Z","currency":"EUR","total_price":"0.80","current_total_price":"0.80","line_items":[{"id":81,"sku":"D","title":"Pin","quantity":1,"price":"0.80"}],"refunds":[{"transactions":[{"kind":"refund","status":"success","amount":"0.70"},{"kind":"refund","status":"success","amount":"0.10"}]}]}
{"id":null,"name":"#9","created_at":"2025-10-26T22:30:00Z","currency":"EUR","total_price":"10.00","current_total_price":"5.00","line_items":[{"id":null,"sku":"B","title":"Cap","quantity":2,"price":"5.00"}],"refunds":[{"refund_line_items":[{"line_item_id":null,"quantity":1}]}]}
"""

FETCHED = dt.datetime(2025, 11, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def documents(spark: SparkSession, text: str = GOLDEN_ORDERS, store: str = "golden",
              sync_id: int = 1) -> DataFrame:
    """Landed documents from JSON lines, in the landed table's layout."""
    lines = [ln for ln in text.strip().splitlines() if ln.strip()]
    raw = spark.createDataFrame([(ln,) for ln in lines], "j string")
    doc = raw.select(F.from_json("j", DOCUMENT).alias("d")).select(*[F.col("d")[c].alias(c) for c in DOCUMENT_COLUMNS])
    return doc.select("*", F.lit(store).alias("store"), F.lit(sync_id).cast("bigint").alias("sync_id"),
                      F.lit(FETCHED).cast("timestamp").alias("fetched_at"))


def configs(spark: SparkSession, stores=("golden",), zone: str = "Europe/Paris",
            start: str = "2025-01-01 00:00:00", end: str = "2026-05-17 23:59:59",
            currency: str = "EUR") -> DataFrame:
    rows = [(s, f"{s}.example", currency, zone, start, end, "2026-04", 250) for s in stores]
    from ordertide.schema import STORE_CONFIGS
    return spark.createDataFrame(rows, STORE_CONFIGS)


# Expected order audit (selected columns), keyed by order name.
ORDER_AUDIT = {
    "#1": ("2025-01-06", "2025-01-06 10:00:00", False, False, False, True, "4", "0", 3, 0, 3),
    "#2": ("2025-01-06", "2025-01-06 00:30:00", False, False, False, True, "0", "33.34", 3, 2, 1),
    "#3": ("2024-12-30", "2025-01-05 23:59:59", True, True, True, False, "0", "20", 1, 1, 0),
    "#4": ("2025-01-06", "2025-01-08 12:00:00", True, False, False, False, "0", "0", 2, 0, 2),
    "#5": ("2025-01-06", "2025-01-09 12:00:00", False, False, False, True, "0", "10", 3, 4, 0),
    "#6": ("2025-01-06", "2025-01-10 12:00:00", False, False, False, True, "0", "0", 0, 0, 0),
    "#7": ("2025-01-06", "2025-01-11 12:00:00", False, False, True, False, "0", "0", 2, 0, 2),
    "#8": ("2025-03-31", "2025-03-31 00:30:00", False, True, False, False, "0", "0.8", 1, 0, 1),
    "#9": ("2025-10-20", "2025-10-26 23:30:00", False, False, False, True, "0", "0", 2, 1, 1),
}

# Expected line audit: (order, line id) -> gross, refunded, net qty, gross, discounted, estimated net.
LINE_AUDIT = [
    ("#1", 11, 2, 0, 2, "40", "35", "35"),
    ("#1", 12, 1, 0, 1, "10", "10", "10"),
    ("#2", 21, 3, 2, 1, "60", "50", "16.666667"),
    ("#3", 31, 1, 1, 0, "20", "20", "0"),
    ("#4", 41, 1, 0, 1, "20", "20", "20"),
    ("#4", 42, 1, 0, 1, "20", "20", "20"),
    ("#5", 51, 1, 3, 0, "10", "10", "0"),
    ("#5", 52, 2, 0, 2, "40", "40", "40"),
    ("#7", 71, 0, 0, 0, "0", "-2", "0"),
    ("#7", 72, 2, 0, 2, "7", "7", "7"),
    ("#8", 81, 1, 0, 1, "0.8", "0.8", "0.8"),
    ("#9", None, 2, 1, 1, "10", "10", "5"),
]

# Expected weekly summary in published order.
WEEKLY_SUMMARY = [
    ("2024-12-30", "EUR", 1, 0, 1, 1, 1, "20", "0", "20", 1, 1, 0),
    ("2025-01-06", "EUR", 4, 3, 1, 0, 0, "194", "150.66", "43.34", 11, 6, 6),
    ("2025-01-06", "USD", 1, 1, 0, 0, 0, "9", "9", "0", 0, 0, 0),
    ("2025-01-06", None, 1, 0, 0, 0, 1, "0", "0", "0", 2, 0, 2),
    ("2025-03-31", "EUR", 1, 0, 0, 1, 0, "0.8", "0.8", "0.8", 1, 0, 1),
    ("2025-10-20", "EUR", 0, 1, 0, 0, 0, "10", "5", "0", 2, 1, 1),
]

# Expected SKU weekly detail in published order.
SKU_WEEKLY_DETAIL = [
    ("2024-12-30", "EUR", "A", "Tee", "M", 1, 1, 1, 0, "20", "20", "0"),
    ("2025-01-06", None, "", "", "", 1, 0, 0, 0, "0", "-2", "0"),
    ("2025-01-06", "EUR", "A", "Tee", "M", 3, 7, 2, 5, "140", "125", "91.666667"),
    ("2025-01-06", "EUR", "A", "Tee v2", "M", 1, 2, 0, 2, "40", "40", "40"),
    ("2025-01-06", "EUR", "B", "Cap", "", 2, 2, 3, 1, "20", "20", "10"),
    ("2025-01-06", None, "C", "Sock", "", 1, 2, 0, 2, "7", "7", "7"),
    ("2025-03-31", "EUR", "D", "Pin", "", 1, 1, 0, 1, "0.8", "0.8", "0.8"),
    ("2025-10-20", "EUR", "B", "Cap", "", 0, 2, 1, 1, "10", "10", "5"),
]

# Expected reconciliation columns in published order.
RECONCILIATION = [
    ("2024-12-30", "EUR", "0", "20", "0"),
    ("2025-01-06", "EUR", "141.666667", "185", "8.993333"),
    ("2025-01-06", "USD", "0", "0", "9"),
    ("2025-01-06", None, "7", "5", "-7"),
    ("2025-03-31", "EUR", "0.8", "0.8", "0"),
    ("2025-10-20", "EUR", "5", "10", "0"),
]
