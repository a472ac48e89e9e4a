"""Refund timing, baskets, slice coverage and number texts on small made-up rows with hand-made answers."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.operators import baskets, coverage, refund_timing
from ordertide.plans import jobs
from ordertide.sources.pages import decode_pages

REFUNDS = "array<struct<transactions: array<struct<kind: string, status: string, amount: string>>, refund_line_items: array<struct<line_item_id: bigint, quantity: string>>>>"


def paid(amount, status="success"):
    return ([("refund", status, amount)], None)


@pytest.fixture
def configs(spark):
    return spark.createDataFrame([("a", "Europe/Paris", "EUR", "2025-01-01 00:00:00", "2025-01-19 23:59:59")],
                                 "store string, reporting_tz string, currency string, window_start_local string, window_end_local string")


@pytest.fixture
def events(spark):
    rows = [("a", "#1", 0, "2025-01-12T23:30:00Z"), ("a", "#1", 0, "2025-01-14T00:00:00"), ("a", "#1", 1, "soon"),
            ("a", "#2", 0, "2025-01-06T09:00:00+01:00"), ("a", "#2", 1, "2025-01-20T00:00:00Z"), ("a", "#9", 0, "2025-01-08T00:00:00Z")]
    return spark.createDataFrame(rows, "store string, name string, refund_index int, created_at string")


@pytest.fixture
def orders(spark):
    rows = [("a", "#1", "EUR", dt.date(2025, 1, 6), "2025-01-10T23:00:00Z", [paid("5.00"), paid("2.00"), paid("1.00", "failure")]),
            ("a", "#1", "EUR", dt.date(2025, 1, 6), "2025-01-10T23:00:00Z", [paid("5.00"), paid("2.00"), paid("1.00", "failure")]),
            ("a", "#2", None, dt.date(2025, 1, 6), "2025-01-06T10:00:00Z", [paid("3.00")]),
            ("a", "#3", "EUR", dt.date(2025, 1, 6), "2025-01-06T10:00:00Z", None)]
    return spark.createDataFrame(rows, f"store string, order_name string, currency string, week date, created string, refunds {REFUNDS}").withColumn(
        "created_utc", F.col("created").cast("timestamp"))


def test_refunds_count_in_the_local_week_they_were_made(orders, events, configs):
    got = {(r.refund_week, r.currency): (r.refunds, r.amount, r.earlier_weeks_amount)
           for r in refund_timing.refunds_by_refund_week(orders, events, configs).collect()}
    assert got == {(dt.date(2025, 1, 13), "EUR"): (1, Decimal(10), Decimal(10)),  # 00:30 on Monday in Paris; two copies of the document
                   (None, "EUR"): (1, Decimal(4), Decimal(0)),
                   (dt.date(2025, 1, 6), None): (1, Decimal(3), Decimal(0))}


def test_refund_amounts_add_up_to_the_weekly_summary(spark, small_dir):
    sums = [df.groupBy("store", "currency").agg(F.sum(c).alias("x")).filter("x <> 0") for df, c in
            ((jobs.refunds_by_refund_week(spark, small_dir), "amount"), (jobs.weekly_summary(spark, small_dir), "refunds"))]
    found, wanted = ({(r.store, r.currency): r.x for r in df.collect()} for df in sums)
    assert found == wanted and found


def test_refund_lag_counts_copies_once_and_may_be_negative(orders, events):
    got = [tuple(r) for r in refund_timing.refund_lag_distribution(orders, events).orderBy("lag_days").collect()]
    assert got == [("a", -1, 1, 1, 0.5), ("a", 2, 1, 2, 1.0)]


def test_orders_with_unseen_refunds_are_stale(spark, events, configs):
    rows = [("a", "#1", 2, "2025-01-10T23:00:00Z", [paid("5"), paid("2")]), ("a", "#2", 1, "2025-01-06T10:00:00Z", [paid("3"), paid("3")]),
            ("a", "#2", 2, "2025-01-06T10:00:00Z", [paid("3")])]
    landed = spark.createDataFrame(rows, f"store string, name string, sync_id bigint, created_at string, refunds {REFUNDS}").selectExpr(
        "*", "timestamp'2025-02-01' as fetched_at", "cast(null as bigint) as page_id", "cast(null as int) as order_index")
    got = {r.name: (r.sync_id, r.week, r.known_refunds, r.landed_refunds, r.first_missing_at.timestamp())
           for r in refund_timing.stale_order_documents(landed, events, configs).collect()}
    at = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc).timestamp()
    assert got == {"#2": (2, dt.date(2025, 1, 6), 2, 1, at(20)), "#9": (None, None, 1, 0, at(8))}


def test_pairs_of_skus_count_baskets_not_lines(spark):
    lines = [("a", f"#{n}", sku) for n, skus in enumerate(["xyx", "xy", "yx", "xz", "z", ["", "x"]]) for sku in skus]
    df = spark.createDataFrame(lines + lines, "store string, order_name string, sku string")
    assert [tuple(r) for r in baskets.skus_bought_together(df).collect()] == [("a", "x", "y", 3, 5, 3, 6, 3 * 6 / 15)]


def test_lines_are_read_once_for_baskets(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(sku):
        read.add(1)
        return sku

    lines = spark.createDataFrame([("a", f"#{n}", s) for n in range(4) for s in "xyz"], "store string, order_name string, sku string")
    pairs = baskets.skus_bought_together(lines.withColumn("sku", F.udf(seen, "string").asNondeterministic()("sku")))
    assert sorted((r.sku_a, r.sku_b, r.orders_together) for r in pairs.collect()) == [("x", "y", 4), ("x", "z", 4), ("y", "z", 4)]
    assert read.value == 12


def test_weeks_are_complete_only_where_slices_leave_no_gap(spark, configs):
    rows = [("a", 1, 0, 1, "done", "2024-12-31 23:00:00", "2025-01-19 23:00:00"), ("a", 2, 0, 1, "failed", "2024-12-31 23:00:00", "2025-01-06 00:00:00"),
            ("a", 2, 0, 2, "done", "2024-12-31 23:00:00", "2025-01-06 00:00:00"), ("a", 2, 1, 1, "done", "2025-01-05 00:00:00", "2025-01-12 22:59:59"),
            ("a", 2, 2, 1, "done", "2025-01-12 23:00:00", "2025-01-19 23:00:00"), ("a", 2, 2, 2, "running", "2025-01-12 23:00:00", "2025-01-19 23:00:00")]
    slices = spark.createDataFrame(rows, "store string, sync_id bigint, slice_no int, attempt int, status string, s string, e string").selectExpr(
        "*", "cast(s || 'Z' as timestamp) as slice_start", "cast(e || 'Z' as timestamp) as slice_end")
    got = [tuple(r)[1:] for r in coverage.store_week_coverage(slices, configs).orderBy("week").collect()]
    week = 7 * 86400
    assert got == [(dt.date(2024, 12, 30), 2, 5 * 86400, 5 * 86400, True, True), (dt.date(2025, 1, 6), 2, week, week - 1, False, True),
                   (dt.date(2025, 1, 13), 2, week, 0, False, True)]


def test_numbers_in_text_fields_keep_their_digits(spark):
    note = 'made up: "total_price": 1.50'
    body = '{"orders": [{"id": 7, "total_price": 12.50, "name": %s, "line_items": [{"id": 1, "price" : 1e3, "quantity": -2}]}]}' % json.dumps(note)
    pages = spark.createDataFrame([(1, "a", 1, 200, body)], "page_id bigint, store string, sync_id bigint, http_status int, body string").withColumn(
        "requested_at", F.current_timestamp())
    r = decode_pages(pages).first()
    assert (r.id, r.total_price, r.name, r.line_items[0].id, r.line_items[0].price, r.line_items[0].quantity) == (7, "12.50", note, 1, "1e3", "-2")
