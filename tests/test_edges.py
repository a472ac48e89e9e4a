"""Edge rules: money text, window bounds, time zones, empty input, store isolation, page files."""

from __future__ import annotations

import os
from decimal import Decimal

import golden
import pytest
from pyspark.sql import functions as F

from ordertide import schema
from ordertide.functions.money import parse_money, parse_quantity
from ordertide.operators import facts, reports
from ordertide.sources.pages import read_page_files


def test_money_text_reads_as_decimal_or_zero(spark):
    cases = [(None, "0"), ("", "0"), ("abc", "0"), ("1,50", "0"), (" 12.5 ", "12.5"), ("1e3", "1000"),
             ("-3", "-3"), ("nan", "0"), ("inf", "0"), ("1_000", "0"), ("-0.00", "0")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert got == [Decimal(w) for _, w in cases]


def test_quantities_truncate_and_default_to_zero(spark):
    df = spark.createDataFrame([(t,) for t in [None, "", "2", "2.0", " 3 ", "2.9", "x"]], "t string")
    assert [r[0] for r in df.select(parse_quantity("t")).collect()] == [0, 0, 2, 2, 3, 2, 0]


@pytest.mark.parametrize("created,inside", [
    ("2024-12-31T22:59:59Z", False), ("2024-12-31T23:00:00Z", True),
    ("2026-05-17T21:59:59Z", True), ("2026-05-17T22:00:00Z", False)])
def test_window_bounds_are_local_and_the_last_second_counts(spark, created, inside):
    line = f'{{"id": 1, "name": "#1", "created_at": "{created}", "total_price": "1.00"}}'
    assert facts.order_audit(golden.documents(spark, text=line), golden.configs(spark)).count() == (1 if inside else 0)


def test_offset_free_time_is_utc_and_the_session_zone_does_not_matter(spark):
    # The session runs in America/New_York; Paris local times must not move with it.
    text = "\n".join([
        '{"id": 1, "name": "#1", "created_at": "2025-01-05T23:30:00", "total_price": "1"}',
        '{"id": 2, "name": "#2", "created_at": "2025-11-02T06:30:00Z", "total_price": "1"}',
        '{"id": 3, "name": "#3", "created_at": "2025-03-09T01:30:00Z", "total_price": "1"}'])
    rows = {r.order_name: r for r in facts.order_audit(golden.documents(spark, text=text), golden.configs(spark)).collect()}
    assert str(rows["#1"].week) == "2025-01-06" and rows["#1"].created_at_paris == "2025-01-06 00:30:00"
    assert rows["#2"].created_at_paris == "2025-11-02 07:30:00"
    assert rows["#3"].created_at_paris == "2025-03-09 02:30:00"


def test_empty_input_gives_empty_tables_with_full_schemas(spark):
    docs = golden.documents(spark).limit(0)
    cfg = golden.configs(spark)
    oa, la = facts.order_audit(docs, cfg), facts.line_audit(docs, cfg)
    outs = {"order_audit": oa, "line_audit": la, "weekly_summary": reports.weekly_summary(oa),
            "sku_weekly_detail": reports.sku_weekly_detail(la),
            "weekly_reconciliation": reports.weekly_reconciliation(reports.weekly_summary(oa, sort=False),
                                                                   reports.weekly_line_totals(la))}
    for name, df in outs.items():
        assert df.count() == 0
        assert [f.name for f in df.schema.fields] == [n for n, _ in schema.ddl_fields(schema.REPORT_TABLES[name])]


def test_stores_never_mix(spark):
    cfg = golden.configs(spark, stores=("a", "b"))
    both = golden.documents(spark, store="a").unionByName(golden.documents(spark, store="b"))
    together = reports.weekly_summary(facts.order_audit(both, cfg), sort=False)
    alone = reports.weekly_summary(facts.order_audit(golden.documents(spark, store="a"), cfg), sort=False)
    a = sorted(map(tuple, together.filter("store = 'a'").collect()), key=repr)
    assert a == sorted(map(tuple, alone.collect()), key=repr) and len(a) == 6


def test_page_files_decode_and_corrupt_files_fail(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good")
    os.makedirs(good)
    with open(os.path.join(good, "p1.json"), "w") as f:
        f.write('{\n  "orders": [\n    {"id": 1, "name": "#1", "line_items": [{"id": 5, "quantity": 2}]},\n'
                '    {"id": 2, "name": "#2"}\n  ]\n}\n')
    with open(os.path.join(good, "p2.json"), "w") as f:
        f.write("{}")
    rows = read_page_files(spark, good).orderBy("order_index").collect()
    assert [r.name for r in rows] == ["#1", "#2"] and rows[0].line_items[0].quantity == "2"
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "cut.json"), "w") as f:
        # A page cut off mid-document, made up for the test.
        f.write('{"orders": [{"id": 1, "name": "#1"')
    with pytest.raises(Exception, match="undecodable order page file"):
        read_page_files(spark, bad).count()
