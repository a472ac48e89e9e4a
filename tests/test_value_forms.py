"""Unusual but valid forms of times, numbers, page bodies and order names; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordertide.functions.money import money_state, parse_quantity
from ordertide.functions.timefmt import parse_instant
from ordertide.operators.extraction import page_chain_walk
from ordertide.operators.versions import order_number_gaps
from ordertide.sources.pages import page_quarantine


def _values(spark, texts, expression):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(expression("t")).collect()]


def test_times_without_seconds_and_plain_dates(spark):
    found = _values(spark, ["2025-01-05T10:00", "2025-01-05", "2025-01-05T10:00+01:00", "2025-01-05T10:00:07Z", "soon"],
                    lambda c: F.unix_seconds(parse_instant(c)))
    assert found == [1736071200, 1736035200, 1736067600, 1736071207, None]


def test_quantities_truncate_and_large_money_counts_as_number(spark):
    assert _values(spark, ["1.9999999", "2.0", None, "x"], parse_quantity) == [1, 2, 0, 0]
    assert _values(spark, ["1e30", " 12.50 ", "-0.00", "1,50", "nan", " "], money_state) == [
        "parsed", "parsed", "parsed", "unparsable", "unparsable", "missing"]


def test_long_order_names_do_not_stop_the_gap_report(spark):
    names = spark.createDataFrame([("a", "#1"), ("a", "#4"), ("a", "#" + "9" * 40)], "store string, name string")
    assert [tuple(r) for r in order_number_gaps(names).collect()] == [("a", 2, 3, 2)]


def _page(page_id, url, following, body='{"orders": [{}]}', attempt=1):
    link = f'<{following}>; rel="next"' if following else None
    return page_id, "s", 7, url, None, attempt, 200, link, None, body


PAGES = ("page_id long, store string, sync_id long, request_url string, requested_at timestamp, attempt int, "
         "http_status int, link_header string, retry_after string, body string")


def test_chains_keep_their_store_when_broken(spark):
    whole = [_page(i, f"w{i}" if i else "w?created_at_min=1", f"w{i + 1}" if i < 6 else None) for i in range(7)]
    rows = [*whole, _page(6, "w6", None, attempt=2), _page(10, "b?created_at_min=1", "lost"),
            _page(20, "c?created_at_min=1", "c1"), _page(21, "c1", "c?created_at_min=1")]
    found = {r.first_page_id: (r.store, r.sync_id, r.pages, r.orders, r.ends, r.missing_url)
             for r in page_chain_walk(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {0: ("s", 7, 7, 7, "complete", None), 10: ("s", 7, 1, 1, "broken", "lost"), 20: ("s", 7, 2, 2, "cycle", None)}


def test_bodies_must_be_one_json_value(spark):
    bodies = ['{"orders": []}', '{"orders": []} trailing', "{'orders': []}", '{"orders": [', "{}"]
    pages = spark.createDataFrame([_page(i, "u", None, b) for i, b in enumerate(bodies)], PAGES)
    assert {r.page_id: r.reason for r in page_quarantine(pages).collect()} == dict.fromkeys((1, 2, 3), "invalid_json")


def test_complete_times_read_like_those_that_need_repair(spark):
    complete = ["2025-01-05T10:00:07Z", "2025-01-05T10:00:07.25+01:00", "2025-02-30T10:00:07Z", "2025-01-05T25:00:07-05:00", None]

    def micros(c):
        return F.unix_micros(parse_instant(c))

    found = _values(spark, complete, micros)
    assert found == [1736071207000000, 1736067607250000, None, None, None]
    assert found == _values(spark, [t and f" {t}\n" for t in complete], micros)
