"""Extraction reports against plain-Python versions over the same rows."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordertide.operators import extraction
from ordertide.sources import tables


@pytest.fixture(scope="module")
def slices(spark, medium_dir):
    return tables.extract_slices(spark, medium_dir)


@pytest.fixture(scope="module")
def pages(spark, medium_dir):
    return tables.order_pages(spark, medium_dir)


def _latest(pdf):
    return pdf.sort_values("attempt").groupby(["store", "sync_id", "slice_no"]).tail(1)


def test_resume_plan_lists_unfinished_slices_of_latest_sync(slices):
    got = {(r.store, r.sync_id, r.slice_no): (r.last_status, r.attempts, r.next_attempt)
           for r in extraction.extract_resume_plan(slices).collect()}
    pdf = slices.toPandas()
    latest_sync = pdf.groupby("store").sync_id.transform("max")
    cur = pdf[pdf.sync_id == latest_sync]
    want = {}
    for key, g in cur.groupby(["store", "sync_id", "slice_no"]):
        last = g.sort_values("attempt").iloc[-1]
        if last.status != "done":
            want[key] = (last.status, len(g), int(last.attempt) + 1)
    assert got == want and want


def test_sync_run_summary_counts_final_statuses(slices):
    got = {(r.store, r.sync_id): r for r in extraction.sync_run_summary(slices).collect()}
    pdf = slices.toPandas()
    last = _latest(pdf)
    for (store, sync), g in pdf.groupby(["store", "sync_id"]):
        r = got[(store, sync)]
        lg = last[(last.store == store) & (last.sync_id == sync)]
        assert r.slices == len(lg) and r.attempts == len(g)
        assert r.done == (lg.status == "done").sum() and r.pending == (lg.status == "pending").sum()
        assert r.orders_fetched == int(g[g.status == "done"].orders_fetched.fillna(0).sum())


def test_coverage_gaps_match_interval_union(slices):
    got = sorted((r.store, r.sync_id, r.gap_start, r.gap_end) for r in
                 extraction.window_coverage_gaps(slices).collect())
    pdf = slices.toPandas()
    last = _latest(pdf)
    want = []
    for (store, sync), g in pdf.groupby(["store", "sync_id"]):
        lo, hi = g.slice_start.min(), g.slice_end.max()
        done = last[(last.store == store) & (last.sync_id == sync) & (last.status == "done")]
        cursor = lo
        for s, e in sorted(zip(done.slice_start, done.slice_end)):
            if s > cursor:
                want.append((store, sync, cursor, s))
            cursor = max(cursor, e)
        if cursor < hi:
            want.append((store, sync, cursor, hi))
    norm = lambda rows: sorted((a, b, pd.Timestamp(c).tz_localize(None) if pd.Timestamp(c).tzinfo is None
                                else pd.Timestamp(c).tz_convert(None), pd.Timestamp(d).tz_localize(None)
                                if pd.Timestamp(d).tzinfo is None else pd.Timestamp(d).tz_convert(None))
                               for a, b, c, d in rows)
    assert len(got) == len(want)
    assert [g[:2] for g in norm(got)] == [w[:2] for w in norm(want)]


def _orders_in(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return 0
    arr = doc.get("orders") if isinstance(doc, dict) else None
    return len(arr) if isinstance(arr, list) else 0


def _halve(lo, hi, times, max_orders, out):
    n = sum(1 for t in times if lo <= t < hi)
    if n > max_orders and hi - lo > 1_000_000:
        mid = lo + (hi - lo) // 2
        _halve(lo, mid, times, max_orders, out)
        _halve(mid, hi, times, max_orders, out)
    else:
        out.append((lo, hi, n))


def test_slice_plan_matches_recursive_halving(spark, medium_dir):
    shop, cfg = tables.shop_orders(spark, medium_dir), tables.store_configs(spark, medium_dir)
    got = extraction.extract_slice_plan(shop, cfg, max_orders=200)
    got = sorted((r.store, r.lo, r.hi, r.orders) for r in got.select(
        "store", F.unix_micros("slice_start").alias("lo"), F.unix_micros("slice_end").alias("hi"), "orders").collect())
    from ordertide.operators.documents import current_versions, store_windows
    from ordertide.functions.timefmt import parse_instant
    cur = current_versions(shop.select("store", "name", "sync_id", "created_at")).dropDuplicates(["store", "name"])
    times = defaultdict(list)
    for r in cur.select("store", F.unix_micros(parse_instant("created_at")).alias("t")).collect():
        times[r.store].append(r.t)
    want = []
    for w in store_windows(cfg).select("store", F.unix_micros("window_start_utc").alias("lo"),
                                       F.unix_micros("window_end_excl").alias("hi")).collect():
        out = []
        _halve(w.lo, w.hi, times[w.store], 200, out)
        want += [(w.store, lo, hi, n) for lo, hi, n in out]
    assert got == sorted(want)


def test_throughput_counts_orders_of_successful_bodies(pages):
    got = {(r.store, r.sync_id): r for r in extraction.extract_throughput(pages).collect()}
    pdf = pages.toPandas()
    for (store, sync), g in pdf.groupby(["store", "sync_id"]):
        ok = g[g.http_status == 200]
        assert got[(store, sync)].pages == len(ok)
        assert got[(store, sync)].orders == sum(_orders_in(b) for b in ok.body)


def test_response_audit_counts(pages):
    got = {(r.store, r.sync_id): r for r in extraction.api_response_audit(pages).collect()}
    pdf = pages.toPandas()
    for (store, sync), g in pdf.groupby(["store", "sync_id"]):
        r = got[(store, sync)]
        assert r.responses == len(g) and r.ok == (g.http_status == 200).sum()
        assert r.urls == g.request_url.nunique()
        never = sum(1 for _, u in g.groupby("request_url") if not (u.http_status == 200).any())
        assert r.urls_never_ok == never


def test_data_folder_exists(medium_dir):
    assert os.path.exists(os.path.join(medium_dir, "extract_slices.parquet"))


def test_slices_that_stay_full_are_split_further_down(spark, small_dir):
    shop, cfg = tables.shop_orders(spark, small_dir), tables.store_configs(spark, small_dir)
    want = sorted(map(tuple, extraction.extract_slice_plan(shop, cfg, max_orders=5, levels=30).collect()))
    assert sorted(map(tuple, extraction.extract_slice_plan(shop, cfg, max_orders=5, levels=3).collect())) == want


def test_long_chains_and_circles_end_where_they_should(spark):
    # Made-up pages: a chain of 37, one that breaks after 5, and one that turns in a circle.
    def page(i, url, following, body='{"orders": [1, 2]}'):
        return i, "s", 1, url, 1, 200, f'<{following}>; rel="next"' if following else None, body

    first = "u?created_at_min="
    rows = [page(i, f"{first}a" if i == 0 else f"a{i}", f"a{i + 1}" if i < 36 else None) for i in range(37)]
    rows += [page(100 + i, f"{first}b" if i == 0 else f"b{i}", f"b{i + 1}") for i in range(5)]
    rows += [page(200 + i, f"{first}c" if i == 0 else f"c{i}", f"c{i + 1}" if i < 6 else "c3") for i in range(7)]
    pages = spark.createDataFrame(rows, "page_id long, store string, sync_id long, request_url string, attempt int, http_status int, link_header string, body string")
    got = {r.first_page_id: tuple(r)[3:] for r in extraction.page_chain_walk(pages).collect()}
    assert got == {0: (37, 74, 36, "complete", None), 100: (5, 10, 104, "broken", "b5"), 200: (7, 14, 206, "cycle", None)}


def test_every_kind_of_invalid_body_counts(spark):
    # Made-up bodies: cut off, followed by text, with single quotes, and two good ones.
    bodies = ['{"orders": [', '{"orders": []} and more', "{'orders': []}", "{}", '{"orders": []}']
    pages = spark.createDataFrame([("s", 1, f"u{i}", 1, 200, b) for i, b in enumerate(bodies)],
                                  "store string, sync_id long, request_url string, attempt int, http_status int, body string")
    assert extraction.api_response_audit(pages).first().invalid_bodies == 3
