"""Derived reports against brute-force pandas versions, laws and approximation bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordertide.operators import analytics, reports
from ordertide.plans import jobs


@pytest.fixture(scope="module")
def summary(spark, medium_dir):
    return reports.weekly_summary(jobs.order_audit(spark, medium_dir), sort=False).cache()


@pytest.fixture(scope="module")
def lines(spark, medium_dir):
    return jobs.line_audit(spark, medium_dir).cache()


def _key(v):
    return "<null>" if v is None else v


def test_week_over_week_change(summary):
    got = {(r.store, r.week, _key(r.currency)): (r.previous_net_sales, r.change)
           for r in analytics.weekly_net_sales_change(summary).collect()}
    pdf = summary.toPandas()
    index = {(r.store, r.week, _key(r.currency)): r.current_net_sales for r in pdf.itertuples()}
    for (store, week, cur), (prev, change) in got.items():
        want = index.get((store, week - pd.Timedelta(days=7).to_pytimedelta(), cur))
        assert prev == want
        assert change == (None if want is None else index[(store, week, cur)] - want)


def test_top_skus_keep_the_best_ten(lines):
    detail = reports.sku_weekly_detail(lines, sort=False)
    got = analytics.top_skus_per_week(detail).toPandas()
    pdf = detail.toPandas()
    pdf["c"] = pdf.currency.fillna("<null>")
    want = 0
    for _, g in pdf.groupby(["store", "week", "c"]):
        want += min(10, len(g))
    assert len(got) == want
    assert got.groupby(["store", "week", got.currency.fillna("<null>")])["rank"].max().max() <= 10
    one = got.sort_values(["store", "week", "rank"]).groupby(["store", "week", got.currency.fillna("<null>")])
    for _, g in one:
        vals = list(g.sort_values("rank").estimated_net_line_sales)
        assert vals == sorted(vals, reverse=True)


def test_filled_weeks_contain_the_summary(spark, medium_dir, summary):
    from ordertide.sources import tables
    filled = analytics.weekly_summary_filled(summary, tables.store_configs(spark, medium_dir))
    real = filled.filter(~F.col("filled")).drop("filled")
    assert real.exceptAll(summary).count() == 0 and summary.exceptAll(real).count() == 0
    per_store = filled.groupBy("store", "currency").count().toPandas()
    assert (per_store["count"] == per_store["count"].iloc[0]).all()


def test_gap_outliers_match_median_absolute_deviation(spark, medium_dir):
    rec = jobs.weekly_reconciliation(spark, medium_dir)
    got = {(r.store, r.week, _key(r.currency)): r.score for r in analytics.reconciliation_gap_outliers(rec).collect()}
    pdf = rec.toPandas()
    pdf["c"] = pdf.currency.fillna("<null>")
    want = {}
    for (store, cur), g in pdf.groupby(["store", "c"]):
        x = g.difference_current_total_vs_sku_net.astype(float)
        m = float(np.median(x))
        mad = float(np.median(np.abs(x - m)))
        if mad <= 0:
            continue
        for week, v in zip(g.week, x):
            if abs(v - m) > 3 * 1.4826 * mad:
                want[(store, week, cur)] = (v - m) / (1.4826 * mad)
    assert set(got) == set(want) and want
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_trend_matches_numpy_least_squares(summary):
    got = {(r.store, _key(r.currency)): r for r in analytics.weekly_net_sales_trend(summary).collect()}
    pdf = summary.toPandas()
    pdf["c"] = pdf.currency.fillna("<null>")
    for (store, cur), g in pdf.groupby(["store", "c"]):
        if len(g) < 2:
            assert (store, cur) not in got
            continue
        x = np.array([(w - pd.Timestamp("2024-12-30").date()).days / 7 for w in g.week])
        y = g.current_net_sales.astype(float).to_numpy()
        slope, intercept = np.polyfit(x, y, 1)
        r = got[(store, cur)]
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-4)


def test_distinct_order_sketch_stays_within_bounds(lines):
    exact = reports.sku_weekly_detail(lines, sort=False)
    approx = analytics.sku_order_reach_approx(lines)
    keys = ["store", "week", "currency", "sku", "product_title", "variant_title"]
    j = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys]).select(
        "order_count_containing_sku", "approx_orders").toPandas()
    assert len(j) == exact.count()
    err = (j.approx_orders - j.order_count_containing_sku).abs()
    tight = np.maximum(1, 0.05 * j.order_count_containing_sku)
    loose = np.maximum(2, 0.15 * j.order_count_containing_sku)
    assert (err <= tight).mean() >= 0.99 and (err <= loose).all()
    assert ((j.approx_orders == 0) == (j.order_count_containing_sku == 0)).all()


def test_quantiles_are_values_with_ranks_near_the_target(spark, medium_dir):
    audit = jobs.order_audit(spark, medium_dir)
    got = analytics.order_value_quantiles_approx(audit).toPandas()
    pdf = audit.select("store", "week", "currency", "gross_total").toPandas()
    pdf["c"] = pdf.currency.fillna("<null>")
    got["c"] = got.currency.fillna("<null>")
    groups = {k: sorted(g.gross_total) for k, g in pdf.groupby(["store", "week", "c"])}
    for r in got.itertuples():
        vals = groups[(r.store, r.week, r.c)]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_respect_support_bounds(lines):
    got = {(r.store, r.sku): r.approx_lines for r in analytics.sku_heavy_hitters(lines).collect()}
    pdf = lines.select("store", "sku").toPandas()
    for store, g in pdf.groupby("store"):
        n = len(g)
        for sku, c in g.sku.value_counts().items():
            if c >= 0.01 * n:
                assert abs(got[(store, sku)] - c) <= 0.005 * n
            if c < 0.005 * n:
                assert (store, sku) not in got


def test_cumulative_sales_add_up(lines):
    detail = reports.sku_weekly_detail(lines, sort=False)
    got = analytics.sku_cumulative_sales(detail).toPandas()
    got["c"] = got.currency.fillna("<null>")
    for _, g in got.sort_values("week").groupby(["store", "c", "sku"]):
        assert list(g.cumulative_net_quantity) == list(np.cumsum(g.week_net_quantity))


def test_spelling_variants_match_brute_force(lines):
    import re
    got = {(r.store, r.sku_norm): (r.spellings, list(r.sku_list), r.lines)
           for r in analytics.sku_spelling_variants(lines).collect()}
    pdf = lines.filter("sku != ''").select("store", "sku").toPandas()
    pdf["norm"] = pdf.sku.map(lambda s: re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s).upper())
    want = {}
    for (store, norm), g in pdf.groupby(["store", "norm"]):
        spellings = sorted(set(g.sku))
        if len(spellings) >= 2:
            want[(store, norm)] = (len(spellings), spellings, len(g))
    assert got == want


def test_spelling_variants_map_letters_one_by_one(spark):
    # Made-up codes; the fourth starts with a non-breaking space.
    skus = ["stra\u00dfe", "Stra\u00dfe", "STRASSE", "\u00a0abc", "ABC"]
    lines = spark.createDataFrame([("s", sku, 1) for sku in skus], "store string, sku string, estimated_net_line_sales int")
    got = {r.sku_norm: r.spellings for r in analytics.sku_spelling_variants(lines).collect()}
    assert got == {"STRA\u00dfE": 2, "ABC": 2}


def test_title_variants_match_brute_force(lines):
    import unicodedata
    got = {(r.store, r.sku): (r.titles, r.titles_nfc, list(r.product_titles), r.lines)
           for r in analytics.sku_title_variants(lines).collect()}
    pdf = lines.filter("sku != ''").select("store", "sku", "product_title").toPandas()
    want = {}
    for (store, sku), g in pdf.groupby(["store", "sku"]):
        titles = sorted(set(g.product_title))
        if len(titles) >= 2:
            nfc = len({unicodedata.normalize("NFC", t) for t in titles})
            want[(store, sku)] = (len(titles), nfc, titles, len(g))
    assert got == want and want


def test_rename_timeline_matches_brute_force(lines):
    got = {(r.store, r.sku, r.product_title): (r.titles, r.first_week, r.last_week, r.lines)
           for r in analytics.sku_rename_timeline(lines).collect()}
    pdf = lines.filter("sku != ''").select("store", "sku", "product_title", "week").toPandas()
    want = {}
    for (store, sku), g in pdf.groupby(["store", "sku"]):
        titles = g.groupby("product_title")
        if titles.ngroups >= 2:
            for title, t in titles:
                want[(store, sku, title)] = (titles.ngroups, t.week.min(), t.week.max(), len(t))
    assert got == want and want


def test_rows_of_few_orders_are_counted_exactly(spark):
    # Made-up lines: the k-th SKU is in 15 * k orders.
    ids = spark.range(1, 21).select(F.concat(F.lit("sku"), F.col("id")).alias("sku"), F.col("id").alias("k"),
                                    F.explode(F.sequence(F.lit(1), F.col("id") * 15)).alias("n"))
    rows = ids.select(F.lit("s").alias("store"), F.lit("2025-01-06").cast("date").alias("week"), F.lit("EUR").alias("currency"), "sku",
                      F.lit("Tee").alias("product_title"), F.lit("").alias("variant_title"), (F.col("k") * 1000 + F.col("n")).alias("order_id"))
    got = {r.sku: r.approx_orders for r in analytics.sku_order_reach_approx(rows).collect()}
    assert got == {f"sku{k}": 15 * k for k in range(1, 21)}
