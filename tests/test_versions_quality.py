"""Version, landing and data-quality reports against brute-force versions and laws."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

import golden
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordertide.operators import facts, quality, versions
from ordertide.plans import jobs
from ordertide.sources import tables


def test_landing_inventory_matches_brute_force(spark, medium_dir):
    shop = tables.shop_orders(spark, medium_dir)
    got = {r.store: r for r in versions.store_landing_inventory(shop, tables.store_configs(spark, medium_dir)).collect()}
    pdf = shop.select("store", "name", "sync_id", "id").toPandas()
    for store, g in pdf.groupby("store"):
        r = got[store]
        assert r.rows == len(g) and r.orders == g.name.nunique() and r.syncs == g.sync_id.nunique()
        assert r.versioned_orders == int((g.groupby("name").sync_id.nunique() >= 2).sum())
        assert r.repeated_rows == len(g) - len(g.drop_duplicates(["name", "sync_id"]))
        assert r.null_id_rows == int(g.id.isna().sum())


def _state(text):
    if text is None or text.strip() == "":
        return "missing"
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return "unparsable"
    if not d.is_finite() or abs(d) >= Decimal("1e28"):
        return "unparsable"
    return "parsed"


def test_money_parse_audit_on_golden_orders(spark):
    docs = facts.in_window_documents(golden.documents(spark), golden.configs(spark))
    got = {r.field: (r.values, r.missing, r.unparsable, r.parsed) for r in quality.money_parse_audit(docs).collect()}
    rows = [r.asDict(recursive=True) for r in docs.collect()]
    values = {}
    for d in rows:
        for f in quality.ORDER_MONEY_FIELDS:
            values.setdefault(f, []).append(d[f])
        ship = d["total_shipping_price_set"]
        values.setdefault("shipping", []).append(ship and ship["shop_money"] and ship["shop_money"]["amount"])
        for li in d["line_items"] or []:
            values.setdefault("line_price", []).append(li["price"])
            values.setdefault("line_total_discount", []).append(li["total_discount"])
        for rf in d["refunds"] or []:
            for t in (rf and rf["transactions"]) or []:
                values.setdefault("transaction_amount", []).append(t["amount"])
    want = {}
    for f, vs in values.items():
        st = [_state(v) for v in vs]
        want[f] = (len(st), st.count("missing"), st.count("unparsable"), st.count("parsed"))
    assert got == want


def test_document_validation_codes_on_golden_orders(spark):
    out = quality.order_document_validation(golden.documents(spark), golden.configs(spark))
    got = {r.name: list(r.issues) for r in out.collect()}
    assert got == {
        "#5": ["orphan_refund_line", "over_refund"],
        "#6": ["blank_cancelled_at", "no_lines"],
        "#7": ["null_currency", "unparsable_money", "zero_quantity_line"],
        "#9": ["null_id", "null_line_id"],
    }


def test_successful_transactions_add_up_to_refund_amount(spark, medium_dir):
    flat = jobs.refund_transactions_flat(spark, medium_dir)
    per_order = (flat.filter("is_successful_refund").groupBy("store", "order_name")
                 .agg(F.sum("amount").alias("s")))
    audit = jobs.order_audit(spark, medium_dir).dropDuplicates(["store", "order_name"])
    j = audit.join(per_order, ["store", "order_name"], "left").withColumn("s", F.coalesce("s", F.lit(0)))
    copies = jobs.order_audit(spark, medium_dir).groupBy("store", "order_name").count()
    j = j.join(copies, ["store", "order_name"])
    assert j.filter(F.col("s") != F.col("refund_amount") * F.col("count")).count() == 0


def test_refunded_units_agree_with_line_audit(spark, medium_dir):
    by_line = jobs.refunded_units_by_line(spark, medium_dir).filter("matches_line")
    lines = jobs.line_audit(spark, medium_dir).select("store", "order_name", "line_item_id",
                                                      F.col("refunded_quantity").alias("la"))
    j = by_line.join(lines, (by_line.store == lines.store) & (by_line.order_name == lines.order_name)
                     & by_line.line_item_id.eqNullSafe(lines.line_item_id))
    assert j.count() > 0
    assert j.filter(F.col("refunded_quantity") != F.col("la")).count() == 0


def test_window_filter_inside_rows_are_the_audited_rows(spark, medium_dir):
    inside = jobs.reporting_window_filter(spark, medium_dir).filter("position = 'inside'").count()
    assert inside == jobs.order_audit(spark, medium_dir).count()


def test_week_shift_rows_lie_near_a_local_monday(spark, medium_dir):
    rows = jobs.utc_local_week_shift(spark, medium_dir).collect()
    assert rows
    for r in rows:
        hours = (pd.Timestamp(r.created_at_paris) - pd.Timestamp(r.week)).total_seconds() / 3600
        assert 0 <= hours < 24 * 7
        assert hours <= 14 or 24 * 7 - hours <= 14
        assert r.week != r.utc_week
