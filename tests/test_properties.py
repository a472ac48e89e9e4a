"""Laws of the fact tables and reports on random made-up order documents."""

from __future__ import annotations

import json

import golden
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.operators import facts, reports

MONEY = st.one_of(st.none(), st.sampled_from(["", "abc", "1,50", "nan", " 12.50 ", "1e3", "-0.00"]),
                  st.decimals(min_value=-50, max_value=500, places=2, allow_nan=False).map(str))
QTY = st.one_of(st.none(), st.sampled_from(["", "0", "2.0"]), st.integers(0, 9).map(str))
LINE_ID = st.one_of(st.none(), st.integers(1, 6))

LINE = st.fixed_dictionaries({"id": LINE_ID, "sku": st.sampled_from([None, "", "A", "a", "B "]),
                              "title": st.sampled_from([None, "Tee", "Cap"]), "quantity": QTY,
                              "price": MONEY, "total_discount": MONEY})
TX = st.fixed_dictionaries({"kind": st.sampled_from([None, "refund", "REFUND", "void"]),
                            "status": st.sampled_from([None, "success", "Success", "success ", "failure"]),
                            "amount": MONEY})
REFUND = st.fixed_dictionaries({"transactions": st.one_of(st.none(), st.lists(TX, max_size=3)),
                                "refund_line_items": st.one_of(st.none(), st.lists(
                                    st.fixed_dictionaries({"line_item_id": LINE_ID, "quantity": QTY}), max_size=3))})
ORDER = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.integers(1, 40)),
    "name": st.integers(1, 40).map(lambda n: f"#{n}"),
    "created_at": st.sampled_from(["2025-01-05T23:30:00Z", "2025-03-30T22:30:00Z", "2025-06-01T10:00:00+02:00",
                                   "2025-10-26T22:30:00Z", "2025-12-31T23:59:59", "2026-02-01T08:15:00.250Z"]),
    "cancelled_at": st.sampled_from([None, "", "2025-07-01T00:00:00Z"]),
    "currency": st.sampled_from([None, "EUR", "eur", "USD"]),
    "total_price": MONEY, "current_total_price": MONEY,
    "line_items": st.one_of(st.none(), st.lists(LINE, max_size=4)),
    "refunds": st.one_of(st.none(), st.lists(REFUND, max_size=2)),
})


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ORDER, min_size=1, max_size=12), st.integers(1, 3))
def test_report_laws(spark, orders, sync):
    text = "\n".join(json.dumps(o) for o in orders)
    docs = golden.documents(spark, text=text, sync_id=sync)
    cfg = golden.configs(spark)
    oa = facts.order_audit(docs, cfg)
    la = facts.line_audit(docs, cfg)
    assert oa.filter("net_items < 0").count() == 0 and la.filter("net_quantity < 0").count() == 0

    # Each document row's unit total is the sum of its lines' units.
    per_order = la.groupBy("order_name").agg(F.sum("gross_quantity").alias("q"))
    items = oa.groupBy("order_name").agg(F.sum("gross_items").alias("g"), F.count(F.lit(1)).alias("n"))
    j = items.join(per_order, "order_name", "left").fillna(0, ["q"])
    assert j.filter(F.col("g") != F.col("q")).count() == 0

    summary = reports.weekly_summary(oa, sort=False)
    totals = reports.weekly_line_totals(la)
    rec = reports.weekly_reconciliation(summary, totals, sort=False)
    keys = ["store", "week", "currency"]
    assert sorted(map(tuple, rec.select(*keys).collect()), key=repr) == \
        sorted(map(tuple, summary.select(*keys).collect()), key=repr)

    # SKU rows add up to the weekly line totals.
    sku = reports.sku_weekly_detail(la, sort=False).groupBy(*keys).agg(
        F.sum("estimated_net_line_sales").alias("e"), F.sum("discounted_line_sales").alias("d"))
    a = sorted(((r.store, r.week, r.currency, r.e, r.d) for r in sku.collect()), key=repr)
    b = sorted(((r.store, r.week, r.currency, r.sku_estimated_net_line_sales, r.sku_discounted_line_sales)
                for r in totals.collect()), key=repr)
    assert a == b

    # Spreading the documents differently changes nothing.
    again = reports.weekly_summary(facts.order_audit(docs.repartition(5), cfg), sort=False)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, summary.collect()), key=repr)
