"""The one-pass reconciliation equals the one from separately built tables."""

from __future__ import annotations

import golden

from ordertide.operators import facts, reports
from ordertide.plans import jobs
from ordertide.sources import tables


def _same(a, b):
    return a.schema.simpleString() == b.schema.simpleString() and a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def _both(docs, configs):
    current = facts.current_orders(docs, configs, with_lines=True)
    separate = reports.weekly_reconciliation(reports.weekly_summary(facts.order_audit(docs, configs)), reports.weekly_line_totals(facts.line_audit(docs, configs)))
    return reports.orders_reconciliation(facts.with_line_sums(current)), separate


def test_one_pass_gives_the_same_rows(spark, medium_dir):
    assert _same(*_both(golden.documents(spark), golden.configs(spark)))
    assert _same(*_both(tables.shop_orders(spark, medium_dir), tables.store_configs(spark, medium_dir)))


def test_breakdown_adds_up_to_the_gap(spark, medium_dir):
    gaps = {(r.store, r.week, r.currency): r.difference_current_total_vs_sku_net for r in jobs.weekly_reconciliation(spark, medium_dir).collect()}
    parts = jobs.reconciliation_gap_breakdown(spark, medium_dir).collect()
    assert {(r.store, r.week, r.currency): r.difference_current_total_vs_sku_net for r in parts} == gaps
    assert all(r.shipping + r.current_tax + r.residual == r.difference_current_total_vs_sku_net for r in parts)
