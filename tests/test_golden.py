from __future__ import annotations

import datetime as dt
from decimal import Decimal

import golden
from ordertide import schema
from ordertide.operators import facts, reports
from ordertide.schema import ddl_fields


def _d(s):
    return None if s is None else Decimal(s)


def _day(s):
    return dt.date.fromisoformat(s)


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _published(ddl):
    return [(n, t.replace(" ", "")) for n, t in ddl_fields(ddl)]


def test_order_audit_golden(spark):
    out = facts.order_audit(golden.documents(spark), golden.configs(spark))
    assert _types(out) == _published(schema.ORDER_AUDIT)
    rows = {r.order_name: r for r in out.collect()}
    assert set(rows) == set(golden.ORDER_AUDIT)
    for name, exp in golden.ORDER_AUDIT.items():
        r = rows[name]
        got = (str(r.week), r.created_at_paris, r.is_cancelled, r.is_fully_refunded,
               r.is_zero_current_total, r.is_net_order, r.shipping_amount, r.refund_amount,
               r.gross_items, r.refunded_items, r.net_items)
        want = exp[:6] + (_d(exp[6]), _d(exp[7])) + exp[8:]
        assert got == want, name
    assert rows["#9"].order_id is None
    assert rows["#7"].gross_total == 0 and rows["#7"].current_total == 0


def test_line_audit_golden(spark):
    out = facts.line_audit(golden.documents(spark), golden.configs(spark))
    assert _types(out) == _published(schema.LINE_AUDIT)
    got = sorted(((r.order_name, r.line_item_id, r.gross_quantity, r.refunded_quantity,
                   r.net_quantity, r.gross_line_sales, r.discounted_line_sales,
                   r.estimated_net_line_sales) for r in out.collect()),
                 key=lambda t: (t[0], t[1] or 0))
    want = sorted(((o, i, g, rq, n, _d(a), _d(b), _d(c)) for o, i, g, rq, n, a, b, c in golden.LINE_AUDIT),
                  key=lambda t: (t[0], t[1] or 0))
    assert got == want
    seven = {r.line_item_id: r for r in out.filter("order_name = '#7'").collect()}
    assert (seven[71].sku, seven[71].product_title, seven[71].variant_title) == ("", "", "")


def test_weekly_summary_golden_in_order(spark):
    oa = facts.order_audit(golden.documents(spark), golden.configs(spark))
    out = reports.weekly_summary(oa)
    assert _types(out) == _published(schema.WEEKLY_SUMMARY)
    got = [tuple(r)[1:] for r in out.collect()]
    want = [(_day(w), c, *counts, _d(a), _d(b), _d(x), *items)
            for w, c, *rest in golden.WEEKLY_SUMMARY
            for counts, (a, b, x), items in [(rest[:5], rest[5:8], rest[8:])]]
    assert got == want


def test_sku_weekly_detail_golden_in_order(spark):
    la = facts.line_audit(golden.documents(spark), golden.configs(spark))
    out = reports.sku_weekly_detail(la)
    assert _types(out) == _published(schema.SKU_WEEKLY_DETAIL)
    got = [tuple(r)[1:] for r in out.collect()]
    want = [(_day(w), c, s, t, v, n, g, rq, nq, _d(a), _d(b), _d(e))
            for w, c, s, t, v, n, g, rq, nq, a, b, e in golden.SKU_WEEKLY_DETAIL]
    assert got == want


def test_reconciliation_golden_in_order(spark):
    docs, cfg = golden.documents(spark), golden.configs(spark)
    summary = reports.weekly_summary(facts.order_audit(docs, cfg), sort=False)
    out = reports.weekly_reconciliation(summary, reports.weekly_line_totals(facts.line_audit(docs, cfg)))
    assert _types(out) == _published(schema.WEEKLY_RECONCILIATION)
    rows = out.collect()
    got = [(r.week, r.currency, r.sku_estimated_net_line_sales, r.sku_discounted_line_sales,
            r.difference_current_total_vs_sku_net) for r in rows]
    want = [(_day(w), c, _d(a), _d(b), _d(x)) for w, c, a, b, x in golden.RECONCILIATION]
    assert got == want
    assert len({r.explanation for r in rows}) == 1 and rows[0].explanation
