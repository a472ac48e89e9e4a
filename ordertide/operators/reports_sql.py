"""The core reports restated as plain SQL over flat tables, for DuckDB.

These queries compute the same tables as :mod:`ordertide.operators.facts`
and :mod:`ordertide.operators.reports` from the views ``shop_orders`` and
``store_configs``, written independently in another engine's SQL so the two
can check each other. Prorated amounts are computed in integer millionths,
rounded half away from zero, since DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from ordertide.operators.reports import EXPLANATION

_MONEY = "coalesce(try_cast(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,4)), 0::DECIMAL(18,4))"
_QTY = ("coalesce(try_cast(trunc(try_cast(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,6))) "
        "AS BIGINT), 0)")


def _money(x: str) -> str:
    return _MONEY.format(x=x)


def _qty(x: str) -> str:
    return _QTY.format(x=x)


# Current in-window documents with their typed order-level columns.
CURRENT_ORDERS_SQL = f"""
WITH cfg AS (
  SELECT store, reporting_tz AS tz,
         timezone(reporting_tz, CAST(window_start_local AS TIMESTAMP)) AS w_start,
         timezone(reporting_tz, CAST(window_end_local AS TIMESTAMP)) + INTERVAL 1 SECOND AS w_end
  FROM store_configs
),
cur AS (
  SELECT * FROM (
    SELECT *, max(sync_id) OVER (PARTITION BY store, name) AS latest FROM shop_orders
  ) WHERE sync_id = latest
),
docs AS (
  SELECT d.*, c.tz, c.w_start, c.w_end,
         try_cast(CASE WHEN regexp_matches(d.created_at,
                    '[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.,][0-9]+)?)?\\s*(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$')
                  THEN d.created_at ELSE d.created_at || 'Z' END AS TIMESTAMPTZ) AS created_utc
  FROM cur d JOIN cfg c USING (store)
),
inwin AS (
  SELECT *, timezone(tz, created_utc) AS local_ts,
         flatten(list_transform(refunds, lambda r: r.refund_line_items)) AS refund_lines
  FROM docs WHERE created_utc >= w_start AND created_utc < w_end
),
typed AS (
  SELECT store, name, sync_id, line_items, refund_lines,
    CAST(date_trunc('week', local_ts) AS DATE) AS week,
    strftime(local_ts, '%Y-%m-%d %H:%M:%S') AS created_at_paris,
    name AS order_name, id AS order_id, financial_status, cancelled_at, currency,
    {_money('total_price')} AS gross_total,
    {_money('current_total_price')} AS current_total,
    {_money('subtotal_price')} AS subtotal_price,
    {_money('current_subtotal_price')} AS current_subtotal_price,
    {_money('total_discounts')} AS total_discounts,
    {_money('current_total_discounts')} AS current_total_discounts,
    {_money('total_shipping_price_set.shop_money.amount')} AS shipping_amount,
    {_money('total_tax')} AS total_tax,
    {_money('current_total_tax')} AS current_total_tax,
    CAST(coalesce(list_sum(list_transform(
      list_filter(flatten(list_transform(refunds, lambda r: r.transactions)),
                  lambda t: coalesce(lower(t.kind) = 'refund' AND lower(t.status) = 'success', false)),
      lambda t: {_money('t.amount')})), 0) AS DECIMAL(18,4)) AS refund_amount,
    CAST(coalesce(list_sum(list_transform(line_items, lambda li: {_qty('li.quantity')})), 0) AS BIGINT) AS gross_items,
    CAST(coalesce(list_sum(list_transform(refund_lines, lambda rl: {_qty('rl.quantity')})), 0) AS BIGINT)
      AS refunded_items
  FROM inwin
),
flagged AS (
  SELECT *,
    coalesce(cancelled_at, '') <> '' AS is_cancelled,
    gross_total > 0 AND refund_amount >= gross_total AS is_fully_refunded,
    current_total <= 0 AS is_zero_current_total,
    greatest(gross_items - refunded_items, 0) AS net_items
  FROM typed
)
SELECT *, NOT (is_cancelled OR is_fully_refunded OR is_zero_current_total) AS is_net_order FROM flagged
"""

ORDER_AUDIT_SQL = f"""
SELECT store, week, created_at_paris, order_name, order_id, financial_status, is_cancelled,
  is_fully_refunded, is_zero_current_total, is_net_order, cancelled_at, currency, gross_total,
  current_total, subtotal_price, current_subtotal_price, total_discounts, current_total_discounts,
  shipping_amount, total_tax, current_total_tax, refund_amount, gross_items, refunded_items, net_items
FROM ({CURRENT_ORDERS_SQL}) o
"""

LINE_AUDIT_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
l AS (SELECT o.*, unnest(line_items) AS li FROM o),
q AS (
  SELECT *, li.id AS line_item_id,
    {_qty('li.quantity')} AS gross_quantity,
    CAST(coalesce(list_sum(list_transform(
      list_filter(refund_lines, lambda rl: rl.line_item_id IS NOT DISTINCT FROM li.id),
      lambda rl: {_qty('rl.quantity')})), 0) AS BIGINT) AS refunded_quantity,
    {_money('li.price')} AS unit_price,
    {_money('li.total_discount')} AS line_discount
  FROM l
),
s AS (
  SELECT *, greatest(gross_quantity - refunded_quantity, 0) AS net_quantity,
    CAST(gross_quantity * unit_price AS DECIMAL(18,4)) AS gross_line_sales
  FROM q
),
d AS (SELECT *, CAST(gross_line_sales - line_discount AS DECIMAL(18,4)) AS discounted_line_sales FROM s),
p AS (
  SELECT *, CAST(discounted_line_sales * 10000 AS HUGEINT) * 100 * net_quantity AS num_millionths FROM d
)
SELECT store, week, created_at_paris, order_name, order_id, financial_status, is_cancelled,
  is_fully_refunded, is_zero_current_total, is_net_order, currency, line_item_id,
  coalesce(li.sku, '') AS sku, coalesce(li.title, '') AS product_title,
  coalesce(li.variant_title, '') AS variant_title, gross_quantity, refunded_quantity, net_quantity,
  unit_price, gross_line_sales, line_discount, discounted_line_sales,
  CASE WHEN gross_quantity > 0 THEN
    CAST(CAST(sign(num_millionths) * ((2 * abs(num_millionths) + gross_quantity) // (2 * gross_quantity))
              AS DECIMAL(38,0)) * 0.000001::DECIMAL(18,6) AS DECIMAL(18,6))
  ELSE 0::DECIMAL(18,6) END AS estimated_net_line_sales
FROM p
"""

WEEKLY_SUMMARY_SQL = f"""
SELECT store, week, currency,
  CAST(count(order_id) AS BIGINT) AS gross_orders,
  CAST(count_if(is_net_order) AS BIGINT) AS net_orders,
  CAST(count_if(is_cancelled) AS BIGINT) AS cancelled_orders,
  CAST(count_if(is_fully_refunded) AS BIGINT) AS fully_refunded_orders,
  CAST(count_if(is_zero_current_total) AS BIGINT) AS zero_current_total_orders,
  CAST(sum(gross_total) AS DECIMAL(28,4)) AS gross_sales,
  CAST(sum(current_total) AS DECIMAL(28,4)) AS current_net_sales,
  CAST(sum(refund_amount) AS DECIMAL(28,4)) AS refunds,
  CAST(sum(gross_items) AS BIGINT) AS gross_items,
  CAST(sum(refunded_items) AS BIGINT) AS refunded_items,
  CAST(sum(net_items) AS BIGINT) AS net_items
FROM ({ORDER_AUDIT_SQL}) oa
GROUP BY store, week, currency
ORDER BY store, week, currency NULLS LAST
"""

SKU_WEEKLY_DETAIL_SQL = f"""
SELECT store, week, currency, sku, product_title, variant_title,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count_containing_sku,
  CAST(sum(gross_quantity) AS BIGINT) AS gross_quantity,
  CAST(sum(refunded_quantity) AS BIGINT) AS refunded_quantity,
  CAST(sum(net_quantity) AS BIGINT) AS net_quantity,
  CAST(sum(gross_line_sales) AS DECIMAL(28,4)) AS gross_line_sales,
  CAST(sum(discounted_line_sales) AS DECIMAL(28,4)) AS discounted_line_sales,
  CAST(sum(estimated_net_line_sales) AS DECIMAL(28,6)) AS estimated_net_line_sales
FROM ({LINE_AUDIT_SQL}) la
GROUP BY store, week, currency, sku, product_title, variant_title
ORDER BY store, week, sku, currency NULLS LAST, product_title, variant_title
"""

WEEKLY_LINE_TOTALS_SQL = f"""
SELECT store, week, currency,
  CAST(sum(estimated_net_line_sales) AS DECIMAL(28,6)) AS sku_estimated_net_line_sales,
  CAST(sum(discounted_line_sales) AS DECIMAL(28,4)) AS sku_discounted_line_sales,
  CAST(count(*) AS BIGINT) AS line_rows
FROM ({LINE_AUDIT_SQL}) la
GROUP BY store, week, currency
"""

WEEKLY_RECONCILIATION_SQL = f"""
SELECT s.*,
  coalesce(l.sku_estimated_net_line_sales, 0)::DECIMAL(28,6) AS sku_estimated_net_line_sales,
  coalesce(l.sku_discounted_line_sales, 0)::DECIMAL(28,4) AS sku_discounted_line_sales,
  CAST(s.current_net_sales - coalesce(l.sku_estimated_net_line_sales, 0) AS DECIMAL(29,6))
    AS difference_current_total_vs_sku_net,
  '{EXPLANATION.replace("'", "''")}' AS explanation
FROM ({WEEKLY_SUMMARY_SQL}) s
LEFT JOIN ({WEEKLY_LINE_TOTALS_SQL}) l
  ON s.store = l.store AND s.week = l.week AND s.currency IS NOT DISTINCT FROM l.currency
ORDER BY s.store, s.week, s.currency NULLS LAST
"""

REFERENCE_SQL = {
    "order_audit": ORDER_AUDIT_SQL,
    "line_audit": LINE_AUDIT_SQL,
    "weekly_summary": WEEKLY_SUMMARY_SQL,
    "sku_weekly_detail": SKU_WEEKLY_DETAIL_SQL,
    "weekly_line_totals": WEEKLY_LINE_TOTALS_SQL,
    "weekly_reconciliation": WEEKLY_RECONCILIATION_SQL,
}

_MEASURES_SQL = """
  CAST(count(order_id) AS BIGINT) AS gross_orders,
  CAST(count_if(is_net_order) AS BIGINT) AS net_orders,
  CAST(count_if(is_cancelled) AS BIGINT) AS cancelled_orders,
  CAST(count_if(is_fully_refunded) AS BIGINT) AS fully_refunded_orders,
  CAST(count_if(is_zero_current_total) AS BIGINT) AS zero_current_total_orders,
  CAST(sum(gross_total) AS DECIMAL(28,4)) AS gross_sales,
  CAST(sum(current_total) AS DECIMAL(28,4)) AS current_net_sales,
  CAST(sum(refund_amount) AS DECIMAL(28,4)) AS refunds,
  CAST(sum(gross_items) AS BIGINT) AS gross_items,
  CAST(sum(refunded_items) AS BIGINT) AS refunded_items,
  CAST(sum(net_items) AS BIGINT) AS net_items"""

MONTHLY_SUMMARY_SQL = f"""
SELECT store, CAST(date_trunc('month', CAST(substr(created_at_paris, 1, 10) AS DATE)) AS DATE) AS month,
  currency, {_MEASURES_SQL}
FROM ({ORDER_AUDIT_SQL}) oa GROUP BY ALL
"""

DAILY_ORDER_SUMMARY_SQL = f"""
SELECT store, CAST(substr(created_at_paris, 1, 10) AS DATE) AS day, currency,
  CAST(count(*) AS BIGINT) AS orders, CAST(count_if(is_net_order) AS BIGINT) AS net_orders,
  CAST(sum(gross_total) AS DECIMAL(28,4)) AS gross_sales,
  CAST(sum(current_total) AS DECIMAL(28,4)) AS current_net_sales,
  CAST(sum(refund_amount) AS DECIMAL(28,4)) AS refunds, CAST(sum(net_items) AS BIGINT) AS net_items
FROM ({ORDER_AUDIT_SQL}) oa GROUP BY ALL
"""

ALL_STORES_WEEKLY_ROLLUP_SQL = f"""
SELECT week, currency, CAST(count(DISTINCT store) AS BIGINT) AS stores,
  CAST(sum(gross_orders) AS BIGINT) AS gross_orders, CAST(sum(net_orders) AS BIGINT) AS net_orders,
  CAST(sum(cancelled_orders) AS BIGINT) AS cancelled_orders,
  CAST(sum(fully_refunded_orders) AS BIGINT) AS fully_refunded_orders,
  CAST(sum(zero_current_total_orders) AS BIGINT) AS zero_current_total_orders,
  CAST(sum(gross_sales) AS DECIMAL(38,4)) AS gross_sales,
  CAST(sum(current_net_sales) AS DECIMAL(38,4)) AS current_net_sales,
  CAST(sum(refunds) AS DECIMAL(38,4)) AS refunds, CAST(sum(gross_items) AS BIGINT) AS gross_items,
  CAST(sum(refunded_items) AS BIGINT) AS refunded_items, CAST(sum(net_items) AS BIGINT) AS net_items
FROM ({WEEKLY_SUMMARY_SQL}) ws GROUP BY week, currency
"""

ORDER_FLAG_COMBINATIONS_SQL = f"""
SELECT store, week, is_cancelled, is_fully_refunded, is_zero_current_total,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(gross_total) AS DECIMAL(28,4)) AS gross_sales,
  CAST(sum(current_total) AS DECIMAL(28,4)) AS current_net_sales,
  CAST(sum(refund_amount) AS DECIMAL(28,4)) AS refunds
FROM ({ORDER_AUDIT_SQL}) oa GROUP BY ALL
"""

FINANCIAL_STATUS_BREAKDOWN_SQL = f"""
SELECT store, week, financial_status, CAST(count(*) AS BIGINT) AS orders,
  CAST(count_if(is_net_order) AS BIGINT) AS net_orders,
  CAST(count_if(is_fully_refunded) AS BIGINT) AS fully_refunded_orders,
  CAST(sum(gross_total) AS DECIMAL(28,4)) AS gross_sales,
  CAST(sum(current_total) AS DECIMAL(28,4)) AS current_net_sales,
  CAST(sum(refund_amount) AS DECIMAL(28,4)) AS refunds
FROM ({ORDER_AUDIT_SQL}) oa GROUP BY ALL
"""

ORDER_SIZE_HISTOGRAM_SQL = f"""
SELECT store,
  CASE WHEN gross_items < 10 THEN CAST(gross_items AS VARCHAR) WHEN gross_items < 20 THEN '10-19'
       WHEN gross_items < 50 THEN '20-49' ELSE '50+' END AS items_bucket,
  CAST(count(*) AS BIGINT) AS orders, CAST(count_if(is_net_order) AS BIGINT) AS net_orders,
  CAST(sum(gross_total) AS DECIMAL(28,4)) AS gross_sales
FROM ({ORDER_AUDIT_SQL}) oa GROUP BY ALL
"""

CURRENT_TOTAL_DRIFT_SQL = f"""
SELECT store, week, order_name, financial_status, gross_total, refund_amount, current_total,
  CAST(greatest(gross_total - refund_amount, 0) AS DECIMAL(19,4)) AS expected_current,
  CAST(current_total - greatest(gross_total - refund_amount, 0) AS DECIMAL(20,4)) AS drift
FROM ({ORDER_AUDIT_SQL}) oa WHERE current_total <> greatest(gross_total - refund_amount, 0)
"""

ORDER_TOTAL_CONSISTENCY_SQL = f"""
SELECT store, week, order_name, gross_total, subtotal_price, total_tax, shipping_amount,
  CAST(gross_total - (subtotal_price + total_tax + shipping_amount) AS DECIMAL(19,4)) AS gap
FROM ({ORDER_AUDIT_SQL}) oa WHERE gross_total <> subtotal_price + total_tax + shipping_amount
"""

OVER_REFUNDED_LINES_SQL = f"""
SELECT store, week, order_name, line_item_id, sku, gross_quantity, refunded_quantity,
  refunded_quantity - gross_quantity AS excess
FROM ({LINE_AUDIT_SQL}) la WHERE refunded_quantity > gross_quantity
"""

SKU_FIRST_LAST_WEEK_SQL = f"""
SELECT store, sku, min(week) AS first_week, max(week) AS last_week,
  CAST(count(DISTINCT week) AS BIGINT) AS weeks_sold, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(gross_quantity) AS BIGINT) AS gross_quantity
FROM ({LINE_AUDIT_SQL}) la WHERE sku <> '' GROUP BY store, sku
"""

SKU_RENAME_TIMELINE_SQL = f"""
SELECT store, sku, product_title, count(*) OVER (PARTITION BY store, sku) AS titles,
  first_week, last_week, lines
FROM (SELECT store, sku, product_title, min(week) AS first_week, max(week) AS last_week,
        CAST(count(*) AS BIGINT) AS lines
      FROM ({LINE_AUDIT_SQL}) la WHERE sku <> '' GROUP BY store, sku, product_title) t
QUALIFY count(*) OVER (PARTITION BY store, sku) >= 2
"""

REFERENCE_SQL.update({
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "daily_order_summary": DAILY_ORDER_SUMMARY_SQL,
    "all_stores_weekly_rollup": ALL_STORES_WEEKLY_ROLLUP_SQL,
    "order_flag_combinations": ORDER_FLAG_COMBINATIONS_SQL,
    "financial_status_breakdown": FINANCIAL_STATUS_BREAKDOWN_SQL,
    "order_size_histogram": ORDER_SIZE_HISTOGRAM_SQL,
    "current_total_drift": CURRENT_TOTAL_DRIFT_SQL,
    "order_total_consistency": ORDER_TOTAL_CONSISTENCY_SQL,
    "over_refunded_lines": OVER_REFUNDED_LINES_SQL,
    "sku_first_last_week": SKU_FIRST_LAST_WEEK_SQL,
    "sku_rename_timeline": SKU_RENAME_TIMELINE_SQL,
})
