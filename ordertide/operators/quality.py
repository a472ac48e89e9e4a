"""Data-quality reports over current order documents.

They explain the numbers in the weekly reports: which money texts read as
zero, which refund transactions count, which refund lines match no line,
and which documents carry problems worth fixing at the source. Per-document
checks are array expressions inside the row; only small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import money_state, parse_money, parse_quantity, trimmed
from ordertide.functions.refunds import (is_successful_refund, refund_lines, refunded_units_for,
                                         transactions)
from ordertide.functions.timefmt import parse_instant
from ordertide.operators.common import conform
from ordertide.operators.documents import store_windows, window_position
from ordertide.operators.facts import ORDER_MONEY

ORDER_MONEY_FIELDS = [src for _, src in ORDER_MONEY]


def refund_transactions_flat(current_docs: DataFrame) -> DataFrame:
    """One row per transaction of every refund of current in-window documents.

    ``current_docs`` is :func:`ordertide.operators.facts.current_orders` kept
    with ``refunds``. Copies of a document repeat their transactions.
    """
    r = current_docs.select("store", "order_name", "order_id", "week",
                            F.posexplode("refunds").alias("refund_index", "refund"))
    t = r.select("store", "order_name", "order_id", "week", "refund_index",
                 F.posexplode(F.col("refund")["transactions"]).alias("transaction_index", "tx"))
    out = t.select("store", "order_name", "order_id", "week", "refund_index", "transaction_index",
                   F.col("tx")["kind"].alias("kind"), F.col("tx")["status"].alias("status"),
                   parse_money(F.col("tx")["amount"]).alias("amount"),
                   is_successful_refund(F.col("tx")).alias("is_successful_refund"))
    return conform(out, """store string, order_name string, order_id bigint, week date, refund_index int,
        transaction_index int, kind string, status string, amount decimal(18,4),
        is_successful_refund boolean""")


def refund_transaction_mix(transactions_flat: DataFrame) -> DataFrame:
    """Weekly refund transactions by normalised kind and status, and how many count as refunds."""
    norm = transactions_flat.withColumn("kind_norm", F.lower(trimmed("kind"))).withColumn(
        "status_norm", F.lower(trimmed("status")))
    agg = norm.groupBy("store", "week", "kind_norm", "status_norm").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"),
        F.count_if("is_successful_refund").alias("counted_as_refund"))
    return conform(agg, """store string, week date, kind_norm string, status_norm string,
        transactions bigint, amount decimal(28,4), counted_as_refund bigint""")


def refunded_units_by_line(current_docs: DataFrame) -> DataFrame:
    """Refunded units per order and line id across all refunds, and whether the id is on the order.

    ``current_docs`` is kept with ``line_items`` and ``refunds``; identical
    copies of a document count once. Matching is done inside each order row,
    so only one small row per refund line is shuffled.
    """
    docs = current_docs.dropDuplicates(["store", "name", "sync_id"])
    rl = docs.select("store", "order_name", "line_items",
                     F.explode(refund_lines("refunds")).alias("rl"))
    lid = F.col("rl")["line_item_id"]
    matching = F.filter(F.coalesce(F.col("line_items"), F.array()), lambda li: li["id"].eqNullSafe(lid))
    rows = rl.select("store", "order_name", lid.alias("line_item_id"),
                     parse_quantity(F.col("rl")["quantity"]).alias("qty"),
                     (F.size(matching) > 0).alias("matches_line"),
                     F.aggregate(matching, F.lit(0).cast("bigint"),
                                 lambda acc, li: acc + parse_quantity(li["quantity"])).alias("sold"))
    agg = rows.groupBy("store", "order_name", "line_item_id").agg(
        F.sum("qty").alias("refunded_quantity"), F.count(F.lit(1)).alias("refund_line_rows"),
        F.max("matches_line").alias("matches_line"), F.max("sold").alias("sold_quantity"))
    return conform(agg, """store string, order_name string, line_item_id bigint, refunded_quantity bigint,
        refund_line_rows int, matches_line boolean, sold_quantity bigint""")


def _money_values() -> Column:
    """Array of (field, text) for every money value of one document row."""
    order = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ORDER_MONEY_FIELDS]
    order.append(F.struct(F.lit("shipping").alias("field"),
                          F.col("total_shipping_price_set")["shop_money"]["amount"].alias("value")))
    lines = F.coalesce(F.col("line_items"), F.array())
    line_vals = F.flatten(F.transform(lines, lambda li: F.array(
        F.struct(F.lit("line_price").alias("field"), li["price"].alias("value")),
        F.struct(F.lit("line_total_discount").alias("field"), li["total_discount"].alias("value")))))
    tx_vals = F.transform(transactions("refunds"),
                          lambda t: F.struct(F.lit("transaction_amount").alias("field"),
                                             t["amount"].alias("value")))
    return F.concat(F.array(*order), line_vals, tx_vals)


def money_parse_audit(current_docs: DataFrame) -> DataFrame:
    """Per store and money field: values, missing, unparsable and parsed counts.

    ``current_docs`` are the in-window current documents (copies included)
    kept with the raw money fields, ``line_items`` and ``refunds``.
    """
    vals = current_docs.select("store", F.explode(_money_values()).alias("v"))
    st = vals.select("store", F.col("v")["field"].alias("field"), money_state(F.col("v")["value"]).alias("s"))
    agg = st.groupBy("store", "field").agg(
        F.count(F.lit(1)).alias("values"), F.count_if(F.col("s") == "missing").alias("missing"),
        F.count_if(F.col("s") == "unparsable").alias("unparsable"))
    out = agg.withColumn("parsed", F.col("values") - F.col("missing") - F.col("unparsable"))
    return conform(out, "store string, field string, values bigint, missing bigint, unparsable bigint, parsed bigint")


def document_issues() -> Column:
    """Sorted distinct issue codes of one document row with window bounds attached."""
    lines = F.coalesce(F.col("line_items"), F.array())
    rls = refund_lines("refunds")
    money_texts = [F.col(f) for f in ORDER_MONEY_FIELDS] + [
        F.col("total_shipping_price_set")["shop_money"]["amount"]]
    order_bad = F.lit(False)
    for m in money_texts:
        order_bad = order_bad | (money_state(m) == "unparsable")
    line_bad = F.exists(lines, lambda li: (money_state(li["price"]) == "unparsable")
                        | (money_state(li["total_discount"]) == "unparsable"))
    tx_bad = F.exists(transactions("refunds"), lambda t: money_state(t["amount"]) == "unparsable")
    pos = window_position()
    checks = [
        ("bad_created_at", F.col("created_utc").isNull()),
        ("outside_window", pos.isin("before", "after")),
        ("null_id", F.col("id").isNull()),
        ("null_currency", F.col("currency").isNull()),
        ("unparsable_money", order_bad | line_bad | tx_bad),
        ("no_lines", F.coalesce(F.size(F.col("line_items")) == 0, F.lit(True))),
        ("null_line_id", F.exists(lines, lambda li: li["id"].isNull())),
        ("zero_quantity_line", F.exists(lines, lambda li: parse_quantity(li["quantity"]) == 0)),
        ("orphan_refund_line", F.exists(rls, lambda rl: ~F.exists(
            lines, lambda li: li["id"].eqNullSafe(rl["line_item_id"])))),
        ("over_refund", F.exists(lines, lambda li: refunded_units_for(li["id"], rls)
                                 > parse_quantity(li["quantity"]))),
        ("blank_cancelled_at", F.coalesce(F.col("cancelled_at") == "", F.lit(False))),
    ]
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(codes)))


def with_issues(docs: DataFrame, configs: DataFrame) -> DataFrame:
    """``docs`` with ``issues``, the codes of the problems in each; a store without a configuration has no window."""
    checked = docs.join(store_windows(configs), "store", "left").withColumn("created_utc", parse_instant("created_at"))
    return checked.select(*[docs[c] for c in docs.columns], document_issues().alias("issues"))


def order_document_validation(current_docs: DataFrame, configs: DataFrame) -> DataFrame:
    """Current documents (in or out of the window) with at least one issue, and their codes.

    ``current_docs`` are raw landed documents of each order's largest sync;
    identical copies count once.
    """
    docs = with_issues(current_docs.dropDuplicates(["store", "name", "sync_id"]), configs)
    out = docs.select("store", "name", F.col("id").alias("order_id"), "sync_id", "issues").withColumn("issue_count", F.size("issues")).filter(F.col("issue_count") > 0)
    return conform(out, """store string, name string, order_id bigint, sync_id bigint,
        issues array<string>, issue_count int""")
