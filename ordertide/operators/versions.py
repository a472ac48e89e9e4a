"""Versions, copies and completeness of landed order documents.

An order lands again in a later sync when it changes, and overlapping pages
land exact copies within one sync. These operators pick current versions,
list copies and changes, and check that order numbers have no holes. Every
group is keyed by order, or aggregated before anything is keyed by store, so
a store holding a large share of the orders never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.refunds import refund_amount
from ordertide.functions.timefmt import parse_instant
from ordertide.operators.common import conform
from ordertide.schema import DOCUMENT_COLUMNS


def _choice_key() -> Column:
    """Ordering of copies within one sync: later fetch, then larger page id, then earlier position."""
    return F.struct(F.col("fetched_at"), F.coalesce(F.col("page_id"), F.lit(-(2 ** 63)).cast("bigint")),
                    (-F.coalesce(F.col("order_index"), F.lit(0))).alias("neg_index"))


def current_values(landed: DataFrame, *columns: str) -> DataFrame:
    """``sync_id`` and the named columns of each order's current version: of its largest sync the copy fetched last."""
    best = F.max_by(F.struct("sync_id", *columns), F.struct("sync_id", _choice_key()))
    return landed.groupBy("store", "name").agg(best.alias("best")).select("store", "name", "best.*")


def order_version_merge(landed: DataFrame) -> DataFrame:
    """Current version per store and order name, with where it came from and how many copies exist.

    Copies are first summed up per sync, so nothing but a few narrow columns is shuffled.
    """
    shown = F.struct("id", "source", "fetched_at", "created_at")
    per_sync = landed.groupBy("store", "name", "sync_id").agg(F.max_by(shown, _choice_key()).alias("doc"), F.count(F.lit(1)).alias("copies"))
    out = per_sync.groupBy("store", "name").agg(
        F.max_by(F.struct("sync_id", "doc"), F.col("sync_id")).alias("best"), F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"))
    return conform(out.select("store", "name", "best.sync_id", "best.doc.*", "versions", "copies").withColumnRenamed("id", "order_id"),
                   """store string, name string, order_id bigint, sync_id bigint, source string,
        fetched_at timestamp, created_at string, versions int, copies int""")


def current_documents(landed: DataFrame) -> DataFrame:
    """One full document per store and name, in landed layout; merging the result with older rows again gives it back."""
    return current_values(landed, *[c for c in landed.columns if c not in ("store", "name", "sync_id")]).select(*landed.columns)


def duplicate_order_rows(landed: DataFrame) -> DataFrame:
    """(store, name, sync_id) landed more than once over the landed table and decoded pages."""
    agg = landed.groupBy("store", "name", "sync_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("source") == "order_pages").alias("in_pages"))
    return conform(agg.filter(F.col("copies") > 1),
                   "store string, name string, sync_id bigint, copies bigint, in_pages boolean")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def order_version_changes(shop_orders: DataFrame) -> DataFrame:
    """What changed between consecutive versions of orders landed in several syncs."""
    v = shop_orders.dropDuplicates(["store", "name", "sync_id"]).select(
        "store", "name", "sync_id", "financial_status", "cancelled_at", "current_total_price",
        F.coalesce(F.size("refunds"), F.lit(0)).alias("refund_count"),
        refund_amount("refunds").alias("refund_amount"),
        F.coalesce(F.size("line_items"), F.lit(0)).alias("line_count"))
    w = Window.partitionBy("store", "name").orderBy("sync_id")
    prev = {c: F.lag(c).over(w) for c in ["sync_id", "financial_status", "cancelled_at",
                                          "current_total_price", "refund_count", "refund_amount",
                                          "line_count"]}
    p = v.select("*", *[e.alias(f"prev_{c}") for c, e in prev.items()]).filter(F.col("prev_sync_id").isNotNull())
    out = p.select(
        "store", "name", F.col("prev_sync_id").alias("from_sync_id"), F.col("sync_id").alias("to_sync_id"),
        _differs(F.col("financial_status"), F.col("prev_financial_status")).alias("status_changed"),
        _differs(F.col("cancelled_at"), F.col("prev_cancelled_at")).alias("cancelled_changed"),
        _differs(F.col("current_total_price"), F.col("prev_current_total_price")).alias("current_total_changed"),
        F.col("prev_refund_count").alias("refund_count_before"), F.col("refund_count").alias("refund_count_after"),
        (F.col("refund_amount") - F.col("prev_refund_amount")).alias("refund_amount_delta"),
        (F.col("line_count") != F.col("prev_line_count")).alias("lines_changed"))
    return conform(out, """store string, name string, from_sync_id bigint, to_sync_id bigint,
        status_changed boolean, cancelled_changed boolean, current_total_changed boolean,
        refund_count_before int, refund_count_after int, refund_amount_delta decimal(18,4),
        lines_changed boolean""")


def store_landing_inventory(shop_orders: DataFrame, configs: DataFrame) -> DataFrame:
    """Rows, orders, versions, repeats, null ids, syncs and fetch span per store."""
    pairs = shop_orders.groupBy("store", "name", "sync_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    per_order = pairs.groupBy("store", "name").agg(F.count(F.lit(1)).alias("syncs"))
    by_orders = per_order.groupBy("store").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("syncs") >= 2).alias("versioned_orders"))
    by_pairs = pairs.groupBy("store").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("pairs"), F.sum("null_ids").alias("null_id_rows"),
        F.count_distinct("sync_id").alias("syncs"), F.min("first").alias("first_fetched_at"),
        F.max("last").alias("last_fetched_at"))
    stats = by_pairs.join(by_orders, "store")
    cfg = configs.select("store", F.lit(True).alias("in_configs"))
    j = stats.join(cfg, "store", "full")
    out = j.select("store", F.coalesce(F.col("in_configs"), F.lit(False)).alias("in_configs"),
                   _zero_if_null("rows"), _zero_if_null("orders"), _zero_if_null("versioned_orders"),
                   (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("pairs"), F.lit(0))).alias("repeated_rows"),
                   _zero_if_null("null_id_rows"), _zero_if_null("syncs"), "first_fetched_at", "last_fetched_at")
    return conform(out, """store string, in_configs boolean, rows bigint, orders bigint,
        versioned_orders bigint, repeated_rows bigint, null_id_rows bigint, syncs bigint,
        first_fetched_at timestamp, last_fetched_at timestamp""")


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).alias(c)


def sync_starts(slices: DataFrame) -> DataFrame:
    """Start of every sync (its least ``started_at``) for each store that has slices in it."""
    starts = slices.groupBy("sync_id").agg(F.min("started_at").alias("sync_start"))
    store_syncs = slices.select("store", "sync_id").distinct()
    return store_syncs.join(starts, "sync_id").filter(F.col("sync_start").isNotNull())


def late_landed_orders(shop_orders: DataFrame, slices: DataFrame) -> DataFrame:
    """Orders that first landed in a later sync than the first sync started after their creation."""
    first = shop_orders.groupBy("store", "name").agg(
        F.min_by(F.struct("sync_id", "created_at"), "sync_id").alias("f"))
    first = first.select("store", "name", F.col("f")["sync_id"].alias("first_sync_id"),
                         parse_instant(F.col("f")["created_at"]).alias("created_utc"))
    fetched = (shop_orders.groupBy("store", "name", "sync_id").agg(F.min("fetched_at").alias("first_fetched_at"))
               .withColumnRenamed("sync_id", "first_sync_id"))
    first = first.join(fetched, ["store", "name", "first_sync_id"])
    syncs = sync_starts(slices).withColumnRenamed("sync_id", "cand_sync_id")
    cand = first.join(syncs, (first["store"] == syncs["store"]) & (syncs["sync_start"] > first["created_utc"]),
                      "left").drop(syncs["store"])
    exp = cand.groupBy("store", "name", "first_sync_id", "created_utc", "first_fetched_at").agg(
        F.min("cand_sync_id").alias("expected_sync_id"))
    late = exp.filter(F.col("expected_sync_id").isNotNull() & (F.col("first_sync_id") > F.col("expected_sync_id")))
    lag = F.floor((F.unix_micros("first_fetched_at") - F.unix_micros("created_utc")) / F.lit(86_400_000_000))
    out = late.withColumn("lag_days", lag.cast("int"))
    return conform(out, """store string, name string, created_utc timestamp, expected_sync_id bigint,
        first_sync_id bigint, first_fetched_at timestamp, lag_days int""")


def order_number_gaps(names: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Missing ranges of order numbers per store between consecutive present numbers.

    Numbers are cut into buckets of ``bucket_size``: gaps inside a bucket come
    from a window over that bucket only, and gaps across buckets from a
    window over per-bucket minima and maxima, so no task ever holds all of a
    store's numbers. A name of more digits than 64 bits hold is no order
    number; it neither fills nor opens a gap.
    """
    nums = (names.filter(F.col("name").rlike("^#[0-9]+$"))
            .select("store", F.regexp_replace("name", "^#", "").try_cast("bigint").alias("n"))
            .filter(F.col("n").isNotNull()).distinct()
            .withColumn("bucket", F.floor(F.col("n") / F.lit(bucket_size))))
    w_in = Window.partitionBy("store", "bucket").orderBy("n")
    inner = nums.withColumn("prev", F.lag("n").over(w_in)).filter(F.col("n") > F.col("prev") + 1)
    inner = inner.select("store", "prev", "n")
    edges = nums.groupBy("store", "bucket").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    w_b = Window.partitionBy("store").orderBy("bucket")
    across = (edges.withColumn("prev", F.lag("hi").over(w_b)).filter(F.col("lo") > F.col("prev") + 1)
              .select("store", "prev", F.col("lo").alias("n")))
    gaps = inner.unionByName(across)
    out = gaps.select("store", (F.col("prev") + 1).alias("gap_from"), (F.col("n") - 1).alias("gap_to"),
                      (F.col("n") - F.col("prev") - 1).alias("missing"))
    return conform(out, "store string, gap_from bigint, gap_to bigint, missing bigint")
