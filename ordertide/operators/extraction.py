"""Audits and plans of the order extraction: slices, pages, retries and coverage.

An extraction run (a sync) fetches each store's window in time slices; each
slice is a chain of API pages linked by ``Link: <url>; rel="next"`` headers.
These operators plan slices, show what a stopped run still has to fetch,
audit responses and retries, and check that landed documents match what the
slices reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.checkpoint import reliable_checkpoint
from ordertide.functions.timefmt import parse_instant
from ordertide.operators.common import conform
from ordertide.operators.documents import current_versions, store_windows
from ordertide.sources.pages import is_json, orders_in_body

SERVER_ERRORS = [500, 502, 503, 504]
MAX_ATTEMPTS = 6
DEFAULT_RETRY_AFTER = 2.0


def latest_attempts(slices: DataFrame) -> DataFrame:
    """One row per slice (store, sync_id, slice_no): its latest attempt and how many attempts it had."""
    last = F.struct("status", "slice_start", "slice_end", "slice_run_id")
    return slices.groupBy("store", "sync_id", "slice_no").agg(
        F.max_by(last, "attempt").alias("last"), F.max("attempt").alias("last_attempt"),
        F.count(F.lit(1)).alias("attempts"))


def extract_resume_plan(slices: DataFrame) -> DataFrame:
    """Slices of each store's latest sync whose latest attempt is not ``done``."""
    latest_sync = slices.groupBy("store").agg(F.max("sync_id").alias("sync_id"))
    s = latest_attempts(slices.join(latest_sync, ["store", "sync_id"], "left_semi"))
    todo = s.filter(F.col("last")["status"] != "done")
    out = todo.select("store", "sync_id", "slice_no", F.col("last")["slice_start"].alias("slice_start"),
                      F.col("last")["slice_end"].alias("slice_end"), F.col("last")["status"].alias("last_status"),
                      "attempts", (F.col("last_attempt") + 1).alias("next_attempt"))
    return conform(out, """store string, sync_id bigint, slice_no int, slice_start timestamp,
        slice_end timestamp, last_status string, attempts int, next_attempt int""")


def sync_run_summary(slices: DataFrame) -> DataFrame:
    """Per store and sync: slices by final status, attempts, retried slices, orders and run time."""
    s = latest_attempts(slices)
    st = F.col("last")["status"]
    by_slice = s.groupBy("store", "sync_id").agg(
        F.count(F.lit(1)).alias("slices"), F.count_if(st == "done").alias("done"),
        F.count_if(st == "failed").alias("failed"), F.count_if(st == "running").alias("running"),
        F.count_if(st == "pending").alias("pending"), F.sum("attempts").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried_slices"))
    by_row = slices.groupBy("store", "sync_id").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "done", F.col("orders_fetched"))), F.lit(0)).alias("orders_fetched"),
        F.min("started_at").alias("started"), F.max("finished_at").alias("finished"))
    out = by_slice.join(by_row, ["store", "sync_id"])
    return conform(out, """store string, sync_id bigint, slices bigint, done bigint, failed bigint,
        running bigint, pending bigint, attempts bigint, retried_slices bigint, orders_fetched bigint,
        started timestamp, finished timestamp""")


def window_coverage_gaps(slices: DataFrame) -> DataFrame:
    """Maximal time ranges of each sync's span that no finished slice covers.

    Finished intervals are sorted per store and sync; a gap opens wherever an
    interval starts after the furthest end seen so far.
    """
    span = slices.groupBy("store", "sync_id").agg(F.min("slice_start").alias("span_start"),
                                                  F.max("slice_end").alias("span_end"))
    done = latest_attempts(slices).filter(F.col("last")["status"] == "done").select(
        "store", "sync_id", F.col("last")["slice_start"].alias("s"), F.col("last")["slice_end"].alias("e"))
    w = Window.partitionBy("store", "sync_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    inner = (done.withColumn("reach", F.max("e").over(w)).filter(F.col("s") > F.col("reach"))
             .select("store", "sync_id", F.col("reach").alias("gap_start"), F.col("s").alias("gap_end")))
    ext = done.groupBy("store", "sync_id").agg(F.min("s").alias("first_s"), F.max("e").alias("last_e"))
    j = span.join(ext, ["store", "sync_id"], "left")
    lead = j.select("store", "sync_id", F.col("span_start").alias("gap_start"),
                    F.coalesce(F.col("first_s"), F.col("span_end")).alias("gap_end"))
    trail = j.filter(F.col("last_e").isNotNull()).select(
        "store", "sync_id", F.col("last_e").alias("gap_start"), F.col("span_end").alias("gap_end"))
    gaps = inner.unionByName(lead).unionByName(trail).filter(F.col("gap_end") > F.col("gap_start"))
    secs = F.floor((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000))
    return conform(gaps.withColumn("gap_seconds", secs), """store string, sync_id bigint,
        gap_start timestamp, gap_end timestamp, gap_seconds bigint""")


def api_response_audit(pages: DataFrame) -> DataFrame:
    """Per store and sync: responses by outcome, distinct URLs and URLs never fetched successfully."""
    status = F.col("http_status")
    ok = status == 200
    per_url = pages.groupBy("store", "sync_id", "request_url").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(ok).alias("ok"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status.isin(SERVER_ERRORS)).alias("server_errors"),
        F.count_if((status >= 400) & (status != 429) & ~status.isin(SERVER_ERRORS)).alias("other_errors"),
        F.count_if(ok & ~F.coalesce(is_json(F.col("body")), F.lit(False))).alias("invalid_bodies"),
        F.max("attempt").alias("max_attempt"))
    agg = per_url.groupBy("store", "sync_id").agg(
        *[F.sum(c).alias(c) for c in ["responses", "ok", "rate_limited", "server_errors", "other_errors",
                                      "invalid_bodies"]],
        F.count(F.lit(1)).alias("urls"), F.count_if(F.col("ok") == 0).alias("urls_never_ok"),
        F.max("max_attempt").alias("max_attempt"))
    return conform(agg, """store string, sync_id bigint, responses bigint, ok bigint, rate_limited bigint,
        server_errors bigint, other_errors bigint, urls bigint, urls_never_ok bigint,
        invalid_bodies bigint, max_attempt int""")


def retry_wait(status: Column, attempt: Column, retry_after: Column) -> Column:
    """Seconds to wait before the next attempt, or null when the failure is fatal.

    429 waits ``Retry-After`` (fractions allowed; 2 s when missing or
    unreadable); 500, 502, 503 and 504 wait ``2 ** (attempt - 1)`` seconds;
    any other status, and any failure on the last allowed attempt, is fatal.
    """
    ra = F.regexp_replace(retry_after, r"^\s+|\s+$", "").try_cast("double")
    ra_ok = ra.isNotNull() & ~F.isnan(ra) & (ra >= 0) & (ra < F.lit(float("inf")))
    rate = F.when(ra_ok, ra).otherwise(F.lit(DEFAULT_RETRY_AFTER))
    backoff = F.pow(F.lit(2.0), (attempt - 1).cast("double"))
    return (F.when(attempt >= MAX_ATTEMPTS, F.lit(None).cast("double"))
            .when(status == 429, rate)
            .when(status.isin(SERVER_ERRORS), backoff))


def retry_wait_schedule(pages: DataFrame) -> DataFrame:
    """Every failed response with its required wait, whether it is fatal, and whether a retry was seen."""
    failed = pages.filter(F.col("http_status") != 200)
    wait = retry_wait(F.col("http_status"), F.col("attempt"), F.col("retry_after"))
    failed = failed.withColumn("wait_seconds", wait).withColumn("fatal", F.col("wait_seconds").isNull())
    seen = pages.select("store", "sync_id", "request_url", (F.col("attempt") - 1).alias("attempt"),
                        F.lit(True).alias("next_attempt_seen")).distinct()
    j = failed.join(seen, ["store", "sync_id", "request_url", "attempt"], "left")
    out = j.withColumn("next_attempt_seen", F.coalesce(F.col("next_attempt_seen"), F.lit(False)))
    return conform(out, """page_id bigint, store string, request_url string, attempt int, http_status int,
        wait_seconds double, fatal boolean, next_attempt_seen boolean""")


def extract_throughput(pages: DataFrame) -> DataFrame:
    """Per store and sync: successful pages, orders received, elapsed request time and orders per second."""
    ok = F.col("http_status") == 200
    agg = pages.groupBy("store", "sync_id").agg(
        F.count_if(ok).alias("pages"),
        F.coalesce(F.sum(F.when(ok, orders_in_body("body"))), F.lit(0)).alias("orders"),
        F.min("requested_at").alias("first_request"), F.max("requested_at").alias("last_request"))
    secs = (F.unix_micros("last_request") - F.unix_micros("first_request")).cast("double") / 1e6
    out = agg.withColumn("seconds", secs).withColumn(
        "orders_per_second", F.when(F.col("seconds") != 0, F.col("orders") / F.col("seconds")))
    return conform(out, """store string, sync_id bigint, pages bigint, orders bigint, first_request timestamp,
        last_request timestamp, seconds double, orders_per_second double""")


def next_link(link_header: Column) -> Column:
    """URL of the first comma-separated ``Link`` entry marked ``rel="next"``, else null."""
    parts = F.filter(F.split(F.coalesce(link_header, F.lit("")), ","), lambda p: p.contains('rel="next"'))
    first = F.get(parts, 0)
    return F.when(first.isNotNull(), F.regexp_extract(first, r"<([^>]*)>", 1))


def page_chain_walk(pages: DataFrame) -> DataFrame:
    """Follow each slice's cursor chain from its first page through the ``next`` links.

    Every page first knows the page behind it; then, in each round, it takes
    over what that page knows and so sees twice as far. The number of rounds
    grows with the logarithm of the longest chain. A round in which no chain
    ends leaves only chains that run in circles, which are walked page by page.
    """
    ok = pages.filter(F.col("http_status") == 200).select(
        "page_id", "store", "sync_id", "request_url", "attempt",
        next_link(F.col("link_header")).alias("next_url"), orders_in_body("body").alias("orders"))
    # The answer that counts for each URL, and the page its link leads to. Narrow, and read in every round.
    ok = reliable_checkpoint(ok)
    row = F.struct("attempt", "page_id", "next_url", "orders")
    index = ok.groupBy("store", "sync_id", "request_url").agg(F.max(row).alias("r")).select("store", "sync_id", "request_url", "r.page_id", "r.next_url", "r.orders")
    targets = index.select("store", "sync_id", F.col("request_url").alias("next_url"), F.col("page_id").alias("to"))
    ends = F.when(F.col("next_url").isNull(), "complete").when(F.col("to").isNull(), "broken")
    seen = reliable_checkpoint(index.join(targets, ["store", "sync_id", "next_url"], "left").select(
        "page_id", "to", F.lit(1).alias("pages"), "orders", F.col("page_id").alias("last_page_id"), ends.alias("ends"),
        F.when(F.col("to").isNull(), F.col("next_url")).alias("missing_url")))
    open_before = None
    while (still_open := seen.filter("ends is null").count()) and still_open != open_before:
        further = seen.select(F.col("page_id").alias("to"), *[F.col(c).alias(f"b_{c}") for c in seen.columns if c != "page_id"])
        behind = F.col("b_pages").isNotNull()
        seen = reliable_checkpoint(seen.join(further, "to", "left").select(
            "page_id", F.col("b_to").alias("to"), (F.col("pages") + F.coalesce("b_pages", F.lit(0))).alias("pages"),
            (F.col("orders") + F.coalesce("b_orders", F.lit(0))).alias("orders"),
            *[F.when(behind, F.col(f"b_{c}")).otherwise(F.col(c)).alias(c) for c in ("last_page_id", "ends", "missing_url")]))
        open_before = still_open
    first = ok.filter(F.col("request_url").contains("created_at_min="))
    found = first.select("store", "sync_id", "page_id").join(seen.filter("ends is not null"), "page_id").withColumnRenamed("page_id", "first_page_id")
    # Also the rare first pages whose URL was answered once more later.
    rest = first.join(found.select(F.col("first_page_id").alias("page_id")), "page_id", "left_anti")
    if not rest.isEmpty():
        found = found.drop("to").unionByName(_walked(rest, index))
    return conform(found, """store string, sync_id bigint, first_page_id bigint, pages int, orders bigint,
        last_page_id bigint, ends string, missing_url string""")


def _walked(first: DataFrame, index: DataFrame) -> DataFrame:
    """Chains from the pages ``first``, one page a step, until a URL comes up again or the chain ends."""
    following = index.select(F.col("store").alias("n_store"), F.col("sync_id").alias("n_sync"), F.col("request_url").alias("want"),
                             F.col("page_id").alias("n_page"), F.col("next_url").alias("n_next"), F.col("orders").alias("n_orders"))
    none = F.lit(None).cast("string")
    state = first.select("store", "sync_id", F.col("page_id").alias("first_page_id"), F.lit(1).alias("pages"), "orders",
                         F.col("page_id").alias("last_page_id"), F.array("request_url").alias("visited"), "next_url", none.alias("ends"), none.alias("missing_url"))
    while True:
        closing = F.when(F.col("next_url").isNull(), "complete").when(F.array_contains("visited", F.col("next_url")), "cycle")
        state = state.withColumn("ends", F.coalesce("ends", closing))
        done, active = state.filter("ends is not null"), state.filter("ends is null")
        found = F.col("n_page").isNotNull()
        advanced = active.join(following, (F.col("store") == F.col("n_store")) & (F.col("sync_id") == F.col("n_sync")) & (F.col("next_url") == F.col("want")), "left").select(
            "store", "sync_id", "first_page_id", (F.col("pages") + found.cast("int")).alias("pages"), (F.col("orders") + F.coalesce("n_orders", F.lit(0))).alias("orders"),
            F.coalesce("n_page", "last_page_id").alias("last_page_id"), F.when(found, F.array_append("visited", F.col("next_url"))).otherwise(F.col("visited")).alias("visited"),
            F.when(found, F.col("n_next")).otherwise(F.col("next_url")).alias("next_url"), F.when(~found, "broken").alias("ends"), F.when(~found, F.col("next_url")).alias("missing_url"))
        state = reliable_checkpoint(done.unionByName(advanced))
        if state.filter("ends is null").isEmpty():
            return state.drop("visited", "next_url")


def slice_count_reconciliation(slices: DataFrame, landed: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Finished slices whose reported order count differs from the documents landed in their range.

    The range join runs as an equi-join on store, sync and a time bucket:
    each slice is listed once per bucket it overlaps, each document once, so
    no slice is compared with documents far outside it.
    """
    docs = (landed.select("store", "sync_id", "name", "created_at").dropDuplicates(["store", "sync_id", "name"])
            .withColumn("t", parse_instant("created_at")).filter(F.col("t").isNotNull()))
    bucket_us = F.lit(bucket_seconds * 1_000_000)
    docs = docs.withColumn("b", F.floor(F.unix_micros("t") / bucket_us))
    done = slices.filter(F.col("status") == "done")
    lo_b = F.floor(F.unix_micros("slice_start") / bucket_us)
    hi_b = F.floor((F.unix_micros("slice_end") - 1) / bucket_us)
    spans = done.select("slice_run_id", "store", "sync_id", "slice_start", "slice_end",
                        F.explode(F.sequence(lo_b, F.greatest(lo_b, hi_b))).alias("b"))
    hits = spans.join(docs, ["store", "sync_id", "b"]).filter(
        (F.col("t") >= F.col("slice_start")) & (F.col("t") < F.col("slice_end")))
    counts = hits.groupBy("slice_run_id").agg(F.count(F.lit(1)).alias("landed"))
    j = done.join(counts, "slice_run_id", "left").withColumn("landed", F.coalesce(F.col("landed"), F.lit(0)))
    diff = j.filter(~F.col("orders_fetched").eqNullSafe(F.col("landed"))).withColumn(
        "difference", F.col("orders_fetched") - F.col("landed"))
    return conform(diff, """store string, sync_id bigint, slice_no int, attempt int, orders_fetched bigint,
        landed bigint, difference bigint""")


def _half(t: Column, lo: Column, hi: Column) -> Column:
    """The half of a slice that holds the instant ``t``."""
    mid = lo + F.floor((hi - lo) / 2).cast("bigint")
    return F.struct(F.when(t < mid, lo).otherwise(mid).alias("lo"), F.when(t < mid, mid).otherwise(hi).alias("hi"))


def extract_slice_plan(landed: DataFrame, configs: DataFrame, max_orders: int = 1000, levels: int = 12) -> DataFrame:
    """Split each store's window into slices by repeated halving until each holds at most ``max_orders``.

    Orders are counted once in the smallest slices that ``levels`` halvings
    give; larger slices add these counts up. Only where one of the smallest
    slices still holds too many, its orders are counted again, ``levels``
    halvings further down. A slice lasting one second or less is never split.
    """
    orders = current_versions(landed.select("store", "name", "sync_id", "created_at")).dropDuplicates(["store", "name"])
    times = reliable_checkpoint(orders.select("store", F.unix_micros(parse_instant("created_at")).alias("t")).groupBy("store", "t").agg(F.count("*").alias("n")))
    roots = store_windows(configs).select("store", F.unix_micros("window_start_utc").alias("lo"), F.unix_micros("window_end_excl").alias("hi"))
    active = times.join(roots, "store").where("t >= lo and t < hi")
    steps, slices = F.sequence(F.lit(1), F.lit(levels)), []
    must_split = (F.coalesce("orders", F.lit(0)) > max_orders) & (F.col("hi") - F.col("lo") > 1_000_000)
    while True:
        smallest = F.aggregate(steps, F.struct("lo", "hi"), lambda s, _: _half(F.col("t"), s["lo"], s["hi"]))
        placed = active.withColumn("cell", smallest)
        cells = placed.groupBy("store", "lo", "hi", F.col("cell.lo").alias("cell")).agg(F.sum("n").alias("n"))
        above = F.aggregate(steps, F.array(F.struct("lo", "hi")), lambda path, _: F.array_append(path, _half(F.col("cell"), F.element_at(path, -1)["lo"], F.element_at(path, -1)["hi"])))
        each = cells.select("store", F.posexplode(above).alias("level", "s"), "n").groupBy("store", "level", "s.lo", "s.hi").agg(F.sum("n").alias("orders"))
        counted = reliable_checkpoint(each)
        split = counted.where(must_split & (F.col("level") < levels))
        mid = F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / 2).cast("bigint")
        halves = split.select("store", (F.col("level") + 1).alias("level"), F.explode(F.array(F.struct("lo", mid.alias("hi")), F.struct(mid.alias("lo"), "hi"))).alias("s")).select("store", "level", "s.*")
        nodes = reliable_checkpoint(roots.select("store", F.lit(0).alias("level"), "lo", "hi").unionByName(halves).join(counted, ["store", "level", "lo", "hi"], "left"))
        slices.append(nodes.where(~must_split))
        roots = nodes.where(must_split & (F.col("level") == levels)).select("store", "lo", "hi")
        if roots.isEmpty():
            break
        active = reliable_checkpoint(placed.select("store", "t", "n", "cell.*").join(roots, ["store", "lo", "hi"], "left_semi"))
    every = reduce(DataFrame.unionAll, slices)
    return conform(every.select("store", F.timestamp_micros("lo").alias("slice_start"), F.timestamp_micros("hi").alias("slice_end"), F.coalesce("orders", F.lit(0)).alias("orders")),
                   "store string, slice_start timestamp, slice_end timestamp, orders bigint")
