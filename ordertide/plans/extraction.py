"""From the order API to landed documents and published reports.

Every answer is stored before anything reads it, so a page is requested once
per run whatever happens later. What a slice got is judged on the stored
answers: it is done when its last page was reached, all bodies decode and every
order has a readable creation time. Failed slices land no documents, and the
others go on.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.timefmt import parse_instant
from ordertide.operators.common import conform
from ordertide.operators.extraction import extract_resume_plan
from ordertide.plans.export import TABLE_NAMES, publish_documents
from ordertide.schema import EXTRACT_SLICES
from ordertide.sinks.reports import new_run_id
from ordertide.sources.api import fetch_slices, window_slices
from ordertide.sources.landed import landed_from_parsed, parsed_once

SLICE = ["store", "sync_id", "slice_no"]


def _landed(df: DataFrame, landing_dir: str, name: str, run_id: str) -> DataFrame:
    """Add ``df`` to a landing table as this run's part and read that part back."""
    path = os.path.join(landing_dir, name, f"run_id={run_id}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fetched_documents(slices: DataFrame, configs: DataFrame, landing_dir: str, run_id: str, **api: str) -> tuple[DataFrame, DataFrame]:
    """Fetch ``slices`` and land their answers and documents; returns how each slice went, and the documents of the done ones.

    A slice's row has its ``status``, ``requests`` (answers got), ``pages``
    (bodies that decode), ``orders`` in them, first and last request time and ``error``.
    """
    answers = _landed(fetch_slices(slices, configs, **api).withColumn("page_id", F.monotonically_increasing_id()), landing_dir, "answers", run_id)
    # Every status below 400 is a page to read.
    pages = parsed_once(answers.where("ended is null and http_status < 400").withColumn("http_status", F.lit(200)))
    times = F.coalesce(F.col("_parsed")["orders"]["created_at"], F.array())  # one for each order; nothing else of it is read here
    read = pages.groupBy(*SLICE).agg(
        F.count_if(F.col("reason").isNull()).alias("pages"), F.sum(F.when(F.col("reason").isNull(), F.size(times))).alias("orders"),
        F.min("reason").alias("reason"), F.max(F.exists(times, lambda t: parse_instant(t).isNull())).alias("bad_time"))
    asked = answers.groupBy(*SLICE).agg(
        F.count_if(F.col("ended").isNull()).alias("requests"), F.max("ended").alias("ended"), F.max("error").alias("error"),
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("finished_at"))
    error = F.coalesce(F.concat(F.lit("undecodable body: "), F.col("reason")), F.when(F.col("bad_time"), "an order without a readable created_at"), F.col("error"))
    went = slices.select(*SLICE, "slice_start", "slice_end").join(asked, SLICE, "left").join(read, SLICE, "left").withColumn("error", error)
    done = (F.col("ended") == "done") & F.col("error").isNull()
    outcome = _landed(went.select(*SLICE, "slice_start", "slice_end", F.when(done, "done").otherwise("failed").alias("status"),
                                  *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "pages", "orders")],
                                  "started_at", "finished_at", "error"), landing_dir, "slices", run_id)
    good = pages.join(outcome.where("status = 'done'"), SLICE, "left_semi")
    return outcome, _landed(landed_from_parsed(good, "slice_no"), landing_dir, "documents", run_id)


def export_from_api(runs: DataFrame, configs: DataFrame, output_dir: str, **api: str) -> DataFrame:
    """Fetch the whole window of every (``store``, ``sync_id``) of ``runs`` and publish the store's reports from it.

    Returns one row per run with what it fetched and the rows written to each
    table. A failed run publishes nothing, so its store keeps its earlier
    output. Of several runs of a store, the largest ``sync_id`` is published last.
    """
    run_id = new_run_id()
    slices = runs.select("store", "sync_id").distinct().join(window_slices(configs), "store")
    outcome, documents = fetched_documents(slices, configs, os.path.join(output_dir, "_landing"), run_id, **api)
    done, written = outcome.where("status = 'done'"), None
    for sync in sorted(r.sync_id for r in done.select("sync_id").distinct().collect()):
        own = configs.join(done.where(F.col("sync_id") == sync), "store", "left_semi")
        counts = publish_documents(documents.where(F.col("sync_id") == sync), own, output_dir, f"{run_id}-{sync}").withColumn("sync_id", F.lit(sync).cast("long"))
        written = counts if written is None else written.unionAll(counts)
    result = outcome.select("store", "sync_id", "status", "requests", "pages", "orders")
    if written is None:
        return result.select("*", *[F.lit(0).cast("bigint").alias(f"{t}_rows") for t in TABLE_NAMES])
    rows = written.groupBy("store", "sync_id").agg(*[F.sum(F.when(F.col("table_name") == t, F.col("row_count"))).alias(f"{t}_rows") for t in TABLE_NAMES])
    return result.join(rows, ["store", "sync_id"], "left").na.fill(0)


def logged_attempts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The attempts that :func:`complete_sync` logged under ``landing_dir``; none before its first call."""
    try:
        return spark.read.schema(EXTRACT_SLICES).parquet(os.path.join(landing_dir, "extract_slices")).select(*EXTRACT_SLICES.names)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], EXTRACT_SLICES)


def complete_sync(attempts: DataFrame, landed: DataFrame, configs: DataFrame, landing_dir: str, **api: str) -> DataFrame:
    """Fetch the slices that the latest sync left unfinished; returns how each went.

    ``attempts`` is the extraction log and ``landed`` the documents landed so
    far. The documents of done slices and one log row per slice are added under
    ``landing_dir``, which a later call reads too: it asks only for slices that
    are still unfinished. ``new_orders`` counts a done slice's orders that
    ``landed`` does not have.
    """
    spark, run_id = attempts.sparkSession, new_run_id()
    log = attempts.select(*EXTRACT_SLICES.names).unionAll(logged_attempts(spark, landing_dir))
    plan = extract_resume_plan(log)
    outcome, documents = fetched_documents(plan, configs, landing_dir, run_id, **api)
    first = log.agg(F.coalesce(F.max("slice_run_id"), F.lit(0)) + 1).first()[0]
    went = outcome.join(plan.select(*SLICE, F.col("next_attempt").alias("attempt")), SLICE)
    done = F.col("status") == "done"
    row = went.withColumn("slice_run_id", F.monotonically_increasing_id() + first).withColumns(
        {"pages_fetched": F.when(done, F.col("pages")), "orders_fetched": F.when(done, F.col("orders"))})
    # The log's own rows are read back, since it decides from now on which slices are unfinished.
    entries = _landed(row.select(*[F.col(f.name).cast(f.dataType) for f in EXTRACT_SLICES], "pages", "orders"), landing_dir, "extract_slices", run_id)
    names = documents.where("name is not null").select(*SLICE, "name").distinct()
    new = names.join(landed.select("store", "name"), ["store", "name"], "left_anti").groupBy(*SLICE).agg(F.count("*").alias("new_orders"))
    return conform(entries.join(new, SLICE, "left").na.fill(0, ["new_orders"]),
                   "store string, sync_id bigint, slice_no int, attempt int, status string, pages bigint, orders bigint, new_orders bigint")
