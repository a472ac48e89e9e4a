"""Current versions of landed documents and each store's reporting window.

An order lands again when it changes (a refund, a cancellation), so the
current state of an order is its landed rows of the largest ``sync_id``.
Copies within that sync all count, as the reports have always counted them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.timefmt import local_instant, parse_instant


def current_versions(docs: DataFrame, keys: tuple[str, ...] = ("store", "name")) -> DataFrame:
    """Rows whose ``sync_id`` is the largest of their key; all copies of that sync are kept.

    The largest sync per key comes from a partial (map-side) aggregation, so
    copies collapse before they are shuffled; the rows are then kept by a
    left-semi join on key and sync, which adaptive execution splits when one
    order's copies make up a large share of the rows.
    """
    latest = docs.groupBy(*keys).agg(F.max("sync_id").alias("__latest"))
    # No row's sync exceeds the largest, so ">=" keeps exactly the latest rows while the join
    # keys stay the order key that the aggregation is already partitioned on.
    cond = [docs[k] == latest[k] for k in keys] + [docs["sync_id"] >= latest["__latest"]]
    return docs.join(latest, cond, "left_semi")


def store_windows(configs: DataFrame) -> DataFrame:
    """Per store: reporting zone and window bounds as instants, the end second included.

    ``window_end_excl`` is one second after the configured end, so a document
    is inside when ``window_start_utc <= created_utc < window_end_excl``.
    """
    tz = F.col("reporting_tz")
    return configs.select(
        "store", "reporting_tz", F.col("currency").alias("configured_currency"),
        "window_start_local", "window_end_local",
        local_instant("window_start_local", tz).alias("window_start_utc"),
        local_instant("window_end_local", tz).alias("window_end_utc"),
    ).withColumn("window_end_excl", F.col("window_end_utc") + F.expr("INTERVAL 1 SECOND"))


def attach_store_windows(docs: DataFrame, configs: DataFrame) -> DataFrame:
    """Add zone and window bounds of each document's store; stores without a configuration drop out.

    The configuration has one row per store, so it is broadcast after a size check.
    """
    return docs.join(store_windows(configs), "store", "inner")


def with_created_instant(docs: DataFrame) -> DataFrame:
    return docs.withColumn("created_utc", parse_instant("created_at"))


def window_position() -> F.Column:
    """``before``, ``inside`` or ``after`` the store's window; null for an unreadable time."""
    t = F.col("created_utc")
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t < F.col("window_start_utc"), F.lit("before"))
            .when(t >= F.col("window_end_excl"), F.lit("after"))
            .otherwise(F.lit("inside")))


def keep_inside_window(docs: DataFrame, on_bad_time: str = "error") -> DataFrame:
    """Documents whose creation instant lies in their store's window.

    A document whose ``created_at`` is missing or unreadable stops the job
    (``on_bad_time="error"``) or is left out (``"drop"``).
    """
    t = F.col("created_utc")
    inside = (t >= F.col("window_start_utc")) & (t < F.col("window_end_excl"))
    if on_bad_time == "error":
        bad = F.raise_error(F.concat(F.lit("unreadable created_at in order document: store="),
                                     F.coalesce(F.col("store"), F.lit("?")), F.lit(" name="),
                                     F.coalesce(F.col("name"), F.lit("?"))))
        return docs.filter(F.when(t.isNull(), bad).otherwise(inside))
    return docs.filter(F.coalesce(inside, F.lit(False)))
