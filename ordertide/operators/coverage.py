"""Which reporting weeks the finished extraction slices cover completely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.timefmt import local_instant, week_start
from ordertide.operators.common import conform
from ordertide.operators.documents import store_windows


def store_weeks(configs: DataFrame) -> DataFrame:
    """Every reporting week of each store's window with its bounds in microseconds, cut to the window."""
    first, last = (week_start(F.to_date(F.substring(c, 1, 10))) for c in ("window_start_local", "window_end_local"))
    weeks = store_windows(configs).withColumn("week", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))))
    monday, next_monday = (F.unix_micros(local_instant(F.date_add("week", d).cast("timestamp_ntz").cast("string"), "reporting_tz")) for d in (0, 7))
    return weeks.select("store", "week", F.greatest(monday, F.unix_micros("window_start_utc")).alias("lo"),
                        F.least(next_monday, F.unix_micros("window_end_excl")).alias("hi"))


def store_week_coverage(slices: DataFrame, configs: DataFrame) -> DataFrame:
    """How much of each store week the latest sync covers, and whether it, or all syncs together, cover all of it."""
    weeks = store_weeks(configs)
    latest = slices.groupBy("store").agg(F.max("sync_id").alias("latest_sync"))
    slice_key = ["store", "sync_id", "slice_no"]
    done = (slices.join(slices.groupBy(*slice_key).agg(F.max("attempt").alias("attempt")), [*slice_key, "attempt"], "left_semi")
            .filter(F.col("status") == "done").join(latest, "store")
            .select("store", (F.col("sync_id") == F.col("latest_sync")).alias("of_latest"),
                    F.unix_micros("slice_start").alias("s"), F.unix_micros("slice_end").alias("e")))
    parts = (done.join(weeks, "store").filter((F.col("s") < F.col("hi")) & (F.col("e") > F.col("lo")))
             .select("store", "week", F.greatest("s", "lo").alias("s"), F.least("e", "hi").alias("e"),
                     F.explode(F.when(F.col("of_latest"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("latest_only")))
    before = Window.partitionBy("store", "week", "latest_only").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("e") - F.greatest(F.col("s"), F.max("e").over(before)), F.lit(0))
    covered = parts.withColumn("new", new).groupBy("store", "week").agg(
        F.sum(F.when(F.col("latest_only"), F.col("new"))).alias("by_latest"), F.sum(F.when(~F.col("latest_only"), F.col("new"))).alias("by_any"))
    needed = F.col("hi") - F.col("lo")
    by_latest, by_any = (F.coalesce(c, F.lit(0)) for c in ("by_latest", "by_any"))
    out = weeks.join(covered, ["store", "week"], "left").join(latest, "store", "left").select(
        "store", "week", F.col("latest_sync").alias("sync_id"), F.floor(needed / 1_000_000).alias("needed_seconds"),
        F.floor(by_latest / 1_000_000).alias("covered_seconds"), (by_latest == needed).alias("complete"), (by_any == needed).alias("complete_any_sync"))
    return conform(out, """store string, week date, sync_id bigint, needed_seconds bigint, covered_seconds bigint,
        complete boolean, complete_any_sync boolean""")
