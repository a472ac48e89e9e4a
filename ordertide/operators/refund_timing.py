"""When refunds were made, as opposed to when their orders were created.

Order documents list refunds without a time; the refund log has one per order
and position in that list. All joins are on the order, never on the store alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.refunds import is_successful_refund, refund_amount
from ordertide.functions.timefmt import local_wall_clock, parse_instant, week_start
from ordertide.operators.common import conform
from ordertide.operators.versions import current_values


def refund_times(events: DataFrame) -> DataFrame:
    """The earliest readable time of every refund; null when it has none."""
    return events.groupBy("store", F.col("name").alias("order_name"), "refund_index").agg(
        F.min(parse_instant("created_at")).alias("refunded_at"))


def refunds_by_refund_week(orders: DataFrame, events: DataFrame, configs: DataFrame) -> DataFrame:
    """Successful refunds per store, local week in which they were made, and currency.

    ``orders`` are typed current orders kept with ``refunds``. Refunds without
    a known time form a group with a null week, so the amounts add up to those of
    the weekly summary.
    """
    made = (orders.select("store", "order_name", "currency", "week", F.posexplode("refunds").alias("refund_index", "refund"))
            .filter(F.exists(F.col("refund")["transactions"], is_successful_refund))
            .groupBy("store", "order_name", "refund_index", "currency", "week")
            .agg(F.sum(refund_amount(F.array("refund"))).alias("amount")))
    timed = (made.join(refund_times(events), ["store", "order_name", "refund_index"], "left")
             .join(configs.select("store", "reporting_tz"), "store")
             .withColumn("refund_week", week_start(local_wall_clock(F.col("refunded_at"), "reporting_tz").cast("date"))))
    earlier = F.when(F.col("week") < F.col("refund_week"), F.col("amount")).otherwise(F.lit(0))
    out = timed.groupBy("store", "refund_week", "currency").agg(
        F.count_distinct(F.struct("order_name", "refund_index")).alias("refunds"),
        F.sum("amount").alias("amount"), F.sum(earlier).alias("earlier_weeks_amount"))
    return conform(out, """store string, refund_week date, currency string, refunds bigint,
        amount decimal(28,4), earlier_weeks_amount decimal(28,4)""")


def refund_lag_distribution(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Refunds per store and whole days since the order, with running totals and shares.

    Copies of a document count once; refunds without a known time are left out.
    """
    made = orders.select("store", "order_name", "created_utc", F.posexplode("refunds").alias("refund_index", "refund")).drop("refund").distinct()
    timed = made.join(refund_times(events), ["store", "order_name", "refund_index"]).filter(F.col("refunded_at").isNotNull())
    lag = F.floor((F.unix_micros("refunded_at") - F.unix_micros("created_utc")) / F.lit(86_400_000_000))
    days = timed.groupBy("store", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("refunds"))
    store = Window.partitionBy("store")  # one row per day of lag
    out = (days.withColumn("cumulative_refunds", F.sum("refunds").over(store.orderBy("lag_days")))
           .withColumn("cumulative_share", F.col("cumulative_refunds") / F.sum("refunds").over(store)))
    return conform(out, "store string, lag_days int, refunds bigint, cumulative_refunds bigint, cumulative_share double")


def stale_order_documents(landed: DataFrame, events: DataFrame, configs: DataFrame) -> DataFrame:
    """Orders with more refunds in the log than in their current document, or without any document."""
    narrow = landed.withColumn("landed_refunds", F.coalesce(F.when(F.col("refunds").isNotNull(), F.size("refunds")), F.lit(0)))
    docs = current_values(narrow, "created_at", "landed_refunds").join(configs.select("store", "reporting_tz"), "store", "left")
    docs = docs.select("store", "name", "sync_id", "landed_refunds", week_start(
        local_wall_clock(parse_instant("created_at"), "reporting_tz").cast("date")).alias("week"))
    log = events.select("store", "name", "refund_index", parse_instant("created_at").alias("refunded_at"))
    known = log.join(docs, ["store", "name"], "left").withColumn("landed_refunds", F.coalesce("landed_refunds", F.lit(0)))
    out = known.groupBy("store", "name").agg(
        F.max("sync_id").alias("sync_id"), F.max("week").alias("week"), (F.max("refund_index") + 1).alias("known_refunds"),
        F.max("landed_refunds").alias("landed_refunds"),
        F.min(F.when(F.col("refund_index") >= F.col("landed_refunds"), F.col("refunded_at"))).alias("first_missing_at"))
    return conform(out.filter(F.col("known_refunds") > F.col("landed_refunds")), """store string, name string, sync_id bigint,
        week date, known_refunds int, landed_refunds int, first_missing_at timestamp""")
