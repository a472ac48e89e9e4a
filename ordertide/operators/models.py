"""Models over the reports: refund propensity and weekly sales forecasts.

Both train with Spark's own distributed operators: the propensity model is
an MLlib pipeline fitted over order rows, and the forecast is a per-store
least-squares trend from aggregate functions, so neither collects data to
the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.checkpoint import reliable_checkpoint
from ordertide.operators.common import conform, join_null_safe

# Order features known when the order is placed (nothing about refunds or current totals).
NUMERIC_FEATURES = ["gross_total", "subtotal_price", "total_discounts", "total_tax", "shipping_amount",
                    "gross_items", "line_count", "distinct_skus", "discount_share", "local_hour",
                    "local_weekday"]


def order_features(order_audit: DataFrame, line_audit: DataFrame) -> DataFrame:
    """One row per order document row with placement-time features and the refund label.

    The label is 1 when the order ended cancelled or fully refunded.
    """
    lines = line_audit.groupBy("store", "order_name", "week").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("sku").alias("distinct_skus"))
    # An order that is in the table several times has each of its lines as often.
    copies = order_audit.groupBy("store", "order_name", "week").agg(F.count(F.lit(1)).alias("copies"))
    lines = lines.join(copies, ["store", "order_name", "week"]).withColumn("line_count", F.col("line_count") / F.col("copies"))
    return _features(order_audit.join(lines.drop("copies"), ["store", "order_name", "week"], "left"))


def features_of_orders(orders: DataFrame) -> DataFrame:
    """The rows of :func:`order_features` from typed orders that carry the SKUs of their lines as ``line_skus``; nothing is joined."""
    skus = F.transform("line_skus", lambda sku: F.coalesce(sku, F.lit("")))
    return _features(orders.withColumns({"line_count": F.size("line_skus"), "distinct_skus": F.size(F.array_distinct(skus))}))


def _features(o: DataFrame) -> DataFrame:
    local = F.to_timestamp_ntz(F.col("created_at_paris"))
    gross = F.col("gross_total").cast("double")
    return o.select(
        "store", "order_name", "week", F.coalesce(F.col("currency"), F.lit("(none)")).alias("currency"),
        (F.col("is_cancelled") | F.col("is_fully_refunded")).cast("double").alias("label"),
        gross.alias("gross_total"), F.col("subtotal_price").cast("double").alias("subtotal_price"),
        F.col("total_discounts").cast("double").alias("total_discounts"),
        F.col("total_tax").cast("double").alias("total_tax"),
        F.col("shipping_amount").cast("double").alias("shipping_amount"),
        F.col("gross_items").cast("double").alias("gross_items"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("double").alias("line_count"),
        F.coalesce(F.col("distinct_skus"), F.lit(0)).cast("double").alias("distinct_skus"),
        F.when(gross > 0, F.col("total_discounts").cast("double") / gross).otherwise(0.0).alias("discount_share"),
        F.hour(local).cast("double").alias("local_hour"),
        F.dayofweek(local).cast("double").alias("local_weekday"))


def refund_propensity(order_audit: DataFrame, line_audit: DataFrame, holdout_weeks: int = 8,
                      reg_param: float = 0.01) -> DataFrame:
    """:func:`scored_orders` from order and line fact tables that exist already."""
    return scored_orders(order_features(order_audit, line_audit), holdout_weeks, reg_param)


def scored_orders(features: DataFrame, holdout_weeks: int = 8, reg_param: float = 0.01) -> DataFrame:
    """Train on older weeks, score the last ``holdout_weeks`` weeks of each store.

    Returns the held-out orders with their label and predicted probability of
    ending cancelled or fully refunded, so accuracy can be measured on orders
    the model never saw.
    """
    # The features feed several fits; materialising them once keeps each fit from re-deriving them.
    feats = reliable_checkpoint(features)
    last = feats.groupBy("store").agg(F.max("week").alias("last_week"))
    # One row per store, so it is broadcast.
    feats = feats.join(F.broadcast(last), "store").withColumn(
        "held_out", F.col("week") > F.date_sub(F.col("last_week"), 7 * holdout_weeks))
    train, test = feats.filter(~F.col("held_out")), feats.filter(F.col("held_out"))
    stages = [
        StringIndexer(inputCols=["store", "currency"], outputCols=["store_ix", "currency_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["store_ix", "currency_ix"], outputCols=["store_vec", "currency_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["store_vec", "currency_vec"], outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50,
                           standardization=True),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    return conform(scored, "store string, order_name string, week date, label double, score double")


def weekly_sales_forecast(weekly_summary: DataFrame, horizon: int = 4) -> DataFrame:
    """Next ``horizon`` weeks of current net sales per store and currency.

    A least-squares trend over each series' weeks, with a band of 1.96
    residual standard deviations; series with fewer than two weeks repeat
    their only value. All series of a store start after the store's last week.
    """
    origin = F.lit("2024-12-30").cast("date")
    s = weekly_summary.select("store", "currency", "week", (F.datediff("week", origin) / 7).cast("double").alias("x"),
                              F.col("current_net_sales").cast("double").alias("y"))
    fit = s.groupBy("store", "currency").agg(
        F.count(F.lit(1)).alias("weeks"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.avg("y").alias("mean_y"))
    last = s.groupBy("store").agg(F.max("week").alias("last_week"))
    fit = join_null_safe(fit, last, ["store"], "inner")
    fit = fit.withColumn("slope", F.coalesce("slope", F.lit(0.0))).withColumn(
        "intercept", F.coalesce("intercept", F.col("mean_y")))
    resid = join_null_safe(s, fit, ["store", "currency"], "inner").select(
        "store", "currency", (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))).alias("r"))
    spread = resid.groupBy("store", "currency").agg(F.coalesce(F.stddev_samp("r"), F.lit(0.0)).alias("sd"))
    f = join_null_safe(fit, spread, ["store", "currency"], "inner")
    future = f.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    future = future.withColumn("week", F.date_add("last_week", F.col("step") * 7))
    x = (F.datediff("week", origin) / 7).cast("double")
    future = future.withColumn("forecast_net_sales", F.col("intercept") + F.col("slope") * x)
    out = future.select("store", "currency", "week", "step", "weeks", "forecast_net_sales",
                        (F.col("forecast_net_sales") - 1.96 * F.col("sd")).alias("lower"),
                        (F.col("forecast_net_sales") + 1.96 * F.col("sd")).alias("upper"))
    return conform(out, """store string, currency string, week date, step int, weeks bigint,
        forecast_net_sales double, lower double, upper double""")
