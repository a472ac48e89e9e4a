"""Held-out quality of the refund propensity model and the forecast on made-up orders."""

from __future__ import annotations

import datetime as dt
import json
import random

import golden
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordertide.operators import facts, models, reports


def _orders(n=400, seed=7):
    # Made-up orders: large orders end cancelled, small ones do not.
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 6, 12, tzinfo=dt.timezone.utc)
    out = []
    for i in range(n):
        total = rnd.uniform(5, 200)
        created = start + dt.timedelta(days=rnd.randrange(0, 140), minutes=rnd.randrange(0, 600))
        out.append({"id": i, "name": f"#{1000 + i}", "created_at": created.strftime("%Y-%m-%dT%H:%M:%SZ"),
                    "cancelled_at": "2025-07-01T00:00:00Z" if total > 120 else None, "currency": "EUR",
                    "total_price": f"{total:.2f}", "current_total_price": f"{total:.2f}",
                    "subtotal_price": f"{total:.2f}",
                    "line_items": [{"id": i * 10, "sku": "A", "title": "Tee", "quantity": "1",
                                    "price": f"{total:.2f}"}]})
    return "\n".join(json.dumps(o) for o in out)


def test_propensity_model_ranks_held_out_orders(spark):
    docs, cfg = golden.documents(spark, text=_orders()), golden.configs(spark)
    scored = models.refund_propensity(facts.order_audit(docs, cfg), facts.line_audit(docs, cfg))
    assert scored.count() > 50
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.9


def test_forecast_continues_a_straight_line(spark):
    # Made-up weekly totals growing by exactly 10 a week.
    rows = [("s", dt.date(2025, 1, 6) + dt.timedelta(weeks=k), "EUR", 100 + 10 * k) for k in range(12)]
    summary = spark.createDataFrame(rows, "store string, week date, currency string, v int").select(
        "store", "week", "currency", F.col("v").cast("decimal(28,4)").alias("current_net_sales"))
    out = models.weekly_sales_forecast(summary, horizon=3).orderBy("step").collect()
    assert [r.week for r in out] == [dt.date(2025, 1, 6) + dt.timedelta(weeks=k) for k in (12, 13, 14)]
    for r, want in zip(out, (220, 230, 240)):
        assert abs(r.forecast_net_sales - want) < 1e-6 and abs(r.upper - r.lower) < 1e-6


def test_forecast_keeps_a_null_currency_series(spark):
    docs, cfg = golden.documents(spark), golden.configs(spark)
    out = models.weekly_sales_forecast(reports.weekly_summary(facts.order_audit(docs, cfg), sort=False))
    assert out.filter(F.col("currency").isNull()).count() == 4


def test_forecast_starts_after_the_stores_last_week(spark):
    # Made-up totals: sales in USD stopped four weeks before those in EUR.
    rows = [("s", dt.date(2025, 1, 6) + dt.timedelta(weeks=k), c, 100) for c, n in (("EUR", 8), ("USD", 4)) for k in range(n)]
    summary = spark.createDataFrame(rows, "store string, week date, currency string, current_net_sales int")
    out = models.weekly_sales_forecast(summary, horizon=1).collect()
    assert {(r.currency, r.week) for r in out} == {(c, dt.date(2025, 3, 3)) for c in ("EUR", "USD")}


def test_repeated_orders_keep_their_line_count(spark):
    once = _orders(5)
    docs, cfg = golden.documents(spark, text=once + "\n" + once), golden.configs(spark)
    features = models.order_features(facts.order_audit(docs, cfg), facts.line_audit(docs, cfg)).collect()
    assert features and {r.line_count for r in features} == {1.0}


def test_features_read_from_orders_equal_those_joined_from_lines(spark):
    once = _orders(5)
    docs, cfg = golden.documents(spark, text=once + "\n" + once).unionByName(golden.documents(spark)), golden.configs(spark)
    joined = models.order_features(facts.order_audit(docs, cfg), facts.line_audit(docs, cfg))
    orders = facts.current_orders(docs.withColumn("line_skus", F.col("line_items")["sku"]), cfg, keep=("line_skus",))
    assert sorted(map(repr, models.features_of_orders(orders).collect())) == sorted(map(repr, joined.collect()))
