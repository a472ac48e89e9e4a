"""Physical plan shapes of the core reports."""

from __future__ import annotations

import re

import pytest

from ordertide.plans import jobs

REPORTS = ["order_audit", "line_audit", "weekly_summary", "sku_weekly_detail", "weekly_reconciliation"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_store_configuration_is_broadcast(spark, small_dir, name):
    assert "BroadcastHashJoin" in _plan(getattr(jobs, name)(spark, small_dir))


def test_order_reports_read_only_line_quantities(spark, small_dir):
    df = jobs.weekly_summary(spark, small_dir)
    schemas = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(schemas)
    read = [ln for ln in text.splitlines() if ln.startswith("ReadSchema") and "line_items" in ln]
    assert read and all("line_items:array<struct<quantity:string>>" in ln for ln in read)


def _hash_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_order_audit_shuffles_once_on_the_order_key(spark, small_dir):
    plan = _plan(jobs.order_audit(spark, small_dir))
    assert _hash_exchanges(plan) == 1
    assert re.search(r"hashpartitioning\(store#\d+, name#\d+", plan)


def test_weekly_summary_adds_one_aggregation_shuffle(spark, small_dir):
    plan = _plan(jobs.weekly_summary(spark, small_dir))
    assert _hash_exchanges(plan) == 2 and "partial_" in plan
