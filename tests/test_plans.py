"""Physical plans: filters reach the scan, columns are pruned, nothing runs in Python."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from dailypulse import jobs

WINDOWED = [
    "feed_daily_summary",
    "feed_daily_metrics",
    "message_daily_metrics",
    "app_daily_active_users",
    "app_daily_new_users",
    "app_daily_overview",
    "post_daily_engagement",
    "feed_kpi_changes",
    "app_kpi_changes",
    "app_report_text",
    "app_chart_series",
]
WHOLE_LOG = [
    "feed_daily_metrics_history",
    "app_daily_new_users_history",
    "app_kpi_changes_history",
    "rolling_active_users",
    "feed_log_quality_daily",
    "approx_rolling_active_users",
    "report_run_requests",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("name", WINDOWED)
def test_window_filter_reaches_the_scan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "LessThan(time," in plan


@pytest.mark.parametrize("name", WINDOWED + WHOLE_LOG)
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, node


def test_columns_are_pruned(spark, data_dir):
    plan = _plan(jobs.feed_daily_summary(spark, data_dir))
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in plan
    plan = _plan(jobs.app_daily_active_users(spark, data_dir))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp_ntz>" in plan


def test_daily_series_joins_broadcast(spark, data_dir):
    plan = _plan(jobs.app_daily_overview(spark, data_dir))
    assert "SortMergeJoin" not in plan
