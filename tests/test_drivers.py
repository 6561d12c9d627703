"""Engagement, segment, experiment and audience queries: SQL statements and rows built by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, bind, duck, rows_of
from dailypulse import jobs
from dailypulse.operators import audience, drivers
from fixtures import feed_df, message_df, ts

RUN = "2025-05-20"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "name", ["author_daily_engagement", "content_age_engagement", "kpi_change_drivers", "experiment_readout"]
)
def test_one_run_equals_its_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    statement = bind(getattr(drivers, f"{name.upper()}_SQL"), RUN)
    assert_same(getattr(jobs, name)(spark, data_dir, RUN), duck(data_dir), statement)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["weekly_audience_flow", "user_sessions"])
def test_whole_log_equals_its_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    statement = getattr(audience, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), statement)


def test_segments_add_up_to_the_reported_changes(spark, sf001):
    changes = {r.metric: r for r in jobs.app_kpi_changes(spark, sf001, RUN).collect()}
    sums = jobs.kpi_change_drivers(spark, sf001, RUN).groupBy("metric", "dimension").agg(
        F.sum("value").alias("value"), F.sum("day_effect").alias("day"), F.sum("week_effect").alias("week")
    )
    for row in sums.collect():
        assert row.value == changes[row.metric].value
        assert row.day == pytest.approx(changes[row.metric].day_change)
        assert row.week == pytest.approx(changes[row.metric].week_change)


def test_exactly_thirty_minutes_stay_in_one_session(spark):
    feed = feed_df(spark, [(1, 1, "view", "2025-05-01 23:45:00"), (1, 1, "view", "2025-05-02 00:45:01")])
    messages = message_df(spark, [(1, "2025-05-02 00:15:00"), (None, "2025-05-01 23:45:00")])
    sessions = rows_of(audience.user_sessions(feed, messages))
    start, end, later = ts("2025-05-01 23:45:00"), ts("2025-05-02 00:15:00"), ts("2025-05-02 00:45:01")
    assert sessions == [(1, start, end, 1, 1), (1, later, later, 1, 0)]


def test_weeks_without_users_are_listed(spark):
    feed = feed_df(spark, [(1, 1, "view", "2025-03-03 00:00:00"), (1, 1, "view", "2025-03-17 00:00:00")])
    flow = rows_of(audience.weekly_audience_flow(feed, message_df(spark, [])))
    assert flow == [
        (dt.date(2025, 3, 3), 1, 1, 0, 0, 0),
        (dt.date(2025, 3, 10), 0, 0, 0, 0, 1),
        (dt.date(2025, 3, 17), 1, 0, 0, 1, 0),
    ]
