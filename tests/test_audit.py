"""What report runs could know: late rows, repeated requests and returning users, and the SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, duck
from fixtures import FEED_TYPE, MESSAGE_TYPE, ts

from dailypulse import jobs
from dailypulse.plans.audit import REPORT_RUN_AUDIT_SQL, report_run_audit

RUNS = "run_id long, report string, as_of date, requested_at timestamp_ntz, attempt int, trigger string"


def audit(spark, feed, messages, runs):
    feed = spark.createDataFrame([(u, p, a, ts(t), ts(r)) for u, p, a, t, r in feed], FEED_TYPE)
    messages = spark.createDataFrame([(u, 9, ts(t), ts(r)) for u, t, r in messages], MESSAGE_TYPE)
    runs = [(i, report, dt.date.fromisoformat(d), ts(at), 1, "manual") for i, report, d, at in runs]
    rows = report_run_audit(feed, messages, spark.createDataFrame(runs, RUNS)).collect()
    return {(r.run_id, r.metric): (r.reported, r.current, r.drift, r.outdated) for r in rows}


def test_late_rows_change_what_a_run_could_report(spark):
    feed = [
        (1, 10, "view", "2024-04-09 10:00:00", "2024-04-09 10:00:01"),
        (1, 10, "like", "2024-04-09 10:01:00", "2024-04-10 11:00:00"),  # received at the request: unseen
        (2, 11, "view", "2024-04-09 12:00:00", "2024-04-12 00:00:00"),  # seen by the rerun only
        (None, 12, "view", "2024-04-09 12:00:00", "2024-04-30 00:00:00"),  # a post, but no view
        (1, 10, "view", "2024-04-10 10:00:00", "2024-04-10 10:00:00"),  # the run date itself
    ]
    runs = [
        (1, "feed", "2024-04-10", "2024-04-10 11:00:00"),
        (2, "app", "2024-04-10", "2024-04-10 11:00:00"),
        (3, "app", "2024-04-10", "2024-04-20 11:00:00"),
        (4, "app", "2024-04-10", "2024-04-20 11:00:00"),
        (5, "feed", "2024-04-10", "2024-04-09 00:00:00"),  # before any row
        (6, "app", "2024-03-01", "2024-04-20 11:00:00"),  # a date without rows
    ]
    got = audit(spark, feed, [], runs)
    assert len(got) == 2 * 4 + 4 * 11
    assert got[1, "views"] == got[2, "views"] == (1, 2, 1, True)
    assert got[1, "likes"] == (0, 1, None, True)
    assert got[1, "ctr"] == (0, 50, None, True)
    assert got[2, "posts"] == (1, 3, 2, True)
    assert got[3, "posts"] == got[4, "posts"] == (2, 3, 0.5, True)
    assert got[3, "users"] == (2, 2, 0, False)
    assert got[3, "messages"] == (None, None, None, False)
    assert got[5, "users"] == (None, 2, None, True)
    assert {got[6, m] for r, m in got if r == 6} == {(None, None, None, False)}


def test_new_users_are_taken_back_when_earlier_days_arrive(spark):
    messages = [
        (1, "2024-04-09 08:00:00", "2024-04-09 08:00:00"),
        (1, "2024-02-01 08:00:00", "2024-04-15 00:00:00"),  # known late: user 1 was not new
        (2, "2024-04-09 08:00:00", "2024-04-09 08:00:00"),
        (2, "2024-01-11 08:00:00", "2024-01-11 08:00:00"),  # first day of the lookback
        (3, "2024-04-09 08:00:00", "2024-04-09 08:00:00"),
        (3, "2024-01-10 08:00:00", "2024-01-10 08:00:00"),  # a day too early
        (4, "2024-04-09 08:00:00", "2024-04-18 00:00:00"),
    ]
    runs = [(i, "app", "2024-04-10", f"2024-04-{day} 11:00:00") for i, day in enumerate((10, 16, 19))]
    got = audit(spark, [], messages, runs)
    assert [got[i, "new_users"][:2] for i in range(3)] == [(2, 2), (1, 2), (2, 2)]
    assert [got[i, "users"][:2] for i in range(3)] == [(3, 4), (3, 4), (4, 4)]


def test_no_requests(spark):
    assert audit(spark, [], [], []) == {}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_audit_equals_each_request_by_itself(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.report_run_audit(spark, data), duck(data), REPORT_RUN_AUDIT_SQL)
