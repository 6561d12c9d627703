"""Whole-log series: agreement with the daily runs, SQL statements and brute force."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duck, rows_of
from dailypulse.operators import daily as D
from dailypulse.operators import history as H
from dailypulse.sources.logs import read_feed, read_messages
from fixtures import feed_df, message_df


@pytest.fixture(scope="module")
def logs(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


@pytest.mark.parametrize("run", ["2025-01-15", "2025-03-31", "2025-05-20"])
def test_history_windows_equal_daily_runs(logs, run):
    feed, messages = logs
    first, last = D.report_window(run)

    def window(df):
        return df.where(F.col("date").between(F.lit(first), F.lit(last)))

    assert rows_of(window(H.feed_daily_metrics_history(feed))) == rows_of(D.feed_daily_metrics(feed, run))
    assert rows_of(window(H.message_daily_metrics_history(messages))) == rows_of(
        D.message_daily_metrics(messages, run)
    )
    assert rows_of(window(H.app_daily_active_users_history(feed, messages))) == rows_of(
        D.app_daily_active_users(feed, messages, run)
    )


def test_new_users_history_is_the_next_day_run(logs):
    feed, messages = logs
    hist = {r.date: r.new_users for r in H.app_daily_new_users_history(feed, messages).collect()}
    for day in (dt.date(2025, 2, 3), dt.date(2025, 4, 17), dt.date(2025, 5, 30)):
        run = {r.date: r.new_users for r in D.app_daily_new_users(feed, messages, day + dt.timedelta(days=1)).collect()}
        assert hist.get(day) == run.get(day)


def test_new_users_of_every_run_offset_match_the_runs(logs):
    feed, messages = logs
    by_offset = H.new_users_by_run_offset(feed, messages, range(1, 9)).where(F.col("new_users") > 0)
    for run in (dt.date(2025, 3, 3), dt.date(2025, 5, 20)):
        want = {r.date: r.new_users for r in D.app_daily_new_users(feed, messages, run).collect()}
        got = {
            r.date: r.new_users
            for r in by_offset.where(F.date_add("date", F.col("offset")) == F.lit(run)).collect()
        }
        assert got == want


def test_rolling_active_users_brute_force(spark):
    # A returning user with gaps, a daily user and a one-off user.
    feed_rows = [(1, 1, "view", f"2024-03-{d:02d} 10:00:00") for d in (1, 2, 9, 30)]
    feed_rows += [(2, 1, "like", f"2024-03-{d:02d} 12:00:00") for d in range(3, 12)]
    feed_rows += [(None, 1, "view", "2024-04-20 12:00:00")]
    message_rows = [(3, "2024-03-05 08:00:00"), (1, "2024-04-05 08:00:00")]
    feed, messages = feed_df(spark, feed_rows), message_df(spark, message_rows)
    got = {r.date: r for r in H.rolling_active_users(feed, messages).collect()}
    days = {}
    for u, _, _, t in feed_rows:
        if u is not None:
            days.setdefault(u, set()).add(dt.date.fromisoformat(t[:10]))
    for u, t in message_rows:
        days.setdefault(u, set()).add(dt.date.fromisoformat(t[:10]))
    first, last = dt.date(2024, 3, 1), dt.date(2024, 4, 5)
    assert min(got) == first and max(got) == last and len(got) == (last - first).days + 1
    for d, r in got.items():
        def active(width):
            return sum(1 for ds in days.values() if any(0 <= (d - x).days < width for x in ds))

        assert (r.dau, r.wau, r.mau) == (active(1), active(7), active(30))
        assert r.dau <= r.wau <= r.mau


CASES = {
    "feed_daily_metrics_history": (lambda f, m: H.feed_daily_metrics_history(f), H.FEED_DAILY_METRICS_HISTORY_SQL),
    "message_daily_metrics_history": (lambda f, m: H.message_daily_metrics_history(m), H.MESSAGE_DAILY_METRICS_HISTORY_SQL),
    "app_daily_active_users_history": (
        lambda f, m: H.app_daily_active_users_history(f, m),
        H.APP_DAILY_ACTIVE_USERS_HISTORY_SQL,
    ),
    "app_daily_new_users_history": (lambda f, m: H.app_daily_new_users_history(f, m), H.APP_DAILY_NEW_USERS_HISTORY_SQL),
    "app_kpi_changes_history": (lambda f, m: H.app_kpi_changes_history(f, m), H.APP_KPI_CHANGES_HISTORY_SQL),
    "rolling_active_users": (lambda f, m: H.rolling_active_users(f, m), H.ROLLING_ACTIVE_USERS_SQL),
    "weekly_retention_cohorts": (lambda f, m: H.weekly_retention_cohorts(f, m), H.WEEKLY_RETENTION_COHORTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    build, sql = CASES[name]
    assert_same(build(feed, messages), duck(data_dir), sql)


def test_retention_cohorts_on_built_rows(spark):
    # User 1 starts in the week of 2024-03-04 and returns two weeks later; user 2
    # starts the same week in messages only; user 3 starts a week later.
    feed_rows = [
        (1, 1, "view", "2024-03-04 10:00:00"),
        (1, 1, "view", "2024-03-06 10:00:00"),
        (1, 2, "like", "2024-03-20 10:00:00"),
        (3, 2, "share", "2024-03-11 09:00:00"),
        (None, 2, "view", "2024-03-25 09:00:00"),
    ]
    message_rows = [(2, "2024-03-10 23:59:59")]
    got = {
        (r.cohort_week.isoformat(), r.week.isoformat()): (r.weeks_after, r.cohort_users, r.active_users, r.retention)
        for r in H.weekly_retention_cohorts(feed_df(spark, feed_rows), message_df(spark, message_rows)).collect()
    }
    assert got == {
        ("2024-03-04", "2024-03-04"): (0, 2, 2, 1.0),
        ("2024-03-04", "2024-03-18"): (2, 2, 1, 0.5),
        ("2024-03-11", "2024-03-11"): (0, 1, 1, 1.0),
    }
