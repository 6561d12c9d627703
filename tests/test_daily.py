"""Daily series of one run: hand-checked edge cases, SQL statements and properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, bind, duck
from dailypulse.operators import daily as D
from dailypulse.sources.logs import SchemaError, read_feed, read_messages
from fixtures import AS_OF, EXPECTED, feed_df, message_df

RUN = "2025-05-20"


@pytest.fixture(scope="module")
def edge(spark):
    return feed_df(spark), message_df(spark)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


def test_feed_metrics_on_edge_rows(edge):
    feed, _ = edge
    got = {r.date: r for r in D.feed_daily_metrics(feed, AS_OF).collect()}
    assert sorted(got) == sorted(EXPECTED)
    for day, exp in EXPECTED.items():
        r = got[day]
        assert (r.users_feed, r.views, r.likes, r.posts) == exp[2:6]
        assert _close(r.ctr, exp[8]) and _close(r.lpu, exp[9])
        assert r.events == r.views + r.likes


def test_feed_summary_has_its_own_ctr_order(edge):
    feed, _ = edge
    got = {r.date: r for r in D.feed_daily_summary(feed, AS_OF).collect()}
    assert got[AS_OF.replace(day=5)].ctr is None
    assert _close(got[AS_OF.replace(day=8)].ctr, 25.0)


def test_messages_active_and_new_users(edge):
    feed, messages = edge
    msg = {r.date: r for r in D.message_daily_metrics(messages, AS_OF).collect()}
    users = {r.date: r.users for r in D.app_daily_active_users(feed, messages, AS_OF).collect()}
    new = {r.date: r.new_users for r in D.app_daily_new_users(feed, messages, AS_OF).collect()}
    for day, exp in EXPECTED.items():
        assert users[day] == exp[0]
        assert new.get(day) == exp[1]
        if exp[6] is None:
            assert day not in msg
        else:
            assert (msg[day].users_message, msg[day].messages) == (exp[6], exp[7])
            assert _close(msg[day].mpu, exp[10])


def test_events_and_overview_need_every_series(edge):
    feed, messages = edge
    events = {r.date: r.events_app for r in D.app_daily_events(feed, messages, AS_OF).collect()}
    assert events == {d: e[11] for d, e in EXPECTED.items() if e[11] is not None}
    overview = D.app_daily_overview(feed, messages, AS_OF)
    assert overview.columns == D.OVERVIEW_COLUMNS
    # 04-05 has no messages and no new users, so it drops out.
    assert [r.date for r in overview.collect()] == [d for d in sorted(EXPECTED) if d.day != 5]


def test_first_seen_reports_the_log_of_the_first_day(edge):
    feed, messages = edge
    got = {r.user_id: r for r in D.user_first_seen(feed, messages, AS_OF).collect()}
    assert got[1].first_date.isoformat() == "2024-01-11"
    assert got[5].first_date.isoformat() == "2024-04-02"
    assert (got[5].in_feed_first, got[5].in_message_first) == (False, True)
    assert 8 not in got


def test_user_activity_sums_to_the_daily_series(edge):
    feed, messages = edge
    per_user = D.daily_user_activity(feed, messages, AS_OF)
    sums = {
        r.date: (r.n, r.views, r.messages)
        for r in per_user.groupBy("date")
        .agg(F.count("*").alias("n"), F.sum("views").alias("views"), F.sum("messages").alias("messages"))
        .collect()
    }
    for day, exp in EXPECTED.items():
        assert sums[day][0] == exp[0]
        assert sums[day][1] == exp[3]
        assert sums[day][2] == (exp[7] or 0)


def test_empty_logs_give_empty_series(spark):
    feed, messages = feed_df(spark, []), message_df(spark, [])
    assert D.feed_daily_metrics(feed, AS_OF).count() == 0
    assert D.app_daily_overview(feed, messages, AS_OF).count() == 0


def test_missing_column_fails(spark, sf001):
    feed = read_feed(spark, sf001).drop("post_id")
    from dailypulse.sources.logs import FEED_COLUMNS, require_columns

    with pytest.raises(SchemaError):
        require_columns(feed, FEED_COLUMNS, "feed_actions")


def test_wrong_type_fails(spark, sf001):
    from dailypulse.sources.logs import FEED_COLUMNS, require_columns

    feed = read_feed(spark, sf001).withColumn("user_id", F.col("user_id").cast("string"))
    with pytest.raises(SchemaError):
        require_columns(feed, FEED_COLUMNS, "feed_actions")


CASES = {
    "feed_daily_summary": (lambda f, m: D.feed_daily_summary(f, RUN), D.FEED_DAILY_SUMMARY_SQL),
    "feed_daily_metrics": (lambda f, m: D.feed_daily_metrics(f, RUN), D.FEED_DAILY_METRICS_SQL),
    "message_daily_metrics": (lambda f, m: D.message_daily_metrics(m, RUN), D.MESSAGE_DAILY_METRICS_SQL),
    "app_daily_active_users": (lambda f, m: D.app_daily_active_users(f, m, RUN), D.APP_DAILY_ACTIVE_USERS_SQL),
    "app_daily_new_users": (lambda f, m: D.app_daily_new_users(f, m, RUN), D.APP_DAILY_NEW_USERS_SQL),
    "app_daily_events": (lambda f, m: D.app_daily_events(f, m, RUN), D.APP_DAILY_EVENTS_SQL),
    "app_daily_overview": (lambda f, m: D.app_daily_overview(f, m, RUN), D.APP_DAILY_OVERVIEW_SQL),
    "user_first_seen": (lambda f, m: D.user_first_seen(f, m, RUN), D.USER_FIRST_SEEN_SQL),
    "daily_user_activity": (lambda f, m: D.daily_user_activity(f, m, RUN), D.DAILY_USER_ACTIVITY_SQL),
    "daily_metrics_long": (lambda f, m: D.daily_metrics_long(f, m, RUN), D.DAILY_METRICS_LONG_SQL),
    "post_daily_engagement": (lambda f, m: D.post_daily_engagement(f, RUN), D.POST_DAILY_ENGAGEMENT_SQL),
    "late_row_restatement": (lambda f, m: D.late_row_restatement(f, m, RUN), D.LATE_ROW_RESTATEMENT_SQL),
    "exp_group_daily_metrics": (lambda f, m: D.exp_group_daily_metrics(f, RUN), D.EXP_GROUP_DAILY_METRICS_SQL),
    "segment_daily_active_users": (
        lambda f, m: D.segment_daily_active_users(f, m, RUN),
        D.SEGMENT_DAILY_ACTIVE_USERS_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name, folder):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    feed, messages = read_feed(spark, data_dir, True), read_messages(spark, data_dir, True)
    build, sql = CASES[name]
    assert_same(build(feed, messages), duck(data_dir), bind(sql, RUN))


def test_duplicating_rows_doubles_counts_only(spark, sf001):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    once = {r.date: r for r in D.feed_daily_metrics(feed, RUN).collect()}
    twice = {r.date: r for r in D.feed_daily_metrics(feed.unionByName(feed), RUN).collect()}
    for day, r in once.items():
        assert (twice[day].views, twice[day].likes) == (2 * r.views, 2 * r.likes)
        assert (twice[day].users_feed, twice[day].posts) == (r.users_feed, r.posts)
    users = {r.date: r.users for r in D.app_daily_active_users(feed, messages, RUN).collect()}
    feed_users = {r.date: r.users_feed for r in once.values()}
    msg_users = {r.date: r.users_message for r in D.message_daily_metrics(messages, RUN).collect()}
    for day, u in users.items():
        lo = max(feed_users.get(day, 0), msg_users.get(day, 0))
        assert lo <= u <= feed_users.get(day, 0) + msg_users.get(day, 0)


def test_rows_outside_the_lookback_change_nothing(spark, sf001):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    cutoff = F.lit("2025-02-19 00:00:00").cast("timestamp_ntz")
    trimmed_feed = feed.where(F.col("time") >= cutoff)
    trimmed_messages = messages.where(F.col("time") >= cutoff)
    full = sorted(D.app_daily_new_users(feed, messages, RUN).collect())
    trimmed = sorted(D.app_daily_new_users(trimmed_feed, trimmed_messages, RUN).collect())
    assert full == trimmed


def test_group_breakdown_adds_up_to_the_report(spark, sf001):
    feed = read_feed(spark, sf001).select("user_id", "post_id", "action", "time", "exp_group")
    groups = D.exp_group_daily_metrics(feed, RUN)
    totals = {
        r.date: (r.views, r.likes)
        for r in groups.groupBy("date").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes")).collect()
    }
    summary = {r.date: (r.views, r.likes) for r in D.feed_daily_summary(feed, RUN).collect()}
    assert totals == summary


def test_segments_bound_the_daily_users(spark, odd_dir):
    feed, messages = read_feed(spark, odd_dir), read_messages(spark, odd_dir)
    segments = D.segment_daily_active_users(feed, messages, RUN)
    per_day = {
        r.date: (r.most, r.total)
        for r in segments.groupBy("date").agg(F.max("users").alias("most"), F.sum("users").alias("total")).collect()
    }
    for r in D.app_daily_active_users(feed, messages, RUN).collect():
        most, total = per_day[r.date]
        assert most <= r.users <= total


def test_restatement_cutoff_is_exclusive_at_eleven(spark):
    from fixtures import FEED_TYPE, MESSAGE_TYPE, ts

    run = "2024-04-10"
    feed = spark.createDataFrame(
        [
            (1, 1, "view", ts("2024-04-09 10:00:00"), ts("2024-04-10 10:59:59")),  # before the run
            (2, 1, "view", ts("2024-04-09 10:00:00"), ts("2024-04-10 11:00:00")),  # exactly at 11:00: late
            (2, 1, "like", ts("2024-04-08 10:00:00"), ts("2024-04-20 08:00:00")),  # weeks late
            (None, 1, "view", ts("2024-04-09 11:00:00"), ts("2024-04-09 11:00:00")),  # no user: no view
        ],
        FEED_TYPE,
    )
    messages = spark.createDataFrame(
        [(3, 1, ts("2024-04-02 09:00:00"), ts("2024-04-02 09:00:01"))], MESSAGE_TYPE
    )
    got = {r.date.isoformat(): r for r in D.late_row_restatement(feed, messages, run).collect()}
    assert sorted(got) == ["2024-04-02", "2024-04-08", "2024-04-09"]
    d9 = got["2024-04-09"]
    assert (d9.users_feed_run, d9.users_feed_all, d9.views_run, d9.views_all) == (1, 2, 1, 2)
    d8 = got["2024-04-08"]
    assert (d8.likes_run, d8.likes_all, d8.messages_all) == (0, 1, 0)
    assert (got["2024-04-02"].messages_run, got["2024-04-02"].users_feed_all) == (1, 0)


def test_long_series_keep_null_values(edge):
    feed, messages = edge
    rows = {(r.metric, r.date.day): r.value for r in D.daily_metrics_long(feed, messages, AS_OF).collect()}
    # 04-05 has a like but no views: its CTR row is kept with a NULL value.
    assert ("ctr", 5) in rows and rows[("ctr", 5)] is None
    assert rows[("likes", 5)] == 1.0
    # A series without a row for a date gives no row; the other series keep theirs.
    assert ("new_users", 5) not in rows and ("messages", 5) not in rows and ("users", 5) in rows
    assert rows[("events_app", 9)] == 7.0 and ("events_app", 5) not in rows
