"""Posts before messages, accounts that distort KPIs, and users of date ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, bind, duck
from fixtures import feed_df, message_df, ts

from dailypulse import jobs
from dailypulse.operators import attribution, ranges
from dailypulse.sources.logs import read_feed, read_messages

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])


def test_last_post_before_each_message(spark):
    feed = feed_df(
        spark,
        [
            (1, 10, "view", "2024-04-01 10:00:00"),
            (1, 12, "hide", "2024-04-02 10:59:59"),
            (1, 11, "view", "2024-04-02 10:59:59"),  # the same instant: the greater post counts
            (1, None, "view", "2024-04-02 11:00:00"),
            (1, 13, "view", "2024-04-02 11:30:00"),
            (2, 14, "view", "2024-04-02 12:00:01"),
        ],
    )
    times = ["2024-04-02 11:00:00", "2024-04-02 11:30:00", "2024-04-05 00:00:00", "2024-04-01 09:59:59"]
    messages = message_df(spark, [(1, t) for t in times] + [(2, "2024-04-02 12:00:00"), (None, times[0])] * 2)
    rows = attribution.message_last_post(feed, messages).collect()
    got = {(r.user_id, r.time): (r.post_id, r.acted_at) for r in rows}
    assert len(rows) == 6  # the repeated message has two rows
    assert got == {
        (1, ts(times[0])): (12, ts("2024-04-02 10:59:59")),
        (1, ts(times[1])): (13, ts(times[1])),
        (1, ts(times[2])): (13, ts(times[1])),
        (1, ts(times[3])): (None, None),
        (2, ts("2024-04-02 12:00:00")): (None, None),
    }


@FOLDERS
def test_last_posts_equal_their_statement(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.message_last_post(spark, data), duck(data), attribution.MESSAGE_LAST_POST_SQL)


def test_a_lone_account_distorts_every_kpi(spark):
    feed = feed_df(spark, [(1, 1, "view", "2024-04-09 10:00:00"), (None, 1, "view", "2024-04-09 10:00:00")])
    rows = attribution.kpi_distorting_accounts(feed, message_df(spark, []), "2024-04-10").collect()
    got = {(r.metric, r.user_id): (r.value, r.value_without, r.change) for r in rows}
    assert got == {("views", 1): (1, 0, -1)}  # no likes, so CTR and likes per user are 0 anyway


@FOLDERS
def test_distorting_accounts_equal_their_statement(spark, request, folder):
    data = request.getfixturevalue(folder)
    sql = bind(attribution.KPI_DISTORTING_ACCOUNTS_SQL, "2025-05-20")
    assert_same(jobs.kpi_distorting_accounts(spark, data, "2025-05-20"), duck(data), sql)


def test_ranges_equal_their_statement(spark, sf0001):
    got = jobs.date_range_active_users(spark, sf0001)
    assert_same(got, duck(sf0001), ranges.DATE_RANGE_ACTIVE_USERS_SQL)


def test_one_range_from_the_summary(spark, odd_dir):
    feed, messages = read_feed(spark, odd_dir), read_messages(spark, odd_dir)
    gaps = ranges.return_gaps(feed, messages)
    first, last = dt.date(2025, 2, 3), dt.date(2025, 3, 1)
    got = {(r.dimension, r.segment): r.users for r in ranges.users_between(gaps, first, last).collect()}
    want = duck(odd_dir).execute(
        """
        SELECT 'all', NULL, count(DISTINCT user_id) FROM a UNION ALL
        SELECT 'os', os, count(DISTINCT user_id) FROM a GROUP BY os UNION ALL
        SELECT 'source', source, count(DISTINCT user_id) FROM a GROUP BY source
        """.replace(
            "FROM a",
            f"""FROM (SELECT user_id, time, os, source FROM feed_actions
                UNION ALL SELECT user_id, time, os, source FROM message_actions)
                WHERE CAST(time AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'""",
        )
    )
    assert got == {(dimension, segment): users for dimension, segment, users in want.fetchall()}


def test_ranges_of_empty_logs(spark, odd_dir):
    feed, messages = read_feed(spark, odd_dir).limit(0), read_messages(spark, odd_dir).limit(0)
    assert ranges.date_range_active_users(feed, messages).count() == 0
