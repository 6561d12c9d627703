"""Generated logs with nulls, repeats and odd actions: Spark results against DuckDB and invariants."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import bind
from dailypulse.operators import daily as D
from dailypulse.operators import history as H
from fixtures import FEED_TYPE, MESSAGE_TYPE

RUN = dt.date(2024, 6, 1)
START = dt.datetime(2024, 2, 20)  # more than 90 days before the run, so lookback edges are hit

# Actions include exact ones and look-alikes that must not count as events.
ACTIONS = ["view", "like", "View", "like ", "viеw", "share", None]

times = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=103 * 24 - 1).map(lambda h: START + dt.timedelta(hours=h)),
    st.integers(min_value=80, max_value=103).map(lambda d: START + dt.timedelta(days=d, seconds=86399)),
)
users = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
feed_rows = st.lists(
    st.tuples(users, st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(ACTIONS), times), max_size=40
)
message_rows = st.lists(st.tuples(users, times), max_size=20)


def _frames(spark, feed, messages):
    f = spark.createDataFrame([(u, p, a, t, t or START) for u, p, a, t in feed], FEED_TYPE)
    m = spark.createDataFrame([(u, 1, t, t or START) for u, t in messages], MESSAGE_TYPE)
    return f, m


def _duck(feed, messages):
    con = duckdb.connect()
    fdf = pd.DataFrame(feed, columns=["user_id", "post_id", "action", "time"]).astype(
        {"user_id": "Int64", "post_id": "Int64", "action": "object", "time": "datetime64[us]"}
    )
    mdf = pd.DataFrame(messages, columns=["user_id", "time"]).astype({"user_id": "Int64", "time": "datetime64[us]"})
    con.register("feed_actions", fdf)
    con.register("message_actions", mdf)
    return con


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(None if isinstance(v, float) and math.isnan(v) else round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feed_rows, messages=message_rows)
def test_generated_logs_match_sql(spark, feed, messages):
    f, m = _frames(spark, feed, messages)
    con = _duck(feed, messages)
    cases = [
        (D.feed_daily_metrics(f, RUN), bind(D.FEED_DAILY_METRICS_SQL, RUN.isoformat())),
        (D.app_daily_active_users(f, m, RUN), bind(D.APP_DAILY_ACTIVE_USERS_SQL, RUN.isoformat())),
        (D.app_daily_new_users(f, m, RUN), bind(D.APP_DAILY_NEW_USERS_SQL, RUN.isoformat())),
        (H.app_daily_new_users_history(f, m), H.APP_DAILY_NEW_USERS_HISTORY_SQL),
        (H.rolling_active_users(f, m), H.ROLLING_ACTIVE_USERS_SQL),
    ]
    for df, sql in cases:
        assert _norm(df.collect()) == _norm(con.execute(sql).fetchall())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feed_rows, messages=message_rows)
def test_generated_logs_invariants(spark, feed, messages):
    f, m = _frames(spark, feed, messages)
    users = {r.date: r.users for r in D.app_daily_active_users(f, m, RUN).collect()}
    new = {r.date: r.new_users for r in D.app_daily_new_users(f, m, RUN).collect()}
    feed_users = {r.date: r.users_feed for r in D.feed_daily_metrics(f, RUN).collect()}
    msg_users = {r.date: r.users_message for r in D.message_daily_metrics(m, RUN).collect()}
    for day, n in new.items():
        assert 0 < n <= users[day]
    for day, u in users.items():
        assert max(feed_users.get(day, 0), msg_users.get(day, 0)) <= u <= feed_users.get(day, 0) + msg_users.get(day, 0)
    doubled = {r.date: r.users for r in D.app_daily_active_users(f.unionByName(f), m.unionByName(m), RUN).collect()}
    assert doubled == users
