"""Hand-written activity rows covering the window edges of one report run.

The run date is 2024-04-10, so the report window is 04-02 .. 04-09 and the
90-day lookback starts on 01-11. Each row's comment says what it tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

AS_OF = dt.date(2024, 4, 10)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


FEED_ROWS = [
    (2, 10, "view", "2024-01-10 23:59:59"),  # T-91: outside the lookback
    (1, 10, "view", "2024-01-11 00:00:00"),  # T-90: inside, so user 1 is never new
    (3, 10, "view", "2024-04-01 23:59:59"),  # T-9: in the lookback only
    (1, 10, "view", "2024-04-02 00:00:00"),  # first instant of the window
    (1, 10, "like", "2024-04-02 00:01:00"),
    (2, 11, "view", "2024-04-02 10:00:00"),  # returning user is new again
    (3, 11, "like", "2024-04-05 09:00:00"),  # day with no views, messages or new users
    (1, 12, "view", "2024-04-08 08:00:00"),
    (1, 12, "view", "2024-04-08 08:00:00"),  # duplicate counts twice
    (3, 12, "view", "2024-04-08 09:00:00"),
    (3, 12, "like", "2024-04-08 09:01:00"),
    (5, 13, "view", "2024-04-08 12:00:00"),  # not new: first seen in messages
    (1, 13, "view", "2024-04-09 07:00:00"),
    (1, 13, "like", "2024-04-09 07:01:00"),
    (7, 15, "share", "2024-04-09 12:00:00"),  # other action: a user and a post, no event
    (None, 13, "view", "2024-04-09 13:00:00"),  # null user: neither a user nor a view
    (6, 14, "view", "2024-04-09 23:59:58"),
    (6, 14, "like", "2024-04-09 23:59:59"),  # last second of the window
    (8, 15, "view", "2024-04-10 00:00:00"),  # T: excluded
]

MESSAGE_ROWS = [
    (1, "2024-04-02 11:00:00"),  # in both logs, counted once in app DAU
    (5, "2024-04-02 12:00:00"),  # new through messages
    (4, "2024-04-08 10:00:00"),  # message-only user
    (4, "2024-04-08 10:05:00"),
    (1, "2024-04-09 08:00:00"),
    (4, "2024-04-09 09:00:00"),
    (4, "2024-04-09 09:30:00"),
    (8, "2024-04-10 00:00:00"),  # T: excluded
]

FEED_TYPE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
MESSAGE_TYPE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def feed_df(spark, rows=FEED_ROWS):
    return spark.createDataFrame(
        [(u, p, a, ts(t), ts(t)) for u, p, a, t in rows], FEED_TYPE
    )


def message_df(spark, rows=MESSAGE_ROWS):
    return spark.createDataFrame([(u, 99, ts(t), ts(t)) for u, t in rows], MESSAGE_TYPE)


# Expected daily values; None where the series has no row for the date.
EXPECTED = {
    # date: users, new_users, users_feed, views, likes, posts, users_message, messages, ctr, lpu, mpu, events_app
    dt.date(2024, 4, 2): (3, 2, 2, 2, 1, 2, 2, 2, 50.0, 0.5, 1.0, 5),
    dt.date(2024, 4, 5): (1, None, 1, 0, 1, 1, None, None, None, 1.0, None, None),
    dt.date(2024, 4, 8): (4, 1, 3, 4, 1, 2, 1, 2, 25.0, 1 / 3, 2.0, 7),
    dt.date(2024, 4, 9): (4, 2, 3, 2, 2, 3, 2, 3, 100.0, 2 / 3, 1.5, 7),
}

# Changes stated by the app report of 2024-04-10 (report date 04-09).
EXPECTED_APP_CHANGES = {
    "users": (4, 0.0, 1 / 3),
    "new_users": (2, 1.0, 0.0),
    "users_feed": (3, 0.0, 0.5),
    "posts": (3, 0.5, 0.5),
    "views": (2, -0.5, 0.0),
    "likes": (2, 1.0, 1.0),
    "ctr": (100.0, 3.0, 1.0),
    "lpu": (2 / 3, 1.0, 1 / 3),
    "users_message": (2, 1.0, 0.0),
    "messages": (3, 0.5, 0.5),
    "mpu": (1.5, -0.25, 0.5),
}
