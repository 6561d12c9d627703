"""Distinct active users of any date range, from a summary that never grows past the calendar.

A user active several times in a range must count once. They do if only their first active day in the
range counts, and an active day is the first one in ``[a, b]`` exactly when it lies in it and the user's
previous active day is before ``a``. So it is enough to know how many users were active on each date
with each previous date: at most one row per pair of dates and segment, whatever the number of users.
Any range is then a sum over this summary, exact and without the logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.columns import event_date
from dailypulse.functions.partitions import tasks_for
from dailypulse.sources.store import materialize

DIMENSIONS = ("os", "source")


def return_gaps(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``dimension, segment, date, previous, users``: users active on ``date`` and last on ``previous``.

    ``previous`` is null for a first active day. Dimension ``all`` has every user; in the others
    only rows of the segment count, and null is a segment too. Repeated rows are dropped by user and
    date first, so a user's rows meet only when they are at most a few a day.
    """
    tasks = tasks_for(feed, messages)
    columns = ["user_id", event_date().alias("date"), *DIMENSIONS]
    days = (
        feed.select(columns)
        .unionByName(messages.select(columns))
        .where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .repartition(tasks, "user_id", "date")
        .distinct()
        .repartition(tasks, "user_id")
    )
    views = [("all", F.lit(None).cast("string")), *[(name, F.col(name)) for name in DIMENSIONS]]
    segments = F.array(
        *[F.struct(F.lit(name).alias("dimension"), value.alias("segment")) for name, value in views]
    )
    by_user = Window.partitionBy("dimension", "segment", "user_id").orderBy("date")
    return (
        days.select("user_id", "date", F.inline(segments))
        .distinct()
        .withColumn("previous", F.lag("date").over(by_user))
        .groupBy("dimension", "segment", "date", "previous")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def users_between(gaps: DataFrame, first, last) -> DataFrame:
    """``dimension, segment, users`` of one range, summed from ``return_gaps``."""
    start = F.lit(first).cast("date")
    new = F.col("previous").isNull() | (F.col("previous") < start)
    inside = F.col("date").between(start, F.lit(last).cast("date"))
    return gaps.where(new & inside).groupBy("dimension", "segment").agg(F.sum("users").alias("users"))


def date_range_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct users of every range between two active dates, for the app and its segments.

    Returns ``dimension, segment, first_date, last_date, users`` for ranges with users. Two running
    sums over pairs of dates build all ranges: over the previous dates before each start, and over
    the dates from the start on.
    """
    gaps = materialize(return_gaps(feed, messages))
    # The calendar: one entry per active date.
    dates = [row.date for row in gaps.select("date").distinct().orderBy("date").collect()]
    if not dates:
        return gaps.select(
            "dimension", "segment", F.col("date").alias("first_date"), F.col("date").alias("last_date"), "users"
        )
    calendar = F.array(*[F.lit(date) for date in dates])

    def number(date: str) -> Column:
        """The place of a date in the calendar, and 0 for none."""
        return F.coalesce(F.array_position(calendar, F.col(date)), F.lit(0)).cast("int")

    key = ["dimension", "segment"]
    # Users last seen on date number p are new to ranges that start after it, from p + 1 on.
    known = gaps.select(*key, (number("previous") + 1).alias("start"), number("date").alias("day"), "users")
    pairs = (
        gaps.select(*key)
        .distinct()
        .select(*key, F.explode(F.sequence(F.lit(1), F.lit(len(dates)))).alias("day"))
        .select(*key, F.explode(F.sequence(F.lit(1), "day")).alias("start"), "day", F.lit(0).alias("users"))
    )
    new = Window.partitionBy(*key, "day").orderBy("start")
    total = Window.partitionBy(*key, "start").orderBy("day")
    return (
        known.unionByName(pairs)
        .groupBy(*key, "start", "day")
        .agg(F.sum("users").alias("users"))
        .withColumn("users", F.sum("users").over(new))
        .withColumn("users", F.sum("users").over(total))
        .where("users > 0")
        .select(
            *key,
            F.element_at(calendar, F.col("start")).alias("first_date"),
            F.element_at(calendar, F.col("day")).alias("last_date"),
            "users",
        )
    )


# --- the same result as a DuckDB SQL statement: every range counted by itself ---

DATE_RANGE_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(time AS DATE) AS date, os, source
  FROM (SELECT user_id, time, os, source FROM feed_actions
        UNION ALL SELECT user_id, time, os, source FROM message_actions)
  WHERE user_id IS NOT NULL AND time IS NOT NULL
),
s AS (
  SELECT 'all' AS dimension, NULL AS segment, user_id, date FROM a
  UNION SELECT 'os', os, user_id, date FROM a
  UNION SELECT 'source', source, user_id, date FROM a
),
d AS (SELECT DISTINCT date FROM a)
SELECT dimension, segment, f.date AS first_date, l.date AS last_date, count(DISTINCT user_id) AS users
FROM d AS f JOIN d AS l ON f.date <= l.date JOIN s ON s.date BETWEEN f.date AND l.date
GROUP BY dimension, segment, f.date, l.date
"""
