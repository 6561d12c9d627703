"""Who uses the app over time: weekly growth accounting and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.partitions import tasks_for
from dailypulse.operators.history import NEW_USER_GAP_DAYS, active_days


def weekly_audience_flow(
    feed: DataFrame, messages: DataFrame, gap_days: int = NEW_USER_GAP_DAYS
) -> DataFrame:
    """Active users of every week from Monday on, as new, retained and returned, and the lost ones.

    Each user counts once a week, on the first active day in it. The day before that tells where
    the user comes from: none within ``gap_days`` makes a new user, one in the last week a
    retained user. Weeks without users are filled in with zeros.
    """
    week = F.trunc("date", "week")
    last_week = F.trunc("prev_date", "week")
    is_new = F.col("prev_date").isNull() | (F.datediff("date", "prev_date") >= gap_days)
    weeks = (
        active_days(feed, messages)
        .where(F.col("prev_date").isNull() | (last_week < week))
        .groupBy(week.alias("first_week"))
        .agg(
            F.count("*").alias("active"),
            F.count_if(is_new).alias("new_users"),
            F.count_if(last_week == F.date_sub(week, 7)).alias("retained"),
        )
    )
    # From here on there is one row per week.
    by_week = Window.orderBy("first_week")
    until = F.coalesce(F.date_sub(F.lead("first_week").over(by_week), 7), F.col("first_week"))
    filled = weeks.withColumn("until", until).select(
        F.explode(F.sequence("first_week", "until", F.expr("INTERVAL 7 DAYS"))).alias("week"), "*"
    )

    def count(name: str):
        return F.when(F.col("week") == F.col("first_week"), F.col(name)).otherwise(0).alias(name)

    before = F.lag("active", 1, 0).over(Window.orderBy("week"))
    return (
        filled.select("week", count("active"), count("new_users"), count("retained"))
        .withColumn("returned", F.col("active") - F.col("new_users") - F.col("retained"))
        .withColumn("lost", before - F.col("retained"))
        .orderBy("week")
    )


def user_sessions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user's sessions over both logs, split where no row came for more than 30 minutes.

    Rows in one half of a clock hour are always in one session. They are combined first, dealt by
    user and day, so even an automated account is at most 48 rows a day when its gaps are looked for.
    """
    tasks = tasks_for(feed, messages)
    rows = feed.select("user_id", "time", F.lit(1).alias("feed"), F.lit(0).alias("message")).unionByName(
        messages.select("user_id", "time", F.lit(0).alias("feed"), F.lit(1).alias("message"))
    )
    halves = (
        rows.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
        .withColumn("date", F.to_date("time"))
        .repartition(tasks, "user_id", "date")
        .groupBy("user_id", "date", F.hour("time"), F.minute("time") >= 30)
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.sum("feed").alias("feed_rows"),
            F.sum("message").alias("messages"),
        )
        .select("user_id", "first", "last", "feed_rows", "messages")
        .repartition(tasks, "user_id")
    )
    by_user = Window.partitionBy("user_id").orderBy("first")
    gap = F.col("first") - F.lag("last").over(by_user)
    starts = F.when(gap > F.expr("INTERVAL '30' MINUTE"), 1).otherwise(0)
    return (
        halves.withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(by_user))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


WEEKLY_AUDIENCE_FLOW_SQL = """
WITH days AS (
    SELECT DISTINCT user_id, CAST(time AS DATE) AS date
    FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), user_weeks AS (
    SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week, min(date) AS first_date
    FROM days GROUP BY ALL
), judged AS (
    SELECT w.*,
        NOT EXISTS (FROM days d WHERE d.user_id = w.user_id
            AND d.date < w.first_date AND d.date >= w.first_date - 89) AS is_new,
        EXISTS (FROM user_weeks p WHERE p.user_id = w.user_id AND p.week = w.week - 7) AS retained,
        EXISTS (FROM user_weeks n WHERE n.user_id = w.user_id AND n.week = w.week + 7) AS stays
    FROM user_weeks w
), weeks AS (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
    FROM user_weeks
)
SELECT week,
    (SELECT count(*) FROM judged j WHERE j.week = weeks.week) AS active,
    (SELECT count(*) FROM judged j WHERE j.week = weeks.week AND is_new) AS new_users,
    (SELECT count(*) FROM judged j WHERE j.week = weeks.week AND retained) AS retained,
    (SELECT count(*) FROM judged j WHERE j.week = weeks.week AND NOT is_new AND NOT retained) AS returned,
    (SELECT count(*) FROM judged j WHERE j.week = weeks.week - 7 AND NOT stays) AS lost
FROM weeks ORDER BY week
"""

USER_SESSIONS_SQL = """
WITH both_logs AS (
    SELECT user_id, time, 1 AS feed FROM feed_actions
    UNION ALL SELECT user_id, time, 0 FROM message_actions
), gaps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE AS starts
    FROM both_logs WHERE user_id IS NOT NULL AND time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY time) AS session FROM gaps
)
SELECT user_id, min(time) AS started_at, max(time) AS ended_at,
    CAST(sum(feed) AS BIGINT) AS feed_rows, CAST(sum(1 - feed) AS BIGINT) AS messages
FROM numbered GROUP BY user_id, session
"""
