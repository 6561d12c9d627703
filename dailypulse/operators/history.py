"""KPI series over the whole log, one row per calendar day.

These serve trend analysis and re-reporting: the rows of any report window
equal what the daily run for that window gives, because the daily measures of
one date depend only on that date's rows.

New users and rolling active users need each user's earlier activity. Both are
derived from one relation, the distinct active days of each user, with the
previous and next active day attached by a window partitioned by user. That
relation holds at most one row per user and day, so even an account with a
third of all events is a few hundred rows per partition, and everything
after it aggregates per date:

* a user is new on day ``d`` for a run whose lookback starts ``L`` days
  before the run when the previous active day is absent or more than the
  allowed gap back;
* a user counts in the trailing ``W``-day window of day ``d`` exactly when
  their latest active day on or before ``d`` is within ``W - 1`` days. Each
  active day ``x`` is the latest one for days ``x .. next - 1``, so it adds
  +1 at ``x`` and -1 at ``min(next, x + W)``, and a running sum over dates
  gives exact distinct counts with two rows per user-day instead of ``W``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.columns import ratio
from dailypulse.operators import daily as D
from dailypulse.operators.changes import CHANGE_COLUMNS, CURRENT, DAY_AGO, WEEK_AGO, changes_for_dates
from dailypulse.sources.store import materialize_together

NEW_USER_GAP_DAYS = 90
ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("time").isNotNull())


def feed_daily_metrics_history(feed: DataFrame) -> DataFrame:
    """The app-report feed metrics for every date of the log."""
    return D.feed_metrics(_dated(feed)).orderBy("date")


def feed_daily_summary_history(feed: DataFrame) -> DataFrame:
    """The feed-report measures for every date of the log."""
    return D.summarize_feed(_dated(feed))


def message_daily_metrics_history(messages: DataFrame) -> DataFrame:
    """Messenger DAU, messages and messages per user for every date of the log."""
    return D.message_metrics(_dated(messages)).orderBy("date")


def app_daily_active_users_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """App-wide distinct users for every date on which either log has a row."""
    both = D.user_dates(_dated(feed)).unionByName(D.user_dates(_dated(messages)))
    return D.distinct_users(both).orderBy("date")


def active_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``user_id, date, prev_date, next_date``: each user's distinct active days with neighbours.

    The distinct step aggregates map-side first, so raw events never reach the
    per-user window; the window then sorts at most one row per user and day.
    """
    both = (
        D.user_dates(_dated(feed))
        .unionByName(D.user_dates(_dated(messages)))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    by_user = Window.partitionBy("user_id").orderBy("date")
    return both.select(
        "user_id",
        "date",
        F.lag("date").over(by_user).alias("prev_date"),
        F.lead("date").over(by_user).alias("next_date"),
    )


def app_daily_new_users_history(
    feed: DataFrame, messages: DataFrame, gap_days: int = NEW_USER_GAP_DAYS
) -> DataFrame:
    """New users of every day as that day's own report judges them.

    A user is new on ``d`` when active on ``d`` with no activity in the
    ``gap_days - 1`` days before it.
    """
    days = active_days(feed, messages)
    is_new = F.col("prev_date").isNull() | (F.datediff("date", "prev_date") >= gap_days)
    return (
        days.where(is_new)
        .groupBy("date")
        .agg(F.count("*").alias("new_users"))
        .orderBy("date")
    )


def new_users_by_run_offset(
    feed: DataFrame, messages: DataFrame, offsets, lookback_days: int = D.LOOKBACK_DAYS
) -> DataFrame:
    """``date, offset, new_users``: new users on ``date`` as the run ``date + offset`` sees them.

    A run on ``T`` looks back ``lookback_days`` days, so on ``d = T - offset``
    it counts users with no activity from ``T - lookback_days`` to ``d - 1``:
    a previous active day more than ``lookback_days - offset`` days back.
    One aggregation per date yields the new-user series of every run at once.
    """
    days = active_days(feed, messages)
    gap = F.datediff("date", "prev_date")
    return (
        days.groupBy("date")
        .agg(
            *[
                F.count(
                    F.when(F.col("prev_date").isNull() | (gap > lookback_days - k), F.lit(1))
                ).alias(f"k{k}")
                for k in offsets
            ]
        )
        .select(
            "date",
            F.inline(
                F.array(*[F.struct(F.lit(k).alias("offset"), F.col(f"k{k}").alias("new_users")) for k in offsets])
            ),
        )
    )


def calendar_span(per_date: DataFrame, active: Column) -> DataFrame:
    """Every calendar day from the first to the last row where ``active`` holds.

    ``per_date`` has at most one row per date. Days it lacks are added with
    NULL in its other columns: each row expands into itself and the empty days
    up to the next row. The ordered windows run over one row per calendar day,
    so their single partition is bounded by the calendar span, and
    ``per_date`` is read once.
    """
    values = [c for c in per_date.columns if c != "date"]
    ordered = Window.orderBy("date")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = per_date.select(
        "*",
        F.lead("date").over(ordered).alias("_next"),
        F.min(F.when(active, F.col("date"))).over(whole).alias("_first"),
        F.max(F.when(active, F.col("date"))).over(whole).alias("_last"),
    )
    expanded = marked.select(
        "*",
        F.explode(F.sequence("date", F.coalesce(F.date_sub("_next", 1), F.col("date")))).alias("_day"),
    )
    own = F.col("_day") == F.col("date")
    return expanded.where(F.col("_day").between(F.col("_first"), F.col("_last"))).select(
        F.col("_day").alias("date"), *[F.when(own, F.col(c)).alias(c) for c in values]
    )


def rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Exact DAU, WAU (7 days) and MAU (30 days) for every date of the data's span.

    Built from +1/-1 steps per user-day (see the module notes) summed per date;
    the running sum runs over one row per calendar date.
    """
    days = active_days(feed, messages)
    steps = [
        F.struct(
            F.col("date").alias("at"),
            F.lit(1).alias("active"),
            *[F.lit(1).alias(n) for n in ROLLING_WINDOWS],
        )
    ]
    for name, width in ROLLING_WINDOWS.items():
        end = F.date_add("date", width)
        stop = F.when(F.col("next_date").isNull(), end).otherwise(F.least("next_date", end))
        steps.append(
            F.struct(
                stop.alias("at"),
                F.lit(0).alias("active"),
                *[F.lit(-1 if n == name else 0).alias(n) for n in ROLLING_WINDOWS],
            )
        )
    per_day = (
        days.select(F.inline(F.array(*steps)))
        .groupBy(F.col("at").alias("date"))
        .agg(F.sum("active").alias("active"), *[F.sum(n).alias(n) for n in ROLLING_WINDOWS])
    )
    # One row per calendar date from the first to the last active day; the
    # running sum is a single ordered pass over that span, not over events.
    filled = calendar_span(per_day, F.col("active") > 0)
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = filled.select(
        "date",
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("long").alias(n) for n in ROLLING_WINDOWS],
    )
    return out.withColumn("stickiness", ratio(F.col("dau"), F.col("mau"))).orderBy("date")


def weekly_retention_cohorts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Share of each weekly cohort of new users still active in each later week.

    A user's cohort is the week (Monday to Sunday) of their first activity in
    either log over the whole data; a cohort week counts as active in week
    ``w`` with at least one row that week. Built from distinct user-weeks with
    the cohort attached by a window per user, which holds one row per week of
    activity, then counted per (cohort, week); only pairs with active users
    have a row, so week 0 always has retention 1.
    """
    weeks = (
        D.user_dates(_dated(feed))
        .unionByName(D.user_dates(_dated(messages)))
        .where(F.col("user_id").isNotNull())
        .select("user_id", F.date_trunc("week", F.col("date")).cast("date").alias("week"))
        .distinct()
    )
    with_cohort = weeks.select(
        "week", F.min("week").over(Window.partitionBy("user_id")).alias("cohort_week")
    )
    active = with_cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    cohort = Window.partitionBy("cohort_week")
    return (
        active.select(
            "cohort_week",
            "week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
            F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users")))
            .over(cohort)
            .alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", ratio(F.col("active_users"), F.col("cohort_users")))
        .orderBy("cohort_week", "week")
    )


def app_series_long_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The eleven app-report metrics for every date, each from its own history series."""
    return D.app_series_long(*_app_history_series(feed, messages))


def _app_history_series(feed: DataFrame, messages: DataFrame):
    return (
        D.distinct_users(D.user_dates(_dated(feed)).unionByName(D.user_dates(_dated(messages)))),
        app_daily_new_users_history(feed, messages),
        D.feed_metrics(_dated(feed)),
        D.message_metrics(_dated(messages)),
    )


def app_kpi_changes_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Value, day-ago and week-ago change of the eleven app metrics for every active date.

    Each date is stated as its own report states it. Ten metrics have one value per date, whatever
    the report. New users are judged from the report's own lookback, which reaches less far back
    from its baselines, so they are counted for the three dates that a report compares.

    The per-date series are computed together once (one row per date each) and read twice: as the
    dates to report and as the values to compare.
    """
    compared = [1 + offset for offset in (CURRENT, DAY_AGO, WEEK_AGO)]
    shared = materialize_together(
        {
            "users": D.distinct_users(D.user_dates(_dated(feed)).unionByName(D.user_dates(_dated(messages)))),
            "new_users": new_users_by_run_offset(feed, messages, compared).where("new_users > 0"),
            "feed": D.feed_metrics(_dated(feed)),
            "message": D.message_metrics(_dated(messages)),
        }
    )
    fixed = D.to_long(shared["users"], ["users"])
    fixed = fixed.unionByName(D.to_long(shared["feed"], D.APP_FEED_METRICS))
    fixed = fixed.unionByName(D.to_long(shared["message"], D.MESSAGE_METRICS))
    by_report = shared["new_users"].select(
        F.date_add("date", F.col("offset")).alias("as_of"),
        F.lit("new_users").alias("metric"),
        "date",
        F.col("new_users").alias("value"),
    )
    dates = shared["users"].select("date")
    reports = dates.withColumn("as_of", F.date_add("date", 1))
    others = [metric for metric in D.APP_REPORT_METRICS if metric != "new_users"]
    return (
        changes_for_dates(dates, others, fixed)
        .unionByName(changes_for_dates(reports, ["new_users"], by_report, ("as_of",)).drop("as_of"))
        .select(*CHANGE_COLUMNS)
    )


# --- the same results as DuckDB SQL statements -------------------------------

FEED_DAILY_METRICS_HISTORY_SQL = """
SELECT date, users_feed, views, likes,
       100 * likes / nullif(views, 0) AS ctr,
       views + likes AS events, posts,
       likes / nullif(users_feed, 0) AS lpu
FROM (
  SELECT CAST(time AS DATE) AS date,
         count(DISTINCT user_id) AS users_feed,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT post_id) AS posts
  FROM feed_actions WHERE time IS NOT NULL
  GROUP BY 1
) AS t
ORDER BY date
"""

MESSAGE_DAILY_METRICS_HISTORY_SQL = """
SELECT date, users_message, messages, messages / nullif(users_message, 0) AS mpu
FROM (
  SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS users_message, count(user_id) AS messages
  FROM message_actions WHERE time IS NOT NULL
  GROUP BY 1
) AS t
ORDER BY date
"""

APP_DAILY_ACTIVE_USERS_HISTORY_SQL = """
SELECT date, count(DISTINCT user_id) AS users
FROM (
  SELECT CAST(time AS DATE) AS date, user_id FROM feed_actions WHERE time IS NOT NULL
  UNION ALL
  SELECT CAST(time AS DATE) AS date, user_id FROM message_actions WHERE time IS NOT NULL
) AS t
GROUP BY date
ORDER BY date
"""

_USER_DAYS_SQL = """
  SELECT DISTINCT user_id, CAST(time AS DATE) AS date FROM (
    SELECT user_id, time FROM feed_actions
    UNION ALL
    SELECT user_id, time FROM message_actions
  ) AS a
  WHERE user_id IS NOT NULL AND time IS NOT NULL
"""

APP_DAILY_NEW_USERS_HISTORY_SQL = f"""
WITH ud AS ({_USER_DAYS_SQL})
SELECT d.date, count(*) AS new_users
FROM ud AS d
WHERE NOT EXISTS (
  SELECT 1 FROM ud AS p
  WHERE p.user_id = d.user_id AND p.date BETWEEN d.date - 89 AND d.date - 1
)
GROUP BY d.date
ORDER BY d.date
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH ud AS ({_USER_DAYS_SQL}),
spine AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM ud
),
counts AS (
  SELECT s.date,
         count(DISTINCT u.user_id) FILTER (WHERE u.date = s.date) AS dau,
         count(DISTINCT u.user_id) FILTER (WHERE u.date > s.date - 7) AS wau,
         count(DISTINCT u.user_id) AS mau
  FROM spine AS s
  LEFT JOIN ud AS u ON u.date BETWEEN s.date - 29 AND s.date
  GROUP BY s.date
)
SELECT date, dau, wau, mau, dau / nullif(mau, 0) AS stickiness
FROM counts
ORDER BY date
"""

APP_KPI_CHANGES_HISTORY_SQL = f"""
WITH f AS ({FEED_DAILY_METRICS_HISTORY_SQL.replace('ORDER BY date', '')}),
     g AS ({MESSAGE_DAILY_METRICS_HISTORY_SQL.replace('ORDER BY date', '')}),
     u AS ({APP_DAILY_ACTIVE_USERS_HISTORY_SQL.replace('ORDER BY date', '')}),
     ud AS ({_USER_DAYS_SQL}),
     -- New users of a date as the report of its own, the next and the seventh day after judges them.
     n AS (
       SELECT d.date, CAST(d.date + k - 1 AS DATE) AS report_date, count(*) AS new_users
       FROM ud AS d, (VALUES (1), (2), (8)) AS o(k)
       WHERE NOT EXISTS (
         SELECT 1 FROM ud AS p
         WHERE p.user_id = d.user_id AND p.date BETWEEN d.date + k - 90 AND d.date - 1
       )
       GROUP BY d.date, k
     ),
     l AS (
       SELECT 'users' AS metric, date, CAST(users AS DOUBLE) AS value, CAST(NULL AS DATE) AS report_date FROM u
       UNION ALL SELECT 'new_users', date, CAST(new_users AS DOUBLE), report_date FROM n
       UNION ALL SELECT 'users_feed', date, CAST(users_feed AS DOUBLE), NULL FROM f
       UNION ALL SELECT 'posts', date, CAST(posts AS DOUBLE), NULL FROM f
       UNION ALL SELECT 'views', date, CAST(views AS DOUBLE), NULL FROM f
       UNION ALL SELECT 'likes', date, CAST(likes AS DOUBLE), NULL FROM f
       UNION ALL SELECT 'ctr', date, ctr, NULL FROM f
       UNION ALL SELECT 'lpu', date, lpu, NULL FROM f
       UNION ALL SELECT 'users_message', date, CAST(users_message AS DOUBLE), NULL FROM g
       UNION ALL SELECT 'messages', date, CAST(messages AS DOUBLE), NULL FROM g
       UNION ALL SELECT 'mpu', date, mpu, NULL FROM g
     ),
     m(metric) AS (VALUES ('users'), ('new_users'), ('users_feed'), ('posts'), ('views'), ('likes'),
                          ('ctr'), ('lpu'), ('users_message'), ('messages'), ('mpu'))
SELECT u.date, m.metric, c.value,
       (c.value - d.value) / nullif(d.value, 0) AS day_change,
       (c.value - w.value) / nullif(w.value, 0) AS week_change
FROM u, m
LEFT JOIN l AS c ON c.metric = m.metric AND c.date = u.date AND coalesce(c.report_date, u.date) = u.date
LEFT JOIN l AS d ON d.metric = m.metric AND d.date = u.date - 1 AND coalesce(d.report_date, u.date) = u.date
LEFT JOIN l AS w ON w.metric = m.metric AND w.date = u.date - 7 AND coalesce(w.report_date, u.date) = u.date
ORDER BY u.date, m.metric
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH ud AS ({_USER_DAYS_SQL}),
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ud),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
a AS (
  SELECT c.cohort_week, uw.week, count(*) AS active_users
  FROM uw JOIN c ON uw.user_id = c.user_id
  GROUP BY c.cohort_week, uw.week
)
SELECT a.cohort_week, a.week, CAST((a.week - a.cohort_week) / 7 AS INTEGER) AS weeks_after,
       s.active_users AS cohort_users, a.active_users,
       a.active_users / nullif(s.active_users, 0) AS retention
FROM a JOIN a AS s ON s.cohort_week = a.cohort_week AND s.week = a.cohort_week
ORDER BY a.cohort_week, a.week
"""
