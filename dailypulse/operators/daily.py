"""Daily KPI series of one report run.

Every function takes the activity logs plus the run date ``as_of`` (T) and
returns one row per calendar date of the report window ``[T-days, T-1]``.
The window is applied as a literal range on the event time, so at scale only
those days are read: a range on ``time`` is pushed into the Parquet scan, and a
clean log partitioned by ``event_date`` is pruned to the window's folders.

Exact distinct counts are planned by Spark as a partial aggregation on
``(date, key)`` before the shuffle. A hot key -- an automated account with a
tenth of all rows, or a promoted post -- therefore collapses to one row per
task and date before anything moves, and the shuffle carries distinct pairs,
never raw events.

The ``*_SQL`` constants below state each result in DuckDB SQL over the raw
tables, with ``:as_of`` standing for the run date; tests compare each function
with its statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.columns import (
    LIKE,
    REPORT_HOUR,
    VIEW,
    as_date,
    at_hour,
    count_action,
    event_date,
    ratio,
)
from dailypulse.sources.logs import report_window, rows_in_days, time_type_name

WINDOW_DAYS = 8
LOOKBACK_DAYS = 90


# --- shared aggregations over already-filtered rows ------------------------


def summarize_feed(rows: DataFrame) -> DataFrame:
    """Feed-report measures per date: ``date, users, views, likes, ctr``."""
    return (
        rows.groupBy(event_date().alias("date"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            count_action(VIEW).alias("views"),
            count_action(LIKE).alias("likes"),
        )
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")) * 100)
    )


def feed_metrics(rows: DataFrame) -> DataFrame:
    """App-report feed measures per date, including distinct posts and likes per user."""
    return (
        rows.groupBy(event_date().alias("date"))
        .agg(
            F.count_distinct("user_id").alias("users_feed"),
            count_action(VIEW).alias("views"),
            count_action(LIKE).alias("likes"),
            F.count_distinct("post_id").alias("posts"),
        )
        .select(
            "date",
            "users_feed",
            "views",
            "likes",
            ratio(100 * F.col("likes"), F.col("views")).alias("ctr"),
            (F.col("views") + F.col("likes")).alias("events"),
            "posts",
            ratio(F.col("likes"), F.col("users_feed")).alias("lpu"),
        )
    )


def summary_from_feed_metrics(feed_series: DataFrame) -> DataFrame:
    """The feed-report measures from the app-report feed series of the same rows.

    ``users_feed``, ``views`` and ``likes`` are the same counts; only the CTR
    is recomputed in the feed report's own order, ``likes / views * 100``.
    """
    return feed_series.select(
        "date",
        F.col("users_feed").alias("users"),
        "views",
        "likes",
        (ratio(F.col("likes"), F.col("views")) * 100).alias("ctr"),
    )


def message_metrics(rows: DataFrame) -> DataFrame:
    """Messenger measures per date: senders, messages and messages per sender."""
    return (
        rows.groupBy(event_date().alias("date"))
        .agg(
            F.count_distinct("user_id").alias("users_message"),
            F.count("user_id").alias("messages"),
        )
        .withColumn("mpu", ratio(F.col("messages"), F.col("users_message")))
    )


def user_dates(df: DataFrame) -> DataFrame:
    """``date, user_id`` of every row (user may be NULL)."""
    return df.select(event_date().alias("date"), "user_id")


def distinct_users(both: DataFrame) -> DataFrame:
    """Distinct non-null users per date over rows of both logs."""
    return both.groupBy("date").agg(F.count_distinct("user_id").alias("users"))


def _both_logs(feed: DataFrame, messages: DataFrame, first, last) -> DataFrame:
    return user_dates(rows_in_days(feed, first, last)).unionByName(
        user_dates(rows_in_days(messages, first, last))
    )


def _in_window(feed: DataFrame, as_of, days: int) -> DataFrame:
    first, last = report_window(as_of, days)
    return rows_in_days(feed, first, last)


# --- public series of one run ---------------------------------------------


def feed_daily_summary(feed: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Daily feed DAU, views, likes and CTR (``likes / views * 100``) of the report window."""
    return summarize_feed(_in_window(feed, as_of, days)).orderBy("date")


def feed_daily_metrics(feed: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Daily feed DAU, views, likes, CTR (``100 * likes / views``), events, posts and likes per user."""
    return feed_metrics(_in_window(feed, as_of, days)).orderBy("date")


def message_daily_metrics(messages: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Daily messenger DAU, messages and messages per user of the report window."""
    return message_metrics(_in_window(messages, as_of, days)).orderBy("date")


def app_daily_active_users(
    feed: DataFrame, messages: DataFrame, as_of, days: int = WINDOW_DAYS
) -> DataFrame:
    """Distinct users per day over both logs; a user active in both counts once."""
    return active_users_series(feed, messages, as_of, days).orderBy("date")


def active_users_series(feed, messages, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    first, last = report_window(as_of, days)
    return distinct_users(_both_logs(feed, messages, first, last))


def _lookback_user_dates(feed, messages, as_of, lookback_days):
    first, last = report_window(as_of, lookback_days)
    tagged = []
    for df, source in ((feed, "feed"), (messages, "message")):
        tagged.append(
            rows_in_days(df, first, last)
            .where(F.col("user_id").isNotNull())
            .select("user_id", event_date().alias("date"), F.lit(source).alias("source"))
        )
    return tagged[0].unionByName(tagged[1])


def app_daily_new_users(
    feed: DataFrame,
    messages: DataFrame,
    as_of,
    days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Users per day of the window whose first activity within the lookback is that day.

    The earliest date is taken per user over the whole lookback first and the
    window applied after; filtering earlier would make every active user new.
    One shuffle on ``user_id``, after a map-side minimum per user.
    """
    return new_users_series(feed, messages, as_of, days, lookback_days).orderBy("date")


def new_users_series(
    feed, messages, as_of, days: int = WINDOW_DAYS, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    first, last = report_window(as_of, days)
    firsts = (
        _lookback_user_dates(feed, messages, as_of, lookback_days)
        .groupBy("user_id")
        .agg(F.min("date").alias("date"))
    )
    return (
        firsts.where(F.col("date").between(F.lit(first), F.lit(last)))
        .groupBy("date")
        .agg(F.count("*").alias("new_users"))
    )


def join_on_date(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join of two daily series.

    A daily series has at most one row per calendar day of its window, so the
    right side is broadcast; its size is bounded by the window length, not by
    the data.
    """
    return left.join(F.broadcast(right), "date", "inner")


def app_daily_events(
    feed: DataFrame, messages: DataFrame, as_of, days: int = WINDOW_DAYS
) -> DataFrame:
    """Views + likes + messages per day, for days with both feed and message metrics."""
    return events_from_series(
        feed_metrics(_in_window(feed, as_of, days)),
        message_metrics(_in_window(messages, as_of, days)),
    ).orderBy("date")


def events_from_series(feed_series: DataFrame, message_series: DataFrame) -> DataFrame:
    return join_on_date(feed_series, message_series).select(
        "date", (F.col("events") + F.col("messages")).alias("events_app")
    )


OVERVIEW_COLUMNS = [
    "date",
    "users_feed",
    "views",
    "likes",
    "ctr",
    "events",
    "posts",
    "lpu",
    "users_message",
    "messages",
    "mpu",
    "new_users",
    "users",
    "events_app",
]


def overview_from_series(feed_s, message_s, new_users_s, users_s) -> DataFrame:
    merged = join_on_date(join_on_date(join_on_date(feed_s, message_s), new_users_s), users_s)
    return merged.withColumn("events_app", F.col("events") + F.col("messages")).select(
        *OVERVIEW_COLUMNS
    )


def app_daily_overview(
    feed: DataFrame, messages: DataFrame, as_of, days: int = WINDOW_DAYS
) -> DataFrame:
    """All daily app metrics in one wide row, for days present in all four series."""
    return overview_from_series(
        feed_metrics(_in_window(feed, as_of, days)),
        message_metrics(_in_window(messages, as_of, days)),
        new_users_series(feed, messages, as_of, days),
        active_users_series(feed, messages, as_of, days),
    ).orderBy("date")


def user_first_seen(
    feed: DataFrame, messages: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each user's first active day within the lookback and the log(s) active that day."""
    per_source = (
        _lookback_user_dates(feed, messages, as_of, lookback_days)
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col("source") == "feed", F.col("date"))).alias("feed_first"),
            F.min(F.when(F.col("source") == "message", F.col("date"))).alias("message_first"),
        )
        .withColumn("first_date", F.least("feed_first", "message_first"))
    )
    return per_source.select(
        "user_id",
        "first_date",
        F.coalesce(F.col("feed_first") == F.col("first_date"), F.lit(False)).alias("in_feed_first"),
        F.coalesce(F.col("message_first") == F.col("first_date"), F.lit(False)).alias(
            "in_message_first"
        ),
    )


def daily_user_activity(
    feed: DataFrame, messages: DataFrame, as_of, days: int = WINDOW_DAYS
) -> DataFrame:
    """One row per user and active day of the window with feed rows, views, likes and messages."""
    first, last = report_window(as_of, days)
    zero = F.lit(0).cast("long")
    feed_rows = (
        rows_in_days(feed, first, last)
        .where(F.col("user_id").isNotNull())
        .select(
            event_date().alias("date"),
            "user_id",
            F.lit(1).cast("long").alias("feed_rows"),
            F.coalesce((F.col("action") == VIEW).cast("long"), zero).alias("views"),
            F.coalesce((F.col("action") == LIKE).cast("long"), zero).alias("likes"),
            zero.alias("messages"),
        )
    )
    message_rows = (
        rows_in_days(messages, first, last)
        .where(F.col("user_id").isNotNull())
        .select(
            event_date().alias("date"),
            "user_id",
            zero.alias("feed_rows"),
            zero.alias("views"),
            zero.alias("likes"),
            F.lit(1).cast("long").alias("messages"),
        )
    )
    return (
        feed_rows.unionByName(message_rows)
        .groupBy("date", "user_id")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.sum("messages").alias("messages"),
        )
    )


def to_long(series: DataFrame, metrics: list[str]) -> DataFrame:
    """``metric, date, value`` rows of a daily series; values widen to double, NULLs stay."""
    return series.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col("date").alias("date"),
                        F.col(m).cast("double").alias("value"),
                    )
                    for m in metrics
                ]
            )
        )
    )


FEED_METRICS = ["users_feed", "views", "likes", "ctr", "events", "posts", "lpu"]
MESSAGE_METRICS = ["users_message", "messages", "mpu"]

# Metrics of the feed report, in report order.
FEED_REPORT_METRICS = ["users", "views", "likes", "ctr"]

# Metrics of the app report, in report order, each read from its own series.
APP_REPORT_METRICS = [
    "users",
    "new_users",
    "users_feed",
    "posts",
    "views",
    "likes",
    "ctr",
    "lpu",
    "users_message",
    "messages",
    "mpu",
]
APP_FEED_METRICS = ["users_feed", "posts", "views", "likes", "ctr", "lpu"]


def app_series_long(users_s, new_users_s, feed_s, message_s) -> DataFrame:
    """The app-report metrics in long form, each from its own daily series."""
    return (
        to_long(users_s, ["users"])
        .unionByName(to_long(new_users_s, ["new_users"]))
        .unionByName(to_long(feed_s, APP_FEED_METRICS))
        .unionByName(to_long(message_s, MESSAGE_METRICS))
    )


def daily_metrics_long(
    feed: DataFrame, messages: DataFrame, as_of, days: int = WINDOW_DAYS
) -> DataFrame:
    """Every daily app metric of the window in long form, each from its own series."""
    feed_s = feed_metrics(_in_window(feed, as_of, days))
    message_s = message_metrics(_in_window(messages, as_of, days))
    parts = [
        to_long(active_users_series(feed, messages, as_of, days), ["users"]),
        to_long(new_users_series(feed, messages, as_of, days), ["new_users"]),
        to_long(feed_s, FEED_METRICS),
        to_long(message_s, MESSAGE_METRICS),
        to_long(events_from_series(feed_s, message_s), ["events_app"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def post_daily_engagement(feed: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Per post and day of the window: distinct users, views, likes and CTR."""
    rows = _in_window(feed, as_of, days).where(F.col("post_id").isNotNull())
    return (
        rows.groupBy(event_date().alias("date"), "post_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            count_action(VIEW).alias("views"),
            count_action(LIKE).alias("likes"),
        )
        .withColumn("ctr", ratio(100 * F.col("likes"), F.col("views")))
    )


def exp_group_daily_metrics(feed: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Feed DAU, views, likes and CTR per day of the window and A/B group (``exp_group``).

    Rows are split by the group the acting user had when acting, so an
    experiment's effect on the feed report's KPIs can be read next to the
    report. The group is one of a handful of values: the shuffle is keyed by
    ``(date, exp_group, user_id)`` pairs combined map-side, never by group alone.
    """
    rows = _in_window(feed, as_of, days)
    return (
        rows.groupBy(event_date().alias("date"), "exp_group")
        .agg(
            F.count_distinct("user_id").alias("users"),
            count_action(VIEW).alias("views"),
            count_action(LIKE).alias("likes"),
        )
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")) * 100)
        .orderBy("date", "exp_group")
    )


def segment_daily_active_users(
    feed: DataFrame, messages: DataFrame, as_of, days: int = WINDOW_DAYS
) -> DataFrame:
    """App-wide distinct users per day of the window, platform (``os``) and channel (``source``).

    Segments come from the profile copied on each row, so a user seen with
    two segments on one day counts in both. Distinct pairs are combined
    map-side per (date, os, source, user) before the shuffle.
    """
    first, last = report_window(as_of, days)
    cols = [event_date().alias("date"), "os", "source", "user_id"]
    both = rows_in_days(feed, first, last).select(*cols).unionByName(
        rows_in_days(messages, first, last).select(*cols)
    )
    return (
        both.groupBy("date", "os", "source")
        .agg(F.count_distinct("user_id").alias("users"))
        .orderBy("date", "os", "source")
    )


def _cond_count_distinct(cond: Column, col: str) -> Column:
    return F.count_distinct(F.when(cond, F.col(col)))


def late_row_restatement(
    feed: DataFrame, messages: DataFrame, as_of, days: int = WINDOW_DAYS
) -> DataFrame:
    """Feed and message metrics per window day as the 11:00 run saw them and as the full log has them.

    ``_run`` columns count rows received before T 11:00, ``_all`` columns every
    row. The feed side aggregates per ``(date, user_id)`` first -- whether the
    user had a row in time, and their view and like counts -- and then per
    date, so both distinct-user counts come from one map-side-combined shuffle
    instead of duplicating every row once per distinct count.
    """
    first, last = report_window(as_of, days)
    run = as_date(as_of)
    f = rows_in_days(feed, first, last)
    m = rows_in_days(messages, first, last)
    f_on_time = F.col("received_at") < at_hour(run, REPORT_HOUR, time_type_name(feed, "received_at"))
    m_on_time = F.col("received_at") < at_hour(
        run, REPORT_HOUR, time_type_name(messages, "received_at")
    )
    is_view, is_like = F.col("action") == VIEW, F.col("action") == LIKE
    per_user = f.groupBy(event_date().alias("date"), "user_id").agg(
        F.max(f_on_time).alias("seen_on_time"),
        F.count(F.when(f_on_time & is_view, F.lit(1))).alias("views_run"),
        F.count(F.when(is_view, F.lit(1))).alias("views_all"),
        F.count(F.when(f_on_time & is_like, F.lit(1))).alias("likes_run"),
        F.count(F.when(is_like, F.lit(1))).alias("likes_all"),
    )
    known = F.col("user_id").isNotNull()
    feed_part = per_user.groupBy("date").agg(
        F.count(F.when(known & F.col("seen_on_time"), F.lit(1))).alias("users_feed_run"),
        F.count("user_id").alias("users_feed_all"),
        *[
            F.sum(F.when(known, F.col(c)).otherwise(F.lit(0))).alias(c)
            for c in ("views_run", "views_all", "likes_run", "likes_all")
        ],
    )
    message_part = m.groupBy(event_date().alias("date")).agg(
        F.count(F.when(m_on_time, F.col("user_id"))).alias("messages_run"),
        F.count("user_id").alias("messages_all"),
    )
    cols = [
        "users_feed_run",
        "users_feed_all",
        "views_run",
        "views_all",
        "likes_run",
        "likes_all",
        "messages_run",
        "messages_all",
    ]
    return (
        feed_part.join(message_part, "date", "full")
        .select("date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
        .orderBy("date")
    )


# --- the same results as DuckDB SQL statements -------------------------------

FEED_DAILY_SUMMARY_SQL = """
SELECT date, users, views, likes, likes / nullif(views, 0) * 100 AS ctr
FROM (
  SELECT CAST(time AS DATE) AS date,
         count(DISTINCT user_id) AS users,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  GROUP BY 1
) AS t
ORDER BY date
"""

FEED_DAILY_METRICS_SQL = """
SELECT date, users_feed, views, likes,
       100 * likes / nullif(views, 0) AS ctr,
       views + likes AS events,
       posts,
       likes / nullif(users_feed, 0) AS lpu
FROM (
  SELECT CAST(time AS DATE) AS date,
         count(DISTINCT user_id) AS users_feed,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT post_id) AS posts
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  GROUP BY 1
) AS t
ORDER BY date
"""

MESSAGE_DAILY_METRICS_SQL = """
SELECT date, users_message, messages, messages / nullif(users_message, 0) AS mpu
FROM (
  SELECT CAST(time AS DATE) AS date,
         count(DISTINCT user_id) AS users_message,
         count(user_id) AS messages
  FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  GROUP BY 1
) AS t
ORDER BY date
"""

APP_DAILY_ACTIVE_USERS_SQL = """
SELECT date, count(DISTINCT user_id) AS users
FROM (
  SELECT CAST(time AS DATE) AS date, user_id FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  UNION ALL
  SELECT CAST(time AS DATE) AS date, user_id FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
) AS t
GROUP BY date
ORDER BY date
"""

APP_DAILY_NEW_USERS_SQL = """
WITH acts AS (
  SELECT user_id, CAST(time AS DATE) AS d FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 90 AND :as_of - 1
  UNION ALL
  SELECT user_id, CAST(time AS DATE) AS d FROM message_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 90 AND :as_of - 1
), firsts AS (
  SELECT user_id, min(d) AS date FROM acts GROUP BY user_id
)
SELECT date, count(*) AS new_users
FROM firsts
WHERE date BETWEEN :as_of - 8 AND :as_of - 1
GROUP BY date
ORDER BY date
"""

APP_DAILY_EVENTS_SQL = f"""
WITH f AS ({FEED_DAILY_METRICS_SQL.replace('ORDER BY date', '')}),
     m AS ({MESSAGE_DAILY_METRICS_SQL.replace('ORDER BY date', '')})
SELECT f.date, f.events + m.messages AS events_app
FROM f JOIN m ON f.date = m.date
ORDER BY f.date
"""

APP_DAILY_OVERVIEW_SQL = f"""
WITH f AS ({FEED_DAILY_METRICS_SQL.replace('ORDER BY date', '')}),
     m AS ({MESSAGE_DAILY_METRICS_SQL.replace('ORDER BY date', '')}),
     n AS ({APP_DAILY_NEW_USERS_SQL.replace('ORDER BY date', '')}),
     u AS ({APP_DAILY_ACTIVE_USERS_SQL.replace('ORDER BY date', '')})
SELECT f.date, f.users_feed, f.views, f.likes, f.ctr, f.events, f.posts, f.lpu,
       m.users_message, m.messages, m.mpu, n.new_users, u.users,
       f.events + m.messages AS events_app
FROM f JOIN m ON f.date = m.date JOIN n ON f.date = n.date JOIN u ON f.date = u.date
ORDER BY f.date
"""

USER_FIRST_SEEN_SQL = """
WITH acts AS (
  SELECT user_id, CAST(time AS DATE) AS d, 'feed' AS src FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 90 AND :as_of - 1
  UNION ALL
  SELECT user_id, CAST(time AS DATE) AS d, 'message' AS src FROM message_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 90 AND :as_of - 1
), firsts AS (
  SELECT user_id, min(d) AS first_date FROM acts GROUP BY user_id
)
SELECT f.user_id, f.first_date,
       EXISTS (SELECT 1 FROM acts a WHERE a.user_id = f.user_id AND a.d = f.first_date AND a.src = 'feed') AS in_feed_first,
       EXISTS (SELECT 1 FROM acts a WHERE a.user_id = f.user_id AND a.d = f.first_date AND a.src = 'message') AS in_message_first
FROM firsts f
ORDER BY f.user_id
"""

DAILY_USER_ACTIVITY_SQL = """
WITH rows AS (
  SELECT CAST(time AS DATE) AS date, user_id, 1 AS feed_rows,
         CASE WHEN action = 'view' THEN 1 ELSE 0 END AS views,
         CASE WHEN action = 'like' THEN 1 ELSE 0 END AS likes,
         0 AS messages
  FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  UNION ALL
  SELECT CAST(time AS DATE), user_id, 0, 0, 0, 1
  FROM message_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
)
SELECT date, user_id, sum(feed_rows)::BIGINT AS feed_rows, sum(views)::BIGINT AS views,
       sum(likes)::BIGINT AS likes, sum(messages)::BIGINT AS messages
FROM rows
GROUP BY date, user_id
ORDER BY date, user_id
"""

DAILY_METRICS_LONG_SQL = f"""
WITH f AS ({FEED_DAILY_METRICS_SQL.replace('ORDER BY date', '')}),
     m AS ({MESSAGE_DAILY_METRICS_SQL.replace('ORDER BY date', '')}),
     n AS ({APP_DAILY_NEW_USERS_SQL.replace('ORDER BY date', '')}),
     u AS ({APP_DAILY_ACTIVE_USERS_SQL.replace('ORDER BY date', '')})
SELECT 'users' AS metric, date, CAST(users AS DOUBLE) AS value FROM u
UNION ALL SELECT 'new_users', date, CAST(new_users AS DOUBLE) FROM n
UNION ALL SELECT 'users_feed', date, CAST(users_feed AS DOUBLE) FROM f
UNION ALL SELECT 'views', date, CAST(views AS DOUBLE) FROM f
UNION ALL SELECT 'likes', date, CAST(likes AS DOUBLE) FROM f
UNION ALL SELECT 'ctr', date, ctr FROM f
UNION ALL SELECT 'events', date, CAST(events AS DOUBLE) FROM f
UNION ALL SELECT 'posts', date, CAST(posts AS DOUBLE) FROM f
UNION ALL SELECT 'lpu', date, lpu FROM f
UNION ALL SELECT 'users_message', date, CAST(users_message AS DOUBLE) FROM m
UNION ALL SELECT 'messages', date, CAST(messages AS DOUBLE) FROM m
UNION ALL SELECT 'mpu', date, mpu FROM m
UNION ALL SELECT 'events_app', f.date, CAST(f.events + m.messages AS DOUBLE) FROM f JOIN m ON f.date = m.date
ORDER BY metric, date
"""

POST_DAILY_ENGAGEMENT_SQL = """
SELECT date, post_id, users, views, likes, 100 * likes / nullif(views, 0) AS ctr
FROM (
  SELECT CAST(time AS DATE) AS date, post_id,
         count(DISTINCT user_id) AS users,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  WHERE post_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  GROUP BY 1, 2
) AS t
ORDER BY date, post_id
"""

LATE_ROW_RESTATEMENT_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS date,
         count(DISTINCT user_id) FILTER (WHERE received_at < CAST(:as_of AS TIMESTAMP) + INTERVAL 11 HOUR) AS users_feed_run,
         count(DISTINCT user_id) AS users_feed_all,
         count(user_id) FILTER (WHERE action = 'view' AND received_at < CAST(:as_of AS TIMESTAMP) + INTERVAL 11 HOUR) AS views_run,
         count(user_id) FILTER (WHERE action = 'view') AS views_all,
         count(user_id) FILTER (WHERE action = 'like' AND received_at < CAST(:as_of AS TIMESTAMP) + INTERVAL 11 HOUR) AS likes_run,
         count(user_id) FILTER (WHERE action = 'like') AS likes_all
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  GROUP BY 1
), m AS (
  SELECT CAST(time AS DATE) AS date,
         count(user_id) FILTER (WHERE received_at < CAST(:as_of AS TIMESTAMP) + INTERVAL 11 HOUR) AS messages_run,
         count(user_id) AS messages_all
  FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  GROUP BY 1
)
SELECT coalesce(f.date, m.date) AS date,
       coalesce(users_feed_run, 0) AS users_feed_run, coalesce(users_feed_all, 0) AS users_feed_all,
       coalesce(views_run, 0) AS views_run, coalesce(views_all, 0) AS views_all,
       coalesce(likes_run, 0) AS likes_run, coalesce(likes_all, 0) AS likes_all,
       coalesce(messages_run, 0) AS messages_run, coalesce(messages_all, 0) AS messages_all
FROM f FULL OUTER JOIN m ON f.date = m.date
ORDER BY date
"""

EXP_GROUP_DAILY_METRICS_SQL = """
SELECT date, exp_group, users, views, likes, likes / nullif(views, 0) * 100 AS ctr
FROM (
  SELECT CAST(time AS DATE) AS date, exp_group,
         count(DISTINCT user_id) AS users,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  GROUP BY 1, 2
) AS t
ORDER BY date, exp_group
"""

SEGMENT_DAILY_ACTIVE_USERS_SQL = """
SELECT date, os, source, count(DISTINCT user_id) AS users
FROM (
  SELECT CAST(time AS DATE) AS date, os, source, user_id FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
  UNION ALL
  SELECT CAST(time AS DATE) AS date, os, source, user_id FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
) AS t
GROUP BY date, os, source
ORDER BY date, os, source
"""
