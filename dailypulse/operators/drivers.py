"""What lies behind the feed's KPIs: authors, age of the content, user segments and A/B groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.columns import (
    LIKE,
    VIEW,
    count_action,
    event_date,
    ratio,
    time_between_days,
)
from dailypulse.operators.daily import WINDOW_DAYS
from dailypulse.sources.logs import report_window, rows_in_days, time_type_name

SEGMENTS = ("gender", "age", "country", "city", "os", "source", "exp_group")
#: Half the width of a 95% interval in standard errors.
NORMAL_95 = 1.96


def _engagement(feed: DataFrame, posts: DataFrame, as_of, key: Column, name: str) -> DataFrame:
    """Feed measures of the report window per date and ``key``, which may use the post's columns."""
    rows = rows_in_days(feed, *report_window(as_of, WINDOW_DAYS)).select(
        event_date().alias("date"), "post_id", "user_id", "action"
    )
    return (
        rows.join(posts.select("post_id", "author_id", "created_at"), "post_id", "left")
        .groupBy("date", key.alias(name))
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("user_id").alias("users"),
            count_action(VIEW).alias("views"),
            count_action(LIKE).alias("likes"),
        )
        .withColumn("ctr", ratio(100 * F.col("likes"), F.col("views")))
    )


def author_daily_engagement(feed: DataFrame, posts: DataFrame, as_of) -> DataFrame:
    """Posts acted on, users, views, likes and CTR per date and author; unknown authors are one group."""
    return _engagement(feed, posts, as_of, F.col("author_id"), "author_id")


def content_age_engagement(feed: DataFrame, posts: DataFrame, as_of) -> DataFrame:
    """The same measures per date and age of the post in days; unknown ages are one group."""
    age = F.datediff("date", F.to_date("created_at"))
    return _engagement(feed, posts, as_of, age, "age_days")


def kpi_change_drivers(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """How much each user segment adds to the changes in views, likes and messages.

    Only the report date, the day before and the same day of the last week are read. Rows become
    one per dimension and are counted per segment before the shuffle.
    """
    _, day = report_window(as_of, 1)
    dates = {"value": day, "day_base": day - dt.timedelta(days=1), "week_base": day - dt.timedelta(days=7)}

    def counts(log: DataFrame, metric: Column) -> DataFrame:
        kind = time_type_name(log)
        compared = time_between_days("time", dates["day_base"], day, kind) | time_between_days(
            "time", dates["week_base"], dates["week_base"], kind
        )
        segments = F.array(
            *[F.struct(F.lit(s).alias("dimension"), F.col(s).cast("string").alias("segment")) for s in SEGMENTS]
        )
        return (
            log.where(compared & F.col("user_id").isNotNull())
            .select(event_date().alias("date"), metric.alias("metric"), F.inline(segments))
            .where(F.col("metric").isNotNull())
            .groupBy("metric", "dimension", "segment")
            .agg(*[F.count_if(F.col("date") == F.lit(d)).alias(name) for name, d in dates.items()])
        )

    action = F.col("action")
    feed_metric = F.when(action == VIEW, "views").when(action == LIKE, "likes")
    whole = Window.partitionBy("metric", "dimension")

    def effect(base: str) -> Column:
        return ratio(F.col("value") - F.col(base), F.sum(base).over(whole))

    return (
        counts(feed, feed_metric)
        .unionByName(counts(messages, F.lit("messages")))
        .select(
            "metric",
            "dimension",
            "segment",
            "value",
            effect("day_base").alias("day_effect"),
            effect("week_base").alias("week_effect"),
        )
    )


def experiment_readout(feed: DataFrame, as_of) -> DataFrame:
    """Differences in likes per user and CTR between every two A/B groups, with 95% intervals.

    Users seen in several groups, or in none, are left out. The CTR is a ratio of two sums over
    users, so its variance is that of each user's distance from the group's ratio.
    """
    users = (
        rows_in_days(feed, *report_window(as_of, WINDOW_DAYS))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("exp_group").alias("group"),
            F.max("exp_group").alias("other"),
            count_action(VIEW).alias("views"),
            count_action(LIKE).alias("likes"),
        )
        .where(F.col("group") == F.col("other"))
    )
    n, views, likes = F.col("users"), F.col("views"), F.col("likes")
    rate = ratio(likes, views)
    distance = F.col("var_likes") + rate * rate * F.col("var_views") - 2 * rate * F.col("cov")
    groups = (
        users.groupBy(F.col("group").cast("int").alias("group"))
        .agg(
            F.count("*").alias("users"),
            F.var_samp("likes").alias("var_likes"),
            F.var_samp("views").alias("var_views"),
            F.when(F.count("*") > 1, F.covar_samp("likes", "views")).alias("cov"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
        .select(
            "group",
            "users",
            F.inline(
                F.array(
                    F.struct(
                        F.lit("lpu").alias("metric"),
                        (likes / n).alias("value"),
                        (F.col("var_likes") / n).alias("error"),
                    ),
                    F.struct(
                        F.lit("ctr").alias("metric"),
                        ratio(100 * likes, views).alias("value"),
                        (F.greatest(distance, 0 * distance) * F.pow(ratio(100 * n, views), 2) / n).alias("error"),
                    ),
                )
            ),
        )
    )

    def side(name: str) -> DataFrame:
        return groups.select("metric", *[F.col(c).alias(f"{c}_{name}") for c in ("group", "users", "value", "error")])

    diff = F.col("value_b") - F.col("value_a")
    margin = NORMAL_95 * F.sqrt(F.col("error_a") + F.col("error_b"))
    return (
        side("a")
        .join(side("b"), "metric")
        .where("group_a < group_b")
        .select(
            "metric", "group_a", "group_b", "users_a", "users_b", "value_a", "value_b",
            diff.alias("diff"), (diff - margin).alias("low"), (diff + margin).alias("high"),
        )
    )


_ENGAGEMENT_SQL = """
SELECT CAST(f.time AS DATE) AS date, {key},
    count(DISTINCT f.post_id) AS posts, count(DISTINCT f.user_id) AS users,
    count(f.user_id) FILTER (f.action = 'view') AS views,
    count(f.user_id) FILTER (f.action = 'like') AS likes,
    100 * count(f.user_id) FILTER (f.action = 'like')
        / nullif(count(f.user_id) FILTER (f.action = 'view'), 0) AS ctr
FROM feed_actions f LEFT JOIN posts p ON f.post_id = p.post_id
WHERE CAST(f.time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
GROUP BY 1, 2
"""
AUTHOR_DAILY_ENGAGEMENT_SQL = _ENGAGEMENT_SQL.format(key="p.author_id")
CONTENT_AGE_ENGAGEMENT_SQL = _ENGAGEMENT_SQL.format(
    key="CAST(CAST(f.time AS DATE) - CAST(p.created_at AS DATE) AS INTEGER) AS age_days"
)

KPI_CHANGE_DRIVERS_SQL = f"""
WITH counted AS (
    SELECT CASE action WHEN 'view' THEN 'views' WHEN 'like' THEN 'likes' END AS metric,
        CAST(time AS DATE) AS date, {", ".join(SEGMENTS)}
    FROM feed_actions WHERE user_id IS NOT NULL AND action IN ('view', 'like')
    UNION ALL
    SELECT 'messages', CAST(time AS DATE), {", ".join(SEGMENTS)}
    FROM message_actions WHERE user_id IS NOT NULL
), segments AS (
    {" UNION ALL ".join(f"SELECT metric, date, '{s}' AS dimension, CAST({s} AS VARCHAR) AS segment FROM counted" for s in SEGMENTS)}
), counts AS (
    SELECT metric, dimension, segment, count_if(date = :as_of - 1) AS value,
        count_if(date = :as_of - 2) AS day_base, count_if(date = :as_of - 8) AS week_base
    FROM segments WHERE date IN (:as_of - 1, :as_of - 2, :as_of - 8) GROUP BY ALL
)
SELECT metric, dimension, segment, CAST(value AS BIGINT) AS value,
    (value - day_base) / nullif(sum(day_base) OVER (PARTITION BY metric, dimension), 0) AS day_effect,
    (value - week_base) / nullif(sum(week_base) OVER (PARTITION BY metric, dimension), 0) AS week_effect
FROM counts
"""

EXPERIMENT_READOUT_SQL = """
WITH users AS (
    SELECT user_id, min(exp_group) AS grp,
        count(*) FILTER (action = 'view') AS v, count(*) FILTER (action = 'like') AS l
    FROM feed_actions
    WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1
    GROUP BY user_id HAVING count(DISTINCT exp_group) = 1
), totals AS (
    SELECT grp, count(*) AS n, sum(v) AS tv, sum(l) AS tl FROM users GROUP BY grp
), measures AS (
    SELECT 'lpu' AS metric, grp, n, any_value(tl / n) AS value, var_samp(l) AS s
    FROM users JOIN totals USING (grp) GROUP BY grp, n
    UNION ALL
    SELECT 'ctr', grp, n, any_value(100 * tl / nullif(tv, 0)),
        var_samp(100 * (l - v * tl / nullif(tv, 0)) / (nullif(tv, 0) / n))
    FROM users JOIN totals USING (grp) GROUP BY grp, n
)
SELECT a.metric, a.grp AS group_a, b.grp AS group_b, a.n AS users_a, b.n AS users_b,
    a.value AS value_a, b.value AS value_b, b.value - a.value AS diff,
    b.value - a.value - 1.96 * sqrt(a.s / a.n + b.s / b.n) AS low,
    b.value - a.value + 1.96 * sqrt(a.s / a.n + b.s / b.n) AS high
FROM measures a JOIN measures b ON a.metric = b.metric AND a.grp < b.grp
"""
