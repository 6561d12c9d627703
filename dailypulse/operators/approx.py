"""Approximate distinct users and posts from mergeable HyperLogLog sketches.

Exact distinct counts shuffle one row per distinct (date, key) pair. On very
large logs these jobs instead keep one fixed-size sketch per date and task:
partial sketches merge map-side, and the shuffle carries one small binary per
task and date, whatever the number of users. Sketches are insensitive to row
order and to repeated rows, since adding a key twice changes nothing.

``lgConfigK = 14`` gives a relative standard error near 0.8%, so an estimate
off by 5% is more than six standard errors away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.columns import LIKE, VIEW, count_action, event_date, ratio
from dailypulse.operators import daily as D
from dailypulse.operators.history import calendar_span

LG_CONFIG_K = 14
ROLLING_SPANS = {"dau_est": 1, "wau_est": 7, "mau_est": 30}


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("time").isNotNull())


def daily_user_sketches(feed: DataFrame, messages: DataFrame, active_only: bool = False) -> DataFrame:
    """``date, sketch``: one HLL sketch of non-null users per date over both logs.

    With ``active_only`` a date needs at least one row with a known user;
    otherwise any row with a time gives the date a (possibly empty) sketch.
    """
    both = D.user_dates(_dated(feed)).unionByName(D.user_dates(_dated(messages)))
    if active_only:
        both = both.where(F.col("user_id").isNotNull())
    return both.groupBy("date").agg(F.hll_sketch_agg("user_id", LG_CONFIG_K).alias("sketch"))


def _estimate(sketch_col) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(sketch_col).cast("double"), F.lit(0.0))


def approx_app_daily_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimated distinct users per date over both logs."""
    return daily_user_sketches(feed, messages).select(
        "date", _estimate(F.col("sketch")).alias("users_est")
    ).orderBy("date")


def approx_feed_daily_metrics(feed: DataFrame) -> DataFrame:
    """Per date: estimated distinct users and posts, exact views and likes, estimated likes per user."""
    agg = _dated(feed).groupBy(event_date().alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", LG_CONFIG_K)).cast("double").alias("users_feed_est"),
        count_action(VIEW).alias("views"),
        count_action(LIKE).alias("likes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("post_id", LG_CONFIG_K)).cast("double").alias("posts_est"),
    )
    return agg.withColumn("lpu_est", ratio(F.col("likes"), F.col("users_feed_est"))).orderBy("date")


def approx_rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimated DAU, WAU and MAU for every date of the span, by merging per-day sketches.

    Each day's sketch is offered to the 30 dates whose trailing windows contain
    it -- at most 30 rows per calendar day, however many users there are -- and
    the sketches of each target date are unioned per window length.
    """
    sketches = daily_user_sketches(feed, messages, active_only=True)
    longest = max(ROLLING_SPANS.values())
    offered = sketches.select(
        F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"), "date", "sketch"
    ).select(F.date_add("date", F.col("age")).alias("date"), "age", "sketch")
    merged = offered.groupBy("date").agg(
        F.max(F.col("age") == 0).alias("active"),
        *[
            F.hll_union_agg(F.when(F.col("age") < span, F.col("sketch")), True).alias(name)
            for name, span in ROLLING_SPANS.items()
        ],
    )
    # Every day from the first to the last active one; days without sketches estimate 0.
    return (
        calendar_span(merged, F.col("active"))
        .select("date", *[_estimate(F.col(n)).alias(n) for n in ROLLING_SPANS])
        .orderBy("date")
    )
