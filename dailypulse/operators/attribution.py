"""Which rows lie behind others: the post before a message, and accounts that move a KPI alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.functions.columns import LIKE, VIEW, count_action, event_date, ratio, relative_change
from dailypulse.operators.daily import WINDOW_DAYS
from dailypulse.sources.logs import report_window, rows_in_days

#: A KPI that moves by more than this share without an account is distorted by it.
DISTORTION = 0.01
MARGIN = 1e-9


def message_last_post(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every message with the post its sender last acted on, up to the same instant.

    Returns ``user_id, receiver_id, time, post_id, acted_at`` for messages with a sender and a time,
    the last two null without an action before. Of several posts at one instant the greatest counts.

    A user's rows are never gathered: each message is compared with the actions of its own hour, and
    with the last action of the hours before, which has one row per user and hour. So an account
    with a tenth of the log is spread over its hours.
    """
    known = F.col("user_id").isNotNull() & F.col("time").isNotNull()
    act = F.struct(F.col("time").alias("acted_at"), F.col("post_id"))
    actions = (
        feed.where(known & F.col("post_id").isNotNull())
        .groupBy("user_id", "time")
        .agg(F.max("post_id").alias("post_id"))
        .select("user_id", "time", act.alias("act"), F.lit(None).cast("long").alias("receiver_id"))
    )
    sent = messages.where(known).select(
        "user_id", "time", F.lit(None).cast(actions.schema["act"].dataType).alias("act"), "receiver_id"
    )
    both = actions.withColumn("sent", F.lit(False)).unionByName(sent.withColumn("sent", F.lit(True)))
    both = both.withColumn("hour", F.date_trunc("hour", "time"))
    # Actions sort before messages of the same instant.
    so_far = Window.partitionBy("user_id", "hour").orderBy("time", "sent").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("act", F.last("act", ignorenulls=True).over(so_far)).where("sent")
    hours_before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy("user_id", "hour")
        .agg(F.max("act").alias("act"))
        .select("user_id", "hour", F.last("act", ignorenulls=True).over(hours_before).alias("earlier"))
    )
    return (
        within.join(carried, ["user_id", "hour"])
        .withColumn("act", F.coalesce("act", "earlier"))
        .select("user_id", "receiver_id", "time", "act.post_id", "act.acted_at")
    )


def kpi_distorting_accounts(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Accounts without which a KPI of the report window would differ by over ``DISTORTION``.

    Returns ``date, metric, user_id, value, value_without, change``. Each account is left out alone:
    the date's totals less its own counts give the KPI without it, so one aggregation per user and
    date serves all accounts. A ratio that has no divisor left is null and counts as distorted.
    """
    first, last = report_window(as_of, WINDOW_DAYS)
    day = event_date().alias("date")
    own_feed = rows_in_days(feed, first, last).where("user_id is not null").groupBy(day, "user_id").agg(
        count_action(VIEW).alias("views"), count_action(LIKE).alias("likes")
    )
    own_sent = rows_in_days(messages, first, last).where("user_id is not null").groupBy(day, "user_id").agg(
        F.count(F.lit(1)).alias("messages")
    )

    def metrics(counts: list[str], without: bool = False) -> dict[str, Column]:
        """The log's metrics from a date's totals, or from what an account leaves of them."""
        n = {name: F.col(f"all_{name}") - (F.col(name) if without else 0) for name in counts}
        users = F.col("all_users") - (1 if without else 0)
        if "views" in n:
            return {
                "views": n["views"],
                "likes": n["likes"],
                "ctr": ratio(100 * n["likes"], n["views"]),
                "lpu": ratio(n["likes"], users),
            }
        return {"messages": n["messages"], "mpu": ratio(n["messages"], users)}

    lines = None
    for own, counts in ((own_feed, ["views", "likes"]), (own_sent, ["messages"])):
        totals = own.groupBy("date").agg(
            F.count(F.lit(1)).alias("all_users"), *[F.sum(name).alias(f"all_{name}") for name in counts]
        )
        left = metrics(counts, without=True)
        line = F.array(
            *[
                F.struct(
                    F.lit(name).alias("metric"),
                    value.cast("double").alias("value"),
                    left[name].cast("double").alias("value_without"),
                )
                for name, value in metrics(counts).items()
            ]
        )
        # One row per day of the window.
        part = own.join(F.broadcast(totals), "date").select("date", "user_id", F.inline(line))
        lines = part if lines is None else lines.unionByName(part)
    change = relative_change(F.col("value_without"), F.col("value"))
    moved = F.col("value_without").isNull() | (F.abs("change") > DISTORTION + MARGIN)
    return (
        lines.withColumn("change", change)
        .where((F.col("value") != 0) & moved)
        .select("date", "metric", "user_id", "value", "value_without", "change")
    )


# --- the same results as DuckDB SQL statements -------------------------------

MESSAGE_LAST_POST_SQL = """
SELECT m.user_id, m.receiver_id, m.time, a.post_id, a.time AS acted_at
FROM (SELECT * FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL) AS m
ASOF LEFT JOIN (
  SELECT user_id, time, max(post_id) AS post_id FROM feed_actions
  WHERE user_id IS NOT NULL AND time IS NOT NULL AND post_id IS NOT NULL
  GROUP BY user_id, time
) AS a ON m.user_id = a.user_id AND m.time >= a.time
"""

# Every account's KPIs counted anew over all rows but its own.
KPI_DISTORTING_ACCOUNTS_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS date, user_id, action FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1 AND user_id IS NOT NULL
),
g AS (
  SELECT CAST(time AS DATE) AS date, user_id FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN :as_of - 8 AND :as_of - 1 AND user_id IS NOT NULL
),
fu AS (
  SELECT u.date, u.user_id, count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes, count(DISTINCT f.user_id) AS users
  FROM (SELECT DISTINCT date, user_id FROM f UNION SELECT DISTINCT date, NULL FROM f) AS u
  LEFT JOIN f ON f.date = u.date AND f.user_id IS DISTINCT FROM u.user_id
  GROUP BY u.date, u.user_id
),
gu AS (
  SELECT u.date, u.user_id, count(g.user_id) AS messages, count(DISTINCT g.user_id) AS users
  FROM (SELECT DISTINCT date, user_id FROM g UNION SELECT DISTINCT date, NULL FROM g) AS u
  LEFT JOIN g ON g.date = u.date AND g.user_id IS DISTINCT FROM u.user_id
  GROUP BY u.date, u.user_id
),
l AS (
  SELECT date, user_id, unnest([
    {'metric': 'views', 'v': views::DOUBLE}, {'metric': 'likes', 'v': likes::DOUBLE},
    {'metric': 'ctr', 'v': 100 * likes / nullif(views, 0)}, {'metric': 'lpu', 'v': likes / nullif(users, 0)}
  ], recursive := true) FROM fu
  UNION ALL
  SELECT date, user_id, unnest([
    {'metric': 'messages', 'v': messages::DOUBLE}, {'metric': 'mpu', 'v': messages / nullif(users, 0)}
  ], recursive := true) FROM gu
)
SELECT w.date, w.metric, w.user_id, a.v AS value, w.v AS value_without, (w.v - a.v) / a.v AS change
FROM l AS w JOIN l AS a ON a.date = w.date AND a.metric = w.metric AND a.user_id IS NULL
WHERE w.user_id IS NOT NULL AND a.v <> 0 AND (w.v IS NULL OR abs((w.v - a.v) / a.v) > 0.01 + 1e-9)
"""
