"""Hours of a report date whose KPIs stray from the same hour of the seven days before.

Each hour is compared with itself, so the daily rhythm of the app raises no alarm. Hours without any
row count as zero on every date: an outage shows, and a quiet night is part of what is usual.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.columns import LIKE, VIEW, as_date, count_action, event_date, ratio
from dailypulse.operators.daily import WINDOW_DAYS
from dailypulse.sources.logs import report_window, rows_in_days
from dailypulse.sources.store import materialize, publish_report

HOURLY_METRICS = ["users_feed", "views", "likes", "ctr", "users_message", "messages"]

# Spreads from the mean beyond which an hour is an alert, and the margin for rounding.
SPREADS = 3
MARGIN = 1e-9

# Name under which alerts are stored, one copy per report date.
ALERT_REPORT = "hourly"


def hourly_series(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``date, hour`` and the six metrics for every hour from ``first`` to ``last``, rows or not."""
    at = (event_date().alias("date"), F.hour("time").alias("hour"))
    in_feed = rows_in_days(feed, first, last).groupBy(*at).agg(
        F.count_distinct("user_id").alias("users_feed"),
        count_action(VIEW).alias("views"),
        count_action(LIKE).alias("likes"),
    )
    sent = rows_in_days(messages, first, last).groupBy(*at).agg(
        F.count_distinct("user_id").alias("users_message"), F.count("user_id").alias("messages")
    )
    hours = feed.sparkSession.range(24 * ((last - first).days + 1)).select(
        F.date_add(F.lit(first), F.expr("cast(id div 24 as int)")).alias("date"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return (
        hours.join(in_feed, ["date", "hour"], "left")
        .join(sent, ["date", "hour"], "left")
        .na.fill(0)
        .withColumn("ctr", ratio(100 * F.col("likes"), F.col("views")))
    )


def judge_hours(series: DataFrame, report_date: dt.date) -> DataFrame:
    """Each hour and metric of ``report_date`` against the other dates of ``series``."""
    doubles = [F.col(metric).cast("double").alias(metric) for metric in HOURLY_METRICS]
    values = series.select("date", "hour", *doubles).unpivot(
        ["date", "hour"], HOURLY_METRICS, "metric", "value"
    )
    today = F.col("date") == F.lit(report_date)
    before = F.when(~today, F.col("value"))
    judged = values.groupBy("hour", "metric").agg(
        F.max(F.when(today, F.col("value"))).alias("value"),
        F.avg(before).alias("mean"),
        F.stddev_samp(before).alias("deviation"),
    )
    far = F.abs(F.col("value") - F.col("mean")) > SPREADS * F.col("deviation") + MARGIN
    return judged.select(
        F.lit(report_date).alias("date"),
        "hour",
        "metric",
        "value",
        "mean",
        "deviation",
        F.coalesce(far, F.lit(False)).alias("alert"),
    )


def hourly_kpi_alerts(feed: DataFrame, messages: DataFrame, as_of, store: str) -> DataFrame:
    """Judge the 24 hours before ``as_of``, store the alerts, and return all 144 rows.

    The alerts replace those stored for the same report date, also when none are left; other dates
    stay as they are.
    """
    first, last = report_window(as_of, WINDOW_DAYS)
    judged = materialize(judge_hours(hourly_series(feed, messages, first, last), last))
    publish_report(judged.where("alert"), store, ALERT_REPORT, as_date(as_of))
    return judged.orderBy("hour", "metric")


# --- the same result as a DuckDB SQL statement --------------------------------

HOURLY_KPI_ALERTS_SQL = """
WITH grid AS (
  SELECT CAST(:as_of - CAST(d AS INTEGER) AS DATE) AS date, h AS hour
  FROM unnest(range(1, 9)) AS a(d), unnest(range(0, 24)) AS b(h)
),
f AS (
  SELECT CAST(time AS DATE) AS date, hour(time) AS hour, count(DISTINCT user_id) AS users_feed,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1, 2
),
g AS (
  SELECT CAST(time AS DATE) AS date, hour(time) AS hour, count(DISTINCT user_id) AS users_message,
         count(user_id) AS messages
  FROM message_actions GROUP BY 1, 2
),
v AS (
  SELECT grid.date, grid.hour, unnest([
    {'metric': 'users_feed', 'value': coalesce(users_feed, 0)::DOUBLE},
    {'metric': 'views', 'value': coalesce(views, 0)::DOUBLE},
    {'metric': 'likes', 'value': coalesce(likes, 0)::DOUBLE},
    {'metric': 'ctr', 'value': 100 * likes / nullif(views, 0)},
    {'metric': 'users_message', 'value': coalesce(users_message, 0)::DOUBLE},
    {'metric': 'messages', 'value': coalesce(messages, 0)::DOUBLE}
  ], recursive := true)
  FROM grid
  LEFT JOIN f ON f.date = grid.date AND f.hour = grid.hour
  LEFT JOIN g ON g.date = grid.date AND g.hour = grid.hour
),
s AS (
  SELECT hour, metric, max(value) FILTER (WHERE date = :as_of - 1) AS value,
         avg(value) FILTER (WHERE date < :as_of - 1) AS mean,
         stddev_samp(value) FILTER (WHERE date < :as_of - 1) AS deviation
  FROM v GROUP BY hour, metric
)
SELECT CAST(:as_of - 1 AS DATE) AS date, CAST(hour AS INTEGER) AS hour, metric, value, mean, deviation,
       coalesce(abs(value - mean) > 3 * deviation + 1e-9, false) AS alert
FROM s
ORDER BY hour, metric
"""
