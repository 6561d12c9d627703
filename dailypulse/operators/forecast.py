"""The app report's KPIs in the coming week, with the range they should stay in.

A KPI's forecast is its recent level, times what its weekday usually has of an average day. The same
forecast is made for past weeks whose values are known by now; how far it was off then gives the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.functions.columns import as_date, ratio
from dailypulse.operators.daily import APP_REPORT_METRICS, LOOKBACK_DAYS
from dailypulse.operators.history import app_series_long_history
from dailypulse.sources.logs import rows_in_days
from dailypulse.sources.store import materialize

HORIZON_DAYS = 7
#: Days that give the level, and days that give the weekdays' shares.
LEVEL_DAYS = 14
SEASON_DAYS = 42
#: Past weeks that are forecast to learn the range.
PAST_WEEKS = 5
#: Usual errors to each side of the forecast within which 95 % of the values should lie.
RANGE_ERRORS = 2.0


def forecasts(series: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """``metric, cutoff, date, forecast`` for the week from each cutoff on, from the values before it.

    ``series`` has one row per metric and date. A metric without a value in the days that give the
    level is forecast by its average, and one without a value for a weekday by its level.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
    ago = F.datediff("cutoff", "date")
    usual = F.avg("value")
    weekday = F.avg(F.when((ago + F.col("ahead")) % 7 == 0, F.col("value")))
    level = F.coalesce(F.avg(F.when(ago <= LEVEL_DAYS, F.col("value"))), usual)
    return (
        series.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
        .where(ago.between(1, SEASON_DAYS))
        .withColumn("ahead", ahead)
        .groupBy("metric", "cutoff", "ahead")
        .agg((level * F.coalesce(ratio(weekday, usual), F.lit(1.0))).alias("forecast"))
        .select("metric", "cutoff", F.expr("date_add(cutoff, ahead)").alias("date"), "forecast")
    )


def kpi_forecast(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """``metric, date, forecast, low, high`` for the eleven KPIs and the seven dates from ``as_of`` on.

    No row dated on or after ``as_of`` is read. A KPI without a value in the last six weeks is
    forecast by the last value it had, and null if it never had one. Without past weeks to learn
    from, the range reaches from 0 to twice the forecast.
    """
    run = as_date(as_of)
    last = run - dt.timedelta(days=1)
    past = [run - dt.timedelta(days=7 * week) for week in range(1, PAST_WEEKS + 1)]
    first = past[-1] - dt.timedelta(days=SEASON_DAYS)

    def series_from(start: dt.date) -> DataFrame:
        logs = [rows_in_days(log, start, last) for log in (feed, messages)]
        return app_series_long_history(*logs).where("value is not null")

    # New users are told by the days before, so the logs are read from earlier on.
    series = series_from(first - dt.timedelta(days=LOOKBACK_DAYS)).where(F.col("date") >= F.lit(first))
    series = materialize(series)
    recent = F.col("date") >= F.lit(run - dt.timedelta(days=SEASON_DAYS))
    made = forecasts(series, [run, *past])
    if series.where(recent).select("metric").distinct().count() < len(APP_REPORT_METRICS):
        latest = series_from(dt.date.min).groupBy("metric").agg(F.max_by("value", "date").alias("latest"))
    else:
        latest = series.sparkSession.createDataFrame([], "metric string, latest double")
    error = ratio(F.col("value") - F.col("forecast"), F.col("forecast"))
    errors = (
        made.join(series, ["metric", "date"])
        .where(F.col("cutoff") < F.lit(run))
        .groupBy("metric")
        .agg(F.sqrt(F.avg(error * error)).alias("error"))
    )
    weeks = series.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, APP_REPORT_METRICS))).alias("metric"),
        F.lit(run).alias("cutoff"),
    )
    days = F.explode(F.sequence(F.lit(run), F.lit(run + dt.timedelta(days=HORIZON_DAYS - 1))))
    margin = F.col("forecast") * F.coalesce(RANGE_ERRORS * F.col("error"), F.lit(1.0))
    return (
        weeks.withColumn("date", days)
        .join(made, ["metric", "cutoff", "date"], "left")
        .join(errors, "metric", "left")
        .join(latest, "metric", "left")
        .withColumn("forecast", F.coalesce("forecast", "latest"))
        .select(
            "metric",
            "date",
            "forecast",
            F.greatest(F.col("forecast") - margin, F.when(F.col("forecast").isNotNull(), 0.0)).alias("low"),
            (F.col("forecast") + margin).alias("high"),
        )
    )
