"""Day-over-day and week-over-week changes of daily metrics.

One operator serves a single report run, every date of the history and every
run of a backfill: it takes the report dates to state, the metric names and a
long ``metric, date, value`` series, and looks up each metric on the report
date, the day before and seven days before by calendar date. A missing day
therefore gives NULL, never the value of another day as a row-offset ``lag``
would.

The lookup is an equi-join on ``(metric, date)`` against the series, which
holds one row per metric and calendar day; each report date is expanded to
its metric and offset lookups with ``inline`` rather than a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.functions.columns import relative_change

CHANGE_COLUMNS = ["date", "metric", "value", "day_change", "week_change"]

# Offsets in days of the compared value and its two baselines.
CURRENT, DAY_AGO, WEEK_AGO = 0, 1, 7


def _lookup_structs(metrics: list[str]) -> Column:
    """One struct per metric and compared offset, in report order."""
    return F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(i).alias("metric_order"),
                F.lit(offset).alias("offset"),
            )
            for i, m in enumerate(metrics)
            for offset in (CURRENT, DAY_AGO, WEEK_AGO)
        ]
    )


def single_date(spark: SparkSession, report_date) -> DataFrame:
    """A one-row frame of report dates for a single run."""
    return spark.range(1).select(F.lit(report_date).alias("date"))


def changes_for_dates(
    report_dates: DataFrame,
    metrics: list[str],
    series: DataFrame,
    match_cols: tuple[str, ...] = (),
) -> DataFrame:
    """``date, metric, value, day_change, week_change`` for every report date and metric.

    ``report_dates`` has a ``date`` column plus any key columns, which are kept.
    ``series`` is ``metric, date, value`` plus ``match_cols`` when the series
    itself depends on the run (such as new users judged from a run's own
    lookback); those columns must also be in ``report_dates``.
    Every (report date, metric) pair gets a row, with NULLs where the series
    has no value, so a single run always states every metric.
    """
    keys = [c for c in report_dates.columns if c != "date"]
    lookups = report_dates.select(*keys, "date", F.inline(_lookup_structs(metrics))).withColumn(
        "lookup_date", F.date_sub(F.col("date"), F.col("offset"))
    )

    values = series.select(
        *match_cols,
        "metric",
        F.col("date").alias("lookup_date"),
        F.col("value").cast("double").alias("value"),
    )
    # The series holds one row per metric and calendar day (per run, for
    # run-dependent series): bounded by the calendar, so it is broadcast.
    joined = lookups.join(F.broadcast(values), [*match_cols, "metric", "lookup_date"], "left")

    def at(offset: int) -> Column:
        return F.max(F.when(F.col("offset") == offset, F.col("value")))

    found = joined.groupBy(*keys, "date", "metric", "metric_order").agg(
        at(CURRENT).alias("value"),
        at(DAY_AGO).alias("base_day"),
        at(WEEK_AGO).alias("base_week"),
    )
    return found.select(
        *keys,
        "date",
        "metric",
        "value",
        relative_change(F.col("value"), F.col("base_day")).alias("day_change"),
        relative_change(F.col("value"), F.col("base_week")).alias("week_change"),
        "metric_order",
    )


def period_changes(series: DataFrame, metrics: list[str], report_date) -> DataFrame:
    """Changes of ``metrics`` on one report date, one row per metric in the given order."""
    dates = single_date(series.sparkSession, report_date)
    return (
        changes_for_dates(dates, metrics, series)
        .orderBy("metric_order")
        .select(*CHANGE_COLUMNS)
    )
