"""The scheduled daily jobs: build the feed and the app report for a run date and store them.

A run takes its run date ``as_of`` from the caller and reads no clock. Its
daily series are computed once, cached and checkpointed, and shared by the
changes, the text and the charts. Each output kind is stored with
``publish_report``, replacing only this run's report date. A marker says that
the date is being written before the first output, and how many rows each
output has after the last, so a report date counts as stored only when all
three outputs are there in full. Any error propagates and fails the run; rerunning it writes the same
partitions again, which leaves the store as one clean run would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypulse.operators import daily as D
from dailypulse.plans import reports as R
from dailypulse.sources.logs import FEED_COLUMNS, MESSAGE_COLUMNS, require_columns
from dailypulse.sources.store import (
    materialize,
    materialize_together,
    publish_report,
    read_stored,
    write_partitions,
)

DONE_TABLE = "_done"
DONE_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("changes", T.LongType()),
        T.StructField("text", T.LongType()),
        T.StructField("chart", T.LongType()),
        T.StructField("report", T.StringType()),
        T.StructField("report_date", T.DateType()),
    ]
)
KINDS = ("changes", "text", "chart")
DATED = T.StructType(DONE_SCHEMA.fields[-2:])


def stored_rows(spark, store: str) -> DataFrame:
    """Rows of each output kind stored per report and report date."""
    kinds = [
        read_stored(spark, os.path.join(store, kind), DATED).withColumn("kind", F.lit(kind))
        for kind in KINDS
    ]
    return (
        kinds[0]
        .unionByName(kinds[1])
        .unionByName(kinds[2])
        .groupBy("report", "report_date")
        .agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in KINDS])
    )


def mark_started(pairs: DataFrame, store: str) -> None:
    """Record that the outputs of ``(report, as_of)`` pairs are being replaced."""
    rows = pairs.select(
        "as_of",
        F.lit(False).alias("complete"),
        *[F.lit(0).cast("long").alias(kind) for kind in KINDS],
        "report",
        F.date_sub("as_of", 1).alias("report_date"),
    )
    write_partitions(rows, os.path.join(store, DONE_TABLE))


def mark_done(pairs: DataFrame, store: str) -> None:
    """Record ``(report, as_of)`` pairs whose three outputs are all stored."""
    dated = pairs.select("as_of", "report", F.date_sub("as_of", 1).alias("report_date"))
    rows = dated.join(stored_rows(pairs.sparkSession, store), ["report", "report_date"], "left").select(
        "as_of",
        F.lit(True).alias("complete"),
        *[F.coalesce(kind, F.lit(0)).alias(kind) for kind in KINDS],
        "report",
        "report_date",
    )
    write_partitions(rows, os.path.join(store, DONE_TABLE))


def done_pairs(spark, store: str) -> DataFrame:
    """``report, as_of`` of every report date whose outputs all have the rows they were stored with."""
    marked = read_stored(spark, os.path.join(store, DONE_TABLE), DONE_SCHEMA).where("complete")
    found = stored_rows(spark, store).select(
        "report", "report_date", *[F.col(kind).alias(f"stored_{kind}") for kind in KINDS]
    )
    same = [F.col(kind) == F.coalesce(f"stored_{kind}", F.lit(0)) for kind in KINDS]
    return (
        marked.join(found, ["report", "report_date"], "left")
        .where(same[0] & same[1] & same[2])
        .select("report", "as_of")
    )


def _stored_counts(stored: dict[str, DataFrame], report: str, as_of) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(report).alias("report"),
            F.lit(R.report_date_of(as_of)).alias("report_date"),
            F.lit(kind).alias("output"),
            "rows",
        )
        for kind, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _publish_all(outputs: dict[str, DataFrame], store: str, report: str, as_of) -> DataFrame:
    spark = next(iter(outputs.values())).sparkSession
    pair = spark.range(1).select(
        F.lit(as_of).cast("date").alias("as_of"), F.lit(report).alias("report")
    )
    mark_started(pair, store)
    stored = {kind: publish_report(df, store, report, as_of, kind) for kind, df in outputs.items()}
    mark_done(pair, store)
    return _stored_counts(stored, report, as_of)


def _feed_outputs(summary: DataFrame, as_of) -> dict[str, DataFrame]:
    changes = R.feed_changes_from_summary(summary, as_of)
    return {
        "changes": changes,
        "text": R.feed_text_from_changes(changes),
        "chart": R.chart_series(summary, R.FEED_PANELS),
    }


def _app_series_once(feed: DataFrame, messages: DataFrame, as_of):
    """The four daily series of the app report, computed together in one job."""
    names = ("users", "new_users", "feed", "message")
    shared = materialize_together(dict(zip(names, R.app_series(feed, messages, as_of))))
    return tuple(shared[n] for n in names)


def _app_outputs(users_s, new_users_s, feed_s, message_s, as_of) -> dict[str, DataFrame]:
    return {
        "changes": R.app_changes_from_series(users_s, new_users_s, feed_s, message_s, as_of),
        "text": R.app_text_from_series(users_s, new_users_s, feed_s, message_s, as_of),
        "chart": R.app_chart_from_overview(D.overview_from_series(feed_s, message_s, new_users_s, users_s)),
    }


def feed_report_daily(feed: DataFrame, as_of, store: str) -> DataFrame:
    """Compute and store the feed report of run date ``as_of``; one row per stored output."""
    require_columns(feed, FEED_COLUMNS, "feed_actions")
    summary = materialize(D.feed_daily_summary(feed, as_of))
    return _publish_all(_feed_outputs(summary, as_of), store, "feed", as_of)


def app_report_daily(feed: DataFrame, messages: DataFrame, as_of, store: str) -> DataFrame:
    """Compute and store the app report of run date ``as_of``; one row per stored output."""
    require_columns(feed, FEED_COLUMNS, "feed_actions")
    require_columns(messages, MESSAGE_COLUMNS, "message_actions")
    series = _app_series_once(feed, messages, as_of)
    return _publish_all(_app_outputs(*series, as_of), store, "app", as_of)


def daily_reports_entry(feed: DataFrame, messages: DataFrame, as_of, store: str) -> DataFrame:
    """One scheduled day: the feed and the app report of ``as_of``, both stored, or an error.

    The app report's daily feed series holds the feed report's measures too,
    so both reports come from one computation of the four series.
    """
    require_columns(feed, FEED_COLUMNS, "feed_actions")
    require_columns(messages, MESSAGE_COLUMNS, "message_actions")
    users_s, new_users_s, feed_s, message_s = _app_series_once(feed, messages, as_of)
    summary = D.summary_from_feed_metrics(feed_s)
    feed_rows = _publish_all(_feed_outputs(summary, as_of), store, "feed", as_of)
    app_rows = _publish_all(_app_outputs(users_s, new_users_s, feed_s, message_s, as_of), store, "app", as_of)
    return feed_rows.unionByName(app_rows)


# --- the same results as DuckDB SQL statements -------------------------------
# What a run stores: always 4 (feed) or 11 (app) change rows and one text row,
# and one chart row per panel and day of the charted series.

FEED_REPORT_DAILY_SQL = f"""
WITH s AS ({D.FEED_DAILY_SUMMARY_SQL.replace('ORDER BY date', '')})
SELECT 'feed' AS report, CAST(:as_of - 1 AS DATE) AS report_date, o.output, o.rows
FROM (
  SELECT 'changes' AS output, CAST({len(R.FEED_REPORT_METRICS)} AS BIGINT) AS rows
  UNION ALL SELECT 'text', CAST(1 AS BIGINT)
  UNION ALL SELECT 'chart', (SELECT {len(R.FEED_PANELS)} * count(*) FROM s)
) AS o
"""

APP_REPORT_DAILY_SQL = f"""
WITH s AS ({D.APP_DAILY_OVERVIEW_SQL.replace('ORDER BY f.date', '')})
SELECT 'app' AS report, CAST(:as_of - 1 AS DATE) AS report_date, o.output, o.rows
FROM (
  SELECT 'changes' AS output, CAST({len(R.APP_REPORT_METRICS)} AS BIGINT) AS rows
  UNION ALL SELECT 'text', CAST(1 AS BIGINT)
  UNION ALL SELECT 'chart', (SELECT {len(R.APP_PANELS)} * count(*) FROM s)
) AS o
"""

DAILY_REPORTS_ENTRY_SQL = f"SELECT * FROM ({FEED_REPORT_DAILY_SQL})\nUNION ALL\nSELECT * FROM ({APP_REPORT_DAILY_SQL})"
