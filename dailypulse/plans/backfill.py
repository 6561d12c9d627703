"""Report requests and backfills over many run dates.

The request log holds retries, manual reruns and overlapping backfills, so the
same ``(report, as_of)`` is asked for several times. Backfilling runs each
distinct pair once and stores it once.

Running the daily job once per pair would rescan the logs hundreds of times.
Instead, every pair is built in one set-based plan:

* the daily series of the reports depend on the date alone, so they are
  computed once over the whole log and joined to the run dates;
* new users depend on the run, because each run looks back 90 days from its
  own date; they come from each user's previous active day, counted per date
  for the eight offsets a run window has (see ``history.new_users_by_run_offset``).

Both are one row per calendar date (and offset), so every join here is
between tables bounded by the calendar and the number of requests. The
outputs of all pairs are written with one write per output kind, replacing
only the pairs' own report dates, and a completion marker is written last.
A resumed backfill skips pairs with a marker and rebuilds the rest whole.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.operators import daily as D
from dailypulse.operators import history as H
from dailypulse.operators.changes import changes_for_dates
from dailypulse.plans import reports as R
from dailypulse.plans.daily_reports import DONE_TABLE, done_pairs, mark_done, mark_started
from dailypulse.sources.logs import rows_in_days
from dailypulse.sources.store import (
    materialize,
    materialize_together,
    read_stored,
    stored_schema,
    write_partitions,
    write_report_date,
)

KEYS = ("report", "as_of")
REPORTS = ("feed", "app")


def report_run_requests(runs: DataFrame) -> DataFrame:
    """One row per requested ``(report, as_of)`` with its request history."""
    latest = F.struct(F.col("requested_at"), F.col("run_id"))
    return runs.groupBy("report", "as_of").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.max_by("run_id", latest).alias("last_run_id"),
        F.max("attempt").alias("max_attempt"),
        F.bool_or((F.col("trigger") == "retry") | (F.col("attempt") > 1)).alias("retried"),
    ).orderBy("report", "as_of")


def _window_rows(pairs: DataFrame) -> DataFrame:
    """``report, as_of, date`` for every date of each pair's report window."""
    return pairs.select(
        *KEYS,
        F.explode(
            F.sequence(F.date_sub("as_of", D.WINDOW_DAYS), F.date_sub("as_of", 1))
        ).alias("date"),
    )


def _report_dates(pairs: DataFrame) -> DataFrame:
    return pairs.select(*KEYS, F.date_sub("as_of", 1).alias("date"))


class History:
    """Per-date series over the whole log, computed together once and shared by both reports."""

    def __init__(self, feed: DataFrame, messages: DataFrame, with_app: bool):
        dated_feed = feed.where(F.col("time").isNotNull())
        dated_messages = messages.where(F.col("time").isNotNull())
        frames = {"feed": D.feed_metrics(dated_feed)}
        if with_app:
            offsets = list(range(1, D.WINDOW_DAYS + 1))
            by_offset = H.new_users_by_run_offset(feed, messages, offsets)
            frames["users"] = D.distinct_users(
                D.user_dates(dated_feed).unionByName(D.user_dates(dated_messages))
            )
            frames["message"] = D.message_metrics(dated_messages)
            frames["new_users"] = by_offset.where(F.col("new_users") > 0).select(
                F.date_add("date", F.col("offset")).alias("as_of"), "date", "new_users"
            )
        shared = materialize_together(frames)
        self.feed_metrics = shared["feed"]
        self.users = shared.get("users")
        self.messages = shared.get("message")
        self.new_users = shared.get("new_users")


def feed_outputs(history: History, pairs: DataFrame) -> dict[str, DataFrame]:
    """Changes, text and chart rows of the feed report for every pair, keyed by ``report, as_of``."""
    summary = D.summary_from_feed_metrics(history.feed_metrics)
    long = D.to_long(summary, R.FEED_REPORT_METRICS)
    changes = materialize(changes_for_dates(_report_dates(pairs), R.FEED_REPORT_METRICS, long))
    windowed = _window_rows(pairs).join(summary, "date")
    return {
        "changes": changes.drop("metric_order"),
        "text": R.feed_text_from_changes(changes, KEYS),
        "chart": R.chart_series(windowed, R.FEED_PANELS, KEYS),
    }


def app_outputs(history: History, pairs: DataFrame) -> dict[str, DataFrame]:
    """Changes, text and chart rows of the app report for every pair, keyed by ``report, as_of``."""
    users_h, message_h, new_users_runs = history.users, history.messages, history.new_users
    feed_h = history.feed_metrics
    fixed_metrics = [m for m in R.APP_REPORT_METRICS if m != "new_users"]
    fixed_long = (
        D.to_long(users_h, ["users"])
        .unionByName(D.to_long(feed_h, R.APP_FEED_METRICS))
        .unionByName(D.to_long(message_h, D.MESSAGE_METRICS))
    )
    new_long = new_users_runs.select(
        "as_of", F.lit("new_users").alias("metric"), "date", F.col("new_users").cast("double").alias("value")
    )
    dates = _report_dates(pairs)
    changes = materialize(
        changes_for_dates(dates, fixed_metrics, fixed_long).unionByName(
            changes_for_dates(dates, ["new_users"], new_long, match_cols=("as_of",))
        )
    )
    events_h = D.events_from_series(feed_h, message_h)
    events = dates.join(events_h.select("date", F.col("events_app").alias("value")), "date", "left")
    windowed = (
        _window_rows(pairs)
        .join(feed_h, "date")
        .join(message_h, "date")
        .join(new_users_runs, ["as_of", "date"])
        .join(users_h, "date")
        .withColumn("events_app", F.col("events") + F.col("messages"))
    )
    return {
        "changes": changes.drop("metric_order"),
        "text": R.app_text_from_changes(changes, events, KEYS),
        "chart": R.chart_series(windowed, R.APP_PANELS, KEYS),
    }


def _store_outputs(outputs: dict[str, DataFrame], store: str, pairs: DataFrame) -> None:
    """Replace each output kind of all pairs, those without rows included."""
    dates = pairs.select("report", F.date_sub("as_of", 1).alias("report_date"))
    for kind, df in outputs.items():
        data_cols = [c for c in df.columns if c not in KEYS]
        rows = df.select(*data_cols, "report", F.date_sub("as_of", 1).alias("report_date"))
        rows = materialize(rows)
        write_partitions(rows, os.path.join(store, kind))
        # At most one pair per report and calendar day.
        for pair in dates.join(rows, ["report", "report_date"], "left_anti").collect():
            nothing = rows.drop("report", "report_date").limit(0)
            write_report_date(nothing, os.path.join(store, kind), pair.report, pair.report_date)


def backfill_reports(
    feed: DataFrame, messages: DataFrame, runs: DataFrame, store: str, resume: bool = False
) -> DataFrame:
    """Build and store every requested report date; return ``report, as_of, report_date, text``.

    With ``resume``, pairs already fully stored are skipped; a pair stored only
    in part is rebuilt whole. A request for an unknown report is an error. Both reports are
    built from one pass over each log, and each output kind is one write.
    """
    spark = runs.sparkSession
    unknown = runs.where(~F.col("report").isin(*REPORTS)).select("report").distinct().limit(10)
    if names := [row.report for row in unknown.collect()]:
        raise ValueError(f"no such report: {', '.join(sorted(names))}")
    requested = runs.select(*KEYS).distinct()
    todo = requested
    if resume:
        todo = requested.join(done_pairs(spark, store), list(KEYS), "left_anti")
    todo = materialize(todo)
    if not todo.isEmpty():
        # One summary row: the report names present (at most the two known
        # reports) and the first and last requested run dates.
        span = todo.agg(
            F.collect_set("report").alias("reports"),
            F.min("as_of").alias("first"),
            F.max("as_of").alias("last"),
        ).first()
        present = set(span.reports)
        # Only events that some requested run reads: from the earliest run's
        # lookback (or window, for feed reports alone) to the day before the
        # latest run. The bounds are literals, so they reach the scan.
        reach = D.LOOKBACK_DAYS if "app" in present else D.WINDOW_DAYS
        first_day = span.first - dt.timedelta(days=reach)
        last_day = span.last - dt.timedelta(days=1)
        feed = rows_in_days(feed, first_day, last_day)
        messages = rows_in_days(messages, first_day, last_day)
        history = History(feed, messages, with_app="app" in present)
        parts = []
        if "feed" in present:
            parts.append(feed_outputs(history, todo.where(F.col("report") == "feed")))
        if "app" in present:
            parts.append(app_outputs(history, todo.where(F.col("report") == "app")))
        merged = {kind: parts[0][kind] for kind in parts[0]}
        for part in parts[1:]:
            merged = {kind: merged[kind].unionByName(part[kind]) for kind in merged}
        mark_started(todo, store)
        _store_outputs(merged, store, todo)
        mark_done(todo, store)
    text_schema = stored_schema(spark.createDataFrame([], "date date, text string"))
    texts = read_stored(spark, os.path.join(store, "text"), text_schema)
    return requested.join(
        texts.select("report", F.date_add("report_date", 1).alias("as_of"), "text"),
        list(KEYS),
        "left",
    ).select("report", "as_of", F.date_sub("as_of", 1).alias("report_date"), "text")


__all__ = ["DONE_TABLE", "backfill_reports", "report_run_requests"]


# --- the same results as DuckDB SQL statements -------------------------------

REPORT_RUN_REQUESTS_SQL = """
SELECT report, as_of,
       count(*) AS requests,
       min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at,
       arg_max(run_id, (requested_at, run_id)) AS last_run_id,
       max(attempt) AS max_attempt,
       bool_or(trigger = 'retry' OR attempt > 1) AS retried
FROM report_runs
GROUP BY report, as_of
ORDER BY report, as_of
"""


def _for_each_run(sql: str) -> str:
    return sql.replace(":as_of", "p.as_of")


# Every requested pair's text, each run's statement evaluated with its own run date.
REPORT_BACKFILL_SQL = f"""
WITH pairs AS (SELECT DISTINCT report, as_of FROM report_runs WHERE report IN ('feed', 'app'))
SELECT p.report, p.as_of, CAST(p.as_of - 1 AS DATE) AS report_date, t.text
FROM pairs AS p, LATERAL (
  SELECT text FROM ({_for_each_run(R.FEED_REPORT_TEXT_SQL)}) AS feed_text WHERE p.report = 'feed'
  UNION ALL
  SELECT text FROM ({_for_each_run(R.APP_REPORT_TEXT_SQL)}) AS app_text WHERE p.report = 'app'
) AS t
ORDER BY p.report, p.as_of
"""
