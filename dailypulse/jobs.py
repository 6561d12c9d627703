"""Job entry points: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the tables (``feed_actions``,
``message_actions``, ``posts``, ``report_runs``) as Parquet. Each job reads what it
needs with a checked schema, runs its query and returns a DataFrame; jobs that
store output write under the warehouse folder (see ``sources.store``) in a
place keyed by ``data_dir``, so two datasets never share a store.

Jobs of one report run take the run date ``as_of`` (T). A scheduler passes it
explicitly; without it the session setting ``spark.dailypulse.asOf`` is used,
and without that ``DEFAULT_AS_OF``. No job reads a clock.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from dailypulse.functions.columns import as_date
from dailypulse.operators import (
    approx,
    attribution,
    audience,
    communities,
    daily,
    deliveries,
    drivers,
    forecast,
    history,
    quality,
    ranges,
    returning,
)
from dailypulse.plans import alerts, audit, backfill, daily_reports, reports
from dailypulse.sources.logs import (
    GROUP_COLUMN,
    PROFILE_COLUMNS,
    RECEIVER_COLUMN,
    SEGMENT_COLUMNS,
    read_feed,
    read_messages,
    read_posts,
    read_report_runs,
    require_columns,
    table_path,
)
from dailypulse.sources.paths import file_stamp, qualified
from dailypulse.sources.store import dataset_dir, publish_report as store_report
from dailypulse.streaming import daily as streams
from dailypulse.streaming import reactions

AS_OF_CONF = "spark.dailypulse.asOf"
# Run date used when neither the caller nor the session names one.
DEFAULT_AS_OF = dt.date(2025, 5, 20)


def run_date(spark: SparkSession, as_of=None) -> dt.date:
    if as_of is not None:
        return as_date(as_of)
    configured = spark.conf.get(AS_OF_CONF, None)
    return as_date(configured) if configured else DEFAULT_AS_OF


# Raised by hand when stored reports or the state of streams change in form or meaning,
# so that neither resumes from what an older version left.
REPORTS_VERSION = 2
STREAMS_VERSION = 3


def report_store(spark: SparkSession, data_dir: str) -> str:
    """The report store of one input dataset and report layout."""
    return dataset_dir(spark, data_dir, f"reports-{REPORTS_VERSION}")


def _logs(spark, data_dir, with_received=False):
    return read_feed(spark, data_dir, with_received), read_messages(spark, data_dir, with_received)


# --- daily series of one run ------------------------------------------------


def feed_daily_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.feed_daily_summary(read_feed(spark, data_dir), run_date(spark, as_of))


def feed_daily_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.feed_daily_metrics(read_feed(spark, data_dir), run_date(spark, as_of))


def message_daily_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.message_daily_metrics(read_messages(spark, data_dir), run_date(spark, as_of))


def app_daily_active_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.app_daily_active_users(*_logs(spark, data_dir), run_date(spark, as_of))


def app_daily_new_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.app_daily_new_users(*_logs(spark, data_dir), run_date(spark, as_of))


def app_daily_events(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.app_daily_events(*_logs(spark, data_dir), run_date(spark, as_of))


def app_daily_overview(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.app_daily_overview(*_logs(spark, data_dir), run_date(spark, as_of))


def user_first_seen(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.user_first_seen(*_logs(spark, data_dir), run_date(spark, as_of))


def daily_user_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.daily_user_activity(*_logs(spark, data_dir), run_date(spark, as_of))


def daily_metrics_long(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.daily_metrics_long(*_logs(spark, data_dir), run_date(spark, as_of))


def post_daily_engagement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.post_daily_engagement(read_feed(spark, data_dir), run_date(spark, as_of))


def exp_group_daily_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed = require_columns(read_feed(spark, data_dir), GROUP_COLUMN, "feed_actions")
    return daily.exp_group_daily_metrics(feed, run_date(spark, as_of))


def segment_daily_active_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    require_columns(feed, SEGMENT_COLUMNS, "feed_actions")
    require_columns(messages, SEGMENT_COLUMNS, "message_actions")
    return daily.segment_daily_active_users(feed, messages, run_date(spark, as_of))


def late_row_restatement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.late_row_restatement(*_logs(spark, data_dir, True), run_date(spark, as_of))


# --- what lies behind the KPIs ------------------------------------------------


def author_daily_engagement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, posts = read_feed(spark, data_dir), read_posts(spark, data_dir)
    return drivers.author_daily_engagement(feed, posts, run_date(spark, as_of))


def content_age_engagement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, posts = read_feed(spark, data_dir), read_posts(spark, data_dir)
    return drivers.content_age_engagement(feed, posts, run_date(spark, as_of))


def kpi_change_drivers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    require_columns(feed, PROFILE_COLUMNS, "feed_actions")
    require_columns(messages, PROFILE_COLUMNS, "message_actions")
    return drivers.kpi_change_drivers(feed, messages, run_date(spark, as_of))


def kpi_distorting_accounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return attribution.kpi_distorting_accounts(*_logs(spark, data_dir), run_date(spark, as_of))


def message_last_post(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    require_columns(messages, RECEIVER_COLUMN, "message_actions")
    return attribution.message_last_post(feed, messages)


def experiment_readout(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed = require_columns(read_feed(spark, data_dir), GROUP_COLUMN, "feed_actions")
    return drivers.experiment_readout(feed, run_date(spark, as_of))


def messenger_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = require_columns(read_messages(spark, data_dir), RECEIVER_COLUMN, "message_actions")
    return communities.messenger_communities(messages)


# --- changes, text and charts ------------------------------------------------


def feed_kpi_changes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.feed_kpi_changes(read_feed(spark, data_dir), run_date(spark, as_of))


def app_kpi_changes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.app_kpi_changes(*_logs(spark, data_dir), run_date(spark, as_of))


def feed_report_text(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.feed_report_text(read_feed(spark, data_dir), run_date(spark, as_of))


def app_report_text(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.app_report_text(*_logs(spark, data_dir), run_date(spark, as_of))


def feed_chart_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.feed_chart_series(read_feed(spark, data_dir), run_date(spark, as_of))


def app_chart_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.app_chart_series(*_logs(spark, data_dir), run_date(spark, as_of))


def publish_report(spark: SparkSession, data_dir: str, as_of=None, report: str = "app") -> DataFrame:
    """Store the app-report changes of ``as_of`` and return them read back from the store."""
    t = run_date(spark, as_of)
    changes = reports.app_kpi_changes(*_logs(spark, data_dir), t)
    return store_report(changes, report_store(spark, data_dir), report, t)


# --- history ---------------------------------------------------------------


def feed_daily_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.feed_daily_metrics_history(read_feed(spark, data_dir))


def message_daily_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.message_daily_metrics_history(read_messages(spark, data_dir))


def app_daily_active_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.app_daily_active_users_history(*_logs(spark, data_dir))


def app_daily_new_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.app_daily_new_users_history(*_logs(spark, data_dir))


def app_kpi_changes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.app_kpi_changes_history(*_logs(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weekly_retention_cohorts(*_logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rolling_active_users(*_logs(spark, data_dir))


def date_range_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    require_columns(feed, SEGMENT_COLUMNS, "feed_actions")
    require_columns(messages, SEGMENT_COLUMNS, "message_actions")
    return ranges.date_range_active_users(feed, messages)


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.weekly_audience_flow(*_logs(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_sessions(*_logs(spark, data_dir))


def user_return_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return returning.user_return_scores(*_logs(spark, data_dir), run_date(spark, as_of))


def kpi_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return forecast.kpi_forecast(*_logs(spark, data_dir), run_date(spark, as_of))


# --- data quality and ingest -------------------------------------------------


def feed_log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_log_quality_daily(read_feed(spark, data_dir, True))


def message_log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.message_log_quality_daily(read_messages(spark, data_dir, True))


def feed_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(dataset_dir(spark, data_dir, "clean"), "feed_actions")
    return quality.feed_actions_ingest(spark.read.parquet(table_path(spark, data_dir, "feed_actions")), out)


def message_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(dataset_dir(spark, data_dir, "clean"), "message_actions")
    return quality.message_actions_ingest(spark.read.parquet(table_path(spark, data_dir, "message_actions")), out)


def clean_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir, True)
    require_columns(feed, PROFILE_COLUMNS, "feed_actions")
    require_columns(messages, PROFILE_COLUMNS | RECEIVER_COLUMN, "message_actions")
    return deliveries.clean_activity_log(feed, messages)


# --- approximate -------------------------------------------------------------


def approx_app_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_app_daily_active_users(*_logs(spark, data_dir))


def approx_feed_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_feed_daily_metrics(read_feed(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rolling_active_users(*_logs(spark, data_dir))


# --- stored reports and backfills --------------------------------------------


def feed_report_daily(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily_reports.feed_report_daily(
        read_feed(spark, data_dir), run_date(spark, as_of), report_store(spark, data_dir)
    )


def app_report_daily(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily_reports.app_report_daily(
        *_logs(spark, data_dir), run_date(spark, as_of), report_store(spark, data_dir)
    )


def daily_reports_entry(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily_reports.daily_reports_entry(
        *_logs(spark, data_dir), run_date(spark, as_of), report_store(spark, data_dir)
    )


def hourly_kpi_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return alerts.hourly_kpi_alerts(
        *_logs(spark, data_dir), run_date(spark, as_of), report_store(spark, data_dir)
    )


def report_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.report_run_requests(read_report_runs(spark, data_dir))


def report_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.report_run_audit(*_logs(spark, data_dir, True), read_report_runs(spark, data_dir))


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.backfill_reports(
        *_logs(spark, data_dir), read_report_runs(spark, data_dir), report_store(spark, data_dir)
    )


def report_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.backfill_reports(
        *_logs(spark, data_dir), read_report_runs(spark, data_dir), report_store(spark, data_dir), resume=True
    )


# --- streaming ---------------------------------------------------------------


def _stream_state(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...]) -> str:
    """Where a stream keeps its progress.

    A folder of files keeps its state as files arrive, so a restart reads only the new ones. A
    table in a single file has a new state for each content, as it can't grow.
    """
    stamp = hashlib.sha1()
    for table in tables:
        path = table_path(spark, data_dir, table)
        stamp.update(f"{qualified(spark, path)}:{file_stamp(spark, path)}".encode())
    state = dataset_dir(spark, data_dir, f"streams-{STREAMS_VERSION}")
    return os.path.join(state, name, stamp.hexdigest()[:12])


def _feed_source(spark: SparkSession, data_dir: str) -> streams.LogStream:
    path = table_path(spark, data_dir, "feed_actions")
    if file_stamp(spark, path):
        return streams.feed_stream(os.path.dirname(path), os.path.basename(path))
    return streams.feed_stream(path)


def _message_source(spark: SparkSession, data_dir: str) -> streams.LogStream:
    path = table_path(spark, data_dir, "message_actions")
    if file_stamp(spark, path):
        return streams.message_stream(os.path.dirname(path), os.path.basename(path))
    return streams.message_stream(path)


def stream_feed_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _stream_state(spark, data_dir, "feed_daily_summary", ("feed_actions",))
    return streams.stream_feed_daily_summary(spark, _feed_source(spark, data_dir), state)


def stream_message_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _stream_state(spark, data_dir, "message_daily_metrics", ("message_actions",))
    return streams.stream_message_daily_metrics(spark, _message_source(spark, data_dir), state)


def stream_app_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _stream_state(spark, data_dir, "app_daily_active_users", ("feed_actions", "message_actions"))
    return streams.stream_app_daily_active_users(spark, _feed_source(spark, data_dir), _message_source(spark, data_dir), state)


def stream_first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _stream_state(spark, data_dir, "first_seen_users", ("feed_actions", "message_actions"))
    return streams.stream_first_seen_users(spark, _feed_source(spark, data_dir), _message_source(spark, data_dir), state)


def stream_first_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _stream_state(spark, data_dir, "first_reactions", ("posts", "feed_actions"))
    path = table_path(spark, data_dir, "posts")
    if file_stamp(spark, path):
        posts = reactions.post_stream(os.path.dirname(path), os.path.basename(path))
    else:
        posts = reactions.post_stream(path)
    return reactions.stream_first_reactions(spark, posts, _feed_source(spark, data_dir), state)


# --- the same results as DuckDB SQL statements -------------------------------

PUBLISH_REPORT_SQL = f"""
SELECT c.*, 'app' AS report, CAST(:as_of - 1 AS DATE) AS report_date
FROM ({reports.APP_KPI_CHANGES_SQL}) AS c
"""
