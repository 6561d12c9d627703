"""Publishing, the stored daily reports and backfills."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from dailypulse.plans import backfill as B
from dailypulse.plans import daily_reports as DR
from dailypulse.plans import reports as R
from dailypulse.sources.logs import SchemaError, read_feed, read_messages, read_report_runs
from dailypulse.sources.store import publish_report, read_stored
from fixtures import AS_OF, feed_df, message_df


@pytest.fixture(scope="module")
def logs(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    return read_feed(spark, data_dir), read_messages(spark, data_dir), read_report_runs(spark, data_dir)


def _store():
    return tempfile.mkdtemp(prefix="store-")


def _all_stored(spark, store, kind, like):
    from dailypulse.sources.store import stored_schema

    return read_stored(spark, os.path.join(store, kind), stored_schema(like))


def test_publish_twice_keeps_one_copy_and_others(spark, logs):
    feed, messages, _ = logs
    store = _store()
    run, other = dt.date(2025, 5, 20), dt.date(2025, 5, 19)
    changes = R.app_kpi_changes(feed, messages, run)
    first = publish_report(changes, store, "app", run)
    assert first.columns == changes.columns + ["report", "report_date"]
    publish_report(R.app_kpi_changes(feed, messages, other), store, "app", other)
    publish_report(R.feed_kpi_changes(feed, run), store, "feed", run)
    again = publish_report(changes, store, "app", run)
    assert again.count() == 11
    assert sorted(again.drop("report", "report_date").collect()) == sorted(changes.collect())
    everything = _all_stored(spark, store, "changes", changes)
    counts = {(r.report, r.report_date): r["count"] for r in everything.groupBy("report", "report_date").count().collect()}
    assert counts == {("app", run - dt.timedelta(1)): 11, ("app", other - dt.timedelta(1)): 11, ("feed", run - dt.timedelta(1)): 4}


def test_output_kinds_are_stored_apart(spark, logs):
    feed, _, _ = logs
    store = _store()
    publish_report(R.feed_report_text(feed, "2025-05-20"), store, "feed", "2025-05-20")
    publish_report(R.feed_chart_series(feed, "2025-05-20"), store, "feed", "2025-05-20")
    assert sorted(os.listdir(store)) == ["chart", "text"]
    with pytest.raises(ValueError):
        publish_report(feed.limit(1), store, "feed", "2025-05-20")


def test_daily_reports_store_and_rerun(spark, logs):
    feed, messages, _ = logs
    store = _store()
    run = dt.date(2025, 5, 20)
    first = {(r.report, r.output): r.rows for r in DR.daily_reports_entry(feed, messages, run, store).collect()}
    days = R.feed_chart_series(feed, run).count() // 4
    overview_days = R.app_chart_series(feed, messages, run).count() // 10
    assert first == {
        ("feed", "changes"): 4, ("feed", "text"): 1, ("feed", "chart"): 4 * days,
        ("app", "changes"): 11, ("app", "text"): 1, ("app", "chart"): 10 * overview_days,
    }
    DR.feed_report_daily(feed, run - dt.timedelta(1), store)
    again = {(r.report, r.output): r.rows for r in DR.daily_reports_entry(feed, messages, run, store).collect()}
    assert again == first
    texts = _all_stored(spark, store, "text", R.feed_report_text(feed, run))
    assert texts.count() == 3
    stored_text = texts.where((F.col("report") == "app") & (F.col("report_date") == F.lit(run - dt.timedelta(1))))
    assert stored_text.first().text == R.app_report_text(feed, messages, run).first().text
    stored_feed = texts.where((F.col("report") == "feed") & (F.col("report_date") == F.lit(run - dt.timedelta(1))))
    assert stored_feed.first().text == R.feed_report_text(feed, run).first().text
    charts = _all_stored(spark, store, "chart", R.feed_chart_series(feed, run))
    stored_chart = charts.where((F.col("report") == "feed") & (F.col("report_date") == F.lit(run - dt.timedelta(1))))
    assert sorted(stored_chart.drop("report", "report_date").collect()) == sorted(R.feed_chart_series(feed, run).collect())
    assert {(r.report, r.as_of) for r in DR.done_pairs(spark, store).collect()} == {
        ("feed", run), ("app", run), ("feed", run - dt.timedelta(1))
    }


def test_daily_report_fails_on_missing_column(spark, logs):
    feed, messages, _ = logs
    with pytest.raises(SchemaError):
        DR.app_report_daily(feed.drop("action"), messages, "2025-05-20", _store())


def test_report_requests(spark, logs):
    from conftest import assert_same, duck

    _, _, runs = logs
    data_dir = os.path.join(data_root(), "sf0.01")
    assert_same(B.report_run_requests(runs), duck(data_dir), B.REPORT_RUN_REQUESTS_SQL)
    got = B.report_run_requests(runs)
    assert got.count() == runs.select("report", "as_of").distinct().count()


def test_backfill_text_equals_single_runs(spark, logs):
    from conftest import assert_same, duck

    feed, messages, runs = logs
    store = _store()
    result = B.backfill_reports(feed, messages, runs, store)
    assert_same(result, duck(os.path.join(data_root(), "sf0.01")), B.REPORT_BACKFILL_SQL)
    rows = result.collect()
    pairs = {(r.report, r.as_of) for r in runs.select("report", "as_of").distinct().collect()}
    assert {(r.report, r.as_of) for r in rows} == pairs
    assert all(r.report_date == r.as_of - dt.timedelta(1) and r.text for r in rows)
    by_pair = {(r.report, r.as_of): r.text for r in rows}
    samples = sorted(pairs)[:: max(1, len(pairs) // 12)]
    for report, as_of in samples:
        single = R.feed_report_text(feed, as_of) if report == "feed" else R.app_report_text(feed, messages, as_of)
        assert by_pair[(report, as_of)] == single.first().text, (report, as_of)
    # Each report date is stored once per output kind.
    text_like = R.feed_report_text(feed, "2025-05-20")
    texts = _all_stored(spark, store, "text", text_like)
    assert texts.count() == len(pairs)
    charts = _all_stored(spark, store, "chart", R.feed_chart_series(feed, "2025-05-20"))
    for report, as_of in samples[:4]:
        single = R.feed_chart_series(feed, as_of) if report == "feed" else R.app_chart_series(feed, messages, as_of)
        stored = charts.where((F.col("report") == report) & (F.col("report_date") == F.lit(as_of - dt.timedelta(1))))
        assert sorted(stored.drop("report", "report_date").collect()) == sorted(single.collect())


def test_backfill_resume_after_interruption(spark, logs):
    feed, messages, runs = logs
    full_store, store = _store(), _store()
    expected = sorted(B.backfill_reports(feed, messages, runs, full_store).collect())
    # An interrupted backfill: some pairs complete, one with only its text stored.
    some = runs.where(F.col("as_of") < F.lit(dt.date(2025, 2, 1)))
    B.backfill_reports(feed, messages, some, store)
    partial_as_of = dt.date(2025, 3, 3)
    publish_report(R.feed_report_text(feed.limit(0), partial_as_of), store, "feed", partial_as_of)
    done_before = DR.done_pairs(spark, store).count()
    resumed = sorted(B.backfill_reports(feed, messages, runs, store, resume=True).collect())
    assert resumed == expected
    assert DR.done_pairs(spark, store).count() == runs.select("report", "as_of").distinct().count() > done_before
    again = sorted(B.backfill_reports(feed, messages, runs, store, resume=True).collect())
    assert again == expected
    texts = _all_stored(spark, store, "text", R.feed_report_text(feed, "2025-05-20"))
    assert texts.count() == len(expected)


def test_backfill_on_edge_rows(spark):
    feed, messages = feed_df(spark), message_df(spark)
    runs = spark.createDataFrame(
        [(1, "app", AS_OF, dt.datetime(2024, 4, 10, 11), 1, "schedule"),
         (2, "app", AS_OF, dt.datetime(2024, 4, 10, 11, 5), 2, "retry"),
         (3, "feed", AS_OF, dt.datetime(2024, 4, 10, 11), 1, "schedule"),
         (4, "feed", AS_OF.replace(day=6), dt.datetime(2024, 4, 12, 9), 1, "manual")],
        "run_id long, report string, as_of date, requested_at timestamp_ntz, attempt int, trigger string",
    )
    got = {(r.report, r.as_of): r.text for r in B.backfill_reports(feed, messages, runs, _store()).collect()}
    assert got[("app", AS_OF)] == R.app_report_text(feed, messages, AS_OF).first().text
    assert got[("feed", AS_OF.replace(day=6))] == R.feed_report_text(feed, AS_OF.replace(day=6)).first().text
    assert len(got) == 3


def test_failed_daily_run_then_rerun_equals_clean_run(spark, logs, monkeypatch):
    feed, messages, _ = logs
    run = dt.date(2025, 5, 20)
    clean, broken = _store(), _store()
    DR.daily_reports_entry(feed, messages, run, clean)

    real_publish = DR.publish_report

    def failing_publish(df, store, report, as_of, kind=None):
        if report == "app" and kind == "text":
            raise RuntimeError("simulated failure while storing")
        return real_publish(df, store, report, as_of, kind)

    monkeypatch.setattr(DR, "publish_report", failing_publish)
    with pytest.raises(RuntimeError):
        DR.daily_reports_entry(feed, messages, run, broken)
    # The failed day is not marked as stored, so a resuming backfill would rebuild it.
    assert ("app", run) not in {(r.report, r.as_of) for r in DR.done_pairs(spark, broken).collect()}
    monkeypatch.setattr(DR, "publish_report", real_publish)
    DR.daily_reports_entry(feed, messages, run, broken)

    likes = {
        "changes": R.app_kpi_changes(feed, messages, run),
        "text": R.app_report_text(feed, messages, run),
        "chart": R.app_chart_series(feed, messages, run),
    }
    for kind, like in likes.items():
        a = sorted(_all_stored(spark, clean, kind, like).collect())
        b = sorted(_all_stored(spark, broken, kind, like).collect())
        assert a == b, kind


def test_request_history_breaks_ties_by_run_id(spark):
    at = dt.datetime(2025, 3, 1, 11, 0)
    runs = spark.createDataFrame(
        [
            (10, "app", dt.date(2025, 3, 1), at, 1, "schedule"),
            (12, "app", dt.date(2025, 3, 1), at, 1, "manual"),  # same time, larger id: the latest
            (11, "app", dt.date(2025, 3, 1), at - dt.timedelta(minutes=5), 1, "schedule"),
            (13, "feed", dt.date(2025, 3, 1), at, 2, "schedule"),  # a second attempt counts as retried
            (14, "feed", dt.date(2025, 3, 2), at, 1, "backfill"),
        ],
        "run_id long, report string, as_of date, requested_at timestamp_ntz, attempt int, trigger string",
    )
    got = {(r.report, r.as_of.isoformat()): r for r in B.report_run_requests(runs).collect()}
    app = got[("app", "2025-03-01")]
    assert (app.requests, app.last_run_id, app.max_attempt, app.retried) == (3, 12, 1, False)
    assert app.first_requested_at == at - dt.timedelta(minutes=5) and app.last_requested_at == at
    assert got[("feed", "2025-03-01")].retried is True
    assert got[("feed", "2025-03-02")].retried is False


def test_an_empty_rerun_replaces_the_stored_rows(spark, tmp_path):
    schema = "date date, text string"
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), "old")], schema)
    store = f"file://{tmp_path}/store"
    assert publish_report(rows, store, "feed", dt.date(2025, 1, 2)).count() == 1
    assert publish_report(rows.limit(0), store, "feed", dt.date(2025, 1, 2)).count() == 0
