"""KPI changes, report text and chart data."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, bind, data_root, duck
from dailypulse.functions.columns import fmt_count, fmt_fixed2, fmt_signed_percent
from dailypulse.plans import reports as R
from dailypulse.sources.logs import read_feed, read_messages
from fixtures import AS_OF, EXPECTED_APP_CHANGES, feed_df, message_df

RUN = "2025-05-20"


@pytest.fixture(scope="module")
def edge(spark):
    return feed_df(spark), message_df(spark)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_app_changes_on_edge_rows(edge):
    rows = R.app_kpi_changes(*edge, AS_OF).collect()
    assert [r.metric for r in rows] == R.APP_REPORT_METRICS
    for r in rows:
        value, day, week = EXPECTED_APP_CHANGES[r.metric]
        assert r.date == AS_OF.replace(day=9)
        assert _close(r.value, value) and _close(r.day_change, day) and _close(r.week_change, week)


def test_gaps_and_zero_baselines_give_null(edge):
    # Run of 04-09: report date 04-08, week-ago 04-01 has a view but no likes
    # (a zero baseline) and no messages (a missing baseline).
    rows = {r.metric: r for r in R.app_kpi_changes(*edge, AS_OF.replace(day=9)).collect()}
    assert rows["likes"].week_change is None
    assert rows["messages"].week_change is None
    assert rows["views"].week_change == 3.0
    assert len(rows) == 11


def test_feed_changes_always_four_rows(spark):
    empty = feed_df(spark, [])
    rows = R.feed_kpi_changes(empty, AS_OF).collect()
    assert [r.metric for r in rows] == R.FEED_REPORT_METRICS
    assert all(r.value is None and r.day_change is None for r in rows)


GOLDEN_APP_TEXT = """App report 2024-04-09

App:
Events: 7
DAU: 4 (+0.00%) by day ago, (+33.33%) by week ago
New users: 2 (+100.00%) by day ago, (+0.00%) by week ago

Feed:
DAU: 3 (+0.00%) by day ago, (+50.00%) by week ago
Posts: 3 (+50.00%) by day ago, (+50.00%) by week ago
Views: 2 (-50.00%) by day ago, (+0.00%) by week ago
Likes: 2 (+100.00%) by day ago, (+100.00%) by week ago
CTR: 100.00% (+300.00%) by day ago, (+100.00%) by week ago
Likes per user: 0.67 (+100.00%) by day ago, (+33.33%) by week ago

Message:
DAU: 2 (+100.00%) by day ago, (+0.00%) by week ago
Messages: 3 (+50.00%) by day ago, (+50.00%) by week ago
Messages per user: 1.50 (-25.00%) by day ago, (+50.00%) by week ago"""

GOLDEN_FEED_TEXT = """Feed report 2024-04-09
DAU: 3 (+0.00%) by day ago, (+50.00%) by week ago
Views: 2 (-50.00%) by day ago, (+0.00%) by week ago
Likes: 2 (+100.00%) by day ago, (+100.00%) by week ago
CTR: 100.00% (+300.00%) by day ago, (+100.00%) by week ago"""


def test_golden_texts(edge):
    feed, messages = edge
    assert R.app_report_text(feed, messages, AS_OF).collect()[0].text == GOLDEN_APP_TEXT
    assert R.feed_report_text(feed, AS_OF).collect()[0].text == GOLDEN_FEED_TEXT


def test_text_prints_missing_values_as_na(edge):
    feed, messages = edge
    # The run of 04-06 reports 04-05: no messages and no new users that day.
    text = R.app_report_text(feed, messages, AS_OF.replace(day=6)).collect()[0].text
    assert "Events: n/a" in text
    assert "New users: n/a (n/a) by day ago, (n/a) by week ago" in text
    assert "Messages per user: n/a" in text
    assert "Views: 0 (n/a) by day ago, (n/a) by week ago" in text


# Hundredths come from x * 100 as computed in double arithmetic, halves away
# from zero: 2.675 * 100 is exactly 267.5, while 1.005 * 100 falls just below.
@pytest.mark.parametrize(
    "x, percent, fixed",
    [
        (0.0, "+0.00%", "0.00"),
        (0.125, "+12.50%", "0.13"),
        (-0.03, "-3.00%", "-0.03"),
        (0.00005, "+0.01%", "0.00"),
        (-0.00004, "-0.00%", "-0.00"),
        (1.005, "+100.50%", "1.00"),
        (2.675, "+267.50%", "2.68"),
        (12.344999, "+1234.50%", "12.34"),
        (None, "n/a", "n/a"),
    ],
)
def test_number_formats(spark, x, percent, fixed):
    row = spark.range(1).select(F.lit(x).cast("double").alias("x")).select(
        fmt_signed_percent(F.col("x")).alias("p"), fmt_fixed2(F.col("x")).alias("f"), fmt_count(F.col("x")).alias("c")
    ).collect()[0]
    assert row.p == percent
    assert row.f == fixed
    assert row.c == ("n/a" if x is None else str(int(x)))


def test_chart_panels(edge):
    feed, messages = edge
    chart = R.app_chart_series(feed, messages, AS_OF)
    assert chart.columns == R.CHART_COLUMNS
    rows = chart.collect()
    assert len(rows) == 10 * 3
    assert {(r.chart, r.panel, r.metric) for r in rows} == set(R.APP_PANELS)
    feed_chart = R.feed_chart_series(feed, AS_OF).collect()
    assert len(feed_chart) == 4 * 4
    assert any(r.metric == "ctr" and r.value is None for r in feed_chart)


CASES = {
    "feed_kpi_changes": (lambda f, m: R.feed_kpi_changes(f, RUN), R.FEED_KPI_CHANGES_SQL),
    "app_kpi_changes": (lambda f, m: R.app_kpi_changes(f, m, RUN), R.APP_KPI_CHANGES_SQL),
    "feed_report_text": (lambda f, m: R.feed_report_text(f, RUN), R.FEED_REPORT_TEXT_SQL),
    "app_report_text": (lambda f, m: R.app_report_text(f, m, RUN), R.APP_REPORT_TEXT_SQL),
    "feed_chart_series": (lambda f, m: R.feed_chart_series(f, RUN), R.FEED_CHART_SERIES_SQL),
    "app_chart_series": (lambda f, m: R.app_chart_series(f, m, RUN), R.APP_CHART_SERIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    build, sql = CASES[name]
    assert_same(build(feed, messages), duck(data_dir), bind(sql, RUN))
