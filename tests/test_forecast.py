"""KPI forecasts: always whole, learned from earlier days only, and close to what came."""

from __future__ import annotations

import datetime as dt

from fixtures import feed_df, message_df

from dailypulse import jobs
from dailypulse.operators import forecast
from dailypulse.operators.history import app_series_long_history

RUN = dt.date(2025, 5, 20)


def test_a_weekly_pattern_is_continued(spark):
    start = RUN - dt.timedelta(days=70)
    days = [start + dt.timedelta(days=i) for i in range(77)]
    value = {day: 100.0 + 50 * (day.weekday() == 6) for day in days}
    past = [("views", day, value[day]) for day in days if day < RUN]
    series = spark.createDataFrame(past, "metric string, date date, value double")
    rows = forecast.forecasts(series, [RUN]).collect()
    assert len(rows) == 7
    assert all(abs(r.forecast - value[r.date]) < 1e-6 for r in rows)


def test_metrics_without_recent_values(spark):
    feed = feed_df(spark, [(1, 1, "view", "2024-06-01 10:00:00"), (1, 1, "view", "2025-05-20 00:00:00")])
    rows = forecast.kpi_forecast(feed, message_df(spark, []), RUN).collect()
    assert len(rows) == 77
    by_metric = {r.metric: (r.forecast, r.low, r.high) for r in rows}
    assert by_metric["views"] == (1, 0, 2)
    assert by_metric["likes"] == (0, 0, 0)
    assert by_metric["messages"] == (None, None, None)


def test_forecasts_of_the_log(spark, sf001):
    feed, messages = jobs.read_feed(spark, sf001), jobs.read_messages(spark, sf001)
    rows = jobs.kpi_forecast(spark, sf001, RUN).collect()
    before = [log.where(f"time < '{RUN}'") for log in (feed, messages)]
    assert sorted(forecast.kpi_forecast(*before, RUN).collect()) == sorted(rows)
    assert len({(r.metric, r.date) for r in rows}) == len(rows) == 77
    assert all(0 <= r.low <= r.forecast <= r.high for r in rows)
    actual = {(r.metric, r.date): r.value for r in app_series_long_history(feed, messages).collect()}
    assert sum(r.low <= actual[r.metric, r.date] <= r.high for r in rows) >= 60
