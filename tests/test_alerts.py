"""Hourly alerts on built days, their store, and the SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, bind, duck
from fixtures import feed_df, message_df
from pyspark.sql import functions as F

from dailypulse import jobs
from dailypulse.plans.alerts import HOURLY_KPI_ALERTS_SQL, hourly_kpi_alerts

AS_OF = dt.date(2024, 4, 10)


def views(day: int, count: int, hour: int = 10) -> list[tuple]:
    return [(user, 1, "view", f"2024-04-{day:02d} {hour:02d}:30:00") for user in range(count)]


def stored(spark, store):
    rows = spark.read.parquet(f"{store}/alerts").collect()
    return {(r.report_date.day, r.hour, r.metric) for r in rows}


def test_alerts_are_stored_and_replaced(spark, tmp_path):
    store = str(tmp_path)
    usual = [row for day in range(2, 9) for row in views(day, 5 + day % 2)]
    calm, busy = feed_df(spark, usual + views(9, 6)), feed_df(spark, usual + views(9, 50))
    none = message_df(spark, [])
    got = {(r.hour, r.metric): r for r in hourly_kpi_alerts(busy, none, AS_OF, store).collect()}
    assert len(got) == 144
    hour = got[10, "views"]
    assert (hour.value, hour.alert) == (50, True) and 5 < hour.mean < 6 and 0 < hour.deviation < 1
    assert (got[3, "ctr"].value, got[3, "ctr"].mean, got[3, "ctr"].alert) == (None, None, False)
    assert (got[3, "views"].value, got[3, "views"].deviation) == (0, 0)
    assert stored(spark, store) == {(9, 10, "views"), (9, 10, "users_feed")}

    hourly_kpi_alerts(feed_df(spark, usual), none, dt.date(2024, 4, 9), store)
    assert {day for day, *_ in stored(spark, store)} <= {8, 9}
    assert hourly_kpi_alerts(calm, none, AS_OF, store).where("alert").count() == 0
    spark.catalog.clearCache()
    assert not {key for key in stored(spark, store) if key[0] == 9}


def test_an_outage_is_an_alert(spark, tmp_path):
    usual = [row for day in range(2, 9) for row in views(day, 5 + day % 2)]
    rows = hourly_kpi_alerts(feed_df(spark, usual), message_df(spark, []), AS_OF, str(tmp_path))
    found = rows.where("alert").select("hour", "metric", "value").collect()
    assert {tuple(r) for r in found} == {(10, "views", 0.0), (10, "users_feed", 0.0)}


def test_empty_logs(spark, tmp_path):
    feed = feed_df(spark).where(F.lit(False))
    rows = hourly_kpi_alerts(feed, message_df(spark, []), AS_OF, str(tmp_path)).collect()
    assert len(rows) == 144 and not any(r.alert for r in rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_alerts_equal_their_statement(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = jobs.hourly_kpi_alerts(spark, data, "2025-05-20")
    assert_same(got, duck(data), bind(HOURLY_KPI_ALERTS_SQL, "2025-05-20"))
