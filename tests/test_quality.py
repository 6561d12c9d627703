"""Data-quality profiles, ingest and approximate counts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duck
from dailypulse.operators import approx as A
from dailypulse.operators import history as H
from dailypulse.operators import quality as Q
from dailypulse.sources.logs import SchemaError, read_feed, read_messages
from fixtures import FEED_TYPE, feed_df, message_df, ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_profiles_match_sql_statements(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    assert_same(Q.feed_log_quality_daily(read_feed(spark, data_dir, True)), con, Q.FEED_LOG_QUALITY_DAILY_SQL)
    assert_same(
        Q.message_log_quality_daily(read_messages(spark, data_dir, True)), con, Q.MESSAGE_LOG_QUALITY_DAILY_SQL
    )


def test_quality_counts_on_built_rows(spark):
    rows = [
        (1, 10, "view", ts("2024-04-02 10:00:00"), ts("2024-04-02 10:00:05")),
        (1, 10, "view", ts("2024-04-02 10:00:00"), ts("2024-04-02 10:00:05")),  # exact copy
        (1, 10, "View", ts("2024-04-02 11:00:00"), ts("2024-04-03 11:00:00")),  # variant; late at 11:00 sharp
        (2, None, "like", ts("2024-04-02 12:00:00"), ts("2024-04-03 10:59:59")),  # not late
        (None, 11, None, ts("2024-04-02 13:00:00"), ts("2024-04-02 12:00:00")),  # clock ahead
        (3, 12, "view", None, ts("2024-04-02 13:00:00")),  # no time
        (3, 12, "view", None, ts("2024-04-02 13:00:00")),  # copy with no time
    ]
    feed = spark.createDataFrame(rows, FEED_TYPE)
    got = {r.date: r for r in Q.feed_log_quality_daily(feed).collect()}
    day = got[ts("2024-04-02 00:00:00").date()]
    assert (day.rows, day.null_user_id, day.null_post_id, day.null_action, day.other_action) == (5, 1, 1, 1, 1)
    assert (day.repeated_rows, day.late_rows, day.skewed_rows) == (1, 1, 1)
    none = got[None]
    assert (none.rows, none.repeated_rows, none.late_rows, none.skewed_rows) == (2, 1, 0, 0)


def test_ingest_splits_writes_and_reruns(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "feed_actions.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "feed")
    first = {r.outcome: r.rows for r in Q.feed_actions_ingest(raw, out).collect()}
    assert sum(first.values()) == raw.count()
    assert first["null_time"] == raw.where(F.col("time").isNull()).count()
    again = {r.outcome: r.rows for r in Q.feed_actions_ingest(raw, out).collect()}
    assert again == first
    clean = Q.clean_log(spark, out)
    assert "event_date" in clean.columns
    assert clean.count() == first["kept"]
    assert clean.where(F.to_date("time") != F.col("event_date")).count() == 0
    # Rows are stored as they came: repeated rows and odd actions stay.
    assert clean.where(F.col("action") == "View").count() == raw.where(
        (F.col("action") == "View") & F.col("time").isNotNull() & F.col("user_id").isNotNull()
    ).count()


def test_clean_log_prunes_partitions(spark, sf001):
    from dailypulse.operators import daily as D

    raw = spark.read.parquet(os.path.join(sf001, "feed_actions.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "feed")
    Q.feed_actions_ingest(raw, out)
    clean = Q.clean_log(spark, out)
    plan = D.feed_daily_metrics(clean, "2025-05-20")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted(D.feed_daily_metrics(clean, "2025-05-20").collect()) == sorted(
        D.feed_daily_metrics(read_feed(spark, sf001), "2025-05-20").collect()
    )


def test_ingest_rejects_wrong_types(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "message_actions.parquet")).withColumn(
        "time", F.col("time").cast("string")
    )
    with pytest.raises(SchemaError):
        Q.message_actions_ingest(raw, os.path.join(tempfile.mkdtemp(prefix="ingest-"), "m"))


def _worst(ex, ap, exact, est):
    joined = ex.join(ap, "date", "full")
    assert joined.where(F.col(exact).isNull() | F.col(est).isNull()).count() == 0
    return joined.select(F.max(F.abs(F.try_divide(F.col(est), F.col(exact)) - 1))).first()[0] or 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_estimates_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    exact_users = H.app_daily_active_users_history(feed, messages)
    assert _worst(exact_users, A.approx_app_daily_active_users(feed, messages), "users", "users_est") <= 0.05
    feed_exact = H.feed_daily_metrics_history(feed).select(
        "date", "users_feed", "posts", F.col("views").alias("exact_views"), F.col("likes").alias("exact_likes")
    )
    feed_est = A.approx_feed_daily_metrics(feed)
    assert _worst(feed_exact, feed_est, "users_feed", "users_feed_est") <= 0.05
    assert _worst(feed_exact, feed_est, "posts", "posts_est") <= 0.05
    both = feed_exact.join(feed_est, "date")
    assert both.where((F.col("views") != F.col("exact_views")) | (F.col("likes") != F.col("exact_likes"))).count() == 0
    rolling = H.rolling_active_users(feed, messages)
    rolling_est = A.approx_rolling_active_users(feed, messages)
    for n in ("dau", "wau", "mau"):
        assert _worst(rolling, rolling_est, n, f"{n}_est") <= 0.05
    idle = rolling.join(rolling_est, "date").where(F.col("dau") == 0)
    assert idle.where(F.col("dau_est") != 0).count() == 0


def test_estimates_ignore_order_and_repeats(spark, sf001):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    once = sorted(A.approx_app_daily_active_users(feed, messages).collect())
    shuffled = feed.unionByName(feed).repartition(7, "post_id")
    twice = sorted(A.approx_app_daily_active_users(shuffled, messages.unionByName(messages)).collect())
    assert once == twice


def test_estimates_on_empty_logs(spark):
    assert A.approx_rolling_active_users(feed_df(spark, []), message_df(spark, [])).count() == 0
