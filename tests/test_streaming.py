"""Streaming jobs: restart from saved progress, late rows, and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_root, rows_of
from dailypulse.operators import history as H
from dailypulse.sources.logs import read_feed, read_messages
from dailypulse.streaming import daily as S
from fixtures import FEED_TYPE, MESSAGE_TYPE, ts


def _land(table_path: str, folder: str, pieces: int) -> list[str]:
    """Split a log into files in arrival (received_at) order; return them in landing order."""
    table = pq.read_table(table_path).sort_by("received_at")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    staged = []
    for i in range(pieces):
        path = os.path.join(folder, f".staged-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def _release(staged: list[str], upto: int) -> None:
    """Make the first ``upto`` staged files visible to the stream, in order."""
    for path in staged[:upto]:
        final = path.replace(".staged-", "part-")
        if os.path.exists(path):
            os.rename(path, final)


@pytest.fixture(scope="module")
def landed():
    source = os.path.join(data_root(), "odd")
    root = tempfile.mkdtemp(prefix="landing-")
    feed_dir, message_dir = os.path.join(root, "feed"), os.path.join(root, "message")
    return (
        source,
        _land(os.path.join(source, "feed_actions.parquet"), feed_dir, 4),
        _land(os.path.join(source, "message_actions.parquet"), message_dir, 4),
        feed_dir,
        message_dir,
    )


def test_streams_resume_and_equal_batch(spark, landed):
    source, feed_files, message_files, feed_dir, message_dir = landed
    state = tempfile.mkdtemp(prefix="stream-state-")
    feed = S.feed_stream(feed_dir, max_files_per_trigger=1)
    messages = S.message_stream(message_dir, max_files_per_trigger=1)

    _release(feed_files, 2)
    _release(message_files, 2)
    partial = rows_of(S.stream_app_daily_active_users(spark, feed, messages, state))
    S.stream_feed_daily_summary(spark, feed, state)
    S.stream_message_daily_metrics(spark, messages, state)
    S.stream_first_seen_users(spark, feed, messages, state)

    # The job stops here; more files land; it starts again from its checkpoints.
    _release(feed_files, 4)
    _release(message_files, 4)
    batch_feed, batch_messages = read_feed(spark, source), read_messages(spark, source)
    users = S.stream_app_daily_active_users(spark, feed, messages, state)
    assert rows_of(users) == rows_of(H.app_daily_active_users_history(batch_feed, batch_messages))
    assert rows_of(users) != partial

    summary = S.stream_feed_daily_summary(spark, feed, state)
    want = H.feed_daily_summary_history(batch_feed).select("date", "users", "views", "likes", "ctr")
    assert rows_of(summary) == rows_of(want)

    msg = S.stream_message_daily_metrics(spark, messages, state)
    assert rows_of(msg) == rows_of(H.message_daily_metrics_history(batch_messages))

    first = S.stream_first_seen_users(spark, feed, messages, state)
    from pyspark.sql import functions as F

    both = batch_feed.select("user_id", "time").unionByName(batch_messages.select("user_id", "time"))
    want_first = (
        both.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.to_date("time")).alias("first_date"))
    )
    assert rows_of(first) == rows_of(want_first)

    # Starting again with nothing new changes nothing: no row is counted twice.
    assert rows_of(S.stream_feed_daily_summary(spark, feed, state)) == rows_of(want)


def _land_rows(folder: str, name: str, rows: list[dict], schema) -> None:
    os.makedirs(folder, exist_ok=True)
    columns = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    types = {"user_id": pa.int64(), "post_id": pa.int64(), "receiver_id": pa.int64(), "action": pa.string()}
    arrays = [
        pa.array(columns[f.name], type=types.get(f.name, pa.timestamp("us"))) for f in schema.fields
    ]
    pq.write_table(pa.table(arrays, names=[f.name for f in schema.fields]), os.path.join(folder, name))


def test_late_row_moves_first_date_back(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    feed_dir, message_dir = os.path.join(root, "feed"), os.path.join(root, "message")
    state = tempfile.mkdtemp(prefix="stream-state-")
    feed = S.LogStream(feed_dir, FEED_TYPE)
    messages = S.LogStream(message_dir, MESSAGE_TYPE)

    _land_rows(feed_dir, "a.parquet", [dict(user_id=1, post_id=5, action="view",
               time=ts("2024-04-09 10:00:00"), received_at=ts("2024-04-09 10:00:01"))], FEED_TYPE)
    _land_rows(message_dir, "a.parquet", [dict(user_id=2, receiver_id=1,
               time=ts("2024-04-08 10:00:00"), received_at=ts("2024-04-08 10:00:01"))], MESSAGE_TYPE)
    first = {r.user_id: r.first_date for r in S.stream_first_seen_users(spark, feed, messages, state).collect()}
    assert first == {1: dt.date(2024, 4, 9), 2: dt.date(2024, 4, 8)}
    # A late row for user 1 arrives weeks later with an earlier event time.
    _land_rows(feed_dir, "b.parquet", [dict(user_id=1, post_id=5, action="like",
               time=ts("2024-03-20 09:00:00"), received_at=ts("2024-04-12 10:00:00"))], FEED_TYPE)
    first = {r.user_id: r.first_date for r in S.stream_first_seen_users(spark, feed, messages, state).collect()}
    assert first == {1: dt.date(2024, 3, 20), 2: dt.date(2024, 4, 8)}
    counts = {r.date: (r.users, r.views, r.likes) for r in S.stream_feed_daily_summary(spark, feed, state).collect()}
    assert counts == {dt.date(2024, 4, 9): (1, 1, 0), dt.date(2024, 3, 20): (1, 0, 1)}


def test_failed_batch_is_replayed_once(spark, monkeypatch):
    source = os.path.join(data_root(), "sf0.001")
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "feed")
    staged = _land(os.path.join(source, "feed_actions.parquet"), folder, 3)
    _release(staged, 3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    feed = S.feed_stream(folder, max_files_per_trigger=1)

    real_write = S.write_partitions
    calls = {"n": 0}

    def failing_write(df, path, cols, bounded=True):
        # The second micro-batch fails after its rows reached the sink once.
        calls["n"] += 1
        real_write(df, path, cols, bounded)
        if calls["n"] == 2:
            raise RuntimeError("simulated executor loss")

    monkeypatch.setattr(S, "write_partitions", failing_write)
    with pytest.raises(Exception):
        S.stream_feed_daily_summary(spark, feed, state)
    monkeypatch.setattr(S, "write_partitions", real_write)

    summary = S.stream_feed_daily_summary(spark, feed, state)
    want = H.feed_daily_summary_history(read_feed(spark, source)).select("date", "users", "views", "likes", "ctr")
    assert rows_of(summary) == rows_of(want)
