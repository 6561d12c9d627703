"""First reactions from streams: files in any order, restarts, late rows and forgotten posts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from conftest import assert_same, duck
from fixtures import FEED_TYPE, ts
from test_streaming import _land_rows

from dailypulse.sources.logs import POSTS_SCHEMA
from dailypulse.streaming.daily import LogStream, feed_stream
from dailypulse.streaming.reactions import STREAM_FIRST_REACTIONS_SQL, post_stream, stream_first_reactions


def _land_piece(table, folder, number, pieces):
    step = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.slice(number * step, step), os.path.join(folder, f"part-{number}.parquet"))


def test_restarts_and_uneven_arrival_give_the_batch_result(spark, odd_dir, tmp_path):
    feed = pq.read_table(f"{odd_dir}/feed_actions.parquet").sort_by("received_at")
    posts = pq.read_table(f"{odd_dir}/posts.parquet").sort_by("created_at")
    folders = {name: str(tmp_path / name) for name in ("feed", "posts", "state")}
    # Actions run ahead of the posts at first, then the posts come in ahead.
    for feed_pieces, post_pieces in (((0, 1), (0,)), ((2,), (1, 2, 3)), ((3, 4), ())):
        for number in feed_pieces:
            _land_piece(feed, folders["feed"], number, 5)
        for number in post_pieces:
            _land_piece(posts, folders["posts"], number, 4)
        got = stream_first_reactions(
            spark,
            post_stream(folders["posts"], max_files_per_trigger=1),
            feed_stream(folders["feed"], max_files_per_trigger=1),
            folders["state"],
        )
    assert_same(got, duck(odd_dir), STREAM_FIRST_REACTIONS_SQL)


def test_late_rows_count_and_old_posts_are_forgotten(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in ("feed", "posts", "state")}
    feed, posts = LogStream(folders["feed"], FEED_TYPE), LogStream(folders["posts"], POSTS_SCHEMA)

    def act(name, *rows):
        columns = ("user_id", "post_id", "action", "time", "received_at")
        rows = [dict(zip(columns, (*r[:3], ts(r[3]), ts(r[4])), strict=True)) for r in rows]
        _land_rows(folders["feed"], name, rows, FEED_TYPE)

    def write(name, *rows):
        rows = [{"post_id": post, "created_at": ts(at) if at else None} for post, at in rows]
        _land_rows(folders["posts"], name, rows, POSTS_SCHEMA)

    def first():
        rows = stream_first_reactions(spark, posts, feed, folders["state"]).collect()
        return {r.post_id: (r.first_view_at, r.first_like_at) for r in rows}

    write("a.parquet", (1, "2024-01-01 00:00:00"), (2, None))
    act(
        "a.parquet",
        (1, 1, "view", "2023-12-31 23:59:59", "2024-01-01 00:00:00"),  # before the post
        (1, 1, "like", "2024-01-08 00:00:00", "2024-01-08 00:00:00"),  # the last instant
        (1, 2, "view", "2024-01-02 00:00:00", "2024-01-02 00:00:00"),  # its post has no date
        (None, 1, "view", "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
        (1, 1, "View", "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
        (5, 3, "view", "2024-01-20 00:00:00", "2024-01-20 00:00:00"),  # before its post arrives
    )
    assert first() == {1: (None, ts("2024-01-08 00:00:00"))}
    write("b.parquet", (3, "2024-01-19 00:00:00"))
    act("b.parquet", (4, 1, "like", "2024-01-03 00:00:00", "2024-01-31 00:00:00"))  # four weeks late
    assert first() == {1: (None, ts("2024-01-03 00:00:00")), 3: (ts("2024-01-20 00:00:00"), None)}

    for month in (4, 5):
        write(f"{month}.parquet", (month, f"2024-0{month}-01 00:00:00"))
        act(f"{month}.parquet", (1, month, "view", f"2024-0{month}-01 00:00:00", f"2024-0{month}-01 00:00:00"))
        first()
    state = spark.read.format("statestore").option("joinSide", "left")
    kept = state.load(f"{folders['state']}/first_reactions/checkpoint").select("value.post_id")
    assert {r.post_id for r in kept.distinct().collect()} == {4, 5}


def test_many_actions_are_remembered_as_few_rows(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in ("feed", "posts", "state")}
    at = ts("2024-01-01 12:00:00")
    times = [at + dt.timedelta(minutes=n) for n in range(-500, 1500)]
    rows = [{"user_id": 1, "post_id": 1, "action": "view", "time": t, "received_at": t} for t in times]
    _land_rows(folders["feed"], "a.parquet", rows[::-1], FEED_TYPE)
    _land_rows(folders["posts"], "a.parquet", [{"post_id": 1, "created_at": at}], POSTS_SCHEMA)
    feed, posts = LogStream(folders["feed"], FEED_TYPE), LogStream(folders["posts"], POSTS_SCHEMA)
    got = stream_first_reactions(spark, posts, feed, folders["state"]).collect()
    assert [tuple(row) for row in got] == [(1, at, at, None)]
    state = spark.read.format("statestore").option("joinSide", "right")
    assert 0 < state.load(f"{folders['state']}/first_reactions/checkpoint").count() <= 2
