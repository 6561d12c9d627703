"""How soon each new post gets its first view and first like, while posts and actions arrive.

Both streams are joined as they come, whichever side is first. Watermarks bound what has to be
remembered: a post is forgotten once no action in its first week can still arrive, and an action that
found no post once its post would have come. Actions are remembered as lists of times, one for each
post and week in the rows that a task reads, as there are many times more actions than posts. Each
micro-batch leaves one row per post it touched; reading takes the earliest, so late rows move a first
reaction back and replayed ones change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypulse.functions.columns import LIKE, VIEW
from dailypulse.sources.logs import POSTS_SCHEMA
from dailypulse.streaming.daily import LogStream, read_batches, run_to_end

#: A reaction counts up to this long after its post.
REACTION_DAYS = 7
REACTION_TIME = f"interval {REACTION_DAYS * 24} hours"
#: Actions received later than this after their time may be missed. Also the most that a device's
#: clock may be ahead.
LATE_DAYS = 30
#: A task lists the times of so many actions at once.
LISTED_ROWS = 1 << 20

FIRST_REACTIONS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("first_view_at", T.TimestampNTZType()),
        T.StructField("first_like_at", T.TimestampNTZType()),
    ]
)


def post_stream(folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> LogStream:
    return LogStream(folder, POSTS_SCHEMA, file_glob, max_files_per_trigger)


def _week(time: Column) -> Column:
    """The number of a calendar week."""
    return F.floor(F.unix_date(F.to_date(time)) / 7).cast("int")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Actions of a kind on a post in a week as one row: their times and when the last was seen."""

    def lists(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pa.Table.from_batches(rows).group_by(["acted_on", "acted_in", "action"])
        found = groups.aggregate([("time", "distinct"), ("seen_at", "max")])
        names = ["acted_on", "acted_in", "action", "time_distinct", "seen_at_max"]
        return iter(found.select(names).rename_columns([*names[:3], "times", "seen_at"]).to_batches(10_000))

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= LISTED_ROWS:
            yield from lists(held)
            held, size = [], 0
    if size:
        yield from lists(held)


def _earliest(reactions: DataFrame) -> DataFrame:
    """The first view and the first like that count among a micro-batch's actions."""
    last = F.col("created_at") + F.expr(REACTION_TIME)
    counted = F.filter("times", lambda time: time.between(F.col("created_at"), last))
    first = reactions.select("post_id", "created_at", "action", F.array_min(counted).alias("time"))
    return first.where("time is not null").groupBy("post_id", "created_at").agg(
        *[
            F.min(F.when(F.col("action") == action, F.col("time"))).alias(f"first_{action}_at")
            for action in (VIEW, LIKE)
        ]
    )


def stream_first_reactions(spark: SparkSession, posts: LogStream, feed: LogStream, state_dir: str) -> DataFrame:
    """``post_id, created_at, first_view_at, first_like_at`` of all posts with a reaction so far.

    Reactions are views and likes of known users from the post's creation to a week after it, both
    ends included. Progress is kept in ``state_dir``: a restart goes on with the files not yet read.
    """
    late = f"{LATE_DAYS} days"
    last = F.col("created_at") + F.expr(REACTION_TIME)
    written = (
        posts.read(spark)
        .where("created_at is not null")
        .select(
            "post_id",
            "created_at",
            F.col("created_at").cast("timestamp").alias("posted_at"),
            F.explode(F.sequence(_week(F.col("created_at")), _week(last))).alias("week"),
        )
        .withWatermark("posted_at", late)
    )
    # A clock that runs ahead must not make other rows late, so time counts up to the arrival.
    acted = (
        feed.read(spark)
        .where(F.col("user_id").isNotNull() & F.col("action").isin(VIEW, LIKE) & F.col("time").isNotNull())
        .where(F.col("post_id").isNotNull())
        .select(
            F.col("post_id").alias("acted_on"),
            _week(F.col("time")).alias("acted_in"),
            "action",
            "time",
            F.least("time", "received_at").cast("timestamp").alias("seen_at"),
        )
        .mapInArrow(
            _listed, "acted_on long, acted_in int, action string, times array<timestamp_ntz>, seen_at timestamp"
        )
        .withWatermark("seen_at", late)
    )
    match = (
        (F.col("post_id") == F.col("acted_on"))
        & (F.col("week") == F.col("acted_in"))
        # What follows for the watermarks, with a day to spare, tells Spark what it can forget. The
        # last action of a list can be a calendar week later than the one that counts.
        & (F.col("seen_at") <= F.col("posted_at") + F.expr(f"interval {REACTION_DAYS + 8} days"))
        & (F.col("seen_at") >= F.col("posted_at") - F.expr(f"interval {LATE_DAYS + 1} days"))
    )
    reactions = written.join(acted, match).select("post_id", "created_at", "action", "times")
    out = run_to_end(reactions, state_dir, "first_reactions", "append", bounded=False, summarize=_earliest)
    return (
        read_batches(spark, out, FIRST_REACTIONS)
        .groupBy("post_id", "created_at")
        .agg(F.min("first_view_at").alias("first_view_at"), F.min("first_like_at").alias("first_like_at"))
    )


# --- the same result as a DuckDB SQL statement, once every file is consumed ---

STREAM_FIRST_REACTIONS_SQL = """
SELECT p.post_id, p.created_at,
       min(f.time) FILTER (WHERE f.action = 'view') AS first_view_at,
       min(f.time) FILTER (WHERE f.action = 'like') AS first_like_at
FROM posts AS p JOIN feed_actions AS f ON f.post_id = p.post_id
WHERE f.user_id IS NOT NULL AND f.action IN ('view', 'like')
  AND f.time BETWEEN p.created_at AND p.created_at + INTERVAL 168 HOUR
GROUP BY p.post_id, p.created_at
"""
