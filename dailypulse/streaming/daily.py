"""Daily KPIs kept current from the activity logs read as streams.

Files landing in a log folder are read with Structured Streaming in arrival
order. Late rows update the date they belong to whenever they come: nothing
is dropped by a watermark, because the reports restate past days too.

Exact distinct users cannot be a single streaming aggregate, so each job
splits them in two steps Spark can keep state for: ``dropDuplicates`` on
``(date, user_id)`` keeps every user-day seen so far, spread over the state
store's partitions by that key, and a per-date count over its output gives
distinct users. Additive counts (views, likes, messages) are a plain
streaming aggregate per date.

Every query runs with a checkpoint, so a stopped job resumes from its last
committed micro-batch. Results leave through ``foreachBatch`` into one
folder per micro-batch id; a replayed batch rewrites only its own folder, so
no row is counted twice or lost. Readers take the latest snapshot (complete
mode) or fold the per-batch updates (update mode).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypulse.functions.columns import LIKE, VIEW, count_action, event_date, ratio
from dailypulse.sources.paths import exists
from dailypulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA
from dailypulse.sources.store import write_partitions


class LogStream:
    """Where a log's files land: a folder, optionally narrowed to matching file names."""

    def __init__(self, folder: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.folder = folder
        self.schema = schema
        self.file_glob = file_glob
        self.max_files_per_trigger = max_files_per_trigger

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)


def feed_stream(folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> LogStream:
    return LogStream(folder, FEED_SCHEMA, file_glob, max_files_per_trigger)


def message_stream(folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> LogStream:
    return LogStream(folder, MESSAGE_SCHEMA, file_glob, max_files_per_trigger)


def run_to_end(
    df: DataFrame,
    state_dir: str,
    name: str,
    output_mode: str,
    bounded: bool = True,
    summarize: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> str:
    """Process everything available now, committing progress to ``state_dir/name``.

    Returns the folder holding one partition of results per micro-batch, each ``summarize`` of the
    rows that the micro-batch gave.
    """
    checkpoint = os.path.join(state_dir, name, "checkpoint")
    out = os.path.join(state_dir, name, "batches")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = summarize(batch).withColumn("batch_id", F.lit(batch_id))
        write_partitions(rows, out, ("batch_id",), bounded)

    query = (
        df.writeStream.outputMode(output_mode)
        .trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .start()
    )
    query.awaitTermination()
    return out


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not exists(spark, out):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out)


def latest_snapshot(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest micro-batch of a complete-mode query."""
    rows = read_batches(spark, out, schema)
    newest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(newest), "batch_id").drop("batch_id")


def _dated(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("time").isNotNull())


def _distinct_users_per_date(rows: DataFrame) -> DataFrame:
    """Streaming distinct users per date: remember each user-day once, then count."""
    return (
        rows.select(event_date().alias("date"), "user_id")
        .dropDuplicates(["date", "user_id"])
        .groupBy("date")
        .agg(F.count("user_id").alias("users"))
    )


USERS_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("users", T.LongType())])


def stream_feed_daily_summary(spark: SparkSession, feed: LogStream, state_dir: str) -> DataFrame:
    """Feed DAU, views, likes and CTR per event date, brought up to date from the feed stream."""
    rows = _dated(feed.read(spark))
    counts = rows.groupBy(event_date().alias("date")).agg(
        count_action(VIEW).alias("views"), count_action(LIKE).alias("likes")
    )
    counts_out = run_to_end(counts, state_dir, "feed_counts", "complete")
    users_out = run_to_end(_distinct_users_per_date(rows), state_dir, "feed_users", "complete")
    counts_schema = T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("views", T.LongType()), T.StructField("likes", T.LongType())]
    )
    merged = latest_snapshot(spark, counts_out, counts_schema).join(
        latest_snapshot(spark, users_out, USERS_SCHEMA), "date", "left"
    )
    return merged.select(
        "date",
        F.coalesce("users", F.lit(0).cast("long")).alias("users"),
        "views",
        "likes",
        (ratio(F.col("likes"), F.col("views")) * 100).alias("ctr"),
    ).orderBy("date")


def stream_message_daily_metrics(spark: SparkSession, messages: LogStream, state_dir: str) -> DataFrame:
    """Messenger DAU, messages and messages per user per event date, from the message stream."""
    rows = _dated(messages.read(spark))
    counts = rows.groupBy(event_date().alias("date")).agg(F.count("user_id").alias("messages"))
    counts_out = run_to_end(counts, state_dir, "message_counts", "complete")
    users_out = run_to_end(_distinct_users_per_date(rows), state_dir, "message_users", "complete")
    counts_schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("messages", T.LongType())])
    merged = latest_snapshot(spark, counts_out, counts_schema).join(
        latest_snapshot(spark, users_out, USERS_SCHEMA), "date", "left"
    )
    return merged.select(
        "date",
        F.coalesce("users", F.lit(0).cast("long")).alias("users_message"),
        "messages",
        ratio(F.col("messages"), F.col("users")).alias("mpu"),
    ).orderBy("date")


def _user_days(spark: SparkSession, feed: LogStream, messages: LogStream) -> DataFrame:
    return (
        _dated(feed.read(spark)).select("time", "user_id")
        .unionByName(_dated(messages.read(spark)).select("time", "user_id"))
    )


def stream_app_daily_active_users(
    spark: SparkSession, feed: LogStream, messages: LogStream, state_dir: str
) -> DataFrame:
    """App-wide distinct users per event date over both log streams."""
    out = run_to_end(
        _distinct_users_per_date(_user_days(spark, feed, messages)), state_dir, "app_users", "complete"
    )
    return latest_snapshot(spark, out, USERS_SCHEMA).orderBy("date")


FIRST_SEEN_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("first_date", T.DateType())]
)


def stream_first_seen_users(
    spark: SparkSession, feed: LogStream, messages: LogStream, state_dir: str
) -> DataFrame:
    """Each user's first-ever active date over both streams; a late, earlier row moves it back.

    The streaming minimum per user runs in update mode, so a micro-batch emits
    only the users whose first date changed; reading folds those updates.
    """
    firsts = (
        _user_days(spark, feed, messages)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(event_date()).alias("first_date"))
    )
    # A micro-batch's updates grow with the users it touches, so they are rebalanced.
    out = run_to_end(firsts, state_dir, "first_seen", "update", bounded=False)
    updates = read_batches(spark, out, FIRST_SEEN_SCHEMA)
    return updates.groupBy("user_id").agg(F.min("first_date").alias("first_date"))


# --- the same results as DuckDB SQL statements -------------------------------
# Once every file is consumed, each stream equals a batch query over the table.

STREAM_FEED_DAILY_SUMMARY_SQL = """
SELECT date, users, views, likes, likes / nullif(views, 0) * 100 AS ctr
FROM (
  SELECT CAST(time AS DATE) AS date,
         count(DISTINCT user_id) AS users,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE time IS NOT NULL
  GROUP BY 1
) AS t
ORDER BY date
"""

STREAM_MESSAGE_DAILY_METRICS_SQL = """
SELECT date, users_message, messages, messages / nullif(users_message, 0) AS mpu
FROM (
  SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS users_message, count(user_id) AS messages
  FROM message_actions WHERE time IS NOT NULL
  GROUP BY 1
) AS t
ORDER BY date
"""

STREAM_APP_DAILY_ACTIVE_USERS_SQL = """
SELECT date, count(DISTINCT user_id) AS users
FROM (
  SELECT CAST(time AS DATE) AS date, user_id FROM feed_actions WHERE time IS NOT NULL
  UNION ALL
  SELECT CAST(time AS DATE) AS date, user_id FROM message_actions WHERE time IS NOT NULL
) AS t
GROUP BY date
ORDER BY date
"""

STREAM_FIRST_SEEN_USERS_SQL = """
SELECT user_id, min(CAST(time AS DATE)) AS first_date
FROM (
  SELECT user_id, time FROM feed_actions
  UNION ALL
  SELECT user_id, time FROM message_actions
) AS t
WHERE user_id IS NOT NULL AND time IS NOT NULL
GROUP BY user_id
ORDER BY user_id
"""
