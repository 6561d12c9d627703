"""Input tables: declared columns, checked readers and the report-window filter.

The activity logs carry more columns than the metrics use. Readers check only
the columns a metric needs, by name and type, and keep the rest untouched so
that column pruning can drop them at the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypulse.functions.columns import as_date, time_between_days
from dailypulse.sources.paths import exists

EVENT_TIME_TYPES = (T.TimestampNTZType, T.TimestampType)

# Columns each table must have, with the accepted Spark types.
FEED_COLUMNS = {
    "user_id": (T.LongType,),
    "post_id": (T.LongType,),
    "action": (T.StringType,),
    "time": EVENT_TIME_TYPES,
}
MESSAGE_COLUMNS = {
    "user_id": (T.LongType,),
    "time": EVENT_TIME_TYPES,
}
# The A/B group of the acting user, needed only by the per-group breakdown.
GROUP_COLUMN = {"exp_group": (T.IntegerType, T.LongType)}
# Platform and acquisition channel of the acting user, needed only by the segment breakdown.
SEGMENT_COLUMNS = {"os": (T.StringType,), "source": (T.StringType,)}
# Arrival time, needed only by the data-quality and restatement jobs.
RECEIVED_COLUMN = {"received_at": EVENT_TIME_TYPES}
# Recipient of a message, needed only where messages are returned or linked.
RECEIVER_COLUMN = {"receiver_id": (T.LongType,)}
# Profile of the acting user, needed only by the segments behind KPI changes.
PROFILE_COLUMNS = SEGMENT_COLUMNS | GROUP_COLUMN | {
    "gender": (T.IntegerType, T.LongType),
    "age": (T.IntegerType, T.LongType),
    "country": (T.StringType,),
    "city": (T.StringType,),
}
POSTS_COLUMNS = {
    "post_id": (T.LongType,),
    "author_id": (T.LongType,),
    "created_at": EVENT_TIME_TYPES,
}
REPORT_RUNS_COLUMNS = {
    "run_id": (T.LongType,),
    "report": (T.StringType,),
    "as_of": (T.DateType,),
    "requested_at": EVENT_TIME_TYPES,
    "attempt": (T.IntegerType,),
    "trigger": (T.StringType,),
}

# Full declared layout of the raw logs, used where a schema must be given up
# front (streaming reads).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


def require_columns(df: DataFrame, required: dict, table: str) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, types in required.items():
        if name not in fields:
            raise SchemaError(f"{table}: required column '{name}' is missing")
        if not isinstance(fields[name], types):
            wanted = " or ".join(t.__name__.replace("Type", "").lower() for t in types)
            raise SchemaError(
                f"{table}: column '{name}' is {fields[name].simpleString()}, expected {wanted}"
            )
    return df


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Location of a table under a data folder: ``<dir>/<table>.parquet`` or ``<dir>/<table>``."""
    path = os.path.join(data_dir, f"{table}.parquet")
    if exists(spark, path):
        return path
    return os.path.join(data_dir, table)


def read_feed(spark: SparkSession, data_dir: str, with_received: bool = False) -> DataFrame:
    df = spark.read.parquet(table_path(spark, data_dir, "feed_actions"))
    cols = dict(FEED_COLUMNS, **RECEIVED_COLUMN) if with_received else FEED_COLUMNS
    return require_columns(df, cols, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str, with_received: bool = False) -> DataFrame:
    df = spark.read.parquet(table_path(spark, data_dir, "message_actions"))
    cols = dict(MESSAGE_COLUMNS, **RECEIVED_COLUMN) if with_received else MESSAGE_COLUMNS
    return require_columns(df, cols, "message_actions")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(spark, data_dir, "posts"))
    return require_columns(df, POSTS_COLUMNS, "posts")


def read_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(spark, data_dir, "report_runs"))
    return require_columns(df, REPORT_RUNS_COLUMNS, "report_runs")


def time_type_name(df: DataFrame, col: str = "time") -> str:
    """``timestamp_ntz`` or ``timestamp``, whichever the column holds."""
    return "timestamp_ntz" if isinstance(df.schema[col].dataType, T.TimestampNTZType) else "timestamp"


def report_window(as_of, days: int = 8) -> tuple[dt.date, dt.date]:
    """The ``days`` whole days ending the day before the run date ``as_of``."""
    run = as_date(as_of)
    return run - dt.timedelta(days=days), run - dt.timedelta(days=1)


def rows_in_days(df: DataFrame, first: dt.date, last: dt.date, col: str = "time") -> DataFrame:
    """Rows whose event date lies in ``[first, last]``; rows with a NULL time never match.

    A clean log written partitioned by ``event_date`` is also pruned by
    partition, so only the window's folders are listed and read.
    """
    cond = time_between_days(col, first, last, time_type_name(df, col))
    if "event_date" in df.columns:
        cond = cond & F.col("event_date").between(F.lit(first), F.lit(last))
    return df.where(cond)
