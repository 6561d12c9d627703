"""Where jobs keep what they write: the report store, clean logs and stream state.

Everything lives under one warehouse folder on shared storage. It is the
session setting ``spark.dailypulse.warehouse`` when given, otherwise a
``dailypulse`` folder inside the cluster's ``spark.checkpoint.dir``. Only a
local-mode session without either setting gets a fresh temporary folder of its
own; on a cluster a machine-local folder would not survive an executor loss,
so the job stops and asks for a setting instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypulse.functions.columns import as_date
from dailypulse.sources.paths import exists, qualified

WAREHOUSE_CONF = "spark.dailypulse.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Bumped whenever stored layouts or stream state change shape, so that a new
# layout never resumes from an old one.
LAYOUT_VERSION = "v1"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set only when none is configured."""
    context_dir = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured and not context_dir:
        spark.sparkContext.setCheckpointDir(configured)
    if configured or context_dir:
        return configured or context_dir
    warehouse = spark.conf.get(WAREHOUSE_CONF, None)
    if warehouse:
        path = os.path.join(warehouse, "checkpoints")
        spark.sparkContext.setCheckpointDir(path)
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WAREHOUSE_CONF}) to a shared folder before running jobs"
        )
    path = tempfile.mkdtemp(prefix="dailypulse-checkpoint-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "dailypulse")


def dataset_dir(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A folder for what jobs derive from one input dataset.

    Different input folders get different folders, so a store or a stream
    state built from one dataset is never resumed against another.
    """
    key = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:16]
    return os.path.join(warehouse_dir(spark), LAYOUT_VERSION, kind, key)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    The result is written to the reliable checkpoint folder, so several
    outputs can share it, a lost executor does not recompute the scans behind
    it, and no cached copy stays in executor memory afterwards.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    # The cache only spares recomputing the plan while the checkpoint is
    # written; afterwards reads go to the checkpoint files, so it is released.
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed


def materialize_together(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several small intermediates in one job and split them back.

    Each frame's rows are packed into a struct column of its own and the
    frames are unioned, so one plan computes them all -- their independent
    scans and shuffles run as concurrent stages -- and one checkpoint holds
    them. Column names and types come back unchanged; columns may come back
    nullable.
    """
    names = list(frames)
    branches = []
    for name in names:
        cols = [F.lit(name).alias("_frame")]
        for other in names:
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in frames[name].columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(T.StructType(frames[other].schema.fields)).alias(other))
        branches.append(frames[name].select(*cols))
    packed = branches[0]
    for branch in branches[1:]:
        packed = packed.unionByName(branch)
    packed = materialize(packed)
    return {name: packed.where(F.col("_frame") == name).select(f"{name}.*") for name in names}


# --- report store ---------------------------------------------------------

PARTITION_COLUMNS = ("report", "report_date")

# Output kinds are told apart by their columns and stored in separate tables,
# so their schemas never mix.
OUTPUT_KINDS = {
    ("date", "metric", "value", "day_change", "week_change"): "changes",
    ("date", "text"): "text",
    ("chart", "panel", "metric", "date", "value"): "chart",
    ("date", "hour", "metric", "value", "mean", "deviation", "alert"): "alerts",
}


def output_kind(df: DataFrame) -> str:
    kind = OUTPUT_KINDS.get(tuple(df.columns))
    if kind is None:
        raise ValueError(f"no stored output kind has the columns {df.columns}")
    return kind


def stored_schema(df: DataFrame) -> T.StructType:
    return T.StructType(
        list(df.schema.fields)
        + [T.StructField("report", T.StringType()), T.StructField("report_date", T.DateType())]
    )


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols=PARTITION_COLUMNS,
    bounded: bool = True,
    replace_all: bool = False,
) -> None:
    """Write ``df`` replacing only the partitions it holds rows for, or all with ``replace_all``.

    Rows are first gathered by partition, so each partition is written by few
    tasks into few files instead of one small file per input task.

    * ``bounded`` partitions (a report date's output, a marker row) are
      hash-partitioned: one file per partition. Adaptive execution merges
      the tasks that would hold little.
    * Unbounded partitions (a day of raw events, possibly a third of all
      rows) are rebalanced instead: adaptive execution splits a partition
      above the advisory size over several tasks and merges small ones.
    """
    if bounded:
        gathered = df.repartition(*partition_cols)
    else:
        gathered = df.hint("rebalance", *partition_cols)
    (
        gathered.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_report_date(rows: DataFrame, path: str, report: str, report_date) -> None:
    """Replace one report date of an output kind whole, also by no rows at all."""
    folder = f"{path}/report={report}/report_date={report_date}"
    rows.repartition(1).write.mode("overwrite").parquet(folder)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish_report(
    result: DataFrame, store: str, report: str, as_of, output: str | None = None
) -> DataFrame:
    """Store one run's output under ``(report, report_date = as_of - 1)`` and read it back.

    The write replaces only that report date's partition of that output kind;
    other reports, dates and kinds are left as they are, so publishing the same
    result twice leaves one copy.
    """
    kind = output or output_kind(result)
    report_date = as_date(as_of) - dt.timedelta(days=1)
    path = os.path.join(store, kind)
    write_report_date(result, path, report, report_date)
    stored = read_stored(result.sparkSession, path, stored_schema(result))
    return stored.where((F.col("report") == report) & (F.col("report_date") == F.lit(report_date)))
