"""Helpers shared by the corpus operators: reading texts, bounded filters, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.sources.store import checkpoint_dir

#: Texts are handled in slices of about this many bytes, whatever the batch size.
SLICE_BYTES = 4 << 20

#: Bits of a membership filter and of one of its rows.
FILTER_BITS = 1 << 26
ROW_BITS = 1 << 15


def saved(rows: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder and read from there."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run within leave no shuffle files behind.

    Otherwise these stay on the executors' disks until the driver's memory is next cleaned, beside
    those of the queries that follow.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``) and the text (null as empty), so other columns can't clash."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
    )


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of a text column, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = byte_view(batch.column(column))
        start = 0
        while start < batch.num_rows:
            base = ends[start]
            stop = int(np.searchsorted(ends, base + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its values in them."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def map_texts(
    docs: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``transform`` to slices of (doc_id, text) rows inside the tasks that read them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = transform(part)
            if out is not None and out.num_rows:
                yield out

    return docs.mapInArrow(run, schema)


def filter_rows(keys: DataFrame, key: Column) -> DataFrame:
    """A membership filter of at most ``FILTER_BITS`` bits (8 MB) over the long ``key``.

    It never misses a member. It also lets some others through, more of them as the keys grow,
    so an exact join must follow. Its size doesn't depend on the data, so it can be broadcast.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    return keys.groupBy(F.bitmap_bucket_number(bit).alias("filter_row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("filter_bits")
    )


def maybe_in(rows: DataFrame, key: Column, filter_table: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be in the filter, found with a broadcast of the filter."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    return (
        rows.withColumns({"filter_row": F.bitmap_bucket_number(bit), "filter_at": F.bitmap_bit_position(bit)})
        .join(F.broadcast(filter_table), "filter_row")
        .where(
            "getbit(cast(conv(hex(substring(filter_bits, cast(filter_at div 8 as int) + 1, 1)), 16, 10)"
            " as int), cast(filter_at % 8 as int)) = 1"
        )
        .drop("filter_row", "filter_at", "filter_bits")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b) as (doc_id, component_id), the smallest id in each.

    Each round links every node to the smallest id around it, first from the larger neighbours
    and then from the smaller ones, so paths shrink fast and no node gathers its neighbours in one
    task. Every round is checkpointed; nothing but a count reaches the driver. Nodes without an
    edge to another node are left out.
    """
    links = saved(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = (
            links.select(F.col("b").alias("a"), F.col("a").alias("b"))
            .join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .where("a > b")
            .distinct()
        )
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = saved(
            large.join(low, "a")
            .select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
            .unionByName(low.select("a", F.col("m").alias("b")))
            .where("a > b")
            .distinct()
        )
        done = links.exceptAll(small).isEmpty() and small.exceptAll(links).isEmpty()
        links = small
        if done:
            break
    roots = links.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).unionByName(
        roots
    )
