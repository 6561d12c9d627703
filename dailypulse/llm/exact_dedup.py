"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import (
    byte_view,
    filter_rows,
    id_and_text,
    map_texts,
    maybe_in,
    read_table,
    saved,
)

#: Texts are hashed and compared in chunks of this many bytes.
CHUNK_BYTES = 1 << 16

#: Two independent bases modulo a Mersenne prime give 62 bits of fingerprint.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 1_442_968_193)

#: Expected groups for a ``documents`` table, for DuckDB.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h
    FROM documents
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY h) AS keep_id,
       count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM normal
"""


@lru_cache
def _powers(base: int) -> np.ndarray:
    powers = np.empty(CHUNK_BYTES, np.int64)
    value = 1
    for i in range(CHUNK_BYTES):
        powers[i] = value
        value = value * base % PRIME
    return powers


def combine(left: int, right: int, right_length: int, base: int) -> int:
    """The fingerprint of two joined byte strings from theirs: shift the left one, add the right."""
    return (left * pow(base, right_length, PRIME) + right) % PRIME


def fingerprints(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 62-bit polynomial fingerprint of every byte string ``data[ends[i]:ends[i + 1]]``.

    All chunks are hashed at once; the chunks of a long text are then combined, so they could be
    hashed anywhere.
    """
    lengths = np.diff(ends)
    chunks = np.maximum(-(-lengths // CHUNK_BYTES), 1)
    owner = np.repeat(np.arange(len(lengths)), chunks)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    begin = ends[owner] + number * CHUNK_BYTES
    size = np.minimum(ends[owner + 1] - begin, CHUNK_BYTES)
    full = size > 0
    power = np.repeat(begin[full] + size[full], size[full]) - 1 - np.arange(len(data))
    values = data.astype(np.int64) + 1
    result = np.zeros(len(lengths), np.int64)
    for base in BASES:
        hashed = np.zeros(len(owner), np.int64)
        if full.any():
            hashed[full] = np.add.reduceat(values * _powers(base)[power], begin[full]) % PRIME
        whole = np.zeros(len(lengths), np.int64)
        single = chunks[owner] == 1
        whole[owner[single]] = hashed[single]
        for i in np.flatnonzero(~single):
            whole[owner[i]] = combine(int(whole[owner[i]]), int(hashed[i]), int(size[i]), base)
        result = (result << 31) | whole
    return result


def _normal(text: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(text, r"[\x20\x09-\x0D]+", " ")


def _fingerprint_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, ends = byte_view(_normal(batch.column("text")))
    view = memoryview(np.ascontiguousarray(data))
    digests = [
        hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)
    ]
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(fingerprints(data, ends)),
            pa.array(np.diff(ends)),
            pa.array(digests, pa.string()),
        ],
        ["doc_id", "fingerprint", "n_bytes", "text_sha256"],
    )


def _chunk_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    normal = _normal(batch.column("text"))
    data, ends = byte_view(normal)
    view = memoryview(np.ascontiguousarray(data))
    prints = fingerprints(data, ends)
    rows = [
        (int(prints[i]), int(b - a), int(at // CHUNK_BYTES), view[a + at : min(a + at + CHUNK_BYTES, b)])
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True))
        for at in range(0, max(int(b - a), 1), CHUNK_BYTES)
    ]
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns[:3]]
        + [pa.array([bytes(c) for c in columns[3]], pa.binary())],
        ["fingerprint", "n_bytes", "chunk", "content"],
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of texts equal to its own up to white space.

    Runs of ASCII white space count as one space and null texts as empty. Returns doc_id, keep_id
    (the smallest id of the group), group_size, kept and text_sha256. An empty table gives no rows;
    rows that repeat an id are counted one by one.

    The texts stay where they are read: only fingerprints are grouped. Texts whose fingerprint
    occurs more than once are then compared chunk by chunk, each task first reducing its chunks to
    one smallest and one largest content per group. Should different texts share a fingerprint,
    their group is told apart by the SHA-256 of the text.
    """
    texts = id_and_text(docs, id_col, text_col)
    prints = saved(
        map_texts(
            texts,
            _fingerprint_rows,
            "doc_id long, fingerprint long, n_bytes long, text_sha256 string",
        )
    )
    key = ["fingerprint", "n_bytes"]
    repeated = prints.groupBy(*key).count().where("count > 1").select(*key)
    ids = prints.join(repeated, key, "left_semi")
    suspects = maybe_in(texts, F.col("doc_id"), filter_rows(ids, F.col("doc_id")))
    chunks = map_texts(
        suspects, _chunk_rows, "fingerprint long, n_bytes long, chunk long, content binary"
    )
    differing = (
        chunks.groupBy(*key, "chunk")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low <> high")
        .select(*key)
        .distinct()
        .withColumn("differs", F.lit(True))
    )
    told_apart = prints.join(differing, key, "left").withColumn(
        "variant", F.when(F.col("differs"), F.col("text_sha256")).otherwise("")
    )
    groups = told_apart.groupBy(*key, "variant").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return told_apart.join(groups, [*key, "variant"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
