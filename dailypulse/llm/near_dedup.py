"""Near duplicates: circulant MinHash finds the candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import (
    byte_view,
    components,
    filter_rows,
    id_and_text,
    map_texts,
    maybe_in,
    read_table,
    saved,
)
from dailypulse.llm.exact_dedup import fingerprints

#: Coordinates in a band, and bands. Two sets as alike as 0.85 miss each other in all bands with a
#: chance of 1 in a million; at 0.8 it is 1 in 5,000 and at 0.4 they meet once in 18 times.
BAND_ROWS = 7
BANDS = 36

#: Sets compared in one task at most: two blocks of this size.
BLOCK_SETS = 1024
#: Columns of the matrix that counts common shingles.
MATRIX_SHINGLES = 4096

_WORD_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def _mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit digests of its distinct ``size``-word shingles.

    ASCII capitals are lower-cased and words are what ASCII white space parts. A text of fewer
    words is one shingle; one without words has none.
    """
    data, ends = byte_view(column)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.cumsum(np.concatenate([[0], ~space]))
    first = ~space
    first[1:] &= space[:-1]
    inner = ends[1:-1]
    first[inner[inner < len(data)]] = ~space[inner[inner < len(data)]]
    begins = np.flatnonzero(first)
    letters = data[~space]
    letters = letters + (((letters >= 65) & (letters <= 90)) * np.uint8(32))
    words = fingerprints(letters, np.append(before[begins], len(letters))).astype(np.uint64)
    bounds = np.searchsorted(begins, ends)
    shifted = [words * factor for factor in _WORD_FACTORS]
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = b - a
        width = min(n, size)
        if not n:
            sets.append(np.zeros(0, np.uint64))
            continue
        total = np.full(n - width + 1, width, np.uint64)
        for i in range(width):
            part = shifted[i % 3][a + i : a + i + n - width + 1]
            total = total + part if i < 3 else _mix64(total) + part
        sets.append(np.unique(_mix64(total)))
    return sets


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A key for each band of every (not empty) set's signature.

    The first permutation places a shingle on a circle of 2**32 points. Coordinate k is the
    smallest value of the second permutation, turned by k points, over the set.
    """
    starts = np.cumsum([0] + [len(s) for s in sets])[:-1]
    places = np.concatenate(sets)
    places = (places ^ (places >> np.uint64(32))).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            least = np.minimum.reduceat(_permuted(places + np.uint32(k)), starts)
            key = _mix64(key * _WORD_FACTORS[0] + least)
        keys[:, band] = key
    return keys


def confirmed_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets that chains of similar pairs join, one less than each chain's sets.

    Two sets are similar if 100 * intersection >= percent * union.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), MATRIX_SHINGLES):
        a, b = np.searchsorted(column, [low, low + MATRIX_SHINGLES])
        matrix = np.zeros((len(sets), min(MATRIX_SHINGLES, int(shared.sum()) - low)), np.float32)
        matrix[owner[a:b], column[a:b] - low] = 1
        common += matrix @ matrix.T
    alike = (100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :])
    links = []
    waiting = np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = [root]
        while reached:
            at = reached.pop()
            found = np.flatnonzero(alike[at] & waiting)
            waiting[found] = False
            links += [(at, int(i)) for i in found]
            reached += found.tolist()
    return links


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document with the component of near duplicates that it belongs to.

    Documents are linked if their sets of word shingles are at least ``percent`` alike
    (intersection over union); texts without words are linked with nothing. Returns doc_id,
    n_shingles, component_id (the smallest id reached over links) and kept (whether that is the
    document's own). Rows that repeat an id form one document with all their links.

    Equal sets are first reduced to one. Sets that meet in a band form clusters by way of the
    band's smallest id, so no pairs are listed, and each cluster is compared in full. A cluster of
    more than ``BLOCK_SETS`` sets is split into blocks, and each pair of blocks is a group of its
    own for any task to take.
    """
    texts = id_and_text(docs, id_col, text_col)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        full = [i for i, s in enumerate(sets) if len(s)]
        bands = [None] * len(sets)
        if full:
            for i, keys in zip(full, band_keys([sets[i] for i in full]).view(np.int64), strict=True):
                bands[i] = keys
        sums = [
            [int(_mix64(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            for salt in (0, 0x5BD1E995)
        ]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(sums[0], pa.int64()),
                pa.array(sums[1], pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
        )

    signed = saved(
        map_texts(
            texts,
            sign,
            "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>",
        )
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    distinct = (
        signed.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select(*same, "first.*")
    )
    keys = saved(distinct.select("doc_id", F.explode("bands").alias("key")))
    meeting = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    clusters = saved(
        components(
            keys.join(meeting.where("b < last"), "key").select(F.col("doc_id").alias("a"), "b")
        )
    )
    links = components(_links(texts, clusters, shingle_words, percent))
    classes = (
        signed.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first"))
        .join(links.withColumnRenamed("doc_id", "first"), "first", "left")
        .select(*same, F.coalesce("component_id", "first").alias("component_id"))
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(classes, same, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _links(texts: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) inside the clusters, enough to join all that belong together."""

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["doc_id", "shingles"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = confirmed_links(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[pair[i]] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"]
            )

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[:3] != cell:
                    yield links()
                    cell, ids, sets = row[:3], [], []
                ids.append(row[3])
                sets.append(np.frombuffer(row[4], np.uint64))
        yield links()

    sizes = clusters.groupBy("component_id").agg(
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks")
    )
    members = clusters.join(sizes, "component_id").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    rows = map_texts(
        maybe_in(texts, F.col("doc_id"), filter_rows(clusters, F.col("doc_id"))),
        collect,
        "doc_id long, shingles binary",
    )
    cells = ["component_id", "low", "high"]
    return (
        rows.join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component_id",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "doc_id",
            "shingles",
        )
        .repartition(*cells)
        .sortWithinPartitions(*cells)
        .mapInArrow(compare, "a long, b long")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the ``documents`` table: three-word shingles, at least 85 % alike."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )
