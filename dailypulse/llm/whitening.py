"""Whitens embeddings on the leading eigenvectors of their covariance, found by slicing its spectrum."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import read_table

#: Leading components of a whitened vector.
COMPONENTS = 32

#: Embeddings are whitened as whole numbers of 1/64, moved so that none is negative.
STEPS, OFFSET = 64, 1_000_000

#: A component with less than this share of the first one's variance is rounding, not a direction.
LEAST_VARIANCE = 1e-11

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def fixed_point(vector: str) -> Column:
    """The entries as whole numbers; null for vectors with a null or non-finite entry."""
    whole = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return F.when(whole, steps)


# --- eigenvectors -----------------------------------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if norm := np.linalg.norm(mirror):
            mirror /= norm
            a[i + 1 :] -= 2 * np.outer(mirror, mirror @ a[i + 1 :])
            a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift.

    By Sylvester's law of inertia it is the number of positive pivots in the LDL' factors of the
    shifted matrix. On a tridiagonal matrix they are stable without exchanging rows.
    """
    tiny = np.finfo(float).tiny ** 0.5
    pivots = diagonal[0] - shifts
    above = (pivots > 0).astype(int)
    for entry, next_to in zip(diagonal[1:], beside, strict=True):
        pivots = np.where(np.abs(pivots) < tiny, -tiny, pivots)
        pivots = entry - shifts - next_to * next_to / pivots
        above += pivots > 0
    return above


def _polish(matrix: np.ndarray, low: float, high: float, others: np.ndarray, error: float):
    """An eigenvector at right angles to ``others``, by Rayleigh quotient iteration.

    Quotients outside the interval aren't taken as shifts, so they can't lead away from it.
    """
    vector = np.random.default_rng(len(others)).standard_normal(len(matrix))
    shift = middle = (low + high) / 2
    settled = 0
    for _ in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += error
            continue
        for _ in range(2):
            vector -= others.T @ (others @ vector)
            vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        settled += np.linalg.norm(matrix @ vector - value * vector) <= error
        if settled == 2:
            break
        shift = value if low <= value <= high else middle
    return value, vector


def leading_eigenvectors(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit eigenvectors as rows.

    Inertia counts halve an interval for each number until it holds this eigenvalue alone, or equal
    ones to rounding. Counts on both sides of the value found by Rayleigh quotient iteration then
    certify its number; if they don't, it starts again from half the interval.
    """
    size = len(covariance)
    count = min(count, size)
    diagonal, beside = tridiagonal(covariance)
    reach = max(np.abs(covariance).sum(axis=1).max(), 1e-50)  # more than 0 for equal vectors too
    error = 8 * size * np.finfo(float).eps * reach
    numbers = np.arange(1, count + 1)
    low, high = np.full(count, -reach - error), np.full(count, reach + error)

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        over = eigenvalues_above(diagonal, beside, middle) >= numbers[which]
        low[which] = np.where(over, middle, low[which])
        high[which] = np.where(over, high[which], middle)

    while True:
        inside = eigenvalues_above(diagonal, beside, low) - eigenvalues_above(diagonal, beside, high)
        shared = np.flatnonzero((inside > 1) & (high - low > error))
        if not len(shared):
            break
        halve(shared)
    values, vectors = np.zeros(count), np.zeros((count, size))
    for i in range(count):
        while True:
            values[i], vectors[i] = _polish(covariance, low[i], high[i], vectors[:i], error)
            around = values[i] + np.array([2, -2]) * error
            above, reached = eigenvalues_above(diagonal, beside, around)
            if above <= i < reached:
                break
            if high[i] - low[i] <= error:
                raise ArithmeticError(f"eigenvalue {i + 1} can't be told from its neighbours")
            halve(np.array([i]))
    return values, vectors


# --- sums over all vectors --------------------------------------------------


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(rows: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of columns, exact for whole numbers."""
    if rows.dtype.kind == "f":
        return rows.T @ rows
    most = float(np.abs(rows).max(initial=0))
    if most * most * len(rows) < 1 << 53:
        small = rows.astype(float)
        return (small.T @ small).astype(np.int64).astype(object)
    large = rows.astype(object)
    return large.T @ large


def sums_of_products(
    vectors: DataFrame, size: int, transform: Callable[[np.ndarray], np.ndarray], kind: str
) -> np.ndarray:
    """The matrix of summed products over all transformed vectors, added up as SQL type ``kind``.

    Each task sends one matrix, so what is shuffled doesn't grow with the vectors of a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = _products(transform(_matrix(batch.column("x"), size)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            text = pa.array([repr(v) for v in total.ravel().tolist()])
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), text], ["i", "j", "sum"])

    parts = vectors.select("x").mapInArrow(run, "i long, j long, sum string")
    rows = parts.groupBy("i", "j").agg(F.sum(F.col("sum").cast(kind)).alias("sum")).collect()
    width = max((row.i for row in rows), default=-1) + 1
    total = np.zeros((width, width), object)
    for row in rows:
        total[row.i, row.j] = float(row.sum) if kind == "double" else int(row.sum)
    return total


def _column_sums(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """By the length of vectors: how many there are, and the sum of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column("size")) if batch.num_rows else []:
                column = batch.filter(pa.compute.equal(batch.column("size"), size)).column("x")
                rows = _matrix(column, int(size))
                columns = [[size] * size, range(size), [len(rows)] * size, rows.sum(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["size", "i", "n", "sum"]
                )

    parts = vectors.select("x", F.size("x").alias("size")).where("size > 0")
    parts = parts.mapInArrow(run, "size long, i long, n long, sum long")
    wide = F.sum(F.col("sum").cast("decimal(38,0)"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in parts.groupBy("size", "i").agg(F.sum("n").alias("n"), wide.alias("sum")).orderBy("i").collect():
        found.setdefault(row.size, (row.n, []))[1].append(int(row.sum))
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Vectors of whole numbers (vec_id, x) on the leading components, each with variance 1.

    Returns a row for each vector and component, numbered from 1 by falling variance: vec_id,
    component, n (vectors), deviation (n² times the vector's squared distance from the mean, exact;
    null beyond a long), whitened, explained (the component's share of the variance) and
    identity_error (the largest entry by which the covariance of all whitened vectors misses the
    identity). Null and empty vectors are left out, and vectors of another length than most.
    Components without variance are left out too, so equal vectors or a single one give no rows.

    The vectors are read four times and never shuffled. Sums of whole numbers are exact, so the
    covariance doesn't depend on the order of rows. Only matrices of the vectors' length are
    gathered.
    """
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], WHITENED + ", identity_error double")
    found = _column_sums(vectors)
    if not found:
        return nothing
    size = max(found, key=lambda length: (found[length][0], length))
    n, sums = found[size]
    vectors = vectors.where(F.size("x") == size)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    products = sums_of_products(vectors, size, lambda x: x - centre, "decimal(38,0)")
    covariance = np.array(
        [[(n * products[i, j] - rest[i] * rest[j]) / n**2 for j in range(size)] for i in range(size)]
    )
    values, directions = leading_eigenvectors(covariance, components)
    wanted = values > LEAST_VARIANCE * values[0]
    if values[0] <= 0 or not wanted.any():
        return nothing
    project = (directions[wanted] / np.sqrt(values[wanted])[:, None]).T
    explained = (values[wanted] / np.trace(covariance)).tolist()
    rest = np.array(rest, np.int64)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (n * (x - centre) - rest) / n @ project

    with_ones = sums_of_products(
        vectors, size, lambda x: np.hstack([whitened(x), np.ones((len(x), 1))]), "double"
    ).astype(float)
    means = with_ones[:-1, -1] / n
    spread = with_ones[:-1, :-1] / n - np.outer(means, means)
    identity_error = float(np.abs(spread - np.eye(len(explained))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            moved = n * (x - centre) - rest
            fits = (moved.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            deviation = (moved * moved).sum(axis=1)
            rows = [len(explained)] * len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), rows)),
                    pa.array(np.tile(np.arange(1, len(explained) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(sum(rows), n)),
                    pa.array(np.repeat(deviation, rows), mask=np.repeat(~fits, rows)),
                    pa.array(whitened(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    rows = vectors.select("vec_id", "x").mapInArrow(run, WHITENED)
    return rows.withColumn("identity_error", F.lit(identity_error))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable vectors of ``embeddings``, whitened in steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", fixed_point("embedding").alias("x"))
    return whiten(vectors.where("x is not null"))
