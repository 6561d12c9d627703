"""Whitened vectors against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from dailypulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, deviation int"


@pytest.mark.parametrize("size", [1, 2, 9, 40])
@pytest.mark.parametrize("values", ["distinct", "equal", "clustered", "flat"])
def test_leading_eigenvectors(size, values):
    rng = np.random.default_rng(size)
    spectrum = {
        "distinct": rng.random(size) * 50,
        "equal": np.full(size, 3.0),
        "clustered": 1 + rng.random(size) * 1e-9,
        "flat": np.where(np.arange(size) < size // 2, 7.0, 0.0),
    }[values]
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenvectors(matrix, 5)
    want = np.linalg.eigvalsh(matrix)[::-1][:5]
    assert np.abs(found - want).max() < 1e-11
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-13
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-11


def test_inertia_counts_eigenvalues_above_a_shift():
    matrix = np.diag([5.0, 1.0, 0.0, -2.0])
    shifts = np.array([-3, -1, 0.5, 3, 6.0])
    counts = whitening.eigenvalues_above(*whitening.tridiagonal(matrix), shifts)
    assert counts.tolist() == [4, 3, 2, 1, 0]


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) / 4).astype(np.float32)
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    rows += [(7, vectors[7].tolist(), "x", 0)]  # a repeated row counts again
    odd = [None, [], [None] * 6, [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    got = got.sort_values(["vec_id", "component"], kind="stable")

    kept = np.vstack([vectors[:8], vectors[7:]]).astype(float)
    x = np.floor(kept * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == n * 6 and set(got.n) == {n}
    found = np.array([got[got.component == c].whitened for c in range(1, 7)]).T
    same = np.argsort([*range(8), *range(7, 300)], kind="stable")
    signs = np.sign((found * want[same]).sum(axis=0))
    assert np.abs(found * signs - want[same]).max() < 1e-9
    exact = ((n * x - sums) ** 2).sum(axis=1)
    assert got[got.component == 1].deviation.tolist() == exact[same].tolist()
    assert np.allclose(got[got.vec_id == 0].explained, values[::-1] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_vectors_without_spread_give_no_rows(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 5]) for i in range(9)], "vec_id long, x array<long>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_products_of_large_numbers_are_exact():
    rows = np.array([[3_000_000_001, -2], [3_000_000_003, 5]])
    want = [[a * b for b in (0, 0)] for a in (0, 0)]
    for i in range(2):
        for j in range(2):
            want[i][j] = sum(int(r[i]) * int(r[j]) for r in rows)
    assert whitening._products(rows).tolist() == want
