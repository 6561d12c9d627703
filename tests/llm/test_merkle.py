"""Merkle proofs against trees built one digest at a time."""

from __future__ import annotations

import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from dailypulse.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``leaves`` and each leaf's siblings, from the leaf up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + arity] for i in range(0, len(level), arity)]
        for leaf, place in enumerate(at):
            run, digit = runs[place // arity], place % arity
            proofs[leaf].append(("".join(run[:digit]), "".join(run[digit + 1 :])))
            at[leaf] = place // arity
        level = [sha("".join(run)) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
@pytest.mark.parametrize("page_nodes", [4, 1024])
def test_proofs_equal_those_of_plain_trees(spark, monkeypatch, arity, page_nodes):
    monkeypatch.setattr(merkle, "PAGE_NODES", page_nodes)
    # One tree with most rows, small ones, one with a single leaf, and a row that is there twice.
    groups = ["a"] * 67 + ["b"] * 5 + [None] * 4 + ["é"] + ["z"] * 16
    rows = [(i, group, i * 7 % 5) for i, group in enumerate(groups)] + [(3, "a", 21 % 5)]
    table = spark.createDataFrame(rows, "id long, part string, size int").repartition(4)
    columns = [F.col("id"), F.col("part"), F.col("size")]
    leaves = table.select(
        "id",
        F.col("size"),
        merkle.tree_name(F.col("part")).alias("tree"),
        merkle.row_digest(*columns).alias("leaf"),
    )
    with_clash = leaves.drop("size").withColumn("number", F.lit("mine"))
    got = merkle.merkle_proofs(with_clash, ["id"], arity)

    want, subroots = [], []
    trees: dict[str | None, list] = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        digests = [
            sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
            for row in trees[name]
        ]
        subroot, proofs = plain_tree(digests, arity)
        subroots.append(subroot)
        want.append((digests, proofs))
    root, above = plain_tree(subroots, arity)
    expected = sorted(
        (row[0], leaf, subroot, root, proof + up)
        for name, subroot, up, (digests, proofs) in zip(names, subroots, above, want, strict=True)
        for row, leaf, proof in zip(trees[name], digests, proofs, strict=True)
    )
    found = sorted(
        (r.id, r.leaf, r.subroot, r.root, list(zip(r.before, r.after, strict=True)))
        for r in got.collect()
    )
    assert found == expected
    folded = got.select(merkle.folded(F.col("leaf")).alias("ends")).distinct().collect()
    assert [r.ends for r in folded] == [root]


def test_only_requested_rows_get_proofs(spark):
    rows = spark.range(50).select(
        "id", F.lit("t").alias("tree"), merkle.row_digest(F.col("id")).alias("leaf")
    )
    every = {r.id: r for r in merkle.merkle_proofs(rows, ["id"]).collect()}
    some = merkle.merkle_proofs(rows, ["id"], requests=F.col("id").isin(0, 49)).collect()
    assert sorted(r.id for r in some) == [0, 49]
    assert all(r == every[r.id] for r in some)


def test_single_row_and_empty_table(spark):
    row = spark.createDataFrame([(1, "", sha("x"))], "id long, tree string, leaf string")
    got = merkle.merkle_proofs(row, ["id"]).first()
    assert got.leaf == got.subroot == got.root and got.before == got.after == []
    assert merkle.merkle_proofs(row.limit(0), ["id"]).count() == 0


def test_changed_rows_fail(spark, tmp_path):
    docs = [(i, None if i == 5 else f"text {i}", "en", None, None if i % 3 else i) for i in range(40)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    got = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert len(got) == 40
    for r in got:
        changed = crc32(str(r.doc_id).encode()) % 7 == 0 and r.doc_id % 3 == 0
        assert r.verified is not changed
