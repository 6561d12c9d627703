"""A Merkle manifest of a table: digests from which a short proof shows that a row is unchanged."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypulse.llm.common import read_table, saved

#: Nodes of one level that a page takes in, as a power of the arity.
PAGE_NODES = 1024


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """The digest of a row's values: each as its length in bytes and itself, or ``-`` for null."""
    fields = [
        F.when(value.isNull(), "-").otherwise(
            F.concat(F.octet_length(value.cast("string")).cast("string"), F.lit(":"), value.cast("string"))
        )
        for value in values
    ]
    return F.sha2(F.concat(*fields), 256)


def tree_name(group: Column) -> Column:
    """A name for the tree of a group that is never null and sorts the null group first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their rank (from 0) in their ``tree`` by ``order``, and the tree's size.

    The rows are dealt over all tasks by ranges, so a tree with most of them is numbered in many
    tasks: within each range, after the count of what earlier ranges hold.
    """
    ranges = saved(
        rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    )
    by_range = Window.partitionBy("tree").orderBy("range")
    starts = ranges.groupBy("range", "tree").count().select(
        "range",
        "tree",
        (F.sum("count").over(by_range) - F.col("count")).alias("start"),
        F.sum("count").over(Window.partitionBy("tree")).alias("size"),
    )
    number = F.row_number().over(Window.partitionBy("range", "tree").orderBy(*order))
    return (
        ranges.withColumn("number", number)
        .join(starts, ["range", "tree"])
        .select(*rows.columns, (F.col("start") + F.col("number") - 1).alias("rank"), "size")
    )


PAGE = (
    "tree string, rank long, size long, digest string, depth int,"
    " nodes array<string>, children array<array<string>>"
)


def _page(nodes: pa.Table, arity: int, levels: int) -> pa.Table:
    """Build up to ``levels`` levels over the nodes of one page."""
    nodes = nodes.sort_by("rank")
    size, fan = nodes["size"][0].as_py(), arity**levels
    level, depth, children = nodes["digest"].to_pylist(), 0, {}
    while len(level) > 1 or (size > fan and depth < levels):
        runs = [level[i : i + arity] for i in range(0, len(level), arity)]
        level = [digest("".join(run)) for run in runs]
        children.update(zip(level, runs, strict=True))
        depth += 1
    columns = {
        "tree": pa.array([nodes["tree"][0].as_py()], pa.string()),
        "rank": pa.array([nodes["rank"][0].as_py() // fan], pa.int64()),
        "size": pa.array([-(-size // fan)], pa.int64()),
        "digest": pa.array(level, pa.string()),
        "depth": pa.array([depth], pa.int32()),
        "nodes": pa.array([list(children)], pa.list_(pa.string())),
        "children": pa.array([list(children.values())], pa.list_(pa.list_(pa.string()))),
    }
    return pa.table(columns)


def _descend(asked: pa.Table, held: pa.Table, arity: int) -> pa.Table:
    """Follow the digits of each asked rank down a page, collecting the children not taken."""
    found: dict[str, list] = {"digest": [], "subroot": [], "before": [], "after": []}
    if not held.num_rows:
        asked = asked.slice(0, 0)
    elif asked.num_rows:
        page = held.to_pylist()[0]
        children = dict(zip(page["nodes"], page["children"], strict=True))
        for rank in asked["rank"].to_pylist():
            node, before, after = page["digest"], list(page["before"]), list(page["after"])
            for level in reversed(range(page["depth"])):
                digit = rank // arity**level % arity
                before.append("".join(children[node][:digit]))
                after.append("".join(children[node][digit + 1 :]))
                node = children[node][digit]
            for name, value in zip(found, (node, page["subroot"], before, after), strict=True):
                found[name].append(value)
    for name, values in found.items():
        kind = pa.list_(pa.string()) if name in ("before", "after") else pa.string()
        asked = asked.append_column(name, pa.array(values, kind))
    return asked


class Trees:
    """Merkle trees over ``leaves`` (tree, rank, size, digest), all built at once.

    Every ``arity`` consecutive nodes of a tree, at its end perhaps fewer, become the digest of
    theirs, until one is left. The records from a node's digest to its children's are stored in pages,
    each under the digest of its top node: a page has the levels between up to ``PAGE_NODES`` nodes
    and that one. Trees of any size thus take few steps, and no task holds more than a page.
    """

    def __init__(self, leaves: DataFrame, arity: int = 2):
        levels = 1
        while arity ** (levels + 1) <= PAGE_NODES:
            levels += 1
        self.arity, self.fan = arity, arity**levels
        self.pages: list[DataFrame] = []
        level = leaves.select("tree", "rank", "size", "digest")
        self.roots = level.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
        most = leaves.agg(F.max("size")).first()[0] or 0
        while most > 1:
            page = F.expr(f"rank div {self.fan}")
            pages = level.where("size > 1").groupBy("tree", page.alias("page"))
            self.pages.append(saved(pages.applyInArrow(lambda nodes: _page(nodes, arity, levels), PAGE)))
            level = self.pages[-1].select("tree", "rank", "size", "digest")
            tops = level.where("size = 1")
            self.roots = self.roots.unionByName(
                tops.select("tree", "digest", F.lit(len(self.pages)).alias("height"))
            )
            most = -(-most // self.fan)

    def paths(self, requests: DataFrame, above: DataFrame) -> DataFrame:
        """The way from the root to each requested leaf (tree, rank, size and any other columns).

        ``above`` has the way to each tree's root (tree, before, after). Returns the requests with
        the leaf's digest, its tree's root and, for each level from the top, the digests of the
        children before and after the one taken. Requests that share a page go down together, so each page is read once.
        """
        arity, way = self.arity, "digest string, subroot string, before array<string>, after array<string>"
        starts = self.roots.join(above, "tree").withColumns(
            {"rank": F.lit(0).cast("long"), "subroot": F.col("digest")}
        )
        node = ["tree", "rank", "digest", "subroot", "before", "after"]
        reached = starts.where("height = 0").select(*node)
        leaves = requests.where("size = 1").join(reached.drop("rank"), "tree")
        nodes = None
        for height in range(len(self.pages), 0, -1):
            tops = starts.where(F.col("height") == height).select(*node)
            nodes = tops if nodes is None else tops.unionByName(nodes.select(*node))
            # Equal rows give equal pages: one of them serves for all.
            pages = self.pages[height - 1].groupBy("digest").agg(
                *[F.first(name).alias(name) for name in ("depth", "nodes", "children")]
            )
            held = nodes.join(pages, "digest").withColumnRenamed("rank", "page")
            asked = requests.where(F.col("size") > self.fan ** (height - 1))
            if height > 1:
                rank = F.expr(f"rank div {self.fan ** (height - 1)}L").alias("rank")
                asked = asked.select("tree", rank).distinct()
            page = F.expr(f"rank div {self.fan}").alias("page")
            # Requests may come from the leaves themselves: new names tell the two sides apart.
            asked = asked.select(*[F.col(name).alias(name) for name in asked.columns], page)
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema)
            nodes = (
                asked.groupBy("tree", "page")
                .cogroup(held.groupBy("tree", "page"))
                .applyInArrow(lambda asked, held: _descend(asked, held, arity), f"{schema}, {way}")
            )
        return leaves if nodes is None else nodes.drop("page").unionByName(leaves)


def folded(leaf: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    siblings = F.arrays_zip("before", "after")
    return F.aggregate(
        siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256)
    )


def merkle_proofs(rows: DataFrame, order: list[str], arity: int = 2, requests: Column | None = None) -> DataFrame:
    """A proof for every row (tree, leaf and others), or for those where ``requests`` holds.

    The leaves of each tree stand in the order of the columns ``order``, then of their digests. The
    trees' roots, by the trees' names, are the leaves of a last tree. Returns the rows with subroot,
    root and the proof: ``before`` and ``after`` have, for each level from the leaf to the root, the
    joined digests of the siblings on both sides (empty where there are none). Rows that are equal in
    everything get a leaf each. An empty table gives no rows.
    """
    leaves = saved(ranked(rows.withColumn("digest", F.col("leaf")), [*order, "leaf"]))
    trees = Trees(leaves, arity)
    subroots = trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = saved(ranked(subroots, ["name"]))
    top = Trees(subroots, arity)
    root = top.roots.first()
    nothing = F.array().cast("array<string>")
    start = top.roots.select("tree", nothing.alias("before"), nothing.alias("after"))
    above = top.paths(subroots.drop("digest"), start)
    above = saved(above.select(F.col("name").alias("tree"), "before", "after"))
    asked = leaves if requests is None else leaves.where(requests)
    return trees.paths(asked.drop("digest"), above).select(
        *rows.columns,
        "subroot",
        F.lit(root.digest if root else None).cast("string").alias("root"),
        F.reverse("before").alias("before"),
        F.reverse("after").alias("after"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents`` by language, tried on rows of which some were tampered with.

    In about a seventh of the rows, told by a checksum of their id, the length is taken to be one
    more than it was; a row is verified if its proof still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = [*columns[:3], columns[3] + 1, columns[4]]
    leaf = row_digest(*columns)
    rows = docs.select(
        "doc_id",
        tree_name(F.col("lang")).alias("tree"),
        leaf.alias("leaf"),
        F.when(tampered, row_digest(*changed)).otherwise(leaf).alias("found"),
    )
    proofs = merkle_proofs(saved(rows), ["doc_id"])
    siblings = F.transform(F.arrays_zip("before", "after"), lambda s: F.concat(s["before"], s["after"]))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("found")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
