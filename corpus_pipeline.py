"""Prepares the ``documents`` table for training: filter, deduplicate, protect and pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written before the next
stage reads it. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import read_table, saved
from dailypulse.llm.exact_dedup import exact_duplicates
from dailypulse.llm.near_dedup import near_duplicates
from dailypulse.llm.packing import pack_documents
from dailypulse.llm.surrogates import surrogate_secret, with_surrogates
from dailypulse.llm.toxicity import fit_on_labels, without_toxic
from dailypulse.sources.store import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` doesn't call toxic."""
    return without_toxic(docs, fit_on_labels(docs, read_table(spark, sf_dir, "labels")))


def _without(docs: DataFrame, duplicates: Callable[..., DataFrame]) -> DataFrame:
    """The rows that ``duplicates`` keeps.

    Where rows share an id, one of each repeated (doc_id, text) is taken first, and the rows are
    told apart by numbers in the order of their ids, so that none goes for another one's text.
    """
    rows, key = docs, "doc_id"
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        key = "row_number_by_id"
        once = docs.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", "text")
        rows = saved(once.withColumn(key, F.monotonically_increasing_id()))
    dropped = duplicates(rows, id_col=key).where(~F.col("kept")).select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first of all documents with the same text."""
    return _without(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicates)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and their length brought up to date."""
    replaced = with_surrogates(docs, surrogate_secret(spark))
    if "n_chars" not in docs.columns:
        return replaced
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return replaced.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("private data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each written to shared storage."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
