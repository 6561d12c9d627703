"""Byte-level BPE: encode texts to ids with character offsets, and decode ids to texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dailypulse.llm.common import id_and_text, map_texts, read_table
from dailypulse.llm.tokens import byte_encoder, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"


def encode_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """doc_id, ids, and for each id the characters ``starts`` to ``ends`` that it covers.

    Null texts count as empty and give empty arrays. No special tokens are added, and their
    strings in a text are plain text.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = byte_encoder(path)
        texts = batch.column("text").to_pylist()
        ids = [np.frombuffer(packed, "<u2") for packed in encoder.encode(texts)]
        spans = [encoder.offsets(text, i) for text, i in zip(texts, ids, strict=True)]
        kind = pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([i.astype(np.int32) for i in ids], kind),
                pa.array([s.astype(np.int32) for s, _ in spans], kind),
                pa.array([e.astype(np.int32) for _, e in spans], kind),
            ],
            ["doc_id", "ids", "starts", "ends"],
        )

    return map_texts(
        id_and_text(docs, id_col, text_col),
        encode,
        "doc_id long, ids array<int>, starts array<int>, ends array<int>",
    )


def decode_ids(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and ``text`` of rows of doc_id and ``ids`` (null: empty).

    Characters split over several ids are put together again. Where the ids start or end inside
    a character, its remaining bytes become U+FFFD.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        for batch in batches:
            texts = [
                encoder.decode(np.array(ids or [], np.int64)).decode(errors="replace")
                for ids in batch.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"]
            )

    return rows.select(rows["doc_id"].cast("long").alias("doc_id"), "ids").mapInArrow(
        run, "doc_id long, text string"
    )


def round_trip_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the ids and of the decoded bytes.

    The ids are hashed as decimals joined by one space. Encoding and decoding happen in the task
    that reads a text, so no ids are moved.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = byte_encoder(path)
        decimal = [str(i) for i in range(len(encoder.token_bytes))]
        rows = []
        for packed in encoder.encode(batch.column("text").to_pylist()):
            ids = np.frombuffer(packed, "<u2")
            written = " ".join(map(decimal.__getitem__, ids.tolist())).encode()
            rows.append(
                (
                    len(ids),
                    hashlib.sha256(written).hexdigest(),
                    hashlib.sha256(encoder.decode(ids)).hexdigest(),
                )
            )
        counts, written, decoded = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(written), pa.array(decoded)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return map_texts(
        id_and_text(docs, id_col, text_col),
        digest,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of ``documents`` encoded and decoded again."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))
