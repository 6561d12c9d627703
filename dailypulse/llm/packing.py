"""Packing token ids into training sequences: first-fit decreasing, then gaps filled by cuts."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import id_and_text, map_texts, read_table
from dailypulse.llm.tokens import tokenizer_path, word_encoder

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2

#: Documents packed together; a group's ids take 8 KB a document at most.
GROUP_DOCUMENTS = 2000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
    " offset long"
)


class BinTree:
    """A tournament tree over the free room of bins: the winner of a subtree has the most room."""

    def __init__(self, bins: int, room: int) -> None:
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin that has room for it and return that bin."""
        at = 1
        while at < self.leaves:
            at *= 2
            if self.room[at] < size:
                at += 1
        found = at - self.leaves
        self.room[at] -= size
        while at > 1:
            at //= 2
            self.room[at] = max(self.room[2 * at], self.room[2 * at + 1])
        return found


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[int]]:
    """Indices of the items in each used bin; every size must fit an empty bin."""
    tree = BinTree(len(sizes), room)
    bins: dict[int, list[int]] = {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        bins.setdefault(tree.place(sizes[i]), []).append(i)
    return [bins[b] for b in sorted(bins)]


def pack(sizes: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) without padding.

    First-fit decreasing keeps most items whole. The fullest bins stay, and the items of the
    emptiest are cut to fill their gaps. What is left is less than one sequence; it is cut into
    sequences whose lengths are powers of two, which need no padding.
    """
    bins = first_fit_decreasing(sizes, room)
    fill = [sum(sizes[i] for i in items) for items in bins]
    order = sorted(range(len(bins)), key=lambda b: (-fill[b], b))
    whole = sum(fill) // room
    spare = [(i, 0, sizes[i]) for b in order[whole:] for i in bins[b]][::-1]

    def take(wanted: int) -> list[tuple[int, int, int]]:
        taken = []
        while wanted:
            item, start, length = spare.pop()
            used = min(length, wanted)
            taken.append((item, start, used))
            wanted -= used
            if used < length:
                spare.append((item, start + used, length - used))
        return taken

    packed = [[(i, 0, sizes[i]) for i in bins[b]] + take(room - fill[b]) for b in order[:whole]]
    rest = sum(length for _, _, length in spare)
    return packed + [take(1 << bit) for bit in reversed(range(room.bit_length())) if rest >> bit & 1]


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _pack_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Give the pieces of one group their sequences; full pieces are sequences of their own."""
    rows = rows.sort_values(["doc_id", "start"], kind="stable").reset_index(drop=True)
    base = int(rows["pack_group"].iloc[0]) << 32
    full = rows["ids"].isna()
    own = rows[full]
    out = [
        own.assign(sequence_id=base + np.arange(len(own)), offset=0)[
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        ]
    ]
    rest = rows[~full].reset_index(drop=True)
    ids = [np.frombuffer(packed, "<u2") for packed in rest["ids"]]
    pieces = []
    for number, sequence in enumerate(pack([len(i) for i in ids], SEQUENCE_TOKENS), len(own)):
        offset = 0
        for item, start, length in sequence:
            row = rest.loc[item]
            crc = _crc32(ids[item][start : start + length])
            first = int(row["start"]) + start
            pieces.append(
                (row["doc_id"], first, length, crc, row["doc_tokens"], base + number, offset)
            )
            offset += length
    out.append(pd.DataFrame(pieces, columns=out[0].columns))
    return pd.concat([frame for frame in out if len(frame)]).astype("int64")


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """One row per piece of a document: its ids, and its place in a training sequence.

    A document is its token ids and an end mark, so an empty or null text is one id. Sequences
    hold ``SEQUENCE_TOKENS`` ids, or a power of two; none has gaps or padding. Rows that repeat an
    id are packed one by one. Documents are dealt at random to groups of about
    ``GROUP_DOCUMENTS``, each packed by itself. Stretches that fill a sequence need no packing and
    move as one row without their ids.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        rows = []
        for doc_id, packed in zip(
            batch.column("doc_id").to_pylist(), word_encoder(path).encode(texts), strict=True
        ):
            ids = np.frombuffer(packed + END_OF_TEXT.to_bytes(2, "little"), "<u2")
            for start in range(0, len(ids), SEQUENCE_TOKENS):
                part = ids[start : start + SEQUENCE_TOKENS]
                full = len(part) == SEQUENCE_TOKENS
                rows.append(
                    (
                        doc_id,
                        start,
                        len(part),
                        _crc32(part) if full else None,
                        None if full else part.tobytes(),
                        len(ids),
                    )
                )
        names = ["doc_id", "start", "length", "ids_crc32", "ids", "doc_tokens"]
        kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64()]
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
        )

    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    return (
        map_texts(
            id_and_text(docs, id_col, text_col),
            pieces,
            "doc_id long, start long, length long, ids_crc32 long, ids binary, doc_tokens long",
        )
        .withColumn("pack_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
        .groupBy("pack_group")
        .applyInPandas(_pack_group, PIECES)
    )


def pack_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
