"""Token counts that follow edits: only what an edit touches is encoded again."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.byte_bpe import VOCABULARY
from dailypulse.llm.tokens import byte_encoder, tokenizer_path

#: Pieces (a word with the space before it) in a leaf of a text's tree.
LEAF_PIECES = 32


class CountTree:
    """A segment tree over a text: leaves hold stretches of it, nodes their characters and tokens.

    Leaves meet where a space stands before a word, which no token spans.
    """

    def __init__(
        self,
        text: str,
        split: Callable[[str], list[str]],
        count: Callable[[list[str]], list[int]],
    ) -> None:
        pieces = split(text)
        self.count = count
        self.texts = [
            "".join(pieces[i : i + LEAF_PIECES]) for i in range(0, len(pieces), LEAF_PIECES)
        ]
        self.leaves = 1 << max(len(self.texts) - 1, 0).bit_length()
        self.texts += [""] * (self.leaves - len(self.texts))
        self.characters = [0] * self.leaves + [len(t) for t in self.texts]
        self.tokens = [0] * self.leaves + count(self.texts)
        self.encoded = 0
        for node in range(self.leaves - 1, 0, -1):
            self._add(node)

    def _add(self, node: int) -> None:
        self.characters[node] = self.characters[2 * node] + self.characters[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _put(self, leaf: int, text: str) -> None:
        self.texts[leaf] = text
        node = leaf + self.leaves
        self.characters[node] = len(text)
        self.tokens[node] = self.count([text])[0] if text else 0
        self.encoded += len(text)
        while node > 1:
            node //= 2
            self._add(node)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf with character ``at``, or the last one with text, and where it starts."""
        node, start = 1, 0
        at = max(min(at, self.characters[1] - 1), 0)
        while node < self.leaves:
            node *= 2
            if at - start >= self.characters[node]:
                start += self.characters[node]
                node += 1
        return node - self.leaves, start

    def replace(self, start: int, length: int, put: str) -> None:
        """Replace ``length`` characters from ``start`` on, as far as the text goes."""
        start = max(min(start, self.total_characters), 0)
        end = min(start + max(length, 0), self.total_characters)
        # The space and the letter that part two leaves must both lie outside the edit.
        first, begin = self._find(start - 2)
        last, _ = self._find(end)
        text = "".join(self.texts[first : last + 1])
        for leaf in range(first + 1, last + 1):
            if self.texts[leaf]:
                self._put(leaf, "")
        self._put(first, text[: start - begin] + put + text[end - begin :])

    @property
    def total_characters(self) -> int:
        return self.characters[1]

    @property
    def total_tokens(self) -> int:
        return self.tokens[1]


def count_after_edits(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    edits_col: str = "edits",
    tokenizer: str | None = None,
) -> DataFrame:
    """Byte-level BPE token counts of every text before and after its edits.

    ``edits`` is an array of (start, length, replacement), each in characters of the text that the
    ones before it left; places past the end mean the end. Null texts, edits and replacements count
    as empty. Returns doc_id, n_tokens, edited_tokens, edited_chars, and reencoded_chars, the
    characters that were encoded again.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)
    names = ["n_tokens", "edited_tokens", "edited_chars", "reencoded_chars"]

    def run(batches):
        encoder = byte_encoder(path)

        def count(texts: list[str]) -> list[int]:
            return [len(packed) // 2 for packed in encoder.encode(texts)]

        for batch in batches:
            rows = []
            for text, edits in zip(
                batch.column("text").to_pylist(), batch.column("edits").to_pylist(), strict=True
            ):
                tree = CountTree(text, encoder.split, count)
                before = tree.total_tokens
                for edit in edits or []:
                    if edit:
                        tree.replace(
                            edit["start"] or 0, edit["length"] or 0, edit["replacement"] or ""
                        )
                rows.append((before, tree.total_tokens, tree.total_characters, tree.encoded))
            table = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(table[:, i]) for i in range(4)]],
                ["doc_id", *names],
            )

    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        docs[edits_col].alias("edits"),
    ).mapInArrow(run, "doc_id long, " + ", ".join(f"{name} long" for name in names))
