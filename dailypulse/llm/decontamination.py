"""Removes benchmark passages from training texts with a suffix automaton of the benchmark's words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import byte_view, id_and_text, read_table, text_slices

#: Consecutive words that an item and a document must share. A shorter item counts as a whole.
WINDOW = 10

#: Benchmark text that one automaton holds. In memory it takes about 100 times as much.
PART_BYTES = 2 << 20

#: Letters and digits of ASCII and all bytes of other characters, as they stand in a text.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

#: Lower-cases A-Z and makes a space of every byte outside words.
LETTERS = bytes(b if WORD.fullmatch(bytes([b])) else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(LETTERS).split()


class SuffixAutomaton:
    """Every run of consecutive words of the items, each found by one step a word.

    A state stands for runs that end at the same places. ``lengths`` has the words of its longest
    run, ``links`` the state of the longest shorter suffix that also ends elsewhere.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._find_windows(items, window)

    def _add(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` with one more word."""
        if word in self.steps[last]:
            return self._whole(last, word)
        state = self._add(self.lengths[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._whole(last, word)
        return state

    def _whole(self, before: int, word: bytes) -> int:
        """The state after ``word``, split off if it also stands for longer runs."""
        after = self.steps[before][word]
        if self.lengths[after] == self.lengths[before] + 1:
            return after
        part = self._add(self.lengths[before] + 1, self.links[after], dict(self.steps[after]))
        self.links[after] = part
        while before >= 0 and self.steps[before].get(word) == after:
            self.steps[before][word] = part
            before = self.links[before]
        return part

    def _find_windows(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        """Note the items of each window, and for each state the windows that its runs end with."""
        self.owners: dict[tuple[int, int], set[str]] = {}
        own: dict[int, set[int]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                if at >= size:
                    end = state
                    while self.lengths[self.links[end]] >= size:
                        end = self.links[end]
                    own.setdefault(end, set()).add(size)
                    self.owners.setdefault((end, size), set()).update([name] if name else [])
        self.shortest = min((size for _, size in self.owners), default=0)
        self.ends: dict[int, tuple[tuple[int, int], ...]] = {}
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            here = tuple((state, size) for size in sorted(own.get(state, ())))
            ends = self.ends.get(self.links[state], ()) + here
            if ends:
                self.ends[state] = ends

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[tuple[int, int]]]:
        """The stretches of ``words`` [start, stop) that windows cover, and the windows found."""
        steps, links, lengths = self.steps, self.links, self.lengths
        ends, shortest, known = self.ends, self.shortest, self.steps[0]
        spans: list[list[int]] = []
        found: set[tuple[int, int]] = set()
        state = matched = 0
        if not known:
            return spans, found
        for at, word in enumerate(words, 1):
            if word not in known:
                state = matched = 0
                continue
            while word not in steps[state]:
                state = links[state]
                matched = lengths[state]
            state = steps[state][word]
            matched += 1
            if matched < shortest or state not in ends:
                continue
            here = [end for end in ends[state] if end[1] <= matched]
            if here:
                found.update(here)
                start = at - here[-1][1]
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
        return spans, found


MATCHES = "doc_id long, text_key long, n_words long, spans array<array<int>>, items array<string>"


def _search_part(docs: DataFrame, part: DataFrame, window: int) -> DataFrame:
    """Search all documents for the items of one part of the benchmark."""
    items = [(row.item_id, words_of(row.text.encode())) for row in part.collect()]
    shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(items, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in text_slices(batches):
            data, ends = byte_view(batch.column("text"))
            counts, spans, names = [], [], []
            for start, stop in zip(ends[:-1], ends[1:], strict=True):
                words = words_of(data[start:stop].tobytes())
                covered, found = automaton.search(words)
                counts.append(len(words))
                spans.append(covered)
                names.append(sorted(set().union(*(automaton.owners[key] for key in found))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                    pa.array(names, pa.list_(pa.string())),
                ],
                ["doc_id", "text_key", "n_words", "spans", "items"],
            )

    return docs.mapInArrow(run, MATCHES)


def _joined(spans: list[list[list[int]]]) -> list[list[int]]:
    """Stretches found by several automata, with those that touch made one."""
    joined: list[list[int]] = []
    for start, stop in sorted(span for part in spans for span in part):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(stop, joined[-1][1])
        else:
            joined.append([start, stop])
    return joined


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The words of each document that also stand in ``benchmark`` (item_id, text).

    Returns doc_id, text_key (a hash of the text), n_words, spans (stretches [start, stop) of the
    document's words, apart from each other) and items (the ids, as sorted strings). A stretch is
    covered by windows of ``window`` consecutive words of an item, or by whole items of fewer words.
    Null texts have no words; an item without id marks words but isn't named; items that share an id
    count as one; rows that repeat an id are searched one by one. An empty table gives no rows.

    The documents are searched where they are read. A benchmark above ``part_bytes`` is dealt into
    parts of about that size with one automaton and one pass each, and the finds are put together.
    """
    texts = _keyed(docs, id_col, text_col)
    items = benchmark.select(
        F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes)
    if parts < 2:
        return _search_part(texts, items, window)
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = None
    for part in range(parts):
        rows = _search_part(texts, items.where(dealt == part), window).withColumn("part", F.lit(part))
        found = rows if found is None else found.unionByName(rows)
    # Equal rows find the same, so a set holds one entry a part however often a row is repeated.
    joined = F.udf(_joined, "array<array<int>>")
    return (
        found.groupBy("doc_id", "text_key", "n_words")
        .agg(
            F.collect_set("spans").alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.count(F.when(F.col("part") == 0, 1)).cast("int").alias("copies"),
        )
        .select(
            "doc_id",
            "text_key",
            "n_words",
            joined("spans").alias("spans"),
            "items",
            F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
        )
        .drop("copy")
    )


def words_covered(spans: str = "spans") -> Column:
    """The number of words in all stretches."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])


def _cut(text: str, spans: list[list[int]] | None) -> str:
    """The text without the words of ``spans`` and what stands between them."""
    if not spans:
        return text
    raw = text.encode()
    places = [match.span() for match in WORD.finditer(raw)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(raw[at : places[start][0]])
        at = places[stop - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents without the words that ``benchmark_matches`` finds.

    Documents with more than the share ``max_coverage`` of their words found are left out whole.
    All columns stay, null texts too. Only the texts with finds go through Python again.
    """
    found = benchmark_matches(docs, benchmark, window, id_col, text_col).where(F.size("spans") > 0)
    found = found.select(
        F.col("doc_id").alias("_id"),
        F.col("text_key").alias("_text_key"),
        F.col("spans").alias("_spans"),
        (words_covered() > max_coverage * F.col("n_words")).alias("_most"),
    ).distinct()
    same = (docs[id_col].cast("long") == F.col("_id")) & (
        F.xxhash64(docs[text_col].cast("string")) == F.col("_text_key")
    )
    cut = F.udf(_cut, "string")
    marked = docs.join(found, same, "left").where(~F.coalesce("_most", F.lit(False)))
    text = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(cut(text_col, "_spans"))
    return marked.withColumn(text_col, text).select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each text of ``documents`` stands in ``benchmark``, and in which items."""
    found = benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        words_covered().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
