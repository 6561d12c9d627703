"""Removes long strings that stand in earlier documents, found in a Burrows-Wheeler transform.

The transform of many strings is built column by column: each round takes in one symbol of every
string, from the last to the first, and merges the new suffixes into the sorted ones, keeping each
one's common prefix with the one before. Suffixes that share ``SPAN_BYTES`` stand side by side.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import byte_view, id_and_text, map_texts, read_table, short_shuffles

#: Strings of this many bytes count as repeated.
SPAN_BYTES = 50
#: A string's anchor is the least hash of its 24-byte substrings; equal strings have equal anchors.
ANCHOR_BYTES = 24
WINDOW = SPAN_BYTES - ANCHOR_BYTES + 1
#: Bits of the filter of repeated anchors, 16 MB whatever the data.
FILTER_BITS = 1 << 27
#: Anchors with more different strings than this have them compared place by place.
ANCHOR_STRINGS = 1 << 14
#: Symbols sorted together, and from how many on columns are kept in files.
SORTED_SYMBOLS = 1 << 18
MEMORY_SYMBOLS = 1 << 26

#: Stands before a string's first byte.
START = 0xFF

_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _column(size: int) -> np.ndarray:
    """A column of the transform; large ones are files that go when they are no longer used."""
    if size <= MEMORY_SYMBOLS:
        return np.zeros(size, np.uint8)
    return np.memmap(tempfile.TemporaryFile(), np.uint8, "w+", shape=(size,))


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low..high] for each pair, from minima over powers of two."""
    level = np.frexp((high - low + 1).astype(float))[1] - 1
    result = np.empty(len(low), values.dtype)
    minima = values
    for power in range(int(level.max(initial=-1)) + 1):
        here = level == power
        ends = high[here] - (1 << power) + 1
        result[here] = np.minimum(minima[low[here]], minima[ends])
        minima = np.minimum(minima[: -(1 << power)], minima[1 << power :])
    return result


def transform(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of strings and each suffix's common prefix with the last one.

    Symbols are bytes of UTF-8, which has no ``START``. The first rows are the empty suffixes.
    """
    n = len(ends) - 1
    left = np.diff(ends) - 1  # symbols before the one taken in last
    symbols, prefixes = _column(n), _column(n)
    symbols[:] = data[ends[1:] - 1]
    strings = rows = np.arange(n)
    while len(strings):
        order = np.argsort(symbols, kind="stable")[: np.count_nonzero(symbols != START)]
        added = np.zeros(len(symbols), bool)
        added[rows] = True
        added = added[order]
        new_symbols, new_prefixes = _column(n + len(order)), _column(n + len(order))
        new_symbols[:n] = symbols[:n]
        new_symbols[n:][~added] = symbols[n:]
        new_prefixes[n:][~added] = prefixes[n:]
        at = np.flatnonzero(added)
        by_row = np.argsort(rows)
        strings = strings[by_row][np.searchsorted(rows[by_row], order[at])]
        more = left[strings] > 0
        before = ends[strings] + left[strings] - 1
        new_symbols[n + at] = START
        new_symbols[n + at[more]] = data[before[more]]
        left[strings] -= 1
        # Only new suffixes and those after them have another neighbour than before.
        changed = np.union1d(at, at + 1)
        changed = changed[(changed > 0) & (changed < len(order))]
        last, this = order[changed - 1], order[changed]
        same = symbols[last] == symbols[this]
        shared = np.zeros(len(changed), np.uint8)
        shared[same] = _range_minima(prefixes, last[same] + 1, this[same]) + 1
        new_prefixes[n + changed] = shared
        if len(order):
            new_prefixes[n] = 0
        symbols, prefixes = new_symbols, new_prefixes
        strings, rows = strings[more], n + at[more]
    return symbols, prefixes


def repeated_starts(data: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which places of ``data`` start a string of ``SPAN_BYTES`` that a smaller owner also has."""
    n = len(owners)
    symbols, prefixes = transform(data, ends)
    order = np.argsort(symbols, kind="stable")[: np.count_nonzero(symbols != START)]
    following = np.full(len(symbols), -1)
    following[order] = n + np.arange(len(order))
    place = np.full(len(symbols), -1)
    strings = rows = np.arange(n)
    at = ends[1:].copy()
    while len(strings):
        rows = following[rows]
        going = rows >= 0
        strings, rows = strings[going], rows[going]
        at[strings] -= 1
        place[rows] = at[strings]
    owner = np.full(len(symbols), np.iinfo(np.int64).max)
    owner[n:] = np.repeat(owners, np.diff(ends))[place[n:]]
    first = np.flatnonzero(prefixes < SPAN_BYTES)
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(owner))))
    found = np.zeros(len(data), bool)
    found[place[n:]] = least[n:] < owner[n:]
    return found


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _FACTORS[1]
    return x ^ (x >> np.uint64(29))


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose strings of ``SPAN_BYTES`` share an anchor: starts, lengths and anchors."""
    n = len(data) - SPAN_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    raw = np.ascontiguousarray(data)
    words = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,)).copy()
    least = _mix(_mix(_mix(words[:-16] * _FACTORS[0]) + words[8:-8]) + words[16:])
    for step in (1, 2, 4, 8, WINDOW - 16):
        least = np.minimum(least[:-step], least[step:])
    inside = np.zeros(n + 1, np.int64)
    long = np.diff(ends) >= SPAN_BYTES
    np.add.at(inside, ends[:-1][long], 1)
    np.add.at(inside, ends[1:][long] - SPAN_BYTES + 1, -1)
    places = np.flatnonzero(np.cumsum(inside)[:n])
    if not len(places):
        return places, places, np.zeros(0, np.uint64)
    anchors = least[places]
    new = np.append(True, (np.diff(anchors) != 0) | (np.diff(places) != 1))
    since = np.arange(len(places)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    first = np.flatnonzero(since % WINDOW == 0)
    return places[first], np.diff(np.append(first, len(places))), anchors[first]


def _binary(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The substrings of ``data`` as an Arrow column."""
    ends = np.cumsum(np.append(0, sizes))
    taken = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[taken].tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of substrings of ``SPAN_BYTES`` bytes or more, up to twice as many."""
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    result = _mix(sizes.astype(np.uint64) * _FACTORS[0])
    for at in range(0, SPAN_BYTES - 8, 8):
        result = _mix(result * _FACTORS[0] + words[starts + at])
        result = _mix(result * _FACTORS[0] + words[starts + sizes - 8 - at])
    return result


def _first_owners(content: pa.Array, ids: np.ndarray) -> np.ndarray:
    """For each string, the smallest id that has it."""
    codes = content.dictionary_encode().indices.to_numpy()
    least = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(least, codes, ids)
    return least[codes]


def _spans(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array((starts << 32) | stops, pa.int64())], ["doc_id", "span"]
    )


def _sort_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of rows (anchor, doc_id, start, content) that come sorted by anchor."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        coded = table["content"].chunk(0).dictionary_encode()
        code, owners = coded.indices.to_numpy(), table["doc_id"].to_numpy()
        begin = table["start"].to_numpy()
        data, ends = byte_view(coded.dictionary)
        sizes = np.diff(ends)
        least = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(least, code, owners)
        copy = owners > least[code]
        # Strings can share a part only with others of their anchor.
        anchor = np.empty(len(sizes), np.int64)
        anchor[code] = table["anchor"].to_numpy()
        _, group, members = np.unique(anchor, return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(members[group] > 1)
        out = [(owners[copy], begin[copy], begin[copy] + sizes[code[copy]])]
        if len(mixed):
            part, part_ends = byte_view(_binary(data, ends[mixed], sizes[mixed]))
            found = repeated_starts(part, part_ends, least[mixed])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]])))
            low, high = edges[::2], edges[1::2]
            # No shared part starts in a string's last bytes, so a run of places lies in one string.
            string = np.searchsorted(part_ends, low, side="right") - 1
            low, high = low - part_ends[string], high - part_ends[string] + SPAN_BYTES - 1
            rows = np.flatnonzero(~copy)
            rows = rows[np.argsort(code[rows], kind="stable")]
            first = np.searchsorted(code[rows], mixed[string])
            times = np.searchsorted(code[rows], mixed[string], side="right") - first
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row = rows[np.repeat(first, times) + nth]
            shift = begin[row]
            out.append((owners[row], shift + np.repeat(low, times), shift + np.repeat(high, times)))
        return _spans(*(np.concatenate(columns) for columns in zip(*out, strict=True)))

    waiting: list[pa.RecordBatch] = []
    symbols = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        low = 0
        anchors = batch.column("anchor").to_numpy()
        _, ends = byte_view(batch.column("content"))
        changes = np.flatnonzero(np.diff(anchors)) + 1
        if waiting and waiting[-1].column("anchor")[-1].as_py() != anchors[0]:
            changes = np.append(0, changes)
        for cut in changes.tolist():
            if symbols + ends[cut] - ends[low] >= SORTED_SYMBOLS:
                yield spans(pa.Table.from_batches([*waiting, batch.slice(low, cut - low)]))
                waiting, symbols, low = [], 0, cut
        waiting.append(batch.slice(low))
        symbols += int(ends[-1] - ends[low])
    if waiting and symbols:
        yield spans(pa.Table.from_batches(waiting))


def strings_to_compare(texts: DataFrame) -> DataFrame:
    """Strings of (doc_id, text) that may be repeated, as (anchor, doc_id, start, stop, content).

    Strings without ``stop`` may share a part with others of their anchor. Those with one count as
    a whole: copies, which have no content, and single places of frequent anchors, whose ``anchor``
    is their own hash.
    """

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        data, ends = byte_view(batch.column("text"))
        starts, sizes, found = anchored_runs(data, ends)
        if not len(starts):
            return None
        owner = np.searchsorted(ends, starts, side="right")
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        # Copies of a string stay behind later, so only different ones count.
        same = np.diff(found) == 0
        several = np.flatnonzero(np.append(same, False) | np.append(False, same))
        at = order[several]
        hashes = _hashes(data, starts[at], sizes[at] + SPAN_BYTES - 1)
        counted = np.ones(len(starts), np.int32)
        counted[several] = 0
        counted[several[np.unique(hashes, return_index=True)[1]]] = 1
        new = np.flatnonzero(np.append(True, (np.diff(found) != 0) | (np.diff(owner) != 0)))
        return pa.RecordBatch.from_arrays(
            [pa.array(found[new].view(np.int64)), pa.array(np.add.reduceat(counted, new), pa.int32())],
            ["anchor", "strings"],
        )

    bit = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    with short_shuffles(texts.sparkSession):
        rows = (
            map_texts(texts, anchors, "anchor long, strings int")
            .groupBy("anchor")
            .agg(F.count("*").alias("owners"), F.sum("strings").alias("strings"))
            .where("owners > 1")
            .groupBy(
                F.bitmap_bucket_number(bit).alias("row"), (F.col("strings") > ANCHOR_STRINGS).alias("many")
            )
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
            .collect()
        )
    repeated, frequent = np.zeros((2, FILTER_BITS // 8), np.uint8)
    for row in rows:
        part = slice((row["row"] - 1) * 4096, row["row"] * 4096)
        bits = np.frombuffer(row["bits"], np.uint8)
        repeated[part] |= bits
        if row["many"]:
            frequent[part] = bits
    shared = texts.sparkSession.sparkContext.broadcast((repeated, frequent if frequent.any() else None))

    def marked(bits: np.ndarray, found: np.ndarray) -> np.ndarray:
        at = (found & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def strings(batch: pa.RecordBatch) -> pa.RecordBatch:
        repeated, frequent = shared.value
        data, ends = byte_view(batch.column("text"))
        starts, sizes, found = anchored_runs(data, ends)
        keep = marked(repeated, found)
        starts, sizes, found = starts[keep], sizes[keep] + SPAN_BYTES - 1, found[keep]

        def owners(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            row = np.searchsorted(ends, starts, side="right") - 1
            return batch.column("doc_id").to_numpy()[row], starts - ends[row]

        def table(
            found: np.ndarray, starts: np.ndarray, sizes: np.ndarray, content: pa.Array, whole: np.ndarray
        ) -> pa.RecordBatch:
            ids, begin = owners(starts)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(found.view(np.int64)),
                    pa.array(ids),
                    pa.array(begin),
                    pa.array(begin + sizes, mask=~whole),
                    content,
                ],
                ["anchor", "doc_id", "start", "stop", "content"],
            )

        def without_copies(starts: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
            content = _binary(data, starts, sizes)
            ids, _ = owners(starts)
            copy = ids > _first_owners(content, ids)
            # A copy's content is known to be repeated and stays behind.
            return pc.if_else(pa.array(copy), pa.scalar(None, pa.binary()), content), copy

        content, copy = without_copies(starts, sizes)
        if frequent is None:
            return table(found, starts, sizes, content, copy)
        split = marked(frequent, found) & ~copy
        others = table(
            found[~split], starts[~split], sizes[~split], content.filter(pa.array(~split)), copy[~split]
        )
        places = sizes[split] - SPAN_BYTES + 1
        nth = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
        starts = np.repeat(starts[split], places) + nth
        if not len(starts):
            return others
        sizes = np.full(len(starts), SPAN_BYTES)
        content, _ = without_copies(starts, sizes)
        single = table(_hashes(data, starts, sizes), starts, sizes, content, np.ones(len(starts), bool))
        return pa.Table.from_batches([others, single]).combine_chunks().to_batches()[0]

    return map_texts(
        texts, strings, "anchor long, doc_id long, start long, stop long, content binary"
    )


def _repeated_singles(
    first: pa.RecordBatch | None, batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Spans of strings that a smaller id has, and the first rows that later batches need.

    Rows come sorted by hash and id and are compared as a whole, so however many have one string,
    only the first is remembered.
    """
    if first is not None:
        batch = pa.Table.from_batches([first, batch]).combine_chunks().to_batches()[0]
    ids, anchors = batch.column("doc_id").to_numpy(), batch.column("anchor").to_numpy()
    again = ids > _first_owners(batch.column("content"), ids)
    found = batch.filter(pa.array(again))
    last = batch.filter(pa.array(anchors == anchors[-1]))
    _, rows = np.unique(last.column("content").dictionary_encode().indices, return_index=True)
    spans = _spans(*(found.column(c).to_numpy() for c in ("doc_id", "start", "stop")))
    return spans, last.take(pa.array(rows))


def remove_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What is left of each text without the strings that also start in a document of smaller id.

    Every byte covered by such a string of ``SPAN_BYTES`` bytes goes; overlaps count, and the texts
    are compared as they came. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    and ``kept``, the bytes left. Null texts count as empty, and texts under ``SPAN_BYTES`` stay
    whole. The ids must be unique.

    Only strings whose anchor occurs in two documents are moved. They go to tasks by anchor, so
    equal strings meet. Copies of one string within a slice of the input are told apart at once
    and only the first one's travels, so a passage that many documents share stays small. Where an
    anchor has more than ``ANCHOR_STRINGS`` different strings, as a common phrase in ever new
    surroundings has, each place's ``SPAN_BYTES`` go by their own hash, so no task gets them all.
    """
    texts = id_and_text(docs, id_col, text_col)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[pa.RecordBatch] = []

        def divisible() -> Iterator[pa.RecordBatch]:
            first = None  # the first rows with the strings of the last hash
            for batch in batches:
                copies = batch.filter(batch.column("content").is_null())
                known.append(
                    _spans(*(copies.column(c).to_numpy() for c in ("doc_id", "start", "stop")))
                )
                valid = batch.filter(batch.column("content").is_valid())
                single = valid.filter(valid.column("stop").is_valid())
                if single.num_rows:
                    found, first = _repeated_singles(first, single)
                    known.append(found)
                yield valid.filter(valid.column("stop").is_null())

        for found in _sort_strings(divisible()):
            yield from known
            known.clear()
            yield found
        yield from known

    # Copies need not meet anything, so they go anywhere.
    target = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("anchor"))
    spans = (
        strings_to_compare(texts)
        .repartition(target)
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(find, "doc_id long, span long")
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(
            batch.column("text").to_pylist(), batch.column("spans"), strict=True
        ):
            raw = np.frombuffer(text.encode(), np.uint8)
            steps = np.zeros(len(raw) + 1, np.int64)
            if spans.is_valid:
                packed = spans.values.to_numpy()
                np.add.at(steps, packed >> 32, 1)
                np.add.at(steps, packed & 0xFFFFFFFF, -1)
            removed = np.cumsum(steps)[:-1] > 0
            runs = np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
            rows.append((len(raw), int(removed.sum()), runs, raw[~removed].tobytes()))
        columns = zip(*rows, strict=True)
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    return map_texts(
        texts.join(spans, "doc_id", "left"),
        cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without strings of earlier documents, as digests of what is left."""
    left = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
