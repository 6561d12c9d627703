"""Benchmark passages in documents against a search for every window by itself."""

from __future__ import annotations

import random

import pytest

from dailypulse.llm import decontamination
from dailypulse.llm.decontamination import SuffixAutomaton, benchmark_matches, decontaminate


def every_window(items, document, window):
    """Positions of ``document`` inside a window, and the names of the items that have it."""
    hit, names = set(), set()
    for name, words in items:
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            for j in range(len(document) - size + 1):
                if document[j : j + size] == words[i : i + size]:
                    hit |= set(range(j, j + size))
                    names |= {name} if name else set()
    return hit, names


def test_automaton_finds_what_a_plain_search_finds():
    rng = random.Random(1)
    for _ in range(500):
        window = rng.choice([1, 2, 3, 5, 10])
        letters = [bytes([97 + i]) for i in range(rng.choice([1, 2, 3, 6]))]
        items = [
            (rng.choice(["1", "2", "3", None]), rng.choices(letters, k=rng.randint(0, 14)))
            for _ in range(rng.randint(0, 6))
        ]
        document = rng.choices([*letters, b"z"], k=rng.randint(0, 40))
        automaton = SuffixAutomaton(items, window)
        spans, found = automaton.search(document)
        hit, names = every_window(items, document, window)
        assert {i for start, stop in spans for i in range(start, stop)} == hit
        assert sum(stop - start for start, stop in spans) == len(hit)
        assert set().union(*(automaton.owners[key] for key in found)) == names


PASSAGE = "Wer reitet so spät durch Nacht und Wind es ist der Vater mit seinem Kind"


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(10, PASSAGE), (9, "Two  words!"), (9, "Two  words!"), (3, None), (None, "no name here"), (4, "")]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, "Before. " + PASSAGE.upper().replace("Ä", "ä").replace(" ", " - ") + "! After " + "more " * 20),
        (2, "it has two\nwords, and no name here at all, it seems"),
        (3, " ".join(PASSAGE.split()[:9])),
        (4, None),
        (5, ""),
        (6, PASSAGE),
        (7, "it has two\nwords, and no name here at all, it seems"),
        (7, "it has two\nwords, and no name here at all, it seems"),
        (8, "wer " * 100_000 + PASSAGE),
    ]
    columns = "doc_id long, text string, items string, spans int"
    return spark.createDataFrame([(*row, "mine", 0) for row in rows], columns).repartition(3)


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 30])
def test_matches(docs, benchmark, part_bytes):
    found = benchmark_matches(docs, benchmark, part_bytes=part_bytes).collect()
    got = {r.doc_id: (r.n_words, [list(s) for s in r.spans], r.items) for r in found}
    assert len(found) == 9 and len(got) == 8
    assert got[1] == (37, [[1, 16]], ["10"])
    assert got[2] == got[7] == (12, [[2, 4], [5, 8]], ["9"])
    assert got[3] == (9, [], [])
    assert got[4] == got[5] == (0, [], [])
    assert got[6] == (15, [[0, 15]], ["10"])
    assert got[8] == (100_015, [[100_000, 100_015]], ["10"])


def test_decontaminated_texts(docs, benchmark):
    rows = decontaminate(docs, benchmark).collect()
    kept = {r.doc_id: r.text for r in rows}
    assert rows[0].asDict().keys() == {"doc_id", "text", "items", "spans"}
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 5, 7, 7, 8]  # 6 is a benchmark item itself
    assert kept[1] == "Before. ! After " + "more " * 20
    assert kept[2] == "it has , and  at all, it seems"
    assert kept[4] is None and kept[5] == ""
    assert kept[8] == "wer " * 100_000


def test_empty_tables(docs, benchmark):
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    found = benchmark_matches(docs, benchmark.limit(0)).collect()
    assert len(found) == 9 and not any(r.spans for r in found)
