"""Toxicity scores from a grammar of clauses: who is insulted or threatened, denied or quoted."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import id_and_text, map_texts, read_table, saved, text_slices

#: Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
#: Documents with at least this score count as toxic.
THRESHOLD = 0.3
#: A stem needs this many toxic training documents, and this many times its clean ones.
STEM_SUPPORT = 3
STEM_ODDS = 3
#: Stems are added until each toxic training document has so many, if it can.
STEMS_EACH = 5
#: Stems that are weighed against each other at most, the best ones first.
STEM_CANDIDATES = 20_000

WORDS = re.compile(r"[^\W\d_]+|[.!?;\n]")

#: Words that open a denial, a quotation or an address, and verbs of threat, in English, German,
#: French and Spanish.
NEGATION = "not never no nobody isn't nicht kein keine nie ne pas jamais aucun ni nunca jamás"
REPORT = "said says wrote called claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"
TARGET = (
    "you your yourself he she they him her them du dich ihr euch er sie tu toi te vous il elle tú ustedes él ella"
)
THREAT = "kill hurt destroy shoot stab töten umbringen verletzen tuer blesser frapper matar herir golpear"
GRAMMAR_WORDS = {
    word: symbol
    for symbol, words in (
        ("negation", NEGATION),
        ("report", REPORT),
        ("target", TARGET),
        ("threat", THREAT),
    )
    for word in words.split()
}


@dataclass(frozen=True)
class Transducer:
    """Rewrites a stream of symbols. Without an arc, a symbol passes and the state moves to ``rest``."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    rest: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), symbol)


def scope(opener: str, words: int, rewrite: dict[str, str]) -> Transducer:
    """Rewrites symbols that stand at most ``words`` words after ``opener`` in its clause."""
    arcs = {(s, opener): (words, opener) for s in range(words + 1)}
    arcs |= {(s, "end"): (0, "end") for s in range(words + 1)}
    for s in range(1, words + 1):
        arcs |= {(s, old): (s - 1, new) for old, new in rewrite.items()}
    return Transducer(arcs, {s: s - 1 for s in range(1, words + 1)})


#: Applied in this order, each to the output of the one before.
GRAMMAR = (
    scope("target", 4, {"insult": "aimed insult", "threat": "aimed threat"}),
    scope("threat", 2, {"target": "aimed threat"}),  # whom it is aimed at may also follow
    scope("negation", 3, {s: "denied" for s in ("insult", "aimed insult", "aimed threat")}),
    scope("report", 12, {s: "reported" for s in ("insult", "aimed insult", "aimed threat")}),
)
OUTPUTS = ("insult", "aimed insult", "aimed threat", "denied", "reported")
#: The first three together count once more, so a kind that the training rows lack has a weight.
DIRECT = 3
EVIDENCE = 1 + len(OUTPUTS)


class Composition:
    """Transducers composed into one, whose states and arcs are made when first needed."""

    def __init__(self, parts: Iterable[Transducer]) -> None:
        self.parts = tuple(parts)
        self.start = (0,) * len(self.parts)
        self.arcs: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]] = {}

    def step(self, state: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], str]:
        known = self.arcs.get((state, symbol))
        if known is None:
            states, out = [], symbol
            for part, at in zip(self.parts, state, strict=True):
                at, out = part.step(at, out)
                states.append(at)
            known = self.arcs[state, symbol] = (tuple(states), out)
        return known


def stems(word: str) -> list[str]:
    """The word's first 4 to 9 letters, and the whole word marked by ``$``."""
    return [word[:n] for n in range(4, min(len(word), 9) + 1)] + [f"{word}$"] * (len(word) > 2)


@dataclass
class ToxicityModel:
    """Weights of insulting stems, and of what the grammar makes of them in a clause."""

    insults: dict[str, float]
    weights: list[float]
    bias: float

    def __post_init__(self) -> None:
        self.grammar = Composition(GRAMMAR)
        self.known: dict[str, tuple[str, float]] = {}

    def __getstate__(self) -> dict:
        return {"insults": self.insults, "weights": self.weights, "bias": self.bias}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _read(self, word: str) -> tuple[str, float]:
        """The symbol of a word and its weight."""
        weight = max((self.insults.get(stem, 0.0) for stem in stems(word)), default=0.0)
        if word in ".!?;\n":
            found = ("end", 0.0)
        elif weight:
            found = ("insult", weight)
        else:
            found = (GRAMMAR_WORDS.get(word, "other"), 1.0)
        if len(self.known) > 1 << 20:
            self.known.clear()
        self.known[word] = found
        return found

    def evidence(self, text: str) -> list[float]:
        """Weights of direct attacks, then of each output of the grammar, summed and dampened."""
        known = self.known
        read = [known.get(word) or self._read(word) for word in WORDS.findall(text.lower())]
        totals = dict.fromkeys(OUTPUTS, 0.0)
        if any(symbol in ("insult", "threat") for symbol, _ in read):
            state = self.grammar.start
            for symbol, weight in read:
                state, out = self.grammar.step(state, symbol)
                if out in totals:
                    totals[out] += weight
        found = list(totals.values())
        return [min(float(np.log1p(total)), 3.0) for total in (sum(found[:DIRECT]), *found)]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Chances of a toxic label."""
        return 1 / (1 + np.exp(-(evidence @ np.array(self.weights) + self.bias)))


def _cover(documents: list[list[str]], clean: dict[str, int]) -> dict[str, int]:
    """Stems that tell the toxic documents, best first, with the number of documents each has."""
    having: dict[str, set[int]] = defaultdict(set)
    for i, found in enumerate(documents):
        for stem in found:
            having[stem].add(i)
    wanted = [STEMS_EACH] * len(documents)
    gain = {stem: len(ids) - STEM_ODDS * clean[stem] for stem, ids in having.items()}
    chosen: dict[str, int] = {}
    while gain:
        best = max(gain, key=lambda s: (gain[s], not s.endswith("$"), len(s), s))
        if gain.pop(best) < STEM_SUPPORT:
            break
        chosen[best] = len(having[best])
        for i in having[best]:
            wanted[i] -= 1
            if wanted[i] == 0:
                for stem in documents[i]:
                    if stem in gain:
                        gain[stem] -= 1
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[list[float], float]:
    """Weights that are not negative, and a bias, by penalised logistic regression."""
    wide = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.append(np.full(x.shape[1], 0.01), 0.01)
    w = np.zeros(wide.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-wide @ w))
        gradient = wide.T @ (p - y) + penalty * w
        hessian = (wide * (p * (1 - p))[:, None]).T @ wide + np.diag(penalty)
        w -= np.linalg.solve(hessian, gradient)
        w[:-1] = np.clip(w[:-1], 0, 20)
        w[-1] = np.clip(w[-1], -20, 20)
    return w[:-1].tolist(), float(w[-1])


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn a model from rows of doc_id, text and ``toxic`` (0 or 1), of which there are few.

    The caller bounds the number of rows; stems of the toxic ones and a few numbers of each row
    reach the driver. Without toxic rows, or without any, every text gets the same low score.
    """
    training = saved(labelled)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = (Counter(), Counter())
        for text, toxic in zip(
            batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True
        ):
            counts[toxic].update({s for w in set(WORDS.findall(text.lower())) for s in stems(w)})
        found = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string())]
            + [pa.array([c[stem] for stem in found], pa.int64()) for c in counts],
            ["stem", "clean", "toxic"],
        )

    candidates = (
        map_texts(training, count, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("gain", F.col("toxic") - STEM_ODDS * F.col("clean"))
        .where(F.col("gain") >= STEM_SUPPORT)
        .orderBy(F.desc("gain"), "stem")
        .limit(STEM_CANDIDATES)
        .collect()
    )
    clean = {row["stem"]: row["clean"] for row in candidates}

    def match(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            sorted({s for w in set(WORDS.findall(t.lower())) for s in stems(w) if s in clean})
            for t in batch.column("text").to_pylist()
        ]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["stems"])

    matched = map_texts(training.where("toxic = 1"), match, "stems array<string>").collect()
    chosen = _cover([row["stems"] for row in matched], clean)
    insults = {
        stem: float(np.log1p(n / (1 + STEM_ODDS * clean[stem]))) for stem, n in chosen.items()
    }
    model = ToxicityModel(insults, [0.0] * EVIDENCE, 0.0)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        evidence = [model.evidence(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [pa.array(evidence, pa.list_(pa.float64())), batch.column("toxic").cast(pa.int64())],
            ["evidence", "toxic"],
        )

    rows = map_texts(training, weigh, "evidence array<double>, toxic long").collect()
    if not rows:
        return ToxicityModel({}, [0.0] * EVIDENCE, -4.0)
    x = np.array([row["evidence"] for row in rows])
    weights, bias = _logistic(x, np.array([row["toxic"] for row in rows], float))
    return ToxicityModel(insults, weights, bias)


def score_texts(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) of every row.

    Null texts count as empty.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.score(
            np.array([model.evidence(text) for text in batch.column("text").to_pylist()])
        )
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(scores, pa.float64()),
                pa.array((scores >= THRESHOLD).astype(np.int32)),
            ],
            ["doc_id", "score", "predicted"],
        )

    return map_texts(
        id_and_text(docs, id_col, text_col), run, "doc_id long, score double, predicted int"
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``THRESHOLD``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            scores = model.score(np.array([model.evidence(text or "") for text in texts]))
            yield part.filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing: a quarter of the ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``TRAINING_DOCUMENTS`` labelled documents that are not held out."""
    sample = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    return fit(id_and_text(docs).join(F.broadcast(sample), "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``documents`` with a model learned from ``labels``, telling which rows are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
