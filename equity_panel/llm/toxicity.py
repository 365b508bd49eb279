"""Toxic passages as maximum-scoring segments of a text.

A word's weight is its log-odds between toxic and clean labelled texts, smoothed
by a Dirichlet prior with the word frequencies of both. Beginnings of words have
weights as well, and a word counts as much as the strongest of its own, so forms
that the labelled texts never have are known by their stems. Words without
significant weight score slightly below zero. One linear scan finds all maximal
segments of positive score. How high the best segment of a clean text gets by
chance follows an extreme-value distribution; what the segments of a text have
beyond it is added up, and a logistic curve turns it into a probability. Both are
fitted to labelled texts by weights that were learned without these texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import Words, slices, windows

WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word's stems.
STEMS = range(3, 9)
#: A text counts a word this often at most; toxic texts must have a word this often for a weight.
OFTEN, RARE = 3, 3
#: Parts of the labelled texts, each of which is judged by what the others teach.
FOLDS = 4
#: Words that a task remembers at most.
CACHE = 300_000
#: Labelled documents to learn from, at most about this many.
SAMPLE = 20_000
#: Weight of the prior in words, standard errors that make a weight significant, and what any other word costs.
PRIOR, SIGNIFICANT, COST = 1000.0, 3.0, 0.02
#: The part of the clean labels that may be wrong; they don't raise what counts as chance.
MISLABELLED = 0.03
#: What the prior gives every word, so that rare ones can be significant.
LEAST = 0.5


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for measuring: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def forms(word: str) -> list[str]:
    """A word and its stems, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEMS if n < len(word))]


class Weights(dict):
    """Weights by word: the highest that a table has for one of its forms."""

    def __init__(self, table: dict[str, float]):
        super().__init__()
        self.table = table

    def __missing__(self, word: str) -> float:
        weight = max(self.table.get(form, 0.0) for form in forms(word))
        if len(self) >= CACHE:
            self.clear()
        self[word] = weight
        return weight

    def __reduce__(self):
        return Weights, (self.table,)


@dataclass
class Model:
    weights: Weights
    centre: float = 0.0
    spread: float = 1.0
    slope: float = 1.0
    intercept: float = -2.0

    def segments(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """The number of words, and score, first word and end of every maximal segment."""
        words = WORD.findall(text.lower()) if text else []
        return len(words), maximal_segments((k, w) for k, w in enumerate(map(self.weights.__getitem__, words)) if w)

    def excess(self, score: float, words: int) -> float:
        return max(0.0, (score - np.log(words) * self.spread - self.centre) / self.spread)

    def total(self, words: int, found: list) -> float:
        return float(np.log1p(sum(self.excess(s, words) for s, _, _ in found)))

    def probability(self, total):
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.intercept, -50, 50)))


def maximal_segments(hits) -> list[tuple[float, int, int]]:
    """All maximal scoring segments of a text of which hits lists the words (place, weight) above zero."""
    found: list[list] = []  # total before, total after, first word, end
    total, last = 0.0, 0
    for place, weight in hits:
        before = total - COST * (place - last)
        total, last = before + weight, place + 1
        new = [before, total, place, place + 1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= new[0]:
                k -= 1
            if k < 0 or found[k][1] >= new[1]:
                found.append(new)
                break
            new = [found[k][0], new[1], found[k][2], new[3]]
            del found[k:]
    return [(after - before, a, b) for before, after, a, b in found]


def _with_mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of a text's phrases of five words: a mark that copies share, and most edited ones."""
    for part in (s for b in batches for s in slices(b, "text")):
        words = Words(part.column("text"), lower=True)
        phrases = windows(np.r_[words.hashes, np.zeros(4, np.uint64)], 5)
        marks = [int(phrases[a : max(a + 1, b - 4)].min()) >> 1 if b > a else 0 for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.record_batch([part.column("text"), part.column("toxic"), pa.array(marks, pa.int64())], ["text", "toxic", "mark"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each form occurs in the texts of each fold, with the number of its letters if it is a stem."""
    schema = pa.schema([("word", pa.string()), ("stem", pa.int32()), ("part", pa.int32()), ("n", pa.int64())])
    for b in (s for b in batches for s in slices(b, "text")):
        counts: dict[int, Counter] = defaultdict(Counter)
        for text, part in zip(b.column("text").to_pylist(), b.column("part").to_pylist()):
            seen: Counter = Counter()
            for word, n in Counter(WORD.findall((text or "").lower())).items():
                for form in forms(word):
                    seen[form] += n
            counts[part].update({w: min(n, OFTEN) for w, n in seen.items()})
        rows = [(w, len(w) if w[-1] == "-" else 0, part, n) for part, c in counts.items() for w, n in c.items()]
        yield pa.record_batch([list(x) for x in zip(*rows)] or [[]] * 4, schema=schema)


def _weights(clean: np.ndarray, toxic: np.ndarray, all_clean: np.ndarray, all_toxic: np.ndarray) -> np.ndarray:
    """Log-odds of words between the two corpora, 0 where they are not significant."""
    prior = LEAST + PRIOR * (clean + toxic) / np.maximum(1, all_clean + all_toxic)
    odds = lambda n, total: np.log((n + prior) / np.maximum(1, total + PRIOR - n - prior))
    weight = odds(toxic, all_toxic) - odds(clean, all_clean)
    return np.where(weight > SIGNIFICANT * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior)), weight, 0)


def _totals(batches: Iterator[pa.RecordBatch], models: list[Model]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        parts = b.column("part").to_pylist()
        found = [models[p // 2].segments(t) for t, p in zip(b.column("text").to_pylist(), parts)]
        scores = pa.array([[s for s, _, _ in x] for _, x in found], pa.list_(pa.float64()))
        yield pa.record_batch([pa.array([p % 2 for p in parts], pa.int32()), pa.array([n for n, _ in found], pa.int64()), scores], ["toxic", "words", "scores"])


def fit(texts: DataFrame, labels: DataFrame) -> Model:
    """Learn from texts (doc_id, text) that labels (doc_id, toxic 0 or 1) marks.

    Uses at most about SAMPLE labelled documents, so their labels can be sent to
    all tasks and what is collected is bounded. Of texts that are copies of each
    other, also edited ones, few are used, as their words would all seem telling.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    few = known.sample(min(1.0, SAMPLE / max(1, known.count())), seed=1)
    found = texts.join(F.broadcast(few), "doc_id").select("text", "toxic").mapInArrow(_with_mark, "text string, toxic int, mark long")
    part = 2 * F.pmod("mark", F.lit(FOLDS)) + F.col("toxic")
    marked = stored(found.dropDuplicates(["mark"]).select("text", part.cast("int").alias("part")), "marked")
    parts = [str(k) for k in range(2 * FOLDS)]
    counts = marked.mapInArrow(_counts, "word string, stem int, part int, n long").groupBy("word", "stem").pivot("part", list(range(2 * FOLDS))).agg(F.sum("n")).fillna(0)
    counts = stored(counts, "words")
    total = counts.groupBy("stem").agg(*(F.sum(p).alias(p) for p in parts)).toPandas().set_index("stem")
    table = counts.where(sum(F.col(p) for p in parts[1::2]) >= RARE).toPandas()
    every = total.loc[table["stem"]]

    def learned(without: int | None = None) -> Model:
        use = [[p for p in parts[k::2] if int(p) // 2 != without] for k in (0, 1)]
        weight = _weights(*(t[u].sum(axis=1).to_numpy(float) for t in (table, every) for u in use))
        return Model(Weights({w: x for w, x in zip(table["word"], weight.tolist()) if x}))

    model, others = learned(), [learned(k) for k in range(FOLDS)]
    seen = marked.mapInArrow(lambda b: _totals(b, others), "toxic int, words long, scores array<double>").toPandas()
    if seen["toxic"].nunique() < 2:
        return model
    seen = seen[seen["words"] > 0]
    clean = seen[seen["toxic"] == 0]
    best = np.array([max(s, default=0.0) for s in clean["scores"]])
    best = np.minimum(best, np.quantile(best, 1 - MISLABELLED))
    model.spread = max(0.25, float(best.std()) * 6**0.5 / np.pi)
    model.centre = float((best - model.spread * np.log(clean["words"])).mean()) - 0.5772 * model.spread
    x = np.array([model.total(n, [(s, 0, 0) for s in scores]) for n, scores in zip(seen["words"], seen["scores"])])
    y = seen["toxic"].to_numpy(float)
    for _ in range(50):  # Newton's method, slightly damped
        p = model.probability(x)
        rows = np.stack([x, np.ones_like(x)])
        step = np.linalg.solve((rows * (p * (1 - p))) @ rows.T + 1e-3 * np.eye(2), rows @ (y - p) - 1e-3 * np.array([model.slope, model.intercept]))
        model.slope, model.intercept = model.slope + float(np.clip(step[0], -1, 1)), model.intercept + float(np.clip(step[1], -1, 1))
    return model


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
    for part in (s for b in batches for s in slices(b, "text")):
        scores, spans = [], []
        for text in part.column("text").to_pylist():
            words, found = model.segments(text)
            scores.append(float(model.probability(model.total(words, found))))
            spans.append([{"start": a, "stop": b, "score": s} for s, a, b in found if model.excess(s, words) > 0])
        yield pa.record_batch([part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["doc_id", "score", "passages"])


def toxic_passages(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, the probability score that the text is toxic, and its significant passages.

    A passage has the numbers of its first word and of the word after it, and
    its score. Null and empty texts have none, and the lowest probability.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _score(b, model), "doc_id long, score double, passages array<struct<start:int,stop:int,score:double>>"
    )
