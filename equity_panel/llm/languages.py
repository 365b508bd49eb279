"""The language of every word of a text, by a linear-chain conditional random field.

A word speaks for a language by its first and last letters, the groups of three
letters inside it and the word itself, all hashed into one table of weights.
Learned transitions tell how likely the language changes from word to word, so
that a short foreign phrase is told from a stray look-alike. The forward-backward
algorithm gives each word its probabilities; a text's language is the one that
most of its words speak. Chains are at most CHAIN words long, and numpy walks
along all chains of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts
from .words import Words, slices

UNKNOWN = "und"
#: Columns that with_languages() adds.
NEW = ("lang_pred", "score", "shares", "familiar")
#: Labelled documents to learn from, about this many in all but LEAST of each language, and the words of each that are used.
SAMPLE, LEAST, EXCERPT = 3000, 50, 300
TABLE, CHAIN = 1 << 16, 128
STEPS, BATCH, RATE = 120, 256, 0.3
#: Text bytes that a task looks at in one go, divided by the number of languages, for each of which every word has a score.
STRETCH = 1 << 20
#: A language's usual groups of letters make up this part of its texts; so many count as met in every text, as a few odd ones prove nothing.
USUAL, GRANTED = 0.9, 10

#: Everything but ASCII letters and the bytes of other characters parts words.
NO_LETTER = np.ones(256, bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False


class Features:
    """Rows of the weight table for each word: three for the whole word, and one for each group of three bytes."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts), gaps=NO_LETTER)
        data = np.r_[words.data, np.zeros(4, np.uint8)].astype(np.int64)
        starts, ends = words.starts, words.ends
        triple = data[:-2] | data[1:-1] << 8 | data[2:] << 16
        row = lambda x, kind: ((x + (kind << 24)) * 0x9E3779B1 >> 12) % TABLE
        short = ends - starts < 3
        head = np.where(short, data[starts] + (ends - starts << 8), triple[starts])
        tail = np.where(short, data[ends - 1], triple[np.maximum(ends - 3, 0)])
        self.whole = np.stack([row(head, 1), row(tail, 2), (words.hashes >> np.uint64(40)).astype(np.int64) % TABLE])
        self.first, self.count = words.first, np.maximum(ends - starts - 2, 0)
        self.after = np.cumsum(self.count)
        place = np.arange(self.after[-1] if len(starts) else 0) - np.repeat(self.after - self.count, self.count)
        self.groups = row(triple[np.repeat(starts, self.count) + place], 3)

    def __len__(self) -> int:
        return len(self.count)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """What each word says for each language."""
        total = np.zeros((len(self.groups) + 1, weights.shape[1]))
        np.cumsum(weights[self.groups], axis=0, out=total[1:])
        inner = total[self.after] - total[self.after - self.count]
        return weights[self.whole].sum(0) + inner / np.maximum(self.count, 1)[:, None]


def forward_backward(scores: np.ndarray, used: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities for chains of scores (chain, word, language) of which the used words come first.

    Also returns the expected number of moves from language to language.
    """
    local = np.exp(scores - scores.max(2, keepdims=True)) * used[..., None] + ~used[..., None]
    change = np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, local.shape[1]):
        now = ahead[:, t - 1] @ change * local[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        next_ = np.where(used[:, t + 1, None], (behind[:, t + 1] * local[:, t + 1]) @ change.T, 1.0)
        behind[:, t] = next_ / next_.sum(1, keepdims=True)
    each = ahead * behind
    each /= each.sum(2, keepdims=True)
    later = np.where(used[:, 1:, None], behind[:, 1:] * local[:, 1:], 0)
    size = np.einsum("cti,ij,ctj->ct", ahead[:, :-1], change, later)
    later = later / np.maximum(size, 1e-300)[..., None]
    return each, np.einsum("cti,ctj->ij", ahead[:, :-1], later) * change


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each chain (chain, word), and which of these places are used; no chain spans two texts."""
    pieces = -(-np.diff(first) // CHAIN)
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first[:-1], pieces) + inside * CHAIN
    stop = np.minimum(start + CHAIN, np.repeat(first[1:], pieces))
    at = start[:, None] + np.arange(CHAIN)
    return np.minimum(at, stop[:, None] - 1), at < stop[:, None]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    #: Which groups of letters are usual in each language.
    usual: np.ndarray

    def familiar(self, found: Features, best: np.ndarray) -> np.ndarray:
        """The part of each text's groups of letters that is usual in its best language."""
        bounds = np.r_[0, found.after][found.first]
        size = np.diff(bounds)
        met = np.r_[0, np.cumsum(self.usual[found.groups, np.repeat(best, size)])]
        return (met[bounds[1:]] - met[bounds[:-1]] + GRANTED) / (size + GRANTED)

    def words(self, texts: pa.Array | Features) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities (word, language) of all words, and the number of each text's first word."""
        found = texts if isinstance(texts, Features) else Features(texts)
        out = np.zeros((len(found), len(self.languages)))
        if len(found):
            at, used = chains(found.first)
            each, _ = forward_backward(found.scores(self.weights)[at], used, self.moves)
            out[at[used]] = each[used]
        return out, found.first


def fit(docs: DataFrame) -> Model:
    """Learn from docs (text, lang); rows in which either is null are left out.

    Every language in docs is learned, however rare, from a bounded sample of its
    own. Excerpts are strung together to chains that change
    language now and then, which is where the transitions are learned.
    """
    known = docs.select("text", "lang").dropna()
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, each = sorted(counts), max(LEAST, SAMPLE / max(1, len(counts)))
    split = F.split("text", "\\s+")
    start = F.floor(F.rand(2) * F.greatest(F.lit(1), F.least(F.lit(100), F.size(split) - EXCERPT + 1))).cast("int") + 1
    some = known.sampleBy("lang", {x: min(1.0, each / n) for x, n in counts.items()}, seed=1) if counts else known
    rows = some.select(F.array_join(F.slice(split, start, EXCERPT), " ").alias("text"), "lang").toPandas()
    model = Model(languages, np.zeros((TABLE, len(languages))), np.zeros((len(languages),) * 2), np.zeros((TABLE, len(languages)), bool))
    for k, language in enumerate(languages):
        count = np.bincount(Features(pa.array(rows["text"][rows["lang"] == language].tolist(), pa.string())).groups, minlength=TABLE)
        order = np.argsort(-count, kind="stable")
        before = np.cumsum(count[order]) - count[order]
        model.usual[order, k] = (before < USUAL * count.sum()) & (count[order] > 0)
    if len(languages) < 2:
        return model
    rng = np.random.default_rng(1)
    number = rows["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    own = [np.flatnonzero(number == k) for k in range(len(languages))]
    speed, pace = np.full(model.weights.shape, 1e-2), np.full(model.moves.shape, 1e-2)
    for _ in range(STEPS):
        texts, truth = [], []
        for _ in range(BATCH // 4):
            line = []
            for k in (rng.choice(own[x]) for x in rng.integers(len(own), size=1 + int(rng.integers(3)))):
                some = rows["text"][k].split()
                at = int(rng.integers(max(1, len(some) - 30)))
                line.append((" ".join(some[at : at + int(rng.integers(4, 40))]), number[k]))
            parts = [Features(pa.array([t], pa.string())) for t, _ in line]
            texts.append(" ".join(t for t, _ in line))
            truth += [n for f, (_, n) in zip(parts, line) for _ in range(len(f))]
        found, truth = Features(pa.array(texts, pa.string())), np.array(truth)
        at, used = chains(found.first)
        each, moved = forward_backward(found.scores(model.weights)[at], used, model.moves)
        wrong = np.zeros((len(found), len(languages)))
        wrong[at[used]] = -each[used]
        wrong[np.arange(len(truth)), truth] += 1
        change, inner = np.zeros_like(model.weights), np.repeat(wrong / np.maximum(found.count, 1)[:, None], found.count, axis=0)
        for rows_, part in (*((w, wrong) for w in found.whole), (found.groups, inner)):
            np.add.at(change, rows_, part)
        pairs = truth[at] * len(languages) + np.roll(truth[at], -1, 1)
        seen = np.bincount(pairs[:, :-1][used[:, 1:]], minlength=len(languages) ** 2).reshape(moved.shape)
        speed += change**2
        pace += (seen - moved) ** 2
        model.weights += RATE * change / np.sqrt(speed)
        model.moves += RATE * (seen - moved) / np.sqrt(pace)
    return model


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    for part in (s for b in batches for s in slices(b, "text", STRETCH // max(1, len(model.languages)))):
        features = Features(part.column("text"))
        each, first = model.words(features)
        total = np.zeros((len(each) + 1, len(model.languages)))
        np.cumsum(each, axis=0, out=total[1:])
        share = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
        shares = pa.array([dict(zip(model.languages, s)) for s in share.tolist()], pa.map_(pa.string(), pa.float64()))
        best = [model.languages[k] for k in share.argmax(1)] if model.languages else [UNKNOWN] * len(share)
        familiar = model.familiar(features, share.argmax(1)) if model.languages else np.zeros(len(share))
        columns = [pa.array(best, pa.string()), pa.array(share.max(1, initial=0)), shares, pa.array(familiar)]
        yield pa.record_batch([*part.columns, *columns], [*part.schema.names, *NEW])


def with_languages(docs: DataFrame, model: Model) -> DataFrame:
    """docs with lang_pred, its share of the text's words as score, the shares of all languages, and familiar.

    The shares only compare the learned languages. familiar tells how far the text
    is in lang_pred at all: the part of its groups of letters that are usual there.

    All columns of docs are kept, but for those named like the new ones. A text
    that is null or has no letter gets lang_pred und and the score 0.
    """
    rows, share = docs.drop(*NEW), F.lit(0.0)
    schema = rows.select("*", F.lit("").alias("lang_pred"), share.alias("score"), F.create_map(F.lit(""), share).alias("shares"), share.alias("familiar")).schema
    sent = docs.sparkSession.sparkContext.broadcast(model)
    found = map_texts(rows, lambda b: _predict(b, sent), schema)
    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("score")).otherwise(0.0),
    })
