"""Phrases whose words belong together, found in the sorted suffixes of all texts.

A suffix is what follows from one word on, up to LONGEST words and within its
piece of text. Sorting suffixes brings equal beginnings together, and how many
suffixes begin with a phrase is the phrase's count. The sort is a three-way
quicksort by one word after the other: it moves pointers, splits every partition
into what is less than, equal to and greater than a pivot, and abandons partitions
too small to hold a wanted phrase. Equal partitions need no more than the next word.

Suffixes are routed to groups by their first word. If a sample of documents has
the word often, its suffixes are routed by their first two words, and by three if
it has those often as well, so no group is large. What groups count of such a shared
beginning is added up, and therefore never abandoned. Equal suffixes of one stretch
of text are sent once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .words import WORD_BASE, Words, mix, slices

LONGEST, LEAST, TOP = 3, 10, 2000
#: A phrase goes if a longer one has this part of its occurrences, in percent.
INSIDE = 50
#: Text bytes whose suffixes make up one group, about.
GROUP_BYTES = 3 << 20
#: Documents looked at for frequent beginnings, and how often these must have one.
SAMPLE, OFTEN = 4000, 20
#: Text bytes of which a task sorts the suffixes in one go.
STRETCH = 2 << 20

BREAK, GAP = np.zeros(256, bool), np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
GAP[list(b" \t")] = True
_KEYS = ["first", "second", "third"]
_PHRASE = "lang string, first long, second long, third long, n long"


class Suffixes:
    """The distinct suffixes of a slice of texts: the number of their language, up to LONGEST words, and how often each occurs."""

    def __init__(self, part: pa.RecordBatch):
        words = Words(part.column("text"), lower=True, gaps=BREAK | GAP)
        langs = part.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        owner = np.repeat(np.arange(part.num_rows), np.diff(words.first))
        count = len(owner)
        breaks = np.r_[0, np.cumsum(BREAK[words.data])]
        goes_on = np.zeros(count + LONGEST, bool)
        if count:
            goes_on[: count - 1] = (owner[1:] == owner[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
        hashes, keys, alive = np.r_[words.hashes, np.zeros(LONGEST, np.uint64)], [], np.ones(count, bool)
        for depth in range(LONGEST):
            keys.append(np.where(alive, hashes[depth : depth + count], np.uint64(0)))
            alive = alive & goes_on[depth : depth + count]
        lang = np.asarray(langs.indices)[owner]
        order = np.lexsort((*keys[::-1], lang))
        lang, keys = lang[order], [k[order] for k in keys]
        new = np.ones(count, bool)
        new[1:] = np.diff(lang) != 0
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        first = np.flatnonzero(new)
        self.lang, self.keys, self.count = lang[first], [k[first] for k in keys], np.diff(np.r_[first, count])

    def lang_hashes(self) -> np.ndarray:
        return Words(self.langs.cast(pa.string()), gaps=np.zeros(256, bool)).hashes[self.lang] if len(self.lang) else np.zeros(0, np.uint64)


def beginnings(lang: np.ndarray, keys: list[np.ndarray]) -> list[np.ndarray]:
    """One number for the language and first word of each suffix, one for its first two words, and so on."""
    made = [mix(lang + keys[0] * WORD_BASE)]
    for k in keys[1:]:
        made.append(mix(made[-1] + k * WORD_BASE))
    return made


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def routed_words(made: list[np.ndarray], often: np.ndarray) -> np.ndarray:
    """By how many of its words each suffix is routed."""
    words = np.ones(len(made[0]), np.int64)
    for depth, value in enumerate(made[:-1], 1):
        words += (words == depth) & _among(value, often)
    return words


def _lead_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "text", STRETCH)):
        found = Suffixes(part)
        for made in beginnings(found.lang_hashes(), found.keys)[:-1]:
            values, back = np.unique(made, return_inverse=True)
            total = np.bincount(back, found.count, len(values)).astype(np.int64)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(total)], ["lead", "n"])


def _frequent_beginnings(docs: DataFrame, rows: int) -> np.ndarray:
    some = docs.sample(min(1.0, SAMPLE / max(1, rows)), seed=1).mapInArrow(_lead_rows, "lead long, n long")
    often = some.groupBy("lead").agg(F.sum("n").alias("n")).where(F.col("n") >= OFTEN).select("lead")
    return np.sort(often.toPandas()["lead"].to_numpy(np.int64).view(np.uint64))


def _routed(batches: Iterator[pa.RecordBatch], groups: int, sent) -> Iterator[pa.RecordBatch]:
    often = sent.value
    for part in (s for b in batches for s in slices(b, "text", STRETCH)):
        found = Suffixes(part)
        made = beginnings(found.lang_hashes(), found.keys)
        words = routed_words(made, often)
        group = np.choose(words - 1, made) % np.uint64(groups) if len(words) else np.zeros(0, np.uint64)
        place = found.lang.astype(np.int64) * groups + group.astype(np.int64)
        order = np.argsort(place, kind="stable")
        edges = np.flatnonzero(np.diff(np.r_[-1, place[order]]))
        offsets = pa.array(np.r_[edges, len(order)].astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(k[order].view(np.int64))) for k in found.keys]
        counts = pa.ListArray.from_arrays(offsets, pa.array(found.count[order].astype(np.int32)))
        at = order[edges]
        yield pa.record_batch([found.langs.take(pa.array(found.lang[at])), pa.array(group[at].astype(np.int64)), *lists, counts], ["lang", "group", *_KEYS, "n"])


def frequent_parts(keys: list[np.ndarray], count: np.ndarray, routed: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For one word, two words and so on: a suffix of each equal partition, and the partition's size.

    Three-way quicksort of pointers to suffixes, in which all partitions of a step
    are split at once. count is how often each suffix occurs. Partitions of fewer
    than least are abandoned, unless their suffixes are routed by more words than
    are equal in them, so that other groups have some as well.
    """
    at, part = np.arange(len(count)), np.zeros(len(count), np.int64)
    for depth, key in enumerate(keys, 1):
        worth = count + np.where(routed > depth, least, 0)
        there = key[at] != 0
        at, part = at[there], part[there]
        equal, number = [at[:0]], [part[:0]]
        made = 0
        while len(at):
            begin = np.flatnonzero(np.diff(np.r_[-1, part]))
            size = np.diff(np.r_[begin, len(at)])
            enough = np.add.reduceat(worth[at], begin) >= least
            if not enough.all():
                at, size = at[np.repeat(enough, size)], size[enough]
                begin = np.cumsum(size) - size
                if not len(at):
                    break
            index = np.repeat(np.arange(len(size)), size)
            mine, pivot = key[at], key[at[begin + size // 2]][index]
            same, above = mine == pivot, mine > pivot
            equal.append(at[same])
            number.append(made + index[same])
            made += len(size)
            # Less goes before greater, each in its old order.
            rest = ~same
            at, index, above = at[rest], index[rest], above[rest]
            below = np.bincount(index[~above], minlength=len(size))
            size = np.bincount(index, minlength=len(size))
            begin = np.cumsum(size) - size
            low, high = np.cumsum(~above), np.cumsum(above)
            low_before, high_before = np.r_[0, low][begin], np.r_[0, high][begin]
            place = begin[index] + np.where(above, below[index] + high - 1 - high_before[index], low - 1 - low_before[index])
            moved, part = np.empty_like(at), np.empty_like(at)
            moved[place], part[place] = at, 2 * index + above
            at = moved
        at, part = np.concatenate(equal), np.concatenate(number)
        if not len(at):
            return
        begin = np.flatnonzero(np.diff(np.r_[-1, part]))
        size = np.diff(np.r_[begin, len(at)])
        enough = np.add.reduceat(worth[at], begin) >= least
        yield depth, at[begin[enough]], np.add.reduceat(count[at], begin)[enough]
        kept = np.repeat(enough, size)
        at, part = at[kept], part[kept]


def _group_phrases(key: tuple, group: pa.Table, least: int, sent) -> pa.Table:
    lang = key[0].as_py()
    keys = [group.column(k).combine_chunks().flatten().to_numpy().view(np.uint64) for k in _KEYS]
    count = group.column("n").combine_chunks().flatten().to_numpy().astype(np.int64)
    hashed = Words(pa.array([lang]), gaps=np.zeros(256, bool)).hashes
    routed = routed_words(beginnings(np.repeat(hashed if len(hashed) else np.zeros(1, np.uint64), len(count)), keys), sent.value)
    columns = [[np.zeros(1, np.uint64)] for _ in _KEYS]
    sizes = [np.array([count.sum()])]
    for depth, one, size in frequent_parts(keys, count, routed, least):
        for k, column in enumerate(columns):
            column.append(keys[k][one] if k < depth else np.zeros(len(one), np.uint64))
        sizes.append(size)
    found = [pa.array(np.concatenate(c).view(np.int64)) for c in columns] + [pa.array(np.concatenate(sizes))]
    return pa.table([pa.array([lang] * len(found[0]), pa.string()), *found], names=["lang", *_KEYS, "n"])


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """How often docs (lang, text) have each phrase of up to LONGEST words, by language, if least times or more.

    Words are hashes in first, second and third, which are 0 beyond the end of a
    phrase. The row without words counts all words of a language.
    """
    sent = docs.sparkSession.sparkContext.broadcast
    size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    groups = 1 + (size[1] or 0) // GROUP_BYTES
    often = sent(_frequent_beginnings(docs, size[0]))
    rows = "lang string, group long, first array<long>, second array<long>, third array<long>, n array<int>"
    sets = docs.mapInArrow(lambda b: _routed(b, groups, often), rows).groupBy("lang", "group")
    found = sets.applyInArrow(lambda key, group: _group_phrases(key, group, least, often), _PHRASE)
    return found.groupBy("lang", *_KEYS).agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("first") == 0))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "text", STRETCH)):
        words = Words(part.column("text"), lower=True, gaps=BREAK | GAP)
        hashes, at = np.unique(words.hashes, return_index=True)
        raw = words.data.tobytes()
        texts = [raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())], ["hash", "word"])


def _scored(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut."""
    key = lambda *words: F.struct(*(w.alias(k) for w, k in zip((*words, *[F.lit(0).cast("long")] * LONGEST), _KEYS)))
    a, b, c = map(F.col, _KEYS)
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    cuts = F.when(c == 0, F.array(cut(1, key(a), key(b)))).otherwise(F.array(cut(1, key(a), key(b, c)), cut(2, key(a, b), key(c))))
    parted = phrases.where("second <> 0").select("lang", *_KEYS, F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("*", "cut.*")
    part = lambda side, out: phrases.select("lang", key(a, b, c).alias(side), F.col("n").alias(out))
    counted = parted.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = lambda x: f"cast({x} as decimal(19, 0))"
    score = F.expr(f"{exact('a')} * {exact('a')} * 1000000BD div ({exact('l')} * {exact('r')})")
    lowest = counted.groupBy("lang", *_KEYS, "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", *_KEYS, "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The phrases of each language of docs (lang, text) whose words belong together most.

    Words are in lower case (A-Z) and lie between spaces and tabs; punctuation and
    line ends part pieces, which no phrase spans. Phrases of two to LONGEST words
    that occur least times are candidates. The score compares a candidate with its
    two parts, at the cut where it is lowest: 1,000,000 * a * a / (l * r), rounded
    down, where a, l and r count the whole and the parts. Candidates that mostly
    occur inside a longer one are left out. Returns lang, rank, phrase, a, l, r, n
    (all words of the language) and score of the first top by score, a and phrase.

    A null lang is und. Null and empty texts have no words, and a language without
    candidates has no rows. Rows that repeat count as often.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = stored(phrase_counts(docs, least), "phrases")
    triples = phrases.where("third <> 0")
    pairs = F.explode(F.array(F.struct(F.col("first").alias("first"), F.col("second").alias("second")), F.struct(F.col("second").alias("first"), F.col("third").alias("second"))))
    around = triples.select("lang", pairs.alias("pair"), "n").groupBy("lang", "pair.first", "pair.second").agg(F.max("n").alias("longer"))
    around = around.withColumn("third", F.lit(0).cast("long"))
    own = _scored(phrases).join(around, ["lang", *_KEYS], "left").where("longer is null or 100 * longer < %d * a" % INSIDE)
    own = stored(own.drop("longer"), "candidates")
    wanted = own.select(F.explode(F.array(*_KEYS)).alias("hash")).distinct()
    words = stored(docs.select("text").mapInArrow(_word_rows, "hash long, word string").join(wanted, "hash", "left_semi").dropDuplicates(["hash"]), "words")
    for k in _KEYS:
        own = own.join(words.select(F.col("hash").alias(k), F.col("word").alias(f"{k}_word")), k, "left")
    named = own.withColumn("phrase", F.concat_ws(" ", *(f"{k}_word" for k in _KEYS)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    total = phrases.where("first = 0").select("lang", F.col("n").alias("all_words"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
