"""Importance resampling: documents that read like a target text, drawn by chance.

The features of a text are its runs of one and two words. Each is counted in a
bucket by the checksum of its bytes. How much more frequent a bucket is in the
target than in the documents is its gain, and a document's weight is the mean
gain of its features. Weights plus Gumbel noise, which depends on the document's
id alone, are sorted: the highest ones are a sample without replacement, in which
a document's chance grows with its weight.

A text is scanned as bytes with single spaces between words. Overlapping matches
of one pattern for each length, which must begin and end at a word's edge, are
the features themselves; no list of words is made. The buckets of each document
are written once, two bytes each, and both passes over them are plain lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.panel import global_positions
from .tables import stored

BUCKETS, LONGEST = 10_000, 2
#: Documents of fewer words are never drawn, and this part of the others is, in percent.
LEAST, PERCENT = 20, 25
SEED = 7
#: Every ASCII byte but letters and digits parts words; capitals become small letters.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
GAP = regex.compile(rb" {2,}")
#: The runs of one word, of two words and so on, at whichever word they begin.
FEATURES = [regex.compile(rb"(?<![^ ])[^ ]+" + rb" [^ ]+" * n + rb"(?![^ ])") for n in range(LONGEST)]


def buckets(text: str | None) -> np.ndarray:
    """The bucket of each feature of a text."""
    line = GAP.sub(b" ", (text or "").encode().translate(TABLE)).strip()
    found = chain.from_iterable(p.finditer(line, overlapped=True) for p in FEATURES)
    return (np.fromiter(map(crc32, map(itemgetter(0), found)), np.uint32) % BUCKETS).astype(np.uint16)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for start in range(0, b.num_rows, 256):
            part = b.slice(start, 256)
            found = [buckets(t) for t in part.column("text").to_pylist()]
            sizes = pa.array(map(len, found), pa.int64())
            yield pa.record_batch([part.column("row"), sizes, pa.array([f.tobytes() for f in found], pa.binary())], ["row", "n_features", "buckets"])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for b in batches:
        for some in b.column("buckets"):
            total += np.bincount(np.frombuffer(some.as_buffer(), np.uint16), minlength=BUCKETS)
    yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def _counts(features: DataFrame) -> np.ndarray:
    """How many features each bucket has: BUCKETS numbers, whatever the size of the table."""
    rows = features.select("buckets").mapInArrow(_tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS)
    for r in rows:
        out[r.bucket] = r.n
    return out


def _weights(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = (np.frombuffer(x.as_buffer(), np.uint16) for x in b.column("buckets"))
        weights = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in found]
        yield pa.record_batch([b.column("row"), b.column("n_features"), pa.array(weights, pa.int64())], ["row", "n_features", "weight"])


def _with_features(texts: DataFrame, row: F.Column) -> DataFrame:
    rows = texts.select("text", row.alias("row"))
    schema = rows.select("row", F.lit(0).cast("long").alias("n_features"), F.lit(b"").alias("buckets")).schema
    return stored(rows.mapInArrow(_features, schema), "features")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Each row of docs (doc_id, text) with its place in a sample that resembles target (text).

    Adds n_features, weight, score and rank: 1, 2, 3 and so on for percent of the
    documents with LEAST words or more, in the order in which they are drawn, and
    null for all others. Columns of these names are replaced, others kept, but for
    text: join the drawn ids with the texts where these are wanted. Null and empty
    texts have no features and the weight 0. Equal scores go by the smaller doc_id;
    rows without one come last, with noise of their own. Rows that repeat are
    drawn each for themselves.
    """
    new = ("n_features", "weight", "score", "rank")
    names = [c for c in docs.columns if c not in (*new, "text")]
    features = _with_features(docs, F.struct(*names))
    ours, theirs = _counts(features), _counts(_with_features(target, F.lit(0)))
    gains = np.floor(1000 * np.log((theirs + 1) * (ours.sum() + BUCKETS) / ((ours + 1) * (theirs.sum() + BUCKETS)))).astype(np.int64)
    schema = features.select("row", "n_features", F.lit(0).cast("long").alias("weight")).schema
    weighed = features.mapInArrow(lambda b: _weights(b, gains), schema)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")
    # A text of n words has n features of one word, n - 1 of two, and so on.
    able = F.col("n_features") >= sum(LEAST - n for n in range(LONGEST))
    drawn = scored.where(able).count() * percent // 100
    order = [(~able).asc(), F.desc("score"), F.col("row.doc_id").asc_nulls_last()]
    placed = global_positions(scored, order, "_place")
    rank = F.when(F.col("_place") <= drawn, F.col("_place")).cast("long").alias("rank")
    return placed.select("row.*", "n_features", "weight", "score", rank)
