"""Removal of passages that an earlier document already has.

A window is a run of `length` words. Windows are found by doubling: runs of
half the length are compared first, and only what repeats at that length is
compared at the full one. At the half length it is enough to look at one run
for each window, the one with the least hash, since equal windows agree on it.
Neighbouring windows that share it form a stretch, so the first comparison
moves one row for a dozen words or more, not one for each word.

* All documents that hold a repeated run continue it in the same way: the whole
  stretch goes from every document but the first.
* They continue it differently (the edge of a shared passage, an edited copy):
  the windows of these stretches are compared one by one at the full length.

Runs are identified by 64-bit hashes, full windows by the pair of their halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts, stored
from .words import WORD_BASE, Words, mix, powers, slices, windows

LENGTH = 50
_STRETCH = "doc_id long, copy long, start int, stop int, run long, content long"
_WINDOW = "doc_id long, copy long, start int, left long, right long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each width neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    half = (length + 1) // 2
    inverse = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))
    for part in (s for b in batches for s in slices(b, "text")):
        words = Words(part.column("text"))
        count = len(words.hashes) - length + 1
        if count <= 0:
            continue
        row = np.repeat(np.arange(part.num_rows), np.diff(words.first))
        least = _least(windows(words.hashes, half), length - half + 1)
        at = np.flatnonzero(row[:count] == row[length - 1 :])
        if not len(at):
            continue
        new = np.r_[True, (np.diff(at) > 1) | (np.diff(row[at]) > 0) | (least[at[1:]] != least[at[:-1]])]
        begin = at[new]
        end = at[np.r_[np.flatnonzero(new)[1:] - 1, len(at) - 1]] + length
        total = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(words.hashes * powers(WORD_BASE, len(words.hashes)), out=total[1:])
        content = mix((total[end] - total[begin]) * powers(inverse, count)[begin]) ^ (end - begin).astype(np.uint64)
        owner = row[begin]
        yield pa.record_batch(
            [
                part.column("doc_id").take(pa.array(owner)),
                part.column("copy").take(pa.array(owner)),
                pa.array((begin - words.first[owner]).astype(np.int32)),
                pa.array((end - words.first[owner]).astype(np.int32)),
                pa.array(least[begin].view(np.int64)),
                pa.array(content.view(np.int64)),
            ],
            ["doc_id", "copy", "start", "stop", "run", "content"],
        )


def _ranges(column: pa.Array, row: int) -> np.ndarray:
    """The (start, stop) pairs of one row, or none."""
    spans = column[row].values
    if spans is None or not len(spans):
        return np.zeros((0, 2), np.int64)
    return np.stack([spans.field(i).to_numpy() for i in (0, 1)], 1).astype(np.int64)


def _covered(spans: np.ndarray, count: int) -> np.ndarray:
    """Which of count positions lie in one of the spans."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, np.minimum(spans[:, 1], count), -1)
    return np.cumsum(change)[:count] > 0


def _full_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    half = (length + 1) // 2
    for part in (s for b in batches for s in slices(b, "text")):
        words = Words(part.column("text"))
        halves = windows(words.hashes, half)
        found = []
        for k in range(part.num_rows):
            spans = _ranges(part.column("spans"), k)
            spans[:, 1] -= length - 1
            at = np.flatnonzero(_covered(spans, int(words.first[k + 1] - words.first[k])))
            found.append((np.full(len(at), k), at, at + words.first[k]))
        owner, start, place = (np.concatenate(x) for x in zip(*found))
        yield pa.record_batch(
            [
                part.column("doc_id").take(pa.array(owner)),
                part.column("copy").take(pa.array(owner)),
                pa.array(start.astype(np.int32)),
                pa.array(halves[place].view(np.int64)),
                pa.array(halves[place + length - half].view(np.int64)),
            ],
            ["doc_id", "copy", "start", "left", "right"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "text")):
        words = Words(part.column("text"))
        texts, totals, removed = part.column("text").to_pylist(), np.diff(words.first), []
        base = 0
        for k, text in enumerate(texts):
            spans = _ranges(part.column("spans"), k)
            gone = _covered(spans, int(totals[k]))
            removed.append(int(gone.sum()))
            raw = text.encode() if text else b""
            if removed[-1]:
                # A word goes with the white space behind it.
                begins = words.starts[words.first[k] : words.first[k + 1]] - base
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                places = np.r_[begins, len(raw)][edges]
                kept = np.r_[0, places, len(raw)].reshape(-1, 2)
                texts[k] = b"".join(raw[a:b] for a, b in kept.tolist()).decode()
            base += len(raw)
        yield pa.record_batch(
            [part.column("row"), pa.array(texts, pa.string()), pa.array(totals.astype(np.int64)), pa.array(removed, pa.int64())],
            ["row", "text", "n_words", "n_removed"],
        )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The word ranges of docs (doc_id, copy, text) whose windows start in an earlier document.

    Returns doc_id, copy and spans, an array of (start, stop), for documents that have any.
    """
    stretches = map_texts(docs, partial(_stretches, length=length), _STRETCH)
    shared = (
        stretches.groupBy("run")
        .agg(
            F.min("doc_id").alias("earliest"),
            F.max("doc_id").alias("latest"),
            (F.min("content") != F.max("content")).alias("differs"),
        )
        .where("earliest < latest")
        .drop("latest")
    )
    met = stored(stretches.join(shared, "run").where("differs or doc_id > earliest").drop("run", "content"), "stretches")
    span = F.struct("start", "stop")
    edges = met.where("differs").groupBy("doc_id", "copy").agg(F.collect_set(span).alias("spans"))
    full = stored(map_texts(docs.join(edges, ["doc_id", "copy"]), partial(_full_windows, length=length), _WINDOW), "windows")
    first = full.groupBy("left", "right").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    later = full.join(first.where("earliest < latest"), ["left", "right"]).where("doc_id > earliest")
    return (
        met.where("not differs")
        .select("doc_id", "copy", "start", "stop")
        .unionByName(later.select("doc_id", "copy", "start", (F.col("start") + length).alias("stop")))
        .groupBy("doc_id", "copy")
        .agg(F.collect_set(span).alias("spans"))
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """docs with the words removed that lie in a window which an earlier document has too.

    docs needs doc_id and text; all its columns are kept, text holds what is
    left, and n_words and n_removed count the words before and the removed ones
    (columns of these names are replaced). Earlier means a smaller doc_id.
    Windows are judged on the texts as given. Rows without a doc_id keep their
    text and take nothing from others; rows that repeat a doc_id are not earlier
    than each other; a null text stays null and has no words.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    spans = repeated_spans(keyed.where("doc_id is not null and text is not null"), length)
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select("text", F.xxhash64("text").alias("copy"), "doc_id", F.struct(*rest).alias("row"))
    joined = rows.join(spans, ["doc_id", "copy"], "left").select("row", "text", "spans")
    schema = joined.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    cut = map_texts(joined, _cut, schema)
    columns = [F.col(f"row.`{c}`").alias(c) if c in rest else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*columns, "n_words", "n_removed")
