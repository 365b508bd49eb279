"""Benchmark questions inside documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, units behind a number, and names
(capitalised words inside a sentence) become placeholders, all other words lose
case and punctuation. Windows of a template that also occur in an item's
template are joined by hash. Names must then be exchanged consistently: one name
for one name throughout the passage. Otherwise the passage only looks alike.
Numbers and units change each on their own, as equal ones need not belong together.

Items that are too short for a window, or have too many placeholders in each, are
looked for word by word: in exact windows, of all their words if they are short.

A bitmap of fixed size tells tasks which windows cannot be in any item, so that
hardly more than true matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts
from .words import LOWER, Words, slices, windows

WINDOW = 8
#: Words of a window that must not be placeholders, and the part of an item's windows that makes a leak.
LITERAL, COVERED = 4, 0.5
BITS = 1 << 24
UNITS = "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hours days years percent usd eur dollars euros"

_GAPS = np.ones(256, bool)
_GAPS[48:58] = _GAPS[65:91] = _GAPS[97:123] = _GAPS[128:] = False
_ENDS = np.zeros(256, np.int64)
_ENDS[[ord(c) for c in ".!?:;\n\"|"]] = 1
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
_WINDOW = "id long, place int, window long, slots array<long>, exact int"


def _lower(data: np.ndarray) -> np.ndarray:
    """Text bytes with A-Z and the accented capitals of Western Europe in lower case."""
    low = LOWER[data]
    at = np.flatnonzero(data[:-1] == 0xC3) + 1
    low[at[(data[at] <= 0x9E) & (data[at] != 0x97)]] += 0x20
    return low


def template(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, hashed in lower case, their template, and which of them are placeholders."""
    words = Words(texts, gaps=_GAPS)
    data, starts, ends = words.data, words.starts, words.ends
    words.hashes = words.hashed(_lower(data))
    out = words.hashes.copy()
    if not len(out):
        return words, out, np.zeros(0, bool)
    head, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    stops = np.r_[0, np.cumsum(_ENDS[data])]
    begins = np.r_[True, stops[starts[1:]] > stops[ends[:-1]]]
    begins[words.first[:-1][words.first[:-1] < len(out)]] = True
    upper = lambda a, b: (a >= 65) & (a <= 90) | (a == 0xC3) & (b >= 0x80) & (b <= 0x9E)
    # Single capitals and words in capitals are no names: whole passages may be set in capitals.
    size = np.where(head == 0xC3, 2, 1)
    shouted = upper(data[ends - 1], 0) | upper(data[np.maximum(ends - 2, 0)], data[ends - 1]) & (data[ends - 1] >= 128) | (ends - starts <= size)
    number = (head >= 48) & (head <= 57)
    name = upper(head, second) & ~begins & ~shouted
    unit = np.isin(out, Words(pa.array([UNITS]), gaps=_GAPS).hashes) & np.r_[False, number[:-1]]
    for which, mark in ((number, NUMBER), (name, NAME), (unit, UNIT)):
        out[which] = mark
    return words, out, number | name | unit


def _windows(batches: Iterator[pa.RecordBatch], wanted=None) -> Iterator[pa.RecordBatch]:
    """Windows of templates, and exact ones: of wanted lengths, or else of the texts that have no others."""
    bits, lengths = wanted.value if wanted else (None, range(1, WINDOW + 1))
    for part in (s for b in batches for s in slices(b, "text")):
        words, marks, slot = template(part.column("text").cast(pa.string()))
        count = np.diff(words.first)
        row = np.repeat(np.arange(part.num_rows), count)

        def chosen(found: np.ndarray, length: int, good) -> np.ndarray:
            good = good & (row[: len(found)] == row[length - 1 :][: len(found)])
            return np.flatnonzero(good & bits[(found % np.uint64(BITS)).astype(np.int64)] if bits is not None else good)

        def rows(at: np.ndarray, found: np.ndarray, values: np.ndarray, exact: int) -> pa.RecordBatch:
            return pa.record_batch(
                [
                    part.column("id").take(pa.array(row[at])),
                    pa.array((at - words.first[row[at]]).astype(np.int32)),
                    pa.array(found[at].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * values.shape[1], values.ravel()),
                    pa.array(np.full(len(at), exact, np.int32)),
                ],
                ["id", "place", "window", "slots", "exact"],
            )

        found = windows(marks, WINDOW)
        slots = np.r_[0, np.cumsum(slot)]
        at = chosen(found, WINDOW, slots[WINDOW:] - slots[:-WINDOW] <= WINDOW - LITERAL if len(found) else np.zeros(0, bool))
        # The last two bits tell names (1) from numbers and units (2).
        kind = np.where(marks == NAME, np.uint64(1), np.uint64(2))
        values = np.where(slot, words.hashes & ~np.uint64(3) | kind, np.uint64(0))[at[:, None] + np.arange(WINDOW)].view(np.int64) if len(at) else np.zeros((0, WINDOW), np.int64)
        yield rows(at, found, values, 0)
        without = np.bincount(row[at], minlength=part.num_rows) == 0
        for length in lengths:
            found = windows(words.hashes, length) ^ np.uint64(length)
            at = chosen(found, length, True if wanted else (without & (np.minimum(count, WINDOW) == length))[row[: len(found)]])
            if len(at):
                yield rows(at, found, np.zeros((len(at), 0), np.int64), length)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id where a text of docs holds most of an item's text.

    docs has doc_id and text, items has item_id and text. Returns also covered,
    the part of the item's windows that the document has, and changed, whether
    numbers, names or units were exchanged. Items of fewer than WINDOW words, or
    hardly any but numbers, units and names, are found with the same words only;
    exact is their length in words, and 0 for others. Very short ones prove little.
    Texts without words and null texts or ids match nothing; repeated rows count once.
    """
    context = docs.sparkSession.sparkContext
    asked = map_texts(items.select(F.col("item_id").alias("id"), "text").dropna(), _windows, _WINDOW).dropDuplicates(["id", "place", "window"])
    bits = np.zeros(BITS, bool)
    marked = asked.select(F.pmod(F.col("window"), F.lit(BITS)).cast("int").alias("bit")).distinct().toPandas()["bit"]
    bits[marked.to_numpy(np.int64)] = True
    sent = context.broadcast((bits, [r["exact"] for r in asked.where("exact > 0").select("exact").distinct().collect()]))
    there = map_texts(docs.select(F.col("doc_id").alias("id"), "text").dropna(), lambda b: _windows(b, sent), _WINDOW).drop("exact")
    size = asked.groupBy("id").agg(F.count_distinct("place").alias("size"))
    item = asked.join(size, "id").select("window", F.col("id").alias("item_id"), F.col("place").alias("at"), F.col("slots").alias("asked"), "size", "exact")
    met = there.withColumnRenamed("id", "doc_id").join(item, "window")
    pairs = F.filter(F.arrays_zip("slots", "asked"), lambda x: x["slots"] != 0)
    # A passage is read along one diagonal: place in the document less place in the item.
    along = met.groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"), F.first("size").alias("size"), F.first("exact").alias("exact")
    )
    names = F.filter("pairs", lambda x: x["slots"].bitwiseAND(1) == 1)
    kinds = lambda side: F.size(F.array_distinct(F.transform(names, lambda x: x[side])))
    consistent = (kinds("slots") == F.size(names)) & (kinds("asked") == F.size(names))
    changed = F.exists("pairs", lambda x: x["slots"] != x["asked"])
    passages = along.where(consistent).select("doc_id", "item_id", "places", "size", "exact", changed.alias("changed"))
    found = passages.groupBy("doc_id", "item_id").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("size")).alias("covered"), F.max("changed").alias("changed"), F.max("exact").alias("exact")
    )
    return found.where(F.col("covered") >= COVERED)
