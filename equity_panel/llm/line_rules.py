"""Quality rules for texts, with the lines that many documents of one host share.

Every text is measured by itself: words, symbols, repeated lines and phrases.
Lines are then compared across documents. A line counts by its words, without
case, spacing or the value of its digits, so that "Page 7 of 12" is the same
line everywhere. If more than PERCENT of a host's different texts have a line, and
LEAST of them at least, it is part of the site and not of the text: it goes, and
a document that loses more than half of its words is rejected.

Only hashes of lines are compared. The lines above the limits are stored, so that
Spark knows their size when it chooses how to look them up, and texts are never
shuffled to judge them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import LOWER, SPACE, WORD_BASE, Words, mix, powers, slices, windows

#: A line above both limits is not a document's own: its part of the host's texts in percent, and their number.
PERCENT, LEAST = 1, 20
#: Fewer words, or a larger part of them in repeated phrases (in percent), fail a document by itself.
SHORTEST, REPEATED = 50, 50
PHRASE = 3

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
#: Bytes as they count in a compared line.
PLAIN = LOWER.copy()
PLAIN[48:58] = 48

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_LINE = pa.struct([("number", pa.int32()), ("words", pa.int32()), ("line", pa.int64())])
_MEASURED = "doc_id long, copy long, host string, body long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", lines array<struct<number:int,words:int,line:long>>"


def _alike(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: how often its row has it, and whether this is the first time."""
    _, first, back, count = np.unique(mix(keys + rows.astype(np.uint64) * WORD_BASE), return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(keys), bool)
    new[first] = True
    return count[back], new


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(part: pa.RecordBatch) -> list:
    """The counts of each text of a slice, and its lines that have words."""
    texts = part.column("text")
    words, lines = Words(texts), Words(texts, gaps=NEWLINE)
    data, rows = words.data, np.arange(part.num_rows)
    bounds = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))]
    chars = _per_row(~SPACE[data] & (data & 0xC0 != 0x80), bounds)

    covered = np.zeros(len(words.starts) + 1, np.int64)
    owner = np.repeat(rows, np.diff(words.first))
    phrases = windows(words.hashes, PHRASE)
    at = np.flatnonzero(owner[: len(phrases)] == owner[PHRASE - 1 :]) if len(phrases) else np.zeros(0, np.int64)
    at = at[_alike(phrases[at], owner[at])[0] > 1]
    np.add.at(covered, at, 1)
    np.add.at(covered, at + PHRASE, -1)
    repeats = _per_row(np.cumsum(covered)[:-1] > 0, words.first)

    begin, end = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    used = end > begin
    owner = np.repeat(rows, np.diff(lines.first))
    again = np.zeros(len(owner), bool)
    again[used] = ~_alike(lines.hashes[used], owner[used])[1]
    count = len(words.starts)
    up, down = powers(WORD_BASE, count + 1), powers(np.uint64(pow(int(WORD_BASE), -1, 1 << 64)), count + 1)
    total = np.zeros(count + 1, np.uint64)
    np.cumsum(words.hashed(PLAIN[data]) * up[:count], out=total[1:])
    plain = mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))

    number = np.arange(len(owner)) - lines.first[owner]
    fields = [number.astype(np.int32), (end - begin).astype(np.int32), plain.view(np.int64)]
    kept = pa.StructArray.from_arrays([pa.array(f[used]) for f in fields], fields=list(_LINE))
    edges = np.r_[0, np.cumsum(_per_row(used, lines.first))].astype(np.int32)
    counts = [np.diff(words.first), chars, _per_row(SYMBOL[data], bounds), _per_row(again, lines.first), repeats]
    return [*(pa.array(c.astype(np.int64)) for c in counts), pa.ListArray.from_arrays(pa.array(edges), kept)]


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "copy", "host", "body"]
    for part in (s for b in batches for s in slices(b, "text")):
        yield pa.record_batch([*map(part.column, names), *_measure(part)], [*names, *_COUNTS, "lines"])


def common_lines(measured: DataFrame, percent: int = PERCENT, least: int = LEAST) -> DataFrame:
    """host and line of the lines that too many of a host's different texts have."""
    texts = measured.groupBy("host").agg(F.count_distinct("body").alias("texts"))
    seen = measured.select("host", "body", F.explode("lines.line").alias("line")).distinct().groupBy("host", "line").count()
    above = seen.where(F.col("count") >= least).join(texts, "host")
    return above.where(F.col("count") * 100 > F.col("texts") * percent).select("host", "line")


def _keyed(docs: DataFrame, host: str) -> DataFrame:
    name = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    return docs.select("doc_id", F.xxhash64("text", host).alias("copy"), name, F.xxhash64("text").alias("body"), "text")


def line_verdicts(docs: DataFrame, host: str = "source", percent: int = PERCENT, least: int = LEAST) -> DataFrame:
    """One row for each row of docs (doc_id, text and the column named by host) with its measures.

    Returns doc_id, copy (a hash that tells rows of one doc_id apart), n_words,
    word_chars (their code points), n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (words in phrases of three that the text has
    twice or more), base_failed (too short, or half of it repeated), n_common_words
    (words in lines that too many texts of the host have), common (the numbers of
    these lines among those that are not empty, from 0) and kept.

    Null and empty texts have no words and fail. Copies of a text count once for
    its lines. Rows without a host share one. Rows that repeat get equal results.
    """
    measured = stored(_keyed(docs, host).mapInArrow(_measures, _MEASURED), "measured")
    common = stored(common_lines(measured, percent, least), "lines")
    each = measured.select("doc_id", "copy", "host", F.explode("lines").alias("at")).distinct().select("doc_id", "copy", "host", "at.*")
    lost = each.join(common, ["host", "line"]).groupBy("doc_id", "copy").agg(F.sum("words").alias("n_common_words"), F.collect_list("number").alias("common"))
    one, other = measured.alias("one"), lost.alias("other")
    same = F.col("one.doc_id").eqNullSafe(F.col("other.doc_id")) & (F.col("one.copy") == F.col("other.copy"))
    failed = (F.col("n_words") < SHORTEST) | (100 * F.col("n_repeat_words") > REPEATED * F.col("n_words"))
    gone = F.coalesce("n_common_words", F.lit(0))
    return one.join(other, same, "left").select(
        "one.doc_id",
        "one.copy",
        *_COUNTS,
        failed.alias("base_failed"),
        gone.alias("n_common_words"),
        F.coalesce("common", F.array().cast("array<int>")).alias("common"),
        (~failed & (2 * gone <= F.col("n_words"))).alias("kept"),
    )


def without_common_lines(docs: DataFrame, host: str = "source", percent: int = PERCENT, least: int = LEAST) -> DataFrame:
    """The rows of docs that line_verdicts keeps, without the lines that are common on their host.

    All columns are kept. Other lines, and empty ones, stay as they are.
    """
    found = line_verdicts(docs, host, percent, least).where("kept").select(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), "common").distinct()
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text", host) == F.col("_copy")))
    lines = F.split("text", "\n")
    # Empty lines have no number of their own.
    numbers = F.aggregate(lines, F.array(F.lit(-1)), lambda seen, x: F.concat(seen, F.array(F.element_at(seen, -1) + (x != "").cast("int"))))
    rest = F.filter(F.arrays_zip(lines.alias("line"), F.slice(numbers, 2, F.size(lines)).alias("number")), lambda x: (x["line"] == "") | ~F.array_contains("common", x["number"]))
    text = F.when(F.size("common") > 0, F.array_join(F.transform(rest, lambda x: x["line"]), "\n")).otherwise(F.col("text"))
    return joined.select([text.alias("text") if c == "text" else F.col(c) for c in docs.columns])
