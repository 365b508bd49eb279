"""Groups of documents whose sets of five-word shingles are alike.

Two sets with a Jaccard similarity of t or more differ in few elements: in at
most n (1 - t) / t, where n is the size of either. Each set is dealt into parts
by a hash of its elements, and every part is reduced to the exclusive or of its
elements' hashes. Changing one element changes one part, so the number of parts
in which two such sketches differ is a lower bound of the number of elements in
which the sets differ. Hence similar sets agree in all but d = n (1 - t) / t
parts, and of any d + 1 parts taken by one common order they share one.

* The number of parts depends on a size band (sizes from one power of four to
  the next); a set near the lower edge of its band also takes part in the next
  lower one, where smaller partners lie.
* The order puts rare parts first, and those last that consist of shingles which
  many documents have, such as a shared notice. That keeps unrelated documents
  apart, and has no influence on the result. Shingles are counted in a fixed part
  of all documents, so that groups of unrelated documents do not grow with their
  number.
* Texts with equal sets are one class and take part once.
* Within a group of classes that share a part, the first is compared with all
  others, and linked ones need no further comparison. Only groups that are not
  yet connected go on, with LEADING times as many leading members each time.

A pair within such a group goes on only if short bit sketches of both whole sets,
made in the same way, differ in few enough bits. It is then verified on the
shingles of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .tables import discard, map_texts, split_by_keys, stored
from .words import Words, mix, slices, windows

SHINGLE = 5
PERCENT = 80
#: Documents looked at for common shingles: this part of them, and SAMPLE at least. COMMON of these must share one.
LOOKED_AT, SAMPLE, COMMON = 1 / 16, 4000, 4
#: Places of the table that tells how common a shingle is; those that share one count as equally common.
SPOTS = 1 << 22
#: How many times more members of a group lead in the next comparison.
LEADING = 8
#: Numbers of 64 bits in the bit sketch of a whole set.
WIDTH = 64
#: Such numbers in the short sketch that travels with the parts.
SHORT = 8
#: Texts that are compared with one copy of another, about.
COMPARED = 256


def _sets(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row; a shorter text is one shingle."""
    words = Words(part.column("text"), lower=True)
    shingles = windows(words.hashes, SHINGLE)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= SHINGLE:
            yield np.unique(shingles[low : high - SHINGLE + 1])
        else:
            yield windows(words.hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def _class(shingles: np.ndarray) -> int:
    """One number for a set, or 0 if it is empty."""
    one = mix(np.array([np.bitwise_xor.reduce(shingles), np.sum(mix(shingles)), len(shingles)], np.uint64))
    return int(mix(one[:1] + np.uint64(3) * one[1:2] + np.uint64(5) * one[2:]).view(np.int64)[0]) if len(shingles) else 0


def _bits(shingles: np.ndarray) -> np.ndarray:
    """One bit for each hash value, flipped by every shingle that has it."""
    flips = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * WIDTH), minlength=64 * WIDTH) % 2
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "text")):
        found = [(len(s), _class(s), _bits(s)) for s in _sets(part)]
        sizes, classes, bits = zip(*found)
        # Bits folded onto each other are the bits of fewer hash values.
        short = [np.bitwise_xor.reduce(b.reshape(-1, SHORT), 0) for b in bits]
        edges = np.arange(len(found) + 1, dtype=np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(edges * width), pa.array(np.concatenate(b))) for width, b in ((WIDTH, bits), (SHORT, short))]
        columns = [part.column("doc_id"), part.column("copy"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), *lists]
        yield pa.record_batch(columns, ["doc_id", "copy", "n_shingles", "class", "bits", "short"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "text")):
        yield pa.record_batch([pa.array(np.concatenate(list(_sets(part))).view(np.int64))], ["shingle"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are alike. The text of left comes first, then that of each right."""
    first = np.zeros(0, np.uint64)
    for part in (s for b in batches for s in slices(b, "text")):
        found = []
        for left, right, shingles in zip(part.column("left").to_pylist(), part.column("right").to_pylist(), _sets(part)):
            if right is None:
                first = shingles
                continue
            shared = len(np.intersect1d(first, shingles, assume_unique=True))
            if 100 * shared >= percent * (len(first) + len(shingles) - shared):
                found.append((left, right))
        yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["left", "right"])


def _parts(shingles: np.ndarray, common: np.ndarray, band: int, percent: int) -> np.ndarray:
    """The parts by which a set is found in the band of sizes from band to 4 * band."""
    count = 2 * (4 * band * (100 - percent) // percent) + 1
    wanted = len(shingles) * (100 - percent) // percent + 1
    part = (shingles >> np.uint64(20)) % np.uint64(count)
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(part[order]) > 0])
    number = part[order][edges]
    token = mix(np.bitwise_xor.reduceat(shingles[order], edges) ^ mix(number + np.uint64(band << 32)))
    last = np.minimum.reduceat(common[order], edges)
    if len(token) < wanted:
        empty = np.setdiff1d(np.arange(count, dtype=np.uint64), number)
        token = np.r_[token, mix(mix(empty + np.uint64(band << 32)))]
        last = np.r_[last, np.full(len(empty), 255, np.uint8)]
    return token[np.lexsort((token, last))[:wanted]]


def _part_rows(batches: Iterator[pa.RecordBatch], percent: int, common) -> Iterator[pa.RecordBatch]:
    known, seen = common.value, set()
    for part in (s for b in batches for s in slices(b, "text")):
        tokens, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for shingles in _sets(part):
            if not len(shingles) or (name := _class(shingles)) in seen:
                continue
            seen.add(name)
            often = known[(shingles % np.uint64(SPOTS)).astype(np.int64)]
            band = 4 ** ((len(shingles).bit_length() - 1) // 2)
            tokens.append(_parts(shingles, often, band, percent))
            if band > 1 and -(-len(shingles) * percent // 100) < band:
                tokens.append(_parts(shingles, often, band // 4, percent))
            classes.append(np.full(sum(map(len, tokens)) - sum(map(len, classes)), name))
        yield pa.record_batch([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(classes))], ["part", "class"])


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """How common shingles are, by their hash modulo SPOTS: 0 if rare, and 1 more for each doubling of their number."""
    sample = docs.sample(min(1.0, max(LOOKED_AT, SAMPLE / max(1, docs.count()))), seed=1).select("text")
    often = map_texts(sample, _shingle_rows, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON)
    spots = often.groupBy(F.pmod("shingle", F.lit(SPOTS)).cast("int").alias("spot")).agg(F.max(F.log2("count")).cast("int").alias("level")).toPandas()
    levels = np.zeros(SPOTS, np.uint8)
    levels[spots["spot"].to_numpy(np.int64)] = spots["level"].to_numpy(np.int64)
    return levels


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (left, right) of classes whose sets are similar enough.

    Texts are compared, as they are smaller than their sets. Each left one is sent
    once for every COMPARED of its partners, which also splits up the largest groups.
    """
    ends = stored(classes.join(pairs.select(F.explode(F.array("left", "right")).alias("class")), "class", "left_semi").select("class", "one.*"), "ends")
    # Rows that repeat a doc_id and its text are compared as often, with equal results.
    wanted, _ = split_by_keys(docs, ends, ["doc_id", "copy"])
    texts = wanted.join(ends, ["doc_id", "copy"]).select("class", "text")
    chunks = pairs.groupBy("left").agg((F.count("*") / COMPARED).cast("int").alias("chunks"))
    dealt = pairs.join(chunks, "left").select("left", "right", F.pmod(F.xxhash64("right"), F.col("chunks") + 1).alias("chunk"))
    others = dealt.join(texts, F.col("right") == F.col("class")).select("left", "chunk", "right", "text")
    firsts = dealt.select("left", "chunk").distinct().join(texts, F.col("left") == F.col("class"))
    both = others.unionByName(firsts.select("left", "chunk", F.lit(None).cast("long").alias("right"), "text"))
    grouped = both.repartition("left", "chunk").sortWithinPartitions("left", "chunk", F.col("right").asc_nulls_first())
    return map_texts(grouped.select("left", "right", "text"), partial(_similar, percent=percent), "left long, right long")


def _may_be_alike(one: str, other: str, sketch: str, percent: int) -> Column:
    """Whether the sizes and sketches of two sets allow the wanted similarity."""
    sizes = [F.col(f"{name}.n_shingles") for name in (one, other)]
    flips = F.zip_with(f"{one}.{sketch}", f"{other}.{sketch}", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(flips, F.lit(0), lambda total, x: total + x)
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def _allowed(pairs: DataFrame, classes: DataFrame, sketch: str, percent: int) -> DataFrame:
    """The pairs (left, right) that the sketches of both classes do not rule out."""
    side = lambda name: classes.select(F.col("class").alias(name), F.struct("n_shingles", sketch).alias(f"{name}_set"))
    both = pairs.join(side("left"), "left").join(side("right"), "right")
    return both.where(_may_be_alike("left_set", "right_set", sketch, percent)).select("left", "right")


def _class_links(docs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links that connect all classes which chains of similar pairs connect."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_common_shingles(docs))
    parts = map_texts(docs.select("text"), partial(_part_rows, percent=percent, common=common), "part long, class long")
    group = Window.partitionBy("part")
    span = lambda column: [F.min(column).over(group).alias("low"), F.max(column).over(group).alias("high")]
    shared = parts.select("*", *span("class"), F.dense_rank().over(group.orderBy("class")).alias("place")).where("low < high")
    todo = stored(shared.select("part", "class", "place", "low").distinct(), "parts")
    own = [F.min(F.struct("doc_id", "copy")).alias("one"), *(F.first(c).alias(c) for c in ("n_shingles", "bits", "short"))]
    classes = stored(rows.join(todo.select("class").distinct(), "class", "left_semi").groupBy("class").agg(*own), "classes")
    # The first comparison needs no join: every member of a group meets the first one.
    pairs = todo.where("low < class").select(F.col("low").alias("left"), F.col("class").alias("right")).distinct()
    pairs = _allowed(pairs, classes, "short", percent)
    links, first, last = spark.createDataFrame([], "left long, right long"), 0, 1
    while True:
        # Stored, so that Spark knows their number when it chooses how to look up sketches and texts.
        candidates = stored(pairs, "candidates")
        pairs = stored(_allowed(candidates, classes, "bits", percent), "pairs")
        before, links = links, stored(links.unionByName(_links(pairs, classes, docs, percent)), "links")
        found = components(links).withColumnRenamed("node", "class")
        rest = todo.where(F.col("place") > last).select("part", "class", "place").join(found, "class", "left")
        rest = rest.withColumn("component", F.coalesce("component", "class"))
        rest = rest.select("*", *span("component")).where("low < high").drop("low", "high")
        old, todo = todo, stored(rest.join(classes.select("class", "n_shingles", "short"), "class"), "parts")
        for copy in (old, candidates, pairs, *[before] * (first > 0)):
            discard(copy)
        if todo.isEmpty():
            return found.withColumnRenamed("class", "node")
        first, last = last, last + (last - first) * LEADING
        one, other = todo.where(F.col("place") <= last).alias("one"), todo.alias("other")
        apart = (F.col("one.part") == F.col("other.part")) & (F.col("one.place") < F.col("other.place")) & (F.col("one.component") != F.col("other.component"))
        pairs = one.join(other, apart & _may_be_alike("one", "other", "short", percent)).select(F.col("one.class").alias("left"), F.col("other.class").alias("right")).distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each row of docs (doc_id, text) with the group of near duplicates it is in.

    Returns doc_id, n_shingles (distinct five-word shingles, A-Z in lower case),
    component_id, the smallest doc_id that links of at least percent similarity
    reach from it, copy, the text's xxhash64, and group, which tells groups apart
    even if different texts share a doc_id, and is null outside of any. A text of one to four words is one shingle; a
    text without words, or null, has none and is its own group, as is every row
    without a doc_id. Rows that repeat a doc_id are returned as often. Only what
    is connected is computed: pairs inside a group are not all compared, so there
    is no list of similar pairs and no count of a document's links.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    rows = stored(map_texts(docs, _summaries, "doc_id long, copy long, n_shingles long, class long, bits array<long>, short array<long>"), "summaries")
    valid = rows.where("doc_id is not null and n_shingles > 0")
    found = _class_links(docs.where("doc_id is not null"), valid, percent)
    first = valid.groupBy("class").agg(F.min("doc_id").alias("first")).join(found.withColumnRenamed("node", "class"), "class", "left")
    first = first.withColumn("component", F.coalesce("component", "class"))
    least = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(least, "component").select("class", "component", "component_id")
    out = rows.join(named, "class", "left")
    used = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    least = F.when(F.col("doc_id").isNotNull(), F.coalesce(F.when(used, F.col("component_id")), "doc_id"))
    return out.select("doc_id", "n_shingles", least.alias("component_id"), "copy", F.when(used, F.col("component")).alias("group"))
