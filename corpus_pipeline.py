"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last
return documents: rejected languages, near duplicates but one, repeated passages
and leaked benchmark items go, and the rest is packed. Every stage's result is
written before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_panel.llm import languages
from equity_panel.llm.benchmarks import benchmark_leaks
from equity_panel.llm.near_duplicates import near_duplicates
from equity_panel.llm.packing import packed
from equity_panel.llm.passages import without_repeats
from equity_panel.llm.tables import discard, read_table, split_by_keys, stored

#: The least part of a document's words that its language must have.
LEAST_SHARE = 0.3
#: The least part of a document's groups of letters that must be usual in its language.
LEAST_FAMILIAR = 0.5

#: Words of a benchmark item that prove a leak where all of them must be the same.
LEAST_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters, those of which no language has LEAST_SHARE, and those in a language that was never learned."""
    found = languages.with_languages(docs.withColumnRenamed("score", "_score") if "score" in docs.columns else docs, languages.fit(docs))
    kept = found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_SHARE) & (F.col("familiar") >= LEAST_FAMILIAR))
    return kept.select([F.col("_score").alias("score") if c == "score" and "_score" in found.columns else F.col(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates, and one of equal rows."""
    groups = stored(near_duplicates(docs).where("group is not null"), "groups")
    row = F.struct("doc_id", "copy")
    first = groups.groupBy("group").agg(F.min(row).alias("first"))
    others = groups.join(first, "group").where(row != F.col("first")).select("doc_id", "copy").distinct()
    equal = groups.groupBy("doc_id", "copy").count().where("count > 1").select("doc_id", "copy")
    keyed = docs.withColumn("copy", F.xxhash64("text"))
    copies = stored(others.union(equal).distinct(), "copies")
    # Most texts are surely no copies and stay where they are.
    possible, clear = split_by_keys(keyed, copies, ["doc_id", "copy"])
    single = clear.unionByName(possible.join(copies, ["doc_id", "copy"], "left_anti"))
    repeated = possible.join(stored(equal.subtract(others), "equal"), ["doc_id", "copy"], "left_semi").dropDuplicates(["doc_id", "copy"])
    return single.unionByName(repeated).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of fifty words or more that an earlier document has; empty remains go."""
    cut = without_repeats(docs)
    left = cut.where("n_removed = 0 or n_removed < n_words")
    length = F.char_length("text").cast("long")
    return left.select([F.when(F.col("n_removed") > 0, length).otherwise(F.col(c)).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item; a short one may stand in any text and proves nothing."""
    # Different texts may share a doc_id; only those with an item go.
    row = F.xxhash64("doc_id", "text")
    leaks = benchmark_leaks(docs.withColumn("doc_id", row), read_table(spark, folder, "benchmark")).where((F.col("exact") == 0) | (F.col("exact") >= LEAST_WORDS))
    leaks = leaks.select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(leaks, row == F.col("_row"), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of equal length that mix the sources evenly."""
    return packed(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, folder), name.replace(" ", "-"))
        discard(before)
    return docs
