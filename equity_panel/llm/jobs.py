"""Every corpus operation as a function of (spark, folder) over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import languages, toxicity
from .articles import with_article_text
from .benchmarks import benchmark_leaks
from .collocations import collocations
from .licences import licence_notices
from .line_rules import line_verdicts
from .near_duplicates import near_duplicates
from .neighbours import nearest, scaled
from .packing import LENGTH, packed
from .passages import without_repeats
from .resampling import resampled
from .tables import read_table
from .tokens import with_token_counts
from .toxicity import held_out


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.where(~held_out("doc_id")), read_table(spark, folder, "labels"))
    scored = toxicity.toxic_passages(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.fit(docs.where(~held_out("doc_id")))
    found = languages.with_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "shares")


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers and names."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = with_article_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return licence_notices(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("copy", "group")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word windows that an earlier document has."""
    cut = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings with the largest inner product with every twentieth one."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return nearest(rows.where("vec_id % 20 = 0"), rows)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds one training sequence."""
    counted = with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > LENGTH).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences, with a checksum of its ids."""
    pieces = packed(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, and whether it is kept once its site's common lines are gone."""
    found = line_verdicts(read_table(spark, folder, "documents"))
    return found.drop("copy", "common")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that they read like the benchmark texts."""
    drawn = resampled(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
