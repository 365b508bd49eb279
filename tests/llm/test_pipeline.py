"""Every stage of the corpus pipeline on rows that the tests make up, and the whole of it on a small folder."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from equity_panel.llm import tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long, group string"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "is", "in", "to", "that", "was"]) + rng.choice(["", "re", "ing", "ed"]) + str(rng.randrange(100)) for _ in range(count))


def table(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", None if t is None else len(t), "g") for i, t in texts], DOCS)


def test_one_document_of_each_group_stays_also_where_ids_repeat(spark):
    long, own = words(1, 200), words(2, 200)
    # Document 3 has two texts, one of them a near copy; document 4 is there twice; two different texts share the id 7.
    rows = [(1, long), (3, long + " end"), (3, own), (4, words(3, 80)), (4, words(3, 80)), (5, None), (6, ""), (7, words(4, 60)), (7, words(5, 60)), (None, long)]
    kept = pipeline.keep_one_of_each(spark, table(spark, rows), "")
    assert kept.columns == table(spark, []).columns
    wanted = [(1, long), (3, own), (4, words(3, 80)), (5, None), (6, ""), (7, words(4, 60)), (7, words(5, 60)), (None, long)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(wanted, key=str)


def test_repeated_passages_are_cut(spark):
    shared = words(6, 60)
    kept = pipeline.cut_repeats(spark, table(spark, [(1, shared), (2, "before it " + shared + " after it"), (3, shared), (4, None)]), "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in kept} == {1: (shared, len(shared)), 2: ("before it after it", 18), 4: (None, None)}


def test_long_texts_go_to_workers_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pipeline.cut_repeats(spark, table(spark, [(1, words(8, 60))]), "").collect()
    long = spark.range(0, 40, numPartitions=1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    sizes = long.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches), "size long").collect()
    assert sum(r["size"] for r in sizes) >= 20_000_000 and max(r["size"] for r in sizes) < 4_000_000


@pytest.fixture
def folder(spark, tmp_path):
    # A made-up benchmark; its second item stands in many texts.
    items = [(1, "Yesterday the farmer sold twelve kilos of apples to his friend and kept three of them"), (2, "Yes.")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, words(10 + k, 150)) for k in range(20)] + [(50, words(50, 40) + " " + items[0][1]), (51, "yes " + words(51, 90)), (52, words(10, 150)), (53, None), (51, items[0][1])]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_only_texts_with_a_whole_item_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.drop_leaks(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 51, 52, 53] and kept.columns == docs.columns


def test_the_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {*range(20), 51}
    assert all(sum(r.length for r in pieces if r.doc_id == i) == next(r.doc_tokens for r in pieces if r.doc_id == i) for i in range(20))


def test_stages_take_empty_tables(spark, folder):
    for name, stage in pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).count() == 0, name


def test_rows_are_split_by_keys_without_losing_any(spark, monkeypatch):
    monkeypatch.setattr(tables, "MARKS", 4)
    rows = spark.createDataFrame([(i if i % 50 else None, str(i % 7)) for i in range(1000)], "doc_id long, text string")
    keys = rows.where("doc_id % 9 = 0 or doc_id is null")
    possible, clear = tables.split_by_keys(rows, keys, ["doc_id", "text"])
    assert possible.columns == clear.columns == rows.columns
    both = sorted(possible.union(clear).collect(), key=str)
    assert both == sorted(rows.collect(), key=str)
    assert clear.count() > 0 and clear.where("doc_id % 9 = 0 or doc_id is null").isEmpty()
    assert tables.split_by_keys(rows, keys.limit(0), ["doc_id", "text"])[1].count() == 1000
