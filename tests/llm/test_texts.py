"""Corpus operations on texts that the tests make up, against plain versions of them."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from equity_panel.llm import benchmarks, languages, near_duplicates as alike, toxicity
from equity_panel.llm.articles import Page, with_article_text
from equity_panel.llm.benchmarks import benchmark_leaks
from equity_panel.llm.components import components
from equity_panel.llm.licences import licence_notices
from equity_panel.llm.near_duplicates import near_duplicates
from equity_panel.llm.neighbours import nearest
from equity_panel.llm.packing import packed
from equity_panel.llm.passages import without_repeats
from equity_panel.llm.tokens import tokenizer_text, with_token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, row string"


def made_up_documents() -> list[tuple]:
    """Random words with copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(7)
    words = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]
    texts, shared = [], words(70)
    for k in range(40):
        text = words(rng.choice([1, 3, 5, 20, 120, 300]))
        if k % 3 == 0:
            text[len(text) // 2 : len(text) // 2] = shared
        texts.append(text)
    for k in range(0, 40, 2):
        copy = list(texts[k])
        for _ in range(rng.randrange(1 + len(copy) // 25)):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append(copy)
    rows = [(k, "\t ".join(t) if k % 7 == 0 else " ".join(t), f"s{k % 3}", "r") for k, t in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "s1", "r"), (102, " \n\t", "s1", "r"), (103, "same " * 200, "s1", "r"), (104, "Same " * 150, "s1", "r")]
    return rows + [rows[5], (None, rows[0][1], "s0", "r")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), DOCS).repartition(3)


def test_repeated_passages_equal_a_plain_search(spark, documents):
    rows = made_up_documents()
    first: dict[tuple, int] = {}
    cut = lambda words: [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
    for doc_id, text, *_ in rows:
        for window in cut(WORD.findall(text or "")) if doc_id is not None else ():
            first[window] = min(first.get(window, doc_id), doc_id)
    wanted = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k, window in enumerate(cut(words) if doc_id is not None else ()):
            if first[window] < doc_id:
                gone.update(range(k, k + 50))
        wanted.append((doc_id, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    found = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in without_repeats(documents).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert sum(r[2] for r in found) > 1000


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents):
    rows = [r for r in made_up_documents() if r[0] is not None]
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()]
    assert sorted(r for r in found if r[0] is not None) == sorted((k, len(sets[k]), group[k]) for k, *_ in rows)
    assert len(set(group.values())) < len(group)
    assert [r[2] for r in found if r[0] is None] == [None]


def test_a_notice_in_few_of_many_documents_is_no_part_of_theirs_that_is_compared(spark, monkeypatch):
    monkeypatch.setattr(alike, "SAMPLE", 100)
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    notices = [words(30) for _ in range(20)]
    docs = spark.createDataFrame([(" ".join(words(60) + notices[k % 20]),) for k in range(3200)], "text string")
    common = spark.sparkContext.broadcast(alike._common_shingles(docs))
    parts = docs.mapInArrow(partial(alike._part_rows, percent=80, common=common), "part long, class long")
    # Each notice is in 160 documents.
    assert parts.groupBy("part").count().agg(F.max("count")).first()[0] < 16


def test_memory_for_benchmark_windows_does_not_grow_with_the_batch():
    text = " ".join(f"word{k % 977}" for k in range(250))
    batch = pa.record_batch([pa.array(range(4000)), pa.array([text] * 4000)], ["id", "text"])
    sent = type("Sent", (), {"value": (np.zeros(benchmarks.BITS, bool), [1, 5])})
    tracemalloc.start()
    for _ in benchmarks._windows(iter([batch]), sent):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "left long, right long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}


def test_token_counts_and_packing_equal_the_tokenizer(spark):
    texts = ["It's 12 o'clock, DON'T   wait!", "İstanbul ΣΑΣ", "a<|endoftext|>b", "x\x1cy", "é ½ 日本語 😀😀", "", None, "word " * 5000]
    docs = spark.createDataFrame([(k, t, "ab"[k % 2]) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    plain = Tokenizer.from_str(tokenizer_text())
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {r.doc_id: r.n_tokens for r in with_token_counts(docs).collect()} == {k: len(x) for k, x in enumerate(ids)}
    pieces = sorted(packed(docs.coalesce(1)).collect(), key=lambda r: (r.doc_id, r.start))
    whole = {k: b"".join(r.ids for r in pieces if r.doc_id == k) for k in range(len(texts))}
    assert whole == {k: np.array([*x, 1], "<u4").tobytes() for k, x in enumerate(ids)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (s, offset, length), (t, after, _) in zip(places, places[1:]):
        assert after == (offset + length if s == t else 0) and (s == t or offset + length == 2048)


@pytest.mark.parametrize("count", [2000, 30000])
def test_packing_keeps_the_mixture(spark, count):
    # The larger table has more tokens than a task holds at once.
    rows = [(k, "one two three four " * 20, "big" if k % 4 else "small") for k in range(count)]
    docs = spark.createDataFrame(sorted(rows, key=lambda r: r[2]), "doc_id long, text string, source string").coalesce(1)
    small = Counter()
    for r in packed(docs).collect():
        small[r.sequence_id] += r.length * (r.doc_id % 4 == 0)
    full = [small[s] for s in sorted(small)[:-1]]
    assert all(abs(n / 2048 - 0.25) < 0.06 for n in full)


def test_packing_owes_across_tasks(spark):
    # More tokens than one task packs in one go, dealt unevenly: most parts of the table have one source only.
    rows = [(k, "one two three four " * 20, "abc"[min(2, k // 10000)]) for k in range(40000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(8, "doc_id")
    for shares, part in ((None, 0.25), ({"a": 0.6, "b": 0.2}, 0.6)):
        pieces = packed(docs, shares=shares).select("doc_id", "length", "sequence_id", "offset").collect()
        filled, given = Counter(), Counter()
        for r in pieces:
            filled[r.sequence_id] += r.length
            given[r.sequence_id] += r.length * (r.doc_id < 10000)
        last = max(filled)
        assert sorted(filled) == list(range(last + 1)) and all(filled[s] == 2048 for s in range(last))
        total = 0
        for s in range(int(last * 0.25 / part) - 1):
            # No more than one document is owed after any sequence.
            total += given[s]
            assert abs(total - part * 2048 * (s + 1)) <= 82


def test_language_id_sends_each_text_once(spark):
    docs = spark.range(3).selectExpr("id as doc_id", "cast(id as string) as text", "cast(null as string) as lang")
    found = languages.with_languages(docs, languages.fit(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "shares", "familiar"]
    assert "struct(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_benchmark_items_with_other_names_and_numbers(spark):
    # Made-up questions.
    item = "Yesterday at noon the farmer Peter sold 12 kg of apples to his friend Anna and Peter gave her 3 more."
    other = item.replace("Peter", "Paul").replace("Anna", "Maria").replace("12", "15")
    docs = [(1, f"Intro. {item} End."), (2, other.upper().replace("PAUL", "PETER").replace("MARIA", "ANNA").replace("15", "12")), (3, other)]
    docs += [(4, other.replace("and Paul", "and Otto")), (5, "the farmer sold apples to his friend at noon"), (6, None), (7, "")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item), (10, None)], "item_id long, text string"))
    changed = {r.doc_id: r.changed for r in found.collect()}
    assert changed[1] is False and changed[3] is True and not {4, 5, 6, 7} & set(changed)


def test_benchmark_numbers_change_each_on_their_own(spark):
    # Made-up questions.
    item = "In the morning Peter buys {} apples and {} pears for the whole class, how many pieces of fruit does he have then?"
    items = [(1, item.format(3, 3)), (2, item.replace("morning", "evening").replace("class", "team").replace("fruit", "food").format(3, 5))]
    docs = [(1, item.format(4, 5)), (2, items[1][1].replace("3", "4").replace("5", "4"))]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.covered, r.changed) for r in found.collect()} >= {(1, 1, 1.0, True), (2, 2, 1.0, True)}


def test_benchmark_items_without_a_usable_window(spark):
    # Made-up questions; the last has hardly any words but numbers and units.
    items = ["What is the capital of France?", "Who wrote Faust", "12 kg 7 g 15 lb 9 oz 4 kg 11 g 3 lb equals"]
    docs = [f"Some words before. {t} And some after." for t in items] + ["What is the capital of Spain?", "12 kg 8 g 16 lb 7 oz 5 kg 12 g 2 lb equals", "who wrote"]
    tables = [spark.createDataFrame(list(enumerate(t)), f"{n} long, text string") for n, t in (("doc_id", docs), ("item_id", items))]
    assert sorted((r.doc_id, r.item_id, r.covered, r.changed) for r in benchmark_leaks(*tables).collect()) == [(k, k, 1.0, False) for k in range(3)]


def test_licence_notices(spark):
    docs = [(1, "Code here.\nreleased under the MIT licence? No: Released under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, "nothing licensed"), (4, None), (5, "MIT")]
    found = {r.doc_id: [n.licence for n in r.notices] for r in licence_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1][-1] == "MIT" and found[2] == ["CC-BY-NC-4.0"] and found[3] == found[4] == found[5] == []


def test_licences_are_told_from_their_relatives(spark):
    texts = {
        "This work is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License v2.1 or so": "LGPL-2.1",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "made available under the Eclipse Public License 2.0": "EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Code under the ISC License": "ISC",
        "# SPDX-License-Identifier: MIT": "MIT",
    }
    found = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [n.licence for n in r.notices] for r in found} == {k: [x] for k, x in enumerate(texts.values())}


def test_article_texts_use_the_layout_of_the_host(spark):
    # Made-up pages; the second has a short article and long reader comments.
    page = "<body><div class='nav-bar'><a href=/>Home</a></div><div class='post p{}'><h1>A &amp; B</h1><p>{}</p></div><div class=talk><p>{}</p></div><footer>f</footer>"
    rows = [(k, "http://a.example/x", page.format(k, "long  text " * 20, "hm")) for k in range(3)]
    rows += [(8, "http://a.example/y", page.format(8, "Short.", "reader " * 50)), (9, None, "<p>Only<br>this"), (10, "http://b.example", None)]
    found = {r.page_id: r.text for r in with_article_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "A & B\n\n" + ("long text " * 20).strip()
    assert found[8] == "A & B\n\nShort." and found[9] == "Only this" and found[10] == ""


@pytest.mark.parametrize("part", ["<section><p>{}</p></section>", "<ul><li>{}</li></ul>", "<table><tr><td>{}</td></tr></table>", "<div class=more><div><p>{}</p></div></div>"])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=post>{}</div>", "{}"])
def test_articles_with_a_dominant_part_are_whole(part, around):
    # Made-up pages; the inner part has most of the text.
    long = "long text " * 40
    page = "<body><nav>Home</nav>" + around.format("<p>First words.</p>" + part.format(long.strip()) + "<div class=end><p>Last words.</p></div>") + "<footer>f</footer></body>"
    found = Page(page)
    wanted = f"First words.\n\n{long.strip()}\n\nLast words."
    assert found.text() == found.text(found.path(found.best())) == wanted
    assert found.text(max((found.path(c) for c, _, _ in found.blocks), key=len)) == wanted


@pytest.mark.parametrize(
    "page, wanted",
    [
        ("<div class='wrapper has-sidebar'><h1>Title</h1><p>The long text.</p><div class=sidebar>links</div></div>", "Title\n\nThe long text."),
        ("<div class=header><h1>Site</h1></div><div class=layout-sidebar-right><p>All of the long text.</p></div>", "All of the long text."),
        ("<div class=notice>We use cookies, a lot of cookies</div><div class=notice-board><article><p>Short.</p></article></div>", "Short."),
        ("<article><p>Short.</p></article><div id=comments><article>a long comment of a reader</article></div>", "Short."),
        ("<p>before</p><svg/><p>after <svg><path d=''/></svg>it</p>", "before\n\nafter it"),
        ("<p>Buy <span class='share'>ten</span> now</p>", "Buy ten now"),
        ("<p>one<p>two<script>var x</script><style>p</style><nav>menu</nav>", "one\n\ntwo"),
        ("<div>" * 20000 + "deep", "deep"),
    ],
)
def test_names_of_layouts_and_odd_markup_lose_no_text(page, wanted):
    # Made-up pages.
    assert Page(page).text() == wanted


def test_article_texts_of_empty_tables_and_clashing_columns(spark):
    pages = spark.createDataFrame([("http://a.example", "<p>a</p>", "old", "h", "r")], "url string, html string, text string, host string, row string")
    assert [tuple(r) for r in with_article_text(pages).collect()] == [("http://a.example", "<p>a</p>", "h", "r", "a")]
    assert with_article_text(pages.limit(0)).count() == 0


def test_maximal_segments_equal_a_search_of_all_ranges():
    rng = random.Random(3)
    for _ in range(50):
        hits = [(k, rng.choice([0.05, 0.3, 1.0])) for k in sorted(rng.sample(range(80), 12))]
        worth = np.full(80, -toxicity.COST)
        worth[[k for k, _ in hits]] = [w for _, w in hits]
        best = max(worth[a:b].sum() for a in range(80) for b in range(a + 1, 81))
        assert max(s for s, _, _ in toxicity.maximal_segments(iter(hits))) == pytest.approx(best)


def test_toxicity_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs.where(~toxicity.held_out("doc_id")), labels)
    rows = toxicity.toxic_passages(docs.where(toxicity.held_out("doc_id")), model).join(labels, "doc_id").toPandas()
    assert ((rows["score"] >= 0.5) == (rows["toxic"] == 1)).mean() > 0.93
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 and not r.passages for r in toxicity.toxic_passages(odd, model).collect())


def test_languages_of_held_out_and_mixed_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.fit(docs.where(~toxicity.held_out("doc_id")))
    found = languages.with_languages(docs.where(toxicity.held_out("doc_id")), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 :-)", "x")], "text string, score string")
    assert [(r.lang_pred, r.score) for r in languages.with_languages(odd, model).collect()] == [("und", 0.0)] * 3
    each, first = model.words(pa.array(["the and of die der und ist", None, "les des"]))
    assert first.tolist() == [0, 7, 7, 9] and np.allclose(each.sum(1), 1)
    assert [model.languages[k] for k in each.argmax(1)] == ["en"] * 3 + ["de"] * 4 + ["fr"] * 2


def test_documents_in_languages_never_learned_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up sentences in Finnish and Polish.
    other = ["Tämä on suomenkielinen teksti, jossa kerrotaan kesäisestä päivästä järven rannalla ja kalastuksesta ystävien kanssa.",
             "Wczoraj wieczorem poszliśmy do kina, żeby zobaczyć nowy film, ale wszystkie bilety były już dawno wyprzedane."]
    both = docs.union(spark.createDataFrame([(-k - 1, t, None) for k, t in enumerate(other)], docs.schema))
    kept = {r.doc_id for r in keep_known_languages(spark, both, sf001).select("doc_id").collect()}
    clean = {r.doc_id for r in docs.where("text rlike '[A-Za-z]{3}'").select("doc_id").collect()}
    assert not {-1, -2} & kept and len(clean - kept) <= 0.002 * len(clean)


def test_rare_languages_with_short_texts_are_learned(spark):
    # Made-up texts; two of forty thousand are in the rare language.
    text = "case when id in (7, 30007) then 'zuk vyx qoz wyk' else 'the men and the women are here' end as text"
    docs = spark.range(40000).selectExpr(text, "if(id in (7, 30007), 'rare', if(id % 2 = 0, 'en', 'xx')) as lang")
    model = languages.fit(docs)
    assert model.languages == ["en", "rare", "xx"]
    each, _ = model.words(pa.array(["vyx qoz wyk zuk"]))
    assert set(each.argmax(1)) == {1}


@pytest.mark.parametrize("empty", [near_duplicates, without_repeats, with_token_counts, packed, licence_notices])
def test_empty_tables(spark, empty):
    assert empty(spark.createDataFrame([], DOCS)).count() == 0


def test_nearest_vectors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.integers(-60, 60, (300, 6)))]
    rows += [(300, rows[3][1]), (301, rows[3][1]), (302, None), (303, [0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest(vectors.where("vec_id % 20 = 0"), vectors, 7).collect()
    wanted = []
    for query, vector in rows:
        if query % 20 == 0 and vector:
            scores = sorted((-int(np.dot(vector, v)), k) for k, v in rows if v and k != query)[:7]
            wanted += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)
