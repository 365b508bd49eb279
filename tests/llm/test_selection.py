"""Quality rules, phrases and resampling on texts that the tests make up, against plain versions of them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from equity_panel.llm import collocations as phrases
from equity_panel.llm.line_rules import line_verdicts, without_common_lines
from equity_panel.llm.resampling import resampled

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, rank string, n long"


def made_up_documents() -> list[tuple]:
    """Few words in many orders, a line that most documents of one host have, copies and odd rows."""
    rng = random.Random(11)
    rows = []
    for k in range(160):
        lines = [" ".join(rng.choice(["new", "york", "The", "of", "city", "is", "é", "#1", "x|y", "big"]) + rng.choice(["", "", "", ",", ". "]) for _ in range(rng.randrange(1, 40))) for _ in range(rng.randrange(1, 6))]
        if k % 2:
            lines.insert(1, f"Page  {k} of 900")
        if k % 11 == 0:
            lines += ["", " ", lines[0], lines[0] + " "]
        rows.append((k, "\n".join(lines), "en" if k % 3 else "de", "hot" if k % 2 else f"s{k % 4}", "r", 5))
    rows += [(200, None, None, None, None, None), (201, "", "en", "hot", None, 1), (202, "new york " * 3000, None, "hot", None, 1)]
    return rows + [rows[5], rows[5], (None, rows[7][1], "en", "hot", None, 1), (203, rows[9][1], "en", "hot", None, 2), (204, " \n\t", "en", "hot", "", 2)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), DOCS).repartition(3)


def plain_verdict(text: str, common: set) -> tuple:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    phrases = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    count, inside = Counter(phrases), set()
    for k, p in enumerate(phrases):
        if count[p] > 1:
            inside |= {k, k + 1, k + 2}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    lost = sum(len(WORD.findall(x)) for x in lines if normal(x) in common)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed, lost, not failed and 2 * lost <= len(words)


def normal(line: str) -> tuple:
    return tuple(re.sub("[0-9]", "0", w.lower()) for w in WORD.findall(line))


def test_line_verdicts_equal_a_plain_version(documents):
    rows, hosts, texts = made_up_documents(), defaultdict(set), defaultdict(set)
    for _, text, _, host, *_ in rows:
        hosts[host].add(text)
        for x in (text or "").split("\n"):
            texts[host, normal(x)].add(text)
    common = defaultdict(set)
    for (host, line), seen in texts.items():
        if len(seen) >= 5 and 100 * len(seen) > 10 * len(hosts[host]):
            common[host].add(line)
    wanted = [(i, *plain_verdict(text or "", common[host])) for i, text, _, host, *_ in rows]
    found = line_verdicts(documents, percent=10, least=5).drop("copy", "common").collect()
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert any(r.n_common_words for r in found) and 0 < sum(r.kept for r in found) < len(found)
    kept = {r.doc_id: r for r in without_common_lines(documents, percent=10, least=5).collect()}
    assert set(kept) == {w[0] for w in wanted if w[-1]} and all(r.n for r in kept.values())
    for i, text, _, host, *_ in rows:
        if i in kept and i is not None:
            assert kept[i].text == "\n".join(x for x in text.split("\n") if not x or not WORD.search(x) or normal(x) not in common[host])


def plain_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[a:b]) for a in range(len(words)) for b in range(a + 1, min(a + 3, len(words)) + 1))
    out = []
    for lang, seen in count.items():
        found = []
        for p, a in seen.items():
            if len(p) == 1 or a < least or len(p) == 2 and any(100 * seen[q] >= 50 * a for q in seen if len(q) == 3 and seen[q] >= least and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, often, size", [(3, 20, 8 << 20), (10, 2, 2000), (2, 500, 9000)])
def test_collocations_equal_a_count_of_all_phrases(documents, monkeypatch, least, often, size):
    # Small groups, and beginnings that are split or not.
    monkeypatch.setattr(phrases, "OFTEN", often)
    monkeypatch.setattr(phrases, "GROUP_BYTES", size)
    found = phrases.collocations(documents, least, 60).collect()
    assert sorted(map(tuple, found)) == plain_phrases(made_up_documents(), least, 60)
    assert len(found) > 100


def test_partitions_of_sorted_suffixes_are_counts():
    rng = np.random.default_rng(2)
    keys = [rng.integers(1, 6, 500).astype(np.uint64) for _ in range(3)]
    keys[2][keys[1] == 3] = 0
    count = rng.integers(1, 4, 500)
    found = {}
    for depth, one, size in phrases.frequent_parts(keys, count, np.ones(500, int), 12):
        found |= {tuple(int(k[i]) for k in keys[:depth]): n for i, n in zip(one, size)}
    wanted = Counter()
    for row in zip(*keys, count):
        for depth in range(1, 4):
            if row[depth - 1]:
                wanted[tuple(map(int, row[:depth]))] += int(row[3])
    assert found == {k: n for k, n in wanted.items() if n >= 12}


def plain_features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_resampling_equals_a_plain_version(spark, documents):
    rows, target = made_up_documents(), ["New York is big, é", None, "", "city-1 of the 3 new"]
    count = lambda texts: Counter(crc32(f.encode()) % 10000 for t in texts for f in plain_features(t))
    ours, theirs = count(r[1] for r in rows), count(target)
    s, t = sum(ours.values()), sum(theirs.values())
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (s + 10000) / ((ours[b] + 1) * (t + 10000))))
    wanted = []
    for i, text, *_ in rows:
        features = plain_features(text)
        weight = sum(gain(crc32(f.encode()) % 10000) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        wanted.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in wanted if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    found = resampled(documents, spark.createDataFrame([(x,) for x in target], "text string"))
    assert found.columns == ["doc_id", "lang", "source", "n", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.drop("lang", "source", "n").collect()), key=str) == sorted(map(tuple, wanted), key=str)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert line_verdicts(empty).count() == without_common_lines(empty).count() == phrases.collocations(empty).count() == resampled(empty, empty).count() == 0
