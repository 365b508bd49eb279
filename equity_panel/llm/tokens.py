"""Token ids and token counts of texts through caches of pre-tokens.

The tokenizer splits a normalised text into pre-tokens (letters, one digit, or
other characters between white space) and encodes each for itself. So a text's
ids are those of its pre-tokens in order, and few pre-tokens make up most of any
corpus. A task looks them up and encodes only those it has not met.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import slices

#: The tokenizer's own split pattern.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Special tokens, and characters that the tokenizer's white space or lower case treats otherwise than Python's.
ODD = ("<|startoftext|>", "<|endoftext|>", "\x1c", "\x1d", "\x1e", "\x1f", "Σ", "İ")
#: Words and pre-tokens that a task remembers at most, and the longest that it remembers.
CACHE, LONGEST = 700_000, 40
#: Documents looked at for frequent pre-tokens, and how many of these are sent to all tasks.
SAMPLE, FREQUENT = 4000, 50_000


def tokenizer_text(path: str | None = None) -> str:
    """The vocabulary file at path, else the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _tokenizer(text: str) -> tuple[Tokenizer, list[bool]]:
    """The tokenizer, and for each id whether it ends a pre-token."""
    tokenizer = Tokenizer.from_str(text)
    ends = [False] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        ends[number] = token.endswith("</w>")
    return tokenizer, ends


class Coder:
    """Encodes texts; value turns ids into what is remembered of them, and join puts such values together."""

    def __init__(self, vocabulary: str, value: Callable[[list[int]], object], join: Callable, frequent: dict | None = None):
        self.tokenizer, self.ends = _tokenizer(vocabulary)
        self.value, self.join = value, join
        self.frequent = frequent or {}
        self.cache = dict(self.frequent)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_new(self, words: list[str]) -> dict:
        """The values of pre-tokens, encoded in one go and cut apart at their ends."""
        ids = self.ids(" ".join(words))
        cuts = [0, *(k + 1 for k, i in enumerate(ids) if self.ends[i])]
        if len(cuts) != len(words) + 1 or cuts[-1] != len(ids):
            return {w: self.value(self.ids(w)) for w in words}
        return {w: self.value(ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:])}

    def _learn(self, words: list[str]) -> dict:
        """The values of words that the cache lacks; they are remembered."""
        apart = {w: PRE_TOKEN.findall(w) for w in words}
        unknown = list(dict.fromkeys(p for parts in apart.values() for p in parts if p not in self.cache))
        new = self.encode_new(unknown) if unknown else {}
        known = lambda p: new[p] if p in new else self.cache[p]
        found = {w: self.join(map(known, parts)) for w, parts in apart.items()}
        if len(self.cache) + len(new) + len(found) > CACHE:
            self.cache = dict(self.frequent)
        self.cache.update((w, v) for made in (new, found) for w, v in made.items() if len(w) <= LONGEST)
        return found

    def encode(self, text: str | None):
        """The joined values of all pre-tokens of a text."""
        if not text:
            return self.join(())
        if any(x in text for x in ODD):
            return self.value(self.ids(text))
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        words = text.lower().split()
        found = list(map(self.cache.get, words))
        if None in found:
            new = self._learn(list(dict.fromkeys(w for w, v in zip(words, found) if v is None)))
            found = [new[w] if v is None else v for w, v in zip(words, found)]
        return self.join(found)


_CODERS: dict[tuple, Coder] = {}


def worker_coder(vocabulary: str, value: Callable, join: Callable, frequent: dict | None = None) -> Coder:
    """A coder that all tasks of a worker share, with what it has learned."""
    key = (hash(vocabulary), value.__name__)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = Coder(vocabulary, value, join, frequent)
    return _CODERS[key]


def _pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "text")):
        found = Counter(chain.from_iterable(PRE_TOKEN.findall(t.lower()) for t in part.column("text").to_pylist() if t))
        short = {w: n for w, n in found.items() if len(w) <= LONGEST}
        yield pa.record_batch([pa.array(short.keys(), pa.string()), pa.array(short.values(), pa.int64())], ["word", "n"])


def frequent_pre_tokens(docs: DataFrame) -> list[str]:
    """The most frequent pre-tokens of a bounded sample of documents, one of which is text."""
    sample = docs.select("text").sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)
    top = sample.mapInArrow(_pre_tokens, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in top.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


def _count(batches: Iterator[pa.RecordBatch], vocabulary, frequent) -> Iterator[pa.RecordBatch]:
    coder = worker_coder(vocabulary.value, len, sum, frequent.value)
    for part in (s for b in batches for s in slices(b, "text")):
        counts = [coder.encode(t) for t in part.column("text").to_pylist()]
        yield pa.record_batch([part.column("row"), pa.array(counts, pa.int64())], ["row", "n_tokens"])


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """docs with n_tokens, the number of ids that the tokenizer gives its text.

    All columns of docs are kept, but for one named n_tokens, which is replaced.
    Null and empty texts have no tokens. vocabulary is the path of the
    tokenizer's file. The lengths of frequent pre-tokens go to every task in a
    table of at most FREQUENT entries; others are encoded where they are met, so
    the corpus is not shuffled. The counts do not depend on the table.
    """
    context, text = docs.sparkSession.sparkContext, tokenizer_text(vocabulary)
    words = frequent_pre_tokens(docs)
    table = context.broadcast(Coder(text, len, sum).encode_new(words) if words else {})
    names = [c for c in docs.columns if c != "n_tokens"]
    rows = docs.select("text", F.struct(*names).alias("row"))
    schema = rows.select("row", F.lit(0).cast("long").alias("n_tokens")).schema
    model = context.broadcast(text)
    return rows.mapInArrow(lambda b: _count(b, model, table), schema).select("row.*", "n_tokens")


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
