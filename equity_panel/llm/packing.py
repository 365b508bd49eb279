"""Packing of documents into training sequences with a controlled mixture of sources.

Room always goes to the source that is owed most, measured by its share of the
tokens. So each document has a place in the whole corpus at which it is due: where
the share of its source in all text before it has grown to what the source has
packed. Documents are laid end to end in this order and cut only where a sequence
ends. What one sequence cannot give a source stays owed in the next ones, also
where another task packs them, however the table is sorted.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .tokens import id_bytes, tokenizer_text, worker_coder
from .words import slices

LENGTH = 2048
END_OF_TEXT = 1
#: About so many tokens are packed in one go; each such stretch begins where the one before it ends.
STRETCH = 1 << 20
#: Sources with a smaller share, or none, have this one: they come when the others have ended.
LEAST_SHARE = 1e-9
_CODES = "doc_id long, queue string, part int, before long, n long, ids binary"
_PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _narrow(ids: bytes) -> bytes:
    """Two bytes for each id where that is enough, which is so with all but very large vocabularies."""
    numbers = np.frombuffer(ids, "<u4")
    return numbers.astype("<u2").tobytes() if numbers.max() < 1 << 16 else ids


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """The ids of each document, and how many its queue has before it in this part of the table."""
    coder, end = worker_coder(vocabulary.value, id_bytes, b"".join), struct.pack("<I", END_OF_TEXT)
    part, packed = TaskContext.get().partitionId(), defaultdict(int)
    for some in (s for b in batches for s in slices(b, "text")):
        queues = some.column("queue").to_pylist()
        codes = [coder.encode(t) + end for t in some.column("text").to_pylist()]
        sizes, before = [len(ids) // 4 for ids in codes], []
        for queue, size in zip(queues, sizes):
            before.append(packed[queue])
            packed[queue] += size
        columns = [pa.array([part] * len(codes), pa.int32()), pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(map(_narrow, codes), pa.binary())]
        yield pa.record_batch([some.column("doc_id"), some.column("queue"), *columns], _names(_CODES))


def _due(codes: DataFrame, shares: dict | None) -> DataFrame:
    """codes with due, the number of tokens after which each document has its turn, and its stretch."""
    parts = codes.groupBy(F.col("queue").alias("_queue"), F.col("part").alias("_part")).agg(F.sum("n").alias("_size"))
    queue = Window.partitionBy("_queue")
    earlier = F.coalesce(F.sum("_size").over(queue.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(parts.select("*", earlier.alias("_earlier"), F.sum("_size").over(queue).alias("_total")), "parts")
    placed = codes.join(parts, F.col("queue").eqNullSafe(F.col("_queue")) & (F.col("part") == F.col("_part")))
    # Each source begins at a point of its own in its first document, so that those with few documents are spread.
    point = (F.pmod(F.xxhash64("queue"), F.lit(1000)) + 0.5) / 1000
    done = F.col("_earlier") + F.col("before") + point * F.col("n")
    if shares is None:
        due = done / F.col("_total") * F.lit(parts.agg(F.sum("_size")).first()[0] or 0)
    else:
        due = _due_by_shares(done, parts, shares)
    return placed.select(*codes.columns, due.alias("due")).withColumn("stretch", F.floor(F.col("due") / STRETCH))


def _due_by_shares(done: Column, parts: DataFrame, shares: dict) -> Column:
    """Sources end at different times; from then on the others have more room."""
    share = {None: 1 - sum(shares.values()), **{str(q): part for q, part in shares.items()}}
    # One row for each of the given shares, and one for the rest.
    sizes = {r["_queue"]: (max(LEAST_SHARE, share[r["_queue"]]), r["size"]) for r in parts.groupBy("_queue").agg(F.sum("_size").alias("size")).collect()}
    own = reduce(lambda c, q: c.when(F.col("queue") == q, sizes[q][0]), (q for q in sizes if q is not None), F.when(F.lit(False), 0.0))
    time = done / own.otherwise(sizes.get(None, (1.0, 0))[0])
    return reduce(Column.__add__, (F.least(time * s, F.lit(float(n))) for s, n in sizes.values()), F.lit(0.0))


def _pack(batches: Iterator[pa.RecordBatch], starts, length: int) -> Iterator[pa.RecordBatch]:
    """Pieces of documents that come in order, each stretch from the place at which it starts."""
    stretch = place = None
    for some in (s for b in batches for s in slices(b, "ids")):
        rows = []
        for doc_id, total, ids, now in zip(*(some.column(c).to_pylist() for c in ("doc_id", "n", "ids", "stretch"))):
            ids = ids if len(ids) == 4 * total else np.frombuffer(ids, "<u2").astype("<u4").tobytes()
            if now != stretch:
                stretch, place = now, starts.value[now]
            start = 0
            while start < total:
                sequence, offset = divmod(place, length)
                size = min(total - start, length - offset)
                rows.append((doc_id, start, size, total, sequence, offset, ids[4 * start : 4 * (start + size)]))
                start, place = start + size, place + size
        kinds = [pa.binary() if c == "ids" else pa.int64() for c in _names(_PIECE)]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], _names(_PIECE))


def packed(docs: DataFrame, length: int = LENGTH, shares: dict | None = None, vocabulary: str | None = None) -> DataFrame:
    """The pieces of docs (doc_id, text, source) in sequences of length tokens.

    A document is its token ids and the id END_OF_TEXT; a null text counts as
    empty. Each of its ids lies in one piece: doc_id, start (ids before it),
    length, doc_tokens (ids of the document), sequence_id, offset (place in the
    sequence) and ids (32 bits each, least byte first). All sequences are full
    but for the last. shares gives sources their part of the tokens, by default
    that which they have in docs; sources without a share, and null, share what
    remains. The documents of a source keep their order. Rows that repeat are
    packed as often.
    """
    context = docs.sparkSession.sparkContext
    queue = F.col("source") if shares is None else F.when(F.col("source").isin(list(shares)), F.col("source"))
    model = context.broadcast(tokenizer_text(vocabulary))
    codes = docs.select("doc_id", "text", queue.cast("string").alias("queue")).mapInArrow(lambda b: _encode(b, model), _CODES)
    due = _due(stored(codes, "codes"), shares)
    # Two numbers for each stretch.
    sizes = sorted(due.groupBy("stretch").agg(F.sum("n").alias("n")).collect())
    ends = np.cumsum([r["n"] for r in sizes], dtype=np.int64).tolist()
    starts = context.broadcast(dict(zip((r["stretch"] for r in sizes), [0, *ends])))
    ordered = due.select("doc_id", "n", "ids", "stretch", "due", "queue").repartition("stretch").sortWithinPartitions("stretch", "due", "queue")
    return ordered.select("doc_id", "n", "ids", "stretch").mapInArrow(lambda b: _pack(b, starts, length), _PIECE)
