"""Exact search for the vectors with the largest inner product with each query.

Queries are grouped by their nearest pivot c; r is the largest distance of a
group's queries from it. For a vector x, no query of the group can score less
than c.x - r|x| or more than c.x + r|x|. Every task sums up its vectors as the
best guaranteed scores for each group; the k-th best of all summaries is a score
that each query of the group reaches. Only vectors whose upper bound reaches it
are sent to the group, where the scores are computed. Small groups share a cell,
which gets a vector once if any of them needs it; large ones are split by query
and by vector, so no task holds more than one block of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, and the queries of which they are chosen.
PIVOTS, SAMPLE = 24, 2000
#: Queries and vectors in a block, on average.
QUERIES, VECTORS = 4096, 65536
#: Scores computed in one go.
CELLS = 1 << 22


def scaled(vector: str, factor: int = 64) -> Column:
    """Each component times factor, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def matrix(vectors, width: int = 0) -> np.ndarray:
    """Rows of equal length; shorter vectors get zeros at their end."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width), np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    size = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    if size[0] * size[1] * width < 2**53:  # then floating point is exact, and fast
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors of the sample that lie far from each other."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(far.argmax()))
    return sample[chosen].astype(float)


def _wide(vectors: pa.Array, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = matrix(vectors.to_pylist(), pivots.shape[1]).astype(float)
    return rows, np.pad(pivots, ((0, 0), (0, rows.shape[1] - pivots.shape[1])))


def _grouped(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows, centres = _wide(b.column("vector"), pivots)
        far = np.stack([np.linalg.norm(rows - c, axis=1) for c in centres], 1)
        near = far.argmin(1)
        yield pa.record_batch(
            [b.column("vec_id"), b.column("vector"), pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(far)), near])],
            ["vec_id", "vector", "group", "far"],
        )


def _bounds(vectors: pa.Array, pivots: np.ndarray, radius: np.ndarray, sign: int) -> np.ndarray:
    rows, centres = _wide(vectors, pivots)
    size = np.linalg.norm(rows, axis=1)[:, None]
    slack = 1e-9 * size * (np.linalg.norm(centres, axis=1) + radius) + 1e-6
    return rows @ centres.T + sign * (size * radius + slack)


def _guaranteed(batches: Iterator[pa.RecordBatch], pivots, radius, count: int) -> Iterator[pa.RecordBatch]:
    """For each group the count best lower bounds of this task's vectors, one for each vec_id."""
    best: list[dict] = [{} for _ in pivots]
    for b in batches:
        low, ids = _bounds(b.column("vector"), pivots, radius, -1), b.column("vec_id").to_numpy()
        for g, kept in enumerate(best):
            least = min(kept.values()) if len(kept) >= count else -np.inf
            for k in np.flatnonzero(low[:, g] > least):
                if low[k, g] > kept.get(ids[k], -np.inf):
                    kept[ids[k]] = low[k, g]
                    if len(kept) > count:
                        del kept[min(kept, key=kept.get)]
    rows = [(g, int(i), float(v)) for g, kept in enumerate(best) for i, v in kept.items()]
    yield pa.record_batch([list(x) for x in zip(*rows)] or [[]] * 3, schema=pa.schema([("group", pa.int32()), ("vec_id", pa.int64()), ("bound", pa.float64())]))


def cells_of(sizes: list[int]) -> list[int]:
    """A cell for each group of queries; groups in a row share one up to QUERIES queries."""
    cells, cell, filled = [], 0, 0
    for size in sizes:
        if filled and filled + size > QUERIES:
            cell, filled = cell + 1, 0
        filled += size
        cells.append(cell)
    return cells


def _routed(batches: Iterator[pa.RecordBatch], pivots, radius, least, cells: list[int]) -> Iterator[pa.RecordBatch]:
    """Each vector once for every cell with a group that needs it."""
    first = np.unique(cells, return_index=True)[1]
    for b in batches:
        needed = _bounds(b.column("vector"), pivots, radius, 1) >= least
        row, cell = np.nonzero(np.logical_or.reduceat(needed, first, axis=1))
        at = pa.array(row)
        yield pa.record_batch([b.column("vec_id").take(at), b.column("vector").take(at), pa.array(cell.astype(np.int32))], ["vec_id", "vector", "cell"])


def _solve(queries: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("vec_id")
        ids, right, left = vectors["vec_id"].to_numpy(), matrix(vectors["vector"]), matrix(queries["vector"])
        step = max(1, CELLS // len(ids))
        for at in range(0, len(left), step):
            for query, scores in zip(queries["vec_id"].to_numpy()[at : at + step], _products(left[at : at + step], right)):
                other = ids != query
                own, scores = ids[other], scores[other]
                if len(own) > count:
                    top = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
                    own, scores = own[top], scores[top]
                order = np.argsort(-scores, kind="stable")[:count]
                found.append(pd.DataFrame({"query_id": query, "vec_id": own[order], "score": scores[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest(queries: DataFrame, vectors: DataFrame, count: int = 20) -> DataFrame:
    """The count vectors with the largest inner product with each query.

    Both tables have vec_id and vector, an array of long; rows in which either
    is null take no part. A vector with the vec_id of the query is no candidate
    for it. A shorter vector counts as having zeros at its end. Equal scores are
    ordered by vec_id. Returns query_id, rank from 1, vec_id and score; a query
    has fewer rows only if there are fewer candidates.
    """
    queries, vectors = (t.select("vec_id", "vector").dropna() for t in (queries, vectors))
    asked, there = queries.count(), vectors.count()
    sample = queries.sample(min(1.0, SAMPLE / max(1, asked)), seed=1).limit(2 * SAMPLE).toPandas()["vector"]
    pivots = choose_pivots(matrix(sample)) if len(sample) else np.zeros((1, 1))
    grouped = queries.mapInArrow(lambda b: _grouped(b, pivots), "vec_id long, vector array<long>, group int, far double")
    radius, least, sizes = np.zeros(len(pivots)), np.full(len(pivots), -np.inf), [0] * len(pivots)
    for group, far, size in grouped.groupBy("group").agg(F.max("far"), F.count("*")).collect():
        radius[group], sizes[group] = far, size
    cells = cells_of(sizes)
    splits = [-(-sum(n for n, c in zip(sizes, cells) if c == cell) // QUERIES) or 1 for cell in range(cells[-1] + 1)]
    best = vectors.mapInArrow(lambda b: _guaranteed(b, pivots, radius, count + 1), "group int, vec_id long, bound double")
    best = best.groupBy("group", "vec_id").agg(F.max("bound").alias("bound"))
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("bound")))
    for group, bound in best.select("group", "bound", place.alias("place")).where(F.col("place") == count + 1).select("group", "bound").collect():
        least[group] = bound
    routed = vectors.mapInArrow(lambda b: _routed(b, pivots, radius, least, cells), "vec_id long, vector array<long>, cell int")
    blocks = F.lit(-(-there // VECTORS) or 1)
    of = lambda values, key: F.get(F.array(*map(F.lit, values)), F.col(key))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = grouped.select("vec_id", "vector", of(cells, "group").alias("cell"))
    left = left.withColumn("some", own(of(splits, "cell"))).withColumn("block", every(blocks))
    right = routed.withColumn("block", own(blocks)).withColumn("some", every(of(splits, "cell")))
    keys = ["cell", "some", "block"]
    solved = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda q, v: _solve(q, v, count), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return solved.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
