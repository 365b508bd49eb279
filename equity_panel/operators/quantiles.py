"""Exact quantiles with linear interpolation, computed without a single-task buffer.

Spark's exact `percentile` aggregate merges every distinct value of a group
into one buffer in one task. That is fine for a ticker's own history but not
for a sector or the whole market. `exact_quantiles` instead:

1. counts each group and sketches it (`percentile_approx`), reading from the
   sketch two values that bracket each wanted probability with a margin of a
   few times the sketch's rank error;
2. counts, per group and wanted probability, the rows below the bracket, and
   notes its neighbours on either side;
3. aggregates the rows inside each bracket (a few times n / accuracy rows) to
   distinct values with counts, and finds the order statistics the
   interpolation needs (ranks floor and ceil of p * (n - 1)) by a running sum.

Every step is a grouped aggregate or a window over a bracket, and a value
repeated millions of times is counted map-side rather than sorted. The result
is exact: the sketch only decides which rows are looked at, and a bracket
that missed its ranks (which the sketch's error bound rules out) would stop
the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize

QUARTILES = (0.25, 0.5, 0.75)
# Bracket half-width, in units of the sketch's relative rank error 1 / accuracy.
MARGIN = 4


def exact_quantiles(df: DataFrame, value: str, keys: Sequence[str],
                    probs: Sequence[float] = QUARTILES, accuracy: int = 5000,
                    prefix: str = "q") -> DataFrame:
    """One row per group of `keys` with at least one non-NULL `value`.

    Columns: the keys, `n` (non-NULL count) and `{prefix}{i}` for each p in
    `probs`, the quantile by linear interpolation between order statistics
    (numpy's default, so 1, 2, 4, 100 give quartiles 1.75, 3, 28). Groups of
    every size take the passes described above. The sketches of all tasks meet
    in one task for each group, which takes time in proportion to `accuracy`;
    the brackets hold fewer rows the greater it is. The result depends on neither.
    """
    keys = list(keys)
    probs = list(probs)
    k = len(probs)
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    eps = MARGIN / accuracy
    grid = []
    for p in probs:
        grid += [max(0.0, p - eps), min(1.0, p + eps)]
    # Written once: two later steps read it, and its size is known to be small.
    stats = materialize(x.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_x", grid, accuracy).alias("_grid"),
    ), "sketches")
    lo_v = [F.col("_grid")[2 * i] for i in range(k)]
    hi_v = [F.col("_grid")[2 * i + 1] for i in range(k)]

    with_bounds = x.join(stats.select(*keys, "_grid"), keys)
    below = with_bounds.groupBy(*keys).agg(*[
        c for i in range(k) for c in (
            F.count_if(F.col("_x") < lo_v[i]).alias(f"_below{i}"),
            F.max(F.when(F.col("_x") < lo_v[i], F.col("_x"))).alias(f"_prev{i}"),
            F.min(F.when(F.col("_x") > hi_v[i], F.col("_x"))).alias(f"_next{i}"),
        )
    ])
    inside = with_bounds.select(
        *keys, "_x",
        F.explode(F.filter(
            F.array(*[F.lit(i) for i in range(k)]),
            lambda i: (F.col("_x") >= F.col("_grid")[2 * i])
            & (F.col("_x") <= F.col("_grid")[2 * i + 1]),
        )).alias("_i"),
    )
    run = Window.partitionBy(*keys, "_i").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    values = (
        inside.groupBy(*keys, "_i", "_x").agg(F.count("*").alias("_c"))
        .withColumn("_ve", F.sum("_c").over(run))
        .withColumn("_vs", F.col("_ve") - F.col("_c"))
    )
    # Ranks wanted per probability i: floor and ceil of p * (n - 1), 0-based,
    # shifted by the rows below the bracket.
    targets = stats.select("n", *keys).join(below, keys)
    pos = [F.lit(p) * (F.col("n") - 1) for p in probs]
    want = targets.select(
        *keys, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"),
                     (F.floor(pos[i]) - F.col(f"_below{i}")).cast("long").alias("lo"),
                     (F.ceil(pos[i]) - F.col(f"_below{i}")).cast("long").alias("hi"),
                     F.col(f"_prev{i}").alias("prev"), F.col(f"_next{i}").alias("next"))
            for i in range(k)
        ])).alias("_t"),
    ).select(*keys, "n", F.col("_t.i").alias("_i"), F.col("_t.lo").alias("_lo"),
             F.col("_t.hi").alias("_hi"), F.col("_t.prev").alias("_prev"),
             F.col("_t.next").alias("_next"))
    picked = values.join(want, [*keys, "_i"]).groupBy(*keys, "_i").agg(
        F.max(F.when((F.col("_lo") >= F.col("_vs")) & (F.col("_lo") < F.col("_ve")),
                     F.col("_x"))).alias("_vlo"),
        F.max(F.when((F.col("_hi") >= F.col("_vs")) & (F.col("_hi") < F.col("_ve")),
                     F.col("_x"))).alias("_vhi"),
    )
    frac = F.when(F.col("_i") == 0, pos[0] - F.floor(pos[0]))
    for i in range(1, k):
        frac = frac.when(F.col("_i") == i, pos[i] - F.floor(pos[i]))
    # In a small group one rank can be the neighbour just outside the bracket.
    outside = lambda rank: F.when(F.col(rank) == -1, F.col("_prev")).when(F.col(rank) > 0, F.col("_next"))
    rows = (
        want.join(picked, [*keys, "_i"], "left")
        .withColumn("_vlo", F.coalesce("_vlo", outside("_lo")))
        .withColumn("_vhi", F.coalesce("_vhi", outside("_hi")))
    )
    q = rows.select(
        *keys, "n", "_i",
        (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("_q"),
    )
    # The sketch's error bound rules a miss out; a wrong statistic must not pass silently.
    found = F.coalesce("_q", F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    return q.groupBy(*keys, "n").agg(*[
        F.max(F.when(F.col("_i") == i, found)).alias(f"{prefix}{i}") for i in range(k)
    ])


def approx_quantiles(df: DataFrame, value: str, keys: Sequence[str],
                     probs: Sequence[float] = QUARTILES, accuracy: int = 10000,
                     prefix: str = "q") -> DataFrame:
    """As `exact_quantiles`, from one `percentile_approx` sketch per group.

    Rank error is about n / accuracy; no interpolation between order statistics.
    """
    keys = list(keys)
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    agg = x.groupBy(*keys).agg(F.count("*").alias("n"),
                               F.percentile_approx("_x", list(probs), accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"{prefix}{i}")
                                    for i in range(len(probs))])


def bounded_group_quantiles(df: DataFrame, value: str, keys: Sequence[str],
                            probs: Sequence[float] = QUARTILES, prefix: str = "q") -> DataFrame:
    """Spark's exact `percentile`, for groups known to be small (one ticker's days)."""
    keys = list(keys)
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    agg = x.groupBy(*keys).agg(F.count("*").alias("n"),
                               F.percentile("_x", list(probs)).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"{prefix}{i}")
                                    for i in range(len(probs))])
