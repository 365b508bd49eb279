"""Min-max, robust and z-score scaling within groups.

Each scaler fits on every row of its group (repeated rows count), ignoring
NULLs, and maps NULL input, or a row whose group key is NULL, to NULL:

* min-max: (x - min) / (max - min)
* robust:  (x - median) / (q75 - q25), quartiles by linear interpolation
* z-score: (x - mean) / population standard deviation

A spread below ten machine epsilons (including 0) is replaced by 1, so a
constant group maps to 0 for min-max and z-score and to x - median for robust.

Statistics are computed as grouped aggregates, one small table per grouping
(per ticker, per sector, or one row for the whole market), and joined back to
the rows: the wide rows are never shuffled to compute them. The fitted
statistics use all dates, so a model trained on them sees the future of the
period (look-ahead); that matches how the features are defined.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import log1p
from ..sources.store import materialize
from .quantiles import approx_quantiles, bounded_group_quantiles, exact_quantiles

EPS = sys.float_info.epsilon
ZERO_SPREAD = 10 * EPS
STATS = ("n", "min", "max", "q25", "median", "q75", "mean", "sd")


@dataclass(frozen=True)
class Scaler:
    """One output column: `method` applied to `source` (after ln(1 + x) if `log1p`)
    within groups of `by` ('ticker', 'sector', or None for all rows)."""

    output: str
    source: str
    method: str
    by: str | None = None
    log1p: bool = False

    def input(self) -> Column:
        x = F.col(self.source)
        return log1p(x) if self.log1p else x.cast("double")

    @property
    def grouping(self) -> str:
        return self.by or "all"


# The eleven feature columns of the daily feature table, in output order.
# Two "_sector_" columns are fitted per ticker: the names are kept as published.
DEFAULT_SCALERS = (
    Scaler("close_scaled", "close", "minmax", "ticker"),
    Scaler("market_cap_sector_scaled", "market_cap", "minmax", "sector", log1p=True),
    Scaler("market_cap_scaled", "market_cap", "minmax", None, log1p=True),
    Scaler("volume_scaled", "volume", "robust", None, log1p=True),
    Scaler("traded_value_scaled", "traded_value", "minmax", "ticker", log1p=True),
    Scaler("per_sector_scaled", "per", "robust", "sector"),
    Scaler("eps_sector_scaled", "eps", "robust", "sector"),
    Scaler("pbr_sector_scaled", "pbr", "robust", "ticker"),
    Scaler("bps_sector_scaled", "bps", "zscore", "ticker"),
    Scaler("div_yield_scaled", "div_yield", "minmax", None),
    Scaler("dps_scaled", "dps", "minmax", None),
)

# Per-ticker robust scaling of volume and traded value, z-scores of the
# earnings ratios within sectors, and min-max of dividends within sectors.
PROSE_SCALERS = (
    Scaler("volume_ticker_scaled", "volume", "robust", "ticker", log1p=True),
    Scaler("traded_value_ticker_scaled", "traded_value", "robust", "ticker", log1p=True),
    Scaler("per_sector_z", "per", "zscore", "sector"),
    Scaler("eps_sector_z", "eps", "zscore", "sector"),
    Scaler("div_yield_sector_scaled", "div_yield", "minmax", "sector"),
    Scaler("dps_sector_scaled", "dps", "minmax", "sector"),
)

# Groupings whose groups stay small (one ticker's trading days), where Spark's
# own exact percentile is cheapest.
BOUNDED_GROUPINGS = ("ticker",)
# With approximate quartiles, groups of up to this many values still get exact ones.
SMALL_GROUP = 10_000


def _stat(name: str, scaler: Scaler) -> str:
    return f"{scaler.output}__{name}"


def _quantile_table(long: DataFrame, key: str, grouping: str, quantiles: str,
                    approx_above: int | None) -> DataFrame:
    keys = ["_feature", key]
    if grouping in BOUNDED_GROUPINGS and quantiles == "exact":
        return bounded_group_quantiles(long, "_x", keys)
    if quantiles == "exact" and approx_above is None:
        return exact_quantiles(long, "_x", keys)
    # A sketch gives no values between two neighbours, which matters in small groups only.
    limit = SMALL_GROUP if approx_above is None else approx_above
    approx = approx_quantiles(long, "_x", keys)
    small = long.join(approx.where(F.col("n") <= limit).select(*keys), keys, "left_semi")
    return bounded_group_quantiles(small, "_x", keys).unionByName(approx.where(F.col("n") > limit))


def fit(df: DataFrame, scalers: Sequence[Scaler], all_stats: bool = False,
        quantiles: str = "exact", approx_above: int | None = None) -> dict[str, DataFrame]:
    """Fitted statistics per grouping: {grouping: table with one row per group}.

    A table holds the group key (`_group` for the whole market) and, for each
    scaler, columns `<output>__<stat>` for the statistics its method needs, or
    all of n, min, max, q25, median, q75, mean, sd with `all_stats`. Groups
    with a NULL key are left out. `quantiles` is 'exact' or 'approx';
    `approx_above` makes groups with more values than that approximate.
    """
    out: dict[str, DataFrame] = {}
    groupings: dict[str, list[Scaler]] = {}
    for s in scalers:
        groupings.setdefault(s.grouping, []).append(s)
    for grouping, members in groupings.items():
        key = members[0].by or "_group"
        base = df if members[0].by else df.withColumn("_group", F.lit("all"))
        base = base.where(F.col(key).isNotNull())
        inputs = base.select(key, *[s.input().alias(s.output) for s in members])

        aggs = []
        bounded = grouping in BOUNDED_GROUPINGS and quantiles == "exact"
        robust = [s for s in members if all_stats or s.method == "robust"]
        for s in members:
            x = F.col(s.output)
            aggs.append(F.count(x).alias(_stat("n", s)))
            if all_stats or s.method == "minmax":
                aggs += [F.min(x).alias(_stat("min", s)), F.max(x).alias(_stat("max", s))]
            if all_stats or s.method == "zscore":
                aggs += [F.avg(x).alias(_stat("mean", s)),
                         F.stddev_pop(x).alias(_stat("sd", s))]
            if bounded and s in robust:
                aggs.append(F.percentile(x, [0.25, 0.5, 0.75]).alias(_stat("quartiles", s)))
        table = inputs.groupBy(key).agg(*aggs)
        if bounded:
            table = table.select("*", *[
                F.col(_stat("quartiles", s))[i].alias(_stat(name, s))
                for s in robust for i, name in enumerate(("q25", "median", "q75"))
            ]).drop(*[_stat("quartiles", s) for s in robust])
            robust = []

        if robust:
            long = inputs.select(
                key,
                F.explode(F.array(*[
                    F.struct(F.lit(s.output).alias("f"), F.col(s.output).alias("x"))
                    for s in robust
                ])).alias("_v"),
            ).select(key, F.col("_v.f").alias("_feature"), F.col("_v.x").alias("_x"))
            q = _quantile_table(long, key, grouping, quantiles, approx_above)
            wide = q.groupBy(key).agg(*[
                F.first(F.when(F.col("_feature") == s.output, F.col(c)), ignorenulls=True)
                .alias(_stat(name, s))
                for s in robust
                for c, name in (("q0", "q25"), ("q1", "median"), ("q2", "q75"))
            ])
            if grouping == "all":
                table = _one_row_frame(table, wide)
            else:
                table = table.join(wide, key, "left")
        elif grouping == "all":
            table = _one_row_frame(table)
        # Written once, so that Spark knows the size: the wide rows need no shuffle to meet a small table.
        out[grouping] = table if grouping == "all" else materialize(table, f"{grouping}-statistics")
    return out


def _one_row_frame(*frames: DataFrame) -> DataFrame:
    """The market-wide statistics as one local row.

    Each input is a one-row aggregate; its values come back to the driver (a
    few numbers) and form one row, so later steps inline them as literals
    instead of joining on a constant key.
    """
    values: dict = {}
    fields = []
    for f in frames:
        row = f.first()
        for field in f.schema.fields:
            if field.name not in values:
                values[field.name] = None if row is None else row[field.name]
                fields.append(field)
    schema = T.StructType(fields)
    spark = frames[0].sparkSession
    return spark.createDataFrame([tuple(values[f.name] for f in fields)], schema)


def _spread(c: Column) -> Column:
    return F.when(c < F.lit(ZERO_SPREAD), F.lit(1.0)).otherwise(c)


def _scaled(s: Scaler) -> Column:
    x = s.input()
    if s.method == "minmax":
        lo, hi = F.col(_stat("min", s)), F.col(_stat("max", s))
        return (x - lo) / _spread(hi - lo)
    if s.method == "robust":
        med = F.col(_stat("median", s))
        return (x - med) / _spread(F.col(_stat("q75", s)) - F.col(_stat("q25", s)))
    if s.method == "zscore":
        return (x - F.col(_stat("mean", s))) / _spread(F.col(_stat("sd", s)))
    raise ValueError(f"unknown scaling method {s.method!r}")


def apply(df: DataFrame, scalers: Sequence[Scaler], fitted: dict[str, DataFrame]) -> DataFrame:
    """Appends one column per scaler to `df`, in order, using `fitted` statistics.

    Each grouping's table is joined on its key: the market-wide row is inlined
    as literals; how to join ticker and sector tables is left to Spark, which
    broadcasts those that turn out small.
    """
    cols = list(df.columns)
    out = df
    for grouping, table in fitted.items():
        if grouping == "all":
            row = table.first()
            out = out.select("*", *[
                F.lit(row[f.name]).cast(f.dataType).alias(f.name)
                for f in table.schema.fields if f.name != "_group"
            ])
        else:
            out = out.join(table, grouping, "left")
    return out.select(*cols, *[_scaled(s).alias(s.output) for s in scalers])


def scale(df: DataFrame, scalers: Sequence[Scaler] = DEFAULT_SCALERS, quantiles: str = "exact",
          approx_above: int | None = None) -> DataFrame:
    """Fits `scalers` on `df` and appends their columns."""
    return apply(df, scalers, fit(df, scalers, quantiles=quantiles, approx_above=approx_above))


def fit_parameters(df: DataFrame, scalers: Sequence[Scaler] = DEFAULT_SCALERS) -> DataFrame:
    """Long table of fitted statistics: one row per (feature, grouping, group_value)."""
    fitted = fit(df, scalers, all_stats=True)
    out = None
    for s in scalers:
        table = fitted[s.grouping]
        key = s.by or "_group"
        rows = table.where(F.col(_stat("n", s)) > 0).select(
            F.lit(s.output).alias("feature"),
            F.lit(s.grouping).alias("grouping"),
            (F.col(key) if s.by else F.lit(None).cast("string")).alias("group_value"),
            F.col(_stat("n", s)).cast("long").alias("n"),
            *[F.col(_stat(name, s)).cast("double").alias(name) for name in STATS[1:]],
        )
        out = rows if out is None else out.unionByName(rows)
    return out
