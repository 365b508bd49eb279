"""Monthly factor analysis on the clean panel.

Factors use each ticker's month-end row: the latest day of the month, with the
latest non-NULL close of the month. Months are calendar months, matched by
month arithmetic rather than row offsets, so a ticker that skipped a month has
no return for the month after the gap.

Cross-sectional steps (ranks, buckets) partition by month (and factor or
sector): a month's cross-section holds one row per listed ticker, a few
thousand on an exchange, so these windows stay small while the history grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start

BUCKETS = 5
FACTORS = ("value_pbr", "momentum_6m", "size")
# Bucket held long for each factor: cheap, small, and past winners.
LONG_BUCKET = {"value_pbr": 1, "size": 1, "momentum_6m": 5}


def daily_rows(clean_panel: DataFrame) -> DataFrame:
    """The clean panel without sector, one row per (date, ticker)."""
    return clean_panel.drop("sector").dropDuplicates(["date", "ticker"])


def month_end(clean_panel: DataFrame) -> DataFrame:
    """One row per (month, ticker): the month's last row, with its last non-NULL close."""
    # Rows that repeat a day for a second sector change neither maximum.
    c = clean_panel
    last = F.struct("market_cap", "per", "pbr", "eps", "bps")
    m = c.groupBy(month_start("date").alias("month"), "ticker").agg(
        F.max("date").alias("date"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.max_by(last, "date").alias("_last"),
    )
    return m.select("month", "ticker", "date", "close",
                    *[F.col(f"_last.{c}").alias(c) for c in ("market_cap", "per", "pbr", "eps",
                                                              "bps")])


def _ratio_to_earlier(m: DataFrame, months: int, out: str, value: str = "close") -> DataFrame:
    """Adds `out` = value / value of the same ticker `months` calendar months earlier - 1."""
    earlier = m.select("ticker", F.add_months("month", months).alias("month"),
                       F.col(value).alias("_earlier"))
    joined = m.join(earlier, ["ticker", "month"], "left")
    e = F.col("_earlier")
    return joined.withColumn(
        out, F.when(e != 0, F.col(value).cast("double") / e.cast("double") - F.lit(1.0))
    ).drop("_earlier")


def monthly_returns(cross_section: DataFrame) -> DataFrame:
    return _ratio_to_earlier(cross_section, 1, "monthly_return").select(
        "month", "ticker", "monthly_return"
    )


def momentum(cross_section: DataFrame) -> DataFrame:
    m = _ratio_to_earlier(cross_section, 3, "mom_3m")
    m = _ratio_to_earlier(m, 6, "mom_6m")
    return m.select("month", "ticker", "mom_3m", "mom_6m")


def _positive_rank(value: str) -> Column:
    positive = F.col(value) > 0
    w = Window.partitionBy("month", positive).orderBy(value)
    return F.when(positive, F.rank().over(w)).cast("int")


def value_ranks(cross_section: DataFrame) -> DataFrame:
    """Cheapness ranks among positive ratios: 1 is the lowest positive value."""
    rows = cross_section.where((F.col("pbr") > 0) | (F.col("per") > 0))
    return rows.select("month", "ticker", "pbr", "per",
                       _positive_rank("pbr").alias("pbr_rank"),
                       _positive_rank("per").alias("per_rank"))


def size_ranks(cross_section: DataFrame) -> DataFrame:
    w = Window.partitionBy("month").orderBy("market_cap")
    return cross_section.where(F.col("market_cap").isNotNull()).select(
        "month", "ticker", "market_cap", F.rank().over(w).cast("int").alias("size_rank")
    )


def low_volatility(clean_panel: DataFrame, length: int = 60, month_ends: bool = False) -> DataFrame:
    """Sample deviation of the last `length` daily returns, once a ticker has that many.

    With `month_ends`, only for each ticker's last day of a month, which spares the
    deviations of all other days.
    """
    if month_ends:
        return _month_end_volatility(clean_panel, length)
    c = daily_rows(clean_panel)
    w = Window.partitionBy("ticker").orderBy("date")
    frame = w.rowsBetween(-(length - 1), 0)
    return (
        c.select("date", "ticker", "return_pct",
                 F.row_number().over(w).alias("_n"),
                 F.stddev_samp("return_pct").over(frame).alias("vol_60"))
        .where(F.col("_n") >= length)
        .select("date", "ticker", "vol_60")
    )


def _month_end_volatility(clean_panel: DataFrame, length: int) -> DataFrame:
    # Rows that repeat a day for a second sector are equal in these columns.
    day = F.struct("date", "return_pct")
    history = clean_panel.groupBy("ticker").agg(F.sort_array(F.collect_set(day)).alias("days")).where(F.size("days") >= length)
    month = lambda place: month_start(F.get("days", place)["date"])
    # The n-th day is the last of its month if the next one has another month, or is missing.
    ends = F.filter(F.sequence(F.lit(length), F.size("days")), lambda n: ~month(n - 1).eqNullSafe(month(n)))
    spans = F.transform(ends, lambda n: F.struct(F.get("days", n - 1)["date"].alias("date"), F.slice("days", n - length + 1, length).alias("last")))
    each = history.select("ticker", F.explode(spans).alias("span")).select("ticker", "span.date", F.explode("span.last.return_pct").alias("return_pct"))
    return each.groupBy("date", "ticker").agg(F.stddev_samp("return_pct").alias("vol_60"))


def quality(cross_section: DataFrame, growth_months: int = 3, stability_months: int = 6
            ) -> DataFrame:
    """Return on equity and stability of earnings growth, with a combined score.

    roe = eps / bps for positive book value. eps_growth = change of eps over
    `growth_months` calendar months relative to its absolute earlier value.
    growth_volatility = sample deviation of the month-on-month eps growth over
    the last `stability_months` month-ends (at least three). quality_score =
    mean of the month's percent ranks of roe (high is good) and of
    growth_volatility (low is good), over the ranks available.
    """
    m = cross_section.select("month", "ticker", "eps", "bps")
    prev = m.select("ticker", F.add_months("month", 1).alias("month"),
                    F.col("eps").alias("_eps_1"))
    back = m.select("ticker", F.add_months("month", growth_months).alias("month"),
                    F.col("eps").alias("_eps_g"))
    x = m.join(prev, ["ticker", "month"], "left").join(back, ["ticker", "month"], "left")
    g1 = F.when(F.col("_eps_1") != 0, (F.col("eps") - F.col("_eps_1")) / F.abs(F.col("_eps_1")))
    gg = F.when(F.col("_eps_g") != 0, (F.col("eps") - F.col("_eps_g")) / F.abs(F.col("_eps_g")))
    x = x.select(
        "month", "ticker",
        F.when(F.col("bps") > 0, F.col("eps") / F.col("bps")).alias("roe"),
        gg.alias("eps_growth"), g1.alias("_g1"),
    )
    month_index = F.year("month") * 12 + F.month("month")
    span = Window.partitionBy("ticker").orderBy(month_index) \
        .rangeBetween(-(stability_months - 1), 0)
    vol = F.when(F.count("_g1").over(span) >= 3, F.stddev_samp("_g1").over(span))
    x = x.withColumn("growth_volatility", vol)
    roe_rank = _percent_rank_where("roe", ascending=True)
    vol_rank = _percent_rank_where("growth_volatility", ascending=False)
    parts = F.array(roe_rank, vol_rank)
    present = F.filter(parts, lambda v: v.isNotNull())
    score = F.when(F.size(present) > 0,
                   F.aggregate(present, F.lit(0.0), lambda a, v: a + v) / F.size(present))
    return x.select("month", "ticker", "roe", "eps_growth", "growth_volatility",
                    score.alias("quality_score"))


def _percent_rank_where(value: str, ascending: bool) -> Column:
    present = F.col(value).isNotNull()
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy("month", present).orderBy(order)
    return F.when(present, F.percent_rank().over(w))


def factor_scores(cross_section: DataFrame) -> DataFrame:
    """(factor, month, ticker, score) for the bucketed factors; NULL scores dropped."""
    mom = momentum(cross_section)
    value = cross_section.select(F.lit("value_pbr").alias("factor"), "month", "ticker",
                                 F.when(F.col("pbr") > 0, F.col("pbr")).alias("score"))
    momentum_6m = mom.select(F.lit("momentum_6m").alias("factor"), "month", "ticker",
                             F.col("mom_6m").alias("score"))
    size = cross_section.select(F.lit("size").alias("factor"), "month", "ticker",
                                F.col("market_cap").cast("double").alias("score"))
    return value.unionByName(momentum_6m).unionByName(size).where(F.col("score").isNotNull())


def next_month_returns(monthly: DataFrame) -> DataFrame:
    """(month, ticker, next_return): the ticker's return over the following month."""
    return monthly.select(F.add_months("month", -1).alias("month"), "ticker",
                          F.col("monthly_return").alias("next_return"))


def bucketed(scores: DataFrame, groups: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Adds `bucket` 1..buckets: equal-count groups by score then ticker, larger first."""
    w = Window.partitionBy(*groups).orderBy("score", "ticker")
    return scores.withColumn("bucket", F.ntile(buckets).over(w).cast("int"))


def quintile_returns(cross_section: DataFrame, monthly: DataFrame) -> DataFrame:
    scores = factor_scores(cross_section)
    b = bucketed(scores, ["factor", "month"])
    b = b.join(next_month_returns(monthly), ["month", "ticker"], "left")
    return (
        b.groupBy("factor", "month", "bucket")
        .agg(F.count("*").alias("tickers"), F.count("next_return").alias("with_return"),
             F.avg("next_return").alias("mean_next_return"))
        .select("factor", "month", "bucket", F.col("tickers").cast("long"),
                F.col("with_return").cast("long"), "mean_next_return")
    )


def long_short(quintiles: DataFrame) -> DataFrame:
    """Long minus short bucket per (factor, month), compounded over months."""
    long_b = F.create_map(*[x for f, b in LONG_BUCKET.items() for x in (F.lit(f), F.lit(b))])
    short_of = F.when(long_b[F.col("factor")] == 1, F.lit(BUCKETS)).otherwise(F.lit(1))
    q = quintiles.withColumn("_long", long_b[F.col("factor")]).withColumn("_short", short_of)
    legs = q.groupBy("factor", "month").agg(
        F.max(F.when(F.col("bucket") == F.col("_long"), F.col("mean_next_return"))).alias("_l"),
        F.max(F.when(F.col("bucket") == F.col("_short"), F.col("mean_next_return"))).alias("_s"),
    )
    spread = F.col("_l") - F.col("_s")
    run = Window.partitionBy("factor").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return legs.select("factor", "month", spread.alias("spread")).withColumn(
        "cum_growth",
        F.when(F.col("spread").isNotNull(), F.product(F.lit(1.0) + F.col("spread")).over(run)),
    )


def ticker_sectors(clean_panel: DataFrame) -> DataFrame:
    """Distinct (ticker, sector) pairs of the panel, NULL sectors left out."""
    return clean_panel.where(F.col("sector").isNotNull()).select("ticker", "sector").distinct()


def sector_quintile_returns(cross_section: DataFrame, monthly: DataFrame,
                            sectors: DataFrame) -> DataFrame:
    scores = factor_scores(cross_section).join(sectors, "ticker")
    b = bucketed(scores, ["factor", "month", "sector"])
    b = b.join(next_month_returns(monthly), ["month", "ticker"], "left")
    return (
        b.groupBy("factor", "month", "sector", "bucket")
        .agg(F.count("*").alias("tickers"), F.avg("next_return").alias("mean_next_return"))
        .select("factor", "month", "sector", "bucket", F.col("tickers").cast("long"),
                "mean_next_return")
    )


def sector_balanced(monthly: DataFrame, sectors: DataFrame) -> DataFrame:
    """Equal weight per sector, then per ticker within it: next month's return."""
    nxt = next_month_returns(monthly).where(F.col("next_return").isNotNull())
    rows = nxt.join(sectors, "ticker")
    per_sector = rows.groupBy("month", "sector").agg(
        F.avg("next_return").alias("sector_return"))
    tickers = rows.groupBy("month").agg(F.count_distinct("ticker").alias("tickers"))
    port = per_sector.groupBy("month").agg(
        F.count("*").alias("sectors"), F.avg("sector_return").alias("portfolio_return"))
    return port.join(tickers, "month").select(
        "month", F.col("sectors").cast("long"), F.col("tickers").cast("long"), "portfolio_return"
    )
