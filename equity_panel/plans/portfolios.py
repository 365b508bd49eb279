"""Factor portfolios: monthly groups, daily values, and how they compare with the market.

Every month-end the stocks of a month are split into groups by each factor. A
portfolio holds the best group of one factor in equal amounts until the next
month-end. Days without a price use the last one before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start
from ..operators.calendar import open_days
from .factors import BUCKETS, daily_rows, low_volatility, momentum, quality

# Score and best end of each factor.
FACTORS = {"value": ("pbr", "low"), "momentum": ("mom_6m", "high"), "quality": ("quality_score", "high"),
           "low_volatility": ("vol_60", "low"), "size": ("market_cap", "low")}
MARKET = "market"


def _group(score: str, best: str) -> Column:
    """1 for a month's best scores up to BUCKETS; scores equal to nine decimals go by ticker."""
    known, value = F.col(score).isNotNull(), F.round(F.col(score).cast("double"), 9)
    order = value.asc() if best == "low" else value.desc()
    return F.when(known, F.ntile(BUCKETS).over(Window.partitionBy("month", known).orderBy(order, "ticker")))


def classify(cross_section: DataFrame, clean_panel: DataFrame) -> DataFrame:
    """The group of every month-end row by each factor, NULL without a score."""
    key = ["month", "ticker"]
    scored = (
        cross_section.select(*key, "date", F.when(F.col("pbr") > 0, F.col("pbr")).alias("pbr"), "market_cap")
        .join(momentum(cross_section).select(*key, "mom_6m"), key, "left")
        .join(quality(cross_section).select(*key, "quality_score"), key, "left")
        .join(low_volatility(clean_panel, month_ends=True), ["date", "ticker"], "left")
    )
    return scored.select(*key, *(_group(*how).cast("int").alias(f"{name}_group") for name, how in FACTORS.items()))


def _days(calendar: DataFrame) -> DataFrame:
    """Open days with the month whose portfolio is held into each day, and the one held after it."""
    days = open_days(calendar).withColumn("month", month_start("day"))
    ends = days.groupBy("month").agg(F.max("day").alias("end"))
    with_end = days.join(F.broadcast(ends), "month")
    before = F.add_months("month", -1).cast("date")
    return with_end.select("day", before.alias("held"), F.when(F.col("day") == F.col("end"), F.col("month")).otherwise(before).alias("after"),
                           (F.col("day") == F.col("end")).alias("month_end"))


def _filled(clean_panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, day, price) for each open day from a ticker's first price above 0 on."""
    prices = daily_rows(clean_panel.select("date", "ticker", "sector", "close")).where("close > 0")
    last = clean_panel.agg(F.max("date")).first()[0]
    following = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    spans = prices.withColumn("until", F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date")))
    every = spans.select("ticker", F.explode(F.sequence("date", "until")).alias("day"), F.col("close").cast("double").alias("price"))
    return every.join(F.broadcast(open_days(calendar)), "day", "left_semi")


def backtest(groups: DataFrame, clean_panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """The daily value of each factor's best group and of the whole market, from 1 at its first month-end.

    groups has a row per month and ticker as `classify` returns it. `holdings` is
    the number of tickers held after the day.
    """
    last = clean_panel.agg(F.max("date")).first()[0]
    days = _days(calendar).where(F.col("day") <= F.lit(last))
    picks = F.array(F.lit(MARKET), *(F.when(F.col(f"{name}_group") == 1, F.lit(name)) for name in FACTORS))
    chosen = groups.select("month", "ticker", F.explode(F.array_compact(picks)).alias("portfolio"))
    prices = _filled(clean_panel, calendar).join(F.broadcast(days), "day")
    start = prices.where("month_end").select("ticker", F.col("after").alias("month"), F.col("price").alias("paid"))
    members = chosen.join(start, ["month", "ticker"])
    held = prices.select("day", "ticker", F.col("held").alias("month"), "price").join(members, ["month", "ticker"])
    moves = held.groupBy("portfolio", "day").agg(F.avg(F.col("price") / F.col("paid")).alias("move"))
    counts = members.groupBy("portfolio", F.col("month").alias("after")).agg(F.count("*").alias("holdings"))

    # A few hundred days for each of six portfolios.
    grid = days.select("*", F.explode(F.array(*map(F.lit, (MARKET, *FACTORS)))).alias("portfolio"))
    daily = grid.join(moves, ["portfolio", "day"], "left").join(counts, ["portfolio", "after"], "left")
    run = Window.partitionBy("portfolio").orderBy("day")
    earlier = run.rowsBetween(Window.unboundedPreceding, -1)
    closed = F.product(F.when(F.col("month_end"), F.coalesce("move", F.lit(1.0)))).over(earlier)
    started = F.max(F.col("holdings").isNotNull()).over(run)
    value = F.coalesce(closed, F.lit(1.0)) * F.coalesce("move", F.lit(1.0))
    return daily.withColumn("value", value).withColumn("started", started).where("started").select(
        "portfolio", F.col("day").alias("date"), F.coalesce("holdings", F.lit(0)).cast("long").alias("holdings"), "value")


def performance(values: DataFrame) -> DataFrame:
    """Return, risk and worst loss of each portfolio, next to the market's return over the same days."""
    run = Window.partitionBy("portfolio").orderBy("date")
    daily = values.withColumn("change", F.col("value") / F.lag("value").over(run) - 1).withColumn(
        "loss", 1 - F.col("value") / F.max("value").over(run))
    own = daily.groupBy("portfolio").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        (F.max_by("value", "date") / F.min_by("value", "date") - 1).alias("total_return"),
        F.stddev_samp("change").alias("volatility"), F.max("loss").alias("max_drawdown"))
    market = values.where(F.col("portfolio") == MARKET)
    at = lambda day, out: market.select(F.col("date").alias(day), F.col("value").alias(out))
    both = own.join(at("start_date", "bought"), "start_date", "left").join(at("end_date", "sold"), "end_date", "left")
    return both.select("portfolio", "start_date", "end_date", "total_return",
                       (F.col("sold") / F.col("bought") - 1).alias("market_return"), "volatility", "max_drawdown")
