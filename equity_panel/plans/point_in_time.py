"""Month-end cross-sections of what was known on the day.

Two times decide whether a landed row counts for a month-end: the trading day it
is about, and when it arrived. Both only grow, so every row has one first month-end
from which on it is known. Rows are reduced to the best one per ticker and first
month-end; the best of all months so far is then a running maximum over a few
rows per ticker. Rows that arrive later never change an earlier cross-section.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null, month_start
from ..operators.calendar import open_days
from ..sources import landed as L
from .ingest import exclusions

# The exchange's midnight, in hours before that of UTC.
AHEAD_OF_UTC = 9


def month_ends(calendar: DataFrame, first: dt.date, last: dt.date) -> list[dt.date]:
    """The last open day of each month from first to last: a dozen dates a year."""
    days = open_days(calendar).where(F.col("day").between(F.lit(first), F.lit(last)))
    rows = days.groupBy(month_start("day").alias("month")).agg(F.max("day").alias("day")).collect()
    return sorted(r.day for r in rows)


def _cut_off(day: dt.date) -> dt.datetime:
    """The end of a day at the exchange, as an instant."""
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return midnight - dt.timedelta(hours=AHEAD_OF_UTC)


def _landed_batches(requests: DataFrame, dataset: str, ends: list[dt.date]) -> list[int | None]:
    """The greatest batch of a dataset that was requested before each month-end's cut-off."""
    if not ends:
        return []
    own = requests.where(F.col("dataset") == dataset)
    known = [F.max(F.when(F.col("requested_at") < F.lit(_cut_off(d)), F.col("batch_id"))) for d in ends]
    return list(own.agg(*(k.alias(f"m{i}") for i, k in enumerate(known))).first())


def _latest(rows: DataFrame, ends: list[dt.date], arrived: list[Column], values: list[str]) -> DataFrame:
    """(ticker, number, latest): the best row known at each month-end on which a ticker's changes."""
    first = F.lit(None).cast("int")
    for number in reversed(range(len(ends))):
        first = F.when((F.col("trade_date") <= F.lit(ends[number])) & arrived[number], number).otherwise(first)
    best = F.max(F.struct("trade_date", "batch_id", "seq", *values)).alias("latest")
    return rows.withColumn("number", first).where("number is not null").groupBy("ticker", "number").agg(best)


def cross_sections(spark: SparkSession, src: L.MarketSources, first: dt.date, last: dt.date,
                   market: str = "KOSPI") -> DataFrame:
    """One row per month-end from first to last and listed ticker with a known price.

    From prices, market caps and fundamentals a ticker takes its known row with the
    latest trading day, and among equal days the one that arrived last.
    """
    ends = month_ends(L.market_days(spark, src), first, last)
    requests = L.fetch_requests(spark, src)
    received = [F.col("received_at") < F.lit(_cut_off(d)) for d in ends]
    by_batch = lambda name: [F.lit(False) if b is None else F.col("batch_id") <= b for b in _landed_batches(requests, name, ends)]
    caps, funds = ["market_cap"], ["bps", "per", "pbr", "eps"]
    prices = L.price_bars(spark, src).where("close is not null")
    tables = {
        "price": _latest(prices, ends, received, ["close"]),
        "cap": _latest(L.market_caps_raw(spark, src), ends, by_batch("market_cap"), caps),
        "fundamental": _latest(L.fundamentals_raw(spark, src), ends, by_batch("fundamental"), funds),
    }
    dates = F.array(*map(F.lit, ends)) if ends else F.array().cast("array<date>")
    tickers = L.ticker_universe(spark, src).where(F.col("market") == market).join(exclusions(spark, src), "ticker", "left_anti")
    known = tickers.select("ticker", "listed_on", "delisted_on", F.posexplode(dates).alias("number", "day"))
    so_far = Window.partitionBy("ticker").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    for name, table in tables.items():
        known = known.join(table.withColumnRenamed("latest", name), ["ticker", "number"], "left").withColumn(name, F.max(name).over(so_far))
    listed = "(listed_on is null or listed_on <= day) and (delisted_on is null or delisted_on > day)"
    return known.where(listed).where("price is not null").select(
        month_start("day").alias("month"), "ticker",
        F.col("price.trade_date").alias("price_date"), "price.close",
        F.col("cap.trade_date").alias("cap_date"), "cap.market_cap",
        F.col("fundamental.trade_date").alias("fundamentals_date"), "fundamental.bps",
        finite_or_null("fundamental.per").alias("per"), finite_or_null("fundamental.pbr").alias("pbr"), "fundamental.eps",
    )
