"""Checks of the landed data and the reference files.

They find what the refresh design leaves behind: restated closes, repeated or
missing sector rows, days a ticker never got, failed requests still to reload,
stale exclusion entries, bars stamped on closed days, and how late bars land.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import local_market_date, pad_ticker
from ..operators.calendar import open_days
from ..operators.dedupe import keep_last
from .ingest import request_failures


def refresh_batches(requests: DataFrame) -> DataFrame:
    """Distinct batch ids of refresh runs (batches with logged requests)."""
    return requests.select("batch_id").distinct()


def price_restatements(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """(trade_date, ticker) keys that refresh runs delivered with different closes."""
    runs = refresh_batches(requests)
    arrival = F.struct("batch_id", "seq")
    return (
        bars.join(runs, "batch_id", "left_semi")
        .groupBy("trade_date", "ticker")
        .agg(
            F.min_by("close", arrival).alias("first_close"),
            F.max_by("close", arrival).alias("last_close"),
            F.count_distinct("close").alias("versions"),
        )
        .where(F.col("versions") >= 2)
        .select("trade_date", "ticker", "first_close", "last_close",
                F.col("versions").cast("long"))
    )


def sector_duplicates(sheet: DataFrame) -> DataFrame:
    """Tickers with two or more sheet rows; conflicting when sectors differ."""
    return (
        sheet.select(pad_ticker("code").alias("ticker"), "sector")
        .groupBy("ticker")
        .agg(F.count("*").alias("sheet_rows"), F.count_distinct("sector").alias("sectors"))
        .where(F.col("sheet_rows") >= 2)
        .select("ticker", F.col("sheet_rows").cast("long"), F.col("sectors").cast("long"),
                (F.col("sectors") > 1).alias("conflicting"))
    )


def missing_sector_tickers(prices: DataFrame, sheet: DataFrame, tickers: DataFrame) -> DataFrame:
    """Tickers with price rows and no sheet row at all, with their price row count."""
    listed = sheet.select(pad_ticker("code").alias("ticker"))
    counts = prices.groupBy("ticker").agg(F.count("*").alias("price_rows"))
    return (
        counts.join(listed, "ticker", "left_anti")
        .join(tickers.select("ticker", "name"), "ticker", "left")
        .select("ticker", "name", F.col("price_rows").cast("long"))
    )


def _open_days_between(calendar: DataFrame, start: dt.date, end: dt.date) -> list:
    # The calendar is bounded (one row per day) and does not grow with the data,
    # so its open days in a window come back to the driver as one short list.
    rows = open_days(calendar).where(F.col("day").between(F.lit(start), F.lit(end))).collect()
    return sorted(r.day for r in rows)


def ticker_gap_days(prices: DataFrame, universe: DataFrame, calendar: DataFrame,
                    start: dt.date, end: dt.date) -> DataFrame:
    """(ticker, date): open days in [start, end], on or after listing, with no price row.

    Each universe ticker expands to the window's open days (a short literal
    list), and the stored keys are anti-joined away.
    """
    days = _open_days_between(calendar, start, end)
    grid = universe.select(
        "ticker", "listed_on",
        F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")).alias("date"),
    ).where(F.col("listed_on").isNull() | (F.col("listed_on") <= F.col("date")))
    return grid.join(prices.select("ticker", "date"), ["ticker", "date"], "left_anti").select(
        "ticker", "date"
    )


def reload_failed_ranges(requests: DataFrame, landed_keys: DataFrame, calendar: DataFrame,
                         tickers: DataFrame) -> DataFrame:
    """Failed requests whose window still has open days without a landed row.

    `landed_keys` holds (dataset, ticker, trade_date) of every landed row. Each
    failed request expands to its window's days, which are kept when open and
    inside the ticker's known listing span, then anti-joined with the keys.
    """
    failed = request_failures(requests)
    days = (
        failed.select("batch_id", "dataset", "ticker", "window_start", "window_end",
                      F.explode(F.sequence("window_start", "window_end")).alias("day"))
        .join(F.broadcast(open_days(calendar)), "day", "left_semi")
        .join(tickers.select("ticker", "listed_on", "delisted_on"), "ticker", "left")
        .where((F.col("listed_on").isNull() | (F.col("day") >= F.col("listed_on")))
               & (F.col("delisted_on").isNull() | (F.col("day") < F.col("delisted_on"))))
    )
    # Only keys of tickers that failed can meet one of these days.
    keys = landed_keys.select("dataset", "ticker", F.col("trade_date").alias("day")).join(
        failed.select("dataset", "ticker"), ["dataset", "ticker"], "left_semi"
    )
    missing = days.join(keys, ["dataset", "ticker", "day"], "left_anti")
    return (
        missing.groupBy("batch_id", "dataset", "ticker", "window_start", "window_end")
        .agg(F.count("*").alias("missing_days"))
        .select("batch_id", "dataset", "ticker", "window_start", "window_end",
                F.col("missing_days").cast("long"))
    )


def exclusion_list_drift(excluded: DataFrame, requests: DataFrame, fundamentals: DataFrame,
                         tickers: DataFrame) -> DataFrame:
    """Exclusion entries and tickers whose fundamentals responses lack value fields."""
    lacking = (
        request_failures(requests.where(F.col("error").isNull()))
        .where(F.col("dataset") == "fundamental")
        .select("ticker").distinct()
    )
    x = excluded.select("ticker", F.lit(True).alias("in_list"))
    lk = lacking.select("ticker", F.lit(True).alias("lacks_fields"))
    with_rows = fundamentals.select("ticker").distinct().withColumn("has_rows", F.lit(True))
    listed = tickers.select("ticker").distinct().withColumn("listed", F.lit(True))
    both = x.join(lk, "ticker", "full")
    out = both.join(with_rows, "ticker", "left").join(listed, "ticker", "left")
    return out.select(
        "ticker",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c)
          for c in ("in_list", "lacks_fields", "has_rows", "listed")],
    )


def closed_day_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct landed bars whose trade day is closed or outside the calendar."""
    opened = F.broadcast(open_days(calendar).withColumnRenamed("day", "trade_date"))
    known = F.broadcast(calendar.select(F.col("day").alias("trade_date"),
                                        F.lit(True).alias("in_calendar")))
    return (
        bars.join(opened, "trade_date", "left_anti")
        .dropDuplicates(["batch_id", "seq"])
        .join(known, "trade_date", "left")
        .select("batch_id", "seq", "trade_date", "ticker", "close",
                F.coalesce(F.col("in_calendar"), F.lit(False)).alias("in_calendar"))
    )


def arrival_lateness(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Bars per lateness in days (local arrival date minus trade day), split into
    refresh-run responses and live snapshots."""
    runs = refresh_batches(requests).withColumn("_run", F.lit(True))
    rows = (
        bars.dropDuplicates(["batch_id", "seq"])
        .join(runs, "batch_id", "left")
        .select(
            F.datediff(local_market_date("received_at"), F.col("trade_date"))
            .cast("int").alias("lateness_days"),
            F.coalesce(F.col("_run"), F.lit(False)).alias("_run"),
        )
    )
    return rows.groupBy("lateness_days").agg(
        F.count("*").cast("long").alias("bars"),
        F.count_if(F.col("_run")).cast("long").alias("run_bars"),
        F.count_if(~F.col("_run")).cast("long").alias("live_bars"),
    )


def close_reconciliation(prices: DataFrame, bars: DataFrame, caps: DataFrame, requests: DataFrame,
                         tolerance: float = 0.5) -> DataFrame:
    """Stored closes that differ from market capitalisation per share.

    `bars` holds the landed rows of the stored range, so the last to arrive of a
    key supplied its close. `from_refresh` tells closes that a refresh run sent from
    live prices, which stay where the closing request failed.
    """
    key = ["date", "ticker"]
    supplied = keep_last(bars.select("trade_date", "ticker", "batch_id", "seq"), ["trade_date", "ticker"])
    latest = keep_last(caps, ["trade_date", "ticker"]).where("shares_out > 0")
    implied = latest.select(F.col("trade_date").alias("date"), "ticker",
                            (F.col("market_cap") / F.col("shares_out")).alias("implied_close"))
    apart = prices.join(implied, key).where(F.abs(F.col("close") - F.col("implied_close")) > tolerance)
    sent = refresh_batches(requests.where("dataset = 'price'")).select("batch_id", F.lit(True).alias("sent"))
    return (
        apart.join(supplied.withColumnRenamed("trade_date", "date"), key)
        .join(sent, "batch_id", "left")
        .select(*key, "close", "implied_close", F.coalesce("sent", F.lit(False)).alias("from_refresh"))
    )
