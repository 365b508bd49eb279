"""Incremental refresh and full backfill of the three stores.

One refresh serves prices, fundamentals and market caps, driven by a
`Dataset` description:

1. read the store (or start empty) and finish any rewrite a stopped run left;
2. find the end day (the nearest open day on or before yesterday, within a
   week) and the store's high-water mark; stop if the store is current;
3. load landed rows of the universe from the day after the mark (or 365 days
   back on a cold start) through the end day, last arrival winning per key;
4. merge them over the stored rows of the touched months, newer winning;
5. for prices, recompute daily returns from the first touched month on,
   seeded with each ticker's last earlier close, so a corrected close also
   corrects the next return;
6. stage the merged months, replace exactly those months in the store, and
   read the table back.

One mark serves all tickers of a dataset, so a ticker whose request failed
keeps a gap; the failures are returned so that the range can be reloaded with
an explicit `start`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.columns import month_label
from ..operators.calendar import end_day
from ..operators.dedupe import keep_last
from ..operators.returns import with_daily_return
from ..sources import landed as L
from ..sources.store import (
    finish_pending, last_stored_day, materialize, replace_store, scan_store, write_months,
)
from .ingest import exclusions, landed_rows, universe, window_failures

LOOKBACK_DAYS = 365


@dataclass(frozen=True)
class Dataset:
    name: str
    values: tuple[str, ...]
    store_schema: T.StructType
    with_returns: bool = False
    skip_excluded: bool = False


PRICES = Dataset("price", S.PRICE_VALUES, S.PRICE_STORE, with_returns=True)
FUNDAMENTALS = Dataset("fundamental", S.FUNDAMENTAL_VALUES, S.FUNDAMENTAL_STORE,
                       skip_excluded=True)
MARKET_CAPS = Dataset("market_cap", S.MARKET_CAP_VALUES, S.MARKET_CAP_STORE)
DATASETS = {d.name: d for d in (PRICES, FUNDAMENTALS, MARKET_CAPS)}


@dataclass
class RefreshResult:
    """Outcome of one refresh or backfill.

    `table` is the whole store as read back; `failures` lists (ticker, error)
    of the requests in the loaded window that raised or lacked columns.
    """

    table: DataFrame
    failures: DataFrame
    status: str
    start: dt.date | None
    end: dt.date | None
    rows_written: int = 0


def _store_table(spark: SparkSession, store: str, ds: Dataset) -> DataFrame:
    return scan_store(spark, store, ds.store_schema).select(*ds.store_schema.fieldNames())


def _no_failures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "ticker STRING, error STRING")


def dataset_universe(spark: SparkSession, src: L.MarketSources, ds: Dataset, as_of: dt.date,
                     markets: Sequence[str], skip_excluded: bool | None = None) -> DataFrame:
    tickers = universe(L.ticker_universe(spark, src), as_of, markets)
    skip = ds.skip_excluded if skip_excluded is None else skip_excluded
    if skip:
        tickers = tickers.join(exclusions(spark, src), "ticker", "left_anti")
    return tickers


def new_rows(spark: SparkSession, src: L.MarketSources, ds: Dataset, tickers: DataFrame,
             start: dt.date, end: dt.date) -> DataFrame:
    """Landed rows of the window, one per (date, ticker), named from the universe.

    Keep-last runs before the universe join, so a ticker with many live
    snapshots is cut to one row per day before any shuffle on ticker alone.
    """
    latest = keep_last(landed_rows(spark, src, ds.name, start, end), ["trade_date", "ticker"])
    return latest.join(tickers.select("ticker", "name"), "ticker").select(
        F.col("trade_date").alias("date"), "ticker", "name", *ds.values
    )


def _merge_newer(stored: DataFrame, fresh: DataFrame, cols: Sequence[str],
                 keyed: bool) -> DataFrame:
    """Stored and fresh rows, flagged `_fresh`; with `keyed`, one row per
    (date, ticker), fresh winning, else a plain union (keys cannot meet)."""
    both = stored.select(*cols, F.lit(False).alias("_fresh")).unionByName(
        fresh.select(*cols, F.lit(True).alias("_fresh"))
    )
    if not keyed:
        return both
    return keep_last(both.withColumn("_newer", F.col("_fresh").cast("int")), ["date", "ticker"],
                     ["_newer"]).drop("_newer")


def _returns_from(stored: DataFrame, merged: DataFrame, first_month: str) -> DataFrame:
    """Daily returns of `merged` (months >= first_month), seeded per ticker with
    the last non-NULL stored close before that month."""
    seed = (
        stored.where((F.col("month") < first_month) & F.col("close").isNotNull())
        .groupBy("ticker")
        .agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
        .select("date", "ticker", F.lit(None).cast("string").alias("name"), "close",
                F.lit(True).alias("_seed"))
    )
    rows = merged.select("date", "ticker", "name", "close", "_fresh", F.lit(False).alias("_seed"))
    seed = seed.withColumn("_fresh", F.lit(False))
    return (
        with_daily_return(rows.unionByName(seed))
        .where(~F.col("_seed"))
        .select(*S.PRICE_STORE.fieldNames(), "_fresh")
    )


def refresh(spark: SparkSession, src: L.MarketSources, ds: Dataset, store: str, as_of: dt.date,
            scratch: str, markets: Sequence[str] = ("KOSPI",), start: dt.date | None = None,
            end: dt.date | None = None, report: str | None = None) -> RefreshResult:
    """Upserts the landed rows due since the store's high-water mark.

    With an explicit `start` (and optionally `end`), that range is reloaded
    whatever the mark says, e.g. to fill the gaps of failed requests. With
    `report`, the failures of the window are saved there, in a folder of its
    first day, before the store changes: once it has, a rerun no longer looks
    at that window.
    """
    finish_pending(spark, store, ds.store_schema)
    calendar = L.market_days(spark, src)
    last_day = end if end is not None else end_day(calendar, as_of)
    if last_day is None:
        return RefreshResult(_store_table(spark, store, ds), _no_failures(spark), "no_open_day",
                             None, None)
    mark = last_stored_day(spark, store, ds.store_schema)
    if start is None:
        if mark is not None and mark >= last_day:
            return RefreshResult(_store_table(spark, store, ds), _no_failures(spark), "fresh",
                                 mark + dt.timedelta(days=1), last_day)
        start = (mark + dt.timedelta(days=1) if mark is not None
                 else as_of - dt.timedelta(days=LOOKBACK_DAYS))
    tickers = dataset_universe(spark, src, ds, as_of, markets)
    fresh = new_rows(spark, src, ds, tickers, start, last_day)
    failures = window_failures(L.fetch_requests(spark, src), ds.name, tickers, start, last_day)
    if report is not None:
        failures.write.mode("overwrite").parquet(f"{report}/start={start}")

    first_month = start.strftime("%Y-%m")
    stored = scan_store(spark, store, ds.store_schema)
    cols = ds.store_schema.fieldNames()
    # Loading past the mark cannot meet a stored key, so the rows are simply
    # added; only an explicit reload of stored days needs the keyed merge.
    disjoint = mark is None or start > mark
    if ds.with_returns:
        region = stored.where(F.col("month") >= first_month)
        value_cols = [c for c in cols if c != "return_pct"]
        merged = _merge_newer(region.select(*value_cols), fresh, value_cols, not disjoint)
        out = _returns_from(stored, merged, first_month) if mark is not None \
            else with_daily_return(merged)
    else:
        region = stored.where(F.col("month").between(first_month, last_day.strftime("%Y-%m")))
        out = _merge_newer(region.select(*cols), fresh, cols, not disjoint)
    # Nothing is rewritten when no landed row arrived for the window.
    n = write_months(spark, out, store, ds.store_schema, scratch, fresh_flag="_fresh")
    status = "loaded" if n else "nothing_arrived"
    return RefreshResult(_store_table(spark, store, ds), failures, status, start, last_day, n)


def reload_prices(spark: SparkSession, store: str, arrived: DataFrame, tickers: DataFrame,
                  scratch: str) -> int:
    """Repairs a price store with rows that arrived for requests repeated later.

    `arrived` holds landed bars and `tickers` the (ticker, name) to repair.
    Per (date, ticker) the last arrival replaces the stored row, also with a
    missing close, or is added; the returns of the repaired tickers follow from
    the new closes. Months in which no row changes are not rewritten, so
    repairing twice changes nothing. Returns the number of changed rows.
    """
    finish_pending(spark, store, S.PRICE_STORE)
    latest = keep_last(arrived, ["trade_date", "ticker"]).drop("name")
    fresh = latest.join(tickers.select("ticker", "name"), "ticker")
    fresh = materialize(fresh.select(F.col("trade_date").alias("date"), "ticker", "name", "close"), "reloaded")
    stored = scan_store(spark, store, S.PRICE_STORE)
    repaired = fresh.select("ticker").distinct()
    before = stored.join(repaired, "ticker", "left_semi")
    merged = with_daily_return(_merge_newer(before, fresh, fresh.columns, keyed=True))
    cols = S.PRICE_STORE.fieldNames()
    old = before.select("date", "ticker", F.struct(*cols).alias("_old"))
    after = merged.select(*cols).join(old, ["date", "ticker"], "left")
    changed = ~F.col("_old").eqNullSafe(F.struct(*cols))
    after = materialize(after.select(*cols, month_label("date").alias("month"), changed.alias("_changed")), "repaired")
    # One short text per month of the store.
    months = [r.month for r in after.where("_changed").select("month").distinct().collect()]
    if not months:
        return 0
    others = stored.where(F.col("month").isin(months)).join(repaired, "ticker", "left_anti")
    rows = others.withColumn("_changed", F.lit(False)).unionByName(after.where(F.col("month").isin(months)))
    return write_months(spark, rows, store, S.PRICE_STORE, scratch, fresh_flag="_changed")


def backfill(spark: SparkSession, src: L.MarketSources, ds: Dataset, store: str,
             as_of: dt.date, scratch: str, markets: Sequence[str] = ("KOSPI",)) -> RefreshResult:
    """Loads the 365 days through `as_of` itself and replaces the whole store.

    No high-water mark is read and no exclusion list is applied.
    """
    start = as_of - dt.timedelta(days=LOOKBACK_DAYS)
    tickers = dataset_universe(spark, src, ds, as_of, markets, skip_excluded=False)
    fresh = new_rows(spark, src, ds, tickers, start, as_of)
    out = with_daily_return(fresh) if ds.with_returns else fresh
    n = replace_store(spark, out.select(*ds.store_schema.fieldNames()), store,
                      ds.store_schema, scratch)
    failures = window_failures(L.fetch_requests(spark, src), ds.name, tickers, start, as_of)
    return RefreshResult(_store_table(spark, store, ds), failures, "replaced", start, as_of, n)


def refresh_plan(spark: SparkSession, src: L.MarketSources, as_of: dt.date,
                 stores: dict[str, str] | None = None) -> DataFrame:
    """Per dataset: the high-water mark, the end day, the first day to load, and
    whether the dataset is already current.

    Without `stores`, the mark is taken over the landed table itself.
    """
    e = end_day(L.market_days(spark, src), as_of)
    rows = []
    for name, ds in DATASETS.items():
        if stores is None:
            frame = L.landed(spark, src, name).select(F.col("trade_date").alias("date"))
        else:
            frame = scan_store(spark, stores[name], ds.store_schema).select("date")
        rows.append(frame.agg(F.max("date").alias("high_water_mark"))
                    .select(F.lit(name).alias("dataset"), "high_water_mark"))
    marks = rows[0].unionByName(rows[1]).unionByName(rows[2])
    hwm = F.col("high_water_mark")
    end = F.lit(e).cast("date")
    return marks.select(
        "dataset",
        hwm,
        end.alias("end_day"),
        F.coalesce(F.date_add(hwm, 1), F.date_sub(F.lit(as_of), LOOKBACK_DAYS)).alias("start_day"),
        (hwm.isNotNull() & end.isNotNull() & (hwm >= end)).alias("is_fresh"),
    )
