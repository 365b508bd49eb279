"""Universe selection, provider request failures, and ingest of landed rows.

The provider's responses have already landed as tables (one row per bar sent,
tagged with its batch and position), and every request of a refresh run is
logged with its error or its response header. Ingest selects the rows of a
universe and a trading-day window, stamps them with the universe's current
names, and reports the requests whose rows are missing or unusable so that a
load carries on without them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.columns import finite_or_null
from ..sources import landed as L
from ..sources import sheets
from ..sources.store import new_scratch


def universe(tickers: DataFrame, as_of: dt.date, markets: Sequence[str] = ("KOSPI",),
             require_listed: bool = False) -> DataFrame:
    """Tickers of `markets` still listed after `as_of`, with current names.

    With `require_listed`, tickers listed after `as_of` are left out too.
    Markets are matched exactly.
    """
    cond = F.col("market").isin(list(markets)) & (
        F.col("delisted_on").isNull() | (F.col("delisted_on") > F.lit(as_of))
    )
    if require_listed:
        cond = cond & (F.col("listed_on").isNull() | (F.col("listed_on") <= F.lit(as_of)))
    return tickers.where(cond).select("ticker", "name", "market")


def _required_fields() -> F.Column:
    expr = None
    for dataset, fields in S.REQUIRED_FIELDS.items():
        arr = F.array(*[F.lit(f) for f in fields])
        expr = (F.when(F.col("dataset") == dataset, arr) if expr is None
                else expr.when(F.col("dataset") == dataset, arr))
    return expr


def request_failures(requests: DataFrame) -> DataFrame:
    """Requests that raised, or whose response lacks a column the dataset needs.

    reason = the error text, else 'missing columns: ' and the missing names in
    the dataset's column order. An empty response (no rows, no error) is fine.
    """
    have = F.coalesce(F.col("fields"), F.array().cast("array<string>"))
    missing = F.filter(_required_fields(), lambda f: ~F.array_contains(have, f))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(
        F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))
    )
    return (
        requests.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("batch_id", "dataset", "ticker", "window_start", "window_end", "reason")
    )


def window_failures(requests: DataFrame, dataset: str, tickers: DataFrame,
                    start: dt.date, end: dt.date) -> DataFrame:
    """(ticker, error) for failed requests of `dataset` overlapping [start, end]."""
    return (
        request_failures(requests)
        .where(
            (F.col("dataset") == dataset)
            & (F.col("window_start") <= F.lit(end))
            & (F.col("window_end") >= F.lit(start))
        )
        .join(tickers.select("ticker"), "ticker", "left_semi")
        .select("ticker", F.col("reason").alias("error"), "batch_id", "window_start",
                "window_end")
    )


def landed_rows(spark: SparkSession, src: L.MarketSources, dataset: str, start: dt.date,
                end: dt.date) -> DataFrame:
    """Landed rows of `dataset` with trade_date in [start, end] (pushed to the scan).

    Value doubles that are NaN or infinite become NULL.
    """
    values = {"price": S.PRICE_VALUES, "fundamental": S.FUNDAMENTAL_VALUES,
              "market_cap": S.MARKET_CAP_VALUES}[dataset]
    df = L.landed(spark, src, dataset).where(
        F.col("trade_date").between(F.lit(start), F.lit(end))
    )
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for v in values:
        c = finite_or_null(v) if fields[v].simpleString() == "double" else F.col(v)
        cols.append(c.alias(v))
    return df.select("batch_id", "seq", "trade_date", "ticker", *cols)


def exclusions(spark: SparkSession, src: L.MarketSources) -> DataFrame:
    return sheets.exclusion_set(sheets.exclusion_lists(spark, src))


@dataclass
class Landing:
    """Rows and failures of one ingest, landed together once."""

    landed: DataFrame

    def rows(self) -> DataFrame:
        return self.landed.where(F.col("error").isNull()).drop("error")

    def failures(self) -> DataFrame:
        return self.landed.where(F.col("error").isNotNull()).select("ticker", "error")


def ingest(spark: SparkSession, src: L.MarketSources, dataset: str, start: dt.date,
           end: dt.date, as_of: dt.date, markets: Sequence[str] = ("KOSPI",),
           skip_excluded: bool = False, scratch: str | None = None) -> Landing:
    """Typed, tagged rows of the universe for [start, end], with failed requests.

    Every landed row is kept, repeats included: merging belongs to the refresh.
    Rows and failures are written once to the scratch area before they are
    split, so later actions never rerun the scan and the lookups.
    """
    tickers = universe(L.ticker_universe(spark, src), as_of, markets)
    if skip_excluded:
        tickers = tickers.join(exclusions(spark, src), "ticker", "left_anti")
    names = tickers.select("ticker", "name")
    rows = landed_rows(spark, src, dataset, start, end).join(names, "ticker")
    values = [c for c in rows.columns
              if c not in ("batch_id", "seq", "trade_date", "ticker", "name")]
    rows = rows.select(
        F.col("trade_date").alias("date"), "ticker", "name", *values, "batch_id", "seq",
        F.lit(None).cast("string").alias("error"),
    )
    fails = window_failures(L.fetch_requests(spark, src), dataset, tickers, start, end)
    fails = fails.select(
        F.lit(None).cast("date").alias("date"), "ticker", F.lit(None).cast("string").alias("name"),
        *[F.lit(None).cast(rows.schema[v].dataType).alias(v) for v in values],
        "batch_id", F.lit(None).cast("int").alias("seq"), "error",
    )
    combined = rows.unionByName(fails)
    path = scratch or new_scratch(spark, f"landing-{dataset}")
    combined.write.mode("errorifexists").parquet(path)
    return Landing(spark.read.schema(combined.schema).parquet(path))


def fetch_from_provider(spark: SparkSession, tickers: DataFrame, fetch, dataset: str,
                        start: dt.date, end: dt.date, partitions: int | None = None,
                        scratch: str | None = None) -> Landing:
    """Calls a provider for each ticker on the executors and lands the responses once.

    `fetch(ticker, start, end)` returns a pandas DataFrame with a `date` column
    and the dataset's value columns, or raises. Tickers are spread over
    `partitions` tasks (which also bounds the concurrent load on the provider).
    An empty response is skipped; a raised error or a response lacking a
    required column becomes a failure row, and the other tickers carry on.
    The output is written to the scratch area before it is split, so retries
    and later actions never call the provider again.
    """
    import pandas as pd

    store = {"price": S.PRICE_STORE, "fundamental": S.FUNDAMENTAL_STORE,
             "market_cap": S.MARKET_CAP_STORE}[dataset]
    values = [f for f in store.fields if f.name in S.REQUIRED_FIELDS[dataset]]
    out_schema = T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType())]
        + values + [T.StructField("error", T.StringType())]
    )
    names = [v.name for v in values]

    def call(batches):
        for pdf in batches:
            for ticker in pdf["ticker"]:
                try:
                    resp = fetch(ticker, start, end)
                except Exception as exc:  # the provider's failure becomes a row
                    yield pd.DataFrame([{"date": None, "ticker": ticker,
                                         **{n: None for n in names},
                                         "error": f"{type(exc).__name__}: {exc}"}])
                    continue
                if resp is None or len(resp) == 0:
                    continue
                missing = [c for c in ["date", *names] if c not in resp.columns]
                if missing:
                    yield pd.DataFrame([{"date": None, "ticker": ticker,
                                         **{n: None for n in names},
                                         "error": "missing columns: " + ", ".join(missing)}])
                    continue
                rows = resp[["date", *names]].copy()
                rows["date"] = pd.to_datetime(rows["date"]).dt.date
                rows.insert(1, "ticker", ticker)
                rows["error"] = None
                yield rows

    work = tickers.select("ticker")
    if partitions:
        work = work.repartition(partitions)
    landed = work.mapInPandas(call, out_schema)
    path = scratch or new_scratch(spark, f"provider-{dataset}")
    landed.write.mode("errorifexists").parquet(path)
    return Landing(spark.read.schema(out_schema).parquet(path))
