"""Ask a data provider for missing days, land its answers, and merge them into the price store.

A provider is a function from a table of requests (ticker, start_day, end_day; days
as eight digits) to a table of answers (ticker, date, close, error): one row for
each bar, or one with the error if the request failed. `per_ticker` makes one of a
client that answers one ticker at a time.

Requests go out in waves. The answers of a wave are written once, as bars in the
layout of the landed price table and as a log of requests, before anything is
merged. A run that stops loses one wave at most: the next run reads the log, and
asks only for what is missing there. Merging then works as for any other landed
table, and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.calendar import end_day
from ..sources import landed as L
from ..sources.store import finish_pending, last_stored_day
from .refresh import LOOKBACK_DAYS, PRICES, RefreshResult, dataset_universe, refresh

Provider = Callable[[DataFrame], DataFrame]
ANSWER = "ticker STRING, date DATE, close BIGINT, error STRING"
# Requests whose answers are landed together.
WAVE = 500


def per_ticker(fetch: Callable, tasks: int | None = None) -> Provider:
    """A provider from `fetch(ticker, start_day, end_day)`, called on the executors.

    `fetch` returns a pandas DataFrame with date and close, or raises. `tasks`
    bounds how many calls run at once.
    """
    import pandas as pd

    def call(batches):
        for batch in batches:
            for ticker, start, end in batch.itertuples(index=False):
                try:
                    rows = fetch(ticker, start, end)
                    missing = [c for c in ("date", "close") if len(rows) and c not in rows.columns]
                    if missing:
                        raise ValueError("missing columns: " + ", ".join(missing))
                except Exception as exc:  # a failed request is an answer too
                    yield pd.DataFrame({"ticker": [ticker], "date": [None], "close": [None],
                                        "error": [f"{type(exc).__name__}: {exc}"]})
                    continue
                if len(rows):
                    yield pd.DataFrame({
                        "ticker": ticker, "date": pd.to_datetime(rows["date"]).dt.date,
                        "close": rows["close"].astype("Int64"), "error": None,
                    })

    def provider(requests: DataFrame) -> DataFrame:
        spread = requests.repartition(tasks, "ticker") if tasks else requests
        return spread.select("ticker", "start_day", "end_day").mapInPandas(call, ANSWER)

    return provider


def _batches(spark: SparkSession, landing: str) -> dict[int, list[str]]:
    """The completely written batches of a landing area, with the kinds of rows in each."""
    root = spark._jvm.org.apache.hadoop.fs.Path(landing)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    for batch in files.listStatus(root) if files.exists(root) else []:
        names = [f.getPath().getName() for f in files.listStatus(batch.getPath())]
        kinds = [n for n in names if n.startswith("kind=")] if "_SUCCESS" in names else []
        found[int(re.sub(r"\D", "", batch.getPath().getName()))] = kinds
    return found


def _paths(landing: str, batches: dict[int, list[str]], kind: str) -> list[str]:
    return [f"{landing}/batch={b}/kind={kind}" for b, kinds in batches.items() if f"kind={kind}" in kinds]


def landed_sources(spark: SparkSession, src: L.MarketSources, landing: str) -> L.MarketSources | None:
    """`src` with the prices and requests of a landing area, or None if it has no bars."""
    batches = _batches(spark, landing)
    if not _paths(landing, batches, "bar"):
        return None
    names = lambda kind: "{" + ",".join(f"batch={b}" for b, kinds in batches.items() if f"kind={kind}" in kinds) + "}"
    return replace(src, price_bars=f"{landing}/{names('bar')}/kind=bar",
                   fetch_requests=f"{landing}/{names('request')}/kind=request")


def answered(spark: SparkSession, landing: str) -> DataFrame:
    """The log of a landing area: every request that was answered, with its error if it failed."""
    paths = _paths(landing, _batches(spark, landing), "request")
    return spark.read.schema(S.FETCH_REQUESTS).parquet(*paths) if paths else spark.createDataFrame([], S.FETCH_REQUESTS)


def _land(asked: DataFrame, provider: Provider, landing: str, batch: int, start: dt.date,
          end: dt.date) -> None:
    """Asks for one wave and writes its bars and requests in one go."""
    eight = "%Y%m%d"
    requests = asked.select("ticker", F.lit(start.strftime(eight)).alias("start_day"),
                            F.lit(end.strftime(eight)).alias("end_day"))
    answers = asked.join(provider(requests), "ticker", "left")
    place = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    null = lambda kind: F.lit(None).cast(kind)
    bar = F.struct(
        F.lit("bar").alias("kind"), (F.col("place") - 1).alias("seq"),
        F.current_timestamp().alias("received_at"), F.col("date").alias("trade_date"), F.col("name").alias("name"),
        F.col("close").cast("long").alias("close"), null("string").alias("dataset"), null("date").alias("window_start"),
        null("date").alias("window_end"), null("timestamp").alias("requested_at"), null("string").alias("error"),
        null("array<string>").alias("fields"),
    )
    request = F.struct(
        F.lit("request").alias("kind"), null("int").alias("seq"), null("timestamp").alias("received_at"),
        null("date").alias("trade_date"), null("string").alias("name"), null("long").alias("close"),
        F.lit("price").alias("dataset"), F.lit(start).alias("window_start"), F.lit(end).alias("window_end"),
        F.current_timestamp().alias("requested_at"), F.col("error").alias("error"),
        F.when(F.col("error").isNull(), F.array(F.lit("trade_date"), F.lit("close"))).alias("fields"),
    )
    # The first row of an answer also stands for its request, so the provider is asked once.
    rows = F.filter(F.array(F.when(F.col("date").isNotNull(), bar), F.when(F.col("place") == 1, request)), lambda x: x.isNotNull())
    # Every answer has a batch_id of its own, greater than those of earlier waves, however many tickers are asked.
    answer = (F.lit(batch << 32) + F.col("number")).cast("long").alias("batch_id")
    landed = answers.withColumn("place", place).select(answer, "ticker", F.explode(rows).alias("row"))
    landed.select("batch_id", "ticker", "row.*").write.partitionBy("kind").parquet(f"{landing}/batch={batch}")


def fetch_into_store(spark: SparkSession, src: L.MarketSources, provider: Provider, store: str,
                     landing: str, as_of: dt.date, scratch: str, markets: Sequence[str] = ("KOSPI",),
                     wave: int = WAVE) -> RefreshResult:
    """Brings a price store up to date with the answers of a provider.

    Every ticker listed after `as_of` is asked for the days from the one after the
    store's latest (a year back if it is empty) to the last open day before
    `as_of`. Requests that raise add no rows and are listed as failures; as the
    store moves on, their days are not asked for again. `src` supplies the tickers
    and the calendar. An answer that was landed by a stopped run is used as it is.
    """
    finish_pending(spark, store, S.PRICE_STORE)
    end, mark = end_day(L.market_days(spark, src), as_of), last_stored_day(spark, store, S.PRICE_STORE)
    start = mark + dt.timedelta(days=1) if mark else as_of - dt.timedelta(days=LOOKBACK_DAYS)
    if end is not None and start <= end:
        same = (F.col("window_start") == F.lit(start)) & (F.col("window_end") == F.lit(end))
        known = answered(spark, landing).where(same).select("ticker")
        asked = dataset_universe(spark, src, PRICES, as_of, markets).select("ticker", "name").join(known, "ticker", "left_anti")
        waves = -(-asked.count() // wave)
        batch = max(_batches(spark, landing), default=0)
        number = F.row_number().over(Window.partitionBy("wave").orderBy("ticker")) - 1
        dealt = asked.withColumn("wave", F.pmod(F.xxhash64("ticker"), F.lit(max(1, waves)))).withColumn("number", number)
        for k in range(waves):
            _land(dealt.where(F.col("wave") == k).drop("wave"), provider, landing, batch + 1 + k, start, end)
    landed = landed_sources(spark, src, landing)
    if landed is None:
        failures = answered(spark, landing).where("error is not null").select("ticker", "error")
        return RefreshResult(spark.createDataFrame([], S.PRICE_STORE), failures, "nothing_arrived", start, end)
    return refresh(spark, landed, PRICES, store, as_of, scratch, markets)
