"""Replay of the scheduled price refreshes, run by run.

Run k is one distinct `window_end` E_k of the logged price requests, and sees
only batches up to B_k, the greatest batch id of its requests. It loads the
universe's bars with trade days from the day after the store's mark M through
E_k (or the 365 days through E_k while the store is empty), last arrival
winning, and adds them; restatements of stored days are never picked up.

Running the runs one after another would be one sequence of Spark jobs per
scheduled day. The replay below reproduces it exactly in one pass:

* the marks only depend on which trade days have any universe bar by batch
  B_k, so a small per-day table (first batch that carried the day) is enough
  to step through all runs on the driver and fix every run's window and the
  mark after it; the table has one row per trade day, however many tickers;
* a day is loaded by the one run that moves the mark past it, for all tickers
  alike, so a landed bar finds that run by its trade day; of the arrivals that
  the run could see, the last one wins.

The run plan (windows and marks) and the loaded rows are persisted as steps
of a journal, so a stopped replay resumes at the first unfinished step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedupe import keep_last
from ..operators.returns import with_daily_return
from ..sources import landed as L
from ..sources.store import scan_table

LOOKBACK_DAYS = 365
PLAN_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()), T.StructField("window_end", T.DateType()),
    T.StructField("last_batch", T.LongType()), T.StructField("start", T.DateType()),
    T.StructField("mark_after", T.DateType()),
])


def run_plan(spark: SparkSession, requests: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per run: its window [start, window_end], visible batches and the mark after."""
    runs = (
        requests.where(F.col("dataset") == "price")
        .groupBy("window_end").agg(F.max("batch_id").alias("last_batch"))
        .orderBy("window_end")
        .collect()  # one row per scheduled run (a trading day), not per ticker
    )
    first_batch = {
        r.trade_date: r.b
        for r in bars.groupBy("trade_date").agg(F.min("batch_id").alias("b")).collect()
    }  # one row per trade day
    days = sorted(first_batch)
    plan = []
    mark = None
    for i, r in enumerate(runs):
        end = r.window_end
        start = (mark + dt.timedelta(days=1) if mark is not None
                 else end + dt.timedelta(days=1) - dt.timedelta(days=LOOKBACK_DAYS))
        loaded = [d for d in days if start <= d <= end and first_batch[d] <= r.last_batch]
        if loaded:
            mark = max(loaded) if mark is None else max(mark, max(loaded))
        plan.append((i + 1, end, r.last_batch, start, mark))
    return spark.createDataFrame(plan, PLAN_SCHEMA)


def replayed_rows(bars: DataFrame, plan: DataFrame) -> DataFrame:
    """(date, ticker, close, loaded_by) of every key some run loaded."""
    # One row per loaded day: after its run the mark has passed it for good.
    days = plan.where(F.col("mark_after") >= F.col("start")).select(
        F.col("last_batch").alias("loaded_by"),
        F.explode(F.sequence("start", "mark_after")).alias("trade_date"),
    )
    visible = bars.join(F.broadcast(days), "trade_date").where(F.col("batch_id") <= F.col("loaded_by"))
    return keep_last(visible, ["trade_date", "ticker"]).select(
        F.col("trade_date").alias("date"), "ticker", "close", "loaded_by"
    )


def _done(spark: SparkSession, work: str, step: str) -> bool:
    marker = scan_table(spark, f"{work}/_steps", T.StructType([T.StructField("step", T.StringType())]))
    return marker.where(F.col("step") == step).limit(1).count() > 0


def _mark_done(spark: SparkSession, work: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("append") \
        .parquet(f"{work}/_steps")


def replay(spark: SparkSession, src: L.MarketSources, work: str,
           markets: Sequence[str] = ("KOSPI",)) -> DataFrame:
    """The price store as the scheduled runs built it, with returns and loading run."""
    tickers = L.ticker_universe(spark, src).where(F.col("market").isin(list(markets)))
    bars = L.price_bars(spark, src).join(tickers.select("ticker"), "ticker", "left_semi")
    plan_path, rows_path = f"{work}/plan", f"{work}/rows"
    if not _done(spark, work, "plan"):
        run_plan(spark, L.fetch_requests(spark, src), bars).coalesce(1).write.mode(
            "overwrite").parquet(plan_path)
        _mark_done(spark, work, "plan")
    plan = spark.read.schema(PLAN_SCHEMA).parquet(plan_path)
    if not _done(spark, work, "rows"):
        replayed_rows(bars, plan).write.mode("overwrite").parquet(rows_path)
        _mark_done(spark, work, "rows")
    rows = spark.read.parquet(rows_path)
    return with_daily_return(rows).select("date", "ticker", "close", "return_pct", "loaded_by")
