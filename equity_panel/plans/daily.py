"""The after-close job, and the panel over several markets.

`daily_feature_refresh` refreshes the three stores in turn, builds and cleans
the panel, scales the features and writes the feature table. Each refresh saves
its failed requests before it changes its store. A step journal under the work
folder records finished steps, and for a feature table the store versions it was
built from, so a run that stopped resumes at the first unfinished step, and a
rerun on current stores rewrites nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import landed as L
from ..sources.store import scan_table, store_version
from . import features as FE
from . import panel as P
from .ingest import exclusions
from .refresh import DATASETS, refresh

_STEPS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("as_of", T.DateType()),
    T.StructField("step", T.StringType()), T.StructField("state", T.StringType()),
])
_FAILURES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("batch_id", T.LongType()), T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()), T.StructField("as_of", T.DateType()),
    T.StructField("dataset", T.StringType()),
])


@dataclass
class DailyRun:
    features: DataFrame
    failures: DataFrame
    refreshed: dict[str, str]
    features_written: bool


def _steps(spark: SparkSession, work: str) -> DataFrame:
    return scan_table(spark, f"{work}/_steps", _STEPS_SCHEMA)


def _note(spark: SparkSession, work: str, run_id: str, as_of: dt.date, step: str,
          state: str) -> None:
    spark.createDataFrame([(run_id, as_of, step, state)], _STEPS_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{work}/_steps")


def _failures(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """(dataset, ticker, error) of each failed request that a refresh of `as_of` met."""
    saved = scan_table(spark, folder, _FAILURES_SCHEMA).where(F.col("as_of") == F.lit(as_of))
    return saved.distinct().select("dataset", "ticker", "error")


def daily_feature_refresh(spark: SparkSession, src: L.MarketSources, work: str,
                          as_of: dt.date, markets: Sequence[str] = ("KOSPI",)) -> DailyRun:
    """Runs the after-close job in `work` (stores, feature table, failures, journal).

    The feature table is rewritten unless a finished one for `as_of` was built
    from the stores as they are now.
    """
    run_id = uuid.uuid4().hex
    results = {}
    failures_path = f"{work}/failures"
    for name, ds in DATASETS.items():
        results[name] = refresh(spark, src, ds, f"{work}/stores/{name}", as_of,
                                f"{work}/_staging", markets,
                                report=f"{failures_path}/as_of={as_of}/dataset={name}")
        _note(spark, work, run_id, as_of, f"refresh_{name}", results[name].status)
    stores = P.Stores(f"{work}/stores", results)
    features_path = f"{work}/features"
    done = "done " + " ".join(store_version(spark, f"{work}/stores/{name}") for name in DATASETS)

    done_before = (
        _steps(spark, work)
        .where((F.col("step") == "features") & (F.col("state") == done)
               & (F.col("as_of") == F.lit(as_of)))
        .limit(1).count() > 0
    )
    if not done_before:
        panel = P.clean(P.panel_from_stores(spark, src, stores), exclusions(spark, src))
        table = FE.feature_table(panel)
        table.write.mode("overwrite").parquet(features_path)
        _note(spark, work, run_id, as_of, "features", done)
    features = spark.read.parquet(features_path)
    return DailyRun(features, _failures(spark, failures_path, as_of),
                    {k: v.status for k, v in results.items()}, not done_before)


def multi_market_panel(spark: SparkSession, src: L.MarketSources, work: str, as_of: dt.date,
                       markets: Sequence[str]) -> DataFrame:
    """The uncleaned panel of each market from its own stores, tagged with the market."""
    out = None
    for market in markets:
        stores = P.refresh_all(spark, src, as_of, f"{work}/{market}", (market,))
        panel = P.panel_from_stores(spark, src, stores).withColumn("market", F.lit(market))
        out = panel if out is None else out.unionByName(panel)
    return out
