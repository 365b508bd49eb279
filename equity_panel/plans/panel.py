"""The daily panel: prices joined with sector, fundamentals and market caps.

Prices decide which rows exist. The sector sheet is undated and not
de-duplicated, so a ticker listed k times gets k panel rows; fundamentals and
market caps are matched on the exact (date, ticker), nothing carried forward.
Cleaning drops excluded tickers and zero-fills missing returns only; every
other gap stays, as the scalers and the null report expect it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..sources import landed as L
from ..sources import sheets
from ..sources.store import new_scratch
from .ingest import exclusions
from .refresh import DATASETS, RefreshResult, refresh


def join_panel(prices: DataFrame, sectors: DataFrame, fundamentals: DataFrame,
               market_caps: DataFrame) -> DataFrame:
    """Left joins onto the price rows, then the 15 panel columns in order.

    Spark broadcasts the sector map if it is small. The two fact tables have
    about as many rows as the prices and are always shuffled on the key, which
    after keep-last holds at most one row per (date, ticker): Spark would judge
    them by the size of their compressed files, and a broadcast table takes many
    times that in every executor.
    """
    panel = (
        prices.join(sectors.select("ticker", "sector"), "ticker", "left")
        .join(fundamentals.drop("name").hint("merge"), ["date", "ticker"], "left")
        .join(market_caps.drop("name").hint("merge"), ["date", "ticker"], "left")
    )
    return panel.select(*S.PANEL_COLUMNS)


def clean(panel: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drops excluded tickers and sets missing returns to 0; nothing else changes.

    The anti join keeps rows with a NULL ticker, unlike `NOT IN`.
    """
    return (
        panel.join(excluded.select("ticker"), "ticker", "left_anti")
        .na.fill({"return_pct": 0.0})
        .select(*S.PANEL_COLUMNS)
    )


@dataclass
class Stores:
    """The three refreshed stores of one run, with their refresh outcomes."""

    folder: str
    results: dict[str, RefreshResult]

    @property
    def prices(self) -> DataFrame:
        return self.results["price"].table

    @property
    def fundamentals(self) -> DataFrame:
        return self.results["fundamental"].table

    @property
    def market_caps(self) -> DataFrame:
        return self.results["market_cap"].table


def refresh_all(spark: SparkSession, src: L.MarketSources, as_of: dt.date,
                folder: str | None = None, markets: Sequence[str] = ("KOSPI",)) -> Stores:
    """Refreshes prices, fundamentals and market caps side by side under `folder`.

    A new folder means a cold start; an existing one continues from its marks.
    No store depends on another, so the short steps of one fill the cores that
    another leaves idle. If one fails, the others are still finished.
    """
    folder = folder or new_scratch(spark, "stores")
    load = lambda name: refresh(spark, src, DATASETS[name], f"{folder}/{name}", as_of,
                                f"{folder}/_staging", markets)
    with ThreadPoolExecutor(len(DATASETS)) as pool:
        loads = {name: pool.submit(inheritable_thread_target(partial(load, name))) for name in DATASETS}
    return Stores(folder, {name: done.result() for name, done in loads.items()})


def panel_from_stores(spark: SparkSession, src: L.MarketSources, stores: Stores) -> DataFrame:
    sectors = sheets.sector_map(sheets.sector_sheet(spark, src))
    return join_panel(stores.prices, sectors, stores.fundamentals, stores.market_caps)


def build(spark: SparkSession, src: L.MarketSources, as_of: dt.date, clean_rows: bool = False,
          folder: str | None = None, markets: Sequence[str] = ("KOSPI",)) -> DataFrame:
    """Refreshes the stores, then joins (and optionally cleans) the panel."""
    stores = refresh_all(spark, src, as_of, folder, markets)
    panel = panel_from_stores(spark, src, stores)
    return clean(panel, exclusions(spark, src)) if clean_rows else panel


def sort_panel(panel: DataFrame) -> DataFrame:
    """Panel order: name by code point with NULL last, then date, ticker, sector."""
    return panel.orderBy(F.col("name").asc_nulls_last(), F.col("date").asc_nulls_last(),
                         F.col("ticker").asc_nulls_last(), F.col("sector").asc_nulls_last())


def with_position(panel: DataFrame) -> DataFrame:
    """Adds `position`, 1..n in panel order.

    The global order is taken by a range-partitioned sort; positions come from
    per-partition counts turned into offsets, so no single task holds the panel.
    """
    keys = [F.col("name").asc_nulls_last(), F.col("date").asc_nulls_last(),
            F.col("ticker").asc_nulls_last(), F.col("sector").asc_nulls_last()]
    return global_positions(panel, keys, "position")


def global_positions(df: DataFrame, order: Sequence[F.Column], out: str) -> DataFrame:
    """1-based positions in a total order, computed without a single-partition window.

    Rows are range-partitioned and sorted on `order`; each row gets its index
    within its partition, and a small table of partition sizes gives each
    partition its starting offset.
    """
    sorted_df = df.sort(*order).withColumn("_part", F.spark_partition_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").count()
    offsets = counts.select(
        "_part",
        (F.sum("count").over(_all_parts_window()) - F.col("count")).alias("_offset"),
    )
    local = sorted_df.withColumn("_local", F.monotonically_increasing_id())
    # monotonically_increasing_id is (partition id << 33) + row index within the partition.
    local = local.withColumn("_index", F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33))
    out_df = local.join(F.broadcast(offsets), "_part").withColumn(
        out, F.col("_offset") + F.col("_index") + F.lit(1)
    )
    return out_df.drop("_part", "_local", "_index", "_offset")


def _all_parts_window():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
