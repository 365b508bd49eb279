"""Where the landed tables live, and how to read them.

A `MarketSources` names one path per input table. Readers always declare the
schema, so Parquet scans prune columns and push filters down without a schema
inference pass over the files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S

TABLES = (
    "price_bars", "fundamentals_raw", "market_caps_raw", "fetch_requests", "sector_sheet",
    "exclusion_lists", "ticker_universe", "market_days", "reload_bars",
)


@dataclass(frozen=True)
class MarketSources:
    """Paths of the landed provider tables and the reference data.

    `sector_sheet_format` is 'parquet' or 'csv' (a header row, text columns, in
    `sector_sheet_encoding`); `exclusion_format` is 'parquet' or 'json' (one or
    more documents holding an `excluded_tickers` array).
    """

    price_bars: str
    fundamentals_raw: str
    market_caps_raw: str
    fetch_requests: str
    sector_sheet: str
    exclusion_lists: str
    ticker_universe: str
    market_days: str
    reload_bars: str
    sector_sheet_format: str = "parquet"
    sector_sheet_encoding: str = "EUC-KR"
    exclusion_format: str = "parquet"

    @classmethod
    def from_folder(cls, folder: str) -> "MarketSources":
        """One `<table>.parquet` per table in `folder`."""
        return cls(**{t: os.path.join(folder, f"{t}.parquet") for t in TABLES})

    def with_sector_csv(self, path: str, encoding: str = "EUC-KR") -> "MarketSources":
        return replace(self, sector_sheet=path, sector_sheet_format="csv",
                       sector_sheet_encoding=encoding)

    def with_exclusion_json(self, path: str) -> "MarketSources":
        return replace(self, exclusion_lists=path, exclusion_format="json")


def price_bars(spark: SparkSession, src: MarketSources) -> DataFrame:
    return spark.read.schema(S.PRICE_BARS).parquet(src.price_bars)


def reload_bars(spark: SparkSession, src: MarketSources) -> DataFrame:
    """Bars sent in answer to repeated price requests."""
    return spark.read.schema(S.PRICE_BARS).parquet(src.reload_bars)


def fundamentals_raw(spark: SparkSession, src: MarketSources) -> DataFrame:
    return spark.read.schema(S.FUNDAMENTALS_RAW).parquet(src.fundamentals_raw)


def market_caps_raw(spark: SparkSession, src: MarketSources) -> DataFrame:
    return spark.read.schema(S.MARKET_CAPS_RAW).parquet(src.market_caps_raw)


def fetch_requests(spark: SparkSession, src: MarketSources) -> DataFrame:
    return spark.read.schema(S.FETCH_REQUESTS).parquet(src.fetch_requests)


def ticker_universe(spark: SparkSession, src: MarketSources) -> DataFrame:
    return spark.read.schema(S.TICKER_UNIVERSE).parquet(src.ticker_universe)


def market_days(spark: SparkSession, src: MarketSources) -> DataFrame:
    return spark.read.schema(S.MARKET_DAYS).parquet(src.market_days)


# Landed table of each dataset, and its declared schema.
def landed(spark: SparkSession, src: MarketSources, dataset: str) -> DataFrame:
    readers = {"price": price_bars, "fundamental": fundamentals_raw,
               "market_cap": market_caps_raw}
    return readers[dataset](spark, src)
