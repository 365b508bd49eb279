"""Declared schemas of the landed tables, the three stores and the daily panel.

Every table is read with its schema declared up front, so that a missing or
renamed column shows up as an error or as NULLs of a known type rather than as
a silently inferred schema.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
    "ARRAY<DOUBLE>": T.ArrayType(T.DoubleType()),
}


def _struct(spec: str) -> T.StructType:
    """A nullable StructType from 'name TYPE, name TYPE, ...' (types as in `_TYPES`)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


# Landed provider responses and reference data.
PRICE_BARS = _struct(
    "batch_id BIGINT, seq INT, received_at TIMESTAMP, trade_date DATE, ticker STRING, "
    "name STRING, close BIGINT"
)
FUNDAMENTALS_RAW = _struct(
    "batch_id BIGINT, seq INT, trade_date DATE, ticker STRING, name STRING, bps BIGINT, "
    "per DOUBLE, pbr DOUBLE, eps BIGINT, div_yield DOUBLE, dps BIGINT"
)
MARKET_CAPS_RAW = _struct(
    "batch_id BIGINT, seq INT, trade_date DATE, ticker STRING, name STRING, market_cap BIGINT, "
    "volume BIGINT, traded_value BIGINT, shares_out BIGINT"
)
FETCH_REQUESTS = _struct(
    "batch_id BIGINT, dataset STRING, ticker STRING, window_start DATE, window_end DATE, "
    "requested_at TIMESTAMP, error STRING, fields ARRAY<STRING>"
)
SECTOR_SHEET = _struct(
    "code STRING, company STRING, market_kind STRING, sector STRING, close_text STRING, "
    "change_text STRING, cap_text STRING"
)
EXCLUSION_LISTS = _struct("list_id BIGINT, excluded_tickers ARRAY<STRING>")
TICKER_UNIVERSE = _struct(
    "ticker STRING, name STRING, market STRING, listed_on DATE, delisted_on DATE"
)
MARKET_DAYS = _struct("day DATE, is_open BOOLEAN")

# Stores kept by the refresh jobs, partitioned by `month` ('yyyy-MM').
PRICE_STORE = _struct("date DATE, ticker STRING, name STRING, close BIGINT, return_pct DOUBLE")
FUNDAMENTAL_STORE = _struct(
    "date DATE, ticker STRING, name STRING, bps BIGINT, per DOUBLE, pbr DOUBLE, eps BIGINT, "
    "div_yield DOUBLE, dps BIGINT"
)
MARKET_CAP_STORE = _struct(
    "date DATE, ticker STRING, name STRING, market_cap BIGINT, volume BIGINT, traded_value BIGINT"
)

# Value columns of each dataset, in store order.
PRICE_VALUES = ("close",)
FUNDAMENTAL_VALUES = ("bps", "per", "pbr", "eps", "div_yield", "dps")
MARKET_CAP_VALUES = ("market_cap", "volume", "traded_value")

# Response fields a provider request must carry for its rows to be usable.
REQUIRED_FIELDS = {
    "price": PRICE_VALUES,
    "fundamental": FUNDAMENTAL_VALUES,
    "market_cap": MARKET_CAP_VALUES,
}

# The daily panel: prices decide which rows exist.
PANEL_COLUMNS = (
    "date", "ticker", "name", "sector", "close", "return_pct", "market_cap", "volume",
    "traded_value", "bps", "per", "pbr", "eps", "div_yield", "dps",
)

# Mapping from the provider's Korean column names to ours, for importing files
# written with the original headers.
KOREAN_COLUMN_NAMES = {
    "날짜": "date",
    "종목코드": "ticker",
    "종목명": "name",
    "업종명": "sector",
    "종가": "close",
    "등락률": "return_pct",
    "시가총액": "market_cap",
    "거래량": "volume",
    "거래대금": "traded_value",
    "BPS": "bps",
    "PER": "per",
    "PBR": "pbr",
    "EPS": "eps",
    "DIV": "div_yield",
    "DPS": "dps",
}
