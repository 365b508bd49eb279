"""Small landed-table folders built by the tests themselves.

Every table the jobs read is written, empty where a test gives no rows, so a
test states only the rows it is about. All names and values are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from equity_panel import schema as S
from equity_panel.sources.landed import MarketSources

SCHEMAS = {
    "price_bars": S.PRICE_BARS,
    "fundamentals_raw": S.FUNDAMENTALS_RAW,
    "market_caps_raw": S.MARKET_CAPS_RAW,
    "fetch_requests": S.FETCH_REQUESTS,
    "sector_sheet": S.SECTOR_SHEET,
    "exclusion_lists": S.EXCLUSION_LISTS,
    "ticker_universe": S.TICKER_UNIVERSE,
    "market_days": S.MARKET_DAYS,
    "reload_bars": S.PRICE_BARS,
}


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def calendar(start: str, end: str, closed: tuple[str, ...] = ()) -> list[tuple]:
    """Every day from start to end; weekends and `closed` days are closed."""
    day, last, out = d(start), d(end), []
    shut = {d(c) for c in closed}
    while day <= last:
        out.append((day, day.weekday() < 5 and day not in shut))
        day += dt.timedelta(days=1)
    return out


def write_tables(spark, folder: str | None = None, **rows) -> tuple[str, MarketSources]:
    folder = folder or tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        path = os.path.join(folder, f"{name}.parquet")
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return folder, MarketSources.from_folder(folder)


def bar(batch: int, seq: int, day: str, ticker: str, close, name: str = "Alpha",
        received: str | None = None) -> tuple:
    return (batch, seq, ts(received or f"{day}T06:30:00"), d(day), ticker, name, close)


def universe_row(ticker: str, name: str, market: str = "KOSPI", listed=None,
                 delisted=None) -> tuple:
    return (ticker, name, market, listed and d(listed), delisted and d(delisted))
