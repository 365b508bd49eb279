"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "price_bars", "fundamentals_raw", "market_caps_raw", "fetch_requests", "sector_sheet",
    "exclusion_lists", "ticker_universe", "market_days", "reload_bars",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v + 1e-10, 6)))
        elif isinstance(v, tuple):
            out.append((2, str(tuple(round(x + 1e-10, 6) if isinstance(x, float) else x
                                      for x in v))))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(data, key=_key)


def assert_same(df, folder: str, sql: str, max_report: int = 5) -> None:
    cols, got = spark_rows(df)
    expected_pdf = duck(folder, sql)
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    want = rows_of(expected_pdf)
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    bad = []
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b) for a, b in zip(g, w)):
            bad.append((i, g, w))
            if len(bad) >= max_report:
                break
    assert not bad, "mismatched rows:\n" + "\n".join(f"{i}: got {g}\n   want {w}" for i, g, w in bad)
