"""Fetching from a provider into the price store: days asked for, failures, stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from pyspark.sql import functions as F

from equity_panel import schema as S
from equity_panel.plans.fetch import fetch_into_store, landed_sources, per_ticker
from equity_panel.sources.store import scan_store

from .builders import calendar, universe_row, write_tables


class Stop(BaseException):
    """What ends a whole run, unlike an error of the provider."""


@pytest.fixture
def client(tmp_path):
    """A made-up provider that notes every call; it stops the run at the ticker named in a file."""
    calls, stop = str(tmp_path / "calls"), str(tmp_path / "stop")

    def fetch(ticker: str, start: str, end: str) -> pd.DataFrame:
        if os.path.exists(stop) and open(stop).read() == ticker:
            raise Stop
        with open(calls, "a") as file:
            file.write(f"{ticker} {start} {end}\n")
        if ticker == "000003":
            raise ConnectionError("no answer")
        days = pd.bdate_range(start, end) if ticker != "000004" else []
        return pd.DataFrame({"date": days, "close": [100 + d.day for d in days]})

    return fetch, calls, stop


def test_a_stopped_run_asks_only_for_what_is_missing(spark, tmp_path, client):
    fetch, calls, stop = client
    tickers = [universe_row(f"00000{k}", f"Name {k}") for k in range(1, 7)] + [universe_row("000009", "Other", "KOSDAQ")]
    _, src = write_tables(spark, ticker_universe=tickers, market_days=calendar("2023-12-01", "2024-02-29"))
    run = lambda day: fetch_into_store(spark, src, per_ticker(fetch), f"{tmp_path}/store", f"{tmp_path}/landing", dt.date.fromisoformat(day), f"{tmp_path}/staging", wave=1)
    with open(stop, "w") as file:
        file.write("000005")
    with pytest.raises(Exception):
        run("2024-01-13")
    before = open(calls).read().split("\n")[:-1] if os.path.exists(calls) else []
    os.remove(stop)
    result = run("2024-01-13")
    asked = open(calls).read().split("\n")[:-1]
    # Tickers that share the wave of the stop may be asked again; landed answers never are.
    assert {a.split()[0] for a in asked} == {f"00000{k}" for k in range(1, 7)}
    assert len(asked) <= 6 + len(before) and all(a.split()[1:] == ["20230113", "20240112"] for a in asked)
    assert [tuple(r)[:2] for r in result.failures.select("ticker", "error").collect()] == [("000003", "ConnectionError: no answer")]
    stored = scan_store(spark, f"{tmp_path}/store", S.PRICE_STORE)
    assert {r.ticker for r in stored.select("ticker").distinct().collect()} == {"000001", "000002", "000005", "000006"}

    count = len(asked)
    run("2024-01-13")  # nothing is due
    assert len(open(calls).read().split("\n")[:-1]) == count
    run("2024-01-17")
    later = open(calls).read().split("\n")[count:-1]
    assert sorted(later) == [f"00000{k} 20240113 20240116" for k in range(1, 7)]
    rows = {(str(r.date), r.ticker): r for r in stored.sparkSession.read.parquet(f"{tmp_path}/store").collect()}
    assert rows["2024-01-15", "000001"].close == 115 and rows["2024-01-15", "000001"].name == "Name 1"
    assert rows["2024-01-15", "000001"].return_pct == pytest.approx((115 / 112 - 1) * 100)


def test_a_provider_without_any_bars(spark, tmp_path):
    _, src = write_tables(spark, ticker_universe=[universe_row("000001", "One")], market_days=calendar("2024-01-01", "2024-01-31"))

    def fetch(ticker, start, end):
        raise TimeoutError("made up")

    result = fetch_into_store(spark, src, per_ticker(fetch), f"{tmp_path}/store", f"{tmp_path}/landing", dt.date(2024, 1, 13), f"{tmp_path}/staging")
    assert result.status == "nothing_arrived" and result.table.count() == 0
    assert [tuple(r) for r in result.failures.collect()] == [("000001", "TimeoutError: made up")]


def test_a_wave_of_thousands_of_tickers(spark, tmp_path):
    tickers = [universe_row(f"{k:06}", f"Name {k}") for k in range(2100)]
    _, src = write_tables(spark, ticker_universe=tickers, market_days=calendar("2024-01-01", "2024-01-31"))
    # A made-up provider with two bars for each ticker.
    days = F.explode(F.array(*(F.lit(dt.date(2024, 1, d)) for d in (10, 11)))).alias("date")
    provider = lambda asked: asked.select("ticker", days, F.lit(7).cast("long").alias("close"), F.lit(None).cast("string").alias("error"))
    result = fetch_into_store(spark, src, provider, f"{tmp_path}/store", f"{tmp_path}/landing", dt.date(2024, 1, 13), f"{tmp_path}/staging", wave=3000)
    assert result.table.count() == 4200
    bars = spark.read.schema(S.PRICE_BARS).parquet(landed_sources(spark, src, f"{tmp_path}/landing").price_bars)
    assert bars.select("batch_id", "seq").distinct().count() == 4200
