"""Calling a provider per ticker on the executors: failures are reported, the rest lands."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from equity_panel.plans.ingest import fetch_from_provider


def _fake_provider(ticker, start, end):
    # A made-up provider for the test: one good ticker, one empty, one failing,
    # one whose response lacks the close column.
    if ticker == "000001":
        return pd.DataFrame({"date": ["2024-01-02", "2024-01-03"], "close": [100, 101],
                             "open": [99, 100]})
    if ticker == "000002":
        return pd.DataFrame()
    if ticker == "000003":
        raise ConnectionError("provider unreachable (made up)")
    return pd.DataFrame({"date": ["2024-01-02"], "open": [5]})


def test_failing_tickers_are_reported_and_the_others_land(spark):
    tickers = spark.createDataFrame([("000001",), ("000002",), ("000003",), ("000004",)],
                                    "ticker string")
    landing = fetch_from_provider(spark, tickers, _fake_provider, "price",
                                  dt.date(2024, 1, 2), dt.date(2024, 1, 3), partitions=2)
    rows = sorted((r.date, r.ticker, r.close) for r in landing.rows().collect())
    assert rows == [(dt.date(2024, 1, 2), "000001", 100), (dt.date(2024, 1, 3), "000001", 101)]
    fails = sorted((r.ticker, r.error) for r in landing.failures().collect())
    assert fails == [("000003", "ConnectionError: provider unreachable (made up)"),
                     ("000004", "missing columns: close")]
