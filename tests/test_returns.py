"""Hand-worked daily and cumulative returns."""

from __future__ import annotations

import math

import pytest

from equity_panel.operators.returns import with_cumulative_return, with_daily_return


def _series(spark, closes):
    rows = [(i, "A", c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "date int, ticker string, close bigint")


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None, (got, want)
        else:
            assert g is not None and math.isclose(g, w, abs_tol=1e-9), (got, want)


@pytest.mark.parametrize("closes,returns,cum", [
    ([100, 110, 99], [None, 10, -10], [1, 1.1, 0.99]),
    ([100, None, 120], [None, 0, 20], [1, 1, 1.2]),
    ([50], [None], [1]),
    ([100, 0, 50], [None, -100, None], [1, 0, 0]),
])
def test_returns_then_fill_then_growth(spark, closes, returns, cum):
    df = with_daily_return(_series(spark, closes)).orderBy("date")
    _same([r.return_pct for r in df.collect()], returns)
    filled = df.na.fill({"return_pct": 0.0})
    out = with_cumulative_return(filled).orderBy("date").collect()
    _same([r.cum_return for r in out], cum)


def test_growth_index_skips_missing_returns(spark):
    rows = [(i, "A", r) for i, r in enumerate([None, 10.0, None, 10.0])]
    df = spark.createDataFrame(rows, "date int, ticker string, return_pct double")
    out = with_cumulative_return(df).orderBy("date").collect()
    _same([r.cum_return for r in out], [None, 1.1, None, 1.21])


def test_returns_are_per_ticker(spark):
    rows = [(0, "A", 100), (1, "A", 200), (0, "B", 10), (1, "B", 5)]
    df = spark.createDataFrame(rows, "date int, ticker string, close bigint")
    got = {(r.ticker, r.date): r.return_pct for r in with_daily_return(df).collect()}
    assert got == {("A", 0): None, ("A", 1): 100.0, ("B", 0): None, ("B", 1): -50.0}


def test_positive_closes_compound_to_price_ratio(spark):
    closes = [100, 103, 99, 120, 87, 87, 140]
    df = with_daily_return(_series(spark, closes)).na.fill({"return_pct": 0.0})
    out = with_cumulative_return(df).orderBy("date").collect()
    _same([r.cum_return for r in out], [c / closes[0] for c in closes])
