"""Panel joins and order, reports, and the after-close job run twice."""

from __future__ import annotations

import tempfile
import threading

import pytest

from equity_panel import schema as S
from equity_panel.plans import daily as D
from equity_panel.plans import panel as P
from equity_panel.plans import quality as Q

from .builders import bar, calendar, d, ts, universe_row, write_tables

UNIVERSE = [universe_row("000001", "삼성"), universe_row("000002", "SK"),
            universe_row("000003", "가나"), universe_row("000004", "Omega")]
DAYS = calendar("2024-01-01", "2024-01-31")


def _prices(spark, rows):
    return spark.createDataFrame(rows, S.PRICE_STORE)


def test_sector_join_repeats_and_misses(spark):
    prices = _prices(spark, [(d("2024-01-02"), "000001", "A", 10, None),
                             (d("2024-01-02"), "000002", "B", 20, None)])
    sectors = spark.createDataFrame([("000001", "운송"), ("000001", "운송 ")],
                                    "ticker string, sector string")
    empty_f = spark.createDataFrame([], S.FUNDAMENTAL_STORE)
    empty_m = spark.createDataFrame([], S.MARKET_CAP_STORE)
    rows = P.join_panel(prices, sectors, empty_f, empty_m).collect()
    assert sorted((r.ticker, r.sector) for r in rows) == [
        ("000001", "운송"), ("000001", "운송 "), ("000002", None)]
    assert list(rows[0].asDict()) == list(S.PANEL_COLUMNS)


def test_panel_order_by_name_with_missing_names_last(spark):
    rows = [(d("2024-01-02"), t, n, 1, None) for t, n in
            [("000001", "삼성"), ("000002", None), ("000003", "SK"), ("000004", "가나")]]
    prices = _prices(spark, rows)
    panel = P.join_panel(prices, spark.createDataFrame([], "ticker string, sector string"),
                         spark.createDataFrame([], S.FUNDAMENTAL_STORE),
                         spark.createDataFrame([], S.MARKET_CAP_STORE))
    ordered = [r.name for r in Q.panel_positions(panel).orderBy("position").collect()]
    assert ordered == ["SK", "가나", "삼성", None]
    assert [r.position for r in Q.panel_head(panel, 2).collect()] == [1, 2]


def test_clean_keeps_gaps_and_zero_fills_returns(spark):
    prices = _prices(spark, [(d("2024-01-02"), "000001", "A", None, None),
                             (d("2024-01-02"), "000009", "Z", 5, 1.0)])
    panel = P.join_panel(prices, spark.createDataFrame([], "ticker string, sector string"),
                         spark.createDataFrame([], S.FUNDAMENTAL_STORE),
                         spark.createDataFrame([], S.MARKET_CAP_STORE))
    excluded = spark.createDataFrame([("000009",)], "ticker string")
    rows = P.clean(panel, excluded).collect()
    assert len(rows) == 1 and rows[0].return_pct == 0.0 and rows[0].close is None
    counts = Q.null_counts(panel).where("ticker = '000001'").first()
    assert counts.close_nulls == 1 and counts.return_pct_nulls == 1
    assert counts.total_nulls == 12


def test_the_three_stores_are_loaded_side_by_side(spark, monkeypatch):
    together = threading.Barrier(3, timeout=20)
    monkeypatch.setattr(P, "refresh", lambda spark, src, ds, store, *rest: (together.wait() >= 0, ds.name, store))
    stores = P.refresh_all(spark, None, d("2024-01-31"), "stores")
    assert stores.results == {name: (True, name, f"stores/{name}") for name in ("price", "fundamental", "market_cap")}


def test_after_close_job_is_idempotent(spark):
    bars = [bar(1, i, day, t, 100 + i)
            for i, (day, t) in enumerate([("2024-01-02", "000001"), ("2024-01-03", "000001"),
                                          ("2024-01-02", "000002"), ("2024-01-04", "000002")])]
    caps = [(1, i, d(day), t, "x", 10 ** 9 + i, 10 * i, 1000 * i, 1)
            for i, (day, t) in enumerate([("2024-01-02", "000001"), ("2024-01-03", "000001")])]
    sheet = [("1", "x", "KOSPI", "운송", "1", "+0", "1"), ("2", "y", "KOSPI", None, "1", "+0", "1")]
    _, src = write_tables(spark, price_bars=bars, market_caps_raw=caps, sector_sheet=sheet,
                          ticker_universe=UNIVERSE, market_days=DAYS)
    work = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    first = D.daily_feature_refresh(spark, src, work, d("2024-01-05"))
    rows = sorted(tuple(r) for r in first.features.collect())
    assert first.features_written and len(rows) == 4
    assert len(first.features.columns) == 26
    second = D.daily_feature_refresh(spark, src, work, d("2024-01-05"))
    assert not second.features_written
    assert "loaded" not in set(second.refreshed.values())
    assert sorted(tuple(r) for r in second.features.collect()) == rows


def test_after_close_job_stopped_before_the_features(spark, monkeypatch):
    bars = [bar(1, i, day, t, 100 + i)
            for i, (day, t) in enumerate([("2024-01-02", "000001"), ("2024-01-03", "000001"),
                                          ("2024-01-02", "000002")])]
    asked = (d("2024-01-02"), d("2024-01-04"), ts("2024-01-04T06:00:00"))
    requests = [(1, "price", "000003", *asked, "timeout", None),
                (1, "market_cap", "000001", *asked, "no answer", None)]
    tables = {"fetch_requests": requests, "ticker_universe": UNIVERSE, "market_days": DAYS}
    folder, src = write_tables(spark, price_bars=bars, **tables)
    work = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    whole = D.FE.feature_table

    def run(stopped: bool):
        def stop(panel):
            raise KeyboardInterrupt
        monkeypatch.setattr(D.FE, "feature_table", stop if stopped else whole)
        if stopped:
            with pytest.raises(KeyboardInterrupt):
                D.daily_feature_refresh(spark, src, work, d("2024-01-05"))
            return None
        return D.daily_feature_refresh(spark, src, work, d("2024-01-05"))

    run(stopped=True)
    first = run(stopped=False)
    failed = [("market_cap", "000001", "no answer"), ("price", "000003", "timeout")]
    assert sorted(map(tuple, first.failures.collect())) == failed
    assert first.features_written and first.features.count() == 3
    # A late bar lands; the run that loads it stops before it writes features.
    write_tables(spark, folder, price_bars=bars + [bar(2, 9, "2024-01-04", "000002", 120)], **tables)
    run(stopped=True)
    second = run(stopped=False)
    assert second.features_written and second.features.count() == 4
    assert sorted(map(tuple, second.failures.collect())) == failed
