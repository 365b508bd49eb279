"""Incremental refresh: keep-last, month boundaries, corrections, freshness,
cold starts, failures, idempotence and resuming a stopped rewrite."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from equity_panel import schema as S
from equity_panel.plans import refresh as R
from equity_panel.sources import store as ST

from .builders import bar, calendar, d, universe_row, write_tables

UNIVERSE = [universe_row("000001", "Alpha"), universe_row("000002", "Beta"),
            universe_row("000003", "Gamma"), universe_row("000004", "Delta"),
            universe_row("900001", "Other", market="KOSDAQ")]
DAYS = calendar("2024-01-01", "2024-03-31")


def _store() -> tuple[str, str]:
    base = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    return os.path.join(base, "price"), os.path.join(base, "staging")


def _prices(result) -> dict:
    return {(r.date, r.ticker): (r.close, None if r.return_pct is None else round(r.return_pct, 9))
            for r in result.table.collect()}


def test_month_boundary_and_correction(spark):
    bars = [bar(1, 0, "2024-01-31", "000001", 100), bar(2, 0, "2024-02-05", "000001", 110)]
    _, src = write_tables(spark, price_bars=bars[:1], ticker_universe=UNIVERSE, market_days=DAYS)
    store, scratch = _store()
    first = R.refresh(spark, src, R.PRICES, store, d("2024-02-01"), scratch)
    assert first.status == "loaded" and first.start == d("2023-02-01")
    jan_files = sorted(os.listdir(os.path.join(store, "month=2024-01")))

    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=DAYS)
    second = R.refresh(spark, src, R.PRICES, store, d("2024-02-06"), scratch)
    assert second.start == d("2024-02-01")
    assert _prices(second)[(d("2024-02-05"), "000001")] == (110, 10.0)
    assert sorted(os.listdir(os.path.join(store, "month=2024-01"))) == jan_files

    # A later run restates January 31; reloading that day corrects the next return.
    fixed = bars + [bar(3, 0, "2024-01-31", "000001", 88)]
    _, src = write_tables(spark, price_bars=fixed, ticker_universe=UNIVERSE, market_days=DAYS)
    third = R.refresh(spark, src, R.PRICES, store, d("2024-02-06"), scratch,
                      start=d("2024-01-31"))
    got = _prices(third)
    assert got[(d("2024-01-31"), "000001")] == (88, None)
    assert got[(d("2024-02-05"), "000001")] == (110, 25.0)


def test_keep_last_of_a_reloaded_key(spark):
    bars = [bar(1, 0, "2024-01-10", "000001", 100)]
    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=DAYS)
    store, scratch = _store()
    R.refresh(spark, src, R.PRICES, store, d("2024-01-12"), scratch)
    bars += [bar(5, 0, "2024-01-10", "000001", 101), bar(5, 1, "2024-01-10", "000001", 102)]
    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=DAYS)
    res = R.refresh(spark, src, R.PRICES, store, d("2024-01-12"), scratch,
                    start=d("2024-01-10"))
    assert _prices(res) == {(d("2024-01-10"), "000001"): (102, None)}


def test_fresh_store_is_not_rewritten(spark):
    # Friday 2024-01-05 is the last open day before Monday 2024-01-08.
    bars = [bar(1, 0, "2024-01-05", "000001", 100)]
    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=DAYS)
    store, scratch = _store()
    R.refresh(spark, src, R.PRICES, store, d("2024-01-06"), scratch)
    before = sorted(os.listdir(store))
    again = R.refresh(spark, src, R.PRICES, store, d("2024-01-08"), scratch)
    assert again.status == "fresh"
    assert sorted(os.listdir(store)) == before
    assert again.table.count() == 1


def test_cold_start_window(spark):
    days = calendar("2024-06-01", "2025-07-05")
    bars = [bar(1, 0, "2024-06-28", "000001", 1), bar(1, 1, "2024-07-01", "000001", 2),
            bar(1, 2, "2025-06-30", "000001", 3), bar(1, 3, "2025-07-01", "000001", 4)]
    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=days)
    store, scratch = _store()
    res = R.refresh(spark, src, R.PRICES, store, d("2025-07-01"), scratch)
    assert (res.start, res.end) == (d("2024-07-01"), d("2025-06-30"))
    assert sorted(r.close for r in res.table.collect()) == [2, 3]


def test_failed_requests_are_reported_and_the_rest_lands(spark):
    start, end = d("2024-01-02"), d("2024-01-05")
    requests = [
        (7, "price", "000001", start, end, dt.datetime(2024, 1, 5, 9), None,
         ["trade_date", "close"]),
        (7, "price", "000002", start, end, dt.datetime(2024, 1, 5, 9), None,
         ["trade_date", "close"]),
        (7, "price", "000003", start, end, dt.datetime(2024, 1, 5, 9), "timeout (made up)",
         None),
        (7, "price", "000004", start, end, dt.datetime(2024, 1, 5, 9), None, ["trade_date"]),
    ]
    bars = [bar(7, 0, "2024-01-03", "000001", 10), bar(7, 1, "2024-01-04", "000001", 11)]
    _, src = write_tables(spark, price_bars=bars, fetch_requests=requests,
                          ticker_universe=UNIVERSE, market_days=DAYS)
    store, scratch = _store()
    res = R.refresh(spark, src, R.PRICES, store, d("2024-01-06"), scratch)
    assert {r.ticker for r in res.table.collect()} == {"000001"}
    assert sorted((r.ticker, r.error) for r in res.failures.collect()) == [
        ("000003", "timeout (made up)"), ("000004", "missing columns: close")]


def test_split_refreshes_equal_one_load(spark):
    bars = [bar(b, s, day, t, 100 + 3 * b + s)
            for b, day in enumerate(["2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05",
                                     "2024-01-08", "2024-01-09"], start=1)
            for s, t in enumerate(["000001", "000002"])]
    bars.append(bar(9, 0, "2024-01-09", "000002", None))
    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=DAYS)
    split, scratch = _store()
    for day in ("2024-01-04", "2024-01-06", "2024-01-10"):
        R.refresh(spark, src, R.PRICES, split, d(day), scratch)
    once, scratch2 = _store()
    one = R.refresh(spark, src, R.PRICES, once, d("2024-01-10"), scratch2)
    assert _prices(R.refresh(spark, src, R.PRICES, split, d("2024-01-10"), scratch)) \
        == _prices(one)


def test_stopped_rewrite_is_finished_by_the_next_run(spark):
    bars = [bar(1, 0, "2024-01-10", "000001", 100)]
    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=DAYS)
    store, scratch = _store()
    R.refresh(spark, src, R.PRICES, store, d("2024-01-12"), scratch)
    # Stage a rewrite and journal it, as a run that stopped before replacing would.
    staged = os.path.join(scratch, "staged-manual")
    rows = spark.createDataFrame([(d("2024-01-11"), "000001", "Alpha", 120, 20.0, "2024-01")],
                                 "date date, ticker string, name string, close bigint, "
                                 "return_pct double, month string")
    rows.write.partitionBy("month").parquet(staged)
    ST._note(spark, store, "manual", "staged", staged, "dynamic")
    assert ST.finish_pending(spark, store, S.PRICE_STORE) == 1
    got = {(r.date, r.close) for r in ST.scan_store(spark, store, S.PRICE_STORE).collect()}
    assert got == {(d("2024-01-11"), 120)}
    assert ST.finish_pending(spark, store, S.PRICE_STORE) == 0


def test_fundamentals_skip_excluded_and_null_non_finite(spark):
    rows = [(1, 0, d("2024-01-03"), "000001", "x", 10, float("nan"), 1.5, 2, float("inf"), 0),
            (1, 1, d("2024-01-03"), "000002", "y", 10, 3.0, 1.5, 2, 1.0, 0)]
    _, src = write_tables(spark, fundamentals_raw=rows, ticker_universe=UNIVERSE,
                          market_days=DAYS, exclusion_lists=[(1, ["000002", None, "000002"])])
    store, scratch = _store()
    res = R.refresh(spark, src, R.FUNDAMENTALS, store, d("2024-01-05"), scratch)
    got = [tuple(r) for r in res.table.collect()]
    assert got == [(d("2024-01-03"), "000001", "Alpha", 10, None, 1.5, 2, None, 0)]


def test_backfill_leaves_no_old_month_when_the_session_overwrites_dynamically(spark):
    store, scratch = _store()
    rows = lambda day: spark.createDataFrame([(d(day), "000001", "Alpha", 100, None)], S.PRICE_STORE)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ST.replace_store(spark, rows("2023-12-28"), store, S.PRICE_STORE, scratch)
        assert ST.replace_store(spark, rows("2024-01-03"), store, S.PRICE_STORE, scratch) == 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


def test_stopped_backfill_is_finished_by_the_next_run(spark):
    store, scratch = _store()
    row = (d("2023-12-28"), "000001", "Alpha", 100, None)
    ST.replace_store(spark, spark.createDataFrame([row], S.PRICE_STORE), store, S.PRICE_STORE, scratch)
    staged = os.path.join(scratch, "staged-manual")
    new = spark.createDataFrame([(d("2024-01-03"), *row[1:], "2024-01")], ST._with_month_schema(S.PRICE_STORE))
    new.write.partitionBy("month").parquet(staged)
    ST._note(spark, store, "manual", "staged", staged, "static")
    assert ST.finish_pending(spark, store, S.PRICE_STORE) == 1
    assert [r.date for r in ST.scan_store(spark, store, S.PRICE_STORE).collect()] == [d("2024-01-03")]
    assert ST.last_stored_day(spark, store, S.PRICE_STORE) == d("2024-01-03")


def test_reload_repairs_a_gap_and_the_next_return(spark):
    bars = [bar(1, 0, "2024-01-10", "000001", 100), bar(1, 1, "2024-02-12", "000001", 150),
            bar(1, 2, "2024-03-12", "000001", 300), bar(1, 3, "2024-01-10", "000002", 10),
            bar(1, 4, "2024-02-12", "000002", 20)]
    _, src = write_tables(spark, price_bars=bars, ticker_universe=UNIVERSE, market_days=DAYS)
    store, scratch = _store()
    R.refresh(spark, src, R.PRICES, store, d("2024-03-14"), scratch)
    files = lambda month: sorted(os.listdir(os.path.join(store, f"month={month}")))
    january, march = files("2024-01"), files("2024-03")
    # February 9 was missing and arrives twice; ticker 000002 is not among those to repair.
    late = spark.createDataFrame([bar(7, 0, "2024-02-09", "000001", 110), bar(7, 1, "2024-02-09", "000001", 120),
                                  bar(7, 2, "2024-02-12", "000002", 99)], S.PRICE_BARS)
    tickers = spark.createDataFrame([("000001", "Alpha")], "ticker string, name string")
    assert R.reload_prices(spark, store, late, tickers, scratch) == 2
    got = {(str(r.date), r.ticker): (r.close, r.return_pct and round(r.return_pct, 6))
           for r in ST.scan_store(spark, store, S.PRICE_STORE).collect()}
    assert got == {("2024-01-10", "000001"): (100, None), ("2024-02-09", "000001"): (120, 20.0),
                   ("2024-02-12", "000001"): (150, 25.0), ("2024-03-12", "000001"): (300, 100.0),
                   ("2024-01-10", "000002"): (10, None), ("2024-02-12", "000002"): (20, 100.0)}
    assert (files("2024-01"), files("2024-03")) == (january, march)
    february = files("2024-02")
    assert R.reload_prices(spark, store, late, tickers, scratch) == 0
    assert files("2024-02") == february
    assert not [f for f in os.listdir(scratch) if f.startswith("staged-")]
