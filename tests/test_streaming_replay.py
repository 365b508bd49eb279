"""Streaming upsert and quarantine, and the replay of scheduled refresh runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from equity_panel import jobs
from equity_panel import schema as S
from equity_panel.operators.dedupe import keep_last
from equity_panel.operators.returns import with_daily_return
from equity_panel.plans import replay as RP
from equity_panel.plans.ingest import request_failures
from equity_panel.streaming import price_upsert as SU
from equity_panel.streaming import quarantine as SQ

from .builders import bar, calendar, d, universe_row, write_tables

UNIVERSE = [universe_row("000001", "Alpha"), universe_row("000002", "Beta", listed="2024-01-04"),
            universe_row("900001", "Other", market="KOSDAQ")]
BARS = [
    bar(1, 0, "2024-01-02", "000001", 100),
    bar(1, 1, "2024-01-02", "000002", 50),
    bar(2, 0, "2024-01-03", "000001", 105),
    bar(2, 0, "2024-01-03", "000001", 105),  # an exact repeat
    bar(2, 1, "2024-01-03", "900001", 7),
    bar(3, 0, "2024-01-04", "000001", None),
    bar(3, 1, "2024-01-04", "000002", 55),
    bar(4, 0, "2024-01-05", "000001", 120),
    bar(5, 0, "2024-01-02", "000001", 80),  # late restatement of an earlier day
    bar(6, 0, "2024-01-31", "000001", 90),
    bar(6, 1, "2024-02-01", "000001", 99),
]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def _expected(spark):
    rows = spark.createDataFrame(BARS, S.PRICE_BARS)
    latest = keep_last(rows, ["trade_date", "ticker"]).where(F.col("ticker") != "900001")
    latest = latest.select(F.col("trade_date").alias("date"), "ticker", "close")
    return {(r.date, r.ticker): (r.close, r.return_pct)
            for r in with_daily_return(latest).collect()}


def _stream(spark, split: list[list[tuple]], work: str):
    feed = os.path.join(work, "feed")
    for i, part in enumerate(split):
        spark.createDataFrame(part, S.PRICE_BARS).coalesce(1).write.mode("append").parquet(feed)
    names = spark.createDataFrame(UNIVERSE, S.TICKER_UNIVERSE).where(
        F.col("market") == "KOSPI").select("ticker", "name")
    stream = SU.read_feed(spark, feed, files_per_batch=1)
    SU.run_price_upsert(spark, stream, names, f"{work}/store", f"{work}/ckpt", f"{work}/stage")
    return {(r.date, r.ticker): (r.close, r.return_pct)
            for r in SU.stored_prices(spark, f"{work}/store").collect()}


def _rounded(m):
    return {k: (c, None if r is None else round(r, 9)) for k, (c, r) in m.items()}


def test_stream_result_does_not_depend_on_micro_batches(spark):
    want = _rounded(_expected(spark))
    one = _stream(spark, [BARS], _folder())
    many = _stream(spark, [[b] for b in BARS], _folder())
    assert _rounded(one) == want
    assert _rounded(many) == want
    assert want[(d("2024-01-03"), "000001")] == (105, round((105 / 80 - 1) * 100, 9))


def test_stream_restart_processes_nothing_twice(spark):
    work = _folder()
    first = _stream(spark, [BARS[:5]], work)
    again = _stream(spark, [BARS[5:]], work)
    assert len(first) == 3
    assert _rounded(again) == _rounded(_expected(spark))


def test_stream_quarantine_matches_batch(spark):
    start, end = d("2024-01-02"), d("2024-01-05")
    now = dt.datetime(2024, 1, 5, 9)
    requests = [
        (1, "price", "000001", start, end, now, None, ["trade_date", "close"]),
        (1, "fundamental", "000001", start, end, now, None, ["trade_date", "per"]),
        (2, "market_cap", "000002", start, end, now, "HTTP 500 (made up)", None),
        (2, "price", "000002", start, end, now, None, []),
    ]
    work = _folder()
    feed = os.path.join(work, "requests")
    for r in requests:
        spark.createDataFrame([r], S.FETCH_REQUESTS).write.mode("append").parquet(feed)
    SQ.run_quarantine(SQ.read_requests(spark, feed, files_per_batch=1), f"{work}/out",
                      f"{work}/ckpt")
    SQ.run_quarantine(SQ.read_requests(spark, feed, files_per_batch=1), f"{work}/out",
                      f"{work}/ckpt")
    got = sorted(tuple(r) for r in SQ.reported(spark, f"{work}/out").collect())
    want = sorted(tuple(r) for r in request_failures(
        spark.createDataFrame(requests, S.FETCH_REQUESTS)).collect())
    assert got == want and len(got) == 3
    reasons = {r[5] for r in got}
    assert "missing columns: bps, pbr, eps, div_yield, dps" in reasons
    assert "missing columns: close" in reasons


def _replay_by_runs(bars, runs, kospi):
    """The scheduled runs one after another, in plain Python, as a brute-force check."""
    store, mark = {}, None
    for end, last_batch in runs:
        start = mark + dt.timedelta(days=1) if mark else end + dt.timedelta(days=1 - 365)
        best = {}
        for b in bars:
            batch, seq, _, day, ticker, _, close = b
            if ticker in kospi and batch <= last_batch and start <= day <= end:
                if (day, ticker) not in best or (batch, seq) > best[(day, ticker)][0]:
                    best[(day, ticker)] = ((batch, seq), close)
        for key, (_, close) in best.items():
            store[key] = (close, last_batch)
        if best:
            latest = max(day for day, _ in best)
            mark = latest if mark is None else max(mark, latest)
    return store


def test_replay_matches_runs_one_by_one(spark):
    now = dt.datetime(2024, 1, 9, 9)
    runs = [(d("2024-01-02"), 1), (d("2024-01-03"), 2), (d("2024-01-05"), 4),
            (d("2024-01-05"), 5), (d("2024-02-01"), 6)]
    requests = [(b, "price", "000001", e - dt.timedelta(days=3), e, now, None, ["close"])
                for e, b in runs]
    days = calendar("2023-12-01", "2024-02-10")
    _, src = write_tables(spark, price_bars=BARS, fetch_requests=requests,
                          ticker_universe=UNIVERSE, market_days=days)
    got = {(r.date, r.ticker): (r.close, r.loaded_by)
           for r in RP.replay(spark, src, _folder()).collect()}
    distinct_runs = []
    for e, b in runs:
        if distinct_runs and distinct_runs[-1][0] == e:
            distinct_runs[-1] = (e, max(b, distinct_runs[-1][1]))
        else:
            distinct_runs.append((e, b))
    want = _replay_by_runs(BARS, distinct_runs, {"000001", "000002"})
    assert got == want
    # The restated 2024-01-02 close (batch 5) arrived after that day was stored.
    assert got[(d("2024-01-02"), "000001")] == (100, 1)


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_table_file_or_a_folder_of_parts(spark, parts):
    folder, _ = write_tables(spark, price_bars=BARS, ticker_universe=UNIVERSE)
    if parts == 1:
        table = f"{folder}/price_bars.parquet"
        part = next(f for f in os.listdir(table) if f.endswith(".parquet"))
        folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
        shutil.copy(f"{table}/{part}", f"{folder}/price_bars.parquet")
        for name in ("ticker_universe", "fetch_requests"):
            os.symlink(f"{os.path.dirname(table)}/{name}.parquet", f"{folder}/{name}.parquet")
    else:
        spark.createDataFrame(BARS, S.PRICE_BARS).repartition(parts).write.mode("overwrite").parquet(f"{folder}/price_bars.parquet")
    got = {(r.date, r.ticker) for r in jobs.stream_price_upsert(spark, folder).collect()}
    assert got == {(b[3], b[4]) for b in BARS if b[4] in ("000001", "000002")}
    assert jobs.stream_ingest_quarantine(spark, folder).count() == 0
