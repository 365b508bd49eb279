"""Portfolios worked out by hand, cross-sections under later arrivals, and forecasts that never look ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equity_panel import schema as S
from equity_panel.plans import audits, forecast, portfolios
from equity_panel.plans.factors import low_volatility
from equity_panel.plans.point_in_time import cross_sections

from .builders import bar, calendar, d, ts, universe_row, write_tables

GROUPS = "month date, ticker string, value_group int, momentum_group int, quality_group int, low_volatility_group int, size_group int"


def panel(spark, closes: dict[str, list[tuple]]):
    rows = [(d(day), ticker, close) for ticker, days in closes.items() for day, close in days]
    df = spark.createDataFrame(rows, "date date, ticker string, close long")
    return df.withColumn("sector", F.lit("x"))


@pytest.fixture(scope="module")
def values(spark):
    # Month-ends: 31 January, 29 February, 29 March. B has no price on 29 February, and 0 on 15 March.
    prices = panel(spark, {
        "A": [("2024-01-31", 100), ("2024-02-15", 110), ("2024-02-29", 120), ("2024-03-15", 60), ("2024-03-29", 90), ("2024-04-01", 99)],
        "B": [("2024-01-31", 50), ("2024-02-15", 40), ("2024-03-15", 0), ("2024-03-29", 60)],
        "C": [("2024-02-29", 10), ("2024-03-29", 30)],
    })
    months = ["2024-01-01", "2024-02-01", "2024-03-01"]
    value = {("A", 0): 1, ("B", 0): 2, ("A", 1): 2, ("B", 1): 1, ("C", 1): 1}
    rows = [(d(m), t, value.get((t, k)), None, None, None, 1 if k == 1 else None) for k, m in enumerate(months) for t in "ABC" if (t, k) != ("C", 0)]
    found = portfolios.backtest(spark.createDataFrame(rows, GROUPS), prices, spark.createDataFrame(calendar("2023-12-01", "2024-04-30"), S.MARKET_DAYS))
    return found.cache()


def test_a_backtest_worked_by_hand(values):
    at = {(r.portfolio, str(r.date)): (r.holdings, r.value) for r in values.collect()}
    assert {p for p, _ in at} == {"value", "size", "market"}
    # January: A alone. February: B, bought at its last price 40, and C at 10. March: none is chosen.
    assert at["value", "2024-01-31"] == (1, 1.0) and at["value", "2024-02-14"] == (1, 1.0)
    assert at["value", "2024-02-15"] == (1, pytest.approx(1.1)) and at["value", "2024-02-29"] == (2, pytest.approx(1.2))
    assert at["value", "2024-03-15"] == (2, pytest.approx(1.2)) and at["value", "2024-03-29"] == (0, pytest.approx(1.2 * (1.5 + 3) / 2))
    assert at["value", "2024-04-01"] == (0, pytest.approx(2.7)) and ("value", "2024-04-02") not in at
    assert at["market", "2024-02-15"] == (2, pytest.approx((1.1 + 0.8) / 2))
    assert min(day for p, day in at if p == "size") == "2024-02-29" and at["size", "2024-03-15"] == (3, pytest.approx((0.5 + 1 + 1) / 3))


def test_performance_worked_by_hand(spark):
    rows = [("market", "2024-01-01", 1.0), ("market", "2024-01-02", 2.0), ("market", "2024-01-03", 1.5), ("value", "2024-01-02", 1.0), ("value", "2024-01-03", 1.2)]
    table = spark.createDataFrame([(p, d(x), 1, v) for p, x, v in rows], "portfolio string, date date, holdings long, value double")
    found = {r.portfolio: r for r in portfolios.performance(table).collect()}
    m, v = found["market"], found["value"]
    assert (m.total_return, m.market_return, m.max_drawdown) == (0.5, 0.5, 0.25) and m.volatility == pytest.approx(1.25 / 2**0.5)
    assert v.total_return == pytest.approx(0.2) and v.market_return == -0.25 and v.volatility is None and v.max_drawdown == 0


def test_groups_are_filled_from_the_best_score_on(spark):
    cross = spark.createDataFrame([(d("2024-01-01"), t, d("2024-01-31"), 100, cap, 1.0, pbr, 5, 10) for t, cap, pbr in [("A", 7, 0.5), ("B", 6, -1.0), ("C", 5, 0.5), ("D", None, 0.1), ("E", 4, None), ("F", 3, 2.0), ("G", 2, 9.0)]],
                                  "month date, ticker string, date date, close long, market_cap long, per double, pbr double, eps long, bps long")
    clean = spark.createDataFrame([(d("2024-01-31"), "A", "x", 1.0)], "date date, ticker string, sector string, return_pct double")
    found = {r.ticker: r for r in portfolios.classify(cross, clean).collect()}
    assert {t: r.value_group for t, r in found.items()} == {"D": 1, "A": 2, "C": 3, "F": 4, "G": 5, "B": None, "E": None}
    assert {t: r.size_group for t, r in found.items()} == {"G": 1, "F": 1, "E": 2, "C": 3, "B": 4, "A": 5, "D": None}
    assert all(r.momentum_group is None and r.low_volatility_group is None for r in found.values())


def test_deviations_of_month_ends_are_those_of_all_days(spark):
    rows = [(d("2024-01-01") + dt.timedelta(k), t, s, None if k % 17 == 3 else (k * k * step % 13) / 100)
            for t, days, step in (("A", 150, 1), ("B", 60, 2), ("C", 59, 3), ("D", 140, 0)) for k in range(days) if (t, k // 25) != ("A", 4) for s in ("x", "y")]
    prices = spark.createDataFrame(rows, "date date, ticker string, sector string, return_pct double")
    every = {(r.ticker, r.date): r.vol_60 for r in low_volatility(prices).collect()}
    last = {(t, max(x.date for x in prices.collect() if x.ticker == t and x.date.month == m)) for t, m in {(r[1], r[0].month) for r in rows}}
    found = low_volatility(prices, month_ends=True)
    assert {(r.ticker, r.date): r.vol_60 for r in found.collect()} == pytest.approx({k: v for k, v in every.items() if k in last}, abs=1e-12)
    # Groups need month-ends only, so no deviation slides along all days.
    cross = spark.createDataFrame([], "month date, ticker string, date date, close long, market_cap long, per double, pbr double, eps long, bps long")
    assert "RowFrame, -59" not in portfolios.classify(cross, prices)._jdf.queryExecution().analyzed().toString()
    assert "RowFrame, -59" in low_volatility(prices)._jdf.queryExecution().analyzed().toString()


def test_later_arrivals_never_change_a_cross_section(spark):
    tickers = [universe_row("000001", "One"), universe_row("000002", "Two", listed="2024-02-10"), universe_row("000003", "Out")]
    request = lambda batch, name, at: (batch, name, "000001", d("2024-01-01"), d("2024-01-31"), ts(at), None, ["x"])
    known = dict(
        ticker_universe=tickers, market_days=calendar("2024-01-01", "2024-02-29"), exclusion_lists=[(1, ["000003"])],
        fetch_requests=[request(5, "market_cap", "2024-01-31T10:00:00")],
        price_bars=[bar(1, 0, "2024-01-30", "000001", 10), bar(2, 0, "2024-01-30", "000001", 11), bar(2, 1, "2024-01-31", "000001", None), bar(2, 2, "2024-01-30", "000003", 9)],
        market_caps_raw=[(5, 0, d("2024-01-30"), "000001", "One", 1000, 1, 1, 100), (6, 0, d("2024-01-31"), "000001", "One", 2000, 1, 1, 100)],
    )
    january = lambda src: [tuple(r) for r in cross_sections(spark, src, d("2024-01-01"), d("2024-01-31")).collect()]
    first = january(write_tables(spark, **known)[1])
    assert first == [(d("2024-01-01"), "000001", d("2024-01-30"), 11, d("2024-01-30"), 1000, None, None, None, None, None)]
    # The day ends at 15:00 UTC; what is sent then belongs to the next one.
    known["price_bars"] += [bar(9, 0, "2024-01-31", "000001", 99, received="2024-01-31T15:00:00"), bar(10, 0, "2024-02-01", "000002", 5)]
    known["fetch_requests"] += [request(6, "market_cap", "2024-01-31T15:00:00")]
    src = write_tables(spark, **known)[1]
    assert january(src) == first
    both = {(str(r.month), r.ticker): r for r in cross_sections(spark, src, d("2024-01-01"), d("2024-02-29")).collect()}
    assert len(both) == 3 and both["2024-02-01", "000001"].close == 99 and both["2024-02-01", "000001"].market_cap == 2000


def test_a_live_price_left_standing(spark):
    prices = spark.createDataFrame([(d("2024-01-02"), t, c) for t, c in [("A", 100), ("B", 101), ("C", None), ("D", 100)]], "date date, ticker string, close long")
    bars = spark.createDataFrame([bar(1, 0, "2024-01-02", "A", 90), bar(2, 0, "2024-01-02", "A", 100), bar(3, 0, "2024-01-02", "B", 101), bar(3, 1, "2024-01-02", "D", 100)], S.PRICE_BARS)
    caps = spark.createDataFrame([(1, k, d("2024-01-02"), t, "x", 1000, 1, 1, shares) for k, (t, shares) in enumerate([("A", 9), ("B", 9), ("C", 9), ("D", 10)])], S.MARKET_CAPS_RAW)
    log = spark.createDataFrame([(3, "price", "B", d("2024-01-02"), d("2024-01-02"), ts("2024-01-02T07:00:00"), None, None), (2, "fundamental", "A", None, None, None, None, None)], S.FETCH_REQUESTS)
    found = audits.close_reconciliation(prices, bars, caps, log).collect()
    assert {(r.ticker, r.close, r.from_refresh) for r in found} == {("A", 100, False), ("B", 101, True)}


def test_forecasts_do_not_look_ahead_and_survive_reloading(spark, tmp_path):
    # Made-up returns that follow half of the day before.
    days = [day for day, is_open in calendar("2024-06-03", "2024-11-29") if is_open]

    def rows(after: float):
        out = []
        for t in range(12):
            r = float(t % 5 - 2)
            for k, day in enumerate(days):
                r = 0.5 * r + ((k * 7 + t * 13) % 11 - 5) / 2
                out.append((day, f"T{t}", "x", r if day < dt.date(2024, 11, 1) else after, None if t == 3 else 1000 + k, float("nan") if t == 4 else 1.5))
        return forecast.features(spark.createDataFrame(out, "date date, ticker string, sector string, return_pct double, volume long, pbr double"))

    one, other = rows(0.0), rows(25.0)
    model = forecast.train(one)
    model.write().save(f"{tmp_path}/model")
    loaded = forecast.PipelineModel.load(f"{tmp_path}/model")
    pick = lambda table, m: {(r.date, r.ticker): r.predicted for r in forecast.score(table.where("date >= '2024-10-01' and date < '2024-11-01'"), m).collect()}
    first = pick(one, model)
    assert first == pick(one, loaded) == pick(other, forecast.train(other)) and len(first) == 12 * 23
    assert all(v is not None and abs(v) < 100 for v in first.values())
    late = forecast.score(one.where("date between '2024-10-01' and '2024-10-30'"), model).agg(F.sqrt(F.avg((F.col("predicted") - F.col("target")) ** 2)), F.stddev_pop("target")).first()
    assert late[0] < late[1]
