"""Jobs without an exact statement: approximate scalers within their tolerance,
and quality scores and feature sequences against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from equity_panel import jobs, sql
from equity_panel.plans import factors as FA
from equity_panel.plans import features as FE

from .compare import duck


def _within(got, want):
    if want is None or (isinstance(want, float) and math.isnan(want)):
        return got is None
    return got is not None and abs(got - want) <= max(0.05, 0.05 * abs(want))


@pytest.mark.parametrize("name,exact,cols", [
    ("approx_volume_scaled", "volume_scaled", ["volume_scaled"]),
    ("approx_sector_robust_scaled", "per_eps_sector_scaled",
     ["per_sector_scaled", "eps_sector_scaled"]),
])
def test_approximate_scalers_stay_within_tolerance(spark, sf001, name, exact, cols):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    want = duck(sf001, sql.statement(exact))
    assert len(got) == len(want)
    key = ["date", "ticker", "sector"]
    got = got.sort_values(key + cols, na_position="first").reset_index(drop=True)
    want = want.sort_values(key + cols, na_position="first").reset_index(drop=True)
    for c in cols:
        for g, w in zip(got[c], want[c]):
            g = None if pd.isna(g) else float(g)
            w = None if pd.isna(w) else float(w)
            assert _within(g, w), (c, g, w)


def test_quality_factor_against_brute_force(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    rng = np.random.default_rng(3)
    rows = []
    for t in ("000001", "000002", "000003"):
        for m in months:
            if t == "000003" and m.month == 4:
                continue  # a month without a row
            rows.append((m, t, m, 100, 10 ** 9, 5.0, 1.0, int(rng.integers(-50, 200)),
                         int(rng.integers(0, 3000))))
    cross = spark.createDataFrame(
        rows, "month date, ticker string, date date, close bigint, market_cap bigint, "
              "per double, pbr double, eps bigint, bps bigint")
    got = {(r.month, r.ticker): r for r in FA.quality(cross).collect()}

    pdf = pd.DataFrame(rows, columns=["month", "ticker", "date", "close", "mcap", "per", "pbr",
                                      "eps", "bps"])
    eps = {(r.ticker, r.month): r.eps for r in pdf.itertuples()}

    def back(m, k):
        y, mo = divmod(m.year * 12 + m.month - 1 - k, 12)
        return dt.date(y, mo + 1, 1)

    def growth(t, m, k):
        e0 = eps.get((t, back(m, k)))
        e1 = eps.get((t, m))
        return None if e0 in (None, 0) or e1 is None else (e1 - e0) / abs(e0)

    for r in pdf.itertuples():
        out = got[(r.month, r.ticker)]
        roe = r.eps / r.bps if r.bps > 0 else None
        assert (out.roe is None) == (roe is None)
        if roe is not None:
            assert math.isclose(out.roe, roe)
        g = growth(r.ticker, r.month, 3)
        assert (out.eps_growth is None) == (g is None)
        if g is not None:
            assert math.isclose(out.eps_growth, g)
        recent = [growth(r.ticker, back(r.month, k), 1) for k in range(6)]
        recent = [x for x in recent if x is not None]
        if len(recent) >= 3:
            assert math.isclose(out.growth_volatility, float(np.std(recent, ddof=1)),
                                rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert out.growth_volatility is None
        assert out.quality_score is None or 0.0 <= out.quality_score <= 1.0


def test_feature_sequences_against_brute_force(spark):
    rows = [(dt.date(2024, 1, d), t, "s", [float(d), None, float(i)])
            for i, t in enumerate(["000001", "000002"]) for d in range(1, 9)]
    rows.append(rows[0])  # a repeated panel row repeats a day
    vectors = spark.createDataFrame(rows, "date date, ticker string, sector string, "
                                          "features array<double>")
    got = {(r.date, r.ticker): (r.steps, [list(v) for v in r.sequence])
           for r in FE.feature_sequences(vectors, length=3).collect()}
    assert len(got) == 16
    for t_i, t in enumerate(["000001", "000002"]):
        for d in range(1, 9):
            days = [x for x in range(1, d + 1)][-3:]
            want = [[float(x), None, float(t_i)] for x in days]
            assert got[(dt.date(2024, 1, d), t)] == (len(want), want)
