"""Hand-worked scaler and quantile cases, and the exact quantiles against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from equity_panel.operators import scaling as SC
from equity_panel.operators.quantiles import (
    approx_quantiles,
    bounded_group_quantiles,
    exact_quantiles,
)


def _frame(spark, groups):
    rows = [(g, None if v is None else float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, x double")


CASES = {
    "outlier": ([1, 2, 4, 100], [0, 0.010101, 0.030303, 1],
                [-0.076190, -0.038095, 0.038095, 3.695238],
                [-0.608679, -0.585041, -0.537765, 1.731486]),
    "constant": ([5, 5, 5], [0, 0, 0], [0, 0, 0], [0, 0, 0]),
    "zero_iqr": ([1, 1, 1, 1, 9], [0, 0, 0, 0, 1], [0, 0, 0, 0, 8],
                 [-0.5, -0.5, -0.5, -0.5, 2]),
    "missing": ([1, None, 3], [0, None, 1], [-1, None, 1], [-1, None, 1]),
    "all_missing": ([None, None], [None, None], [None, None], [None, None]),
}


@pytest.mark.parametrize("method,column", [("minmax", 1), ("robust", 2), ("zscore", 3)])
@pytest.mark.parametrize("by", [None, "g"])
def test_hand_worked_scalers(spark, method, column, by):
    data = {name: case[0] for name, case in CASES.items()}
    if by is None:
        # One group per frame when fitting over all rows.
        for name, case in CASES.items():
            df = _frame(spark, {name: case[0]}).withColumn("i", F.monotonically_increasing_id())
            out = SC.scale(df, [SC.Scaler("y", "x", method, None)]).orderBy("i").collect()
            _check([r.y for r in out], case[column])
        return
    df = _frame(spark, data).withColumn("i", F.monotonically_increasing_id())
    out = SC.scale(df, [SC.Scaler("y", "x", method, "g")]).orderBy("i").collect()
    for name, case in CASES.items():
        _check([r.y for r in out if r.g == name], case[column])


def _check(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and math.isclose(g, w, abs_tol=1e-6), (got, want)


def test_null_group_key_gives_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 3.0)], "g string, x double")
    out = SC.scale(df, [SC.Scaler("y", "x", "minmax", "g")]).collect()
    assert sorted((r.g, r.y) for r in out if r.g is not None) == [("a", 0.0)]
    assert all(r.y is None for r in out if r.g is None)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    groups = {
        "heavy": rng.lognormal(0, 2, 5000).round(1),
        "repeats": np.concatenate([np.zeros(3000), rng.integers(0, 5, 200)]),
        "tiny": np.array([7.0]),
        "pair": np.array([1.0, 2.0]),
        "negative": -rng.exponential(3, 777),
    }
    df = _frame(spark, {k: v.tolist() for k, v in groups.items()})
    got = {r.g: r for r in exact_quantiles(df, "x", ["g"], accuracy=200).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        want = np.quantile(values, [0.25, 0.5, 0.75])
        row = got[name]
        assert row.n == len(values)
        for i, w in enumerate(want):
            assert math.isclose(row[f"q{i}"], w, rel_tol=1e-12, abs_tol=1e-12), (name, i)


def test_quantile_strategies_agree_on_small_groups(spark):
    df = _frame(spark, {"a": [1, 2, 4, 100], "b": [3, 3, 9]})
    exact = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "x", ["g"]).collect()}
    bounded = {r.g: (r.q0, r.q1, r.q2) for r in bounded_group_quantiles(df, "x", ["g"]).collect()}
    assert exact == bounded == {"a": (1.75, 3.0, 28.0), "b": (3.0, 3.0, 6.0)}
    approx = {r.g: r.n for r in approx_quantiles(df, "x", ["g"]).collect()}
    assert approx == {"a": 4, "b": 3}


@pytest.mark.parametrize("by", [None, "g"])
def test_approximate_quartiles_are_exact_in_a_small_group(spark, by):
    df = _frame(spark, {"a": [1, 2, 4, 100]})
    scaled = SC.scale(df, [SC.Scaler("y", "x", "robust", by)], quantiles="approx").orderBy("x").collect()
    _check([r.y for r in scaled], [-2 / 26.25, -1 / 26.25, 1 / 26.25, 97 / 26.25])
