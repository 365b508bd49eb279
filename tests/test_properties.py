"""Properties: min-max stays in 0..1, results do not depend on input order or
partitioning, and keep-last picks the greatest arrival whatever the order."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from equity_panel.operators import scaling as SC
from equity_panel.operators.dedupe import keep_last
from equity_panel.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-1000, 1000).map(float)), min_size=1,
                  max_size=30)


@SETTINGS
@given(groups=st.dictionaries(st.sampled_from(["a", "b", "c"]), values, min_size=1))
def test_minmax_in_unit_interval_and_order_free(spark, groups):
    rows = [(g, x, i) for g, xs in groups.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "g string, x double, i int")
    scalers = [SC.Scaler("mm", "x", "minmax", "g"), SC.Scaler("rb", "x", "robust", "g"),
               SC.Scaler("z", "x", "zscore", None)]
    first = {(r.g, r.i): (r.mm, r.rb, r.z) for r in SC.scale(df, scalers).collect()}
    shuffled = df.repartition(5).orderBy("x", "i")
    second = {(r.g, r.i): (r.mm, r.rb, r.z) for r in SC.scale(shuffled, scalers).collect()}
    assert first.keys() == second.keys()
    for key, (mm, rb, z) in first.items():
        assert mm is None or -1e-12 <= mm <= 1 + 1e-12
        for a, b in zip((mm, rb, z), second[key]):
            assert (a is None) == (b is None)
            if a is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(xs=st.lists(st.integers(-50, 50).map(float), min_size=1, max_size=60))
def test_exact_quantiles_independent_of_partitioning(spark, xs):
    df = spark.createDataFrame([("g", x) for x in xs], "g string, x double")
    a = exact_quantiles(df, "x", ["g"]).first()
    b = exact_quantiles(df.repartition(7), "x", ["g"], accuracy=50).first()
    assert a.n == b.n == len(xs)
    for i in range(3):
        assert math.isclose(a[f"q{i}"], b[f"q{i}"], rel_tol=1e-12, abs_tol=1e-12)


@SETTINGS
@given(arrivals=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 99)),
                         min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1])))
def test_keep_last_takes_greatest_arrival(spark, arrivals):
    rows = [(b, s, "k", c) for b, s, c in arrivals]
    df = spark.createDataFrame(rows, "batch_id long, seq int, key string, close int")
    got = keep_last(df.repartition(3), ["key"]).first()
    b, s, c = max(arrivals)
    assert (got.batch_id, got.seq, got.close) == (b, s, c)
