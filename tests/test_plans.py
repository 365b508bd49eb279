"""Plan checks: no Python evaluation on rows, no window over one partition,
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from equity_panel import jobs
from equity_panel import schema as S
from equity_panel.operators.quantiles import exact_quantiles
from equity_panel.operators.scaling import DEFAULT_SCALERS, scale
from equity_panel.plans.features import feature_sequences
from equity_panel.plans.panel import join_panel

ROW_JOBS = ["dedupe_keep_last", "daily_return", "build_panel", "scale_features",
            "scaler_fit_parameters", "factor_quintile_returns", "price_restatements",
            "closed_day_bars", "reload_failed_ranges", "replay_refresh_runs"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ROW_JOBS)
def test_no_python_on_rows_and_no_single_partition_window(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan, python_node
    assert "SinglePartition" not in plan


def test_refresh_window_reaches_the_scan(spark, sf0001):
    import datetime as dt

    from equity_panel.plans import refresh as R

    src = jobs.sources(sf0001)
    tickers = R.dataset_universe(spark, src, R.PRICES, dt.date(2025, 1, 1), ("KOSPI",))
    plan = _plan(R.new_rows(spark, src, R.PRICES, tickers, dt.date(2024, 1, 2),
                            dt.date(2024, 12, 30)))
    assert "GreaterThanOrEqual(trade_date,2024-01-02)" in plan
    assert "LessThanOrEqual(trade_date,2024-12-30)" in plan
    # Only the columns the refresh needs are read from the bars.
    assert "ReadSchema: struct<batch_id:bigint,seq:int,trade_date:date,ticker:string,close:bigint>" in plan
    assert "WindowGroupLimit" in plan


def test_fact_tables_of_the_panel_are_never_broadcast(spark):
    # Small tables, which Spark would broadcast if it were left to choose.
    value = lambda f: f"date_add(date'2024-01-01', cast(id as int)) as {f.name}" if f.name == "date" else f"cast(id as {f.dataType.simpleString()}) as {f.name}"
    prices, fundamentals, caps = (spark.range(5).selectExpr(*map(value, t)) for t in (S.PRICE_STORE, S.FUNDAMENTAL_STORE, S.MARKET_CAP_STORE))
    plan = join_panel(prices, prices.selectExpr("ticker", "name as sector"), fundamentals, caps)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [date") == 2


def test_exact_quantiles_sketch_the_rows_once(spark):
    rows = spark.range(1000).selectExpr("id % 3 as g", "cast(id as double) as x")
    assert "percentile_approx" not in _plan(exact_quantiles(rows, "x", ["g"]))


def test_scaled_rows_are_not_shuffled_to_meet_small_statistics(spark):
    rows = spark.range(1000).selectExpr("cast(id % 7 as string) as ticker", "cast(id % 3 as string) as sector", *(f"id + {k} as {s.source}" for k, s in enumerate(DEFAULT_SCALERS) if s.source not in {x.source for x in DEFAULT_SCALERS[:k]}))
    assert "Exchange hashpartitioning" not in scale(rows)._jdf.queryExecution().executedPlan().toString()


def test_sequences_sort_the_rows_of_a_ticker_once(spark):
    vectors = spark.range(10).selectExpr("date_add(date'2024-01-01', cast(id as int)) as date", "cast(id as string) as ticker", "cast(id as string) as sector", "array(cast(id as double)) as features")
    plan = feature_sequences(vectors)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
