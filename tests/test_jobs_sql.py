"""Every job that has a reference statement returns exactly its rows."""

from __future__ import annotations

import pytest

from equity_panel import jobs, sql

from .compare import assert_same

CASES = [n for n in sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql.statement(name))


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql.statement(name))
