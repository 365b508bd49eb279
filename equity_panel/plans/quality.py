"""Missing-value profile of the panel, panel order, and one ticker's history."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.returns import with_cumulative_return
from .panel import sort_panel, with_position


def null_counts(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Per ticker, `<column>_nulls` for each other panel column and their sum.

    Repeated panel rows count each time; a ticker without any NULL gets zeros.
    """
    cols = [c for c in S.PANEL_COLUMNS if c != key]
    counts = [F.count_if(F.col(c).isNull()).cast("long").alias(f"{c}_nulls") for c in cols]
    out = panel.groupBy(key).agg(*counts)
    total = reduce(add, [F.col(f"{c}_nulls") for c in cols])
    return out.withColumn("total_nulls", total.cast("long"))


def top_null_tickers(counts: DataFrame, k: int = 40) -> DataFrame:
    """The `k` tickers with the most missing values, ties by ticker; `place` 1..k.

    A top-k: Spark keeps only k rows per partition before merging them.
    """
    top = counts.select("ticker", "total_nulls").orderBy(
        F.col("total_nulls").desc(), F.col("ticker").asc()
    ).limit(k)
    order = Window.orderBy(F.col("total_nulls").desc(), F.col("ticker").asc())
    return top.withColumn("place", F.row_number().over(order).cast("int"))


def panel_positions(panel: DataFrame) -> DataFrame:
    """Every panel row with its 1-based position in panel order."""
    return with_position(panel).select(*S.PANEL_COLUMNS, "position")


def panel_head(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows in panel order, with positions 1..n."""
    head = sort_panel(panel).limit(n)
    order = Window.orderBy(F.col("name").asc_nulls_last(), F.col("date").asc_nulls_last(),
                           F.col("ticker").asc_nulls_last(), F.col("sector").asc_nulls_last())
    return head.withColumn("position", F.row_number().over(order).cast("long")).select(
        *S.PANEL_COLUMNS, "position"
    )


def ticker_history(clean_panel: DataFrame, ticker: str) -> DataFrame:
    """One ticker's clean rows with cum_return since its first day.

    The growth index runs over distinct dates, so a day repeated by a repeated
    sector row counts once; each panel row then takes its day's value.
    """
    rows = clean_panel.where(F.col("ticker") == ticker)
    days = with_cumulative_return(
        rows.select("date", "ticker", "return_pct").dropDuplicates(["date", "ticker"])
    ).select("date", "ticker", "cum_return")
    return rows.join(days, ["date", "ticker"]).select(
        "date", "ticker", "sector", "close", "return_pct", "cum_return"
    )


def growth_by_sector(clean_panel: DataFrame) -> DataFrame:
    """Every ticker's clean rows with cum_return since its first day (see `ticker_history`)."""
    days = with_cumulative_return(
        clean_panel.select("date", "ticker", "return_pct").dropDuplicates(["date", "ticker"])
    ).select("date", "ticker", "cum_return")
    return clean_panel.join(days, ["date", "ticker"]).select(
        "date", "ticker", "sector", "close", "return_pct", "cum_return"
    )
