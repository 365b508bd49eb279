"""Daily and cumulative returns per ticker.

Per ticker, rows are ordered by date. A missing close is carried forward
before the return is taken, so closes 100, NULL, 120 give returns NULL, 0, 20.
A previous close of 0 gives NULL rather than an infinite return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import growth_factor


def _series(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(order)


def with_daily_return(df: DataFrame, close: str = "close", key: str = "ticker",
                      order: str = "date", out: str = "return_pct") -> DataFrame:
    """Adds `out` = (f / previous row's f - 1) * 100, f = latest non-NULL close so far.

    NULL on a ticker's first row, when either f is NULL, or when the previous f
    is 0. Both windows share one partitioning and ordering, so Spark plans a
    single exchange and sort for them.
    """
    w = _series(key, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f = F.col("_carried_close")
    pf = F.col("_previous_close")
    return (
        df.withColumn("_carried_close", F.last(close, ignorenulls=True).over(running))
        .withColumn("_previous_close", F.lag("_carried_close").over(w))
        .withColumn(
            out,
            F.when(pf != 0, (f.cast("double") / pf.cast("double") - F.lit(1.0)) * F.lit(100.0)),
        )
        .drop("_carried_close", "_previous_close")
    )


def with_cumulative_return(df: DataFrame, return_pct: str = "return_pct", key: str = "ticker",
                           order: str = "date") -> DataFrame:
    """Adds `growth` = return_pct / 100 + 1 and `cum_return`, its running product.

    A growth index: 1.1 means ten percent up since the ticker's first row; 1 is
    never subtracted. A row with NULL growth keeps NULL and the product carries
    on after it.
    """
    running = _series(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("growth", growth_factor(return_pct))
        .withColumn(
            "cum_return",
            F.when(F.col("growth").isNotNull(), F.product("growth").over(running)),
        )
    )
