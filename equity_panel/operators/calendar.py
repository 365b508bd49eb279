"""Trading calendar lookups.

The exchange calendar holds one row per calendar day and does not grow with
the number of tickers (a few hundred rows per year), so it is the one input
that is always broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKBACK_DAYS = 7


def open_days(calendar: DataFrame) -> DataFrame:
    return calendar.where(F.col("is_open")).select(F.col("day"))


def nearest_open_day(calendar: DataFrame, day: dt.date, lookback: int = LOOKBACK_DAYS):
    """Latest open day in [day - lookback, day], or None. Returns a Python date.

    This is a control decision of a refresh, so the single value comes back to
    the driver and is then used as a literal that reaches the Parquet scans.
    """
    row = (
        open_days(calendar)
        .where(F.col("day").between(F.lit(day - dt.timedelta(days=lookback)), F.lit(day)))
        .agg(F.max("day").alias("d"))
        .first()
    )
    return row.d if row else None


def end_day(calendar: DataFrame, as_of: dt.date):
    """The last trading day a refresh on `as_of` loads through: the nearest open
    day on or before yesterday, within a week."""
    return nearest_open_day(calendar, as_of - dt.timedelta(days=1))


def nearest_open_days(calendar: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """For every calendar day, the latest open day d2 with day - lookback <= d2 <= day.

    A backward as-of lookup expressed as an equi-join: each day asks for its
    lookback + 1 candidate days, which are matched against the open days.
    """
    days = F.broadcast(calendar.select("day"))
    candidates = days.select(
        "day",
        F.explode(F.sequence(F.lit(0), F.lit(lookback))).alias("_back"),
    ).withColumn("candidate", F.date_sub("day", F.col("_back")))
    opened = F.broadcast(open_days(calendar).select(F.col("day").alias("candidate")))
    found = (
        candidates.join(opened, "candidate", "left_semi")
        .groupBy("day")
        .agg(F.max("candidate").alias("nearest_open"))
    )
    return calendar.select("day").join(found, "day", "left")
