"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKER_WIDTH = 6


def pad_ticker(code: Column | str) -> Column:
    """Left-pads a code with '0' to six characters; longer codes stay whole.

    Plain ``lpad(s, 6, '0')`` would cut a seven-character code, so the target
    width is the larger of six and the code's own length.
    """
    s = F.col(code) if isinstance(code, str) else code
    s = s.cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(TICKER_WIDTH)), F.lit("0"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL; Spark would otherwise treat NaN as a value."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def log1p(c: Column | str) -> Column:
    """ln(1 + x) as a double; NULL for x <= -1 and for NULL input."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > -1, F.log1p(x.cast("double")))


def growth_factor(return_pct: Column | str) -> Column:
    """Percent return to growth factor: 10 (%) becomes 1.1."""
    r = F.col(return_pct) if isinstance(return_pct, str) else return_pct
    return r / F.lit(100.0) + F.lit(1.0)


def month_label(date: Column | str) -> Column:
    """The 'yyyy-MM' label under which a store keeps a day's rows."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")


def month_start(date: Column | str) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "month")


def local_market_date(ts: Column | str, offset_hours: int = 9) -> Column:
    """Calendar date of an instant in market local time (UTC+9 by default).

    Computed from epoch seconds, so it does not depend on the session time zone.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor((F.unix_seconds(t) + F.lit(offset_hours * 3600)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)
