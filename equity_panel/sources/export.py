"""Delimited-text export of a panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schema as S

PANEL_SCHEMA = T.StructType([
    T.StructField(c, {
        "date": T.DateType(), "ticker": T.StringType(), "name": T.StringType(),
        "sector": T.StringType(), "close": T.LongType(), "return_pct": T.DoubleType(),
        "market_cap": T.LongType(), "volume": T.LongType(), "traded_value": T.LongType(),
        "bps": T.LongType(), "per": T.DoubleType(), "pbr": T.DoubleType(), "eps": T.LongType(),
        "div_yield": T.DoubleType(), "dps": T.LongType(),
    }[c]) for c in S.PANEL_COLUMNS
])


def export_csv(panel: DataFrame, path: str) -> None:
    """Writes UTF-8 CSV files with a header into `path`, which must not exist yet.

    Dates are yyyy-MM-dd, NULL is an empty field, doubles are written in their
    shortest exact decimal form, and text is quoted only where it must be.
    """
    (
        panel.select(*S.PANEL_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an export back; an unquoted empty field is NULL, a quoted one ''."""
    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(PANEL_SCHEMA)
        .csv(path)
    )
