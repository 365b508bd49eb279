"""The sector sheet (CSV export) and the exclusion lists (JSON documents).

Both are small reference files in the original setup, but nothing here assumes
they fit anywhere in particular: they are read and joined as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.columns import pad_ticker
from .landed import MarketSources

# A value that never occurs in the sheet, so that only an unquoted empty field
# reads as NULL while a quoted empty field stays the empty string.
_NO_NULL_TOKEN = "\u0000"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Spark 4 accepts EUC-KR only with the legacy Java charset flag on.

    It is a runtime setting that must still be on when the read runs, so every
    reader of the sheet sets it right before building its plan.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_sector_sheet_csv(spark: SparkSession, path: str, encoding: str = "EUC-KR") -> DataFrame:
    """Reads the sheet's CSV form: a header row, every column as text."""
    enable_legacy_charsets(spark)
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("nullValue", _NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(S.SECTOR_SHEET)
        .csv(path)
    )


def write_sector_sheet_csv(sheet: DataFrame, path: str, encoding: str = "EUC-KR") -> None:
    """Writes the sheet in its CSV form, keeping NULL, '' and trailing spaces apart."""
    enable_legacy_charsets(sheet.sparkSession)
    (
        sheet.select(*S.SECTOR_SHEET.fieldNames())
        .write.mode("errorifexists")
        .option("header", True)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sector_sheet(spark: SparkSession, src: MarketSources) -> DataFrame:
    if src.sector_sheet_format == "csv":
        return read_sector_sheet_csv(spark, src.sector_sheet, src.sector_sheet_encoding)
    return spark.read.schema(S.SECTOR_SHEET).parquet(src.sector_sheet)


def sector_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Every sheet row with its zero-padded ticker first; nothing is trimmed."""
    return sheet.select(pad_ticker("code").alias("ticker"), *S.SECTOR_SHEET.fieldNames())


def sector_map(sheet: DataFrame) -> DataFrame:
    """(ticker, sector) per sheet row. Repeated tickers stay repeated."""
    return sheet.select(pad_ticker("code").alias("ticker"), F.col("sector"))


def _checked_lists(df: DataFrame, where: str) -> DataFrame:
    field = next((f for f in df.schema.fields if f.name == "excluded_tickers"), None)
    if field is None or not isinstance(field.dataType, T.ArrayType) or not isinstance(
        field.dataType.elementType, T.StringType
    ):
        raise ValueError(
            f"exclusion lists at {where} lack an 'excluded_tickers' array of strings; "
            f"found schema {df.schema.simpleString()}"
        )
    return df


def read_exclusion_documents(spark: SparkSession, path: str) -> DataFrame:
    """Reads JSON documents of the form {"excluded_tickers": [...]}.

    Multi-line documents are parsed in FAILFAST mode without a declared schema:
    a declared schema with the default mode would turn a malformed document
    into an empty set of tickers instead of an error.
    """
    df = spark.read.option("multiLine", True).option("mode", "FAILFAST").json(path)
    if "_corrupt_record" in df.columns:
        raise ValueError(f"malformed exclusion list document at {path}")
    return _checked_lists(df, path)


def exclusion_lists(spark: SparkSession, src: MarketSources) -> DataFrame:
    if src.exclusion_format == "json":
        return read_exclusion_documents(spark, src.exclusion_lists)
    # Read without forcing a schema: a forced schema would hide a missing column.
    return _checked_lists(spark.read.parquet(src.exclusion_lists), src.exclusion_lists)


def exclusion_set(lists: DataFrame) -> DataFrame:
    """One row per distinct non-NULL ticker string of any list, taken exactly."""
    return (
        lists.select(F.explode("excluded_tickers").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )
