"""Importing stores written by pandas with the provider's Korean column names.

Such files name columns 날짜, 종목코드, 종가, ... and keep dates as
nanosecond timestamps, which Spark does not read as timestamps. The reader
takes them as 64-bit integers and turns them into dates; columns are renamed
with `KOREAN_COLUMN_NAMES`, and tickers keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.columns import finite_or_null, pad_ticker

_NANOS_PER_DAY = 86_400_000_000_000


def read_pandas_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A store file written by pandas, as `schema` (our names and types)."""
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    raw = spark.read.parquet(path)
    renamed = raw.select(*[F.col(f"`{c}`").alias(S.KOREAN_COLUMN_NAMES.get(c, c))
                           for c in raw.columns])
    types = dict((f.name, f.dataType) for f in renamed.schema.fields)
    cols = []
    for f in schema.fields:
        if f.name not in types:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if f.name == "date":
            if isinstance(types["date"], T.LongType):
                c = F.date_from_unix_date(
                    F.floor(c / F.lit(_NANOS_PER_DAY)).cast("int"))
            else:
                c = F.to_date(c)
        elif f.name == "ticker":
            c = pad_ticker(c)
        elif isinstance(f.dataType, T.DoubleType):
            c = finite_or_null(c.cast("double"))
        cols.append(c.cast(f.dataType).alias(f.name))
    return renamed.select(*cols)
