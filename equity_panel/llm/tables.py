"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import new_scratch


#: Numbers of 64 bits in the table of marks that split_by_keys() broadcasts, at most.
MARKS = 1 << 17

#: Bytes of rows that go to a Python worker at once, about. Spark and the worker both hold them, some of them more than once.
BATCH_BYTES = 2 << 20

#: Folder names of the copies that this process has made.
_MADE: set[str] = set()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(df: DataFrame, function: Callable, schema: object) -> DataFrame:
    """df.mapInArrow() in batches of BATCH_BYTES, as ten thousand long texts in one take much memory.

    The session keeps this size. function must not depend on where batches end.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once and read it back, so that a lost executor never recomputes it.

    The copy is removed when the session ends, or before by discard().
    """
    spark = df.sparkSession
    folder = new_scratch(spark, label)
    _MADE.add(folder.rpartition("/")[2])
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def discard(copy: DataFrame) -> None:
    """Remove a copy that stored() made in this process, once nothing reads it any more."""
    spark = copy.sparkSession
    for folder in {f.rpartition("/")[0] for f in copy.inputFiles()}:
        if folder.rpartition("/")[2] in _MADE:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def split_by_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of df that may have a key of keys, and those that surely have none.

    Only the first need a shuffle to be joined with keys, which spares most texts one
    where few have a key. Each key marks a bit of a table of fixed size, so what is
    broadcast does not grow with keys; with very many keys, more rows are in the first part.
    Both parts have the columns of df. A null in a key counts as a value.
    """
    spot = F.xxhash64(*on)
    word, bit = F.pmod(spot, F.lit(MARKS)).alias("_key_word"), F.shiftrightunsigned(spot, 58).cast("int").alias("_key_bit")
    marks = keys.select(word, bit).groupBy("_key_word").agg(F.expr("bit_or(shiftleft(1L, _key_bit))").alias("_key_marks"))
    looked_up = df.select("*", word, bit).join(F.broadcast(marks), "_key_word", "left")
    marked = F.coalesce(F.getbit("_key_marks", F.col("_key_bit")) == 1, F.lit(False))
    return looked_up.where(marked).select(df.columns), looked_up.where(~marked).select(df.columns)
