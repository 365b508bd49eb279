"""Keeping the price store current from the landed bar feed, read as a stream.

Each micro-batch is merged into a month-partitioned store that keeps every
key's arrival tag (batch_id, seq), so the greatest arrival wins whatever the
order or grouping of micro-batches. Returns are recomputed from the first
touched month on, seeded with each ticker's last earlier close. Progress is
checkpointed by Structured Streaming; replaying a micro-batch after a restart
merges the same rows again and leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators.dedupe import keep_last
from ..operators.returns import with_daily_return
from ..sources.store import finish_pending, scan_store, write_months

STREAM_STORE = T.StructType(
    list(S.PRICE_STORE.fields)
    + [T.StructField("batch_id", T.LongType()), T.StructField("seq", T.IntegerType())]
)


def read_feed(spark: SparkSession, folder: str, glob: str | None = None,
              files_per_batch: int | None = None) -> DataFrame:
    """The landed bar files of `folder` as a stream (optionally only names matching `glob`)."""
    reader = spark.readStream.schema(S.PRICE_BARS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def merge_batch(spark: SparkSession, batch: DataFrame, names: DataFrame, store: str,
                scratch: str) -> int:
    """Merges one micro-batch of landed bars into `store`; returns rows rewritten."""
    finish_pending(spark, store, STREAM_STORE)
    rows = keep_last(batch, ["trade_date", "ticker"]).drop("name").join(names, "ticker").select(
        F.col("trade_date").alias("date"), "ticker", "name", "close", "batch_id", "seq"
    )
    rows = rows.persist()
    first = rows.agg(F.min("date").alias("d")).first().d
    if first is None:
        rows.unpersist()
        return 0
    first_month = first.strftime("%Y-%m")
    stored = scan_store(spark, store, STREAM_STORE)
    region = stored.where(F.col("month") >= first_month).select(*rows.columns)
    merged = keep_last(region.unionByName(rows), ["date", "ticker"])
    seed = (
        stored.where((F.col("month") < first_month) & F.col("close").isNotNull())
        .groupBy("ticker")
        .agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
        .select("date", "ticker", F.lit(None).cast("string").alias("name"), "close",
                F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("seq"),
                F.lit(True).alias("_seed"))
    )
    out = (
        with_daily_return(merged.withColumn("_seed", F.lit(False)).unionByName(seed))
        .where(~F.col("_seed"))
        .select(*STREAM_STORE.fieldNames())
    )
    n = write_months(spark, out, store, STREAM_STORE, scratch)
    rows.unpersist()
    return n


def run_price_upsert(spark: SparkSession, feed: DataFrame, names: DataFrame, store: str,
                     checkpoint: str, scratch: str) -> None:
    """Processes everything available in `feed` into `store`, then stops."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, batch, names, store, scratch)

    query = (
        feed.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_prices(spark: SparkSession, store: str) -> DataFrame:
    return scan_store(spark, store, STREAM_STORE).select(*S.PRICE_STORE.fieldNames())
