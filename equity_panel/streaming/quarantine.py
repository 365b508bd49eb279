"""Failed provider requests reported continuously as the request log grows.

A stateless filter over the request log, written to a Parquet sink whose
commit log (with the checkpoint) makes each request appear exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..plans.ingest import request_failures

REPORT = "batch_id long, dataset string, ticker string, window_start date, window_end date, reason string"


def read_requests(spark: SparkSession, folder: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.FETCH_REQUESTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_quarantine(requests: DataFrame, out: str, checkpoint: str) -> None:
    """Appends the failures of everything available in `requests` to `out`, then stops."""
    query = (
        request_failures(requests).writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def reported(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REPORT).parquet(out)
