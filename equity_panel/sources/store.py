"""Month-partitioned Parquet stores and the scratch area beside them.

A store is a Parquet dataset partitioned by `month` ('yyyy-MM'). Rewrites use
dynamic partition overwrite, so only the months present in the new rows are
replaced. Because a refresh reads the store it rewrites, merged rows are first
staged in the scratch area and the overwrite reads the staged copy. A small
journal beside the store, `<store>_journal`, records each staged rewrite and its
completion, so a run that stopped between the two is finished by the next one.
It is no part of the store, so replacing the whole store leaves it in place.
A staged copy is removed once its rewrite is confirmed.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import finite_or_null, month_label

_JOURNAL_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("run_id", "state", "staged", "overwrite")]
)
# Spark's names for replacing the months at hand, and for replacing everything.
_MONTHS, _WHOLE = "dynamic", "static"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names as its checkpoint directory.

    Staged copies and checkpoints go there rather than to a machine-local
    temporary folder, so that they survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the "
                "cluster"
            )
        # A local session has one machine, so a fresh local folder is shared by all tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="equity-panel-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the scratch root, unique to this call."""
    return f"{scratch_root(spark)}/equity_panel/{label}-{uuid.uuid4().hex}"


def _with_month_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("month", T.StringType())])


def _clean_doubles(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a stored table with its declared schema; NaN and infinities become NULL.

    A missing table yields a typed empty frame rather than an error.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_frame(spark, schema)
        raise
    return _clean_doubles(df, schema)


def scan_store(spark: SparkSession, path: str, schema: T.StructType,
               months: list[str] | None = None) -> DataFrame:
    """Reads a month-partitioned store, optionally only some months (pruned)."""
    full = _with_month_schema(schema)
    df = scan_table(spark, path, full)
    if months is not None:
        df = df.where(F.col("month").isin(months))
    return df


def _clustered(rows: DataFrame) -> DataFrame:
    """Rows sorted within each task by (month, ticker, date) before the write.

    The partitioned writer sorts by month anyway; adding ticker and date keeps
    Parquet row-group statistics tight for ticker and date filters.
    """
    if "ticker" not in rows.columns:
        return rows
    return rows.sortWithinPartitions("month", "ticker", "date")


def last_stored_day(spark: SparkSession, store: str, schema: T.StructType) -> dt.date | None:
    """The latest date of a store, read from its last month alone.

    Which months exist is known from the file names, so no older month is read.
    """
    stored = scan_store(spark, store, schema)
    months = [m for f in stored.inputFiles() for m in re.findall(r"/month=([^/]+)/", f)]
    if not months:
        return None
    return stored.where(F.col("month") == max(months)).agg(F.max("date")).first()[0]


def _path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _journal(spark: SparkSession, store: str) -> DataFrame:
    return scan_table(spark, f"{store}_journal", _JOURNAL_SCHEMA)


def _note(spark: SparkSession, store: str, run_id: str, state: str, staged: str,
          overwrite: str) -> None:
    (
        spark.createDataFrame([(run_id, state, staged, overwrite)], _JOURNAL_SCHEMA)
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{store}_journal")
    )


def _overwrite(spark: SparkSession, staged: str, store: str, schema: T.StructType,
               overwrite: str) -> None:
    # Gathered by month, so that a month gets files of a sensible size from however many
    # tasks; Spark splits a large one. Sorted as in `_clustered`.
    rows = spark.read.schema(_with_month_schema(schema)).parquet(staged).hint("rebalance", "month")
    (
        _clustered(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)  # whatever the session says
        .partitionBy("month")
        .parquet(store)
    )


def store_version(spark: SparkSession, store: str) -> str:
    """A text that changes with every confirmed rewrite of months of the store."""
    done = _journal(spark, store).where(F.col("state") == "done").select("run_id").distinct()
    row = done.agg(F.count("*").alias("n"),
                   F.sum(F.xxhash64("run_id").cast("decimal(38,0)")).alias("ids")).first()
    return f"{row.n}:{row.ids or 0}"


def finish_pending(spark: SparkSession, store: str, schema: T.StructType) -> int:
    """Completes rewrites that were staged but not confirmed; returns how many."""
    journal = _journal(spark, store)
    pending = (
        journal.groupBy("run_id", "staged", "overwrite")
        .agg(F.max(F.when(F.col("state") == "done", 1).otherwise(0)).alias("done"))
        .where(F.col("done") == 0)
        .select("run_id", "staged", "overwrite")
        .collect()  # one row per interrupted run: a handful at most
    )
    for row in pending:
        _overwrite(spark, row.staged, store, schema, row.overwrite)
        _note(spark, store, row.run_id, "done", row.staged, row.overwrite)
    return len(pending)


def write_months(spark: SparkSession, rows: DataFrame, store: str, schema: T.StructType,
                 scratch: str, fresh_flag: str | None = None) -> int:
    """Replaces the months present in `rows` and leaves every other month alone.

    `rows` must hold every row of each month it touches. The rows are staged in
    `scratch` first, so the overwrite never reads the files it replaces; the
    journal makes the two steps restartable. With `fresh_flag`, a boolean
    column marking newly arrived rows, nothing is replaced unless one is
    flagged. Returns the number of new rows (all rows without a flag).
    """
    run_id = uuid.uuid4().hex
    staged = f"{scratch}/staged-{run_id}"
    extra = [fresh_flag] if fresh_flag else []
    out = _clustered(rows.select(*schema.fieldNames(), *extra, month_label("date").alias("month")))
    out.write.mode("errorifexists").partitionBy("month").parquet(staged)
    staged_schema = T.StructType(
        list(schema.fields)
        + [T.StructField(c, T.BooleanType()) for c in extra]
        + [T.StructField("month", T.StringType())]
    )
    staged_df = spark.read.schema(staged_schema).parquet(staged)
    # One row for each month.
    fresh = F.count_if(F.col(fresh_flag) if fresh_flag else F.lit(True))
    counts = staged_df.groupBy("month").agg(F.count("*").alias("total"), fresh.alias("fresh")).collect()
    total, n = (sum(r[c] for r in counts) for c in ("total", "fresh"))
    months = [r["month"] for r in counts if r["month"] is not None]
    if n:
        _confirmed(spark, run_id, staged, store, schema, _MONTHS, total, months)
    _remove(spark, staged)
    return n


def replace_store(spark: SparkSession, rows: DataFrame, store: str, schema: T.StructType,
                  scratch: str) -> int:
    """Replaces the whole store with `rows` (a backfill), staging them first.

    A run stopped on the way is finished by the next one, as with `write_months`.
    """
    finish_pending(spark, store, schema)  # else an older rewrite would later undo this one
    run_id = uuid.uuid4().hex
    staged = f"{scratch}/staged-{run_id}"
    out = _clustered(rows.select(*schema.fieldNames(), month_label("date").alias("month")))
    out.write.mode("errorifexists").partitionBy("month").parquet(staged)
    total = spark.read.schema(_with_month_schema(schema)).parquet(staged).count()
    _confirmed(spark, run_id, staged, store, schema, _WHOLE, total)
    _remove(spark, staged)
    return total


def _confirmed(spark: SparkSession, run_id: str, staged: str, store: str, schema: T.StructType,
               overwrite: str, total: int, months: list[str] | None = None) -> None:
    """Moves a staged copy into the store between two journal notes, and counts it there."""
    _note(spark, store, run_id, "staged", staged, overwrite)
    _overwrite(spark, staged, store, schema, overwrite)
    written = scan_store(spark, store, schema, months).count()
    if written != total:
        raise RuntimeError(f"{store} has {written} rows where {total} were written")
    _note(spark, store, run_id, "done", staged, overwrite)


def _remove(spark: SparkSession, staged: str) -> None:
    """Removes a staged copy that this run made and no longer needs."""
    files, path = _path(spark, staged)
    files.delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes `df` as Parquet to a fresh scratch folder and reads it back.

    Cuts the lineage of a plan that is read several times (such as the panel
    feeding the scalers), and keeps later scans columnar and pruned. The copy
    sits in the shared checkpoint folder, so losing an executor loses nothing,
    and is removed when the session ends.
    """
    spark = df.sparkSession
    path = new_scratch(spark, label)
    df.write.mode("errorifexists").parquet(path)
    files, made = _path(spark, path)
    files.deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)
