"""Keep-last de-duplication of landed rows.

A key (trade day, ticker) can arrive many times: live snapshots, the end-of-day
bar, restatements in later runs and exact re-sends. The row that arrived last,
the greatest (batch_id, seq), wins as a whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("batch_id", "seq")


def keep_last(df: DataFrame, key: Sequence[str], arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """One row per `key`: the row with the greatest `arrival` tuple, taken whole.

    `row_number() == 1` is planned as a window group limit, which Spark also
    applies before the shuffle, so a key that arrives thousands of times is cut
    down map-side instead of landing whole in one task. Rows equal in `arrival`
    are identical, so which of them survives does not matter.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in arrival])
    return (
        df.withColumn("_arrival_rank", F.row_number().over(w))
        .where(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )
