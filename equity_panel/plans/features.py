"""Scaled feature columns of the clean panel, and model inputs built from them.

The clean panel is written once to the scratch area and then read by the
three groupings' aggregates and the final projection, so the refreshes and
joins behind it run once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import scaling as SC
from ..sources.store import materialize

ID_COLUMNS = ("date", "ticker", "sector")


def feature_table(clean_panel: DataFrame, scalers: Sequence[SC.Scaler] = SC.DEFAULT_SCALERS,
                  quantiles: str = "exact", approx_above: int | None = None) -> DataFrame:
    """The panel's columns followed by one column per scaler."""
    panel = materialize(clean_panel, "clean-panel")
    return SC.scale(panel, scalers, quantiles=quantiles, approx_above=approx_above)


def scaled_columns(clean_panel: DataFrame, outputs: Sequence[str],
                   scalers: Sequence[SC.Scaler] = SC.DEFAULT_SCALERS, quantiles: str = "exact",
                   approx_above: int | None = None) -> DataFrame:
    """date, ticker, sector and the named scaled columns, fitting only those scalers."""
    chosen = [s for s in scalers if s.output in outputs]
    panel = materialize(clean_panel.select(*ID_COLUMNS, *{s.source for s in chosen}),
                        "clean-panel")
    out = SC.scale(panel, chosen, quantiles=quantiles, approx_above=approx_above)
    return out.select(*ID_COLUMNS, *[s.output for s in chosen])


def fit_parameters(clean_panel: DataFrame,
                   scalers: Sequence[SC.Scaler] = SC.DEFAULT_SCALERS) -> DataFrame:
    panel = materialize(clean_panel, "clean-panel")
    return SC.fit_parameters(panel, scalers)


def feature_vectors(features: DataFrame,
                    scalers: Sequence[SC.Scaler] = SC.DEFAULT_SCALERS) -> DataFrame:
    """date, ticker, sector and `features`: the scaled values as one array, in order.

    NULL values stay in place, so the array always has one slot per scaler.
    """
    return features.select(*ID_COLUMNS,
                           F.array(*[F.col(s.output) for s in scalers]).alias("features"))


def feature_sequences(vectors: DataFrame, length: int = 20) -> DataFrame:
    """Per ticker and date, the feature vectors of the ticker's last `length` rows.

    One row per distinct (date, ticker); of a ticker listed under several sectors,
    the first one by name counts. `steps` counts the vectors, fewer than `length` early in a
    ticker's history. A bounded row frame per ticker: no group is collected whole.
    """
    # Dealt by ticker and sorted once, for both windows.
    listed = Window.partitionBy("ticker", "date").orderBy(F.col("sector").isNull(), "sector", "features")
    daily = vectors.repartition("ticker").withColumn("_place", F.row_number().over(listed)).where("_place = 1")
    frame = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(length - 1), 0)
    seq = F.collect_list("features").over(frame)
    return daily.select("date", "ticker", seq.alias("sequence")).withColumn(
        "steps", F.size("sequence")
    )
