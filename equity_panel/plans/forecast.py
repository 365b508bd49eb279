"""Forecasts of each stock's next daily return, from a linear model on the clean panel.

The features of a row only look back: returns of the last days, their spread, and
what the whole market did that day. Rows whose next return falls on or after the
split are never seen in training, nor are the scales of features taken from them.
The model is saved with everything it needs, so later days are scored without
training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null, log1p
from .factors import daily_rows

SPLIT = dt.date(2024, 10, 1)
FEATURES = ("today", "yesterday", "week", "month", "spread", "market", "activity", "cheapness")
# Penalty on weights; daily returns are mostly noise, so it is a strong one.
PENALTY = 0.5
# Percent beyond which a return counts no more.
LIMIT = 30.0


def features(clean_panel: DataFrame) -> DataFrame:
    """One row per (date, ticker) with FEATURES, all finite, and the return of the ticker's next row.

    target is NULL on a ticker's last row, target_date is the day of that next row.
    Missing values count as the usual 0, so every row can be scored.
    """
    rows = daily_rows(clean_panel.select("date", "ticker", "sector", "return_pct", "volume", "pbr"))
    market = rows.groupBy("date").agg(F.avg(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "return_pct"))).alias("market"))
    w = Window.partitionBy("ticker").orderBy("date")
    last = lambda days: w.rowsBetween(1 - days, 0)
    bounded = F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), finite_or_null("return_pct")))
    volume = log1p("volume")
    made = rows.withColumn("today", bounded).select(
        "date", "ticker", "today",
        F.lead("return_pct").over(w).alias("target"), F.lead("date").over(w).alias("target_date"),
        F.lag("today").over(w).alias("yesterday"),
        F.avg("today").over(last(5)).alias("week"), F.avg("today").over(last(20)).alias("month"),
        F.stddev_samp("today").over(last(20)).alias("spread"),
        (volume - F.avg(volume).over(last(20))).alias("activity"),
        F.when(F.col("pbr") > 0, -F.log("pbr")).alias("cheapness"),
    )
    joined = made.join(market, "date")
    return joined.select("date", "ticker", "target", "target_date", *(F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in FEATURES))


def train(rows: DataFrame, split: dt.date = SPLIT) -> PipelineModel:
    """Fits the model to rows of `features` whose next return came before split."""
    known = rows.where((F.col("target_date") < F.lit(split)) & F.col("target").isNotNull())
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="vector"),
             LinearRegression(featuresCol="vector", labelCol="target", predictionCol="predicted", regParam=PENALTY, solver="normal")]
    return Pipeline(stages=steps).fit(known)


def score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """rows with the forecast of the next return in percent, to six decimals."""
    return model.transform(rows).withColumn("predicted", F.round("predicted", 6)).drop("vector")
