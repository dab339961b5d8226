"""Forecast each ticker's volatility over its next bars with a trained regression.

The model is trained only on outcomes that were known before a cut in time, and stored
as a Spark ML pipeline, so later bars can be scored without training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 20
FEATURES = ["recent", "long_run", "range", "move", "rsi_distance"]


def with_outcome(gold: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Features of every row, from that date and earlier, and what followed.

    ``future_volatility`` is the sample deviation of the next ``horizon`` returns, NULL with
    fewer rows or fewer than two returns; ``known_on`` is the date of the last of them.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    following, so_far = series.rowsBetween(1, horizon), series.rowsBetween(Window.unboundedPreceding, 0)
    usable = lambda c: F.when(~F.isnan(c), F.col(c))
    known_on = F.lead("date", horizon).over(series)
    return gold.select(
        "ticker",
        "date",
        F.when(known_on.isNotNull(), F.stddev_samp("daily_return").over(following)).alias("future_volatility"),
        known_on.alias("known_on"),
        usable("volatility_20").alias("recent"),
        F.avg(usable("volatility_20")).over(so_far).alias("long_run"),
        F.avg(usable("daily_range")).over(series.rowsBetween(-horizon, 0)).alias("range"),
        F.abs(usable("daily_return")).alias("move"),
        F.abs(usable("rsi") - 50).alias("rsi_distance"),
    )


def train(rows: DataFrame, cut: dt.date) -> PipelineModel:
    """A linear model of ``future_volatility``, from the rows of ``with_outcome`` whose outcome was known before ``cut``.

    Missing features are replaced by their training median.
    """
    known = rows.where((F.col("known_on") < F.lit(cut)) & F.col("future_volatility").isNotNull())
    filled = [f"{name}_filled" for name in FEATURES]
    steps = [
        Imputer(strategy="median", inputCols=FEATURES, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="features"),
        # The Huber loss is not thrown off by the few bars with extreme outcomes.
        LinearRegression(labelCol="future_volatility", loss="huber", maxIter=100, standardization=True),
    ]
    return Pipeline(stages=steps).fit(known)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``ticker, date, future_volatility, predicted_volatility``; a prediction is never NULL or negative."""
    predicted = F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_volatility")
    return model.transform(rows).select("ticker", "date", "future_volatility", predicted)
