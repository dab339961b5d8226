"""The volatility forecast beats a constant guess and never looks ahead."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.plans import forecast, jobs
from marketlens.sources.layers import scratch_dir

CUT = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return forecast.with_outcome(jobs.gold(spark, sf001)).checkpoint()


def test_beats_the_median_and_is_always_a_number(spark, rows):
    path = f"{scratch_dir(spark, 'test_forecast')}/model"
    forecast.train(rows, CUT).save(path)
    scored = forecast.score(PipelineModel.load(path), rows.where(F.col("date") >= F.lit(CUT))).toPandas()
    assert scored["predicted_volatility"].notna().all() and (scored["predicted_volatility"] >= 0).all()
    median = rows.where(F.col("known_on") < F.lit(CUT)).agg(F.median("future_volatility")).first()[0]
    known = scored.dropna(subset="future_volatility")
    error = (known["predicted_volatility"] - known["future_volatility"]).abs().mean()
    assert error <= 0.95 * (median - known["future_volatility"]).abs().mean()


def test_later_bars_leave_the_model_unchanged(spark, sf001, rows):
    before = jobs.gold(spark, sf001).where(F.col("date") < F.lit(CUT))
    models = [forecast.train(table, CUT).stages[-1] for table in (rows, forecast.with_outcome(before))]
    assert np.allclose(models[0].coefficients.toArray(), models[1].coefficients.toArray(), rtol=1e-6)


def test_outcome_needs_all_later_bars(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    gold = spark.createDataFrame(
        [("A", day, ret, 0.1, 0.1, 50.0) for day, ret in zip(days, [None, 0.1, 0.3, None, 0.2])],
        "ticker string, date date, daily_return double, volatility_20 double, daily_range double, rsi double",
    )
    found = forecast.with_outcome(gold, horizon=2).orderBy("date").collect()
    assert [r["future_volatility"] for r in found] == [pytest.approx(np.std([0.1, 0.3], ddof=1)), None, None, None, None]
    assert [r["known_on"] for r in found] == [*days[2:], None, None]
