"""Indicator rules on small hand-built series, and the blocked variant."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators.indicators import (
    Periods,
    add_indicators,
    add_indicators_blocked,
    gold_from_silver,
)
from marketlens.schemas import GOLD_COLUMNS, SILVER

from .compare import assert_same_rows

D0 = dt.date(2024, 1, 1)


def silver_rows(closes, ticker="AAA.NS", sector="IT", opens=None, highs=None, lows=None):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        h = highs[i] if highs else max(o, c)
        lo = lows[i] if lows else min(o, c)
        rows.append((ticker, D0 + dt.timedelta(days=i), float(o), float(h), float(lo), float(c), float(c), 100, sector))
    return rows


def last(df, col):
    return df.orderBy(F.col("date").desc()).first()[col]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_small_periods_table(spark, ansi):
    df = spark.createDataFrame(silver_rows([100, 110, 99, 99, 120]), SILVER)
    out = add_indicators(df, periods=Periods(sma=2, rsi=2, volatility=2, zscore=2))
    got = [
        (r["daily_return"], r["sma_2"], r["avg_gain"], r["avg_loss"], r["rsi"], r["volatility_2"], r["z_score"])
        for r in out.orderBy("date").collect()
    ]
    want = [
        (None, 100.0, 0.0, 0.0, None, None, None),
        (0.1, 105.0, 5.0, 0.0, None, None, None),
        (-0.1, 103.0, 10 / 3, 11 / 3, 47.619048, 0.141421, -0.707107),
        (0.0, 102.666667, 10 / 3, 11 / 3, 47.619048, 0.1, 0.0),
        (0.212121, 106.0, 7.0, 11 / 3, 65.625, 0.159382, 1.096409),
    ]
    assert_same_rows(got, want, rel=1e-5, abs_tol=1e-6)


@pytest.mark.parametrize(
    "closes, column, expected",
    [
        (list(range(1, 23)), "sma_20", 12.0),
        ([1, 2, 3, 4], "rsi", None),
        ([1, 2, 3, 4], "avg_gain", 0.75),
        ([4, 3, 2, 1], "rsi", 0.0),
        ([5, 5, 5, 5], "volatility_20", 0.0),
        ([5, 5, 5, 5], "rsi", None),
        ([5, 5, 5, 5], "z_score", None),
        ([5, 5, 5, 5], "anomaly_flag", "NORMAL"),
        ([10, 0, 5], "daily_return", None),
        ([10, 0, 5], "rsi", 33.333333),
        ([100] * 5 + [110], "z_score", 1.788854),
        ([100] * 5 + [110], "anomaly_flag", "NORMAL"),
        ([100] * 6 + [110], "z_score", 2.041241),
        ([100] * 6 + [110], "anomaly_flag", "SPIKE"),
        ([100] * 6 + [90], "anomaly_flag", "CRASH"),
        ([100] * 30 + [110], "z_score", 4.364358),
    ],
)
def test_edge_series(spark, ansi, closes, column, expected):
    out = gold_from_silver(spark.createDataFrame(silver_rows(closes), SILVER))
    assert out.columns == list(GOLD_COLUMNS)
    value = last(out, column)
    if isinstance(expected, float):
        assert value == pytest.approx(expected, abs=1e-6)
    else:
        assert value == expected


def test_price_features_use_open_to_close(spark):
    rows = silver_rows([105, 110], opens=[105, 100], highs=[105, 112], lows=[105, 90])
    out = gold_from_silver(spark.createDataFrame(rows, SILVER))
    assert last(out, "daily_range") == pytest.approx(0.2)
    assert last(out, "price_change") == pytest.approx(0.1)


def test_zero_open_and_close_give_null(spark, ansi):
    rows = silver_rows([0, 5], opens=[0, 0], highs=[1, 6], lows=[0, 0])
    out = gold_from_silver(spark.createDataFrame(rows, SILVER)).orderBy("date").collect()
    assert out[0]["daily_range"] is None and out[0]["price_change"] is None
    assert out[1]["daily_return"] is None


def _random_series(spark, n_hot=700, n_cold=60):
    rnd = random.Random(7)
    rows = []
    start = dt.datetime(2024, 1, 1, 4, 0)
    for ticker, n in (("^HOT", n_hot), ("COLD.NS", n_cold), ("MID.BO", 250)):
        price = 100.0
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 1, 2, 7, 600]))
            price = max(0.0, price * (1 + rnd.gauss(0, 0.01)) if rnd.random() > 0.01 else price)
            o = price * (1 + rnd.gauss(0, 0.002))
            rows.append((ticker, t, o, max(o, price) + 0.1, min(o, price) - 0.1, price))
    return spark.createDataFrame(rows, "ticker string, minute timestamp, open double, high double, low double, close double")


@pytest.mark.parametrize("block_rows", [23, 64, 500])
def test_blocked_equals_plain(spark, block_rows):
    df = _random_series(spark)
    plain = add_indicators(df, ("ticker",), "minute")
    blocked = add_indicators_blocked(df, "ticker", "minute", block_rows=block_rows)
    assert blocked.columns == plain.columns
    assert_same_rows(
        [tuple(r) for r in blocked.collect()], [tuple(r) for r in plain.collect()], rel=1e-9, abs_tol=1e-12
    )


def test_blocked_rejects_tiny_blocks(spark):
    with pytest.raises(ValueError):
        add_indicators_blocked(_random_series(spark), block_rows=10)


def test_adding_other_tickers_changes_nothing(spark):
    a = silver_rows([10, 11, 12, 9, 10, 13], ticker="A")
    b = silver_rows([50, 40, 45], ticker="B")
    alone = gold_from_silver(spark.createDataFrame(a, SILVER))
    both = gold_from_silver(spark.createDataFrame(a + b, SILVER)).where(F.col("ticker") == "A")
    assert_same_rows([tuple(r) for r in both.collect()], [tuple(r) for r in alone.collect()])


def test_blocked_keeps_a_null_series_key(spark):
    df = _random_series(spark, n_hot=120, n_cold=30)
    df = df.withColumn("ticker", F.when(F.col("ticker") == "COLD.NS", F.lit(None)).otherwise(F.col("ticker")))
    plain = add_indicators(df, ("ticker",), "minute")
    blocked = add_indicators_blocked(df, "ticker", "minute", block_rows=40)
    assert blocked.where(F.col("ticker").isNull()).count() == 30
    assert_same_rows(
        [tuple(r) for r in blocked.collect()], [tuple(r) for r in plain.collect()], rel=1e-9, abs_tol=1e-12
    )
