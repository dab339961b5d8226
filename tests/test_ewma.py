"""Blocks of any length give the volatility of a plain loop."""

import datetime as dt
import math
import random

import pytest

from marketlens.operators.ewma import ewma_volatility

from .compare import close

SCHEMA = "ticker string, minute timestamp, close double"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plain_loop(closes, decay):
    variance = previous = None
    for close in closes:
        change = (close - previous) / previous if previous else None
        if change is not None:
            variance = change**2 if variance is None else decay * variance + (1 - decay) * change**2
        previous = close
        yield change, None if variance is None else math.sqrt(variance)


@pytest.mark.parametrize("decay, block", [(0.94, None), (0.94, 7), (0.94, 60), (0.5, None), (0.999, 13)])
def test_equals_a_plain_loop(spark, decay, block):
    rng = random.Random(2)
    series = {
        "long": [rng.uniform(1, 2) for _ in range(900)],
        "zero first": [0.0, 0.0, 5.0, 0.0, 4.0, 5.0, 6.0],
        "single": [3.0],
        "flat": [2.0] * 30,
    }
    rows, expected = [], {}
    for ticker, closes in series.items():
        minute = START
        for price, wanted in zip(closes, plain_loop(closes, decay)):
            minute += dt.timedelta(minutes=rng.choice([1, 1, 2, 900]))
            rows.append((ticker, minute, price))
            expected[ticker, minute.astimezone().replace(tzinfo=None)] = wanted
    rng.shuffle(rows)
    found = ewma_volatility(spark.createDataFrame(rows, SCHEMA), decay, block).collect()
    assert len(found) == len(expected)
    for row in found:
        change, volatility = expected[row["ticker"], row["minute"]]
        assert close(row["bar_return"], change, rel=1e-12)
        assert close(row["ewma_volatility"], volatility, rel=1e-9, abs_tol=1e-15)


def test_decay_must_be_a_share(spark):
    with pytest.raises(ValueError, match="decay"):
        ewma_volatility(spark.createDataFrame([], SCHEMA), 1.0)
