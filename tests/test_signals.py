"""Signal studies on small built series with hand-worked results."""

import datetime as dt

import pytest

from marketlens.operators.signals import rsi_trades, signal_event_study

DAY = dt.date(2024, 1, 1)
SCHEMA = "ticker string, date date, close double, rsi double, anomaly_flag string"


def series(ticker, bars):
    return [(ticker, DAY + dt.timedelta(days=3 * i), *bar) for i, bar in enumerate(bars)]


def test_trades_open_once_and_close_at_the_next_sale(spark):
    bars = [
        (10.0, 80.0, "NORMAL"),  # nothing to sell yet
        (10.0, 29.994, "NORMAL"),  # 29.99: buys
        (8.0, 10.0, "NORMAL"),  # already bought
        (9.0, None, "NORMAL"),
        (12.0, 70.004, "NORMAL"),  # 70.00 is not above 70
        (15.0, 70.006, "NORMAL"),  # 70.01: sells
        (16.0, 90.0, "NORMAL"),
        (0.0, 5.0, "NORMAL"),  # buys at 0
        (4.0, 75.0, "NORMAL"),
        (5.0, 29.996, "NORMAL"),  # 30.00 is not below 30
        (6.0, 1.0, "NORMAL"),  # stays open
    ]
    gold = spark.createDataFrame(series("A", bars) + series("B", [(1.0, 50.0, "NORMAL")]), SCHEMA)
    day = lambda i: DAY + dt.timedelta(days=3 * i)
    assert [tuple(r) for r in rsi_trades(gold).orderBy("entry_date").collect()] == [
        ("A", day(1), 10.0, day(5), 15.0, 4, 0.5),
        ("A", day(7), 0.0, day(8), 4.0, 1, None),
        ("A", day(10), 6.0, None, None, None, None),
    ]


def test_event_study_counts_rows_ahead_and_always_has_all_signals(spark):
    bars = [(10.0, 80.0, "SPIKE"), (11.0, 80.0, "NORMAL"), (0.0, None, "CRASH"), (5.0, 20.0, "NORMAL")]
    gold = spark.createDataFrame(series("A", bars) + series("B", [(1.0, 50.0, "NORMAL")]), SCHEMA)
    found = {(r.signal, r.horizon): tuple(r)[2:] for r in signal_event_study(gold, (1, 2)).collect()}
    assert len(found) == 10
    assert found["SPIKE", 1] == (1, pytest.approx(0.1), 1.0)
    assert found["CRASH", 1] == (0, None, None)  # its close is 0
    assert found["OVERBOUGHT", 1] == (2, pytest.approx((0.1 - 1.0) / 2), 0.5)
    assert found["OVERSOLD", 2] == (0, None, None)
    assert found["ANY", 2] == (2, pytest.approx((-1.0 + (5 - 11) / 11) / 2), 0.0)
    empty = signal_event_study(gold.where("ticker = 'none'")).collect()
    assert len(empty) == 15 and all(r.events == 0 and r.mean_return is None for r in empty)
