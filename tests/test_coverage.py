"""Merged daily summaries count the tickers and bars of longer periods."""

import datetime as dt
import random

from marketlens.operators.coverage import coverage_by_period, daily_summaries


def test_counts_of_all_periods(spark):
    rng = random.Random(3)
    first = dt.date(2023, 12, 20)
    bars = [(f"T{t}", first + dt.timedelta(days=d)) for d in range(60) for t in rng.sample(range(3000), 400)]
    summaries = daily_summaries(spark.createDataFrame(bars, "ticker string, date date"))
    assert summaries.count() == 60
    start = {
        "DAY": lambda d: d,
        "WEEK": lambda d: d - dt.timedelta(days=d.weekday()),
        "MONTH": lambda d: d.replace(day=1),
        "YEAR": lambda d: d.replace(month=1, day=1),
    }
    exact = {}
    for ticker, date in bars:
        for period, begin in start.items():
            exact.setdefault((period, begin(date)), []).append(ticker)
    found = {(r["period"], r["period_start"]): r for r in coverage_by_period(summaries).collect()}
    assert set(found) == set(exact)
    for key, tickers in exact.items():
        distinct = len(set(tickers))
        assert found[key]["bars"] == len(tickers)
        assert abs(found[key]["approx_tickers"] - distinct) <= max(1, 0.05 * distinct)
