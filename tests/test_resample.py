"""Resampled bars against a pandas brute force on hand-built second bars."""

import datetime as dt
import random

import pandas as pd

from marketlens.operators.resample import resample_days, resample_minutes, resample_weeks
from marketlens.schemas import LANDED_BARS, SILVER

UTC = dt.timezone.utc


def seconds_rows():
    rnd = random.Random(11)
    rows = []
    base = dt.datetime(2024, 5, 6, 3, 45, tzinfo=UTC)
    for ticker in ("^IDX", "AAA.NS", "b b.NS"):
        for k, sec in enumerate(rnd.sample(range(3 * 86400), 400)):
            t = base + dt.timedelta(seconds=sec)
            p = 100 + rnd.random()
            row = [t, p, p + 1, p - 1, p + 0.5, p + 0.5, float(rnd.randint(0, 9)), ticker,
                   t + dt.timedelta(seconds=1)]
            if k % 37 == 0:
                row[4] = None  # made-up dirty value
            if k % 41 == 0:
                row[1] = float("nan")
            rows.append(tuple(row))
            if k % 10 == 0:  # re-sent later with the same values
                rows.append(tuple(row[:8] + [row[8] + dt.timedelta(seconds=30)]))
    return rows


def brute(rows, unit):
    df = pd.DataFrame(rows, columns=[f.name for f in LANDED_BARS.fields])
    nums = ["open", "high", "low", "close", "adj_close", "volume"]
    df = df.dropna(subset=nums)
    df = df.sort_values("ingested_at").drop_duplicates(["ticker", "bar_time"], keep="first")
    df["bucket"] = df["bar_time"].dt.tz_convert("UTC").dt.floor(unit)
    df = df.sort_values("bar_time")
    g = df.groupby(["ticker", "bucket"])
    out = g.agg(open=("open", "first"), high=("high", "max"), low=("low", "min"),
                close=("close", "last"), adj_close=("adj_close", "last"),
                volume=("volume", "sum"), bars=("open", "size")).reset_index()
    return out


def test_minutes(spark):
    rows = seconds_rows()
    got = resample_minutes(spark.createDataFrame(rows, LANDED_BARS)).toPandas()
    want = brute(rows, "min")
    assert len(got) == len(want)
    got = got.sort_values(["ticker", "minute"]).reset_index(drop=True)
    want = want.sort_values(["ticker", "bucket"]).reset_index(drop=True)
    for c in ("open", "high", "low", "close", "adj_close", "volume", "bars"):
        assert (got[c].astype(float).round(9) == want[c].astype(float).round(9)).all(), c


def test_days(spark):
    rows = seconds_rows()
    got = resample_days(spark.createDataFrame(rows, LANDED_BARS)).toPandas()
    want = brute(rows, "D")
    assert len(got) == len(want)
    assert got["bars"].sum() == want["bars"].sum()
    assert sorted(got["volume"]) == sorted(want["volume"].astype(int))


def test_weeks_start_on_monday(spark):
    days = [dt.date(2024, 5, 3) + dt.timedelta(days=i) for i in range(10)]  # Friday onwards
    rows = [("A", d, float(i), i + 2.0, i - 1.0, i + 1.0, i + 1.0, 10, "IT") for i, d in enumerate(days)]
    got = {r["week_start"]: r for r in resample_weeks(spark.createDataFrame(rows, SILVER)).collect()}
    assert sorted(got) == [dt.date(2024, 4, 29), dt.date(2024, 5, 6)]
    week = got[dt.date(2024, 5, 6)]
    assert (week["open"], week["close"], week["bars"], week["volume"]) == (3.0, 10.0, 7, 70)
    assert (week["high"], week["low"]) == (11.0, 2.0)
