"""The single-indicator operators agree with the full indicator set."""

import datetime as dt
import random

from marketlens.operators.cleaning import close_prices, normalize_columns
from marketlens.operators.indicators import (
    add_price_features,
    add_returns,
    add_rsi,
    add_sma,
    add_volatility,
    add_zscore,
    gold_from_silver,
)
from marketlens.schemas import GOLD_COLUMNS, SILVER
from marketlens.sources.landed import sector_dimension

from .compare import assert_same_rows


def silver(spark):
    rnd = random.Random(4)
    rows = []
    for t in ("A", "B"):
        p = 20.0
        for i in range(80):
            p = max(0.0, p * (1 + rnd.gauss(0, 0.03)))
            o = p * (1 + rnd.gauss(0, 0.01))
            rows.append((t, dt.date(2023, 1, 1) + dt.timedelta(days=i), o, max(o, p) + 1, min(o, p) - 1, p, p, 5, "IT"))
    return spark.createDataFrame(rows, SILVER)


def test_chain_equals_full_set(spark):
    df = silver(spark)
    chained = (
        df.transform(add_returns)
        .transform(add_sma)
        .transform(add_rsi)
        .drop("close_delta")
        .transform(add_volatility)
        .transform(add_price_features)
        .transform(add_zscore)
        .select(*GOLD_COLUMNS)
    )
    full = gold_from_silver(df)
    assert_same_rows([tuple(r) for r in chained.collect()], [tuple(r) for r in full.collect()])


def test_custom_periods_name_columns(spark):
    out = silver(spark).transform(lambda d: add_sma(d, 50)).transform(add_returns).transform(lambda d: add_volatility(d, 10))
    assert {"sma_50", "volatility_10"} <= set(out.columns)


def test_vendor_columns_and_close_prices(spark):
    # made-up vendor-style download
    raw = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 100, "X.NS", "extra"),
         (dt.datetime(2024, 1, 3), 1.0, 2.0, 0.5, None, 1.4, 100, "X.NS", "extra")],
        "Date timestamp, Open double, High double, Low double, Close double, `Adj Close` double, Volume long, ticker string, junk string",
    )
    norm = normalize_columns(raw)
    assert norm.columns == ["bar_time", "open", "high", "low", "close", "adj_close", "volume", "ticker"]
    assert [r["close"] for r in close_prices(norm).collect()] == [1.5]


def test_sector_dimension(spark):
    assert sector_dimension(spark, {"A": "IT"}).collect()[0].asDict() == {"ticker": "A", "sector": "IT"}
    empty = sector_dimension(spark, {})
    assert empty.count() == 0 and empty.columns == ["ticker", "sector"]
    df = spark.createDataFrame([(1, "x")], "ticker int, sector string")
    assert sector_dimension(spark, df).schema.simpleString() == "struct<ticker:string,sector:string>"


def test_rolling_beta_of_a_levered_series(spark):
    from marketlens.operators.indicators import rolling_beta

    d0 = dt.date(2024, 1, 1)
    rows = []
    for i in range(10):
        ri = 0.01 * ((i % 3) - 1) + 0.001 * i
        rows.append(("^IDX", d0 + dt.timedelta(days=i), ri))
        rows.append(("LEV", d0 + dt.timedelta(days=i), 2 * ri))
        rows.append(("FLAT", d0 + dt.timedelta(days=i), 0.005))
    rows.append(("LEV", d0 - dt.timedelta(days=1), 0.3))  # no index bar that day: not matched
    df = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    out = {(r["ticker"], r["date"]): r["beta_60"] for r in rolling_beta(df, "^IDX").collect()}
    assert out[("LEV", d0)] is None
    assert all(abs(b - 2.0) < 1e-9 for (t, d), b in out.items() if t == "LEV" and d > d0)
    assert all(abs(b) < 1e-12 for (t, d), b in out.items() if t == "FLAT" and d > d0)
    assert ("LEV", d0 - dt.timedelta(days=1)) not in out and all(t != "^IDX" for t, _ in out)
