"""Approximate statistics stay within their stated bounds."""

import datetime as dt
import math
import random

from marketlens.operators.approx import approx_distinct_tickers_per_day, approx_return_percentiles
from marketlens.schemas import LANDED_BARS


def test_percentile_rank_error(spark):
    rnd = random.Random(5)
    rows = [("S1" if i % 3 else None, rnd.gauss(0, 0.02)) for i in range(20000)]
    rows += [("S2", 0.01)] * 50 + [("S2", None)]
    df = spark.createDataFrame(rows, "sector string, daily_return double")
    out = {r["sector"]: r for r in approx_return_percentiles(df).collect()}
    assert set(out) == {"S1", None, "S2"}
    for sector, row in out.items():
        values = sorted(v for s, v in rows if s == sector and v is not None)
        n = len(values)
        assert row["records"] == n
        for q, name in ((0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_within_five_percent(spark):
    base = dt.datetime(2024, 1, 1, 4, tzinfo=dt.timezone.utc)
    rows = []
    for day in range(3):
        for k in range(300 * (day + 1)):
            t = base + dt.timedelta(days=day, seconds=k)
            rows.append((t, None, 1.0, 1.0, 1.0, 1.0, 0.0, f"T{k % (100 * (day + 1))}", t))
    df = spark.createDataFrame(rows, LANDED_BARS)
    out = sorted(approx_distinct_tickers_per_day(df).collect())
    assert [r["rows"] for r in out] == [300, 600, 900]
    for r, exact in zip(out, (100, 200, 300)):
        assert abs(r["approx_tickers"] - exact) <= 0.05 * exact
