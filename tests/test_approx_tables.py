"""Approximate queries on the test tables, against exact answers from DuckDB."""

import math

import pytest

from marketlens.plans import jobs
from marketlens.plans.reference_sql import sql_text

from .compare import duck

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.50, "p95": 0.95, "p99": 0.99}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_tickers_within_five_percent(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {r["date"]: (r["approx_tickers"], r["rows"]) for r in jobs.approx_distinct_tickers_per_day(spark, data_dir).collect()}
    exact = duck(data_dir).execute(sql_text("distinct_tickers_per_day_exact")).fetchall()
    assert len(got) == len(exact)
    for date, tickers, rows in exact:
        approx, n = got[date]
        assert n == rows
        assert abs(approx - tickers) <= round(0.05 * tickers)
