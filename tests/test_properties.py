"""Properties of the indicators on generated series."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators.indicators import gold_from_silver
from marketlens.schemas import SILVER

closes = st.lists(
    st.one_of(
        st.floats(min_value=0.01, max_value=1e4, allow_nan=False),
        st.sampled_from([0.0, 1.0, 100.0]),
    ),
    min_size=1,
    max_size=45,
)
series = st.lists(closes, min_size=1, max_size=4)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, all_closes):
    rows = []
    for k, cs in enumerate(all_closes):
        for i, c in enumerate(cs):
            rows.append((f"T{k}", dt.date(2020, 1, 1) + dt.timedelta(days=i), c, c * 1.01 + 1, max(0.0, c * 0.99 - 1), c, c, 1, None))
    return spark.createDataFrame(rows, SILVER)


@SETTINGS
@given(series)
def test_rsi_range_and_zscore_bound(spark, all_closes):
    gold = gold_from_silver(frame(spark, all_closes))
    for r in gold.select("rsi", "z_score", "anomaly_flag", "daily_return").collect():
        assert r["rsi"] is None or -1e-9 <= r["rsi"] <= 100 + 1e-9
        assert r["z_score"] is None or abs(r["z_score"]) <= 20 / math.sqrt(21) + 1e-9
        if r["z_score"] is None or abs(r["z_score"]) <= 2:
            assert r["anomaly_flag"] == "NORMAL"


@SETTINGS
@given(series, st.integers(min_value=1, max_value=10))
def test_later_bars_do_not_change_earlier_rows(spark, all_closes, cut):
    full = gold_from_silver(frame(spark, all_closes))
    head = [cs[:-cut] if len(cs) > cut else cs[:1] for cs in all_closes]
    early = gold_from_silver(frame(spark, head))
    keys = early.select("ticker", "date")
    a = sorted(map(tuple, full.join(keys, ["ticker", "date"], "left_semi").collect()), key=str)
    b = sorted(map(tuple, early.collect()), key=str)
    assert a == b or all(str(x) == str(y) for x, y in zip(a, b))


@SETTINGS
@given(series)
def test_row_order_does_not_matter(spark, all_closes):
    df = frame(spark, all_closes)
    a = sorted(map(str, gold_from_silver(df).collect()))
    b = sorted(map(str, gold_from_silver(df.orderBy(F.rand(1)).repartition(3)).collect()))
    assert a == b
