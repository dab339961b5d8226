"""Silver rules on hand-built landed rows, including dirty ones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens.operators.cleaning import silver_drop_counts, silver_from_landed
from marketlens.schemas import LANDED_BARS, SECTOR_MAP, SILVER_COLUMNS

UTC = dt.timezone.utc
NAN = float("nan")


def bar(ticker, day, close=10.0, ingested_hours=12, open_=9.0, volume=100.0, adj=None):
    t = dt.datetime(2024, 3, day, tzinfo=UTC)
    return (t, open_, 11.0, 8.0, close, close if adj is None else adj, volume, ticker,
            t + dt.timedelta(hours=ingested_hours))


# Made-up landed rows: copies, a re-delivery with a revised adj_close, NULL and
# NaN numbers, odd ticker spellings, an unmapped ticker and a zero price.
ROWS = [
    bar("AAA.NS", 1),
    bar("AAA.NS", 1),                              # exact copy
    bar("AAA.NS", 2, adj=9.5),
    bar("AAA.NS", 2, adj=9.7, ingested_hours=200),  # later re-delivery wins
    bar("AAA.NS", 3, close=None),                  # NULL close: dropped
    bar("AAA.NS", 4, close=NAN),                   # NaN close: dropped (kept by the NULL-only variant)
    bar("AAA.NS", 5, close=0.0),                   # zero price stays
    bar("aaa.ns", 1),                              # different ticker
    bar("AAA.NS ", 1),                             # trailing space: different ticker
    bar("ZZZ.BO", 1, volume=NAN),                  # NaN volume: dropped
    bar("ZZZ.BO", 2),                              # unmapped: NULL sector
    bar(None, 1),                                  # NULL ticker: dropped
]
SECTORS = [("AAA.NS", "Banking"), ("aaa.ns", "banking "), ("AAA.NS ", "")]


@pytest.fixture
def landed(spark):
    return spark.createDataFrame(ROWS, LANDED_BARS)


@pytest.fixture
def sectors(spark):
    return spark.createDataFrame(SECTORS, SECTOR_MAP)


def by_key(df):
    return {(r["ticker"], r["date"].day): r for r in df.collect()}


def test_silver_rules(landed, sectors):
    silver = silver_from_landed(landed, sectors)
    assert silver.columns == list(SILVER_COLUMNS)
    rows = by_key(silver)
    assert set(rows) == {("AAA.NS", 1), ("AAA.NS", 2), ("AAA.NS", 5), ("aaa.ns", 1), ("AAA.NS ", 1), ("ZZZ.BO", 2)}
    assert rows[("AAA.NS", 2)]["adj_close"] == 9.7
    assert rows[("AAA.NS", 5)]["close"] == 0.0
    assert rows[("aaa.ns", 1)]["sector"] == "banking "
    assert rows[("AAA.NS ", 1)]["sector"] == ""
    assert rows[("ZZZ.BO", 2)]["sector"] is None
    assert rows[("AAA.NS", 1)]["volume"] == 100


def test_null_only_variant_keeps_nan(landed, sectors):
    rows = by_key(silver_from_landed(landed, sectors, keep_nan=True))
    assert math.isnan(rows[("AAA.NS", 4)]["close"])
    assert rows[("ZZZ.BO", 1)]["volume"] is None
    assert ("AAA.NS", 3) not in rows
    strict = by_key(silver_from_landed(landed, sectors))
    assert set(strict) <= set(rows)


def test_empty_input_keeps_schema(spark, sectors):
    empty = spark.createDataFrame([], LANDED_BARS)
    silver = silver_from_landed(empty, sectors)
    assert silver.count() == 0
    assert [f.dataType.simpleString() for f in silver.schema.fields] == [
        "string", "date", "double", "double", "double", "double", "double", "bigint", "string"
    ]


def test_result_ignores_row_order_and_partitioning(spark, landed, sectors):
    a = silver_from_landed(landed, sectors)
    b = silver_from_landed(landed.repartition(5).orderBy(F.rand(3)), sectors)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_drop_counts(landed):
    counts = {r["ticker"]: r.asDict() for r in silver_drop_counts(landed).collect()}
    assert counts["AAA.NS"] == {
        "ticker": "AAA.NS", "landed_rows": 7, "incomplete_rows": 2, "superseded_rows": 2, "kept_rows": 3,
    }
    assert counts["ZZZ.BO"]["incomplete_rows"] == 1 and counts["ZZZ.BO"]["kept_rows"] == 1
    assert counts[None] == {
        "ticker": None, "landed_rows": 1, "incomplete_rows": 1, "superseded_rows": 0, "kept_rows": 0,
    }
