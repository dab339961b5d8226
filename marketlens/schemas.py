"""Explicit schemas and column orders of the layers.

Landed files are always read with :data:`LANDED_BARS` rather than an
inferred schema, so an empty or all-NULL file still yields typed columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
NUMBER_FIELDS = PRICE_FIELDS + ("volume",)

LANDED_BARS = T.StructType(
    [
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
LANDED_COLUMNS = tuple(f.name for f in LANDED_BARS.fields)

SECTOR_MAP = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("sector", T.StringType())]
)

UNIVERSES = T.StructType(
    [T.StructField("universe", T.StringType()), T.StructField("ticker", T.StringType())]
)

SILVER = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("sector", T.StringType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

INDICATOR_COLUMNS = (
    "prev_close",
    "daily_return",
    "sma_20",
    "price_change",
    "gain",
    "loss",
    "avg_gain",
    "avg_loss",
    "rs",
    "rsi",
    "volatility_20",
    "daily_range",
    "mean_return",
    "std_return",
    "z_score",
    "anomaly_flag",
)
GOLD_COLUMNS = SILVER_COLUMNS + INDICATOR_COLUMNS

REPORT_COLUMNS = (
    "date",
    "ticker",
    "sector",
    "daily_return",
    "volatility_20",
    "rsi",
    "anomaly_flag",
    "z_score",
)
