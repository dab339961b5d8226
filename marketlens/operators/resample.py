"""Coarser OHLCV bars from finer ones.

A coarse bar takes the open of the earliest fine bar, the close and adjusted
close of the latest, the highest high, the lowest low, the summed volume and
the number of fine bars used.  ``min_by`` / ``max_by`` / ``max`` / ``min`` /
``sum`` are all partial aggregates, so a hot instrument is combined map-side
and its minute or day groups spread over many tasks.

Intraday input first keeps usable rows (all six numbers present and not NaN)
and, for repeated ``(ticker, bar_time)``, the earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import utc_date, utc_minute, week_start
from marketlens.operators.cleaning import complete_condition, earliest_delivery
from marketlens.schemas import NUMBER_FIELDS


def usable_seconds(bars: DataFrame) -> DataFrame:
    """Usable one-second rows, earliest delivery per exact ``(ticker, bar_time)``."""
    usable = bars.where(complete_condition(keep_nan=False))
    return earliest_delivery(usable, ["ticker", "bar_time"], values=list(NUMBER_FIELDS))


def ohlcv(fine: DataFrame, keys: list[str], bucket: Column, bucket_name: str, time_col: str) -> DataFrame:
    """Aggregate fine bars into buckets per ``keys``."""
    t = F.col(time_col)
    return (
        fine.withColumn(bucket_name, bucket)
        .groupBy(*keys, bucket_name)
        .agg(
            F.min_by("open", t).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", t).alias("close"),
            F.max_by("adj_close", t).alias("adj_close"),
            F.sum("volume").alias("_volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


def _finish(df: DataFrame, keys: list[str], bucket_name: str, extra: list[str] | None = None) -> DataFrame:
    return df.select(
        *keys,
        bucket_name,
        *(extra or []),
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        F.col("_volume").cast("long").alias("volume"),
        "bars",
    )


def resample_minutes(seconds: DataFrame) -> DataFrame:
    """One-minute bars (UTC minute) from landed one-second bars."""
    fine = usable_seconds(seconds)
    out = ohlcv(fine, ["ticker"], utc_minute("bar_time"), "minute", "bar_time")
    return _finish(out, ["ticker"], "minute")


def resample_days(seconds: DataFrame) -> DataFrame:
    """Daily bars (UTC date) from landed one-second bars."""
    fine = usable_seconds(seconds)
    out = ohlcv(fine, ["ticker"], utc_date("bar_time"), "date", "bar_time")
    return _finish(out, ["ticker"], "date")


def resample_weeks(silver: DataFrame) -> DataFrame:
    """Weekly bars (week starting Monday) from clean silver daily bars."""
    out = (
        silver.withColumn("week_start", week_start("date"))
        .groupBy("ticker", "week_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.max_by("adj_close", "date").alias("adj_close"),
            F.sum("volume").alias("_volume"),
            F.count(F.lit(1)).alias("bars"),
            F.max_by("sector", "date").alias("sector"),
        )
    )
    return _finish(out, ["ticker"], "week_start", ["sector"])


def minute_vwap(seconds: DataFrame) -> DataFrame:
    """Per ticker and UTC minute: volume-weighted average close of usable second bars.

    ``vwap`` = sum(close * volume) / sum(volume), NULL when no volume traded
    (an index reports zero volume); ``volume`` and ``bars`` as in minute bars.
    """
    fine = usable_seconds(seconds).withColumn("minute", utc_minute("bar_time"))
    return (
        fine.groupBy("ticker", "minute")
        .agg(
            F.sum(F.col("close") * F.col("volume")).alias("_value"),
            F.sum("volume").alias("_volume"),
            F.count(F.lit(1)).alias("bars"),
        )
        .select(
            "ticker",
            "minute",
            F.try_divide(F.col("_value"), F.col("_volume")).alias("vwap"),
            F.col("_volume").cast("long").alias("volume"),
            "bars",
        )
    )
