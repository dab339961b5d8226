"""Streaming one-minute OHLCV bars, each emitted once when final.

On-time, usable rows are reduced to the earliest delivery per
``(ticker, bar_time)`` and then aggregated per ticker and one-minute
event-time window, both under a watermark of the lateness allowance on
``bar_time``.  In append mode Spark emits a minute only after the watermark
passes its end, so it is never revised; an on-time row can never be behind the
watermark, because the feed arrives in ``ingested_at`` order and every earlier
row's bar time is at most its own landing time.  State is bounded by the
allowance, whatever the feed's size.

The last minutes of a feed stay open until later bars land, or until
``marketlens.streaming.common.close_feed`` ends the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import complete_condition
from marketlens.streaming.common import DEFAULT_LATENESS, is_closing, on_time, read_feed, run_available
from marketlens.streaming.dedupe import earliest_in_feed

MINUTE_COLUMNS = ("ticker", "minute", "open", "high", "low", "close", "adj_close", "volume", "bars")


def minute_bars_stream(feed: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming minute bars from a streaming feed of one-second bars."""
    usable = feed.withWatermark("bar_time", lateness).where(on_time(lateness) & complete_condition(keep_nan=False))
    t = F.col("bar_time")
    return (
        earliest_in_feed(usable)
        .groupBy("ticker", F.window("bar_time", "1 minute"))
        .agg(
            F.min_by("open", t).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", t).alias("close"),
            F.max_by("adj_close", t).alias("adj_close"),
            F.sum("volume").alias("_volume"),
            F.count(F.lit(1)).alias("bars"),
            F.max(is_closing()).alias("_closing"),
        )
        .where(~F.col("_closing"))
        .select(
            "ticker",
            F.col("window.start").alias("minute"),
            "open",
            "high",
            "low",
            "close",
            "adj_close",
            F.col("_volume").cast("long").alias("volume"),
            "bars",
        )
    )


def stream_minute_bars(
    spark: SparkSession,
    landing_dir: str,
    minute_path: str,
    quarantine: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Minute bars to a file sink and late rows to quarantine; returns the bars.

    Quarantine is a stateless filter, so its query takes whatever has landed
    in one batch; ``files_per_batch`` paces the stateful minute-bar query.
    """
    feed = read_feed(spark, landing_dir)
    late = (
        feed.where(~on_time(lateness))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    run_available(late, quarantine)
    bars = (
        minute_bars_stream(read_feed(spark, landing_dir, files_per_batch), lateness)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/minutes")
        .outputMode("append")
    )
    run_available(bars, minute_path, spark, state_partitions)
    return spark.read.parquet(minute_path).select(*MINUTE_COLUMNS)
