"""Remove repeated deliveries from the one-second feed; set late rows aside.

A row is on time when it lands within the lateness allowance of its bar
time; late rows go unchanged to a quarantine table.  Among on-time rows the
earliest delivery of each ``(ticker, bar_time)`` is kept.

The result is a streaming aggregation: ``min(struct(ingested_at, ...))`` per
key under a watermark of the allowance on ``bar_time``.  In append mode a key
is written once, when the watermark passes it; an on-time row is never
behind the watermark, because the feed arrives in ``ingested_at`` order.
State holds only the keys of the last allowance of event time, and both
outputs are file sinks with commit logs, so restarts neither lose nor
repeat rows.  The last keys of a feed are written once later bars land, or
once ``marketlens.streaming.common.close_feed`` ends the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import LANDED_BARS, LANDED_COLUMNS, NUMBER_FIELDS
from marketlens.streaming.common import DEFAULT_LATENESS, is_closing, on_time, read_feed, run_available


def earliest_in_feed(feed: DataFrame) -> DataFrame:
    """Earliest delivery per ``(ticker, bar_time)`` of a streaming feed that has a watermark.

    Rows landed at the same instant resolve to the smallest values, as in the
    batch operator.
    """
    first = F.min(F.struct(F.col("ingested_at"), *[F.col(c) for c in NUMBER_FIELDS])).alias("_first")
    return (
        feed.groupBy("ticker", "bar_time")
        .agg(first)
        .select(
            "bar_time",
            *[F.col(f"_first.{c}").alias(c) for c in NUMBER_FIELDS],
            "ticker",
            F.col("_first.ingested_at").alias("ingested_at"),
        )
    )


def dedupe_stream(feed: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Earliest on-time delivery per ``(ticker, bar_time)`` of a streaming feed."""
    timely = feed.withWatermark("bar_time", lateness).where(on_time(lateness))
    return earliest_in_feed(timely)


def stream_dedupe_bars(
    spark: SparkSession,
    landing_dir: str,
    result: str,
    quarantine: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the dedupe and quarantine streams over everything landed; returns the result rows.

    Quarantine is a stateless filter and takes whatever has landed in one
    batch; ``files_per_batch`` paces the stateful de-duplication.
    """
    late = (
        read_feed(spark, landing_dir)
        .where(~on_time(lateness))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    run_available(late, quarantine)
    kept = (
        dedupe_stream(read_feed(spark, landing_dir, files_per_batch), lateness)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/result")
        .outputMode("append")
    )
    run_available(kept, result, spark, state_partitions)
    return spark.read.schema(LANDED_BARS).parquet(result).where(~is_closing()).select(*LANDED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rows the dedupe stream set aside as late."""
    return spark.read.schema(LANDED_BARS).parquet(quarantine).select(*LANDED_COLUMNS)
