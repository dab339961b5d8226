"""A table of each ticker's most recent usable second bar, kept up to date.

A streaming aggregation holds one row per ticker: the maximum of
``(bar_time, -ingested_at, values...)``, i.e. the latest bar time and, among
equal bar times, the earliest delivery.  Lateness does not matter, so no
watermark is needed; state is one row per ticker.  Each micro-batch's
updated rows are merged into a table keyed by ticker (bucketed, only the
touched buckets rewritten); the merge keeps the larger ordering key, so a
replayed batch leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import is_number
from marketlens.plans.incremental import merge_latest
from marketlens.streaming.common import is_closing, read_feed, run_available

LATEST_COLUMNS = ("ticker", "bar_time", "open", "high", "low", "close", "volume", "ingested_at")
_VALUES = ("open", "high", "low", "close", "volume", "ingested_at")


def usable_for_latest():
    """Row predicate: ticker, bar time and the five prices and volume usable."""
    cond = F.col("ticker").isNotNull() & F.col("bar_time").isNotNull()
    for c in ("open", "high", "low", "close", "volume"):
        cond = cond & is_number(c)
    return cond


def latest_bar_stream(feed: DataFrame) -> DataFrame:
    """Streaming latest usable bar per ticker (one state row per ticker)."""
    order = F.struct(F.col("bar_time"), (-F.unix_micros("ingested_at")).alias("first_delivery"))
    packed = F.max(F.struct(order.alias("_order"), *[F.col(c) for c in ("bar_time", *_VALUES)]))
    return (
        feed.where(usable_for_latest() & ~is_closing())
        .groupBy("ticker")
        .agg(packed.alias("_latest"))
        .select("ticker", "_latest.*")
    )


def latest_bar_upsert(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """The per-batch upsert, for ``writeStream.foreachBatch`` with any trigger."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, table, batch, ["ticker"], order_col="_order")

    return upsert


def stream_latest_bar(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert each ticker's latest usable bar into ``table``; returns the table."""

    writer = (
        latest_bar_stream(read_feed(spark, landing_dir, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(latest_bar_upsert(spark, table))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer, None, spark, state_partitions)
    return spark.read.parquet(table).select(*LATEST_COLUMNS)
