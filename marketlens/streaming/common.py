"""Shared pieces: the landed-feed source and its end, the on-time rule and a run helper."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.schemas import LANDED_BARS, LANDED_COLUMNS, NUMBER_FIELDS

# A bar is on time when it lands at most this long after its bar time.
DEFAULT_LATENESS = "10 minutes"
# Ticker of the bar that closes a feed; no result holds it.
END_OF_FEED = "~END-OF-FEED"


def read_feed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed-bar folder (and its sub-folders) as a stream, under the landed schema."""
    reader = spark.readStream.schema(LANDED_BARS).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select(*LANDED_COLUMNS)


def is_closing() -> Column:
    """Row predicate: the bar that ``close_feed`` landed."""
    return F.col("ticker").eqNullSafe(F.lit(END_OF_FEED))


def close_feed(spark: SparkSession, landing_dir: str, after: str = "1 day") -> None:
    """End the feed in ``landing_dir``: its next run makes every open minute and key final.

    Lands one bar of the ticker ``END_OF_FEED``, ``after`` past the last bar, in a
    new folder.  It moves the watermark past all real bars; the streams drop it
    from their results.  ``after`` must exceed the lateness allowance.  Real bars
    that land later count as late unless they are newer than this one.
    """
    landed = spark.read.schema(LANDED_BARS).option("recursiveFileLookup", "true").parquet(landing_dir)
    end = landed.agg(F.max("bar_time").alias("last")).where("last is not null").select(
        (F.col("last") + F.expr(f"INTERVAL {after}")).alias("bar_time")
    )
    # The prices are usable ones: price filters run before the watermark sees a row.
    closing = end.select(
        "bar_time",
        *[F.lit(1.0).alias(c) for c in NUMBER_FIELDS],
        F.lit(END_OF_FEED).alias("ticker"),
        F.col("bar_time").alias("ingested_at"),
    )
    closing.write.parquet(f"{landing_dir.rstrip('/')}/end-of-feed-{uuid.uuid4().hex}")


def on_time(lateness: str = DEFAULT_LATENESS) -> Column:
    """Row predicate: landed no later than ``lateness`` after its bar time."""
    return F.col("ingested_at") <= F.col("bar_time") + F.expr(f"INTERVAL {lateness}")


def run_available(
    writer: DataStreamWriter,
    path: str | None = None,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; re-raises a failed run.

    A stateful query keeps one state store per shuffle partition, and the
    count is fixed in its checkpoint when the query first runs.  With
    ``spark`` given, the query starts with ``state_partitions`` partitions
    (default: the cluster's parallelism) and the session's own setting is
    restored once it has started.
    """
    key = "spark.sql.shuffle.partitions"
    before = None
    if spark is not None:
        before = spark.conf.get(key)
        spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        started = writer.trigger(availableNow=True)
        query = started.start(path) if path else started.start()
    finally:
        if spark is not None:
            spark.conf.set(key, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
