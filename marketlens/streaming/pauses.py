"""Active stretches and trading pauses within the day, kept current as second bars arrive.

Every second in which a ticker traded is stored once per batch, by day or month.  A
batch recomputes the stretches of the days or months it reaches, from all their stored
seconds, so a late row can add, lengthen or join stretches however late it lands.  A
batch that runs again after a stop replaces what it wrote before.

Days suit a busy feed that lands in order; months suit a sparse one, or the replay of a
long history, with fewer and larger files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import utc_date
from marketlens.streaming.common import is_closing, read_feed, run_available

STRETCH_COLUMNS = ("ticker", "stretch_start", "stretch_end", "bars", "resumes_at")
DEFAULT_PAUSE = 30 * 60
_SPANS = {"day": "_date", "month": "trunc(_date, 'MM')"}


def active_stretches(seconds: DataFrame, pause_seconds: int = DEFAULT_PAUSE) -> DataFrame:
    """Stretches of trading per ticker and UTC date, from rows of ``ticker, bar_time``.

    Successive bars at most ``pause_seconds`` apart share a stretch.  A repeated bar counts
    once.  ``resumes_at`` is the start of the ticker's next stretch on that date.
    """
    bars = seconds.select("ticker", "bar_time").distinct().withColumn("_date", utc_date("bar_time"))
    day = Window.partitionBy("ticker", "_date").orderBy("bar_time")
    gap = F.unix_micros("bar_time") - F.unix_micros(F.lag("bar_time").over(day))
    starts = F.coalesce((gap > pause_seconds * 1_000_000).cast("int"), F.lit(0))
    numbered = bars.withColumn("_starts", starts).withColumn("_number", F.sum("_starts").over(day))
    stretches = numbered.groupBy("ticker", "_date", "_number").agg(
        F.min("bar_time").alias("stretch_start"), F.max("bar_time").alias("stretch_end"), F.count("*").alias("bars")
    )
    following = F.lead("stretch_start").over(Window.partitionBy("ticker", "_date").orderBy("_number"))
    return stretches.withColumn("resumes_at", following).select(*STRETCH_COLUMNS, "_date")


def update_stretches(
    spark: SparkSession, seconds_path: str, stretches_path: str, pause_seconds: int = DEFAULT_PAUSE, span: str = "day"
) -> Callable[[DataFrame, int], None]:
    """The per-batch job, for ``writeStream.foreachBatch`` with any trigger."""

    def replace(rows: DataFrame, path: str, parts: list[str]) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*parts).parquet(path)

    def update(batch: DataFrame, batch_id: int) -> None:
        seen = batch.where(~is_closing()).select("ticker", "bar_time").distinct().withColumn("_date", utc_date("bar_time"))
        seen = seen.select("ticker", "bar_time", F.expr(_SPANS[span]).alias("_span"), F.lit(batch_id).alias("_batch"))
        seen = seen.hint("rebalance", "_span").checkpoint()
        spans = [row[0] for row in seen.select("_span").distinct().collect()]  # at most one per day of history
        if spans:
            replace(seen, seconds_path, ["_span", "_batch"])
            reached = spark.read.schema(seen.schema).parquet(seconds_path).where(F.col("_span").isin(spans))
            stretches = active_stretches(reached, pause_seconds).withColumn("_span", F.expr(_SPANS[span])).drop("_date")
            replace(stretches.hint("rebalance", "_span"), stretches_path, ["_span"])

    return update


def stream_trading_pauses(
    spark: SparkSession,
    landing_dir: str,
    seconds_path: str,
    stretches_path: str,
    checkpoint: str,
    pause_seconds: int = DEFAULT_PAUSE,
    files_per_batch: int | None = None,
    span: str = "day",
) -> DataFrame:
    """Update the stored stretches with everything landed so far; returns them.

    ``span`` (``day`` or ``month``) is what a batch recomputes, and stays the same for a table.
    """
    writer = (
        read_feed(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(update_stretches(spark, seconds_path, stretches_path, pause_seconds, span))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return spark.read.parquet(stretches_path).select(*STRETCH_COLUMNS)
