"""Indicators of one-minute bars, kept current as minutes become final.

Final minute bars, as stored by the minute-bar stream, are read as a second stream.
Each ticker's last bars are kept as context beside the result.  A batch of new bars is
scored together with that context by the same windows as a whole history, and appended.

A batch writes its rows and its context under its own number, and the context of the
batch before stays until the next one is done.  A batch that runs again after a stop
therefore finds the same context and replaces its own rows only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import DEFAULT_PERIODS, Periods, add_indicators
from marketlens.streaming.alerts import MINUTE_SCHEMA
from marketlens.streaming.common import run_available

MINUTE_GOLD_COLUMNS = (
    "ticker", "minute", "close", "prev_close", "daily_return", "sma_20", "rsi", "volatility_20", "z_score", "anomaly_flag",
)
_BARS = ("ticker", "minute", "open", "high", "low", "close")
_BATCH = "_batch"


def score_minutes(
    spark: SparkSession, gold_path: str, context_path: str, periods: Periods = DEFAULT_PERIODS
) -> Callable[[DataFrame, int], None]:
    """The per-batch job, for ``writeStream.foreachBatch`` with any trigger."""

    def score(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*_BARS, F.lit(True).alias("_new"))
        if batch_id:
            schema = fresh.drop("_new").schema
            context = spark.read.schema(schema).parquet(f"{context_path}/{(batch_id - 1) % 2}")
            fresh = fresh.unionByName(context.withColumn("_new", F.lit(False)))
        bars = fresh.checkpoint()
        scored = add_indicators(bars, order_by="minute", periods=periods).where("_new").select(*MINUTE_GOLD_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{gold_path}/{_BATCH}={batch_id}")
        newest = Window.partitionBy("ticker").orderBy(F.col("minute").desc())
        kept = bars.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= periods.halo)
        kept.select(*_BARS).write.mode("overwrite").parquet(f"{context_path}/{batch_id % 2}")

    return score


def stream_minute_gold(
    spark: SparkSession, minute_path: str, gold_path: str, context_path: str, checkpoint: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Score all final minutes in ``minute_path`` that have not been yet; returns the stored indicators.

    Every minute is scored once and its row never changes.  The minutes of a ticker
    arrive in order, since the stream that stores them emits a minute only when it is final.
    """
    writer = (
        spark.readStream.schema(MINUTE_SCHEMA)
        .parquet(minute_path)
        .writeStream.foreachBatch(score_minutes(spark, gold_path, context_path, periods))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return spark.read.parquet(gold_path).select(*MINUTE_GOLD_COLUMNS)
