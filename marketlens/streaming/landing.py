"""Land the one-second feed into bronze, exactly once, nothing cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import LANDED_BARS, LANDED_COLUMNS
from marketlens.streaming.common import is_closing, read_feed, run_available


def stream_bronze_landing(
    spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append every landed row to bronze via the file sink; returns bronze.

    The file sink records each committed batch in its metadata log, and
    readers of ``bronze_path`` see only committed files, so a restart with the
    same checkpoint neither drops nor doubles rows.
    """
    writer = (
        read_feed(spark, landing_dir, files_per_batch)
        .where(~is_closing())
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_available(writer, bronze_path)
    return spark.read.schema(LANDED_BARS).parquet(bronze_path).select(*LANDED_COLUMNS)
