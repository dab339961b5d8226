"""Silver and gold maintained continuously from landed daily bars.

Each micro-batch of landed rows is merged into stored silver by ticker and
date (latest delivery wins) and every ticker with new bars has its gold
series recomputed and swapped in (see :mod:`marketlens.plans.incremental`).
Both merges are idempotent, so a batch replayed after a restart changes
nothing; after every batch, stored gold equals a rebuild over everything
landed so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.incremental import gold_incremental_merge
from marketlens.schemas import GOLD_COLUMNS
from marketlens.streaming.common import read_feed, run_available


def gold_merge_batch(
    spark: SparkSession,
    sectors: DataFrame,
    silver_path: str,
    gold_path: str,
    buckets: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """The per-batch merge, for ``writeStream.foreachBatch`` with any trigger."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        gold_incremental_merge(
            spark, silver_path, gold_path, batch.checkpoint(eager=True), sectors, buckets=buckets
        )

    return merge


def stream_gold_upsert(
    spark: SparkSession,
    landing_dir: str,
    sectors: DataFrame,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    buckets: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Merge every landed batch into silver and gold; returns stored gold."""
    writer = (
        read_feed(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(gold_merge_batch(spark, sectors, silver_path, gold_path, buckets))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer, None, spark, state_partitions)
    return spark.read.parquet(gold_path).select(*GOLD_COLUMNS)
