"""Stored layers: Parquet tables under a caller-supplied root.

Writes replace the whole table (``mode("overwrite")``); Spark's output
committer only publishes files on job commit, so a rerun after a stop leaves
exactly one copy of every row.  Scratch space comes from the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage
cuts, never from a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import REPORT_COLUMNS


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/marketlens/{name}-{uuid.uuid4().hex[:12]}"


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_report_columns(spark: SparkSession, gold_path: str) -> DataFrame:
    """The stored gold layer narrowed to the eight report columns.

    Only these columns appear in the scan's ``ReadSchema``.
    """
    return spark.read.parquet(gold_path).select(*REPORT_COLUMNS)
