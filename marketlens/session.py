"""A session configured for the library's jobs.

Adaptive execution coalesces shuffle partitions and splits skewed join
partitions at run time; the session time zone is UTC so that displayed
timestamps match the stored instants.  On a cluster, pass the cluster's
master and let its ``spark.checkpoint.dir`` stand.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "marketlens",
) -> SparkSession:
    """Create (or reuse) a session with the library's settings; see the module docstring."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if checkpoint_dir and not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(checkpoint_dir)
    return spark
