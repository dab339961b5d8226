"""Intermediate tables in the folder that the session names for checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.layers import scratch_dir


def row_key(*columns: str) -> Column:
    """A number that tells different rows apart, also those without a ``doc_id`` or with another's.

    NULL and the empty text have different keys.
    """
    return F.xxhash64(*(part for c in columns for part in (F.col(c), F.col(c).isNull())))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
