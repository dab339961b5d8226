"""Bronze, silver and gold layers as stored Parquet tables.

Each builder reads its input layer, writes its own layer with
``mode("overwrite")`` and returns the table as read back from storage, so the
returned ``DataFrame`` has no lineage into the job that built it.  No layer is
ever written to a path its own plan reads: bronze reads landed files, silver
reads bronze, gold reads silver.  Spark's committer publishes a table's files
only on job commit, so re-running a stopped refresh leaves exactly one copy
of every row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import silver_from_landed
from marketlens.operators.indicators import DEFAULT_PERIODS, Periods, gold_from_silver
from marketlens.plans.incremental import store_table
from marketlens.schemas import LANDED_BARS, LANDED_COLUMNS, SILVER_COLUMNS
from marketlens.sources.landed import (
    HISTORY_END,
    HISTORY_START,
    in_window,
    read_landed_bars,
    of_tickers,
    read_sector_map,
)
from marketlens.sources.layers import write_layer
from marketlens.sources.wide import wide_to_long


@dataclass(frozen=True)
class LayerPaths:
    """Locations of the three layers (and side tables) under one root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def close_totals(self) -> str:
        return f"{self.root}/close_totals"


def land_bronze(
    spark: SparkSession,
    landed_path: str,
    bronze_path: str,
    start: dt.datetime | str = HISTORY_START,
    end: dt.datetime | str = HISTORY_END,
    tickers: Iterable[str] | None = None,
) -> DataFrame:
    """Landed long bars inside ``[start, end)``, of ``tickers`` if given, stored as bronze, uncleaned."""
    landed = in_window(read_landed_bars(spark, landed_path), start, end)
    if tickers is not None:
        landed = of_tickers(landed, tickers)
    write_layer(landed, bronze_path)
    return spark.read.schema(LANDED_BARS).parquet(bronze_path).select(*LANDED_COLUMNS)


def land_bronze_from_wide(spark: SparkSession, wide_path: str, bronze_path: str) -> DataFrame:
    """A wide multi-ticker download reshaped to long bars and stored as bronze."""
    write_layer(wide_to_long(spark.read.parquet(wide_path)), bronze_path)
    return spark.read.parquet(bronze_path)


def build_silver(
    spark: SparkSession,
    bronze: DataFrame,
    sectors: DataFrame,
    silver_path: str,
    keep_nan: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Clean bronze bars into silver and store them, ready for merges."""
    if "ingested_at" not in bronze.columns:
        # A wide download carries no landing time; its (ticker, date) pairs are
        # already unique, so no delivery has to be chosen.
        bronze = bronze.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    silver = silver_from_landed(bronze, sectors, keep_nan=keep_nan, keep_ingested_at=True)
    return store_table(spark, silver_path, silver, "date", buckets).select(*SILVER_COLUMNS)


def build_gold(
    spark: SparkSession,
    silver: DataFrame,
    gold_path: str,
    periods: Periods = DEFAULT_PERIODS,
    buckets: int | None = None,
) -> DataFrame:
    """Indicators over silver, stored as gold, ready for merges."""
    return store_table(spark, gold_path, gold_from_silver(silver, periods), "date", buckets)


def _refresh(spark: SparkSession, bronze: DataFrame, sectors_path: str, paths: LayerPaths, keep_nan: bool) -> DataFrame:
    silver = build_silver(spark, bronze, read_sector_map(spark, sectors_path), paths.silver, keep_nan)
    return build_gold(spark, silver, paths.gold)


def full_refresh(
    spark: SparkSession,
    landed_path: str,
    sectors_path: str,
    root: str,
    start: dt.datetime | str = HISTORY_START,
    end: dt.datetime | str = HISTORY_END,
    keep_nan: bool = False,
    tickers: Iterable[str] | None = None,
) -> DataFrame:
    """Bronze, silver and gold in turn, each stored under ``root``; returns gold.

    ``keep_nan`` drops only bars with NULL.  ``tickers`` narrows all layers to
    the bars of these exact tickers.
    """
    paths = LayerPaths(root)
    bronze = land_bronze(spark, landed_path, paths.bronze, start, end, tickers)
    return _refresh(spark, bronze, sectors_path, paths, keep_nan)


def gold_from_wide(
    spark: SparkSession, wide_path: str, sectors_path: str, root: str
) -> DataFrame:
    """Wide download -> bronze -> silver -> gold, each stored under ``root``."""
    paths = LayerPaths(root)
    return _refresh(spark, land_bronze_from_wide(spark, wide_path, paths.bronze), sectors_path, paths, keep_nan=False)
