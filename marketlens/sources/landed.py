"""Landed inputs: long-format bars, the sector dimension and universes.

All readers apply an explicit schema.  Nothing is cleaned here; cleaning is
the silver layer's job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import LANDED_BARS, LANDED_COLUMNS, SECTOR_MAP, UNIVERSES

# Default history window of the landed daily bars: [start, end) in UTC.
HISTORY_START = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
HISTORY_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def read_landed_bars(spark: SparkSession, path: str) -> DataFrame:
    """Landed bars (daily or one-second) under the landed schema."""
    return spark.read.schema(LANDED_BARS).parquet(path).select(*LANDED_COLUMNS)


def read_sector_map(spark: SparkSession, path: str) -> DataFrame:
    """The ticker-to-sector dimension under its schema."""
    return spark.read.schema(SECTOR_MAP).parquet(path).select("ticker", "sector")


def read_universes(spark: SparkSession, path: str) -> DataFrame:
    """Named ticker lists under their schema."""
    return spark.read.schema(UNIVERSES).parquet(path).select("universe", "ticker")


def _utc_literal(value: dt.datetime | dt.date | str) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def in_window(
    bars: DataFrame,
    start: dt.datetime | dt.date | str = HISTORY_START,
    end: dt.datetime | dt.date | str = HISTORY_END,
    time_col: str = "bar_time",
) -> DataFrame:
    """Rows with ``start <= time_col < end``; bounds are UTC instants.

    The bounds are literals, so the filter reaches the Parquet scan as a
    pushed predicate and prunes row groups by their statistics.
    """
    t = F.col(time_col)
    return bars.where((t >= _utc_literal(start)) & (t < _utc_literal(end)))


def sector_dimension(spark: SparkSession, mapping) -> DataFrame:
    """A ``(ticker, sector)`` table from a dict, a list of pairs or a DataFrame.

    The schema is explicit, so an empty mapping still gives typed columns.
    """
    if isinstance(mapping, DataFrame):
        return mapping.select(F.col("ticker").cast("string"), F.col("sector").cast("string"))
    pairs = list(mapping.items()) if isinstance(mapping, dict) else list(mapping)
    return spark.createDataFrame(pairs, SECTOR_MAP)


def of_tickers(bars: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Bars whose ticker exactly equals one of a caller's own list; the filter reaches the scan."""
    return bars.where(F.col("ticker").isin(sorted(set(tickers))))


def universe_members(universes: DataFrame, universe: str) -> DataFrame:
    """Distinct member tickers of one named universe (exact match)."""
    return (
        universes.where(F.col("universe") == F.lit(universe))
        .select("ticker")
        .distinct()
    )


def select_universe(
    bars: DataFrame,
    universes: DataFrame,
    universe: str,
    start: dt.datetime | dt.date | str = HISTORY_START,
    end: dt.datetime | dt.date | str = HISTORY_END,
) -> DataFrame:
    """Landed bars of one universe's tickers inside ``[start, end)``.

    A left-semi join keeps each bar at most once however often a member is
    listed, and keeps bars as landed (copies, NULL and NaN included).  The
    member list is one universe's tickers, a small dimension that the
    planner broadcasts when its measured size is under the threshold.
    """
    members = universe_members(universes, universe)
    return in_window(bars, start, end).join(members, "ticker", "left_semi").select(
        *LANDED_COLUMNS
    )
