"""Silver layer: landed bars cleaned into one bar per ticker and date.

Rules:

* a landed row is *complete* when ``bar_time``, ``ticker`` and the six
  numbers are present and none is NaN (the alternative path only requires
  them to be non-NULL and keeps NaN);
* ``date`` is the UTC calendar date of ``bar_time``;
* among complete rows with the same exact ``ticker`` and ``date`` the latest
  ``ingested_at`` wins; exact copies count once;
* ``volume`` becomes a whole number; the sector comes from the sector map by
  exact ticker, NULL when unmapped.

The latest delivery is chosen with ``max(struct(ingested_at, ...))``, an
ordinary aggregate: Spark combines copies map-side before the shuffle, so a
key that is delivered many times never arrives whole in one task, and the
choice is deterministic even when two deliveries share a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import is_number, utc_date
from marketlens.schemas import NUMBER_FIELDS, PRICE_FIELDS, SILVER_COLUMNS


def complete_condition(keep_nan: bool = False) -> Column:
    """Row predicate for a usable landed bar."""
    cond = F.col("bar_time").isNotNull() & F.col("ticker").isNotNull()
    for name in NUMBER_FIELDS:
        cond = cond & (F.col(name).isNotNull() if keep_nan else is_number(name))
    return cond


def drop_incomplete(bars: DataFrame, keep_nan: bool = False) -> DataFrame:
    """Keep complete landed bars (NULL or NaN drops a bar; ``keep_nan`` keeps NaN)."""
    return bars.where(complete_condition(keep_nan))


def latest_delivery(
    bars: DataFrame,
    keys: list[str],
    order_col: str = "ingested_at",
    values: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_col``.

    Ties on ``order_col`` resolve to the largest value tuple, so the result
    does not depend on row order or partitioning.
    """
    if values is None:
        values = [c for c in bars.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in values])).alias("_latest")
    return bars.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *values]]
    )


def earliest_delivery(
    bars: DataFrame,
    keys: list[str],
    order_col: str = "ingested_at",
    values: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_col``."""
    if values is None:
        values = [c for c in bars.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in values])).alias("_first")
    return bars.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *values]]
    )


def whole_volume(c: str = "volume") -> Column:
    """Landed volume as a whole number; NaN has no whole value and becomes NULL."""
    return F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c).try_cast("long"))


# Vendor column names of a per-ticker price download and their landed names.
VENDOR_COLUMNS = {
    "Date": "bar_time",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "ticker": "ticker",
}


def normalize_columns(bars: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Keep the vendor's eight columns under snake-case names (``Adj Close`` -> ``adj_close``).

    Numbers become doubles; the vendor's ``Date`` becomes ``bar_time``.
    """
    mapping = mapping or VENDOR_COLUMNS
    present = [c for c in mapping if c in bars.columns]
    cols = []
    for source in present:
        target = mapping[source]
        c = F.col(f"`{source}`")
        if target in NUMBER_FIELDS:
            c = c.cast("double")
        elif target == "bar_time":
            c = c.cast("timestamp")
        cols.append(c.alias(target))
    return bars.select(*cols)


def close_prices(bars: DataFrame, close_col: str = "close") -> DataFrame:
    """Non-NULL ``(ticker, close)`` pairs; NaN is not NULL and stays."""
    return bars.where(F.col("ticker").isNotNull() & F.col(close_col).isNotNull()).select(
        "ticker", F.col(close_col).alias("close")
    )


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Landed names and types to silver's: snake-case, UTC ``date``, whole volume."""
    return bars.select(
        "ticker",
        utc_date("bar_time").alias("date"),
        *PRICE_FIELDS,
        whole_volume("volume").alias("volume"),
        "ingested_at",
    )


def attach_sector(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Left join on the exact ticker; unmapped tickers keep a NULL sector."""
    return bars.join(sectors.select("ticker", "sector"), "ticker", "left")


def clean_bars(
    landed: DataFrame, keep_nan: bool = False, keep_ingested_at: bool = False
) -> DataFrame:
    """Complete, normalised bars, latest delivery per ``(ticker, date)``; no sector."""
    normalised = normalize_bars(drop_incomplete(landed, keep_nan))
    latest = latest_delivery(
        normalised, ["ticker", "date"], values=[*PRICE_FIELDS, "volume"]
    )
    cols = ["ticker", "date", *PRICE_FIELDS, "volume"]
    return latest.select(*cols, *(["ingested_at"] if keep_ingested_at else []))


def silver_from_landed(
    landed: DataFrame,
    sectors: DataFrame,
    keep_nan: bool = False,
    keep_ingested_at: bool = False,
) -> DataFrame:
    """Landed bars to silver's nine columns (plus ``ingested_at`` on request)."""
    clean = clean_bars(landed, keep_nan, keep_ingested_at)
    extra = ["ingested_at"] if keep_ingested_at else []
    return attach_sector(clean, sectors).select(*SILVER_COLUMNS, *extra)


def silver_drop_counts(landed: DataFrame, keep_nan: bool = False) -> DataFrame:
    """Per delivered ticker: landed, incomplete, superseded and kept row counts.

    Two aggregations, both partial-aggregated: complete rows are counted per
    ``(ticker, date)`` key (every key keeps exactly one row), then rolled up
    per ticker next to the landed and incomplete counts.
    """
    complete = complete_condition(keep_nan)
    per_ticker = landed.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count(F.when(~complete, F.lit(1))).alias("incomplete_rows"),
    )
    kept = (
        landed.where(complete)
        .select("ticker", utc_date("bar_time").alias("date"))
        .distinct()
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    return (
        per_ticker.join(kept, per_ticker["ticker"].eqNullSafe(kept["ticker"]), "left")
        .select(
            per_ticker["ticker"],
            "landed_rows",
            "incomplete_rows",
            (
                F.col("landed_rows")
                - F.col("incomplete_rows")
                - F.coalesce(F.col("kept_rows"), F.lit(0))
            ).alias("superseded_rows"),
            F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
        )
    )
