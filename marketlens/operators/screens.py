"""Screens on the latest-date snapshot of the (filtered) gold table.

"Latest" is one date for the whole filtered table: a ticker without a bar
that day is absent.  The maximum stays inside the plan as a one-row
aggregate joined back with a left-semi join; a single row is always safe to
broadcast.  Screens test rounded values, so an RSI of 70.004 is not above 70.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import pct, round_half_up
from marketlens.operators.reports import DEFAULT_TOP_N


def latest_snapshot(gold: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows on the single largest date; empty input gives no rows."""
    latest = gold.agg(F.max(date_col).alias("_latest"))
    return gold.join(F.broadcast(latest), F.col(date_col) == F.col("_latest"), "left_semi").select(
        *gold.columns
    )


def _rsi_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "ticker",
        "sector",
        round_half_up("rsi", 2).alias("rsi"),
        pct("daily_return").alias("daily_return_pct"),
    )


def overbought(snapshot: DataFrame, top_n: int = DEFAULT_TOP_N, level: float = 70.0) -> DataFrame:
    """Snapshot tickers whose rounded RSI is above ``level``, highest first."""
    return (
        _rsi_rows(snapshot)
        .where(F.col("rsi") > F.lit(level))
        .orderBy(F.col("rsi").desc(), F.col("ticker").asc())
        .limit(top_n)
    )


def oversold(snapshot: DataFrame, top_n: int = DEFAULT_TOP_N, level: float = 30.0) -> DataFrame:
    """Snapshot tickers whose rounded RSI is below ``level``, lowest first."""
    return (
        _rsi_rows(snapshot)
        .where(F.col("rsi") < F.lit(level))
        .orderBy(F.col("rsi").asc(), F.col("ticker").asc())
        .limit(top_n)
    )


def consistent_performers(
    snapshot: DataFrame, top_n: int = DEFAULT_TOP_N, max_volatility_pct: float = 2.5
) -> DataFrame:
    """Low-volatility, positive-return tickers, best return first."""
    return (
        snapshot.groupBy("ticker", "sector")
        .agg(
            pct(F.avg("volatility_20")).alias("volatility_pct"),
            pct(F.avg("daily_return")).alias("daily_return_pct"),
        )
        .where(
            (F.col("volatility_pct") < F.lit(max_volatility_pct))
            & (F.col("daily_return_pct") > F.lit(0.0))
        )
        .orderBy(
            F.col("daily_return_pct").desc(),
            F.col("volatility_pct").asc(),
            F.col("ticker").asc(),
        )
        .limit(top_n)
    )
