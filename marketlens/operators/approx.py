"""Approximate statistics with stated error bounds.

Both use Spark's mergeable sketches, so partial sketches are built map-side
and merged after the shuffle; a group holding a third of all rows costs one
sketch, not one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import utc_date

DEFAULT_QUANTILES = (0.01, 0.05, 0.50, 0.95, 0.99)
# percentile_approx guarantees a rank error of at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def approx_return_percentiles(
    gold: DataFrame,
    group_col: str = "sector",
    quantiles: tuple[float, ...] = DEFAULT_QUANTILES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: exact return count and approximate return percentiles.

    Every reported value is one of the group's returns, and its rank is
    within ``n / accuracy`` of the target rank.
    """
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    qs = F.percentile_approx(
        "daily_return", F.array(*[F.lit(q) for q in quantiles]), accuracy
    ).alias("_q")
    return (
        gold.where(F.col("daily_return").isNotNull())
        .groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("records"), qs)
        .select(group_col, "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def approx_distinct_tickers_per_day(
    seconds: DataFrame, relative_sd: float = 0.01, time_col: str = "bar_time"
) -> DataFrame:
    """Per UTC date: approximate distinct tickers (HyperLogLog++) and exact rows."""
    return (
        seconds.withColumn("date", utc_date(time_col))
        .groupBy("date")
        .agg(
            F.approx_count_distinct("ticker", rsd=relative_sd).alias("approx_tickers"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
