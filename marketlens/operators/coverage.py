"""How many tickers and bars a table covers, from small daily summaries.

A day's summary holds its number of bars and a HyperLogLog sketch of its tickers.
Sketches merge, so weeks, months and years are built from the stored days alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch size as a power of two; the relative error of a count is about 0.8 %.
SKETCH_BITS = 14


def daily_summaries(bars: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``date``, ``bars`` and ``tickers``, a sketch of the distinct tickers of that day."""
    return bars.groupBy("date").agg(F.count("*").alias("bars"), F.hll_sketch_agg("ticker", bits).alias("tickers"))


def coverage_by_period(summaries: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``period``, ``period_start``, ``approx_tickers`` and ``bars`` per day, week (from Monday), month and year."""
    starts = {period: F.trunc("date", period).cast("date") for period in ("WEEK", "MONTH", "YEAR")} | {"DAY": F.col("date")}
    merged = [
        summaries.groupBy(F.lit(period).alias("period"), start.alias("period_start")).agg(
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("approx_tickers"), F.sum("bars").alias("bars")
        )
        for period, start in starts.items()
    ]
    return reduce(DataFrame.unionByName, merged)
