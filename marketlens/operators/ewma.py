"""Exponentially weighted volatility over series of any length.

``variance = decay * variance before + (1 - decay) * return ** 2`` looks like a loop over
a whole series, but it is a sum of weighted squares.  A series is cut into blocks of
time.  Inside a block, a running sum gives what the block itself adds; what is left of
the variance before it shrinks by ``decay`` per return.  Only one row per block, its own
sum and number of returns, has to be chained to pass the variance on.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import safe_div

_CHAIN = "ticker string, _block long, _carry double, _started boolean"


def block_minutes(decay: float) -> int:
    """Minutes in a block: weights inside it stay below e ** 300, far from overflow."""
    return max(1, int(300 / -math.log(decay)))


def _chained(decay: float):
    """The variance before each block of one ticker, from the blocks' sums, and whether it had started by then."""

    def run(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("_block")
        carry, before, started = None, [], []
        for own, count, first in zip(blocks["_own"], blocks["_count"], blocks["_first"]):
            started.append(carry is not None)
            if carry is None and count:
                carry = first**2  # the variance starts at the first squared return
            before.append(carry)
            if count:
                carry = carry * decay ** int(count) + own
        chained = blocks[["ticker", "_block"]].copy()
        return chained.assign(_carry=pd.Series(before, blocks.index, "float64"), _started=started)

    return run


def ewma_volatility(bars: DataFrame, decay: float = 0.94, block: int | None = None) -> DataFrame:
    """``ticker, minute, close, bar_return`` and ``ewma_volatility`` for every minute bar.

    ``bar_return`` is the change since the ticker's previous bar, across sessions.  The
    variance starts at the square of the first return that is not NULL; a NULL one leaves
    it as it is.  ``block`` is the length of a block in minutes; the result does not depend
    on it.  ``bars`` is read more than once; pass a stored DataFrame.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    width = min(block or block_minutes(decay), block_minutes(decay))
    rows = bars.select("ticker", "minute", "close", F.floor(F.unix_seconds("minute") / (60 * width)).alias("_block"))
    # The close before each block's first bar, from one row per block.
    last = rows.groupBy("ticker", "_block").agg(F.max_by("close", "minute").alias("_last"))
    before = last.withColumn("_before", F.lag("_last").over(Window.partitionBy("ticker").orderBy("_block"))).drop("_last")
    inside = Window.partitionBy("ticker", "_block").orderBy("minute")
    first_row = F.row_number().over(inside) == 1
    previous = F.when(first_row, F.col("_before")).otherwise(F.lag("close").over(inside))
    rows = rows.join(before, ["ticker", "_block"]).withColumn("_previous", previous)
    rows = rows.withColumn("bar_return", safe_div(F.col("close") - F.col("_previous"), F.col("_previous")))

    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_count", F.count("bar_return").over(so_far))
    weighted = F.col("bar_return") ** 2 * F.pow(F.lit(1 / decay), F.col("_count"))
    own = (1 - decay) * F.pow(F.lit(decay), F.col("_count")) * F.coalesce(F.sum(weighted).over(so_far), F.lit(0.0))
    rows = rows.withColumn("_own", own)
    sums = rows.groupBy("ticker", "_block").agg(
        F.max_by("_own", "minute").alias("_own"),
        F.max("_count").alias("_count"),
        F.min_by("bar_return", F.when(F.col("bar_return").isNotNull(), F.col("minute"))).alias("_first"),
    )
    carried = sums.groupBy("ticker").applyInPandas(_chained(decay), _CHAIN)
    variance = F.col("_own") + F.pow(F.lit(decay), F.col("_count")) * F.col("_carry")
    started = F.col("_started") | (F.col("_count") > 0)
    return rows.join(carried, ["ticker", "_block"]).select(
        "ticker", "minute", "close", "bar_return", F.when(started, F.sqrt(variance)).alias("ewma_volatility")
    )
