"""Intraday strength of every price against an index: an as-of join by minute.

The index bars of one minute, at most 60, travel together with the last one before
them.  Every bar meets the entry of its own minute in an ordinary equality join and
picks the latest index bar up to its time.  So neither the index nor a whole day has
to fit in one task, and no bar meets index bars of other minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import safe_div, utc_date, utc_minute
from marketlens.operators.cleaning import complete_condition, earliest_delivery


def index_by_minute(index: DataFrame) -> DataFrame:
    """``minute`` and ``levels``: the index bars that bars of this minute can look back to.

    ``levels`` holds the minute's own ``(index_time, index_close)`` and the latest earlier
    one of the same UTC date.  Minutes without an index bar repeat the latest one, up to
    the end of the day.
    """
    own = index.groupBy(utc_minute("bar_time").alias("first")).agg(
        F.collect_list(F.struct(F.col("bar_time").alias("index_time"), F.col("close").alias("index_close"))).alias("own")
    )
    day = Window.partitionBy(utc_date("first")).orderBy("first")
    minute = F.expr("INTERVAL 1 minute")
    end_of_day = F.timestamp_micros((F.unix_date(utc_date("first")) + 1).cast("long") * 86_400_000_000)
    spans = own.select(
        "first",
        "own",
        F.array_compact(F.array(F.lag(F.array_max("own")).over(day))).alias("before"),
        F.coalesce(F.lead("first").over(day), end_of_day).alias("until"),
    )
    return spans.select(
        F.explode(F.sequence("first", F.col("until") - minute, minute)).alias("minute"), "first", "own", "before"
    ).select(
        "minute",
        F.when(F.col("minute") == F.col("first"), F.concat("own", "before"))
        .otherwise(F.array(F.array_max("own")))
        .alias("levels"),
    )


def index_relative_strength(seconds: DataFrame, index_ticker: str) -> DataFrame:
    """Every bar's close next to the index level at that moment.

    Of usable rows with equal ticker and time the earliest delivery counts.  A bar gets
    the index's latest bar of the same UTC date that is not after it, the same second
    included; without one, the index columns are NULL.  ``relative_strength`` is
    ``close / index_close``, NULL when that is 0.  The index itself has no rows.
    """
    usable = seconds.where(complete_condition(keep_nan=False))
    bars = earliest_delivery(usable, ["ticker", "bar_time"], values=["close"]).select("ticker", "bar_time", "close")
    index = index_by_minute(bars.where(F.col("ticker") == F.lit(index_ticker)))
    members = bars.where(F.col("ticker") != F.lit(index_ticker)).withColumn("minute", utc_minute("bar_time"))
    latest = F.array_max(F.filter("levels", lambda level: level["index_time"] <= F.col("bar_time")))
    return (
        members.join(index, "minute", "left")
        .withColumn("_level", latest)
        .select(
            "ticker",
            "bar_time",
            "close",
            F.col("_level.index_time").alias("index_time"),
            F.col("_level.index_close").alias("index_close"),
            safe_div(F.col("close"), F.col("_level.index_close")).alias("relative_strength"),
        )
    )
