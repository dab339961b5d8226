"""The dashboard's lists for every sector choice at once.

A gold row belongs to the choice ``All`` and to its sector's own.  Rows are repeated
for their choices inside the scan and aggregated or ranked per choice, so the number
of scans does not grow with the number of sectors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import pct, round_half_up

ALL = "All"


def with_choices(gold: DataFrame) -> DataFrame:
    """``gold`` with a ``choice`` column: every row once for ``All`` and once for its sector, if it has one."""
    own = F.when(F.col("sector") != "", F.col("sector"))
    return gold.withColumn("choice", F.explode(F.array_compact(F.array(F.lit(ALL), own))))


def _list(name: str, rows: DataFrame, value: str | Column, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of every choice in ``order``."""
    position = F.row_number().over(Window.partitionBy("choice").orderBy(*order))
    date = F.col("date") if name == "extreme_moves" else F.lit(None)
    ranked = rows.withColumn("position", position).where(F.col("position") <= limit)
    return ranked.select(
        "choice", F.lit(name).alias("list"), "position", "ticker", date.cast("date").alias("date"), F.col(value).alias("value")
    )


def dashboard_by_sector(gold: DataFrame, top_n: int = 50) -> DataFrame:
    """``choice, list, position, ticker, date, value`` for every list of every sector choice.

    The five ranked lists have the rows, order and limits of the single reports with
    that sector filter; ``value`` is the number they rank by, or the return for consistent
    performers.  Three one-row lists hold the headline percentages, 0 where undefined.
    """
    chosen = with_choices(gold)
    ticker = F.col("ticker").asc()
    volatile = chosen.groupBy("choice", "ticker").agg(pct(F.avg("volatility_20")).alias("avg_volatility_pct"))
    extreme = chosen.where(F.col("anomaly_flag") != "NORMAL").withColumn("z_score", round_half_up("z_score", 2))
    latest = chosen.groupBy("choice").agg(F.max("date").alias("date"))
    snapshot = chosen.join(latest, ["choice", "date"]).withColumn("rsi", round_half_up("rsi", 2))
    steady = (
        snapshot.groupBy("choice", "ticker", "sector")
        .agg(pct(F.avg("volatility_20")).alias("volatility_pct"), pct(F.avg("daily_return")).alias("daily_return_pct"))
        .where("volatility_pct < 2.5 and daily_return_pct > 0")
    )
    by_return = [F.col("daily_return_pct").desc(), F.col("volatility_pct").asc(), ticker]
    lists = [
        _list("top_volatile", volatile, "avg_volatility_pct", [F.col("avg_volatility_pct").desc_nulls_last(), ticker], top_n),
        _list("extreme_moves", extreme, "z_score", [F.col("z_score").desc(), ticker, F.col("date").asc()], 5 * top_n),
        _list("overbought", snapshot.where("rsi > 70"), "rsi", [F.col("rsi").desc(), ticker], top_n),
        _list("oversold", snapshot.where("rsi < 30"), "rsi", [F.col("rsi").asc(), ticker], top_n),
        _list("consistent_performers", steady, "daily_return_pct", by_return, top_n),
        _headline(chosen),
    ]
    return reduce(DataFrame.unionByName, lists)


def _headline(chosen: DataFrame) -> DataFrame:
    numbers = {
        "avg_daily_return_pct": F.avg("daily_return"),
        "daily_return_std_pct": F.stddev_samp("daily_return"),
        "avg_volatility_pct": F.avg("volatility_20"),
    }
    rows = chosen.groupBy("choice").agg(*(F.coalesce(pct(value), F.lit(0.0)).alias(name) for name, value in numbers.items()))
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("list"), F.col(name).alias("value")) for name in numbers)))
    return rows.select("choice", pairs.alias("_pair")).select(
        "choice",
        "_pair.list",
        F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("ticker"),
        F.lit(None).cast("date").alias("date"),
        "_pair.value",
    )
