"""What the gold signals were worth: price moves after them, and trades on them.

The signals are the anomaly flags and the RSI levels of the dashboard, with RSI
rounded to two places as shown there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import round_half_up, safe_div

OVERBOUGHT = 70.0
OVERSOLD = 30.0


def _conditions() -> dict[str, Column]:
    rsi = round_half_up("rsi", 2)
    return {
        "ANY": F.lit(True),
        "SPIKE": F.col("anomaly_flag") == "SPIKE",
        "CRASH": F.col("anomaly_flag") == "CRASH",
        "OVERBOUGHT": rsi > OVERBOUGHT,
        "OVERSOLD": rsi < OVERSOLD,
    }


def signal_event_study(gold: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Per signal and horizon: events, mean forward return and the share above 0.

    The forward return compares a ticker's close with its close ``horizon`` rows
    later.  ``ANY`` stands for all rows.  All figures come from one aggregate in one
    pass, so every signal has its rows, with 0 events where there were none.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    close = F.col("close")
    rows = gold.select(
        *[condition.alias(name) for name, condition in _conditions().items()],
        *[safe_div(F.lead("close", h).over(series) - close, close).alias(f"after_{h}") for h in horizons],
    )
    figures = []
    for name in _conditions():
        for h in horizons:
            forward = F.when(F.col(name), F.col(f"after_{h}"))
            figures.append(
                F.struct(
                    F.lit(name).alias("signal"),
                    F.lit(h).alias("horizon"),
                    F.count(forward).alias("events"),
                    F.avg(forward).alias("mean_return"),
                    F.avg((forward > 0).cast("double")).alias("positive_share"),
                )
            )
    return rows.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def rsi_trades(gold: DataFrame) -> DataFrame:
    """Trades per ticker: buy at the close of an oversold bar, sell at that of an overbought one.

    Without a position, an oversold bar buys; with one, an overbought bar sells;
    nothing else changes it.  So a trade opens where the signal turns to oversold
    and closes where it turns back.  An open trade has no exit.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    signal = F.when(_conditions()["OVERSOLD"], "buy").when(_conditions()["OVERBOUGHT"], "sell")
    bars = gold.select("ticker", "date", "close", signal.alias("_signal"), F.row_number().over(series).alias("_bar"))
    turns = (
        bars.where(F.col("_signal").isNotNull())
        .withColumn("_before", F.lag("_signal").over(series))
        .where(~F.col("_signal").eqNullSafe(F.col("_before")))
    )
    trades = turns.select(
        "_signal",
        "ticker",
        F.col("date").alias("entry_date"),
        F.col("close").alias("entry_price"),
        F.lead("date").over(series).alias("exit_date"),
        F.lead("close").over(series).alias("exit_price"),
        (F.lead("_bar").over(series) - F.col("_bar")).cast("long").alias("bars_held"),
    )
    gain = safe_div(F.col("exit_price") - F.col("entry_price"), F.col("entry_price"))
    return trades.where(F.col("_signal") == "buy").drop("_signal").withColumn("trade_return", gain)
