"""Gold indicators over per-instrument price series.

For each series (rows of one ticker in time order) with frames of ``N``
preceding rows plus the current row (``rowsBetween(-N, 0)``, so ``N + 1``
rows, with no warm-up period):

* ``prev_close``: previous row's close; ``daily_return`` = simple return;
* ``sma_<N>``: mean close over the SMA frame;
* ``price_change`` = (close - open) / open; ``daily_range`` = (high - low) / close;
* ``gain`` / ``loss``: the rise / fall since the previous close, else 0
  (0 on the first row); ``avg_gain`` / ``avg_loss`` are their simple means
  over the RSI frame; ``rs`` = avg_gain / avg_loss; ``rsi`` = 100 - 100 / (1 + rs);
* ``volatility_<N>``: sample standard deviation of returns over the
  volatility frame; ``mean_return`` / ``std_return``: mean and sample
  deviation of returns over the z-score frame;
* ``z_score`` = (return - mean_return) / std_return and ``anomaly_flag``:
  ``SPIKE`` above the threshold, ``CRASH`` below its negative, else ``NORMAL``.

A zero divisor, a NULL operand, a mean of no values or a deviation of fewer
than two values gives NULL.

Every window shares one partitioning and ordering, so Spark plans a single
exchange and sort for the whole set.  :func:`add_indicators` partitions by the
series key and suits series whose length is bounded by the calendar (daily or
weekly bars).  :func:`add_indicators_blocked` splits arbitrarily long series
(intraday bars, a hot index) into fixed-size row blocks with a halo of
preceding rows, so no series has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import safe_div


@dataclass(frozen=True)
class Periods:
    """Frame sizes: each frame is the current row plus ``N`` preceding rows."""

    sma: int = 20
    rsi: int = 14
    volatility: int = 20
    zscore: int = 20
    threshold: float = 2.0

    @property
    def halo(self) -> int:
        """Preceding rows a row's indicators can depend on (one more for the lag)."""
        return max(self.sma, self.rsi + 1, self.volatility + 1, self.zscore + 1)

    @property
    def sma_column(self) -> str:
        return f"sma_{self.sma}"

    @property
    def volatility_column(self) -> str:
        return f"volatility_{self.volatility}"


DEFAULT_PERIODS = Periods()


def indicator_columns(periods: Periods = DEFAULT_PERIODS) -> list[str]:
    """Indicator columns in gold order for the given periods."""
    return [
        "prev_close",
        "daily_return",
        periods.sma_column,
        "price_change",
        "gain",
        "loss",
        "avg_gain",
        "avg_loss",
        "rs",
        "rsi",
        periods.volatility_column,
        "daily_range",
        "mean_return",
        "std_return",
        "z_score",
        "anomaly_flag",
    ]


def anomaly_flag(z: Column, threshold: float = 2.0) -> Column:
    """``SPIKE`` when z > threshold, ``CRASH`` when z < -threshold, else ``NORMAL``."""
    return (
        F.when(z > F.lit(threshold), F.lit("SPIKE"))
        .when(z < F.lit(-threshold), F.lit("CRASH"))
        .otherwise(F.lit("NORMAL"))
    )


def add_indicators(
    df: DataFrame,
    partition_by: list[str] | tuple[str, ...] = ("ticker",),
    order_by: str = "date",
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Append the indicator columns to price rows (see module docstring).

    ``df`` needs ``open``, ``high``, ``low`` and ``close``; its columns are
    kept in front, indicators follow in gold order.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by)

    def frame(n: int) -> Window:
        return w.rowsBetween(-n, Window.currentRow)

    base = df.columns
    close, prev = F.col("close"), F.col("prev_close")
    step = df.withColumn("prev_close", F.lag("close").over(w))
    delta = close - prev
    step = step.withColumns(
        {
            "daily_return": safe_div(delta, prev),
            "gain": F.when(delta > 0, delta).otherwise(F.lit(0.0)),
            "loss": F.when(delta < 0, -delta).otherwise(F.lit(0.0)),
        }
    )
    ret = F.col("daily_return")
    volatility = F.stddev_samp(ret).over(frame(periods.volatility))
    rolling = {
        periods.sma_column: F.avg(close).over(frame(periods.sma)),
        "avg_gain": F.avg("gain").over(frame(periods.rsi)),
        "avg_loss": F.avg("loss").over(frame(periods.rsi)),
        periods.volatility_column: volatility,
        "mean_return": F.avg(ret).over(frame(periods.zscore)),
    }
    if periods.zscore != periods.volatility:
        rolling["std_return"] = F.stddev_samp(ret).over(frame(periods.zscore))
    step = step.withColumns(rolling)
    if periods.zscore == periods.volatility:
        step = step.withColumn("std_return", F.col(periods.volatility_column))
    rs = safe_div(F.col("avg_gain"), F.col("avg_loss"))
    z = safe_div(ret - F.col("mean_return"), F.col("std_return"))
    step = step.withColumns(
        {
            "price_change": safe_div(close - F.col("open"), F.col("open")),
            "daily_range": safe_div(F.col("high") - F.col("low"), close),
            "rs": rs,
        }
    ).withColumns(
        {
            "rsi": F.lit(100.0) - safe_div(F.lit(100.0), F.lit(1.0) + F.col("rs")),
            "z_score": z,
        }
    )
    step = step.withColumn("anomaly_flag", anomaly_flag(F.col("z_score"), periods.threshold))
    return step.select(*base, *indicator_columns(periods))


def add_indicators_blocked(
    df: DataFrame,
    key: str = "ticker",
    order_by: str = "minute",
    chunk: Column | None = None,
    periods: Periods = DEFAULT_PERIODS,
    block_rows: int = 50_000,
) -> DataFrame:
    """:func:`add_indicators` for series of any length and skew.

    1. Rows are numbered per series: ``chunk`` (by default the UTC day of
       ``order_by``) cuts each series into calendar pieces whose sizes are
       bounded by the bar interval; piece sizes are counted, turned into
       offsets with a running sum over the small per-piece table, and each row
       gets ``offset + row_number`` within its piece.
    2. The global row number splits every series into blocks of
       ``block_rows`` rows.  The last ``periods.halo`` rows of each block are
       copied into the next block as context rows.
    3. Indicators run per ``(key, block)``; context rows are dropped.

    Work per task is bounded by ``block_rows + halo`` whatever the length of
    one series, and the result equals :func:`add_indicators`.
    ``order_by`` must be unique within a series.  ``df`` is read twice (for
    the piece sizes and for the rows); pass a stored or checkpointed
    DataFrame when computing it is expensive.
    """
    halo = periods.halo
    if block_rows <= halo:
        raise ValueError("block_rows must exceed the halo of preceding rows")
    if chunk is None:
        from marketlens.functions import utc_date

        chunk = utc_date(order_by)
    pieces = df.withColumn("_chunk", chunk)
    counts = pieces.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(key)
                .orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    offsets = offsets.withColumnRenamed(key, "_key").withColumnRenamed("_chunk", "_piece")
    on = pieces[key].eqNullSafe(offsets["_key"]) & (pieces["_chunk"] == offsets["_piece"])
    numbered = pieces.join(offsets, on).drop("_key", "_piece").withColumn(
        "_idx",
        F.col("_offset")
        + F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(order_by))
        - F.lit(1),
    )
    block = F.floor(F.col("_idx") / F.lit(block_rows))
    in_tail = F.pmod(F.col("_idx"), F.lit(block_rows)) >= F.lit(block_rows - halo)
    spread = numbered.withColumn("_home", block).withColumn(
        "_block",
        F.explode(
            F.when(in_tail, F.array(F.col("_home"), F.col("_home") + 1)).otherwise(
                F.array(F.col("_home"))
            )
        ),
    )
    base = [c for c in df.columns]
    computed = add_indicators(
        spread.select(*base, "_idx", "_home", "_block"),
        partition_by=(key, "_block"),
        order_by="_idx",
        periods=periods,
    )
    return computed.where(F.col("_home") == F.col("_block")).select(
        *base, *indicator_columns(periods)
    )


def gold_from_silver(silver: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Silver's nine columns followed by the indicators, per ticker by date."""
    return add_indicators(silver, ("ticker",), "date", periods)


# ---- single indicators ----------------------------------------------------
#
# Each adds one indicator group on its own, with the same rules as the full
# set.  Chained, they give the same values as :func:`add_indicators`; the full
# set is preferred for gold because it plans all frames in one window pass.


def _series(partition_by, order_by) -> Window:
    return Window.partitionBy(*partition_by).orderBy(order_by)


def add_returns(
    df: DataFrame, price: str = "close", partition_by=("ticker",), order_by: str = "date"
) -> DataFrame:
    """``prev_close`` (previous row's price) and the simple ``daily_return``."""
    w = _series(partition_by, order_by)
    out = df.withColumn("prev_close", F.lag(price).over(w))
    return out.withColumn("daily_return", safe_div(F.col(price) - F.col("prev_close"), F.col("prev_close")))


def add_sma(
    df: DataFrame, period: int = 20, price: str = "close", partition_by=("ticker",), order_by: str = "date"
) -> DataFrame:
    """``sma_<period>``: mean price over the current row and ``period`` preceding rows."""
    w = _series(partition_by, order_by).rowsBetween(-period, Window.currentRow)
    return df.withColumn(f"sma_{period}", F.avg(price).over(w))


def add_rsi(
    df: DataFrame, period: int = 14, price: str = "close", partition_by=("ticker",), order_by: str = "date"
) -> DataFrame:
    """``close_delta``, ``gain``, ``loss``, ``avg_gain``, ``avg_loss``, ``rs`` and ``rsi``.

    Averages are simple means over the current row and ``period`` preceding
    rows; the first row counts as zero gain and zero loss.  With no loss in
    the frame ``rs`` and ``rsi`` are NULL.
    """
    w = _series(partition_by, order_by)
    frame = w.rowsBetween(-period, Window.currentRow)
    out = df.withColumn("close_delta", F.col(price) - F.lag(price).over(w))
    delta = F.col("close_delta")
    out = out.withColumns(
        {
            "gain": F.when(delta > 0, delta).otherwise(F.lit(0.0)),
            "loss": F.when(delta < 0, -delta).otherwise(F.lit(0.0)),
        }
    )
    out = out.withColumns({"avg_gain": F.avg("gain").over(frame), "avg_loss": F.avg("loss").over(frame)})
    out = out.withColumn("rs", safe_div(F.col("avg_gain"), F.col("avg_loss")))
    return out.withColumn("rsi", F.lit(100.0) - safe_div(F.lit(100.0), F.lit(1.0) + F.col("rs")))


def add_volatility(
    df: DataFrame, period: int = 20, returns: str = "daily_return", partition_by=("ticker",), order_by: str = "date"
) -> DataFrame:
    """``volatility_<period>``: sample deviation of returns over the frame (not annualised)."""
    w = _series(partition_by, order_by).rowsBetween(-period, Window.currentRow)
    return df.withColumn(f"volatility_{period}", F.stddev_samp(returns).over(w))


def add_zscore(
    df: DataFrame,
    period: int = 20,
    threshold: float = 2.0,
    returns: str = "daily_return",
    partition_by=("ticker",),
    order_by: str = "date",
) -> DataFrame:
    """``mean_return``, ``std_return``, ``z_score`` and ``anomaly_flag``."""
    w = _series(partition_by, order_by).rowsBetween(-period, Window.currentRow)
    out = df.withColumns(
        {"mean_return": F.avg(returns).over(w), "std_return": F.stddev_samp(returns).over(w)}
    )
    out = out.withColumn("z_score", safe_div(F.col(returns) - F.col("mean_return"), F.col("std_return")))
    return out.withColumn("anomaly_flag", anomaly_flag(F.col("z_score"), threshold))


def add_price_features(df: DataFrame) -> DataFrame:
    """``daily_range`` = (high - low) / close and ``price_change`` = (close - open) / open."""
    return df.withColumns(
        {
            "daily_range": safe_div(F.col("high") - F.col("low"), F.col("close")),
            "price_change": safe_div(F.col("close") - F.col("open"), F.col("open")),
        }
    )


def rolling_beta(
    returns: DataFrame,
    index_ticker: str,
    period: int = 59,
    partition_by=("ticker",),
    order_by: str = "date",
) -> DataFrame:
    """Each ticker's rolling beta of ``daily_return`` against one index's return.

    Rows are matched to the index on ``order_by``; over the current and
    ``period`` preceding matched rows, ``beta_<period + 1>`` =
    cov_samp(r, r_index) / var_samp(r_index), using rows where both returns
    are present, and NULL with fewer than two such rows or a flat index.
    The index series has one row per date, a calendar-bounded dimension,
    which Spark broadcasts when it measures it as small.  The index itself is not scored.
    ``returns`` is read twice; pass a stored or checkpointed DataFrame when
    computing it is expensive.
    """
    index = returns.where(F.col("ticker") == F.lit(index_ticker)).select(
        F.col(order_by), F.col("daily_return").alias("index_return")
    )
    members = returns.where(F.col("ticker") != F.lit(index_ticker)).select(
        *partition_by, order_by, "daily_return"
    )
    matched = members.join(index, order_by)
    both = F.col("daily_return").isNotNull() & F.col("index_return").isNotNull()
    r = F.when(both, F.col("daily_return"))
    ri = F.when(both, F.col("index_return"))
    w = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(-period, Window.currentRow)
    beta = safe_div(F.covar_samp(r, ri).over(w), F.var_samp(ri).over(w))
    return matched.select(*partition_by, order_by, "daily_return", "index_return", beta.alias(f"beta_{period + 1}"))
