"""Dashboard and report aggregations over the gold layer.

Every function takes a gold ``DataFrame`` (already filtered where the report
is a filtered one) and returns a small result ``DataFrame``.  Aggregations
are ordinary ``groupBy().agg()`` with built-in functions, so Spark combines
partial results map-side before any shuffle; top-k reports keep ``orderBy``
next to ``limit`` so they plan as a bounded ``TakeOrderedAndProject``.
Every sort ends with the row key, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import pct, round_half_up
from marketlens.schemas import GOLD_COLUMNS, REPORT_COLUMNS

DEFAULT_TOP_N = 15
PREVIEW_ROWS = 5000


def filter_gold(gold: DataFrame, ticker: str | None = None, sector: str | None = None) -> DataFrame:
    """Exact-equality filters on ticker and sector, ANDed; ``None`` means all.

    Filters apply after indicators are computed, so they never change an
    indicator value; on stored gold they reach the Parquet scan.
    """
    out = gold
    if ticker is not None:
        out = out.where(F.col("ticker") == F.lit(ticker))
    if sector is not None:
        out = out.where(F.col("sector") == F.lit(sector))
    return out


def distinct_values(gold: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a column without NULL and the empty string."""
    return (
        gold.select(column)
        .where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))
        .distinct()
        .orderBy(column)
    )


def distinct_tickers(gold: DataFrame) -> DataFrame:
    """Sorted distinct tickers, without NULL and the empty string."""
    return distinct_values(gold, "ticker")


def distinct_sectors(gold: DataFrame) -> DataFrame:
    """Sorted distinct sectors, without NULL and the empty string."""
    return distinct_values(gold, "sector")


def overview(gold: DataFrame) -> DataFrame:
    """One row of headline numbers; on no rows, ``rows`` = 0 and NULLs."""
    return gold.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ticker").alias("non_null_ticker_rows"),
        pct(F.avg("daily_return")).alias("avg_daily_return_pct"),
        pct(F.stddev_samp("daily_return")).alias("daily_return_std_pct"),
        pct(F.avg("volatility_20")).alias("avg_volatility_pct"),
    )


def date_span(gold: DataFrame) -> DataFrame:
    """One row: earliest and latest date (NULLs when there are no rows)."""
    return gold.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def top_volatile(gold: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Tickers by mean volatility in percent, most volatile first."""
    return (
        gold.groupBy("ticker")
        .agg(
            pct(F.avg("volatility_20")).alias("avg_volatility_pct"),
            pct(F.avg("daily_return")).alias("avg_return_pct"),
            F.count(F.lit(1)).alias("observations"),
        )
        .orderBy(F.col("avg_volatility_pct").desc_nulls_last(), F.col("ticker").asc())
        .limit(top_n)
    )


def sector_performance(gold: DataFrame, limit: int = 100) -> DataFrame:
    """Per sector (NULL is a group): mean return, volatility and open-to-close change."""
    return (
        gold.groupBy("sector")
        .agg(
            pct(F.avg("daily_return")).alias("avg_return_pct"),
            pct(F.avg("volatility_20")).alias("avg_volatility_pct"),
            pct(F.avg("price_change")).alias("avg_price_change_pct"),
            F.count(F.lit(1)).alias("records"),
        )
        .orderBy(F.col("avg_return_pct").desc_nulls_last(), F.col("sector").asc_nulls_first())
        .limit(limit)
    )


def _extreme_rows(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("anomaly_flag") != F.lit("NORMAL")).select(
        "date",
        "ticker",
        "sector",
        pct("daily_return").alias("daily_return_pct"),
        round_half_up("z_score", 2).alias("z_score"),
        "anomaly_flag",
    )


def extreme_moves(gold: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Flagged bars by signed rounded z descending (largest spikes first)."""
    return (
        _extreme_rows(gold)
        .orderBy(F.col("z_score").desc(), F.col("ticker").asc(), F.col("date").asc())
        .limit(5 * top_n)
    )


def extreme_moves_by_magnitude(gold: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Flagged bars by absolute rounded z, so deep crashes are not cut off."""
    return (
        _extreme_rows(gold)
        .orderBy(F.abs("z_score").desc(), F.col("ticker").asc(), F.col("date").asc())
        .limit(5 * top_n)
    )


def sector_volatility(gold: DataFrame) -> DataFrame:
    """Mean volatility per sector as a fraction, most volatile first."""
    return (
        gold.groupBy("sector")
        .agg(F.avg("volatility_20").alias("avg_volatility"))
        .orderBy(F.col("avg_volatility").desc_nulls_last(), F.col("sector").asc_nulls_first())
    )


def _valid_returns(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("sector").isNotNull() & F.col("daily_return").isNotNull())


def sector_avg_return(gold: DataFrame) -> DataFrame:
    """Per non-NULL sector: unrounded mean return and number of returns."""
    return (
        _valid_returns(gold)
        .groupBy("sector")
        .agg(
            F.avg("daily_return").alias("avg_daily_return"),
            F.count(F.lit(1)).alias("records"),
        )
        .orderBy("sector")
    )


def top_sectors(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sectors with the highest mean return, ties by sector."""
    return (
        sector_avg_return(gold)
        .orderBy(F.col("avg_daily_return").desc(), F.col("sector").asc())
        .limit(n)
    )


def bottom_sectors(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sectors with the lowest mean return, ties by sector."""
    return (
        sector_avg_return(gold)
        .orderBy(F.col("avg_daily_return").asc(), F.col("sector").asc())
        .limit(n)
    )


def ticker_avg_return(gold: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tickers with the highest mean return."""
    return (
        gold.where(F.col("daily_return").isNotNull())
        .groupBy("ticker")
        .agg(
            F.avg("daily_return").alias("avg_daily_return"),
            F.count(F.lit(1)).alias("records"),
        )
        .orderBy(F.col("avg_daily_return").desc(), F.col("ticker").asc())
        .limit(n)
    )


def anomaly_counts(gold: DataFrame) -> DataFrame:
    """Rows per non-NULL anomaly flag, largest count first."""
    return (
        gold.where(F.col("anomaly_flag").isNotNull())
        .groupBy("anomaly_flag")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("records").desc(), F.col("anomaly_flag").asc())
    )


def anomaly_counts_by_sector(gold: DataFrame) -> DataFrame:
    """Rows per (sector, anomaly flag); the NULL sector is one group."""
    return (
        gold.groupBy("sector", "anomaly_flag")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("sector").asc_nulls_first(), "anomaly_flag")
    )


def top_zscores(gold: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the highest z-score, whatever their flag."""
    return (
        gold.where(F.col("z_score").isNotNull())
        .select("z_score", "date", "ticker", "sector", "daily_return", "anomaly_flag")
        .orderBy(F.col("z_score").desc(), F.col("ticker").asc(), F.col("date").asc())
        .limit(n)
    )


def valid_row_count(gold: DataFrame) -> DataFrame:
    """One row: the number of rows with both a sector and a return."""
    return _valid_returns(gold).agg(F.count(F.lit(1)).alias("records"))


def sample_per_bucket(
    gold: DataFrame, n: int = 8, bucket: str = "ticker", order_by: str = "date"
) -> DataFrame:
    """The first ``n`` rows of every bucket by ``order_by``, in the report columns.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so a bucket of any size ships at most ``n`` rows
    from each input partition.
    """
    w = Window.partitionBy(bucket).orderBy(F.col(order_by).asc())
    return (
        gold.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= F.lit(n))
        .select(*REPORT_COLUMNS)
    )


def preview(gold: DataFrame, n: int = PREVIEW_ROWS, keys: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """The first ``n`` rows in key order, in the report columns."""
    return gold.select(*REPORT_COLUMNS).orderBy(*keys).limit(n)


def close_totals(bronze: DataFrame) -> DataFrame:
    """Sum of raw close per ticker over non-NULL close (a NaN close makes the sum NaN)."""
    from marketlens.operators.cleaning import close_prices

    return close_prices(bronze).groupBy("ticker").agg(F.sum("close").alias("sum_close"))


def ticker_overview(gold: DataFrame) -> DataFrame:
    """Headline numbers and date span for every ticker at once."""
    return gold.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        pct(F.avg("daily_return")).alias("avg_daily_return_pct"),
        pct(F.stddev_samp("daily_return")).alias("daily_return_std_pct"),
        pct(F.avg("volatility_20")).alias("avg_volatility_pct"),
    )


def latest_bar_per_ticker(gold: DataFrame) -> DataFrame:
    """Each ticker's row with the largest date, even if it stopped trading early."""
    cols = ["sector", "close", "daily_return", "rsi", "volatility_20", "anomaly_flag"]
    latest = gold.groupBy("ticker").agg(
        F.max(F.struct(F.col("date"), *[F.col(c) for c in cols])).alias("_last")
    )
    return latest.select(
        "ticker",
        F.col("_last.sector").alias("sector"),
        F.col("_last.date").alias("date"),
        *[F.col(f"_last.{c}").alias(c) for c in cols[1:]],
    )


def universe_avg_return(gold: DataFrame, universes: DataFrame) -> DataFrame:
    """Mean return and volatility per universe over its members' gold rows.

    Gold is first reduced to one row of sums per ticker, so the membership
    join touches one row per ticker rather than every bar; memberships are
    made distinct so a repeated listing never counts a row twice.
    """
    per_ticker = gold.groupBy("ticker").agg(
        F.sum("daily_return").alias("_ret_sum"),
        F.count("daily_return").alias("_ret_n"),
        F.sum("volatility_20").alias("_vol_sum"),
        F.count("volatility_20").alias("_vol_n"),
    )
    members = universes.select("universe", "ticker").distinct()
    joined = members.join(per_ticker, "ticker", "inner")
    return (
        joined.groupBy("universe")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.sum("_ret_n").alias("records"),
            F.try_divide(F.sum("_ret_sum"), F.sum("_ret_n")).alias("avg_daily_return"),
            F.try_divide(F.sum("_vol_sum"), F.sum("_vol_n")).alias("avg_volatility"),
        )
        .select(
            "universe",
            "tickers",
            F.col("records").cast("long").alias("records"),
            "avg_daily_return",
            "avg_volatility",
        )
        .orderBy("universe")
    )


def report_columns(gold: DataFrame) -> DataFrame:
    """Gold narrowed to the eight report columns."""
    return gold.select(*REPORT_COLUMNS)


def gold_columns(df: DataFrame) -> DataFrame:
    """A DataFrame projected onto gold's 25 columns, in order."""
    return df.select(*GOLD_COLUMNS)


def max_drawdown(gold: DataFrame, price: str = "close") -> DataFrame:
    """Per ticker, the deepest fall of the price from its running peak.

    ``max_drawdown`` is ``min(price / running_peak - 1)`` (0 when the price
    never fell, NULL when the peak is 0 throughout); ``peak_date`` is the
    latest date on which the running peak at the trough was reached, and
    ``trough_date`` the trough's date (the earliest when a depth recurs).  The running peak is a window
    over each ticker's own series, bounded by the calendar, and the trough is
    found with a partial aggregate.
    """
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The peak's date: latest date holding the running maximum price.
    peaked = gold.select("ticker", "date", price).withColumn(
        "_peak", F.max(F.struct(F.col(price), F.col("date"))).over(w)
    )
    drawn = peaked.select(
        "ticker",
        "date",
        F.col("_peak.date").alias("peak_date"),
        F.try_divide(F.col(price), F.col(f"_peak.{price}")) - F.lit(1.0),
    ).toDF("ticker", "date", "peak_date", "drawdown")
    depth = F.struct(F.col("drawdown"), F.col("date"), F.col("peak_date"))
    worst = drawn.groupBy("ticker").agg(
        F.min(F.when(F.col("drawdown").isNotNull(), depth)).alias("_w"),
    )
    return worst.select(
        "ticker",
        F.col("_w.drawdown").alias("max_drawdown"),
        F.col("_w.peak_date").alias("peak_date"),
        F.col("_w.date").alias("trough_date"),
    )


def sector_rotation(gold: DataFrame) -> DataFrame:
    """Month-by-month sector ranks by mean daily return, to see leadership change.

    Per calendar month and non-NULL sector: ``avg_daily_return`` over non-NULL
    returns, ``records`` (their number) and ``sector_rank`` (1 = best; equal
    means share a rank).  The rank window holds one month's sectors only.
    """
    monthly = (
        gold.where(F.col("sector").isNotNull() & F.col("daily_return").isNotNull())
        .withColumn("month", F.trunc("date", "month"))
        .groupBy("month", "sector")
        .agg(F.avg("daily_return").alias("avg_daily_return"), F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("month").orderBy(F.col("avg_daily_return").desc())
    return monthly.withColumn("sector_rank", F.rank().over(w)).select(
        "month", "sector", "avg_daily_return", "records", "sector_rank"
    )


def gap_report(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading days each ticker misses between its first and last bar.

    ``calendar`` holds one row per trading ``date``.  Each calendar date gets
    its position in the calendar; a ticker's expected bars are the positions
    from its first to its last date, so ``missing_days`` = expected - bars,
    computed with equi-joins only.  The calendar is bounded by the number of
    trading days, so numbering it in one window is safe.
    """
    numbered = calendar.select("date").distinct().withColumn(
        "_pos", F.row_number().over(Window.orderBy("date"))
    )
    spans = gold.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("bars")
    )
    first = numbered.select(F.col("date").alias("first_date"), F.col("_pos").alias("_p0"))
    last = numbered.select(F.col("date").alias("last_date"), F.col("_pos").alias("_p1"))
    joined = spans.join(first, "first_date", "left").join(last, "last_date", "left")
    return joined.select(
        "ticker",
        "first_date",
        "last_date",
        "bars",
        (F.col("_p1") - F.col("_p0") + F.lit(1)).cast("long").alias("expected_days"),
        (F.col("_p1") - F.col("_p0") + F.lit(1) - F.col("bars")).cast("long").alias("missing_days"),
    )


def sector_index_series(gold: DataFrame, base: float = 100.0) -> DataFrame:
    """An equal-weighted daily return index per sector.

    Per non-NULL sector and date: ``constituents`` (tickers with a return that
    day), ``avg_daily_return`` (their mean return) and ``index_level`` =
    ``base`` times the running product of ``1 + avg_daily_return``.  The
    running product is a window over one sector's dates, which the calendar
    bounds; the daily means are a partial aggregate first.
    """
    daily = (
        gold.where(F.col("sector").isNotNull() & F.col("daily_return").isNotNull())
        .groupBy("sector", "date")
        .agg(F.count(F.lit(1)).alias("constituents"), F.avg("daily_return").alias("avg_daily_return"))
    )
    w = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(
        "index_level", F.lit(base) * F.product(F.lit(1.0) + F.col("avg_daily_return")).over(w)
    ).select("sector", "date", "constituents", "avg_daily_return", "index_level")
