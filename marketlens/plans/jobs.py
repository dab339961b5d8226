"""Jobs over a folder of landed tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
Parquet tables (``bars_daily``, ``bars_1s``, ``quotes_wide``, ``sector_map``,
``universes``), and returns a ``DataFrame``.  Report jobs compute gold inside
the same plan; jobs whose purpose is to store layers write them under a fresh
folder in the session's checkpoint directory and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import approx, correlation, coverage, ewma, history, reports, resample, screens, signals
from marketlens.operators.choices import dashboard_by_sector as _by_sector
from marketlens.operators.cleaning import attach_sector, silver_drop_counts as _drop_counts
from marketlens.operators.cleaning import silver_from_landed
from marketlens.operators.indicators import (
    DEFAULT_PERIODS,
    Periods,
    add_indicators_blocked,
    add_returns,
    gold_from_silver,
    rolling_beta,
)
from marketlens.operators.index_strength import index_relative_strength as _relative_strength
from marketlens.operators.joint_moves import joint_moves
from marketlens.operators.spanning_tree import correlation_tree as _tree
from marketlens.plans import bundles, forecast, layers
from marketlens.plans.adhoc import adhoc_query as _adhoc
from marketlens.plans.incremental import merge_latest
from marketlens.schemas import GOLD_COLUMNS, LANDED_COLUMNS, SILVER_COLUMNS
from marketlens.sources import landed
from marketlens.sources.layers import scan_report_columns as _scan, scratch_dir, write_layer

CUSTOM_PERIODS = Periods(sma=50, rsi=9, volatility=10, zscore=10)
# Default parameters of the universe and sector jobs.
DEFAULT_UNIVERSE = "LARGE100"
DEFAULT_SECTOR = "Banking"
# Tickers of the watchlist job.
WATCHLIST = (
    "HITUBABI.BO", "LEZIBEBI.NS", "PACABOBI.NS", "SUDOBUBI.NS",
    "ZOGECABI.NS", "DIJACEBI.NS", "HEKOCIBI.NS", "LAMECOBI.NS",
)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily bars under the landed schema."""
    return landed.read_landed_bars(spark, _path(data_dir, "bars_daily"))


def second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed one-second bars under the landed schema."""
    return landed.read_landed_bars(spark, _path(data_dir, "bars_1s"))


def sector_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker-to-sector dimension."""
    return landed.read_sector_map(spark, _path(data_dir, "sector_map"))


def universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named ticker lists."""
    return landed.read_universes(spark, _path(data_dir, "universes"))


def silver(spark: SparkSession, data_dir: str, keep_nan: bool = False) -> DataFrame:
    """Silver bars computed in the plan from the landed daily bars and the sector map."""
    return silver_from_landed(daily_bars(spark, data_dir), sector_map(spark, data_dir), keep_nan)


def gold(spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Gold rows computed in the plan: silver plus indicators for the given periods."""
    return gold_from_silver(silver(spark, data_dir), periods)


# ---- layers -------------------------------------------------------------


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed daily bars of the history window as bronze, uncleaned."""
    out = scratch_dir(spark, "bronze_landing")
    return layers.land_bronze(spark, _path(data_dir, "bars_daily"), f"{out}/bronze")


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed daily bars into silver and store it."""
    out = scratch_dir(spark, "silver_layer")
    return layers.build_silver(
        spark, daily_bars(spark, data_dir), sector_map(spark, data_dir), f"{out}/silver"
    )


def silver_layer_null_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver that drops only NULL values and keeps NaN, stored."""
    out = scratch_dir(spark, "silver_layer_null_only")
    return layers.build_silver(
        spark, daily_bars(spark, data_dir), sector_map(spark, data_dir), f"{out}/silver", keep_nan=True
    )


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold over silver and store it."""
    out = scratch_dir(spark, "gold_layer")
    return layers.build_gold(spark, silver(spark, data_dir), f"{out}/gold")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold in turn, each stored; returns stored gold."""
    return layers.full_refresh(
        spark, _path(data_dir, "bars_daily"), _path(data_dir, "sector_map"), scratch_dir(spark, "full_refresh")
    )


def full_refresh_null_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full refresh with the cleaning that drops only NULL and keeps NaN; returns stored gold."""
    root = scratch_dir(spark, "full_refresh_null_only")
    return layers.full_refresh(
        spark, _path(data_dir, "bars_daily"), _path(data_dir, "sector_map"), root, keep_nan=True
    )


def watchlist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three layers for a watchlist's bars from 2020 up to 2025 alone; returns stored gold."""
    return layers.full_refresh(
        spark, _path(data_dir, "bars_daily"), _path(data_dir, "sector_map"), scratch_dir(spark, "watchlist_refresh"),
        "2020-01-01", "2025-01-01", tickers=WATCHLIST,
    )


def bronze_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the wide multi-ticker download into long bronze bars and store them."""
    out = scratch_dir(spark, "bronze_from_wide")
    return layers.land_bronze_from_wide(spark, _path(data_dir, "quotes_wide"), f"{out}/bronze")


def gold_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide download through bronze, silver and gold, each stored."""
    return layers.gold_from_wide(
        spark, _path(data_dir, "quotes_wide"), _path(data_dir, "sector_map"), scratch_dir(spark, "gold_from_wide")
    )


def bronze_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed daily bars into a fresh bronze table, latest delivery per key."""
    table = f"{scratch_dir(spark, 'bronze_upsert')}/bronze"
    batch = daily_bars(spark, data_dir).where(F.col("ticker").isNotNull())
    merged = merge_latest(spark, table, batch, ["ticker", "bar_time"], time_col="bar_time")
    return merged.select(*LANDED_COLUMNS)


def close_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of raw close per ticker over landed bars, with sector, stored as a side table."""
    out = f"{scratch_dir(spark, 'close_totals')}/close_totals"
    totals = attach_sector(reports.close_totals(daily_bars(spark, data_dir)), sector_map(spark, data_dir))
    write_layer(totals.select("ticker", "sum_close", "sector"), out)
    return spark.read.parquet(out)


def scan_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store gold, then read it back narrowed to the eight report columns."""
    out = f"{scratch_dir(spark, 'report_scan')}/gold"
    write_layer(gold(spark, data_dir), out)
    return _scan(spark, out)


def detailed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store gold, then run the detailed report over the stored table."""
    out = f"{scratch_dir(spark, 'detailed_report')}/gold"
    write_layer(gold(spark, data_dir), out)
    return bundles.detailed_report(spark.read.parquet(out))


def main_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full refresh, then the report over it that the environment's flags choose, if any."""
    from marketlens.plans.cli import chosen_report, run

    root = scratch_dir(spark, "main_entry")
    refreshed = run(spark, data_dir, root, env={})
    return run(spark, data_dir, root) if chosen_report(os.environ) else refreshed


# ---- selection and reshaping -----------------------------------------------


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily bars of the LARGE100 universe from 2020 up to 2025."""
    return landed.select_universe(
        daily_bars(spark, data_dir), universes(spark, data_dir), DEFAULT_UNIVERSE, "2020-01-01", "2025-01-01"
    )


def silver_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered ticker: rows landed, dropped as incomplete, superseded and kept."""
    return _drop_counts(daily_bars(spark, data_dir))


def resample_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars from the one-second bars."""
    return resample.resample_minutes(second_bars(spark, data_dir))


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars from the one-second bars, the hot index included."""
    return resample.resample_days(second_bars(spark, data_dir))


def resample_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly OHLCV bars (weeks start on Monday) from silver."""
    return resample.resample_weeks(silver(spark, data_dir))


# ---- indicators on other series ----------------------------------------------


def gold_custom_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with SMA 50, RSI 9 and volatility/z-score 10."""
    p = CUSTOM_PERIODS
    g = gold(spark, data_dir, p)
    rest = [c for c in GOLD_COLUMNS if c not in ("sma_20", "volatility_20")]
    return g.select(*rest, p.sma_column, p.volatility_column)


def daily_indicators_from_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold indicators over daily bars built from one-second bars."""
    days = resample.resample_days(second_bars(spark, data_dir)).drop("bars")
    with_sector = attach_sector(days, sector_map(spark, data_dir)).select(*SILVER_COLUMNS)
    return gold_from_silver(with_sector)


def minute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, SMA, RSI, volatility and z-score flags on one-minute bars."""
    # The blocked windows read their input twice (per-day counts, then rows);
    # checkpointing the minute bars keeps the one-second bars to one pass.
    minutes = (
        resample.resample_minutes(second_bars(spark, data_dir))
        .select("ticker", "minute", "open", "high", "low", "close")
        .checkpoint()
    )
    out = add_indicators_blocked(minutes, key="ticker", order_by="minute")
    return out.select(
        "ticker", "minute", "close", "prev_close", "daily_return", "sma_20", "rsi",
        "volatility_20", "z_score", "anomaly_flag",
    )


def main_index(bars: DataFrame) -> str:
    """The index of a feed: of all tickers that start with ``^``, the one with the most bars."""
    indices = bars.where(F.col("ticker").startswith("^")).groupBy("ticker").count()
    busiest = indices.orderBy(F.col("count").desc(), "ticker").first()
    return busiest["ticker"] if busiest else "^"


def rolling_beta_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 60-bar beta of each ticker's daily return against the feed's index."""
    bars = second_bars(spark, data_dir)
    days = resample.resample_days(bars)
    # Daily returns are read twice (index series and members); store them once.
    returns = add_returns(days.select("ticker", "date", "close")).checkpoint()
    return rolling_beta(returns, main_index(bars))


def index_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every one-second price next to the feed's index at that moment."""
    bars = second_bars(spark, data_dir)
    return _relative_strength(bars, main_index(bars))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted volatility after every minute bar, decay 0.94."""
    minutes = resample.resample_minutes(second_bars(spark, data_dir)).select("ticker", "minute", "close")
    return ewma.ewma_volatility(minutes.checkpoint())


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold indicators over weekly bars built from silver."""
    weeks = resample.resample_weeks(silver(spark, data_dir)).withColumnRenamed("week_start", "date")
    return gold_from_silver(weeks.select(*SILVER_COLUMNS))


# ---- dashboard -------------------------------------------------------------------


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct tickers of gold, for the dashboard's ticker filter."""
    return reports.distinct_tickers(gold(spark, data_dir))


def distinct_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct sectors of gold, for the dashboard's sector filter."""
    return reports.distinct_sectors(gold(spark, data_dir))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of gold: row counts, return mean and spread, mean volatility."""
    return reports.overview(gold(spark, data_dir))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest date of gold."""
    return reports.date_span(gold(spark, data_dir))


def top_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most volatile tickers with mean return and observation counts."""
    return reports.top_volatile(gold(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: mean return, volatility and open-to-close change, best first."""
    return reports.sector_performance(gold(spark, data_dir))


def extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged spikes and crashes by signed z-score, up to 75 rows."""
    return reports.extreme_moves(gold(spark, data_dir))


def extreme_moves_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged spikes and crashes by absolute z-score, up to 75 rows."""
    return reports.extreme_moves_by_magnitude(gold(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows on the single latest date."""
    return screens.latest_snapshot(gold(spark, data_dir))


def overbought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date tickers whose rounded RSI is above 70."""
    return screens.overbought(screens.latest_snapshot(gold(spark, data_dir)))


def oversold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date tickers whose rounded RSI is below 30."""
    return screens.oversold(screens.latest_snapshot(gold(spark, data_dir)))


def consistent_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-date tickers with low volatility and a positive return."""
    return screens.consistent_performers(screens.latest_snapshot(gold(spark, data_dir)))


def sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volatility per sector, unrounded, most volatile first."""
    return reports.sector_volatility(gold(spark, data_dir))


def filtered_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of the Banking sector, indicators as computed on all of gold."""
    return reports.filter_gold(gold(spark, data_dir), sector=DEFAULT_SECTOR)


def adhoc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default ad hoc SQL (mean volatility per sector) on gold, capped at 5000 rows."""
    return _adhoc(spark, gold(spark, data_dir))


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard refresh as JSON rows per section."""
    # Ten sections read gold: store it once, so that each reads only its own columns.
    out = f"{scratch_dir(spark, 'dashboard_page')}/gold"
    write_layer(gold(spark, data_dir), out)
    return bundles.dashboard_page(spark.read.parquet(out))


def dashboard_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's ranked lists and headline numbers for every sector choice, from stored gold."""
    out = f"{scratch_dir(spark, 'dashboard_by_sector')}/gold"
    write_layer(gold(spark, data_dir), out)
    return _by_sector(spark.read.parquet(out))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility over the next 20 bars for all bars from 2023 on, forecast by a stored model of earlier outcomes."""
    root, cut = scratch_dir(spark, "volatility_forecast"), dt.date(2023, 1, 1)
    write_layer(forecast.with_outcome(gold(spark, data_dir)), f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    forecast.train(rows, cut).save(f"{root}/model")
    return forecast.score(PipelineModel.load(f"{root}/model"), rows.where(F.col("date") >= F.lit(cut)))


def joint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tickers that spiked, or crashed, together on three dates or more."""
    return joint_moves(gold(spark, data_dir))


def coverage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers and bars in silver per day, week, month and year, from stored daily summaries."""
    out = f"{scratch_dir(spark, 'coverage_by_period')}/days"
    write_layer(coverage.daily_summaries(silver(spark, data_dir)), out)
    return coverage.coverage_by_period(spark.read.parquet(out))


def silver_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every silver bar with the time it was valid, stored."""
    out = f"{scratch_dir(spark, 'silver_versions')}/versions"
    write_layer(history.bar_versions(daily_bars(spark, data_dir), sector_map(spark, data_dir)), out)
    return spark.read.parquet(out)


def signal_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved 1, 5 and 20 bars after each kind of signal, against all bars."""
    return signals.signal_event_study(gold(spark, data_dir))


def rsi_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of buying oversold and selling overbought tickers, with its return."""
    return signals.rsi_trades(gold(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of each ticker's close from its running peak."""
    return reports.max_drawdown(gold(spark, data_dir))


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sector ranks by mean daily return."""
    return reports.sector_rotation(gold(spark, data_dir))


def sector_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted daily return index per sector, based at 100."""
    return reports.sector_index_series(gold(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing per ticker; the calendar is every date with a silver bar."""
    # Gold feeds both the spans and the calendar; compute it once.
    g = gold(spark, data_dir).select("ticker", "date").checkpoint()
    return reports.gap_report(g, g.select("date"))


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and minute, the volume-weighted average price of the second bars."""
    return resample.minute_vwap(second_bars(spark, data_dir))


def ticker_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers and date span for every ticker at once."""
    return reports.ticker_overview(gold(spark, data_dir))


def anomaly_counts_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike, crash and normal counts per sector."""
    return reports.anomaly_counts_by_sector(gold(spark, data_dir))


def universe_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return and volatility per named universe."""
    return reports.universe_avg_return(gold(spark, data_dir), universes(spark, data_dir))


def latest_bar_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent gold row."""
    return reports.latest_bar_per_ticker(gold(spark, data_dir))


# ---- report summaries ------------------------------------------------------------


def sector_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return and number of returns per sector, by sector."""
    return reports.sector_avg_return(gold(spark, data_dir))


def top_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sectors with the highest mean return."""
    return reports.top_sectors(gold(spark, data_dir))


def bottom_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sectors with the lowest mean return."""
    return reports.bottom_sectors(gold(spark, data_dir))


def ticker_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 tickers with the highest mean return."""
    return reports.ticker_avg_return(gold(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per anomaly flag, largest first."""
    return reports.anomaly_counts(gold(spark, data_dir))


def top_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 gold rows with the highest z-score, whatever their flag."""
    return reports.top_zscores(gold(spark, data_dir))


def valid_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with both a sector and a return."""
    return reports.valid_row_count(gold(spark, data_dir))


def sample_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight bars of every ticker, in the report columns."""
    return reports.sample_per_bucket(gold(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5000 gold rows by ticker and date, in the report columns."""
    return reports.preview(gold(spark, data_dir))


# ---- correlation and approximate statistics ----------------------------------------


def busiest_pair(g: DataFrame) -> tuple[str, str]:
    """The two tickers with the most gold rows (ties by ticker), smaller first."""
    top = (
        g.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("ticker").asc())
        .limit(2)
        .collect()
    )
    if len(top) < 2:
        raise ValueError("need at least two tickers")
    a, b = sorted([top[0]["ticker"], top[1]["ticker"]])
    return a, b


def align_pair_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of the two busiest tickers on their shared dates."""
    g = gold(spark, data_dir).select("ticker", "date", "daily_return").checkpoint()
    a, b = busiest_pair(g)
    return correlation.align_pair_returns(g, a, b)


def _returns(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    # The pair job reads its returns several times (roster, tile sizes, values).
    return gold(spark, data_dir).select("ticker", "date", "daily_return", *extra).checkpoint()


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of every unordered ticker pair."""
    return correlation.pairwise_correlation(_returns(spark, data_dir))


def correlation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of the strongest return correlations over at least 60 shared dates."""
    return _tree(correlation.pairwise_correlation(_returns(spark, data_dir), with_shared_dates=True))


def universe_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of every pair within the LARGE100 universe."""
    members = landed.universe_members(universes(spark, data_dir), DEFAULT_UNIVERSE)
    g = gold(spark, data_dir).select("ticker", "date", "daily_return")
    return correlation.pairwise_correlation(g.join(members, "ticker", "left_semi").checkpoint())


def sector_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of every pair of tickers in the same sector."""
    return correlation.pairwise_correlation(_returns(spark, data_dir, "sector"), group_col="sector")


def approx_return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate return percentiles per sector, rank error within 1%."""
    return approx.approx_return_percentiles(gold(spark, data_dir))


def approx_distinct_tickers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers and exact rows per day of the one-second feed."""
    return approx.approx_distinct_tickers_per_day(second_bars(spark, data_dir))
