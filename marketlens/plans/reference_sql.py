"""Reference SQL for DuckDB, an independent statement of what the jobs return.

The statements run over the landed tables registered as views under their
table names (``bars_daily``, ``bars_1s``, ``quotes_wide``, ``sector_map``,
``universes``).  Shared steps -- silver, gold, usable one-second bars -- are
written once in ``sql/`` and prepended as common table expressions.  Tests
compare each job with its statement; a job without a fixed answer (an
approximation, a multi-part report) has none.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_GOLD_ORDER = (
    "ticker, date, open, high, low, close, adj_close, volume, sector, prev_close, daily_return, "
    "sma_{sma}, price_change, gain, loss, avg_gain, avg_loss, rs, rsi, volatility_{vol}, "
    "daily_range, mean_return, std_return, z_score, anomaly_flag"
)
_CUSTOM_ORDER = (
    "ticker, date, open, high, low, close, adj_close, volume, sector, prev_close, daily_return, "
    "price_change, gain, loss, avg_gain, avg_loss, rs, rsi, daily_range, mean_return, std_return, "
    "z_score, anomaly_flag, sma_50, volatility_10"
)


@cache
def sql_text(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def gold_body(source: str = "silver", order: str = "date", sma: int = 20, rsi: int = 14, vol: int = 20) -> str:
    """The gold statement over ``source`` ordered by ``order``, for the given frames."""
    return sql_text("gold").format(source=source, order=order, sma=sma, rsi=rsi, vol=vol)


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    lines = body.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {parts},\n{body.lstrip()[5:]}"
    return f"WITH {parts}\n{body}"


def _daily_ctes(landed: str = "SELECT * FROM bars_daily") -> list[tuple[str, str]]:
    return [
        ("landed", landed),
        ("silver", sql_text("silver")),
        ("gold", f"SELECT {_GOLD_ORDER.format(sma=20, vol=20)} FROM (\n{gold_body()}\n) g"),
    ]


# Queries whose statement is a body over the daily silver/gold CTEs.
_OVER_GOLD = (
    "gold_layer", "full_refresh", "silver_layer", "distinct_tickers", "distinct_sectors",
    "overview", "date_span", "top_volatile", "sector_performance", "extreme_moves",
    "extreme_moves_by_magnitude", "latest_snapshot", "overbought", "oversold",
    "consistent_performers", "sector_volatility", "adhoc_query", "filtered_gold",
    "latest_bar_per_ticker", "sector_avg_return", "top_sectors", "bottom_sectors",
    "ticker_avg_return", "anomaly_counts", "anomaly_counts_by_sector", "top_zscores",
    "valid_row_count", "sample_per_bucket", "preview", "scan_report_columns", "ticker_overview",
    "universe_avg_return", "pairwise_correlation", "universe_correlation",
    "sector_pair_correlation", "resample_weekly_bars", "max_drawdown",
    "sector_rotation", "gap_report", "align_pair_returns", "sector_index_series",
)
# Queries whose statement reads the landed tables directly.
_STANDALONE = (
    "bronze_landing", "bronze_from_wide", "silver_layer_null_only", "select_universe",
    "close_totals_report", "silver_drop_counts", "bronze_upsert_latest",
)
_OVER_SECONDS = ("resample_minute_bars", "resample_daily_bars", "rolling_beta_to_index", "intraday_vwap")


def _wide_landed() -> str:
    return f"SELECT *, CAST(NULL AS TIMESTAMPTZ) AS ingested_at FROM (\n{sql_text('bronze_from_wide')}\n) w"


def reference_sql(name: str) -> str | None:
    """The DuckDB statement for job ``name``, or ``None`` when it has none."""
    if name in _OVER_GOLD:
        return _with(_daily_ctes(), sql_text(name))
    if name in _STANDALONE:
        return sql_text(name)
    if name in _OVER_SECONDS:
        return _with([("seconds", sql_text("seconds_usable"))], sql_text(name))
    if name == "gold_from_wide":
        return _with(_daily_ctes(_wide_landed()), "SELECT * FROM gold")
    if name == "gold_custom_periods":
        ctes = _daily_ctes()[:2]
        return _with(ctes, f"SELECT {_CUSTOM_ORDER} FROM (\n{gold_body(sma=50, rsi=9, vol=10)}\n) g")
    if name == "daily_indicators_from_seconds":
        days = (
            "SELECT d.ticker, d.date, d.open, d.high, d.low, d.close, d.adj_close, d.volume, m.sector "
            f"FROM (\n{sql_text('resample_daily_bars')}\n) d "
            "LEFT JOIN sector_map m ON m.ticker = d.ticker"
        )
        ctes = [("seconds", sql_text("seconds_usable")), ("daily", days)]
        return _with(ctes, f"SELECT {_GOLD_ORDER.format(sma=20, vol=20)} FROM (\n{gold_body('daily')}\n) g")
    if name == "weekly_indicators":
        weeks = (
            "SELECT ticker, week_start AS date, open, high, low, close, adj_close, volume, sector "
            f"FROM (\n{sql_text('resample_weekly_bars')}\n) w"
        )
        ctes = _daily_ctes()[:2] + [("weekly", weeks)]
        return _with(ctes, f"SELECT {_GOLD_ORDER.format(sma=20, vol=20)} FROM (\n{gold_body('weekly')}\n) g")
    if name == "minute_indicators":
        minutes = f"SELECT ticker, minute, open, high, low, close FROM (\n{sql_text('resample_minute_bars')}\n) m"
        ctes = [("seconds", sql_text("seconds_usable")), ("minutes", minutes)]
        cols = "ticker, minute, close, prev_close, daily_return, sma_20, rsi, volatility_20, z_score, anomaly_flag"
        return _with(ctes, f"SELECT {cols} FROM (\n{gold_body('minutes', 'minute')}\n) g")
    return None


def reference_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    names = [*_OVER_GOLD, *_STANDALONE, *_OVER_SECONDS]
    names += ["gold_from_wide", "gold_custom_periods", "daily_indicators_from_seconds",
              "weekly_indicators", "minute_indicators"]
    return names
