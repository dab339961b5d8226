"""Multi-part reports returned as one ``DataFrame`` of JSON rows.

A dashboard refresh or the detailed report is many small queries over the
same gold table.  Each part becomes rows of ``(section, position,
payload)`` with the part's row serialised as JSON, NULL fields included.
``position`` rises in the part's own order, so a stored report keeps its
rankings.  The parts are unioned into one plan: one action computes them all, and Spark reuses the exchanges the parts
share instead of re-reading gold once per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import reports, screens


def _section(name: str, df: DataFrame) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    position = F.monotonically_increasing_id()
    return df.select(F.lit(name).alias("section"), position.alias("position"), payload.alias("payload"))


def dashboard_page(
    gold: DataFrame,
    ticker: str | None = None,
    sector: str | None = None,
    top_n: int = reports.DEFAULT_TOP_N,
) -> DataFrame:
    """Filter choices, headline numbers, date span, four ranked tabs and the screens."""
    filtered = reports.filter_gold(gold, ticker, sector)
    snapshot = screens.latest_snapshot(filtered)
    parts = [
        _section("tickers", reports.distinct_tickers(gold)),
        _section("sectors", reports.distinct_sectors(gold)),
        _section("overview", reports.overview(filtered)),
        _section("date_span", reports.date_span(filtered)),
        _section("top_volatile", reports.top_volatile(filtered, top_n)),
        _section("sector_performance", reports.sector_performance(filtered)),
        _section("extreme_moves", reports.extreme_moves(filtered, top_n)),
        _section("consistent_performers", screens.consistent_performers(snapshot, top_n)),
        _section("overbought", screens.overbought(snapshot, top_n)),
        _section("oversold", screens.oversold(snapshot, top_n)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def detailed_report(gold: DataFrame, sample_rows: int = 8) -> DataFrame:
    """Sector and ticker return summaries, anomaly counts, top z-scores, samples and counts."""
    parts = [
        _section("sector_avg_return", reports.sector_avg_return(gold)),
        _section("top_sectors", reports.top_sectors(gold)),
        _section("bottom_sectors", reports.bottom_sectors(gold)),
        _section("ticker_avg_return", reports.ticker_avg_return(gold)),
        _section("anomaly_counts", reports.anomaly_counts(gold)),
        _section("top_zscores", reports.top_zscores(gold)),
        _section("sample_per_bucket", reports.sample_per_bucket(gold, sample_rows)),
        _section("valid_row_count", reports.valid_row_count(gold)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
