"""Ad hoc queries against the filtered gold table.

A caller's SQL text runs through ``spark.sql`` with the filtered gold table
bound as the ``{gold}`` parameter; the result must be a ``DataFrame`` and is
capped at ``limit`` rows.  This is for trusted callers, like any SQL access.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.reports import filter_gold

ADHOC_ROW_LIMIT = 5000

# The dashboard's default custom query: mean volatility per sector.
DEFAULT_ADHOC_QUERY = (
    "SELECT sector, avg(volatility_20) AS avg_volatility FROM {gold} "
    "GROUP BY sector ORDER BY avg_volatility DESC NULLS LAST, sector ASC NULLS FIRST"
)


def adhoc_query(
    spark: SparkSession,
    gold: DataFrame,
    query: str = DEFAULT_ADHOC_QUERY,
    ticker: str | None = None,
    sector: str | None = None,
    limit: int = ADHOC_ROW_LIMIT,
    args: dict | None = None,
) -> DataFrame:
    """Run ``query`` (which names ``{gold}``) on filtered gold; at most ``limit`` rows."""
    result = spark.sql(query, args=args, gold=filter_gold(gold, ticker, sector))
    if not isinstance(result, DataFrame):
        raise TypeError("an ad hoc query must produce a DataFrame")
    return result.limit(limit)
