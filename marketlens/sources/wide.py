"""Wide multi-ticker downloads reshaped into long bars.

A download holds one row per date and one column per (ticker, field),
named ``<t>__<field>`` where ``<t>`` is the lower-case ticker with its last
dot written as an underscore.  The reshape is a single scan: an array of one
struct per ticker is built per row and exploded with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import NUMBER_FIELDS

FIELD_SEPARATOR = "__"


def ticker_from_prefix(prefix: str) -> str:
    """``hitubabi_bo`` -> ``HITUBABI.BO``: upper case, last underscore a dot."""
    head, sep, tail = prefix.rpartition("_")
    name = f"{head}.{tail}" if sep else tail
    return name.upper()


def wide_tickers(columns: list[str], time_col: str = "bar_time") -> dict[str, str]:
    """Column prefix -> ticker for every ``<t>__<field>`` column set."""
    prefixes: dict[str, str] = {}
    for name in columns:
        if name == time_col or FIELD_SEPARATOR not in name:
            continue
        prefix, _, field = name.rpartition(FIELD_SEPARATOR)
        if field in NUMBER_FIELDS:
            prefixes.setdefault(prefix, ticker_from_prefix(prefix))
    return prefixes


def wide_to_long(wide: DataFrame, time_col: str = "bar_time") -> DataFrame:
    """One row per download row and ticker; values copied unchanged.

    Rows whose values are all NaN (holidays, unlisted days) are kept, and a
    field missing for a ticker becomes NULL.
    """
    columns = set(wide.columns)
    structs = []
    for prefix, ticker in sorted(wide_tickers(wide.columns, time_col).items()):
        fields = [
            (
                F.col(f"`{prefix}{FIELD_SEPARATOR}{field}`")
                if f"{prefix}{FIELD_SEPARATOR}{field}" in columns
                else F.lit(None)
            )
            .cast("double")
            .alias(field)
            for field in NUMBER_FIELDS
        ]
        structs.append(F.struct(*fields, F.lit(ticker).alias("ticker")))
    exploded = wide.select(F.col(time_col).alias("bar_time"), F.inline(F.array(*structs)))
    return exploded.select("bar_time", *NUMBER_FIELDS, "ticker")
