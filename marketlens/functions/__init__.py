"""Column-level helpers shared by every operator."""

from marketlens.functions.columns import (
    is_number,
    pct,
    round_half_up,
    safe_div,
    utc_date,
    utc_minute,
    week_start,
)

__all__ = [
    "is_number",
    "pct",
    "round_half_up",
    "safe_div",
    "utc_date",
    "utc_minute",
    "week_start",
]
