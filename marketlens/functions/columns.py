"""Scalar column expressions.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.  Division is
always ``try_divide``: a zero divisor yields NULL whatever the session's
ANSI setting, which is how the indicators define an undefined value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when ``den`` is zero or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark ``round``)."""
    return F.round(_col(c), places)


def pct(c: str | Column) -> Column:
    """A fraction shown as a percentage with two decimals: ``round(x * 100, 2)``."""
    return F.round(_col(c) * F.lit(100.0), 2)


def is_number(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_minute(ts: str | Column) -> Column:
    """Instant truncated to the start of its UTC minute."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE)))


def week_start(d: str | Column) -> Column:
    """Monday on or before a date."""
    d = _col(d)
    # dayofweek: Sunday = 1, Monday = 2, ..., Saturday = 7
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))
