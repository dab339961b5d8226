"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("bars_daily", "bars_1s", "quotes_wide", "sector_map", "universes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((2, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, want, rel=1e-7, abs_tol=1e-9, rounded_tol=0.0):
    """``got`` and ``want`` hold the same multiset of rows up to float tolerance.

    ``rounded_tol`` admits a difference of one unit in the last kept decimal for
    values rounded at a half, where engines may round either way.
    """
    got = sorted(([_norm(v) for v in r] for r in got), key=_sort_key)
    want = sorted(([_norm(v) for v in r] for r in want), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            ok = close(a, b, rel, abs_tol) or (
                rounded_tol and a is not None and b is not None
                and isinstance(a, float) and abs(a - b) <= rounded_tol + 1e-12
            )
            assert ok, f"row {g} != expected {w}"
