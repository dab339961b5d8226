"""Command entry: a full refresh, or one of the two stored-layer reports.

Environment flags choose the job (values ``1``, ``true`` or ``yes``):

* ``MARKETLENS_CLOSE_TOTALS``: sum of raw close per ticker over stored
  bronze, with sector, stored as a side table;
* ``MARKETLENS_DETAILED_REPORT``: the detailed report over stored gold;
* neither: land bronze, then build silver and gold.

The close-totals flag wins when both are set.  The reports read layers that
an earlier refresh stored under the same root; the dashboard page does, too.

Usage::

    python -m marketlens --data DIR --root ROOT [--keep-nan]
    python -m marketlens --data DIR --root ROOT --dashboard [--ticker T] [--sector S] [--top-n N]
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.cleaning import attach_sector
from marketlens.operators.reports import DEFAULT_TOP_N, close_totals
from marketlens.plans import bundles, layers
from marketlens.plans.incremental import read_table
from marketlens.session import build_session
from marketlens.sources.landed import read_sector_map
from marketlens.sources.layers import write_layer

CLOSE_TOTALS = "MARKETLENS_CLOSE_TOTALS"
DETAILED_REPORT = "MARKETLENS_DETAILED_REPORT"
_TRUE = {"1", "true", "yes"}


def _flag(env: Mapping[str, str], name: str) -> bool:
    return env.get(name, "").strip().lower() in _TRUE


def chosen_report(env: Mapping[str, str]) -> str | None:
    """The flag of the stored-layer report that ``env`` asks for."""
    return next((name for name in (CLOSE_TOTALS, DETAILED_REPORT) if _flag(env, name)), None)


def _stored(spark: SparkSession, path: str, layer: str) -> DataFrame:
    table = read_table(spark, path)
    if table is None:
        raise FileNotFoundError(f"no stored {layer} layer at {path}; run a full refresh first")
    return table


def stored_dashboard(
    spark: SparkSession, root: str, ticker: str | None = None, sector: str | None = None, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """The dashboard page over the gold layer stored under ``root``, for the chosen filters."""
    return bundles.dashboard_page(_stored(spark, layers.LayerPaths(root).gold, "gold"), ticker, sector, top_n)


def run(
    spark: SparkSession, data_dir: str, root: str, env: Mapping[str, str] | None = None, keep_nan: bool = False
) -> DataFrame:
    """Run the job the environment flags choose and return its result.

    ``keep_nan`` makes a refresh drop only bars with NULL.
    """
    env = os.environ if env is None else env
    paths = layers.LayerPaths(root)
    sectors = f"{data_dir.rstrip('/')}/sector_map.parquet"
    if chosen_report(env) == CLOSE_TOTALS:
        bronze = _stored(spark, paths.bronze, "bronze")
        totals = attach_sector(close_totals(bronze), read_sector_map(spark, sectors))
        write_layer(totals.select("ticker", "sum_close", "sector"), paths.close_totals)
        return spark.read.parquet(paths.close_totals)
    if chosen_report(env) == DETAILED_REPORT:
        return bundles.detailed_report(_stored(spark, paths.gold, "gold"))
    return layers.full_refresh(
        spark, f"{data_dir.rstrip('/')}/bars_daily.parquet", sectors, root, keep_nan=keep_nan
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the chosen job and print the first rows."""
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n")[0])
    parser.add_argument("--data", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--root", required=True, help="folder for the stored layers")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--keep-nan", action="store_true", help="refresh: drop only bars with NULL, keep NaN")
    parser.add_argument("--dashboard", action="store_true", help="the dashboard page over stored gold")
    parser.add_argument("--ticker", help="dashboard: only this ticker")
    parser.add_argument("--sector", help="dashboard: only this sector")
    parser.add_argument("--top-n", type=int, default=DEFAULT_TOP_N, help="dashboard: rows of each ranking")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.dashboard:
        result = stored_dashboard(spark, args.root, args.ticker, args.sector, args.top_n)
    else:
        result = run(spark, args.data, args.root, keep_nan=args.keep_nan)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
