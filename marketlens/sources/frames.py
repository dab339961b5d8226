"""Stacking separately delivered per-ticker tables into one long table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.schemas import LANDED_BARS

_FOLDER = "folder"


def tag_frame(frame: DataFrame, ticker: str | Column) -> DataFrame:
    """Add the frame's symbol as a ``ticker`` column."""
    return frame.withColumn("ticker", F.lit(ticker))


def read_ticker_folders(spark: SparkSession, path: str, columns: StructType) -> tuple[Column, DataFrame]:
    """All tables that ``write_ticker_folders`` stored in ``path``, as one ``(ticker, frame)``.

    The symbol of a row comes from the folder of its table.
    """
    schema = StructType([*columns.fields, StructField(_FOLDER, StringType())])
    return F.expr(f"substring({_FOLDER}, 2)"), spark.read.schema(schema).parquet(path)


def write_ticker_folders(bars: DataFrame, path: str) -> None:
    """Store the rows of every ticker as a table of its own, without the ``ticker`` column."""
    # The mark before the symbol keeps an empty one apart from NULL.
    named = bars.withColumn(_FOLDER, F.concat(F.lit("_"), "ticker")).drop("ticker")
    named.hint("rebalance", _FOLDER).write.partitionBy(_FOLDER).parquet(path)


def union_ticker_frames(
    frames: Iterable[tuple[str | Column, DataFrame]], columns: Iterable[str] | None = None
) -> DataFrame:
    """Tag each ``(ticker, frame)`` and stack them by column name.

    Duplicates are kept; a column missing from a frame is NULL.  The result is
    projected onto ``columns`` (the landed columns by default) with the
    landed types, whatever order each frame had.

    Each frame adds to the query plan.  Thousands of tables with few layouts are
    stacked as one frame for each layout, whose ``ticker`` is a column that tells
    the symbol of every row (see ``read_ticker_folders``).
    """
    tagged = [tag_frame(frame, ticker) for ticker, frame in frames]
    if not tagged:
        raise ValueError("no frames to stack")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    types = {f.name: f.dataType for f in LANDED_BARS.fields}
    wanted = list(columns) if columns is not None else list(types)
    present = set(stacked.columns)
    return stacked.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(types.get(c, "string")).alias(c)
            for c in wanted
        ]
    )
