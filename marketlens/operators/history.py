"""Every version of every silver bar, and silver as it was known at any moment.

Deliveries of a bar are put in landing order.  One that changes a value starts a new
version, valid until the next one starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import attach_sector, drop_incomplete, latest_delivery, normalize_bars
from marketlens.schemas import PRICE_FIELDS, SILVER_COLUMNS

VERSION_COLUMNS = (*SILVER_COLUMNS, "valid_from", "valid_to")


def bar_versions(landed: DataFrame, sectors: DataFrame) -> DataFrame:
    """Silver's nine columns, ``valid_from`` and ``valid_to`` (NULL: current) for every version of a bar.

    Incomplete deliveries never count, and a repeated one changes nothing.  Of different
    deliveries that landed at the same time the one with the larger values counts, whole.
    ``sector`` is today's in every version.
    """
    values = [*PRICE_FIELDS, "volume"]
    # Copies are combined before the shuffle, so a bar that lands very often is no burden.
    deliveries = latest_delivery(normalize_bars(drop_incomplete(landed)), ["ticker", "date", "ingested_at"], values[0], values[1:])
    landings = Window.partitionBy("ticker", "date").orderBy("ingested_at")
    before = F.lag(F.struct(*values)).over(landings)
    changed = deliveries.withColumn("_before", before).where(~F.struct(*values).eqNullSafe(F.col("_before")))
    versions = changed.withColumnRenamed("ingested_at", "valid_from").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("ticker", "date").orderBy("valid_from"))
    )
    return attach_sector(versions, sectors).select(*VERSION_COLUMNS)


def known_on(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """Silver as it was at ``moment``: the versions that were valid then."""
    at = F.lit(moment)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).select(*SILVER_COLUMNS)
