"""Silver as known on a past day equals silver built from what had landed by then."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators.cleaning import silver_from_landed
from marketlens.operators.history import bar_versions, known_on
from marketlens.schemas import LANDED_BARS, SECTOR_MAP, SILVER_COLUMNS

from .compare import assert_same_rows
from .test_incremental import landed_rows

UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def test_any_past_day_gives_the_silver_of_that_day(spark):
    landed = spark.createDataFrame(landed_rows(), LANDED_BARS).checkpoint()
    sectors = spark.createDataFrame([("AAA.NS", "IT")], SECTOR_MAP)
    versions = bar_versions(landed, sectors).checkpoint()
    for day in (0, 1, 40, 95, 400):
        moment = at(1) + dt.timedelta(days=day)
        expected = silver_from_landed(landed.where(F.col("ingested_at") <= F.lit(moment)), sectors)
        rows = [tuple(row) for row in known_on(versions, moment).collect()]
        assert_same_rows(rows, [tuple(row) for row in expected.select(*SILVER_COLUMNS).collect()])


def test_only_a_change_starts_a_version(spark):
    bar = lambda close, landed: (at(1), 1.0, 1.0, 1.0, close, 1.0, 5.0, "A", landed)
    # Made-up deliveries: repeated, changed, incomplete, changed back.
    rows = [bar(2.0, at(2)), bar(2.0, at(2)), bar(2.0, at(3)), bar(3.0, at(4)), bar(None, at(5)), bar(2.0, at(6))]
    versions = bar_versions(spark.createDataFrame(rows, LANDED_BARS), spark.createDataFrame([], SECTOR_MAP))
    found = [(r["close"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in versions.orderBy("valid_from").collect()]
    assert found == [(2.0, 2, 4), (3.0, 4, 6), (2.0, 6, None)]
