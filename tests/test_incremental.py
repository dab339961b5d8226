"""Merges into stored layers: idempotent, order-free, equal to a full build."""

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from marketlens.operators.cleaning import silver_from_landed
from marketlens.operators.indicators import gold_from_silver
from marketlens.plans import incremental
from marketlens.plans.incremental import gold_incremental_merge, merge_latest, silver_upsert
from marketlens.schemas import GOLD_COLUMNS, LANDED_BARS, SECTOR_MAP, SILVER_COLUMNS
from marketlens.sources.layers import scratch_dir

from .compare import assert_same_rows

UTC = dt.timezone.utc


def landed_rows():
    rnd = random.Random(9)
    rows = []
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for ticker in ("AAA.NS", "BBB.NS", "ccc.bo", "DDD.NS "):
        price = 50.0
        for day in range(120):
            t = start + dt.timedelta(days=day)
            price *= 1 + rnd.gauss(0, 0.02)
            late = rnd.random() < 0.1
            lag = dt.timedelta(days=rnd.randint(20, 90)) if late else dt.timedelta(hours=12)
            row = (t, price, price * 1.01, price * 0.99, price, price * 0.98, 1000.0, ticker, t + lag)
            rows.append(row)
            if rnd.random() < 0.05:  # made-up re-delivery with a revised adjusted close
                rows.append(row[:5] + (price * 0.97,) + row[6:8] + (row[8] + dt.timedelta(days=3),))
            if rnd.random() < 0.03:  # made-up incomplete delivery landing last
                rows.append(row[:4] + (None,) + row[5:8] + (row[8] + dt.timedelta(days=100),))
    return rows


@pytest.fixture
def landed(spark):
    return spark.createDataFrame(landed_rows(), LANDED_BARS)


@pytest.fixture
def sectors(spark):
    return spark.createDataFrame([("AAA.NS", "IT"), ("ccc.bo", "Energy")], SECTOR_MAP)


def cut(landed, day):
    at = F.lit(dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day))
    return landed.where(F.col("ingested_at") < at), landed.where(F.col("ingested_at") >= at)


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_silver_upsert_equals_full_build_and_is_idempotent(spark, landed, sectors):
    path = f"{scratch_dir(spark, 'test_silver_upsert')}/silver"
    first, later = cut(landed, 60)
    silver_upsert(spark, path, first, sectors, buckets=4)
    merged = silver_upsert(spark, path, later, sectors, buckets=4)
    want = rows(silver_from_landed(landed, sectors), SILVER_COLUMNS)
    assert_same_rows(rows(merged, SILVER_COLUMNS), want)
    again = silver_upsert(spark, path, later, sectors, buckets=4)
    assert_same_rows(rows(again, SILVER_COLUMNS), want)


def test_batch_split_does_not_matter(spark, landed, sectors):
    path = f"{scratch_dir(spark, 'test_split')}/silver"
    a, rest = cut(landed, 30)
    b, c = cut(rest, 90)
    for batch in (c, a, b):  # landing order reversed on purpose
        out = silver_upsert(spark, path, batch, sectors, buckets=3)
    assert_same_rows(rows(out, SILVER_COLUMNS), rows(silver_from_landed(landed, sectors), SILVER_COLUMNS))


def test_gold_incremental_merge_equals_rebuild(spark, landed, sectors):
    root = scratch_dir(spark, "test_gold_merge")
    first, later = cut(landed, 70)
    gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", first, sectors, buckets=4)
    merged = gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", later, sectors, buckets=4)
    want = rows(gold_from_silver(silver_from_landed(landed, sectors)), GOLD_COLUMNS)
    assert merged.columns == list(GOLD_COLUMNS)
    assert_same_rows(rows(merged, GOLD_COLUMNS), want, rel=1e-9, abs_tol=1e-12)
    again = gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", later, sectors, buckets=4)
    assert_same_rows(rows(again, GOLD_COLUMNS), want, rel=1e-9, abs_tol=1e-12)


def test_merge_latest_keeps_latest_delivery(spark, landed):
    path = f"{scratch_dir(spark, 'test_bronze_merge')}/bronze"
    out = merge_latest(spark, path, landed.where(F.col("ticker").isNotNull()), ["ticker", "bar_time"], buckets=4)
    first = sorted(map(tuple, out.collect()), key=str)
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys)) == 4 * 120
    again = merge_latest(spark, path, landed.where(F.col("ticker").isNotNull()), ["ticker", "bar_time"], buckets=4)
    assert sorted(map(tuple, again.collect()), key=str) == first


def test_merge_rewrites_only_reached_partitions(spark, sectors):
    import glob
    import os

    bars = []
    for ticker in ("AAA.NS", "BBB.NS"):
        for day in range(500):  # about a year and a third of daily bars
            t = dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(days=day)
            p = 10.0 + (day % 17) * 0.1
            bars.append((t, p, p, p, p, p, 10.0, ticker, t + dt.timedelta(hours=6)))
    landed = spark.createDataFrame(bars, LANDED_BARS)
    root = scratch_dir(spark, "test_partitions")
    at = F.lit(dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(days=480))
    first, later = landed.where(F.col("ingested_at") < at), landed.where(F.col("ingested_at") >= at)
    assert later.count() == 40  # the later batch holds only 2024 bars
    gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", first, sectors, buckets=2)
    local = root.replace("file:", "")

    def files(year):
        return sorted(glob.glob(os.path.join(local, "gold", "_bucket=*", f"_year={year}", "*.parquet")))

    before_2023, before_2024 = files(2023), files(2024)
    gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", later, sectors, buckets=2)
    assert before_2023 and files(2023) == before_2023
    assert files(2024) != before_2024
    want = gold_from_silver(silver_from_landed(landed, sectors))
    got = spark.read.parquet(f"{root}/gold").select(*GOLD_COLUMNS)
    assert_same_rows(rows(got, GOLD_COLUMNS), rows(want, GOLD_COLUMNS), rel=1e-9, abs_tol=1e-12)


def test_a_merge_stopped_between_delete_and_write_loses_nothing(spark, landed, sectors, monkeypatch):
    root = scratch_dir(spark, "test_stopped_merge")
    first, second = cut(landed, 60)
    gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", first, sectors)

    write = incremental._write

    def stop(df, path, parts):
        # What a stop leaves behind: the old partitions are gone, the new ones not in place.
        parts_reached = [r[0] for r in df.select(incremental.BUCKET).distinct().collect()]
        for bucket in parts_reached:
            shutil.rmtree(f"{path.removeprefix('file:')}/{incremental.BUCKET}={bucket}")
        raise InterruptedError

    monkeypatch.setattr(incremental, "_write", stop)
    with pytest.raises(InterruptedError):
        silver_upsert(spark, f"{root}/silver", second, sectors)
    monkeypatch.setattr(incremental, "_write", write)
    gold = gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", second, sectors)
    silver = silver_from_landed(landed, sectors)
    assert_same_rows(rows(spark.read.parquet(f"{root}/silver"), SILVER_COLUMNS), rows(silver, SILVER_COLUMNS))
    assert_same_rows(rows(gold, GOLD_COLUMNS), rows(gold_from_silver(silver), GOLD_COLUMNS))


def test_a_merge_stopped_while_it_deletes_its_staged_content_loses_nothing(spark, landed, sectors):
    path = f"{scratch_dir(spark, 'test_stopped_deletion')}/silver"
    first, second = cut(landed, 60)
    silver_upsert(spark, path, first, sectors, buckets=2)
    # What such a stop leaves: some staged files of a merge that is in place, without the mark of completeness.
    staged = f"{path}__staged/stopped"
    spark.read.parquet(path).limit(5).write.parquet(staged)
    os.remove(f"{staged.removeprefix('file:')}/_SUCCESS")
    merged = silver_upsert(spark, path, second, sectors)
    assert_same_rows(rows(merged, SILVER_COLUMNS), rows(silver_from_landed(landed, sectors), SILVER_COLUMNS))


def test_complete_content_goes_only_after_its_mark(spark, landed, sectors, monkeypatch):
    deleted = []
    staging = incremental._staging

    class Files:
        """The file system, with a list of what is deleted."""

        def __init__(self, files):
            self.files = files

        def delete(self, path, recursive):
            deleted.append((path.getName(), recursive))
            return self.files.delete(path, recursive)

        def __getattr__(self, name):
            return getattr(self.files, name)

    monkeypatch.setattr(incremental, "_staging", lambda *a: (Files(staging(*a)[0]), staging(*a)[1]))
    silver_upsert(spark, f"{scratch_dir(spark, 'test_deletion')}/silver", landed, sectors, buckets=1)
    assert [name == "_SUCCESS" for name, _ in deleted] == [True, False]


def test_readers_leave_stopped_merges_alone(spark, landed, sectors):
    path = f"{scratch_dir(spark, 'test_reader')}/silver"
    silver_upsert(spark, path, landed, sectors, buckets=1)
    spark.read.parquet(path).limit(5).write.parquet(f"{path}__staged/running")
    assert incremental.read_table(spark, path).count() == silver_from_landed(landed, sectors).count()


def test_buckets_follow_the_size_of_the_sources(spark, landed, monkeypatch):
    path = f"{scratch_dir(spark, 'test_buckets')}/bars"
    landed.write.parquet(path)
    stored = spark.read.parquet(path)
    assert incremental.buckets_for(stored) == 1
    monkeypatch.setattr(incremental, "BYTES_PER_BUCKET", 5_000)
    assert incremental.buckets_for(stored) > 2


def test_one_row_per_key_in_any_time_zone_and_one_bucket_count(spark):
    path = f"{scratch_dir(spark, 'test_time_zone')}/bars"
    midnight = dt.datetime(2024, 1, 1, tzinfo=UTC)
    bars = spark.createDataFrame(
        [("A", midnight, midnight, 1.0)], "ticker string, bar_time timestamp, ingested_at timestamp, close double"
    )
    merge = lambda **more: merge_latest(spark, path, bars, ["ticker", "bar_time"], time_col="bar_time", **more)
    merge()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert merge().count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    with pytest.raises(ValueError, match="16 buckets"):
        merge(buckets=4)


def test_first_batch_without_complete_bars(spark, landed, sectors):
    root = scratch_dir(spark, "test_empty_first_batch")
    for batch in (landed.where("close is null"), landed):
        gold = gold_incremental_merge(spark, f"{root}/silver", f"{root}/gold", batch, sectors)
    assert gold.count() == silver_from_landed(landed, sectors).count()


def test_merges_update_refreshed_layers_and_changed_sectors(spark, landed, sectors):
    from marketlens.plans.layers import LayerPaths, full_refresh

    root = scratch_dir(spark, "test_refresh_then_merge")
    paths = LayerPaths(root)
    first, later = cut(landed, 60)
    first.write.parquet(f"{root}/landed")
    sectors.write.parquet(f"{root}/sectors")
    full_refresh(spark, f"{root}/landed", f"{root}/sectors", root)
    moved = spark.createDataFrame([("AAA.NS", "Energy"), ("BBB.NS", "IT")], SECTOR_MAP)
    # Only BBB.NS has new bars; the bars of the other tickers get their new sector all the same.
    merged = gold_incremental_merge(spark, paths.silver, paths.gold, later.where("ticker = 'BBB.NS'"), moved)
    known = first.unionByName(later.where("ticker = 'BBB.NS'"))
    silver = silver_from_landed(known, moved)
    assert_same_rows(rows(merged, GOLD_COLUMNS), rows(gold_from_silver(silver), GOLD_COLUMNS))
    assert_same_rows(rows(spark.read.parquet(paths.silver), SILVER_COLUMNS), rows(silver, SILVER_COLUMNS))
