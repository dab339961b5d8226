"""Physical plans: shuffles, broadcasts, pushdown, pruning and Python nodes."""

import re

import pytest

from marketlens.operators import reports, screens
from marketlens.plans import jobs
from marketlens.sources.layers import scan_report_columns, scratch_dir, write_layer


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_aqe(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_gold_has_one_window_exchange_and_a_broadcast_sector_join(spark, sf001, no_aqe):
    text = plan(jobs.gold(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 2  # dedupe aggregate (ticker, date), then windows (ticker)
    assert sum(1 for e in exchanges if e.startswith("ticker#") and "date" not in e) == 1
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("Window [") >= 2


def test_landed_scan_pushes_filters(spark, sf001, no_aqe):
    text = plan(jobs.silver(spark, sf001))
    assert "PushedFilters: [IsNotNull(bar_time), IsNotNull(ticker)" in text


def test_report_scan_reads_only_report_columns(spark, sf001, no_aqe):
    path = f"{scratch_dir(spark, 'plan_test')}/gold"
    write_layer(jobs.gold(spark, sf001), path)
    text = plan(scan_report_columns(spark, path))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    assert sorted(c.split("#")[0] for c in scanned.split(",")) == sorted(
        ["date", "ticker", "sector", "daily_return", "volatility_20", "rsi", "anomaly_flag", "z_score"]
    )
    filtered = reports.filter_gold(spark.read.parquet(path), sector="Banking")
    assert "EqualTo(sector,Banking)" in plan(filtered)


def test_latest_snapshot_keeps_the_maximum_in_the_plan(spark, sf001, no_aqe):
    text = plan(screens.latest_snapshot(jobs.gold(spark, sf001)))
    assert "LeftSemi" in text and "max(date" in text


def test_top_k_is_bounded(spark, sf001, no_aqe):
    assert "TakeOrderedAndProject(limit=15" in plan(reports.top_volatile(jobs.gold(spark, sf001)))


def test_sample_per_bucket_limits_groups_before_the_shuffle(spark, sf001, no_aqe):
    text = plan(reports.sample_per_bucket(jobs.gold(spark, sf001)))
    assert "WindowGroupLimit" in text


def test_stateful_streams_are_bounded_by_a_watermark(spark, sf001):
    from marketlens.streaming.common import read_feed
    from marketlens.streaming.dedupe import dedupe_stream
    from marketlens.streaming.minute_bars import minute_bars_stream

    feed = read_feed(spark, f"{sf001}/bars_1s.parquet")
    for stream in (minute_bars_stream(feed), dedupe_stream(feed)):
        assert stream.isStreaming
        logical = stream._jdf.queryExecution().analyzed().toString()
        assert "EventTimeWatermark" in logical and "10 minutes" in logical
        assert "Aggregate" in logical
