"""Streaming jobs on hand-built feeds: final results, restarts and replays."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators.cleaning import silver_from_landed
from marketlens.operators.indicators import add_indicators, gold_from_silver
from marketlens.operators.resample import resample_minutes
from marketlens.schemas import GOLD_COLUMNS, LANDED_BARS, LANDED_COLUMNS, SECTOR_MAP
from marketlens.sources.layers import scratch_dir
from marketlens.streaming.alerts import frame_zscore, stream_anomaly_alerts
from marketlens.streaming.common import close_feed, on_time
from marketlens.streaming.dedupe import read_quarantine, stream_dedupe_bars
from marketlens.streaming.gold_upsert import stream_gold_upsert
from marketlens.streaming.landing import stream_bronze_landing
from marketlens.streaming.latest_bar import stream_latest_bar
from marketlens.streaming.minute_bars import stream_minute_bars
from marketlens.streaming.minute_gold import MINUTE_GOLD_COLUMNS, score_minutes, stream_minute_gold
from marketlens.streaming.pauses import STRETCH_COLUMNS, active_stretches, stream_trading_pauses

from .compare import assert_same_rows

UTC = dt.timezone.utc
START = dt.datetime(2024, 2, 5, 3, 45, tzinfo=UTC)


def feed_rows(n=3000, seed=1):
    """Made-up one-second bars with copies, re-sends, late rows and dirty values."""
    rnd = random.Random(seed)
    rows = []
    price = {"^IDX": 1000.0, "AAA.NS": 50.0, "bbb.ns": 20.0}
    for k in range(n):
        ticker = rnd.choice(["^IDX", "^IDX", "AAA.NS", "bbb.ns"])
        t = START + dt.timedelta(seconds=k * 7 + rnd.randint(0, 5))
        price[ticker] *= 1 + rnd.gauss(0, 0.004)
        p = price[ticker]
        r = rnd.random()
        lag = dt.timedelta(seconds=rnd.uniform(0.2, 3))
        if r < 0.03:
            lag = dt.timedelta(minutes=rnd.uniform(1, 360))
        row = [t, p, p * 1.001, p * 0.999, p, p, 0.0 if ticker == "^IDX" else float(rnd.randint(1, 50)), ticker, t + lag]
        if rnd.random() < 0.01:
            row[4] = None
        if rnd.random() < 0.01:
            row[2] = float("nan")
        rows.append(tuple(row))
        if rnd.random() < 0.02:
            rows.append(tuple(row))
        if rnd.random() < 0.02:
            rows.append(tuple(row[:8] + [row[8] + dt.timedelta(seconds=rnd.uniform(5, 900))]))
    return rows


def land(spark, rows, folder, pieces, start_piece=0):
    """Write rows as ingested_at-ordered files, one sub-folder per piece."""
    rows = sorted(rows, key=lambda r: r[8])
    size = -(-len(rows) // pieces)
    for i in range(pieces):
        part = rows[i * size:(i + 1) * size]
        spark.createDataFrame(part, LANDED_BARS).coalesce(1).write.parquet(f"{folder}/p{start_piece + i:04d}")


def end_marker(rows):
    """A made-up bar a day after the feed, so every real minute passes the watermark."""
    t = max(r[0] for r in rows) + dt.timedelta(days=1)
    return [(t, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "~END", t + dt.timedelta(seconds=1))]


def test_landing_survives_restart(spark):
    rows = feed_rows(800)
    root = scratch_dir(spark, "t_stream_landing")
    half = sorted(rows, key=lambda r: r[8])
    land(spark, half[:400], f"{root}/landing", 2)
    stream_bronze_landing(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ckpt", files_per_batch=1)
    land(spark, half[400:], f"{root}/landing", 2, start_piece=2)
    out = stream_bronze_landing(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ckpt", files_per_batch=1)
    assert_same_rows([tuple(r) for r in out.collect()], rows)


def test_dedupe_law_and_restart(spark):
    rows = feed_rows(1500, seed=2)
    root = scratch_dir(spark, "t_stream_dedupe")
    ordered = sorted(rows, key=lambda r: r[8])
    land(spark, ordered[:700], f"{root}/landing", 2)
    args = (f"{root}/landing", f"{root}/result", f"{root}/q", f"{root}/ckpt")
    stream_dedupe_bars(spark, *args, files_per_batch=1)
    land(spark, ordered[700:], f"{root}/landing", 2, start_piece=2)
    marker = end_marker(rows)
    land(spark, marker, f"{root}/landing", 1, start_piece=4)
    land(spark, [marker[0][:8] + (marker[0][8] + dt.timedelta(seconds=1),)], f"{root}/landing", 1, start_piece=5)
    out = stream_dedupe_bars(spark, *args, files_per_batch=1).where(F.col("ticker") != "~END")
    result = [tuple(r) for r in out.collect()]
    quarantine = [tuple(r) for r in read_quarantine(spark, f"{root}/q").collect()]
    df = spark.createDataFrame(rows, LANDED_BARS)
    timely = df.where(on_time("10 minutes"))
    want = (
        timely.groupBy("ticker", "bar_time")
        .agg(F.min(F.struct("ingested_at", "open", "high", "low", "close", "adj_close", "volume")).alias("m"))
        .select("bar_time", "m.open", "m.high", "m.low", "m.close", "m.adj_close", "m.volume", "ticker", "m.ingested_at")
    )
    assert_same_rows(result, [tuple(r) for r in want.collect()])
    assert_same_rows(quarantine, [tuple(r) for r in df.where(~on_time("10 minutes")).collect()])
    keys = {(r[7], r[0]) for r in result}
    assert len(keys) == len(result)


def test_minute_bars_and_alerts_equal_batch(spark):
    rows = feed_rows(3000, seed=3)
    root = scratch_dir(spark, "t_stream_minutes")
    land(spark, rows, f"{root}/landing", 4)
    marker = end_marker(rows)
    land(spark, marker, f"{root}/landing", 1, start_piece=4)
    land(spark, [marker[0][:8] + (marker[0][8] + dt.timedelta(seconds=1),)], f"{root}/landing", 1, start_piece=5)
    bars = stream_minute_bars(
        spark, f"{root}/landing", f"{root}/minutes", f"{root}/q", f"{root}/ckpt", files_per_batch=1
    ).where(F.col("ticker") != "~END")
    timely = spark.createDataFrame(rows, LANDED_BARS).where(on_time("10 minutes"))
    want = resample_minutes(timely)
    got_rows = [tuple(r) for r in bars.collect()]
    assert_same_rows(got_rows, [tuple(r) for r in want.collect()])

    alerts = stream_anomaly_alerts(spark, f"{root}/minutes", f"{root}/alerts", f"{root}/ckpt_alerts")
    expected = []
    by_ticker = {}
    for r in sorted(got_rows, key=lambda r: (r[0], r[1])):
        by_ticker.setdefault(r[0], []).append(r)
    for ticker, series in by_ticker.items():
        closes = [r[5] for r in series]
        rets = [None] + [
            (c - p) / p if p not in (None, 0.0) else None for p, c in zip(closes, closes[1:])
        ]
        for i, r in enumerate(series):
            z = frame_zscore(rets[max(0, i - 20): i + 1], rets[i])
            if z is not None and abs(z) > 2:
                expected.append((ticker, r[1], r[5], rets[i], z, "SPIKE" if z > 2 else "CRASH"))
    got_alerts = [tuple(r) for r in alerts.where(F.col("ticker") != "~END").collect()]
    assert expected, "the feed should produce some alerts"
    assert_same_rows(got_alerts, expected, rel=1e-9)


def test_minutes_take_the_earliest_delivery_and_none_is_missing_after_the_end(spark):
    root = scratch_dir(spark, "t_stream_earliest")
    bar = lambda second, price, lag: (
        START + dt.timedelta(seconds=second), *[price] * 5, 1.0, "AAA.NS", START + dt.timedelta(seconds=second + lag)
    )
    # Made-up deliveries of one second with different prices, the later one first in the file.
    rows = [bar(5, 9.0, 30), bar(5, 5.0, 1), *[bar(60 * m, 6.0 + m, 1) for m in range(1, 20)]]
    spark.createDataFrame(rows, LANDED_BARS).coalesce(1).write.parquet(f"{root}/landing/p0")
    args = (f"{root}/landing", f"{root}/minutes", f"{root}/q", f"{root}/ckpt")
    before = stream_minute_bars(spark, *args).count()
    close_feed(spark, f"{root}/landing")
    bars = stream_minute_bars(spark, *args)
    want = resample_minutes(spark.createDataFrame(rows, LANDED_BARS))
    assert before < bars.count() == 20
    assert_same_rows([tuple(r) for r in bars.collect()], [tuple(r) for r in want.collect()])
    assert bars.orderBy("minute").first()["close"] == 5.0


def test_latest_bar(spark):
    rows = feed_rows(1200, seed=4)
    root = scratch_dir(spark, "t_stream_latest")
    land(spark, rows, f"{root}/landing", 3)
    out = stream_latest_bar(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt", files_per_batch=1)
    best = {}
    for r in rows:
        vals = (r[1], r[2], r[3], r[4], r[6])
        if any(v is None or v != v for v in vals):
            continue
        key = (r[0], -r[8].timestamp())
        if r[7] not in best or key > best[r[7]][0]:
            best[r[7]] = (key, (r[7], r[0], r[1], r[2], r[3], r[4], r[6], r[8]))
    assert_same_rows([tuple(r) for r in out.collect()], [v for _, v in best.values()])


def test_gold_upsert_stream_equals_rebuild(spark):
    rnd = random.Random(8)
    rows = []
    day0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for ticker in ("AAA.NS", "BBB.NS"):
        p = 10.0
        for d in range(60):
            t = day0 + dt.timedelta(days=d)
            p *= 1 + rnd.gauss(0, 0.02)
            late = dt.timedelta(days=rnd.choice([0, 0, 0, 30])) + dt.timedelta(hours=12)
            rows.append((t, p, p, p, p, p, 100.0, ticker, t + late))
    root = scratch_dir(spark, "t_stream_gold")
    land(spark, rows, f"{root}/landing", 3)
    sectors = spark.createDataFrame([("AAA.NS", "IT")], SECTOR_MAP)
    out = stream_gold_upsert(
        spark, f"{root}/landing", sectors, f"{root}/silver", f"{root}/gold", f"{root}/ckpt", files_per_batch=1, buckets=2
    )
    want = gold_from_silver(silver_from_landed(spark.createDataFrame(rows, LANDED_BARS), sectors))
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in want.select(*GOLD_COLUMNS).collect()])


def test_minute_bars_resume_from_checkpoint(spark):
    rows = feed_rows(2000, seed=6)
    root = scratch_dir(spark, "t_stream_minutes_restart")
    ordered = sorted(rows, key=lambda r: r[8])
    args = (f"{root}/landing", f"{root}/minutes", f"{root}/q", f"{root}/ckpt")
    land(spark, ordered[:1000], f"{root}/landing", 2)
    first = stream_minute_bars(spark, *args, files_per_batch=1).count()
    land(spark, ordered[1000:], f"{root}/landing", 2, start_piece=2)
    marker = end_marker(rows)
    land(spark, marker, f"{root}/landing", 1, start_piece=4)
    land(spark, [marker[0][:8] + (marker[0][8] + dt.timedelta(seconds=1),)], f"{root}/landing", 1, start_piece=5)
    bars = stream_minute_bars(spark, *args, files_per_batch=1).where(F.col("ticker") != "~END")
    got = [tuple(r) for r in bars.collect()]
    want = resample_minutes(spark.createDataFrame(rows, LANDED_BARS).where(on_time("10 minutes")))
    assert 0 < first < len(got)
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_minute_indicators_do_not_depend_on_batches_or_restarts(spark):
    rows = feed_rows(2500, seed=5)
    root = scratch_dir(spark, "t_minute_gold")
    ordered = sorted(rows, key=lambda r: r[8])
    paths = [f"{root}/{name}" for name in ("gold", "context", "checkpoint/gold")]
    for part in range(3):  # a stop and a restart after each part of the feed
        land(spark, ordered[part * 1000 : (part + 1) * 1000], f"{root}/landing", 1, start_piece=part)
        if part == 2:
            close_feed(spark, f"{root}/landing")
        minutes = stream_minute_bars(spark, f"{root}/landing", f"{root}/minutes", f"{root}/late", f"{root}/checkpoint/minutes")
        found = stream_minute_gold(spark, f"{root}/minutes", *paths)
    wanted = add_indicators(minutes, order_by="minute").select(*MINUTE_GOLD_COLUMNS).collect()
    assert len(wanted) > 300
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in wanted])


def test_a_repeated_batch_of_minutes_is_scored_once(spark):
    root = scratch_dir(spark, "t_minute_repeat")
    bars = [("A", START + dt.timedelta(minutes=i), 1.0, 2.0, 1.0, 1.0 + i % 7) for i in range(90)]
    minutes = spark.createDataFrame(bars, "ticker string, minute timestamp, open double, high double, low double, close double")
    score = score_minutes(spark, f"{root}/gold", f"{root}/context")
    for batch, (start, stop) in ((0, (0, 30)), (1, (30, 60)), (1, (30, 60)), (2, (60, 90)), (2, (60, 90))):
        score(spark.createDataFrame(bars[start:stop], minutes.schema), batch)
    found = spark.read.parquet(f"{root}/gold").select(*MINUTE_GOLD_COLUMNS)
    wanted = add_indicators(minutes, order_by="minute").select(*MINUTE_GOLD_COLUMNS)
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in wanted.collect()])


def test_late_rows_join_stored_stretches(spark):
    root = scratch_dir(spark, "t_pauses")
    bar = lambda minute, day=0: (START + dt.timedelta(days=day, minutes=minute), *[1.0] * 6, "A", START + dt.timedelta(days=day, minutes=minute))
    paths = [f"{root}/{name}" for name in ("landing", "seconds", "stretches", "checkpoint")]
    land(spark, [bar(0), bar(0), bar(30), bar(61), bar(0, 1)], paths[0], 1)
    spans = lambda df: sorted((r["stretch_start"], r["stretch_end"], r["bars"], r["resumes_at"]) for r in df.collect())
    local = lambda minute, day=0: bar(minute, day)[0].astimezone().replace(tzinfo=None)
    first = spans(stream_trading_pauses(spark, *paths))
    assert first == [(local(0), local(30), 2, local(61)), (local(61), local(61), 1, None), (local(0, 1), local(0, 1), 1, None)]
    land(spark, [bar(45)], paths[0], 1, start_piece=1)  # lands late and closes the pause
    joined = stream_trading_pauses(spark, *paths)
    assert spans(joined) == [(local(0), local(61), 4, None), (local(0, 1), local(0, 1), 1, None)]


def test_stretches_of_a_feed_equal_those_of_the_table_at_rest(spark):
    rows = feed_rows(1500, seed=8)
    root = scratch_dir(spark, "t_pauses_feed")
    land(spark, rows, f"{root}/landing", 3)
    paths = [f"{root}/{name}" for name in ("landing", "seconds", "stretches", "checkpoint")]
    found = stream_trading_pauses(spark, *paths, pause_seconds=60, files_per_batch=1, span="month")
    wanted = active_stretches(spark.createDataFrame(rows, LANDED_BARS), 60).select(*STRETCH_COLUMNS)
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in wanted.collect()])
