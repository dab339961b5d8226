"""Every bar meets the index's latest bar of its day, compared with a search over all index bars."""

import datetime as dt
import random

from marketlens.operators.index_strength import index_relative_strength
from marketlens.schemas import LANDED_BARS

UTC = dt.timezone.utc
INDEX = "^MADEUP"


def made_up_bars():
    """Invented second bars on two days: an index with long gaps, repeated and unusable rows."""
    rng = random.Random(1)
    rows = []
    for day in (1, 2):
        start = dt.datetime(2024, 3, day, 23, 0, tzinfo=UTC)
        for ticker, share in ((INDEX, 0.01), ("AAA", 0.05), ("bbb ", 0.05)):
            for second in range(3590):
                if rng.random() < share and not (ticker == INDEX and (second < 400 or 1000 < second < 2500)):
                    at = start + dt.timedelta(seconds=second)
                    close = 0.0 if rng.random() < 0.05 else rng.choice([None, float("nan"), 5.0, 7.5, 9.0])
                    for lag in range(rng.choice([1, 1, 2])):
                        rows.append((at, 1.0, 1.0, 1.0, close, 1.0, 1.0, ticker, at + dt.timedelta(seconds=lag)))
    return rows


def test_equals_a_search_over_all_index_bars(spark):
    rows = made_up_bars()
    found = {(r["ticker"], r["bar_time"]): r for r in index_relative_strength(spark.createDataFrame(rows, LANDED_BARS), INDEX).collect()}
    kept = {(r[7], r[0]): r[4] for r in rows if r[4] is not None and r[4] == r[4]}
    index = sorted((at, close) for (ticker, at), close in kept.items() if ticker == INDEX)
    members = {key: close for key, close in kept.items() if key[0] != INDEX}
    assert len(found) == len(members) > 100
    unmatched = 0
    for (ticker, at), close in members.items():
        before = [(t, c) for t, c in index if t <= at and t.date() == at.date()]
        row = found[ticker, at.astimezone().replace(tzinfo=None)]
        if not before:
            unmatched += 1
            assert row["index_time"] is row["index_close"] is row["relative_strength"] is None
            continue
        assert (row["index_time"].astimezone(UTC), row["index_close"]) == before[-1]
        assert row["relative_strength"] == (close / before[-1][1] if before[-1][1] else None)
    assert unmatched


def test_a_feed_without_the_index_keeps_its_bars(spark):
    bars = spark.createDataFrame([row for row in made_up_bars() if row[7] == "AAA"], LANDED_BARS)
    rows = index_relative_strength(bars, INDEX)
    assert rows.count() == rows.where("index_time is null").count() > 0
    assert index_relative_strength(bars.limit(0), INDEX).count() == 0
