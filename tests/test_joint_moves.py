"""Closed groups equal those found by trying every set of dates' tickers."""

import datetime as dt
import itertools
import random

import pytest

from marketlens.operators.joint_moves import joint_moves

SCHEMA = "ticker string, date date, anomaly_flag string"


def all_groups(rows, least):
    out = set()
    for flag in ("SPIKE", "CRASH"):
        days = {}
        for ticker, date, found in rows:
            if found == flag and ticker is not None:
                days.setdefault(ticker, set()).add(date)
        for size in range(2, len(days) + 1):
            for group in itertools.combinations(sorted(days), size):
                shared = set.intersection(*(days[t] for t in group))
                if len(shared) >= least and not any(shared <= days[t] for t in days if t not in group):
                    out.add((flag, group, len(shared)))
    return out


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_equals_brute_force(spark, share):
    rng = random.Random(share)
    rows = []
    for day in range(12):
        for ticker in "abcdEFGh":
            flag = rng.choice(["SPIKE", "CRASH"]) if rng.random() < share else "NORMAL"
            rows.append((ticker, dt.date(2024, 1, 1 + day), flag))
    rows += [(None, dt.date(2024, 1, 1), "SPIKE"), rows[0]]
    found = joint_moves(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = [(r["anomaly_flag"], tuple(r["tickers"]), r["joint_dates"]) for r in found]
    assert len(groups) == len(set(groups))
    assert set(groups) == all_groups(rows, 3)


def test_no_flagged_rows(spark):
    assert joint_moves(spark.createDataFrame([("a", dt.date(2024, 1, 1), "NORMAL")], SCHEMA)).count() == 0
