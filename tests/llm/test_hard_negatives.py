"""Mined negatives equal a brute-force search, on vectors that the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor boolean"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows):
    usable = [
        (i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label)
        for i, v, label, _ in rows
        if label is not None and v is not None and None not in v and np.isfinite(v).all()
    ]
    out = []
    for i, anchor, label in (row for row in usable if row[0] % 10 == 0):
        ranked = sorted((-int(anchor @ v), j, other) for j, v, other in usable if j != i)
        for minus, positive, _ in [row for row in ranked if row[2] == label][:5]:
            fits = [(j, -s) for s, j, other in ranked if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(i, positive, rank, j, -minus, s) for rank, (j, s) in enumerate(fits[:10], 1)]
    return sorted(out)


def made_up_rows(kind, count=400, dims=6):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, dims))
    labels = rng.integers(0, 4, count)
    vectors = centres[labels] + rng.normal(size=(count, dims))
    if kind == "copies":
        vectors[::3] = vectors[0]
    if kind == "ties":
        vectors = np.round(vectors)
    return [(i, vectors[i].tolist(), int(labels[i]), i % 10 == 0) for i in range(count)]


@pytest.mark.parametrize("kind", ["clusters", "copies", "ties"])
@pytest.mark.parametrize("sizes", [(10_000, 20_000), (70, 15)])
def test_equals_brute_force(spark, monkeypatch, kind, sizes):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", sizes[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", sizes[1])
    rows = made_up_rows(kind)
    mined = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("anchor"))
    assert mined.columns == COLUMNS
    assert sorted(map(tuple, mined.collect())) == brute_force(rows)


def test_unusable_and_repeated_rows(spark):
    rows = made_up_rows("clusters", 60, 3)
    odd = [(101, None, 1, False), (102, [1.0, None, 2.0], 1, False), (103, [float("nan")] * 3, 1, True), (104, [1.0] * 3, None, True)]
    mined = hard_negatives.mine(spark.createDataFrame(rows + rows[:20] + odd, SCHEMA), F.col("anchor"))
    assert sorted(map(tuple, mined.collect())) == brute_force(rows)


def test_empty_table_and_lonely_anchor(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("anchor")).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, True), (1, [1.0], 2, None)], SCHEMA)
    assert hard_negatives.mine(alone, F.col("anchor")).count() == 0


def test_large_entries_stay_exact():
    vectors = np.array([[1 << 40, 3], [1 << 40, 2], [-(1 << 40), 1]])
    kind = hard_negatives._number_type(vectors, vectors)
    index = hard_negatives.MultiIndex(np.arange(3), np.zeros(3, int), vectors.astype(kind))
    (found,) = index.search(vectors[0].astype(kind), np.ones(3, bool), [(-float("inf"), float("inf"))], 2)
    assert index.ids[found].tolist() == [0, 1]


def test_search_stops_early_when_certain():
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(500, 8)) + 40 * centre for centre in np.eye(8)])
    index = hard_negatives.MultiIndex(np.arange(4000), np.zeros(4000, int), vectors)
    index.search(40 * np.eye(8)[0], np.ones(4000, bool), [(-np.inf, np.inf)], 5)
    assert np.isinf(index.scores).any()
