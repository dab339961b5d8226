"""Whitening equals an eigenvalue decomposition by numpy, on rows that the tests build."""

import numpy as np
import pytest

from marketlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, count):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - fit.mean(axis=0)) @ axes[:, :count] / np.sqrt(values[:count])
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), deviation, white, values[:count] / values.sum()


def test_equals_an_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)).tolist()
    vectors += vectors[:40]
    rows = whitening.whiten(frame(spark, vectors)).orderBy("vec_id", "component").collect()
    n, deviation, white, explained = expected(vectors, 4)
    found = np.array([r["whitened"] for r in rows]).reshape(-1, 4)
    signs = np.sign((found * white).sum(axis=0))
    assert {r["n"] for r in rows} == {n}
    assert [r["deviation"] for r in rows[::4]] == deviation.tolist()
    assert np.allclose(found, white * signs, atol=1e-9)
    assert np.allclose([r["explained"] for r in rows[:4]], explained, rtol=1e-12)
    assert rows[0]["identity_error"] < 1e-10


def test_unusable_vectors_are_left_out_and_short_ones_filled_up(spark):
    vectors = [[1.0, 2.0], [3.0, 5.0], [2.0, 1.0], [4.0], None, [None, 1.0], [float("nan"), 1.0], [1.0, float("inf")], []]
    rows = whitening.whiten(frame(spark, vectors)).collect()
    n, deviation, _, _ = expected([[1, 2], [3, 5], [2, 1], [4, 0], [0, 0]], 2)
    assert {(r["vec_id"], r["deviation"]) for r in rows} == set(zip([0, 1, 2, 3, 8], deviation.tolist()))
    assert {r["n"] for r in rows} == {n} and {r["component"] for r in rows} == {1, 2}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]]])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(frame(spark, vectors)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    vectors = [[1e8, 0.0], [-1e8, 1.0], [0.0, 0.0]]
    rows = whitening.whiten(frame(spark, vectors)).filter("component = 1").orderBy("vec_id").collect()
    assert [r["deviation"] is None for r in rows] == [True, True, False]


def test_triangles_are_reduced_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 3)).tolist()
    rows = whitening.whiten(frame(spark, vectors).repartition(7)).collect()
    assert rows[0]["identity_error"] < 1e-10 and len(rows) == 600


@pytest.mark.parametrize("kind", ["random", "equal", "clustered", "deficient", "graded"])
def test_solver_equals_numpy(kind):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    matrix = {
        "random": rng.normal(size=(200, 30)),
        "equal": np.eye(30) @ turn,
        "clustered": np.diag([5.0] * 3 + [5 + 1e-9] * 3 + [1.0] * 24) @ turn,
        "deficient": rng.normal(size=(4, 30)),
        "graded": np.diag(0.5 ** np.arange(30)) @ turn,
    }[kind]
    triangle = np.linalg.qr(np.vstack([matrix, np.zeros((30, 30))]), mode="r")
    values, axes = whitening.directions(triangle, 30)
    known = np.linalg.svd(matrix)[1] ** 2
    assert np.allclose(values, known[: len(values)], rtol=1e-9, atol=1e-13 * known[0])
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-9
    assert np.abs(matrix.T @ (matrix @ axes) - axes * values).max() < 1e-12 * known[0] * 30
