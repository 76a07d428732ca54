"""Whitening against numpy's eigenvectors, and the solver on difficult matrices."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm.bidiagonal import right_singular
from quayside.llm.whitening import RESULT, whitened

DRAW = np.random.default_rng(7)
MATRICES = {
    "random": DRAW.normal(size=(40, 40)), "one": np.array([[3.0]]), "zero": np.zeros((4, 4)),
    "identity": np.eye(9), "repeated": np.diag([3.0, 1, 3, 2, 3, 2]),
    "rank 3": DRAW.normal(size=(12, 3)) @ DRAW.normal(size=(3, 12)),
    "close pairs": np.diag(abs(np.arange(21.0) - 10) + 21) + np.eye(21, k=1) + np.eye(21, k=-1),
    "blocks": np.kron(np.eye(5), DRAW.normal(size=(3, 3))),
    "graded": np.diag(10.0 ** -np.arange(8)) @ DRAW.normal(size=(8, 8)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_vectors(name):
    matrix = MATRICES[name]
    known = np.linalg.svd(matrix, compute_uv=False)
    squares, vectors = right_singular(matrix, len(matrix))
    assert np.allclose(np.sqrt(squares), known, rtol=1e-12, atol=1e-14 * known[0])
    rank = int((known > 1e-10 * known[0]).sum())
    v = vectors[:, :rank]
    assert np.allclose(v.T @ v, np.eye(rank), atol=1e-11)
    assert np.allclose(np.linalg.norm(matrix @ v, axis=0), known[:rank], atol=1e-12 * known[0])


def test_whitening_against_eigenvectors(spark):
    base = DRAW.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0])
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(900 + i, base[0].tolist()) for i in range(99)]
    odd = [(1000, None), (1001, []), (1002, [None] * 6), (1003, [float("inf")] * 6), (1004, [1.0] * 5),
           (1005, [1e300] * 6)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows + odd],
                                  "id long, v array<double>, n int").repartition(7)
    found = whitened(frame, "id", "v", 64, 1_000_000, components=16).toPandas()
    assert len(found) == len(rows) * 6

    x = np.floor(64 * np.array([v for _, v in rows])).astype("int64") + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    found = found.sort_values(["vec_id", "component"])
    white = found.whitened.to_numpy().reshape(-1, 6)
    assert np.allclose(abs(white[:, :5]), abs((x - sums / n) @ axes[:, :5] / np.sqrt(values[:5])), atol=1e-8)
    assert np.isnan(white[:, 5]).all()
    assert (found.deviation.to_numpy()[::6] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(found.explained[:6], values / values.sum(), atol=1e-12)
    assert (found.n == n).all() and found.identity_error.max() < 1e-9


def test_few_and_large_vectors(spark):
    def run(*vectors):
        frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)],
                                      "vec_id long, v array<double>")
        return whitened(frame, "vec_id", "v", 64, 0, components=16)

    assert run(None).count() == 0 and run(None).schema.simpleString() == (
        spark.createDataFrame([], RESULT).schema.simpleString())
    assert [tuple(r) for r in run([1.0], [1.0]).collect()] == [
        (i, 1, 1, 0, None, None, None) for i in (0, 1)]
    far = run([1e9, 0.0], [-1e9, 0.0], [0.0, 1.0]).where("component = 1").collect()
    assert [r.deviation for r in far] == [None, None, 3 ** 2 * 64 ** 2 - 2 * 3 * 64 * 64 + 64 ** 2]
    assert abs(far[0].whitened) == pytest.approx(1.5 ** 0.5)
