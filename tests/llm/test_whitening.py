"""Whitening against numpy's eigenvectors on small tables."""

import numpy as np
import pytest

from sysvault.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def whole(vectors) -> np.ndarray:
    return np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(good)]
    rows += [(7, good[7].tolist(), "x", None), (None, good[8].tolist(), None, None)]  # repeated and without an id
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], [3e38] + [0.0] * 11]
    docs = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA).repartition(4)
    out = whiten(docs).collect()
    x = whole([r[1] for r in rows])
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    expected = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    assert len(out) == 8 * n and {r["n"] for r in out} == {n}
    assert all(r["identity_error"] < 1e-9 for r in out)
    by_key = {}
    for r in out:
        by_key.setdefault((r["vec_id"], r["component"]), []).append(r)
    signs = [np.sign(by_key[0, c][0]["whitened"] * expected[0, c - 1]) for c in range(1, 9)]
    for i, row in enumerate(rows):
        for c in range(1, 9):
            for r in by_key[row[0], c]:
                assert r["whitened"] * signs[c - 1] == pytest.approx(expected[i, c - 1], abs=1e-8)
                assert int(r["deviation"]) == int(((n * x[i] - sums) ** 2).sum())
                assert r["explained"] == pytest.approx(values[-c] / covariance.trace())


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [1.0, 2.0], None, None)] * 3])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [7, 7 - 1e-9, 2, 0, 0], [1e9, 1, 1e-3, 0, 0]])
def test_eigenpairs_also_when_equal_or_close(values):
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(5, 5)))[0]
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 5)
    expected = [v for v in values if v > 1e-12 * values[0]]
    assert found == pytest.approx(expected, rel=1e-6)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-9)
    assert matrix @ vectors.T == pytest.approx(vectors.T * found, abs=1e-8 * values[0])


def test_inertia_counts():
    rng = np.random.default_rng(6)
    for size in (1, 2, 5, 20):
        matrix = rng.normal(size=(size, size))
        matrix += matrix.T
        for shift in rng.normal(size=5):
            assert eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
