"""Whitening on made-up vectors, against numpy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import whitening
from airshed.llm.symmetric_eigen import leading_eigenpairs

RNG = np.random.default_rng(5)
TURN = np.linalg.qr(RNG.standard_normal((30, 30)))[0]


@pytest.mark.parametrize("matrix", [
    np.cov(RNG.standard_normal((80, 30)).T), np.cov(RNG.standard_normal((10, 30)).T), np.eye(30), np.zeros((4, 4)),
    np.array([[3.0]]), np.array([[2.0, 1.0], [1.0, 2.0]]),
    TURN @ np.diag([9.0] * 4 + [9 - 1e-10] * 3 + [1.0] * 23) @ TURN.T, np.diag(np.arange(20.0)) * 1e150,
], ids=["full", "low-rank", "identity", "zero", "single", "pair", "clusters", "huge"])
def test_eigenpairs_are_exact_and_orthogonal(matrix):
    count = min(len(matrix), 16)
    values, vectors = leading_eigenpairs(matrix, count)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:count] / scale, atol=1e-13)
    assert np.abs((matrix @ vectors - vectors * values) / scale).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def vectors_of(spark, rows, kind="double"):
    return spark.createDataFrame(
        [(i, None if row is None else [None if c is None else c for c in row], "x") for i, row in enumerate(rows)],
        f"vec_id long, embedding array<{kind}>, line string")


def test_whitened_vectors_match_numpy(spark):
    data = (RNG.standard_normal((200, 6)) * [5, 4, 3, 2, 1, 0] * 10).round().astype(int) + 10 ** 9
    rows = data.tolist() + data[:50].tolist() * 3 + [None, [None] * 6, [1, 2], []]  # copies and unusable vectors
    frame = vectors_of(spark, rows, "long")
    model = whitening.fit(frame)
    distinct = np.unique(data, axis=0)
    assert model.count == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist()
    assert len(model.variances) == 5 and model.identity_error < 1e-10
    values, axes = np.linalg.eigh(np.cov((distinct - 10 ** 9).T, bias=True))
    wanted = (data - 10 ** 9 - (distinct - 10 ** 9).mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    found = whitening.whiten(frame, model).orderBy("vec_id").collect()
    assert np.allclose(np.abs([row.whitened for row in found[:200]]), np.abs(wanted), atol=1e-9)
    assert [row.whitened for row in found[-4:]] == [None] * 4 and found[0].line == "x"


def test_vectors_without_spread_or_numbers(spark):
    bad = vectors_of(spark, [None, [float("nan"), 1.0], [float("inf"), 1.0], []])
    assert whitening.fit(bad) is None and whitening.fit(bad.where(F.lit(False))) is None
    same = vectors_of(spark, [[1.5, 2.5]] * 4)
    model = whitening.fit(same)
    assert model.count == 1 and len(model.variances) == 0
    assert [row.whitened for row in whitening.whiten(same, model).collect()] == [[]] * 4
