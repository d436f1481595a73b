"""Leading eigenpairs of a dense symmetric matrix, to double precision."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction: diagonal, off-diagonal, and ``q`` with ``matrix = q @ t @ q.T``."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1:, k].copy()
        norm = np.linalg.norm(mirror)
        if norm == 0:
            continue
        mirror /= norm
        mirror[0] += 1.0 if mirror[0] >= 0 else -1.0
        mirror /= np.linalg.norm(mirror)
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value of ``at``, by the signs of a Sturm sequence."""
    squares = np.concatenate(([0.0], off ** 2))
    count, pivot = np.zeros(len(at), dtype=int), np.ones(len(at))
    for d, square in zip(diagonal, squares):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < EPS ** 2, -EPS ** 2, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until no double lies between its bounds."""
    radius = np.concatenate(([0.0], np.abs(off))) + np.concatenate((np.abs(off), [0.0]))
    margin = EPS * len(diagonal) * (np.abs(diagonal) + radius).max()
    low = np.full(count, (diagonal - radius).min() - margin)
    high = np.full(count, (diagonal + radius).max() + margin)
    rank = len(diagonal) - np.arange(count)  # eigenvalues up to and including the one sought
    while True:
        middle = low + (high - low) / 2
        inner = (middle > low) & (middle < high)
        if not inner.any():
            return middle
        below = count_below(diagonal, off, middle) >= rank
        high, low = np.where(inner & below, middle, high), np.where(inner & ~below, middle, low)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(t - shift) x = right`` by elimination with row exchanges; zero pivots become tiny ones."""
    size = len(diagonal)
    upper = np.zeros((size, 3))
    x = right.astype(float).copy()
    row = np.array([diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0])
    for k in range(size - 1):
        below = np.array([off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < size else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[k], x[k + 1] = x[k + 1], x[k]
        if row[0] == 0:
            row[0] = EPS
        factor = below[0] / row[0]
        upper[k] = row
        x[k + 1] -= factor * x[k]
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
    upper[-1] = row
    if abs(upper[-1, 0]) < EPS:
        upper[-1, 0] = EPS
    for k in range(size - 1, -1, -1):
        x[k] -= upper[k, 1:size - k] @ x[k + 1:k + 3]
        x[k] /= upper[k, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The matrix is reduced to tridiagonal form, eigenvalues are bisected there, and
    inverse iteration finds their vectors. Vectors of eigenvalues that lie close
    together are made orthogonal to each other in every step.
    """
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off, q = tridiagonalize(matrix / scale)  # the steps above expect entries near one
    values = leading_eigenvalues(diagonal, off, count)
    random = np.random.default_rng(0)
    vectors = np.zeros((len(diagonal), count))
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3:
            cluster = k
        near = vectors[:, cluster:k]
        # Equal eigenvalues are told apart by a few units in the last place.
        shift = value - (k - cluster) * 4 * EPS
        vector = random.standard_normal(len(diagonal))
        for _ in range(4):
            vector = solve_shifted(diagonal, off, shift, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values * scale, q @ vectors
