"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, Sturm counts bracket the wanted
eigenvalues, and inverse iteration finds their vectors. Vectors of close eigenvalues are
made orthogonal to each other after every step.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer to each other than this share of the largest form one cluster.
CLOSE = 1e-3
STEPS = 5
TINY = np.finfo(float).tiny


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections, first to last."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length > 0:
            length = -np.copysign(length, v[0])
            v[0] -= length
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            w = 2 * rest @ v
            w -= (v @ w) * v
            rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = length
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def largest(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected to double precision."""
    around = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    squares, wanted = np.concatenate([[0], beside ** 2]), np.arange(1, count + 1)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above, pivot = np.zeros(count, int), np.ones(count)
        for d, s in zip(diagonal, squares):
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < TINY ** 0.5, -TINY ** 0.5, pivot)
            above += pivot > 0
        enough = above >= wanted
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)


def shifted_solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray,
                  right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) z = right for each shift and column, with row exchanges."""
    n, least = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), TINY ** 0.5)
    safe = lambda p: np.where(np.abs(p) < least, least, p)
    rows, after = [], np.concatenate([beside, [0.0]])
    first, second, value = diagonal[0] - shifts, np.full(len(shifts), after[0]), right[0]
    for i in range(1, n):
        left, middle, last = beside[i - 1], diagonal[i] - shifts, after[i]
        swap = np.abs(left) > np.abs(first)
        p0, p1 = safe(np.where(swap, left, first)), np.where(swap, middle, second)
        p2, p = np.where(swap, last, 0.0), np.where(swap, right[i], value)
        factor = np.where(swap, first, left) / p0
        rows.append((p0, p1, p2, p))
        value = np.where(swap, value, right[i]) - factor * p
        first = np.where(swap, second, middle) - factor * p1
        second = np.where(swap, 0.0, last) - factor * p2
    z = np.zeros((n + 2, len(shifts)))
    z[n - 1] = value / safe(first)
    for i in range(n - 2, -1, -1):
        p0, p1, p2, p = rows[i]
        z[i] = (p - p1 * z[i + 1] - p2 * z[i + 2]) / p0
    return z[:n]


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Of a vector and its opposite, the one whose largest entry is positive is returned.
    """
    count = min(count, len(matrix))
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = largest(diagonal, beside, count)
    gaps = values[:-1] - values[1:] > CLOSE * max(np.abs(values).max(initial=0), TINY)
    clusters = np.split(np.arange(count), np.flatnonzero(gaps) + 1)
    vectors = np.random.default_rng(1).normal(size=(len(matrix), count))
    for _ in range(STEPS):
        vectors = shifted_solve(diagonal, beside, values, vectors)
        vectors /= np.abs(vectors).max(0)
        for cluster in clusters:
            vectors[:, cluster] = np.linalg.qr(vectors[:, cluster])[0]
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    top = vectors[np.abs(vectors).argmax(0), np.arange(count)]
    return values, vectors * np.where(top < 0, -1.0, 1.0)
