"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to three diagonals by Householder reflections. Bisection on
Sturm counts then finds the wanted eigenvalues without the others, and inverse
iteration their vectors.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix norm have their vectors made orthogonal.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Main diagonal, side diagonal and the reflections that lead to them."""
    rest = np.array(matrix, float)
    diagonal, side, mirrors = [], [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        length = np.linalg.norm(mirror)
        side.append(-np.copysign(length, mirror[0]))
        mirror[0] -= side[-1]
        norm = np.linalg.norm(mirror)
        mirror = mirror / norm if norm else mirror
        rest = rest[1:, 1:]
        turned = rest @ mirror
        turned -= (mirror @ turned) * mirror
        rest = rest - 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
        mirrors.append(mirror)
    return np.array([*diagonal, *rest[:, 0]]), np.array(side), mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each of ``values`` (signs of a Sturm sequence)."""
    tiny = np.finfo(float).tiny / EPS
    pivot = np.full(len(values), 1.0)
    count = np.zeros(len(values), int)
    for d, e in zip(diagonal, [0.0, *side]):
        pivot = d - values - e * e / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, each halved down to rounding."""
    reach = np.abs([0.0, *side]) + np.abs([*side, 0.0])
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    margin = EPS * max(abs(low[0]), abs(high[0]), np.finfo(float).tiny) * len(diagonal)
    low, high = low - margin, high + margin
    ranks = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        beyond = count_below(diagonal, side, middle) >= ranks
        high, low = np.where(beyond, middle, high), np.where(beyond, low, middle)


def solve_shifted(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) z = right for the three-diagonal T, exchanging rows for stability."""
    n, floor = len(diagonal), EPS * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), 1e-300)
    right = right.copy()
    rows = np.zeros((n, 3))
    current = [diagonal[0] - shift, side[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [side[i], diagonal[i + 1] - shift, side[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            right[i], right[i + 1] = right[i + 1], right[i]
        if current[0] == 0:
            current[0] = floor
        factor = below[0] / current[0]
        rows[i] = current
        right[i + 1] -= factor * right[i]
        current = [below[1] - factor * current[1], below[2] - factor * current[2], 0.0]
    rows[-1] = current
    if abs(rows[-1, 0]) < floor:
        rows[-1, 0] = floor
    solution = np.zeros(n + 2)
    for i in reversed(range(n)):
        solution[i] = (right[i] - rows[i, 1] * solution[i + 1] - rows[i, 2] * solution[i + 2]) / rows[i, 0]
    return solution[:n]


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order and their unit vectors as rows."""
    k = min(k, len(matrix))
    size = np.abs(matrix).max(initial=0)
    if k == 0 or size == 0:
        return np.zeros(k), np.eye(len(matrix))[:k]
    diagonal, side, mirrors = tridiagonal(matrix / size)
    values = largest_eigenvalues(diagonal, side, k)
    near = CLUSTER * np.abs(values).max()
    start = np.random.default_rng(0)
    vectors = np.zeros((k, len(matrix)))
    for i, value in enumerate(values):
        close = vectors[:i][np.abs(values[:i] - value) <= near]
        vector = start.standard_normal(len(matrix))
        for _ in range(5):
            vector = solve_shifted(diagonal, side, value, vector / np.linalg.norm(vector))
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= close.T @ (close @ vector)
        vectors[i] = vector / np.linalg.norm(vector)
    for place in reversed(range(len(mirrors))):
        part = vectors[:, place + 1:]
        part -= 2 * np.outer(part @ mirrors[place], mirrors[place])
    return values * size, vectors
