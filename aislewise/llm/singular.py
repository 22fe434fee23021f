"""Singular values and right singular vectors of a small square matrix by way of its bidiagonal form.

Householder reflections make the matrix bidiagonal. The differential quotient-difference algorithm with shifts (dqds) then finds all
squared singular values to high relative accuracy, and twisted factorisations give the vector of each value directly. For
matrices as wide as a vector of the data, never as long as the data.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector ``u`` for which ``x - 2 u (u @ x)`` has only its first entry left (zero if that is so already)."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u / size if size and np.any(x[1:]) else np.zeros_like(u)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and the orthogonal matrix that turns the bidiagonal form's right vectors into ``matrix``'s."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        u = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 1 < n:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _least_bound(q: list[float], e: list[float]) -> float:
    """A number that the smallest value can't be below: the inverse's trace is the sum of all inverse values."""
    d, total = q[0], 0.0
    for i in range(len(q)):
        if d <= 0:
            return 0.0
        total += 1 / d
        if i + 1 < len(q):
            d *= q[i + 1] / (d + e[i])
    return (1 - 8 * len(q) * EPS) / total


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, greatest first.

    Each dqds step takes a shift off all values. A shift never exceeds the smallest value, so that no step has to be taken back.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0)) or 1.0
    found, todo = [], [(((diagonal / scale) ** 2).tolist(), ((upper / scale) ** 2).tolist(), 0.0)]
    while todo:
        q, e, shifted = todo.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e)) if e[i] <= EPS * EPS * (shifted + min(q[i], q[i + 1])) or e[i] < 1e-290), None)
            if cut is not None:
                todo.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = _least_bound(q, e)
            d = q[0] - shift
            for i in range(len(e)):
                q[i] = d + e[i]
                ratio = q[i + 1] / q[i]
                e[i] *= ratio
                d = max(0.0, d * ratio - shift)
            q[-1] = d
            shifted += shift
        found.append(q[0] + shifted)
    return np.sort(found)[::-1] * scale**2


def _twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for one squared singular value.

    The matrix less the value is factored from the top and from the bottom; the two meet where the remaining pivot is least,
    which is where the vector is greatest, and both ways from there it follows by products alone.
    """
    n, tiny = len(diagonal), EPS * EPS * (np.abs(diagonal).max() + np.abs(upper).max(initial=0)) ** 2
    safe = lambda x: x if abs(x) > tiny else np.copysign(tiny, x)
    pivot = np.maximum(diagonal**2, tiny)
    step = upper * diagonal[:-1] / pivot[:-1]
    above, below, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    above[0] = -value
    for i in range(n - 1):
        down[i] = pivot[i] * step[i] / safe(pivot[i] + above[i])
        above[i + 1] = down[i] * step[i] * above[i] - value
    below[-1] = pivot[-1] - value
    for i in range(n - 2, -1, -1):
        ratio = pivot[i] / safe(pivot[i] * step[i] ** 2 + below[i + 1])
        up[i] = step[i] * ratio
        below[i] = below[i + 1] * ratio - value
    twist = int(np.argmin(np.abs(above + below + value)))
    vector = np.zeros(n)
    vector[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        vector[i] = -down[i] * vector[i + 1]
    for i in range(twist, n - 1):
        vector[i + 1] = -up[i] * vector[i]
    return vector / np.linalg.norm(vector)


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, and (as columns) the right singular vectors of up to ``most`` greatest that aren't zero.

    Values that agree to many digits have twisted vectors that may coincide. A vector is therefore freed of those before it, and one
    that is mostly used up starts anew from a random one and is found by inverse iteration.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, upper)
    n = len(values)
    real = int((values[:most] > values[0] * (n * EPS) ** 2 * 100).sum()) if n else 0
    gram = np.diag(diagonal**2 + np.append(0, upper**2)) + np.diag(upper * diagonal[:-1], 1) + np.diag(upper * diagonal[:-1], -1)
    vectors, rng = np.zeros((n, real)), np.random.default_rng(3)
    for k in range(real):
        before = vectors[:, :k]
        free = lambda v, before=before: v - before @ (before.T @ v)
        vector = free(_twisted_vector(diagonal, upper, values[k]))
        if np.linalg.norm(vector) < 0.9:
            shifted = gram - (values[k] + 4 * EPS * values[0]) * np.eye(n)
            vector = free(rng.normal(size=n))
            for _ in range(4):
                vector = free(np.linalg.solve(shifted, vector / np.linalg.norm(vector)))
        vector = free(vector / np.linalg.norm(vector))
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, right @ vectors
