"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, the differential quotient-
difference algorithm with shifts finds its singular values to high relative accuracy,
and twisted factorisations give the vector of each.
"""

from __future__ import annotations

import numpy as np

NEGLIGIBLE = (100 * np.finfo(float).eps) ** 2
# Values closer than this, relative to their size, have their vectors made orthogonal.
CLOSE = 1e-3


def reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v such that x - 2 (v.x) v has zeros below its first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, w): matrix = u B w' with a on the diagonal of B and b above it."""
    m = matrix.astype(float)
    n = len(m)
    w = np.eye(n)
    for k in range(n):
        v = reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k + 2 < n:
            v = reflector(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), w


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list, list, list]:
    """One shifted transformation: the new q and e, and the differences on the way."""
    d, new_q, new_e, between = q[0] - shift, [], [], []
    for k, off in enumerate(e):
        between.append(d)
        new_q.append(d + off)
        if off:
            ratio = q[k + 1] / new_q[-1]
            new_e.append(off * ratio)
            d = d * ratio - shift
        else:
            new_e.append(0.0)
            d = q[k + 1] - shift
    between.append(d)
    return [*new_q, d], new_e, between


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    The differences d of an unshifted step hold the diagonal of the inverse of B B', so
    1 / sum(1 / d) is a Newton step towards the smallest value that never passes it.
    """
    found, todo = [], [([*map(float, a * a)], [*map(float, b * b)], 0.0)]
    while todo:
        q, e, base = todo.pop()
        cut = next((k for k, off in enumerate(e) if off <= NEGLIGIBLE * (base + q[k + 1])), None)
        if not e:
            found.append(base + max(q[0], 0.0))
        elif cut is not None:
            todo += [(q[:cut + 1], e[:cut], base), (q[cut + 1:], e[cut + 1:], base)]
        else:
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            plain = qd_step(q, e, 0.0)
            least = min(plain[2])
            shift = 1 / sum(1 / d for d in plain[2]) if least > 0 else 0.0
            shifted = qd_step(q, e, shift)
            # Rounding can carry a shift past the value it has all but reached.
            good = base + shift > base and min(shifted[2]) >= 0
            todo.append((*shifted[:2], base + shift) if good else (*plain[:2], base))
    return np.sort(found)[::-1]


def twisted_vector(lower: np.ndarray, upper: np.ndarray, at: int) -> np.ndarray:
    """The vector that is 1 at the twist and follows the two factors from there."""
    z = np.ones(len(lower) + 1)
    for i in range(at - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(at, len(upper)):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def vectors_of(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for its eigenvalues ``squares``, as columns."""
    tiny = np.finfo(float).eps * max(np.abs(a).max(), np.abs(b).max(initial=0), 1e-100)
    a = np.where(np.abs(a) < tiny, tiny, a)
    d, ell, n = a * a, b / a[:-1], len(a)
    columns: list[np.ndarray] = []
    for value in squares:
        lower, upper, down, up = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
        down[0], up[-1] = -value, d[-1] - value
        for i in range(n - 1):
            pivot = (down[i] + d[i]) or tiny * tiny
            lower[i] = d[i] * ell[i] / pivot
            down[i + 1] = lower[i] * ell[i] * down[i] - value
        for i in range(n - 2, -1, -1):
            if ell[i]:
                ratio = d[i] / ((d[i] * ell[i] ** 2 + up[i + 1]) or tiny * tiny)
                upper[i] = ell[i] * ratio
                up[i] = up[i + 1] * ratio - value
            else:
                up[i] = d[i] - value
        near = [z for z, other in zip(columns, squares) if abs(other - value) <= CLOSE * value]
        best, most = np.zeros(n), -1.0
        for at in np.argsort(np.abs(down + up + value), kind="stable"):
            z = twisted_vector(lower, upper, at)
            for _ in range(2):
                for other in near:
                    z = z - (z @ other) * other
            if (left := np.linalg.norm(z)) > most:
                best, most = z / (left or 1), left
            if most > 0.5:
                break
        columns.append(best)
    return np.array(columns).reshape(-1, n).T


def right_singular(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the k largest singular values, and their right vectors as columns."""
    a, b, w = bidiagonalise(matrix)
    squares = squared_values(a, b)[:k]
    return squares, w @ vectors_of(a, b, squares)
