"""Singular values and right singular vectors of a small matrix, the strongest first.

Householder reflections reduce the matrix to an upper bidiagonal B.  The dqds
iteration finds the squared singular values of B without subtractions that
cancel, so small ones keep their leading digits too.  Twisted factorisations of
B'B, shifted by such a value, then give its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPS = np.finfo(float).eps
_NEGLIGIBLE = (10 * _EPS) ** 2
# Values closer than this, relative to the largest, share a cluster whose vectors are orthogonalised.
_CLUSTER = 1e-3


def _reflect(x: np.ndarray) -> np.ndarray:
    """The unit vector h for which (1 - 2hh')x is a multiple of the first axis."""
    h = x.copy()
    h[0] += np.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(h)
    return h / norm if norm else h


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and V, for a square matrix U B V'."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    v = np.eye(size)
    for k in range(size - 1):
        h = _reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k < size - 2:
            h = _reflect(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, above in enumerate(e):
        total = d + above
        if d < 0 or total <= 0:
            return None
        new_q.append(total)
        new_e.append(above * (q[i + 1] / total))
        d = d * (q[i + 1] / total) - shift
    if d < 0:
        return None
    return [*new_q, d], new_e


def _shifts(q: list[float], e: list[float]) -> Iterator[float]:
    """Shifts to try, from a close estimate of the smallest value down to 0.

    The last two rows bound the smallest value from above.  Halving that bound
    until a shift fits takes off at least a quarter of the value, so the iteration
    also ends where values lie close together.
    """
    last, before = q[-1] + e[-1], q[-2] + (e[-2] if len(q) > 2 else 0.0)
    half, product = (before - last) / 2, q[-2] * e[-1]
    bound = last - product / (half + np.copysign(np.hypot(half, product**0.5), half))
    coupling, room = (q[-3] * e[-2], q[-3] - bound) if len(q) > 2 else (0.0, 1.0)
    if room > 0 and 2 * coupling / room < bound:
        yield bound - 2 * coupling / room
    for halvings in range(1, 60):
        yield max(bound, 0.0) / 2**halvings
    yield 0.0


def squared_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Squared singular values of the bidiagonal with squares `q` on and `e` above its diagonal."""
    found: list[float] = []
    blocks = [(q.tolist(), e.tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        splits = [i for i, above in enumerate(e) if above <= _NEGLIGIBLE * (shifted + min(q[i], q[i + 1]))]
        if splits:
            at = splits[-1]
            blocks += [(q[: at + 1], e[:at], shifted), (q[at + 1 :], e[at + 1 :], shifted)]
            continue
        for attempt in _shifts(q, e):
            step = _qd_step(q, e, attempt)
            if step:
                blocks.append((*step, shifted + attempt))
                break
        else:
            # Only a zero on the diagonal stops an unshifted step: it is a singular value of 0.
            blocks.append(([max(x, _EPS**2 * max(q)) for x in q], e, shifted))
    return found


class _Twisted:
    """B'B minus `value`, factored from both ends to the row where they meet best."""

    def __init__(self, q: np.ndarray, e: np.ndarray, value: float) -> None:
        size = len(q)
        self.floor = _EPS * max(q.max(), value) + np.finfo(float).tiny
        self.down, self.up = np.zeros(size), np.zeros(size)
        above, below = np.zeros(size), np.zeros(size)
        ratio = np.sqrt(e / q[:-1])
        s, self.tops = -value, np.zeros(size)
        for i in range(size):
            above[i] = s
            self.tops[i] = self._clear(s + q[i])
            if i < size - 1:
                self.down[i] = q[i] * ratio[i] / self.tops[i]
                s = self.down[i] * ratio[i] * s - value
        p, self.bottoms = q[-1] - value, np.zeros(size)
        below[-1] = p
        self.bottoms[-1] = self._clear(p)
        for i in range(size - 2, -1, -1):
            pivot = self._clear(e[i] + p)
            self.bottoms[i + 1] = pivot
            self.up[i] = q[i] * ratio[i] / pivot
            p = p * (q[i] / pivot) - value
            below[i] = p
        twist = above + below + value
        self.at = int(np.argmin(np.abs(twist)))
        self.pivots = np.concatenate([self.tops[: self.at], [self._clear(twist[self.at])], self.bottoms[self.at + 1 :]])

    def _clear(self, pivot: float) -> float:
        return pivot if abs(pivot) > self.floor else float(np.copysign(self.floor, pivot))

    def solve(self, right: np.ndarray) -> np.ndarray:
        x, at, last = right.astype(float), self.at, len(right) - 1
        for i in range(at):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(last - 1, at - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x /= self.pivots
        for i in range(at - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(at, last):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)


def _vector(q: np.ndarray, e: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    factors = _Twisted(q, e, value)
    start = np.zeros(len(q))
    start[factors.at] = 1
    vector = factors.solve(start)
    if others:
        vector = np.random.default_rng(len(others)).standard_normal(len(q))
    for _ in range(4 if others else 1):
        for other in others:
            vector = vector - other * (other @ vector)
        vector = factors.solve(vector)
    for other in others:
        vector = vector - other * (other @ vector)
    return vector / np.linalg.norm(vector)


def strongest_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The `count` largest squared singular values, their right singular vectors
    as columns, and the sum of all squared singular values.

    Values that rounding can't tell from 0 are left out, so there may be fewer.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0)), 0.0
    diagonal, above, v = bidiagonalise(matrix / scale)
    # Negative entries only turn the signs of the columns of V.
    v = v * np.cumprod(np.concatenate([[1.0], np.where(diagonal[:-1] * above < 0, -1.0, 1.0)]))
    diagonal, above = np.abs(diagonal), np.abs(above)
    norm = max(diagonal.max(), above.max(initial=0.0))
    diagonal = np.maximum(diagonal, _EPS**2 * norm)
    # Rows without an entry above the diagonal end a block of their own.
    cuts = np.concatenate([[0], np.flatnonzero(above <= _EPS * norm) + 1, [len(diagonal)]])
    found = []
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        q, e = diagonal[lo:hi] ** 2, above[lo : hi - 1] ** 2
        found += [(value, lo, hi) for value in squared_values(q, e)]
    found.sort(key=lambda f: (-f[0], f[1]))
    top = found[0][0]
    strongest = [f for f in found[:count] if f[0] > len(matrix) * _EPS * top]
    vectors = np.zeros((len(matrix), len(strongest)))
    for k, (value, lo, hi) in enumerate(strongest):
        near = [vectors[lo:hi, j] for j in range(k) if strongest[j][1] == lo and strongest[j][0] - value <= _CLUSTER * top]
        vectors[lo:hi, k] = _vector(diagonal[lo:hi] ** 2, above[lo : hi - 1] ** 2, value, near)
    return np.array([f[0] for f in strongest]) * scale**2, v @ vectors, sum(f[0] for f in found) * scale**2
