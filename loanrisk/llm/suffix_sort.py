"""Suffix arrays of byte strings by two-stage sorting."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_PACKED = 7  # values of 9 bits in one 64-bit key


def sort_by_depth(
    starts: np.ndarray, key_at: Callable[[np.ndarray, int], np.ndarray], deepest: int | None = None
) -> np.ndarray:
    """Order positions by their keys at depth 0, then 1 and so on.

    Only positions that are still equal are compared at the next depth.  A key of
    0 ends a comparison, as does `deepest`.
    """
    order, group = starts.copy(), np.zeros(len(starts), dtype=np.int64)
    rows, depth = np.arange(len(starts)), 0
    while len(rows) and depth != deepest:
        key, old = key_at(order[rows], depth), group[rows]
        by = np.lexsort((key, old))
        order[rows], key = order[rows[by]], key[by]
        first = np.flatnonzero(np.concatenate([[True], (old[1:] != old[:-1]) | (key[1:] != key[:-1])]))
        size = np.diff(np.append(first, len(rows)))
        # A group is named by its first row, so names keep their order.
        group[rows] = np.repeat(rows[first], size)
        rows = rows[(np.repeat(size, size) > 1) & (key > 0)]
        depth += 1
    return order


class SuffixArray:
    """All suffixes of joined segments, in an order that is exact to `depth` bytes.

    Suffixes smaller than their successor are sorted directly.  Every other
    suffix follows from the place of its successor: buckets of equal first bytes
    are scanned upwards, and each suffix found puts the one before it into its
    own bucket.  A bucket is scanned as one array operation.
    """

    def __init__(self, segments: list[bytes], depth: int) -> None:
        self.depth = depth
        sizes = np.array([len(s) + 1 for s in segments], dtype=np.int64)
        self.starts = np.cumsum(sizes) - sizes
        # Bytes count from 1; 0 ends a segment.
        text = np.frombuffer(b"\0".join([*segments, b""]), dtype=np.uint8).astype(np.int64) + 1
        text[self.starts + sizes - 1] = 0
        self._keys = np.zeros(len(text) + depth + _PACKED, dtype=np.int64)
        padded = np.append(text, np.zeros(_PACKED, np.int64))
        for k in range(_PACKED):
            self._keys[: len(text)] = (self._keys[: len(text)] << 9) | padded[k : k + len(text)]
        self.suffixes = self._induce(text, self._sort_directly(text))

    def _sort_directly(self, text: np.ndarray) -> np.ndarray:
        """The suffixes smaller than their successors, sorted."""
        # Within a run of equal bytes, the byte after the run decides.
        change = np.flatnonzero(text[1:] != text[:-1]) + 1
        run = np.diff(np.concatenate([[0], change, [len(text)]]))
        after = np.append(text[change], -1)
        smaller = np.flatnonzero((np.repeat(after, run) > text) & (text > 0))
        deepest = -(-self.depth // _PACKED)
        return sort_by_depth(smaller, lambda at, d: self._keys[at + d * _PACKED], deepest)

    @staticmethod
    def _induce(text: np.ndarray, direct: np.ndarray) -> np.ndarray:
        bounds = np.searchsorted(text[direct], np.arange(258))
        induced: list[list[np.ndarray]] = [[] for _ in range(257)]
        found = []
        for byte in range(257):
            own = np.flatnonzero(text == 0) if byte == 0 else np.concatenate([*induced[byte], np.zeros(0, np.int64)])
            scanned = [own]
            while byte and len(own):  # runs of this byte, one position longer each time
                own = own[own > 0] - 1
                own = own[text[own] == byte]
                scanned.append(own)
            bucket = np.concatenate([*scanned, direct[bounds[byte] : bounds[byte + 1]]])
            found.append(bucket)
            before = bucket[bucket > 0] - 1
            first = text[before]
            before, first = before[first > byte], first[first > byte]
            by = np.argsort(first, kind="stable")
            before, first = before[by], first[by]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(before, cuts) if len(before) else []:
                induced[text[part[0]]].append(part)
        return np.concatenate(found)

    def equal_neighbours(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each suffix shares its first `depth` bytes with the one before it."""
        equal = np.zeros(len(suffixes), dtype=bool)
        rows = np.arange(1, len(suffixes))
        for at in [*range(0, self.depth - _PACKED, _PACKED), self.depth - _PACKED]:
            rows = rows[self._keys[suffixes[rows] + at] == self._keys[suffixes[rows - 1] + at]]
        equal[rows] = True
        return equal
