"""Word hashes of whole texts, computed on an Arrow column's bytes with numpy.

A word is a maximal run of bytes that are not separators, after lower-casing
A-Z.  Texts are read in slices of bounded size, so memory does not follow the
batch; a text longer than a slice is hashed piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 8192
_PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Byte classes: whitespace separates words; for letters and digits, every ASCII
# byte other than 0-9, a-z and A-Z separates them.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        n = max(n, _PIECE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        steps = np.full(n, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = inverse
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and n + 1 text boundaries; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def text_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most SLICE_BYTES together, or one longer text."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1
        hi = min(max(hi, lo + 1), lo + SLICE_TEXTS, n)
        yield lo, hi
        lo = hi


@dataclass
class Words:
    """Words of the texts `first`..`last` of a batch.

    `bounds[i]:bounds[i + 1]` are the words of text `first + i`.  `endings` holds
    each word's last two bytes (one, if it has no more) as a number.
    """

    first: int
    last: int
    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        """For each word, its text's position within the slice."""
        return np.repeat(np.arange(self.last - self.first), self.counts)


def _pieces(data: np.ndarray, start: int, end: int, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a byte range at separators into pieces; a longer word stays whole."""
    while end - start > _PIECE_BYTES:
        cuts = np.flatnonzero(separators[data[start : start + _PIECE_BYTES]])
        if len(cuts):
            cut = start + int(cuts[-1]) + 1
        else:
            cut = start + _PIECE_BYTES
            while cut < end and not separators[data[cut]]:
                cut += 1
        yield start, cut
        start = cut
    if end > start:
        yield start, end


def _hash_piece(data, lo, hi, text_starts, separators):
    """Start positions, hashes and endings of the words in data[lo:hi]."""
    raw = data[lo:hi]
    inside = ~separators[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = text_starts[(text_starts > lo) & (text_starts < hi)] - lo
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers[: len(raw)], out=sums[1:])
    last = _LOWER[raw[end - 1]].astype(np.uint16)
    one_before = np.where(end - begin > 1, _LOWER[raw[end - 2]], 0).astype(np.uint16)
    return begin + lo, mix((sums[end] - sums[begin]) * inverse[begin]), last | (one_before << np.uint16(8))


def words(column: pa.Array, separators: np.ndarray = WHITESPACE) -> Iterator[Words]:
    """Word hashes of every text, slice by slice."""
    data, offsets = text_bytes(column)
    for first, last in text_slices(offsets):
        starts = offsets[first : last + 1]
        if last - first == 1:
            pieces = _pieces(data, int(starts[0]), int(starts[1]), separators)
        else:
            pieces = [(int(starts[0]), int(starts[-1]))]
        found = [_hash_piece(data, lo, hi, starts, separators) for lo, hi in pieces if hi > lo]
        begin = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
        hashes = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.uint64)
        endings = np.concatenate([f[2] for f in found]) if found else np.zeros(0, np.uint16)
        yield Words(first, last, hashes, endings, np.searchsorted(begin, starts))
