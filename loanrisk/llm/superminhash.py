"""Word shingles of whole texts and their SuperMinHash signatures.

An element of a set gets a random permutation of the signature's components and
offers each of them its rank there plus a random fraction; a component keeps the
smallest offer.  Ranks of one element are correlated, which lowers the variance
of the similarity estimate, and no rank beyond the largest kept value needs
to be drawn, so most sets are done after one or two ranks.
"""

from __future__ import annotations

import numpy as np

from loanrisk.llm.words import Words, mix

SHINGLE = 5
COMPONENTS = 64
_LIMIT = np.uint64(2**64 - 1)
_FRACTION_BITS = np.uint64(57)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(found: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the texts' bounds in them.

    A text with fewer than `size` words, but not none, has one shingle: all its
    words.
    """
    total, counts = len(found.hashes), found.counts
    starts = np.minimum(np.maximum(counts - size + 1, 1), counts)
    bounds = np.concatenate([[0], np.cumsum(starts)])
    first = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], starts)
    end = np.repeat(found.bounds[1:], starts)
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        word = found.hashes[np.minimum(first + k, total - 1)] if total else found.hashes
        value = mix(value * _STEP + np.where(first + k < end, word, np.uint64(k)))
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        value[lo:hi].sort()
    text = np.repeat(np.arange(len(counts)), starts)
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of COMPONENTS values per set; an empty set keeps the largest value."""
    sets = len(bounds) - 1
    kept = np.full(sets * COMPONENTS, _LIMIT, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    # Component (offset + rank * step) mod 64 has that rank: a permutation, as the step is odd.
    shape = mix(elements + _STEP)
    offset, step = shape >> np.uint64(58), (shape & np.uint64(63)) | np.uint64(1)
    for rank in range(COMPONENTS):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((rank + 2) * int(_STEP) % 2**64)) >> np.uint64(7)
        component = (offset + np.uint64(rank) * step) & np.uint64(63)
        at = owner * COMPONENTS + component.astype(np.int64)
        np.minimum.at(kept, at, (np.uint64(rank) << _FRACTION_BITS) | drawn)
        largest = kept.reshape(sets, COMPONENTS).max(axis=1)
        going = (largest >= (np.uint64(rank + 1) << _FRACTION_BITS))[owner]
        if not going.all():
            elements, owner, offset, step = elements[going], owner[going], offset[going], step[going]
    return kept.reshape(sets, COMPONENTS)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """A hash for each run of `rows` components, different from band to band."""
    count = signature.shape[1] // rows
    value = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), (len(signature), count)).copy()
    for k in range(rows):
        value = mix(value * _STEP + signature[:, k : rows * count : rows])
    return value
