"""Find benchmark passages in training text by searching suffix arrays.

Every shard of training text gets a suffix array over its words.  All suffixes
of the benchmark items are looked up in it together by binary search, one word
deeper each step up to the length of a window.  Where whole windows match, the
matching stretches are ranked by twice as many words each step, which gives the
longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.suffix_sort import sort_by_depth
from loanrisk.llm.words import PUNCTUATION, Words, words

WINDOW = 10
# Items are searched in blocks of this many characters, each sent to all tasks.
BLOCK_CHARS = 32_000_000

RESULT = "n_words long, spans array<int>, items array<string>, longest int"


@dataclass
class Items:
    """The suffixes of benchmark items, as ranks in the items' own vocabulary."""

    names: list[str]
    vocabulary: np.ndarray
    common: np.ndarray
    ranks: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    window: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int = WINDOW) -> Items:
        slices = list(words(pa.array([text for _, text in rows], pa.large_string()), PUNCTUATION))
        hashes = np.concatenate([s.hashes for s in slices]) if slices else np.zeros(0, np.uint64)
        counts = np.concatenate([s.counts for s in slices]) if slices else np.zeros(0, np.int64)
        vocabulary, ranks = np.unique(hashes, return_inverse=True)
        common = np.zeros(1 << 16, dtype=bool)
        common[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
        item = np.repeat(np.arange(len(rows)), counts)
        ends = np.repeat(np.cumsum(counts), counts)
        return cls(
            [name for name, _ in rows], vocabulary, common, ranks + 1, ends, item, np.minimum(window, counts)[item]
        )

    def word(self, at: np.ndarray, depth: int) -> np.ndarray:
        """The rank of the word `depth` after each position; 0 past the item's end."""
        inside = at + depth < self.ends[at]
        return np.where(inside, self.ranks[np.minimum(at + depth, len(self.ranks) - 1)], 0)

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks of training words; 0 for words that no item has."""
        ranks = np.zeros(len(hashes), dtype=np.int64)
        maybe = np.flatnonzero(self.common[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes[maybe]
        ranks[maybe[known]] = at[known] + 1
        return ranks


class WordSuffixes:
    """Training suffixes in word order.

    A suffix takes part if its first `shortest` words all occur in some item;
    no other can hold a whole window.
    """

    def __init__(self, found: Words, items: Items) -> None:
        self.ranks = items.rank(found.hashes)
        self.text_end = np.repeat(found.bounds[1:], found.counts)
        shortest = int(items.window.min())
        unknown = np.concatenate([[0], np.cumsum(self.ranks == 0)])
        start = np.arange(len(self.ranks))
        stop = start + shortest
        fits = stop <= self.text_end
        starts = start[fits]
        starts = starts[unknown[starts + shortest] == unknown[starts]]
        # A word unknown to the items ends every match, so it ends the comparison.
        self.deepest = int(items.window.max())
        self.suffixes = sort_by_depth(starts, self.word, self.deepest)

    def word(self, at: np.ndarray, depth: int) -> np.ndarray:
        inside = at + depth < self.text_end[at]
        return np.where(inside, self.ranks[np.minimum(at + depth, len(self.ranks) - 1)], 0)

    def search(self, items: Items) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth up to the largest window, the item suffixes that match so many words, and their ranges."""
        width = len(items.vocabulary) + 1
        tests = np.arange(len(items.ranks))
        test_group = np.zeros(len(tests), dtype=np.int64)
        group, depth = np.zeros(len(self.suffixes), dtype=np.int64), 0
        while len(tests) and len(self.suffixes) and depth < self.deepest:
            key = group * width + self.word(self.suffixes, depth)
            word = items.word(tests, depth)
            wanted = test_group * width + word
            low, high = np.searchsorted(key, wanted, "left"), np.searchsorted(key, wanted, "right")
            alive = (high > low) & (word > 0)
            tests, low, high = tests[alive], low[alive], high[alive]
            group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            test_group = group[low]
            depth += 1
            yield depth, tests, low, high


def _expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _run_ends(places: np.ndarray) -> np.ndarray:
    """For each of the rising places, the index after the last one that follows without a gap."""
    last = np.flatnonzero(np.append(np.diff(places) != 1, True))
    return np.repeat(last + 1, np.diff(last, prepend=-1))


def longest_shared(symbols: np.ndarray, run_end: np.ndarray, first_test: int) -> np.ndarray:
    """For each place before `first_test`, its longest sequence that some place from there on begins too.

    A sequence ends with its run.  Suffixes are ranked by twice as many symbols
    each time, so long repetitions take few steps.
    """
    at = np.arange(len(symbols))
    most = int((run_end - at)[first_test:].max())
    ranks = [np.unique(symbols, return_inverse=True)[1] + 1]
    while 1 << (len(ranks) - 1) < most:
        later = at + (1 << (len(ranks) - 1))
        follow = np.where(later < run_end, ranks[-1][np.minimum(later, len(at) - 1)], 0)
        ranks.append(np.unique(ranks[-1] * (len(at) + 1) + follow, return_inverse=True)[1] + 1)
    order = np.argsort(ranks[-1], kind="stable")
    is_test = order >= first_test
    before = np.maximum.accumulate(np.where(is_test, at, -1))
    after = np.minimum.accumulate(np.where(is_test, at, len(at))[::-1])[::-1]
    longest = np.zeros(first_test, dtype=np.int64)
    for nearest in (before, after):
        rows = np.flatnonzero(~is_test & (nearest >= 0) & (nearest < len(at)))
        own, test = order[rows], order[nearest[rows]]
        shared = np.zeros(len(rows), dtype=np.int64)
        for step in range(len(ranks) - 1, -1, -1):
            a, b = own + shared, test + shared
            left = np.minimum(run_end[own] - a, run_end[test] - b)
            last = len(at) - 1
            same = (left > 0) & (ranks[step][np.minimum(a, last)] == ranks[step][np.minimum(b, last)])
            shared += np.where(same, np.minimum(left, 1 << step), 0)
        longest[own] = np.maximum(longest[own], shared)
    return longest


def _search(found: Words, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of all occurring windows, (text, item) pairs as one number, longest matches."""
    longest = np.zeros(found.last - found.first, dtype=np.int64)
    starts, lengths, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(items.ranks) and len(found.hashes):
        array = WordSuffixes(found, items)
        text = found.text_index()
        for depth, tests, low, high in array.search(items):
            if not len(tests):
                break
            # Equal item suffixes share a range, so each training suffix is read once.
            ranges, first, which = np.unique(low, return_index=True, return_inverse=True)
            count = (high - low)[first]
            place = array.suffixes[_expand(ranges, count)]
            longest[text[place]] = depth
            if depth == array.deepest:
                by = np.argsort(place)
                symbols = np.concatenate([np.repeat(ranges, count)[by], low])
                # Places in different texts or items never follow each other.
                own, test = place[by] + text[place[by]], tests + items.item[tests]
                ends = np.concatenate([_run_ends(own), len(own) + _run_ends(test)])
                np.maximum.at(longest, text[place[by]], depth - 1 + longest_shared(symbols, ends, len(own)))
            whole = items.window[tests] == depth
            wanted = np.unique(which[whole] * len(items.names) + items.item[tests[whole]])
            used = np.zeros(len(ranges), dtype=bool)
            used[which[whole]] = True
            used = np.repeat(used, count)
            starts.append(place[used])
            lengths.append(np.full(used.sum(), depth))
            holders = np.unique(np.repeat(np.arange(len(ranges)), count)[used] * len(longest) + text[place[used]])
            lo = np.searchsorted(holders // len(longest), wanted // len(items.names), "left")
            hi = np.searchsorted(holders // len(longest), wanted // len(items.names), "right")
            holder = holders[_expand(lo, hi - lo)] % len(longest)
            pairs.append(np.unique(holder * len(items.names) + np.repeat(wanted % len(items.names), hi - lo)))
    return np.concatenate(starts), np.concatenate(lengths), np.unique(np.concatenate(pairs)), longest


def _covered(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Disjoint spans that cover the same words, as start, end, start, end..."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.append(first[1:], True)
    return np.stack([starts[first], ends[last]], axis=1).ravel().tolist()


def _merge(results: list[dict], earlier: pa.Array) -> list[dict]:
    for new, old in zip(results, earlier.to_pylist(), strict=True):
        spans = np.array(new["spans"] + old["spans"], dtype=np.int64).reshape(-1, 2)
        new["spans"] = _covered(spans[:, 0], spans[:, 1]) if len(spans) else []
        new["items"] = sorted({*new["items"], *old["items"]})
        new["longest"] = max(new["longest"], old["longest"])
    return results


def _find(texts: pa.Array, items: Items) -> list[dict]:
    results = []
    for found in words(texts, PUNCTUATION):
        start, length, pairs, longest = _search(found, items)
        text = found.text_index()[start] if len(start) else start
        order = np.argsort(text, kind="stable")
        start, length, text = start[order], length[order], text[order]
        edges = np.arange(found.last - found.first + 1)
        bounds, item_bounds = np.searchsorted(text, edges), np.searchsorted(pairs, edges * len(items.names))
        for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            row = {"n_words": int(found.counts[i]), "spans": [], "items": [], "longest": int(longest[i])}
            if hi > lo:
                begin = start[lo:hi] - found.bounds[i]
                row["spans"] = _covered(begin, begin + length[lo:hi])
                held = pairs[item_bounds[i] : item_bounds[i + 1]] % len(items.names)
                row["items"] = sorted({items.names[k] for k in held})
            results.append(row)
    return results


def find_benchmark_text(
    text: Column,
    benchmark: DataFrame,
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
) -> Column:
    """Search each text for windows of `window` consecutive benchmark words.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  An item with fewer words, but not none, is one window.

    Returns a struct: `n_words`, `spans` (start and end word of each covered
    stretch, in turn), `items` (ids of the items found, sorted as text; a null id
    reads as empty) and `longest` (words of the longest verbatim match that
    begins with a possible window).  Null texts have no words.  An empty
    benchmark covers nothing.

    The benchmark is read in blocks of at most `block_chars` characters (or one
    longer item), so its size is not bound by a task's memory.
    """
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(
        F.coalesce(benchmark[f"`{item_column}`"].cast("string"), F.lit("")).alias("item"),
        benchmark[f"`{item_text_column}`"].alias("text"),
    ).dropna(subset=["text"])
    result = None
    for block in _blocks(rows, block_chars):
        shared = context.broadcast(Items.of(block, window))
        result = _search_column(text, shared, result)
    return result


def _blocks(rows: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    block, size, any_block = [], 0, False
    for row in rows.toLocalIterator():
        if block and size + len(row["text"]) > block_chars:
            yield block
            block, size, any_block = [], 0, True
        block.append((row["item"], row["text"]))
        size += len(row["text"])
    if block or not any_block:
        yield block


def _search_column(text: Column, shared, earlier: Column | None) -> Column:
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.int32())),
            ("items", pa.list_(pa.string())),
            ("longest", pa.int32()),
        ]
    )
    if earlier is None:

        @F.arrow_udf(RESULT)
        def find(texts: pa.Array) -> pa.Array:
            return pa.array(_find(texts, shared.value), kind)

        return find(text)

    @F.arrow_udf(RESULT)
    def find_more(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(_merge(_find(texts, shared.value), found), kind)

    return find_more(text, earlier)


def covered_words(spans: Column) -> Column:
    """Number of words in spans given as start, end, start, end..."""
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)
