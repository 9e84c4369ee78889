"""Spelling variants: frequent words that differ by one letter, and the form each should take."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form is this many times as frequent as the words that it replaces.
FORM_RATIO = 5
# One run in so many, chosen by a checksum, loses a letter: misspellings that the search must find.
NOISE = 199
# Rows and columns of one Gram matrix.
TILE = 2048
_COUNTED = 200_000
# Squared letter counts of shorter words are exact in single precision.
_SHORT = 2048
_RUNS = re.compile(f"[{LETTERS}]+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each batch with their counts, some with a letter removed."""

    def batch_of(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    total: Counter[str] = Counter()
    for batch in batches:
        for name, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
            if not text.is_valid:
                continue
            prefix = crc32(f"{name.as_py()}:".encode()) if name.is_valid else crc32(b":")
            # bytes.lower changes A-Z only.
            for run, n in Counter(_RUNS.findall(text.as_py().lower().decode())).items():
                checksum = crc32(run.encode(), prefix)
                if checksum % NOISE == 0:
                    at = checksum % len(run)
                    run = run[:at] + run[at + 1 :]
                if len(run) >= LEAST_LETTERS:
                    total[run] += n
            if len(total) >= _COUNTED:
                yield batch_of(total)
                total = Counter()
    yield batch_of(total)


def _blocks(words: DataFrame) -> DataFrame:
    """Deal the words to blocks in which all words one edit apart meet.

    A block compares words of its `shorter` length with one another and with those
    one letter longer.  One edit leaves the first or the last half of the shorter
    word as it is, so each word enters the blocks of both its halves.
    """
    keys = []
    for longer in (0, 1):
        shorter = F.length("word") - longer
        half = F.floor(shorter / 2).cast("int")
        for mark, letters in (("<", F.substring("word", F.lit(1), half)), (">", F.right("word", half))):
            keys.append(
                F.when(shorter >= LEAST_LETTERS, F.struct(shorter.alias("shorter"), F.concat(F.lit(mark), letters).alias("letters")))
            )
    blocks = words.select(F.explode(F.array_compact(F.array(*keys))).alias("block"), "word", "n")
    return blocks.select("block.shorter", "block.letters", F.length("word").alias("length"), "word", "n")


class _Length:
    """The words of one length in a block: their letters and letter counts."""

    def __init__(self, words: list[str], counts: list[int]) -> None:
        self.words, self.counts = words, counts
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint8)

    def letter_counts(self, lo: int, hi: int, alphabet: np.ndarray) -> np.ndarray:
        at = alphabet[self.codes[lo:hi]]
        width = int(alphabet.max()) + 1
        flat = at + np.arange(len(at))[:, None] * width
        counts = np.bincount(flat.ravel(), minlength=len(at) * width).reshape(len(at), width)
        return counts.astype(np.float32 if at.shape[1] < _SHORT else np.float64)


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether leaving out one letter of `long` gives `short`, row by row."""
    size = short.shape[1]
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= size


def _near_in(a: _Length, b: _Length) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs one edit apart, from words of the same or the next length.

    With x and y as letter counts, |x - y|^2 = |x|^2 + |y|^2 - 2xy, so the products of
    two tiles give all squared distances.  An edit makes that 1 or 2.
    """
    present = np.union1d(a.codes, b.codes)
    alphabet = np.zeros(256, np.int64)
    alphabet[present] = np.arange(len(present))
    same = a is b
    for i in range(0, len(a.words), TILE):
        x = a.letter_counts(i, i + TILE, alphabet)
        for j in range(i if same else 0, len(b.words), TILE):
            y = x if same and i == j else b.letter_counts(j, j + TILE, alphabet)
            distance = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * (x @ y.T)
            left, right = np.nonzero(distance == (2 if same else 1))
            left, right = left + i, right + j
            if same:
                left, right = left[left < right], right[left < right]
            edited = (_one_replaced if same else _one_inserted)(a.codes[left], b.codes[right])
            yield left[edited], right[edited]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words one edit apart within each block; rows come sorted by block and length."""

    def pairs(a: _Length, b: _Length) -> Iterator[pa.RecordBatch]:
        for left, right in _near_in(a, b):
            one = [[side.words[i] for i in at] for side, at in ((a, left), (b, right))]
            n = [[side.counts[i] for i in at] for side, at in ((a, left), (b, right))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(one[0] + one[1], pa.string()), pa.array(one[1] + one[0], pa.string()), pa.array(n[1] + n[0], pa.int64())],
                ["word", "near", "near_n"],
            )

    def compare(key: tuple, words: _Length, before: _Length | None) -> Iterator[pa.RecordBatch]:
        if key[2] == key[0]:
            yield from pairs(words, words)
        elif before:
            yield from pairs(before, words)

    key, words, counts, before = None, [], [], None
    for batch in itertools.chain(batches, [None]):
        rows = zip(*(c.to_pylist() for c in batch.columns), strict=True) if batch else [(None,) * 5]
        for *now, word, n in rows:
            if now != key:
                if key and key[2] is not None:
                    # Words of the shorter length come first and stay for those one letter longer.
                    shorter = before[1] if before and before[0] == key[:2] else None
                    if key[2] == key[0] or shorter:
                        block = _Length(words, counts)
                        yield from compare(key, block, shorter)
                        before = (key[:2], block)
                key, words, counts = now, [], []
            words.append(word)
            counts.append(n)


def _follow(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to; steps double until none leads further."""
    roots = store(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        joined = roots.join(further, "root", "left")
        roots = store(joined.select("word", F.coalesce("next", "root").alias("root")), "spelling")


def spelling_variants(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the frequent words of all texts by spelling.

    Words are runs of Latin letters with A-Z lower-cased, of at least LEAST_LETTERS
    letters and LEAST_COUNT occurrences.  One run in NOISE loses a letter first: a
    checksum of the document's id and the run chooses which.  Words are near if one inserted,
    deleted or replaced letter turns one into the other.

    Returns `word`, `form` (its most frequent near word, the smallest of equally
    frequent ones, if that is at least FORM_RATIO times as frequent), `root` (the
    last word that forms lead to), `n` (occurrences), `n_near` (near words) and
    `form_n` (occurrences of the form).  Null texts have no words, a null id reads
    as empty, and rows that repeat an id or a text count each time.
    """
    source = docs.select(docs[f"`{id_column}`"].cast("string").alias("id"), docs[f"`{text_column}`"].alias("text"))
    counted = source.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = store(counted.filter(F.col("n") >= LEAST_COUNT), "spelling")

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = ["shorter", "letters"]
    dealt = _blocks(words).repartition(partitions, *block).sortWithinPartitions(*block, "length")
    near = dealt.mapInArrow(_near_words, "word string, near string, near_n long").distinct()
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    likely = -F.col("best.order") >= FORM_RATIO * F.col("n")
    formed = store(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likely, F.col("best.near")).alias("form"),
            F.when(likely, -F.col("best.order")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _follow(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
