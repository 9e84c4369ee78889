"""Exact, repeatable train/test split by loan key.

Loans are ordered by `(md5(seed || ':' || key), key)` and the first
`ceil(fraction * n)` distinct loans form the test side.  Rather than rank all
loans in one task, the split finds the single cut point `(hash, key)` of rank
`k`: it counts loans per hash prefix (at most 4,096 counts reach the driver),
narrows to the prefix holding rank `k`, refines that prefix the same way while
it is large, and ranks only the few loans of the final prefix.  The side of a
row is then a comparison with the cut point, so applying the split to joined
rows needs no join and no shuffle.  The result does not depend on row order,
duplicates or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.layout import LOAN_KEY, SPLIT_SEED, TEST_FRACTION

# Hex digits added per refinement pass (16**3 = 4,096 counts per pass).
_DIGITS_PER_PASS = 3
# A prefix with at most this many loans is ranked directly.
RANK_DIRECTLY_BELOW = 50_000


def split_hash(key: str | Column = LOAN_KEY, seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of `'<seed>:' || key`."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k))


def held_out_count(n: int, fraction: float = TEST_FRACTION) -> int:
    """`ceil(fraction * n)` computed exactly for decimal fractions such as 0.3."""
    from decimal import ROUND_CEILING, Decimal

    return int((Decimal(str(fraction)) * n).to_integral_value(rounding=ROUND_CEILING))


@dataclass(frozen=True)
class SplitPoint:
    """The last test loan in split order; `None` fields when the test side is empty."""

    hash: str | None
    key: str | None
    n_loans: int
    n_test: int
    seed: int = SPLIT_SEED

    def is_test(self, key: str | Column = LOAN_KEY) -> Column:
        """True for loans on the test side."""
        if self.hash is None:
            return F.lit(False)
        k = F.col(key) if isinstance(key, str) else key
        h = split_hash(k, self.seed)
        return (h < F.lit(self.hash)) | ((h == F.lit(self.hash)) & (k <= F.lit(self.key)))

    def side(self, key: str | Column = LOAN_KEY) -> Column:
        """`'test'` or `'train'`."""
        return F.when(self.is_test(key), F.lit("test")).otherwise(F.lit("train"))


def find_split_point(
    keys: DataFrame,
    fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    key: str = LOAN_KEY,
    stored: bool = False,
) -> SplitPoint:
    """Cut point of an exact split of the distinct non-NULL values of `keys[key]`.

    `keys` is read once per refinement pass.  Unless it is already a stored
    table (`stored=True`), its distinct keys are first checkpointed to the
    shared folder so that each pass reads a small table instead of
    recomputing the input.
    """
    hashed = keys.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    if stored:
        count = F.count_distinct("k")
    else:
        hashed = hashed.distinct().checkpoint(eager=True)
        count = F.count(F.lit(1))
    hashed = hashed.withColumn("h", split_hash("k", seed))

    prefix = ""
    rank = 0  # 1-based rank of the cut inside `prefix`
    n_loans = n_test = None
    while True:
        width = len(prefix) + _DIGITS_PER_PASS
        scope = hashed if not prefix else hashed.where(F.col("h").startswith(prefix))
        counts = sorted(
            (r["p"], int(r["n"]))
            for r in scope.groupBy(F.substring("h", 1, width).alias("p")).agg(count.alias("n")).collect()
        )
        if n_loans is None:
            n_loans = sum(n for _, n in counts)
            n_test = held_out_count(n_loans, fraction)
            if n_test == 0:
                return SplitPoint(None, None, n_loans, 0, seed)
            rank = n_test
        seen = 0
        for p, n in counts:
            if seen + n >= rank:
                prefix, rank, bucket = p, rank - seen, n
                break
            seen += n
        if bucket <= RANK_DIRECTLY_BELOW or width >= 32:
            break

    cut = (
        hashed.where(F.col("h").startswith(prefix))
        .select("h", "k")
        .distinct()
        .orderBy("h", "k")
        .offset(rank - 1)
        .limit(1)
        .first()
    )
    return SplitPoint(cut["h"], cut["k"], n_loans, n_test, seed)


def split_sides(
    keys: DataFrame,
    fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    key: str = LOAN_KEY,
) -> DataFrame:
    """One row per distinct key with its `side`, `'test'` or `'train'`.

    The distinct keys are stored once; the cut point and the result both come
    from there, so whatever computes `keys` runs once.
    """
    stored = keys.select(key).where(F.col(key).isNotNull()).distinct().checkpoint(eager=True)
    point = find_split_point(stored, fraction, seed, key, stored=True)
    return stored.select(key, point.side(key).alias("side"))
