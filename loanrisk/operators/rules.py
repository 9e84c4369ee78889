"""Readable underwriting rules: a short decision tree with exact thresholds.

Every value that occurs is a possible threshold.  Each level of the tree counts rows
per group, predictor and value, and turns the counts into running sums over
range-sorted values, so no task holds all values of a predictor.  Splits are compared as
whole numbers, so the same rows always give the same tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.layout import PREDICTORS
from loanrisk.operators.ranking import sums_before

_SPLIT = "path string, predictor string, threshold double, n_left bigint, bad_left bigint"


@dataclass
class _Group:
    n: int
    bad: int
    predictor: str | None = None
    threshold: float | None = None


def _purity(n: int, bad: int, n_left: int, bad_left: int) -> Fraction:
    """Greater for splits with less summed impurity `bad * (n - bad) / n`."""
    return Fraction(bad_left**2, n_left) + Fraction((bad - bad_left) ** 2, n - n_left)


def _best(splits: Sequence[tuple], total: tuple[int, int]) -> tuple:
    """The best of one group's splits; of equally good ones the first by predictor and threshold."""
    return min(splits, key=lambda split: (-_purity(*total, *split[3:]), *split[1:3]))


def _best_splits(totals: dict[str, tuple[int, int]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Finds the best split per group among the given thresholds."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[str, tuple] = {}
        for batch in batches:
            for path, part in batch.groupby("path"):
                n, bad = totals[path]
                left, bad_left = part["n_left"].astype(float), part["bad_left"].astype(float)
                rough = bad_left**2 / left + (bad - bad_left) ** 2 / (n - left)
                # Only splits that rounding can't tell apart are compared exactly.
                close = part[rough >= rough.max() * (1 - 1e-9)]
                splits = list(close[["path", "predictor", "threshold", "n_left", "bad_left"]].itertuples(index=False, name=None))
                best[path] = _best([*splits, best.get(path, splits[0])], totals[path])
        if best:
            yield pd.DataFrame(list(best.values()), columns=["path", "predictor", "threshold", "n_left", "bad_left"])

    return find


def _path(groups: dict[str, _Group], path: str = "") -> Column:
    """The path of the last group that a row reaches."""
    group = groups[path]
    if group.predictor is None:
        return F.lit(path)
    left = F.col(group.predictor).cast("double") <= group.threshold
    return F.when(left, _path(groups, path + "L")).otherwise(_path(groups, path + "R"))


def grow_rules(
    stored: DataFrame,
    is_test: Column,
    predictors: Sequence[str] = PREDICTORS,
    label: str = "label",
    depth: int = 5,
) -> DataFrame:
    """Learn a tree on the rows outside `is_test` and count both sides in each of its groups.

    The group '' holds all rows.  A split sends rows with `predictor <= threshold` to the group
    with an `L` added to its path, all others (missing values too) to the one with an `R`.  A group takes
    the split that lowers the summed Gini impurity of its train rows most; of equally good ones
    the first predictor by name, then the least threshold.  Groups at `depth`, or that no split
    improves, have neither.

    `stored` is read once per level, so it should be a stored table.  The driver receives one
    split per group and task.
    """
    train = stored.where(~is_test)
    bad = F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("bad")
    root = train.agg(F.count("*").alias("n"), bad).first()
    groups = {"": _Group(root["n"], root["bad"])}
    for level in range(depth):
        totals = {p: (g.n, g.bad) for p, g in groups.items() if len(p) == level and 0 < g.bad < g.n}
        if not totals:
            break
        values = F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("threshold")) for p in predictors])
        counts = (
            train.select(_path(groups).alias("path"), F.inline(values), F.col(label))
            .where(F.col("path").isin(list(totals)) & F.col("threshold").isNotNull())
            .groupBy(F.concat_ws(":", "path", "predictor").alias("key"), "path", "predictor", "threshold")
            .agg(F.count("*").alias("n"), bad)
        )
        left = sums_before(counts, "key", "threshold", ["n", "bad"]).select(
            "path", "predictor", "threshold", (F.col("n_before") + F.col("n")).alias("n_left"), (F.col("bad_before") + F.col("bad")).alias("bad_left")
        )
        size = F.create_map(*[F.lit(x) for p, (n, _) in totals.items() for x in (p, n)])
        best = left.where(F.col("n_left") < size[F.col("path")]).mapInPandas(_best_splits(totals), _SPLIT)
        found: dict[str, tuple] = {}
        for row in best.collect():
            path = row["path"]
            found[path] = _best([tuple(row), found.get(path, tuple(row))], totals[path])
        for path, predictor, threshold, n_left, bad_left in found.values():
            group = groups[path]
            if _purity(group.n, group.bad, n_left, bad_left) > Fraction(group.bad**2, group.n):
                group.predictor, group.threshold = predictor, threshold
                groups[path + "L"] = _Group(n_left, bad_left)
                groups[path + "R"] = _Group(group.n - n_left, group.bad - bad_left)

    tested = stored.where(is_test).groupBy(_path(groups).alias("path")).agg(F.count("*").alias("n"), bad).collect()
    rows = []
    for path, g in sorted(groups.items()):
        inside = [r for r in tested if r["path"].startswith(path)]
        rows.append((path, g.predictor, g.threshold, g.n, g.bad, sum(r["n"] for r in inside), sum(r["bad"] for r in inside)))
    return stored.sparkSession.createDataFrame(
        rows,
        "path string, predictor string, threshold double, n_train bigint, n_train_default bigint, n_test bigint, n_test_default bigint",
    )
