"""Default probabilities from scores, by isotonic regression.

The best never-falling function of a score pools neighbouring scores until the
default share rises from stretch to stretch.  Pooling may begin anywhere, so every
range of sorted scores is pooled in its own task.  What remains per range are strictly
rising shares, of which n rows allow no more than about n^(2/3); a second pass pools
these per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pool(group: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = [group, "from_score", "to_score", "n_rows", "n_default"]

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pool stretches that are sorted by group and score."""
        pooled: list[tuple] = []
        for batch in batches:
            for key, low, high, n, bad in batch[columns].itertuples(index=False, name=None):
                if pooled and pooled[-1][0] != key:
                    yield pd.DataFrame(pooled, columns=columns)
                    pooled = []
                # Multiplied out, shares are compared exactly.
                while pooled and pooled[-1][4] * n >= bad * pooled[-1][3]:
                    _, low, _, n_before, bad_before = pooled.pop()
                    n, bad = n + n_before, bad + bad_before
                pooled.append((key, low, high, n, bad))
        if pooled:
            yield pd.DataFrame(pooled, columns=columns)

    return pool


def calibrate(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """Per group, the never-falling function of the score that fits the labels best by least squares.

    One row per longest stretch of scores with one `probability`: the least and greatest score
    that occur in it, its rows, and those labelled 1.  Rows without a score or label are left out.
    """
    counts = (
        scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(group, F.col(score).cast("double").alias("from_score"))
        .agg(F.count("*").alias("n_rows"), F.sum(F.col(label).cast("long")).alias("n_default"))
        .withColumn("to_score", F.col("from_score"))
    )
    kind = f"`{group}` {counts.schema[group].dataType.simpleString()}, from_score double, to_score double, n_rows bigint, n_default bigint"
    ranges = counts.repartitionByRange(group, "from_score").sortWithinPartitions(group, "from_score")
    stretches = ranges.mapInPandas(_pool(group), kind)
    whole = stretches.repartition(group).sortWithinPartitions(group, "from_score").mapInPandas(_pool(group), kind)
    return whole.withColumn("probability", F.col("n_default") / F.col("n_rows"))
