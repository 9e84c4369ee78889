"""Column expressions that score loans with a linear model.

Scoring with explicit weights keeps prediction inside whole-stage codegen:
no vector column, no Python, one multiply-add per predictor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """`intercept + sum(weight * column)`; a missing term contributes nothing."""
    score = F.lit(float(intercept))
    for name, w in weights.items():
        score = score + F.lit(float(w)) * F.col(name).cast("double")
    return score


def probability(score: Column) -> Column:
    """Logistic link: `1 / (1 + exp(-score))`."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def predicted_class(score: Column) -> Column:
    """1 when the linear score is above 0 (probability above one half), NULL without a score."""
    return F.when(score > 0, 1).when(score.isNotNull(), 0).cast("int")
