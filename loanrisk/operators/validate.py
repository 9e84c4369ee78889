"""Range checks on origination records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.features import is_valid_loan, range_filter, validation_reason
from loanrisk.layout import CREDIT_SCORE_RANGE, DTI_RANGE

OUTCOMES = ["valid", "credit_score", "dti", "credit_score,dti"]


def filter_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows with `low <= column <= high`; a missing value fails."""
    return df.where(range_filter(column, low, high))


def filter_valid_loans(
    df: DataFrame,
    score_col: str = "credit_score",
    dti_col: str = "original_dti",
    score_range: tuple[int, int] = CREDIT_SCORE_RANGE,
    dti_range: tuple[int, int] = DTI_RANGE,
) -> DataFrame:
    """Rows with a valid credit score and DTI.  Both checks are plain
    predicates, so Catalyst merges them and pushes them to the scan."""
    return df.where(is_valid_loan(score_col, dti_col, score_range, dti_range))


def with_validation_reason(
    df: DataFrame, score_col: str = "credit_score", dti_col: str = "original_dti"
) -> DataFrame:
    """Adds `reason`: NULL for a valid row, else the checks it fails."""
    return df.withColumn("reason", validation_reason(score_col, dti_col))


def quarantined(
    df: DataFrame, score_col: str = "credit_score", dti_col: str = "original_dti"
) -> DataFrame:
    """Rows failing a range check, each with the reason."""
    return with_validation_reason(df, score_col, dti_col).where(F.col("reason").isNotNull())


def validation_outcome_counts(
    df: DataFrame, score_col: str = "credit_score", dti_col: str = "original_dti"
) -> DataFrame:
    """Rows per validation outcome, all four outcomes present.

    One global aggregate with partial sums per task, turned into four rows,
    so an outcome that never occurs still shows up with 0.
    """
    outcome = F.coalesce(validation_reason(score_col, dti_col), F.lit("valid"))
    sums = [F.sum(F.when(outcome == o, 1).otherwise(0)).alias(f"n{i}") for i, o in enumerate(OUTCOMES)]
    counts = df.agg(*sums)
    pairs = ", ".join(f"'{o}', coalesce(n{i}, 0L)" for i, o in enumerate(OUTCOMES))
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {pairs}) as (outcome, n)")
