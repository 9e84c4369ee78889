"""Column expressions used to validate and derive origination features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.layout import CREDIT_SCORE_RANGE, DTI_RANGE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_range(c: str | Column, low: float, high: float) -> Column:
    """`low <= c <= high`, with a missing value failing the test (never NULL)."""
    return F.coalesce(_col(c).between(low, high), F.lit(False))


def range_filter(c: str | Column, low: float, high: float) -> Column:
    """`low <= c <= high` as a filter predicate.  NULL already fails a filter,
    and the plain comparison pushes down to the Parquet scan."""
    return _col(c).between(low, high)


def normalize_flag(c: str | Column, keep: str = "Y", fill: str = "N") -> Column:
    """Keep an exact `keep` value and replace every other value, NULL included.

    Case and blanks matter: lower-case `y` and one space become `fill`.
    """
    return F.when(_col(c) == F.lit(keep), F.lit(keep)).otherwise(F.lit(fill))


def metro_indicator(c: str | Column = "msa") -> Column:
    """1 for a positive metro area code; 0 for a missing, zero or negative one.

    NaN counts as missing, which matters when the code arrives as a double.
    """
    code = _col(c)
    positive = F.when(F.isnan(code.cast("double")), F.lit(False)).otherwise(code > 0)
    return F.when(F.coalesce(positive, F.lit(False)), 1).otherwise(0).cast("int")


def validation_reason(
    credit_score: str | Column = "credit_score",
    dti: str | Column = "original_dti",
    score_range: tuple[int, int] = CREDIT_SCORE_RANGE,
    dti_range: tuple[int, int] = DTI_RANGE,
) -> Column:
    """Which range checks a record fails: NULL when valid, else
    `'credit_score'`, `'dti'` or `'credit_score,dti'`."""
    bad_score = ~in_range(credit_score, *score_range)
    bad_dti = ~in_range(dti, *dti_range)
    return (
        F.when(bad_score & bad_dti, F.lit("credit_score,dti"))
        .when(bad_score, F.lit("credit_score"))
        .when(bad_dti, F.lit("dti"))
    )


def is_valid_loan(
    credit_score: str | Column = "credit_score",
    dti: str | Column = "original_dti",
    score_range: tuple[int, int] = CREDIT_SCORE_RANGE,
    dti_range: tuple[int, int] = DTI_RANGE,
) -> Column:
    """Both range checks pass, as a filter predicate (pushed to the scan)."""
    return range_filter(credit_score, *score_range) & range_filter(dti, *dti_range)
