"""Column expressions over the monthly performance codes.

Codes are compared as exact text: no trimming, no case folding, and no
numeric casts, so `'03'` and `'3'` differ and one space is its own status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.layout import (
    DEFAULT_CLOSING_CODES,
    DEFAULT_RATE_THRESHOLD,
    NON_DEFAULT_STATUSES,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delinquent(
    status: str | Column = "current_loan_delinquency_status",
    non_default: Sequence[str] = NON_DEFAULT_STATUSES,
) -> Column:
    """True when the status is none of the non-default statuses; NULL for NULL.

    The rule is an exclusion list, so any status outside it counts, including
    zero-padded or malformed codes such as `'00'` and `'RA'`.
    """
    return ~_col(status).isin(*non_default)


def is_default_closure(
    code: str | Column = "zero_balance_code",
    default_codes: Sequence[str] = DEFAULT_CLOSING_CODES,
) -> Column:
    """True when the zero-balance code names a default closing; NULL for NULL."""
    return _col(code).isin(*default_codes)


def monthly_default_flag(
    status: str | Column = "current_loan_delinquency_status",
    code: str | Column = "zero_balance_code",
    non_default: Sequence[str] = NON_DEFAULT_STATUSES,
    default_codes: Sequence[str] = DEFAULT_CLOSING_CODES,
) -> Column:
    """1 when the record is delinquent or closed by default, else 0; never NULL."""
    flagged = is_delinquent(status, non_default) | is_default_closure(code, default_codes)
    return F.coalesce(flagged, F.lit(False)).cast("int")


def threshold_label(
    rate: str | Column = "default_rate", threshold: float = DEFAULT_RATE_THRESHOLD
) -> Column:
    """1 when the default rate is at least the threshold (a tie is a default)."""
    return F.when(_col(rate) >= F.lit(threshold), 1).otherwise(0).cast("int")


def label_from_counts(
    n_flagged: str | Column = "n_flagged",
    n_rows: str | Column = "n_rows",
    threshold: float = DEFAULT_RATE_THRESHOLD,
) -> Column:
    """Label from running counts; the same rule as `threshold_label` on their ratio."""
    return threshold_label(_col(n_flagged) / _col(n_rows), threshold)
