"""Default labels from monthly performance records.

A record flags when its status is delinquent or its zero-balance code is a
default closing.  A loan's default rate is the mean flag over all its records
(repeats and unknown statuses included), and its label is 1 when that rate is
at least one half.  Everything reduces to per-loan counts with one shuffle;
partial aggregation collapses a loan's records inside each task first, so a
loan whose history is re-sent millions of times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.codes import (
    is_default_closure,
    is_delinquent,
    label_from_counts,
    monthly_default_flag,
    threshold_label,
)
from loanrisk.layout import LOAN_KEY

STATUS = "current_loan_delinquency_status"
CODE = "zero_balance_code"


def project_performance(perf: DataFrame) -> DataFrame:
    """Key, delinquency status and zero-balance code of each record, as text."""
    return perf.select(
        F.col(LOAN_KEY), F.col(STATUS).alias("delinquency_status"), F.col(CODE)
    )


def with_flags(perf: DataFrame, status: str = STATUS, code: str = CODE) -> DataFrame:
    """Adds `is_delinquent`, `is_default_closure` and the 0/1 `flag`."""
    return perf.withColumns(
        {
            "is_delinquent": is_delinquent(status),
            "is_default_closure": is_default_closure(code),
            "flag": monthly_default_flag(status, code),
        }
    )


def loan_flag_counts(perf: DataFrame, status: str = STATUS, code: str = CODE) -> DataFrame:
    """Per loan: `n_rows` records and `n_flagged` flagged records."""
    return perf.groupBy(LOAN_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(monthly_default_flag(status, code)).cast("long").alias("n_flagged"),
    )


def loan_default_rate(perf: DataFrame, status: str = STATUS, code: str = CODE) -> DataFrame:
    """Per loan: record count and the share of flagged records."""
    counts = loan_flag_counts(perf, status, code)
    return counts.select(
        LOAN_KEY, "n_rows", (F.col("n_flagged") / F.col("n_rows")).alias("default_rate")
    )


def labels_from_rates(rates: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds the 0/1 `label` of each loan's `default_rate`."""
    return rates.withColumn("label", threshold_label("default_rate", threshold))


def labels_from_counts(counts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """`(key, label, n_rows, n_flagged)` from per-loan counts."""
    return counts.select(
        LOAN_KEY,
        label_from_counts("n_flagged", "n_rows", threshold).alias("label"),
        F.col("n_rows").cast("long"),
        F.col("n_flagged").cast("long"),
    )


def default_labels(perf: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One `(loan_sequence_number, label)` row per distinct loan."""
    return labels_from_counts(loan_flag_counts(perf), threshold).select(LOAN_KEY, "label")
