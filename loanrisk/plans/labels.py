"""The label job: one default label per loan from its monthly records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators.labels import default_labels
from loanrisk.sources.tables import sink_labels


def build_labels(spark: SparkSession, performance: DataFrame, out_path: str) -> str:
    """Store `(loan_sequence_number, label)` at `out_path`, replacing earlier labels.

    The plan is a scan of three text columns, a partial aggregate per task,
    one exchange on the loan key and a final aggregate.
    """
    return sink_labels(default_labels(performance), out_path)
