"""Joining features with labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanrisk.layout import LOAN_KEY


def join_features_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner equi-join on the loan key: each feature row gets its loan's label.

    Loans on one side only are dropped and NULL keys never match.  Both sides
    grow with the number of loans, so no side is broadcast by hint; adaptive
    execution picks the strategy from runtime sizes and splits skewed keys.
    """
    joined = features.join(labels.select(LOAN_KEY, "label"), LOAN_KEY, "inner")
    return joined.select(*features.columns, "label")
