"""Evaluation metrics as small DataFrames.

Each metric is one aggregate with partial sums per task (no join, no
collect), so the cells of a confusion matrix that never occur still appear
with a count of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def _cell_sums(label: str, prediction: str) -> list:
    return [
        F.sum(F.when((F.col(label) == a) & (F.col(prediction) == p), 1).otherwise(0))
        .cast("long")
        .alias(f"n{a}{p}")
        for a, p in CELLS
    ]


def confusion_matrix(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows by actual and predicted class; all four cells of {0,1}x{0,1} per group."""
    grouped = df.groupBy(*by) if by else df
    counts = grouped.agg(*_cell_sums(label, prediction))
    cells = ", ".join(f"{a}, {p}, coalesce(n{a}{p}, 0L)" for a, p in CELLS)
    return counts.selectExpr(*by, f"stack(4, {cells}) as (label, prediction, n)")


def accuracy(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(F.avg(hit).alias("accuracy"))


def precision_recall(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """True positives, false positives, false negatives, precision and recall
    on the positive class; a ratio with a zero denominator is NULL."""
    grouped = df.groupBy(*by) if by else df

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    l, p = F.col(label), F.col(prediction)
    out = grouped.agg(
        count((l == 1) & (p == 1)).alias("tp"),
        count((l == 0) & (p == 1)).alias("fp"),
        count((l == 1) & (p == 0)).alias("fn"),
    )
    return out.withColumns(
        {
            "precision": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
            "recall": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")),
        }
    )


def confusion_report(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    balanced: bool = False,
) -> DataFrame:
    """Confusion rows with the group's accuracy repeated on every row.

    Accuracy comes from the same four counts, so the report is still a single
    aggregate.  With `balanced` it is `balanced_accuracy`: the mean over both labels of the
    share predicted correctly, NULL if one label has no rows.
    """
    name = "balanced_accuracy" if balanced else "accuracy"
    grouped = df.groupBy(*by) if by else df
    counts = grouped.agg(*_cell_sums(label, prediction)).na.fill(0)
    acc = "try_divide(CAST(n00 + n11 AS DOUBLE), n00 + n01 + n10 + n11)"
    if balanced:
        acc = "(try_divide(CAST(n00 AS DOUBLE), n00 + n01) + try_divide(CAST(n11 AS DOUBLE), n10 + n11)) / 2"
    cells = ", ".join(f"{a}, {p}, n{a}{p}" for a, p in CELLS)
    return counts.selectExpr(
        *by, f"{acc} AS {name}", f"stack(4, {cells}) AS (label, prediction, n)"
    ).select(*by, "label", "prediction", "n", name)
