"""Default shares of labelled loans by segment, and label summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.features import validation_reason
from loanrisk.layout import LOAN_KEY
from loanrisk.operators.validate import filter_valid_loans


def default_share_by(
    orig: DataFrame, labels: DataFrame, segment: Column, name: str
) -> DataFrame:
    """Per segment of valid origination records: labelled loans, defaults and
    their share.  A loan counts once in each segment where it has a valid
    record and a label.

    The join output is already partitioned by loan key, which is enough for
    the `(loan, segment)` de-duplication that follows, so that step adds no
    shuffle.
    """
    pairs = filter_valid_loans(orig).select(LOAN_KEY, segment.alias(name))
    joined = pairs.join(labels.select(LOAN_KEY, "label"), LOAN_KEY, "inner")
    per_loan = joined.dropDuplicates([LOAN_KEY, name])
    return (
        per_loan.groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.sum("label").cast("long").alias("n_default"),
        )
        .withColumn("default_share", F.col("n_default") / F.col("n_loans"))
    )


def credit_band(score: str = "credit_score", width: int = 50) -> Column:
    """`width * floor(score / width)`: 301..349 give 300, 850 gives 850."""
    return (F.floor(F.col(score) / width) * width).cast("int")


def servicer(name: str = "servicer_name") -> Column:
    """Servicer name with surrounding blanks removed and letters upper-cased."""
    return F.upper(F.trim(F.col(name)))


def vintage(first_payment: str = "first_payment_date") -> Column:
    """Year of first payment from a `YYYYMM` integer."""
    return F.floor(F.col(first_payment) / 100).cast("int")


def label_balance(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Per label 0 and 1 (both always present): labelled loans, and those of
    them with at least one feature row."""
    has_features = features.select(LOAN_KEY).distinct().withColumn("_has", F.lit(1))
    marked = labels.join(has_features, LOAN_KEY, "left")
    counts = marked.agg(
        *[
            F.sum(F.when(F.col("label") == v, 1).otherwise(0)).cast("long").alias(f"n{v}")
            for v in (0, 1)
        ],
        *[
            F.sum(F.when((F.col("label") == v) & F.col("_has").isNotNull(), 1).otherwise(0))
            .cast("long")
            .alias(f"j{v}")
            for v in (0, 1)
        ],
    )
    return counts.selectExpr(
        "stack(2, 0, coalesce(n0, 0L), coalesce(j0, 0L), 1, coalesce(n1, 0L), coalesce(j1, 0L))"
        " AS (label, n_loans, n_joined)"
    )


def labelled_feature_summary(joined: DataFrame) -> DataFrame:
    """Per label: joined rows and mean raw feature values."""
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("dti").alias("avg_dti"),
        F.avg("cltv").alias("avg_cltv"),
        F.avg("upb").alias("avg_upb"),
        F.avg("original_interest_rate").alias("avg_interest_rate"),
    )


def rejected_loan_labels(orig: DataFrame, labels: DataFrame) -> DataFrame:
    """Failing origination rows per reason and label (NULL when unlabelled)."""
    failing = orig.select(LOAN_KEY, validation_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    joined = failing.join(labels.select(LOAN_KEY, "label"), LOAN_KEY, "left")
    return joined.groupBy("reason", "label").agg(F.count(F.lit(1)).alias("n_rows"))

