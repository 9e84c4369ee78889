"""Data-quality profiles of the origination and performance deliveries.

All profiles are aggregates.  Counting per exact code or per copy group uses
partial aggregation, so a code, file or copy group holding a large share of
the rows is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.codes import is_default_closure, is_delinquent, monthly_default_flag
from loanrisk.functions.periods import arrival_lag_months, is_late
from loanrisk.layout import LOAN_KEY, ORIGINATION_SENTINELS

STATUS = "current_loan_delinquency_status"
CODE = "zero_balance_code"
PERIOD = "monthly_reporting_period"


def _code_profile(perf: DataFrame, column: str) -> DataFrame:
    # count(DISTINCT) becomes a two-level aggregate on (code, loan) then code,
    # both with map-side partial aggregation.
    return perf.groupBy(F.col(column).alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(LOAN_KEY).alias("n_loans")
    )


def delinquency_status_counts(perf: DataFrame) -> DataFrame:
    """Rows and loans per exact status, and whether the status counts as a default."""
    out = _code_profile(perf, STATUS)
    return out.select(
        F.col("code").alias("status"),
        "n_rows",
        "n_loans",
        F.coalesce(is_delinquent(F.col("code")), F.lit(False)).alias("counts_as_default"),
    )


def zero_balance_code_counts(perf: DataFrame) -> DataFrame:
    """Rows and loans per exact zero-balance code, flagging default closings."""
    out = _code_profile(perf, CODE)
    return out.select(
        "code",
        "n_rows",
        "n_loans",
        F.coalesce(is_default_closure(F.col("code")), F.lit(False)).alias("default_closing"),
    )


def flag_rate_by_period(perf: DataFrame) -> DataFrame:
    """Records, flagged records and their share per reporting month."""
    return (
        perf.groupBy(PERIOD)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(monthly_default_flag(STATUS, CODE)).cast("long").alias("n_flagged"),
        )
        .withColumn("flag_rate", F.col("n_flagged") / F.col("n_rows"))
    )


def late_arrivals(perf: DataFrame, grace_months: int = 3) -> DataFrame:
    """Per delivery file: records, late records and the largest arrival lag in months."""
    return perf.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(is_late(PERIOD, "received_at", grace_months), 1).otherwise(0))
        .cast("long")
        .alias("n_late"),
        F.max(arrival_lag_months(PERIOD, "received_at")).cast("int").alias("max_lag_months"),
    )


def late_row_label_changes(perf: DataFrame, grace_months: int = 3) -> DataFrame:
    """Loans whose label differs when late records are ignored, or that have
    only late records; one aggregate per loan."""
    late = is_late(PERIOD, "received_at", grace_months)
    flag = monthly_default_flag(STATUS, CODE)
    counts = perf.groupBy(LOAN_KEY).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum(flag).alias("f_all"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"),
        F.sum(F.when(late, 0).otherwise(flag)).alias("f_on_time"),
    )
    n_on_time = F.col("n_all") - F.col("n_late")
    label_on_time = F.when(n_on_time > 0, F.when(F.col("f_on_time") / n_on_time >= 0.5, 1).otherwise(0))
    label_all = F.when(F.col("f_all") / F.col("n_all") >= 0.5, 1).otherwise(0)
    out = counts.select(
        LOAN_KEY,
        label_on_time.cast("int").alias("label_on_time"),
        label_all.cast("int").alias("label_all"),
        "n_late",
    )
    return out.where(
        F.col("label_on_time").isNull() | (F.col("label_on_time") != F.col("label_all"))
    )


def exact_duplicate_performance_rows(perf: DataFrame) -> DataFrame:
    """Groups of records equal in every column (NULL equal to NULL) with more
    than one copy.

    Only a loan's month with several records can hold copies.  Most have a single one,
    and are left out before whole records are compared."""
    records = F.count(F.lit(1)).over(Window.partitionBy(LOAN_KEY, PERIOD))
    several = perf.withColumn("_records", records).where("_records > 1")
    groups = several.groupBy(*perf.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") > 1).select(
        LOAN_KEY, PERIOD, "source_file", "received_at", "n_copies"
    )


def duplicate_origination_keys(orig: DataFrame) -> DataFrame:
    """Loan keys with more than one origination record, and how many distinct
    versions (all columns compared, NULL equal to NULL) they have."""
    versions = orig.groupBy(*orig.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(LOAN_KEY).agg(
        F.sum("_copies").cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_key.where(F.col("n_records") > 1)


def origination_field_profile(orig: DataFrame, sentinels: dict | None = None) -> DataFrame:
    """Per origination column: rows, NULLs, distinct non-NULL values (as text)
    and values equal to the field's not-available sentinel.

    The columns are unpivoted to `(field, value)` text pairs, counted per
    pair with map-side partial aggregation, then rolled up per field, so the
    profile is two aggregates with no join.
    """
    sentinels = ORIGINATION_SENTINELS if sentinels is None else sentinels
    fields = orig.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in fields)
    long = orig.selectExpr(f"stack({len(fields)}, {pairs}) AS (field, value)")
    per_value = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("cnt"))
    sentinel_of = F.create_map(
        *[x for k, v in sentinels.items() for x in (F.lit(k), F.lit(str(v)))]
    )
    is_sentinel = F.coalesce(F.try_element_at(sentinel_of, F.col("field")) == F.col("value"), F.lit(False))
    return per_value.groupBy("field").agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).cast("long").alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.sum(F.when(is_sentinel, F.col("cnt")).otherwise(0)).cast("long").alias("n_sentinel"),
    )


def orphan_performance_loans(perf: DataFrame, orig: DataFrame) -> DataFrame:
    """Loans with monthly records but no origination record, with their record
    count.  Both tables are counted together: single records never reach a join,
    and a loan with a huge history is one row per task."""
    monthly = perf.select(LOAN_KEY, F.lit(1).alias("monthly"), F.lit(0).alias("originated"))
    loans = orig.where(F.col(LOAN_KEY).isNotNull()).select(LOAN_KEY, F.lit(0).alias("monthly"), F.lit(1).alias("originated"))
    counts = monthly.unionByName(loans).groupBy(LOAN_KEY).agg(
        F.sum("monthly").alias("n_rows"), F.max("originated").alias("originated")
    )
    return counts.where("originated = 0").select(LOAN_KEY, "n_rows")


def loans_without_history(orig: DataFrame, perf: DataFrame) -> DataFrame:
    """Origination loans with no monthly record, with their record count."""
    counts = orig.groupBy(LOAN_KEY).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col(LOAN_KEY).isNotNull()).join(
        perf.select(LOAN_KEY).distinct(), LOAN_KEY, "left_anti"
    )
