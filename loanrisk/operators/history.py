"""How loans develop over time: past labels, roll rates and default curves.

Every job first reduces a loan's records inside the tasks (counts per month, the
latest version, the ages seen), so a history that is re-sent over and over reaches
the shuffle as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.codes import label_from_counts, monthly_default_flag
from loanrisk.functions.periods import period_month_index
from loanrisk.layout import LOAN_KEY
from loanrisk.operators.dedup import LATEST_ORDER, latest_per_loan_month
from loanrisk.operators.segments import vintage

PERIOD = "monthly_reporting_period"
STATUS = "current_loan_delinquency_status"


def label_history(perf: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each loan's label over time, as it followed from the records received so far.

    One row per loan and stretch of calendar months with the same label:
    `valid_from` and `valid_to` (the start of the next stretch, NULL for the last) as
    YYYYMM of `received_at`.  Records without an arrival time count from the start,
    in a stretch whose `valid_from` is NULL.
    """
    received = F.col("received_at")
    counts = perf.groupBy(LOAN_KEY, (F.year(received) * 100 + F.month(received)).alias("month")).agg(
        F.count("*").alias("rows"), F.sum(monthly_default_flag()).alias("flagged")
    )
    by_month = Window.partitionBy(LOAN_KEY).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    label = label_from_counts(F.sum("flagged").over(so_far), F.sum("rows").over(so_far), threshold)
    labels = counts.select(LOAN_KEY, "month", label.alias("label"))
    before = labels.withColumn("before", F.lag("label").over(by_month))
    stretches = before.where(~F.col("label").eqNullSafe(F.col("before")))
    return stretches.select(
        LOAN_KEY, "label", F.col("month").alias("valid_from"), F.lead("month").over(by_month).alias("valid_to")
    )


def labels_as_of(history: DataFrame, month: int) -> DataFrame:
    """The `(loan_sequence_number, label)` rows that held at the end of `month` (YYYYMM)."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= month)
    held = F.col("valid_to").isNull() | (F.col("valid_to") > month)
    return history.where(started & held).select(LOAN_KEY, "label")


def transition_rates(perf: DataFrame) -> DataFrame:
    """How often a delinquency status is followed by each other one a month later.

    Takes the latest-received version of each loan and month.  A month whose next
    one is missing has no successor.  `share` is the part of all pairs that start from
    `status`; NULL is a status of its own.
    """
    latest = latest_per_loan_month(perf.select(LOAN_KEY, PERIOD, *LATEST_ORDER))
    months = latest.select(LOAN_KEY, F.col(STATUS).alias("status"), period_month_index(PERIOD).alias("month"))
    by_month = Window.partitionBy(LOAN_KEY).orderBy("month")
    following = F.lead(F.struct("month", "status")).over(by_month)
    pairs = months.select("status", "month", following.alias("next")).where(F.col("next.month") == F.col("month") + 1)
    counts = pairs.groupBy("status", F.col("next.status").alias("next_status")).agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("status")))


def default_curves(orig: DataFrame, perf: DataFrame) -> DataFrame:
    """Per vintage and loan age: the share of loans that have flagged by that age.

    A loan counts once in each vintage in which it has an origination record, if
    it also has monthly records.  Every age that occurs in a vintage has a row, and a loan
    stays in `n_loans` after it has closed.
    """
    age = F.col("loan_age")
    loans = perf.groupBy(LOAN_KEY).agg(
        F.collect_set(age).alias("ages"), F.min(F.when(monthly_default_flag() == 1, age)).alias("first_flag")
    )
    members = orig.select(LOAN_KEY, vintage().alias("vintage")).distinct().join(loans, LOAN_KEY)
    # One row per age, and one without an age that counts the loan itself.
    seen = F.transform("ages", lambda a: F.struct(a.alias("age"), a.eqNullSafe(F.col("first_flag")).cast("int").alias("defaults")))
    loan = F.array(F.struct(F.lit(None).cast("int").alias("age"), F.lit(0).alias("defaults")))
    counts = (
        members.select("vintage", F.inline(F.concat(loan, seen)))
        .groupBy("vintage", "age")
        .agg(F.count("*").alias("n"), F.sum("defaults").alias("defaults"))
    )
    of_vintage = Window.partitionBy("vintage")
    by_age = of_vintage.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curves = counts.select(
        "vintage",
        F.col("age").alias("loan_age"),
        F.max(F.when(F.col("age").isNull(), F.col("n"))).over(of_vintage).alias("n_loans"),
        F.sum("defaults").over(by_age).alias("n_defaulted"),
    )
    return curves.where("loan_age IS NOT NULL").withColumn("default_share", F.col("n_defaulted") / F.col("n_loans"))
