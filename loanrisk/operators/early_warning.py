"""What was known of a loan at each point in time, and whether it then defaulted within a year.

A loan's records arrive late and are re-sent.  A model that should warn in time must
learn from what was known on the day, so each month of news sees only the versions
that had arrived by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.codes import monthly_default_flag
from loanrisk.functions.periods import month_of_index, period_month_index, timestamp_month_index
from loanrisk.layout import LOAN_KEY
from loanrisk.operators.dedup import latest_per_loan_month

PERIOD = "monthly_reporting_period"
STATUS = "current_loan_delinquency_status"
BEHIND = ["1", "2"]
YEAR = 12
PAYMENT_PREDICTORS = ["loan_age", "n_months", "n_behind", "n_flagged"]


def _versions(perf: DataFrame) -> DataFrame:
    """Versions of each loan and reporting month, and the arrival months `since`..`until` in which each was the latest."""
    # The order of versions that arrived together is settled by the columns up to the closing code.
    arrived = perf.where(F.col("received_at").isNotNull() & F.col(LOAN_KEY).isNotNull()).drop(
        "zero_balance_effective_date", "current_interest_rate"
    )
    latest = latest_per_loan_month(
        arrived.withColumn("since", timestamp_month_index("received_at")), keys=(LOAN_KEY, PERIOD, "since")
    )
    following = F.lead("since").over(Window.partitionBy(LOAN_KEY, PERIOD).orderBy("since"))
    return latest.select(
        LOAN_KEY,
        period_month_index(PERIOD).alias("month"),
        "since",
        following.alias("until"),
        "loan_age",
        monthly_default_flag().alias("flag"),
        F.coalesce(F.col(STATUS).isin(BEHIND), F.lit(False)).cast("int").alias("behind"),
        F.col("zero_balance_code").isNotNull().alias("closed"),
    )


def early_warning_table(perf: DataFrame) -> DataFrame:
    """One row per open loan and month `as_of` in which records of it arrived.

    `period` is the latest reporting month known then.  `n_months`, `n_behind` (one or two
    months behind) and `n_flagged` count the known months of the year that ends with it.
    `defaults_within_year` tells whether a month of the following year carries a default flag
    in its final version; it is NULL while that year isn't over.  Loans whose latest known month has
    a default flag or a closing code are left out, as are records without an arrival time.

    A version counts from its arrival until a newer one arrives, or until news of a month a year
    later moves it out of the year.  The counts are running sums of these comings and goings, so
    the work grows with the versions, not with the months that each of them counts in.
    """
    later = Window.partitionBy(LOAN_KEY).orderBy(F.desc("month"))
    final_default = F.when(F.col("until").isNull() & (F.col("flag") == 1), F.col("month"))
    versions = _versions(perf).withColumns(
        {
            "outdated": F.min("since").over(later.rangeBetween(Window.unboundedPreceding, -YEAR)),
            "next_default": F.min(final_default).over(later.rangeBetween(Window.unboundedPreceding, -1)),
        }
    )
    dated = F.col("month").isNotNull().cast("int")
    counted = {"n_months": dated, "n_behind": dated * F.col("behind"), "n_flagged": dated * F.col("flag")}
    state = F.struct("month", "since", "loan_age", "flag", "closed", "next_default")

    def change(at, sign, last):
        return F.struct(at.alias("as_of"), last.alias("last"), *[(sign * n).alias(name) for name, n in counted.items()])

    comes = change(F.col("since"), 1, state)
    goes = change(F.least("until", "outdated"), -1, F.lit(None))
    # A version that is outdated on arrival never counts, though it is news.
    goes = F.when(goes["as_of"] < F.col("since"), goes.withField("as_of", F.col("since"))).otherwise(goes)
    changes = versions.select(LOAN_KEY, F.inline(F.array(comes, goes))).where("as_of IS NOT NULL")
    months = changes.groupBy(LOAN_KEY, "as_of").agg(F.max("last").alias("last"), *[F.sum(n).alias(n) for n in counted])
    so_far = Window.partitionBy(LOAN_KEY).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    # Every month in which a version goes is one in which another comes.
    known = months.select(
        LOAN_KEY, "as_of", F.max("last").over(so_far).alias("last"), *[F.sum(n).over(so_far).alias(n) for n in counted]
    )
    end = perf.agg(F.max(period_month_index(PERIOD)).alias("end"))
    period = F.col("last.month")
    within = F.coalesce(F.col("last.next_default") <= period + YEAR, F.lit(False)).cast("int")
    # `end` is a single row.
    return known.where("last.month IS NOT NULL AND last.flag = 0 AND NOT last.closed").crossJoin(F.broadcast(end)).select(
        LOAN_KEY,
        month_of_index("as_of").alias("as_of"),
        month_of_index(period).alias("period"),
        F.col("last.loan_age").alias("loan_age"),
        *counted,
        F.when(period + YEAR <= F.col("end"), within).alias("defaults_within_year"),
    )


def latest_news(perf: DataFrame) -> DataFrame:
    """The last month (YYYYMM) in which any record of each loan arrived."""
    return perf.groupBy(LOAN_KEY).agg(month_of_index(F.max(timestamp_month_index("received_at"))).alias("as_of"))
