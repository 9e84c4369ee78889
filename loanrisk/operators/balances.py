"""How the portfolio's unpaid balance moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.codes import is_default_closure
from loanrisk.functions.periods import month_of_index, period_month_index
from loanrisk.layout import LOAN_KEY
from loanrisk.operators.dedup import latest_per_loan_month

PERIOD = "monthly_reporting_period"
MOVES = ["opening", "added", "unreported", "repaid", "defaulted", "otherwise_closed", "closing"]


def roll_forward(perf: DataFrame) -> DataFrame:
    """One row per calendar month, from the first to the last that is reported.

    opening + added - unreported - repaid - defaulted - otherwise_closed = closing.
    Takes the latest-received version of each loan and month.  A closed loan has no
    balance left, a missing balance is that of the loan's month before, and a loan is left
    out until it has one.  `added` and `unreported` are balances of loans without a record in the
    month before or in this one.
    """
    by_month = Window.partitionBy(LOAN_KEY).orderBy("month")
    own = F.when(F.col("zero_balance_code").isNotNull(), 0.0).otherwise(F.col("current_actual_upb"))
    balances = latest_per_loan_month(perf).select(
        LOAN_KEY, period_month_index(PERIOD).alias("month"), "zero_balance_code", own.alias("own")
    )
    balances = balances.withColumn("balance", F.last("own", ignorenulls=True).over(by_month)).where("balance IS NOT NULL")
    beside = balances.select(
        "month",
        "balance",
        "zero_balance_code",
        F.lag(F.struct("month", "balance")).over(by_month).alias("before"),
        F.lead("month").over(by_month).alias("next"),
    )
    month, balance, code = F.col("month"), F.col("balance"), F.col("zero_balance_code")
    follows = F.coalesce(F.col("before.month") == month - 1, F.lit(False))
    paid, defaulted = F.col("before.balance") - balance, is_default_closure(code)

    def moves(at, **amounts):
        return F.struct(at.alias("month"), *[amounts.get(m, F.lit(0.0)).alias(m) for m in MOVES])

    def amount(condition, value):
        return F.when(condition, value).otherwise(0.0)

    now = moves(
        month,
        closing=balance,
        added=amount(~follows, balance),
        repaid=amount(follows & code.isNull(), paid),
        defaulted=amount(follows & defaulted, paid),
        otherwise_closed=amount(follows & ~defaulted, paid),
    )
    later = moves(month + 1, opening=balance, unreported=amount(~F.coalesce(F.col("next") == month + 1, F.lit(False)), balance))
    sums = beside.select(F.inline(F.array(now, later))).groupBy("month").agg(*[F.sum(m).alias(m) for m in MOVES])
    index = period_month_index(PERIOD)
    months = perf.agg(F.min(index).alias("first"), F.max(index).alias("last")).where("first IS NOT NULL")
    months = months.select(F.explode(F.sequence("first", "last")).alias("month"))
    return months.join(sums, "month", "left").select(
        month_of_index("month").alias("reporting_month"), *[F.coalesce(m, F.lit(0.0)).alias(m) for m in MOVES]
    )
