"""Approximate monitoring queries that stay cheap on every delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.layout import LOAN_KEY

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_loans_per_period(
    perf: DataFrame, period: str = "monthly_reporting_period", rsd: float = 0.01
) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct loans per period.

    The sketch is merged map-side, so the shuffle carries one sketch per task
    and period whatever the number of loans.
    """
    return perf.groupBy(period).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(LOAN_KEY, rsd).cast("long").alias("approx_loans"),
    )


def approx_quantiles(
    values: DataFrame,
    column: str,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per quantile with a value of rank within `n / accuracy` of `q n`."""
    qs = [float(q) for q in quantiles]
    summary = values.agg(
        F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return summary.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias(column))
        )
    )


def hot_keys(
    df: DataFrame, key: str = LOAN_KEY, min_share: float = 0.01, candidate_support: float = 0.005
) -> DataFrame:
    """Keys holding more than `min_share` of all rows, with their row counts.

    A frequent-items sketch (bounded to about `1 / candidate_support`
    counters, merged across tasks) proposes candidates; a second pass counts
    the candidates exactly and counts all rows, so every key above the share
    is reported with its true count and no key below it is.
    """
    found = df.freqItems([key], candidate_support).first()
    candidates = [c for c in (found[0] or []) if c is not None]
    bucket = F.when(F.col(key).isin(*candidates), F.col(key)) if candidates else F.lit(None)
    counts = df.groupBy(bucket.cast("string").alias(key)).agg(F.count(F.lit(1)).alias("n"))
    # One row per candidate plus one for all other keys: bounded by the sketch.
    rows = counts.collect()
    total = sum(r["n"] for r in rows)
    hot = [
        (r[key], int(r["n"]), r["n"] / total)
        for r in rows
        if r[key] is not None and r["n"] > total * min_share
    ]
    return df.sparkSession.createDataFrame(hot, f"{key} string, approx_rows bigint, share double")
