"""Dedup, profiles and approximate monitoring queries."""

from __future__ import annotations

from collections import Counter

from loanrisk.operators import sketches
from loanrisk.plans import origination_queries, performance_queries

from helpers import duck


def test_latest_plan_aggregates_map_side(spark, small_dir):
    plan = performance_queries.loan_month_latest(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "partial_max" in plan or "SortAggregate" in plan or "ObjectHashAggregate" in plan


def test_hot_keys_report_exact_heavy_loans(spark):
    # One made-up key holds a third of the rows, another 2%, the rest are tiny.
    keys = ["HOT"] * 3000 + ["WARM"] * 180 + [f"K{i}" for i in range(5820)]
    df = spark.createDataFrame([(k,) for k in keys], "loan_sequence_number string").repartition(6)
    got = {r[0]: (r[1], round(r[2], 6)) for r in sketches.hot_keys(df).collect()}
    n = len(keys)
    assert got == {"HOT": (3000, round(3000 / n, 6)), "WARM": (180, round(180 / n, 6))}


def test_approx_distinct_within_tolerance(spark, small_dir):
    got = performance_queries.approx_distinct_loans_per_period(spark, small_dir).collect()
    exact = dict(
        duck(small_dir)
        .execute(
            "SELECT monthly_reporting_period, count(DISTINCT loan_sequence_number) FROM monthly_performance GROUP BY 1"
        )
        .fetchall()
    )
    assert len(got) == len(exact)
    errors = [abs(r["approx_loans"] - exact[r[0]]) / exact[r[0]] for r in got]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    got = {r["q"]: r["credit_score"] for r in origination_queries.approx_credit_score_quantiles(spark, small_dir).collect()}
    values = sorted(
        v[0]
        for v in duck(small_dir)
        .execute(
            "SELECT credit_score FROM loan_origination WHERE credit_score BETWEEN 301 AND 850 "
            "AND original_dti BETWEEN 0 AND 65"
        )
        .fetchall()
    )
    n = len(values)
    counts = Counter(values)
    assert set(got) == {0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99}
    for q, v in got.items():
        lo = sum(1 for x in values if x < v) + 1
        hi = lo + counts[v] - 1
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
