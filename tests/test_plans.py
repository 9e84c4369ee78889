"""Plan checks: the jobs stay JVM-side and never rank rows in one partition."""

from __future__ import annotations

import re

import pytest

from loanrisk import session
from loanrisk.operators.early_warning import early_warning_table
from loanrisk.operators.encode import fit_vocabulary
from loanrisk.operators.labels import default_labels
from loanrisk.plans import loan_queries, origination_queries, performance_queries, scorecard_queries
from loanrisk.plans.features import derive_features, feature_table
from loanrisk.operators.validate import filter_valid_loans
from loanrisk.layout import ENCODED_FEATURES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

QUERIES = [
    loan_queries.join_features_labels,
    loan_queries.select_model_inputs,
    loan_queries.default_rate_by_credit_band,
    loan_queries.label_balance,
    loan_queries.latest_record_label_changes,
    origination_queries.ordinal_encode_query,
    origination_queries.origination_field_profile,
    origination_queries.validation_drop_counts,
    performance_queries.loan_month_latest,
    performance_queries.late_row_label_changes,
    performance_queries.delinquency_status_counts,
    scorecard_queries.score_with_scorecard,
    scorecard_queries.scorecard_confusion_matrix,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_jvm_only(plan: str) -> None:
    assert not any(node in plan for node in PYTHON_NODES), plan
    # A window node prints its partition columns as its second list; an
    # empty list would rank every row in a single task.
    assert not re.search(r"Window \[.*?\], \[\],", plan), plan


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_plans_stay_in_the_jvm(spark, small_dir, query):
    _assert_jvm_only(_plan(query(spark, small_dir)))


def test_feature_and_label_jobs(spark, small_dir):
    orig = spark.read.parquet(f"{small_dir}/loan_origination.parquet")
    perf = spark.read.parquet(f"{small_dir}/monthly_performance.parquet")
    derived = derive_features(filter_valid_loans(orig))
    _assert_jvm_only(_plan(fit_vocabulary(derived, ENCODED_FEATURES)))
    # Above the local bound the codes are numbered per range partition.
    ranged_plan = _plan(fit_vocabulary(derived, ENCODED_FEATURES, local_limit=2))
    _assert_jvm_only(ranged_plan)
    assert "Window" in ranged_plan
    _assert_jvm_only(_plan(feature_table(orig)))
    labels_plan = _plan(default_labels(perf))
    _assert_jvm_only(labels_plan)
    assert labels_plan.count("Exchange") == 1


def test_validation_filters_reach_the_scan(spark, small_dir):
    plan = _plan(origination_queries.filter_valid_loans(spark, small_dir))
    assert "PushedFilters: [IsNotNull(credit_score), IsNotNull(original_dti), GreaterThanOrEqual(credit_score,301)" in plan


def _reading_stages(df) -> list[str]:
    """The part of the plan between each scan and the first exchange after it."""
    return [part for part in _plan(df).split("Exchange")[1:] if "FileScan" in part]


def test_latest_records_are_not_sorted_where_they_are_read(spark, small_dir):
    stages = _reading_stages(performance_queries.loan_month_latest(spark, small_dir))
    assert stages and not any("Sort" in part for part in stages)


def test_early_warnings_read_the_records_once(spark, small_dir):
    perf = spark.read.parquet(f"{small_dir}/monthly_performance.parquet")
    plan = _plan(early_warning_table(perf))
    # The other scan finds the last reporting month.
    assert plan.count("FileScan") == 2
    assert "SortMergeJoin" not in plan


def test_early_warnings_move_only_columns_that_matter(spark, small_dir):
    perf = spark.read.parquet(f"{small_dir}/monthly_performance.parquet")
    assert "current_interest_rate" not in _plan(early_warning_table(perf))


def test_records_of_orphan_loans_are_counted_without_a_join(spark, small_dir):
    assert "Join" not in _plan(loan_queries.orphan_performance_loans(spark, small_dir))


def test_duplicate_search_collects_no_records_where_they_are_read(spark, small_dir):
    stages = _reading_stages(performance_queries.exact_duplicate_performance_rows(spark, small_dir))
    assert stages and not any("Aggregate" in part for part in stages)


def test_balances_are_not_sorted_where_they_are_read(spark, small_dir):
    stages = _reading_stages(performance_queries.balance_roll_forward(spark, small_dir))
    assert stages and not any("Sort" in part for part in stages)


def test_dealt_rows_are_neither_merged_nor_buffered(spark, monkeypatch):
    monkeypatch.setattr(session, "EASY_ROWS_PER_TASK", 250)
    # Few rows keep their own partitions, though the session has 8.
    assert "REPARTITION_BY_NUM" in _plan(session.deal(spark.range(1000), "id"))
    assert session.deal(spark.range(1000), "id").rdd.getNumPartitions() == 4
    # More than 200 partitions would make each task buffer what it reads.
    assert session.deal(spark.range(100_000), "id").rdd.getNumPartitions() == 200
