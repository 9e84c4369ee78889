"""Each query with an exact answer equals its reference SQL, run by DuckDB,
on the small tables and on the copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest

from loanrisk.plans import (
    loan_queries as lq,
    model_queries as mq,
    origination_queries as oq,
    performance_queries as pq,
    scorecard_queries as sq,
)

from helpers import assert_same_rows, duck

CASES = [
    (oq.name_by_position, oq.ORIGINATION_BY_POSITION_SQL),
    (oq.project_origination, oq.FEATURE_FIELDS_BY_POSITION_SQL),
    (oq.rename_features_query, oq.FEATURE_FIELDS_BY_NAME_SQL),
    (oq.filter_range, oq.CREDIT_SCORE_IN_RANGE_SQL),
    (oq.filter_valid_loans, oq.VALID_LOANS_SQL),
    (oq.quarantine_invalid_origination, oq.QUARANTINED_RECORDS_SQL),
    (oq.validation_drop_counts, oq.VALIDATION_OUTCOME_COUNTS_SQL),
    (oq.normalize_flag, oq.NORMALIZED_FLAGS_SQL),
    (oq.metro_indicator, oq.METRO_INDICATOR_SQL),
    (oq.ordinal_encode_query, oq.ORDINAL_CODES_SQL),
    (oq.save_encoding_vocabulary, oq.ENCODING_VOCABULARY_SQL),
    (oq.build_features, oq.FEATURE_TABLE_SQL),
    (oq.duplicate_origination_keys, oq.DUPLICATE_ORIGINATION_KEYS_SQL),
    (oq.origination_field_profile, oq.ORIGINATION_FIELD_PROFILE_SQL),
    (pq.project_performance, pq.PERFORMANCE_CODES_SQL),
    (pq.is_delinquent, pq.DELINQUENT_RECORDS_SQL),
    (pq.is_default_closure, pq.DEFAULT_CLOSURE_RECORDS_SQL),
    (pq.monthly_default_flag, pq.MONTHLY_FLAGS_SQL),
    (pq.loan_default_rate, pq.LOAN_DEFAULT_RATES_SQL),
    (pq.threshold_label, pq.LOAN_RATE_LABELS_SQL),
    (pq.build_labels, pq.DEFAULT_LABELS_SQL),
    (pq.loan_month_latest, pq.LATEST_LOAN_MONTH_SQL),
    (pq.exact_duplicate_performance_rows, pq.EXACT_DUPLICATE_RECORDS_SQL),
    (pq.late_arrivals, pq.LATE_ARRIVALS_BY_FILE_SQL),
    (pq.late_row_label_changes, pq.LATE_LABEL_CHANGES_SQL),
    (pq.flag_rate_by_period, pq.FLAG_RATE_BY_PERIOD_SQL),
    (pq.delinquency_status_counts, pq.DELINQUENCY_STATUS_PROFILE_SQL),
    (pq.zero_balance_code_counts, pq.ZERO_BALANCE_CODE_PROFILE_SQL),
    (pq.label_history, pq.LABEL_HISTORY_SQL),
    (pq.early_warning_table, pq.EARLY_WARNING_SQL),
    (pq.delinquency_transition_rates, pq.STATUS_TRANSITIONS_SQL),
    (lq.join_features_labels, lq.JOINED_FEATURES_LABELS_SQL),
    (lq.select_model_inputs, lq.MODEL_INPUTS_SQL),
    (lq.split_train_test, lq.SPLIT_SIDES_SQL),
    (lq.label_balance, lq.LABEL_BALANCE_SQL),
    (lq.default_rate_by_property_type, lq.DEFAULT_SHARE_BY_PROPERTY_TYPE_SQL),
    (lq.default_rate_by_occupancy, lq.DEFAULT_SHARE_BY_OCCUPANCY_SQL),
    (lq.default_rate_by_credit_band, lq.DEFAULT_SHARE_BY_CREDIT_BAND_SQL),
    (lq.vintage_label_rates, lq.DEFAULT_SHARE_BY_VINTAGE_SQL),
    (lq.orphan_performance_loans, lq.ORPHAN_PERFORMANCE_LOANS_SQL),
    (lq.loans_without_history, lq.LOANS_WITHOUT_HISTORY_SQL),
    (lq.labelled_feature_summary, lq.LABELLED_FEATURE_SUMMARY_SQL),
    (lq.rejected_loan_labels, lq.REJECTED_LOAN_LABELS_SQL),
    (lq.default_rate_by_servicer, lq.DEFAULT_SHARE_BY_SERVICER_SQL),
    (lq.latest_record_label_changes, lq.LATEST_RECORD_LABEL_CHANGES_SQL),
    (lq.vintage_default_curves, lq.VINTAGE_DEFAULT_CURVES_SQL),
    (lq.candidate_feature_ranking, lq.FIELD_INFORMATION_VALUES_SQL),
    (mq.majority_class_baseline, mq.MAJORITY_CLASS_BASELINE_SQL),
    (sq.score_with_scorecard, sq.SCORECARD_SCORES_SQL),
    (sq.scorecard_confusion_matrix, sq.SCORECARD_CONFUSION_SQL),
    (sq.scorecard_accuracy, sq.SCORECARD_ACCURACY_SQL),
    (sq.scorecard_by_vintage_accuracy, sq.SCORECARD_ACCURACY_BY_VINTAGE_SQL),
    (sq.scorecard_precision_recall, sq.SCORECARD_PRECISION_RECALL_SQL),
    (sq.refusal_reasons, sq.REFUSAL_REASONS_SQL),
    (sq.scorecard_cutoff_search, sq.SCORECARD_CUTOFFS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, tables, query, sql):
    tables_dir = small_dir if tables == "small" else odd_dir
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)
