"""Field layout of the single-family loan files and the codes the jobs rely on.

Origination and monthly performance files are headerless, pipe-delimited text.
A column's zero-based position in the line is its field position, so the
schemas below are listed in file order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Origination record: one line per delivered loan, 31 fields in file order.
ORIGINATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("credit_score", T.IntegerType()),
    ("first_payment_date", T.IntegerType()),
    ("first_time_homebuyer_flag", T.StringType()),
    ("maturity_date", T.IntegerType()),
    ("msa", T.IntegerType()),
    ("mi_pct", T.IntegerType()),
    ("number_of_units", T.IntegerType()),
    ("occupancy_status", T.StringType()),
    ("original_cltv", T.IntegerType()),
    ("original_dti", T.IntegerType()),
    ("original_upb", T.LongType()),
    ("original_ltv", T.IntegerType()),
    ("original_interest_rate", T.DoubleType()),
    ("channel", T.StringType()),
    ("ppm_flag", T.StringType()),
    ("amortization_type", T.StringType()),
    ("property_state", T.StringType()),
    ("property_type", T.StringType()),
    ("postal_code", T.StringType()),
    ("loan_sequence_number", T.StringType()),
    ("loan_purpose", T.StringType()),
    ("original_loan_term", T.IntegerType()),
    ("number_of_borrowers", T.IntegerType()),
    ("seller_name", T.StringType()),
    ("servicer_name", T.StringType()),
    ("super_conforming_flag", T.StringType()),
    ("pre_harp_loan_sequence_number", T.StringType()),
    ("program_indicator", T.StringType()),
    ("harp_indicator", T.StringType()),
    ("property_valuation_method", T.StringType()),
    ("interest_only_indicator", T.StringType()),
]

# Monthly performance record: one line per loan and reporting month, 14 fields.
PERFORMANCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("loan_sequence_number", T.StringType()),
    ("monthly_reporting_period", T.IntegerType()),
    ("current_actual_upb", T.DoubleType()),
    ("current_loan_delinquency_status", T.StringType()),
    ("loan_age", T.IntegerType()),
    ("remaining_months_to_maturity", T.IntegerType()),
    ("repurchase_flag", T.StringType()),
    ("modification_flag", T.StringType()),
    ("zero_balance_code", T.StringType()),
    ("zero_balance_effective_date", T.IntegerType()),
    ("current_interest_rate", T.DoubleType()),
    ("current_deferred_upb", T.DoubleType()),
    ("source_file", T.StringType()),
    ("received_at", T.TimestampNTZType()),
]

ORIGINATION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ORIGINATION_FIELDS])
PERFORMANCE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PERFORMANCE_FIELDS])

# The feature job needs fields up to position 28, the label job up to position 8.
ORIGINATION_MIN_FIELDS = 29
PERFORMANCE_MIN_FIELDS = 9

# Timestamp text layout used by the performance files.
RECEIVED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

LOAN_KEY = "loan_sequence_number"

# Origination fields the feature job keeps, by position, and the business name
# each one carries once stored.  Position 11 is the loan-to-value field; the
# stored feature keeps the historical name `upb`.
FEATURE_POSITIONS: list[int] = [0, 4, 7, 8, 9, 11, 12, 14, 17, 19, 25, 28]
FEATURE_NAMES: list[str] = [
    "credit_score",
    "metro_area",
    "occupancy_status",
    "cltv",
    "dti",
    "upb",
    "original_interest_rate",
    "ppm",
    "property_type",
    "loan_sequence_number",
    "conforming_flag",
    "harp_indicator",
]

# What the feature job and the label job read of a record, by field name.
FEATURE_FIELDS: list[str] = [ORIGINATION_FIELDS[p][0] for p in FEATURE_POSITIONS]
LABEL_FIELDS: list[str] = [LOAN_KEY, "current_loan_delinquency_status", "zero_balance_code"]

# Predictors of the model: every feature but the key, sorted by name.  This is
# also the order of the fitted coefficients.
PREDICTORS: list[str] = sorted(n for n in FEATURE_NAMES if n != LOAN_KEY)

# Columns replaced by an ordinal code, by business name.
ENCODED_FEATURES: list[str] = [
    "occupancy_status",
    "ppm",
    "property_type",
    "conforming_flag",
    "harp_indicator",
]

# Validation bounds, inclusive.  A credit score of 300 is rejected.
CREDIT_SCORE_RANGE = (301, 850)
DTI_RANGE = (0, 65)

# Delinquency statuses that do not count as a default: current, 30 and 60
# days late, unknown, REO acquisition, and a blank status.
NON_DEFAULT_STATUSES: list[str] = ["XX", "0", "1", "2", "R", " "]

# Zero-balance codes that close a loan by default: short sale, repurchase, REO.
DEFAULT_CLOSING_CODES: list[str] = ["03", "06", "09"]

# A loan is labelled a default when at least this share of its records flag.
DEFAULT_RATE_THRESHOLD = 0.5

# Share of distinct loans held out for evaluation, and the split's hash salt.
TEST_FRACTION = 0.3
SPLIT_SEED = 42

# "Not available" sentinels of the origination file, per field.
ORIGINATION_SENTINELS: dict[str, object] = {
    "credit_score": 9999,
    "original_dti": 999,
    "original_cltv": 999,
    "mi_pct": 999,
    "number_of_units": 99,
    "number_of_borrowers": 99,
    "occupancy_status": "9",
    "property_type": "99",
}
