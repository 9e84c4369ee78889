"""Queries over the monthly performance records, each a function of
`(spark, tables_dir)`, with reference SQL where the answer is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.layout import LOAN_KEY, PERFORMANCE_FIELDS, PERFORMANCE_MIN_FIELDS
from loanrisk.operators import dedup, early_warning, forecast, history, labels, profile, sketches
from loanrisk.operators.balances import roll_forward
from loanrisk.plans import labels as label_plan
from loanrisk.plans.sql_parts import FLAG_SQL, LABELS_CTE, LATEST_TIE_BREAK
from loanrisk.plans.tables import read_table
from loanrisk.session import new_run_dir
from loanrisk.sources.tables import by_position, write_table

PERIOD = "monthly_reporting_period"
STATUS = "current_loan_delinquency_status"


def _perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_performance")


# --- record-level flags ----------------------------------------------------

PERFORMANCE_CODES_SQL = """SELECT loan_sequence_number,
  current_loan_delinquency_status AS delinquency_status, zero_balance_code
FROM monthly_performance"""


def project_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, delinquency status and zero-balance code of each record."""
    return labels.project_performance(_perf(spark, tables_dir))


DELINQUENT_RECORDS_SQL = """SELECT loan_sequence_number, monthly_reporting_period,
  current_loan_delinquency_status,
  NOT (current_loan_delinquency_status IN ('XX', '0', '1', '2', 'R', ' ')) AS is_delinquent
FROM monthly_performance"""


def is_delinquent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's status and whether it is none of the non-default statuses."""
    return labels.with_flags(_perf(spark, tables_dir)).select(
        LOAN_KEY, PERIOD, STATUS, "is_delinquent"
    )


DEFAULT_CLOSURE_RECORDS_SQL = """SELECT loan_sequence_number, monthly_reporting_period,
  zero_balance_code, zero_balance_code IN ('03', '06', '09') AS is_default_closure
FROM monthly_performance"""


def is_default_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's zero-balance code and whether it is a default closing."""
    return labels.with_flags(_perf(spark, tables_dir)).select(
        LOAN_KEY, PERIOD, "zero_balance_code", "is_default_closure"
    )


MONTHLY_FLAGS_SQL = f"""SELECT loan_sequence_number, monthly_reporting_period,
  current_loan_delinquency_status, zero_balance_code, {FLAG_SQL} AS flag
FROM monthly_performance"""


def monthly_default_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's 0/1 default flag beside its codes."""
    return labels.with_flags(_perf(spark, tables_dir)).select(
        LOAN_KEY, PERIOD, STATUS, "zero_balance_code", "flag"
    )


# --- per-loan rates and labels ---------------------------------------------

LOAN_DEFAULT_RATES_SQL = f"""SELECT loan_sequence_number, count(*) AS n_rows,
  sum({FLAG_SQL}) / count(*) AS default_rate
FROM monthly_performance GROUP BY loan_sequence_number"""


def loan_default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan: records and the share of flagged records."""
    return labels.loan_default_rate(_perf(spark, tables_dir))


LOAN_RATE_LABELS_SQL = f"""SELECT loan_sequence_number, default_rate,
  CAST(CASE WHEN default_rate >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM (SELECT loan_sequence_number, sum({FLAG_SQL}) / count(*) AS default_rate
      FROM monthly_performance GROUP BY loan_sequence_number) r"""


def threshold_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan: default rate and the label it gives."""
    rates = labels.loan_default_rate(_perf(spark, tables_dir))
    return labels.labels_from_rates(rates).select(LOAN_KEY, "default_rate", "label")


DEFAULT_LABELS_SQL = f"""WITH {LABELS_CTE}
SELECT loan_sequence_number, label FROM labels"""


def build_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored labels table, read back after the label job writes it."""
    out = new_run_dir(spark, "build_labels")
    # Codes are read as text through the declared layout, so '03' stays '03'.
    records = by_position(_perf(spark, tables_dir), PERFORMANCE_FIELDS, PERFORMANCE_MIN_FIELDS)
    return spark.read.parquet(label_plan.build_labels(spark, records, out))


# --- re-sent and late records ----------------------------------------------

# Latest version per loan and month; after the listed tie-breaks the remaining
# columns decide, so even rows that tie on all of them resolve the same way.
LATEST_LOAN_MONTH_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY loan_sequence_number, monthly_reporting_period
    ORDER BY {LATEST_TIE_BREAK}) AS rn
  FROM monthly_performance) r
WHERE rn = 1"""


def loan_month_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-received version of each loan and reporting month."""
    return dedup.latest_per_loan_month(_perf(spark, tables_dir))


EXACT_DUPLICATE_RECORDS_SQL = """SELECT loan_sequence_number, monthly_reporting_period, source_file,
  received_at, n_copies
FROM (SELECT *, count(*) AS n_copies FROM monthly_performance GROUP BY ALL) g
WHERE n_copies > 1"""


def exact_duplicate_performance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once with identical content."""
    return profile.exact_duplicate_performance_rows(_perf(spark, tables_dir))


_LATE_SQL = (
    "received_at >= make_timestamp(CAST(monthly_reporting_period // 100 AS BIGINT),"
    " CAST(monthly_reporting_period % 100 AS BIGINT), 1, 0, 0, 0) + INTERVAL 3 MONTH"
)

LATE_ARRIVALS_BY_FILE_SQL = f"""SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE {_LATE_SQL}) AS n_late,
  CAST(max((year(received_at) * 12 + month(received_at))
       - (monthly_reporting_period // 100 * 12 + monthly_reporting_period % 100)) AS INTEGER)
    AS max_lag_months
FROM monthly_performance GROUP BY source_file"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: records, late records and the largest lag in months."""
    return profile.late_arrivals(_perf(spark, tables_dir))


LATE_LABEL_CHANGES_SQL = f"""WITH c AS (
  SELECT loan_sequence_number, count(*) AS n_all, sum({FLAG_SQL}) AS f_all,
         count(*) FILTER (WHERE {_LATE_SQL}) AS n_late,
         sum(CASE WHEN {_LATE_SQL} THEN 0 ELSE {FLAG_SQL} END) AS f_on_time
  FROM monthly_performance GROUP BY loan_sequence_number),
l AS (
  SELECT loan_sequence_number, n_late,
    CAST(CASE WHEN n_all - n_late > 0 THEN
      CASE WHEN f_on_time / (n_all - n_late) >= 0.5 THEN 1 ELSE 0 END END AS INTEGER) AS label_on_time,
    CAST(CASE WHEN f_all / n_all >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label_all
  FROM c)
SELECT loan_sequence_number, label_on_time, label_all, n_late FROM l
WHERE label_on_time IS NULL OR label_on_time <> label_all"""


def late_row_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose label changes once late records are counted."""
    return profile.late_row_label_changes(_perf(spark, tables_dir))


# --- code and period profiles ----------------------------------------------

FLAG_RATE_BY_PERIOD_SQL = f"""SELECT monthly_reporting_period, count(*) AS n_rows,
  sum({FLAG_SQL}) AS n_flagged, sum({FLAG_SQL}) / count(*) AS flag_rate
FROM monthly_performance GROUP BY monthly_reporting_period"""


def flag_rate_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month: records, flagged records and their share."""
    return profile.flag_rate_by_period(_perf(spark, tables_dir))


DELINQUENCY_STATUS_PROFILE_SQL = """SELECT current_loan_delinquency_status AS status,
  count(*) AS n_rows, count(DISTINCT loan_sequence_number) AS n_loans,
  coalesce(NOT (current_loan_delinquency_status IN ('XX', '0', '1', '2', 'R', ' ')), false)
    AS counts_as_default
FROM monthly_performance GROUP BY current_loan_delinquency_status"""


def delinquency_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and loans per exact delinquency status."""
    return profile.delinquency_status_counts(_perf(spark, tables_dir))


ZERO_BALANCE_CODE_PROFILE_SQL = """SELECT zero_balance_code AS code, count(*) AS n_rows,
  count(DISTINCT loan_sequence_number) AS n_loans,
  coalesce(zero_balance_code IN ('03', '06', '09'), false) AS default_closing
FROM monthly_performance GROUP BY zero_balance_code"""


def zero_balance_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and loans per exact zero-balance code."""
    return profile.zero_balance_code_counts(_perf(spark, tables_dir))


# --- approximate monitoring -------------------------------------------------


def approx_distinct_loans_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month: exact rows and estimated distinct loans."""
    return sketches.approx_distinct_loans_per_period(_perf(spark, tables_dir))


def approx_hot_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans holding more than 1% of all monthly records."""
    return sketches.hot_keys(_perf(spark, tables_dir).select(LOAN_KEY), LOAN_KEY, 0.01)


# --- development over time ----------------------------------------------------

LABEL_HISTORY_SQL = f"""WITH records AS (
  SELECT loan_sequence_number, {FLAG_SQL} AS flag,
         CAST(year(received_at) * 100 + month(received_at) AS INTEGER) AS month
  FROM monthly_performance),
recounts AS (
  SELECT m.loan_sequence_number, m.month, CAST(CASE WHEN avg(r.flag) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM (SELECT DISTINCT loan_sequence_number, month FROM records) m
  JOIN records r ON r.loan_sequence_number = m.loan_sequence_number AND r.month <= m.month
  GROUP BY m.loan_sequence_number, m.month),
compared AS (
  SELECT *, lag(label) OVER (PARTITION BY loan_sequence_number ORDER BY month) AS before FROM recounts)
SELECT loan_sequence_number, label, month AS valid_from,
  lead(month) OVER (PARTITION BY loan_sequence_number ORDER BY month) AS valid_to
FROM compared WHERE label IS DISTINCT FROM before"""


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan's label with the months in which it held, stored as a table, so
    that a past training run can be repeated without later records."""
    path = write_table(history.label_history(_perf(spark, tables_dir)), new_run_dir(spark, "label_history"))
    return spark.read.parquet(path)


STATUS_TRANSITIONS_SQL = f"""WITH latest AS (
  SELECT loan_sequence_number, monthly_reporting_period AS period, current_loan_delinquency_status AS status
  FROM ({LATEST_LOAN_MONTH_SQL})),
pairs AS (
  SELECT a.status, b.status AS next_status, count(*) AS n
  FROM latest a JOIN latest b ON b.loan_sequence_number = a.loan_sequence_number
    AND b.period = CASE WHEN a.period % 100 = 12 THEN a.period + 89 ELSE a.period + 1 END
  GROUP BY a.status, b.status)
SELECT status, next_status, n, n / sum(n) OVER (PARTITION BY status) AS share FROM pairs"""


def delinquency_transition_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often loans move from one delinquency status to each other in a month."""
    return history.transition_rates(_perf(spark, tables_dir))


def default_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of today's loans to expect in each delinquency status, defaulted or closed
    in each of the next twelve months."""
    return forecast.default_forecast(_perf(spark, tables_dir))


EARLY_WARNING_SQL = f"""WITH records AS (
  SELECT loan_sequence_number AS loan, monthly_reporting_period // 100 * 12 + monthly_reporting_period % 100 AS month,
         year(received_at) * 12 + month(received_at) AS arrived, loan_age, {FLAG_SQL} AS flag,
         coalesce(current_loan_delinquency_status IN ('1', '2'), false) AS behind, zero_balance_code IS NOT NULL AS closed,
         row_number() OVER (PARTITION BY loan_sequence_number, monthly_reporting_period ORDER BY {LATEST_TIE_BREAK}) AS age
  FROM monthly_performance),
news AS (SELECT DISTINCT loan, arrived AS as_of FROM records),
known AS (
  SELECT n.as_of, r.*, max(r.month) OVER (PARTITION BY n.loan, n.as_of) AS period
  FROM news n JOIN records r ON r.loan = n.loan AND r.arrived <= n.as_of
  QUALIFY row_number() OVER (PARTITION BY n.loan, n.as_of, r.month ORDER BY r.age) = 1),
counted AS (
  SELECT loan, as_of, period, count(*) AS n_months, count(*) FILTER (WHERE behind) AS n_behind, sum(flag) AS n_flagged,
         max(loan_age) FILTER (WHERE month = period) AS loan_age,
         bool_or(flag = 1 OR closed) FILTER (WHERE month = period) AS ended
  FROM known WHERE month > period - 12 GROUP BY loan, as_of, period)
SELECT loan AS loan_sequence_number,
  CAST((as_of - 1) // 12 * 100 + (as_of - 1) % 12 + 1 AS INTEGER) AS as_of,
  CAST((period - 1) // 12 * 100 + (period - 1) % 12 + 1 AS INTEGER) AS period,
  loan_age, n_months, n_behind, n_flagged,
  CASE WHEN period + 12 <= (SELECT max(month) FROM records) THEN CAST(EXISTS (
    SELECT 1 FROM records r WHERE r.loan = c.loan AND r.age = 1 AND r.flag = 1
      AND r.month > c.period AND r.month <= c.period + 12) AS INTEGER) END AS defaults_within_year
FROM counted c WHERE NOT ended"""


def early_warning_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's payment record as known at the time, with what followed, stored to
    train warning models without knowledge of later data."""
    path = new_run_dir(spark, "early_warning_table")
    return spark.read.parquet(write_table(early_warning.early_warning_table(_perf(spark, tables_dir)), path))


_MONTHLY_MOVES = """SELECT b.month, sum(b.balance) AS closing,
  sum(CASE WHEN a.month IS NULL THEN b.balance ELSE 0 END) AS added,
  sum(CASE WHEN a.month IS NOT NULL AND b.code IS NULL THEN a.balance - b.balance ELSE 0 END) AS repaid,
  sum(CASE WHEN a.month IS NOT NULL AND b.code IN ('03', '06', '09') THEN a.balance - b.balance ELSE 0 END) AS defaulted,
  sum(CASE WHEN a.month IS NOT NULL AND b.code NOT IN ('03', '06', '09') THEN a.balance - b.balance ELSE 0 END) AS otherwise_closed
FROM balances b LEFT JOIN balances a ON a.loan = b.loan AND a.month = b.month - 1 GROUP BY b.month"""

BALANCE_ROLL_FORWARD_SQL = f"""WITH latest AS (
  SELECT loan_sequence_number AS loan, monthly_reporting_period // 100 * 12 + monthly_reporting_period % 100 AS month,
         zero_balance_code AS code, CASE WHEN zero_balance_code IS NOT NULL THEN 0 ELSE current_actual_upb END AS own
  FROM ({LATEST_LOAN_MONTH_SQL})),
filled AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY loan ORDER BY month) AS balance FROM latest),
balances AS (SELECT * FROM filled WHERE balance IS NOT NULL),
moves AS ({_MONTHLY_MOVES}),
left_over AS (
  SELECT a.month + 1 AS month, sum(a.balance) AS opening, sum(CASE WHEN b.month IS NULL THEN a.balance ELSE 0 END) AS unreported
  FROM balances a LEFT JOIN balances b ON b.loan = a.loan AND b.month = a.month + 1 GROUP BY a.month),
months AS (SELECT unnest(generate_series(min(month), max(month))) AS month FROM latest)
SELECT CAST((month - 1) // 12 * 100 + (month - 1) % 12 + 1 AS INTEGER) AS reporting_month,
  coalesce(opening, 0) AS opening, coalesce(added, 0) AS added, coalesce(unreported, 0) AS unreported,
  coalesce(repaid, 0) AS repaid, coalesce(defaulted, 0) AS defaulted, coalesce(otherwise_closed, 0) AS otherwise_closed,
  coalesce(closing, 0) AS closing
FROM months LEFT JOIN moves USING (month) LEFT JOIN left_over USING (month)"""


def balance_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, what made the portfolio's unpaid balance rise or fall."""
    return roll_forward(_perf(spark, tables_dir))
