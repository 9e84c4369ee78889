"""Queries joining origination and performance records, each a function of
`(spark, tables_dir)`, with reference SQL where the answer is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.layout import LOAN_KEY, ORIGINATION_FIELDS
from loanrisk.operators import profile, segments
from loanrisk.functions.codes import label_from_counts
from loanrisk.operators.join import join_features_labels as join_rows
from loanrisk.operators.dedup import latest_per_loan_month
from loanrisk.operators.history import default_curves
from loanrisk.operators.labels import default_labels, loan_flag_counts
from loanrisk.operators.model import model_inputs
from loanrisk.operators.ranking import information_values
from loanrisk.operators.split import split_sides
from loanrisk.operators.validate import filter_valid_loans
from loanrisk.plans.features import feature_table, features_by_vintage
from loanrisk.plans.sql_parts import (
    FEATURE_CTES,
    FLAG_SQL,
    JOINED_CTE,
    KEPT_CTE,
    LABELS_CTE,
    LATEST_TIE_BREAK,
    SPLIT_CTE,
)
from loanrisk.plans.tables import read_table


def _orig(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_origination")


def _perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_performance")


def features_and_labels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feature table and the labels, both derived from the tables."""
    return feature_table(_orig(spark, tables_dir)), default_labels(_perf(spark, tables_dir))


def joined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with their loan's label."""
    features, labels = features_and_labels(spark, tables_dir)
    return join_rows(features, labels)


def joined_rows_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with their loan's label and their record's vintage."""
    return join_rows(features_by_vintage(_orig(spark, tables_dir)), default_labels(_perf(spark, tables_dir)))


WITH_JOINED = f"WITH {FEATURE_CTES},\n{LABELS_CTE},\n{JOINED_CTE}"

JOINED_FEATURES_LABELS_SQL = f"""{WITH_JOINED}
SELECT * FROM joined"""


def join_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row of a labelled loan, with the label."""
    return joined_rows(spark, tables_dir)


MODEL_INPUTS_SQL = f"""{WITH_JOINED}
SELECT loan_sequence_number,
  [CAST(cltv AS DOUBLE), CAST(conforming_flag AS DOUBLE), CAST(credit_score AS DOUBLE),
   CAST(dti AS DOUBLE), CAST(harp_indicator AS DOUBLE), CAST(metro_area AS DOUBLE),
   CAST(occupancy_status AS DOUBLE), CAST(original_interest_rate AS DOUBLE), CAST(ppm AS DOUBLE),
   CAST(property_type AS DOUBLE), CAST(upb AS DOUBLE)] AS features,
  label
FROM joined"""


def select_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictor arrays in name order with the label, per joined row."""
    return model_inputs(joined_rows(spark, tables_dir))


SPLIT_SIDES_SQL = f"""{WITH_JOINED},
{SPLIT_CTE}
SELECT loan_sequence_number, side FROM sides"""


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of each distinct joined loan: exactly ceil(0.3 n) loans are 'test'."""
    return split_sides(joined_rows(spark, tables_dir))


LABEL_BALANCE_SQL = f"""WITH {FEATURE_CTES},
{LABELS_CTE}
SELECT v.label, count(l.loan_sequence_number) AS n_loans,
  count(l.loan_sequence_number) FILTER (WHERE l.loan_sequence_number IN
    (SELECT loan_sequence_number FROM features)) AS n_joined
FROM (VALUES (0), (1)) v(label) LEFT JOIN labels l ON l.label = v.label
GROUP BY v.label"""


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per label, overall and among loans with valid features."""
    features, labels = features_and_labels(spark, tables_dir)
    return segments.label_balance(labels, features)


def _share_sql(segment_sql: str, name: str) -> str:
    return f"""WITH {LABELS_CTE},
pairs AS (SELECT DISTINCT loan_sequence_number, {segment_sql} AS {name}
          FROM loan_origination
          WHERE credit_score BETWEEN 301 AND 850 AND original_dti BETWEEN 0 AND 65)
SELECT {name}, count(*) AS n_loans, sum(label) AS n_default, sum(label) / count(*) AS default_share
FROM pairs JOIN labels USING (loan_sequence_number)
GROUP BY {name}"""


DEFAULT_SHARE_BY_PROPERTY_TYPE_SQL = _share_sql("property_type", "property_type")
DEFAULT_SHARE_BY_OCCUPANCY_SQL = _share_sql("occupancy_status", "occupancy_status")
DEFAULT_SHARE_BY_CREDIT_BAND_SQL = _share_sql(
    "CAST(floor(credit_score / 50) * 50 AS INTEGER)", "band"
)
DEFAULT_SHARE_BY_VINTAGE_SQL = _share_sql("CAST(first_payment_date // 100 AS INTEGER)", "vintage")


def _share(spark: SparkSession, tables_dir: str, segment, name: str) -> DataFrame:
    labels = default_labels(_perf(spark, tables_dir))
    return segments.default_share_by(_orig(spark, tables_dir), labels, segment, name)


def default_rate_by_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default share of labelled loans per raw property type."""
    return _share(spark, tables_dir, F.col("property_type"), "property_type")


def default_rate_by_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default share of labelled loans per raw occupancy status."""
    return _share(spark, tables_dir, F.col("occupancy_status"), "occupancy_status")


def default_rate_by_credit_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default share of labelled loans per 50-point credit score band."""
    return _share(spark, tables_dir, segments.credit_band(), "band")


def vintage_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default share of labelled loans per year of first payment."""
    return _share(spark, tables_dir, segments.vintage(), "vintage")


ORPHAN_PERFORMANCE_LOANS_SQL = """SELECT loan_sequence_number, count(*) AS n_rows
FROM monthly_performance
WHERE loan_sequence_number NOT IN
  (SELECT loan_sequence_number FROM loan_origination WHERE loan_sequence_number IS NOT NULL)
GROUP BY loan_sequence_number"""


def orphan_performance_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans with monthly records but no origination record."""
    return profile.orphan_performance_loans(_perf(spark, tables_dir), _orig(spark, tables_dir))


LOANS_WITHOUT_HISTORY_SQL = """SELECT loan_sequence_number, count(*) AS n_records
FROM loan_origination
WHERE loan_sequence_number NOT IN
  (SELECT loan_sequence_number FROM monthly_performance WHERE loan_sequence_number IS NOT NULL)
GROUP BY loan_sequence_number"""


def loans_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination loans with no monthly record."""
    return profile.loans_without_history(_orig(spark, tables_dir), _perf(spark, tables_dir))


LABELLED_FEATURE_SUMMARY_SQL = f"""{WITH_JOINED}
SELECT label, count(*) AS n_rows, avg(credit_score) AS avg_credit_score, avg(dti) AS avg_dti,
  avg(cltv) AS avg_cltv, avg(upb) AS avg_upb, avg(original_interest_rate) AS avg_interest_rate
FROM joined GROUP BY label"""


def labelled_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw feature values of defaulted and non-defaulted loans."""
    return segments.labelled_feature_summary(joined_rows(spark, tables_dir))


REJECTED_LOAN_LABELS_SQL = f"""WITH {LABELS_CTE},
failing AS (
  SELECT loan_sequence_number, CASE
    WHEN coalesce(credit_score BETWEEN 301 AND 850, false) = false
     AND coalesce(original_dti BETWEEN 0 AND 65, false) = false THEN 'credit_score,dti'
    WHEN coalesce(credit_score BETWEEN 301 AND 850, false) = false THEN 'credit_score'
    WHEN coalesce(original_dti BETWEEN 0 AND 65, false) = false THEN 'dti' END AS reason
  FROM loan_origination)
SELECT reason, label, count(*) AS n_rows
FROM failing LEFT JOIN labels USING (loan_sequence_number)
WHERE reason IS NOT NULL
GROUP BY reason, label"""


def rejected_loan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing origination records per reason and label."""
    labels = default_labels(_perf(spark, tables_dir))
    return segments.rejected_loan_labels(_orig(spark, tables_dir), labels)


# --- servicers and re-sent histories ---------------------------------------

SERVICER_SQL = "upper(trim(servicer_name))"

DEFAULT_SHARE_BY_SERVICER_SQL = _share_sql(SERVICER_SQL, "servicer")


def default_rate_by_servicer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default share of labelled loans per servicer.  Names are compared
    after trimming blanks and upper-casing, since deliveries spell the same
    servicer differently; a few servicers hold most loans, which the partial
    aggregation absorbs."""
    return _share(spark, tables_dir, segments.servicer(), "servicer")


LATEST_RECORD_LABEL_CHANGES_SQL = f"""WITH {LABELS_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY loan_sequence_number, monthly_reporting_period
      ORDER BY {LATEST_TIE_BREAK}) AS rn
    FROM monthly_performance) r
  WHERE rn = 1),
latest_labels AS (
  SELECT loan_sequence_number, count(*) AS n_months,
    CAST(CASE WHEN sum({FLAG_SQL}) / count(*) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label_latest
  FROM latest GROUP BY loan_sequence_number)
SELECT loan_sequence_number, l.label AS label_all, x.label_latest, c.n_rows, x.n_months
FROM labels l JOIN latest_labels x USING (loan_sequence_number)
JOIN counts c USING (loan_sequence_number)
WHERE l.label <> x.label_latest"""


def latest_record_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose label changes when each month counts once, by its latest
    received version, instead of every delivered copy: the effect of
    re-sent histories on the labels."""
    perf = _perf(spark, tables_dir)
    every_copy = loan_flag_counts(perf).select(
        LOAN_KEY, label_from_counts().alias("label_all"), "n_rows"
    )
    latest = loan_flag_counts(latest_per_loan_month(perf)).select(
        LOAN_KEY,
        label_from_counts().alias("label_latest"),
        F.col("n_rows").alias("n_months"),
    )
    joined = every_copy.join(latest, LOAN_KEY)
    return joined.where(F.col("label_all") != F.col("label_latest")).select(
        LOAN_KEY, "label_all", "label_latest", "n_rows", "n_months"
    )


VINTAGE_DEFAULT_CURVES_SQL = f"""WITH members AS (
  SELECT DISTINCT CAST(first_payment_date // 100 AS INTEGER) AS vintage, loan_sequence_number
  FROM loan_origination
  WHERE loan_sequence_number IN (SELECT loan_sequence_number FROM monthly_performance)),
first_flags AS (
  SELECT loan_sequence_number, min(loan_age) AS age FROM monthly_performance WHERE {FLAG_SQL} = 1
  GROUP BY loan_sequence_number),
ages AS (
  SELECT DISTINCT vintage, loan_age FROM members JOIN monthly_performance USING (loan_sequence_number))
SELECT a.vintage, a.loan_age, count(*) AS n_loans, count(f.age) AS n_defaulted, count(f.age) / count(*) AS default_share
FROM ages a JOIN members m ON m.vintage = a.vintage
LEFT JOIN first_flags f ON f.loan_sequence_number = m.loan_sequence_number AND f.age <= a.loan_age
GROUP BY a.vintage, a.loan_age"""


def vintage_default_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each vintage's loans that have shown a default flag by each loan age."""
    return default_curves(_orig(spark, tables_dir), _perf(spark, tables_dir))


# Keys name loans and separate nothing.
RANKED_FIELDS = [name for name, _ in ORIGINATION_FIELDS if name not in (LOAN_KEY, "pre_harp_loan_sequence_number")]


def _field_groups_sql(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return f"SELECT '{name}' AS field, {name} AS part, label FROM records"
    return f"""SELECT '{name}' AS field, CAST(CASE WHEN {name} IS NOT NULL THEN
      10 * (rank() OVER (ORDER BY {name} NULLS LAST) - 1) // count({name}) OVER () END AS VARCHAR) AS part, label
    FROM records"""


FIELD_INFORMATION_VALUES_SQL = f"""WITH {KEPT_CTE},
{LABELS_CTE},
records AS (SELECT kept.*, label FROM kept JOIN labels USING (loan_sequence_number)),
parts AS ({" UNION ALL ".join(_field_groups_sql(n, t) for n, t in ORIGINATION_FIELDS if n in RANKED_FIELDS)}),
groups AS (
  SELECT field, part, count(*) FILTER (WHERE label = 1) + 0.5::DOUBLE AS d,
         count(*) FILTER (WHERE label = 0) + 0.5::DOUBLE AS g
  FROM parts GROUP BY field, part),
shares AS (
  SELECT field, d / sum(d) OVER (PARTITION BY field) AS p, g / sum(g) OVER (PARTITION BY field) AS q FROM groups)
SELECT field, count(*) AS n_groups, sum((p - q) * ln(p / q)) AS information_value FROM shares GROUP BY field"""


def candidate_feature_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each origination field separates defaulted loans, to choose new features."""
    labels = default_labels(_perf(spark, tables_dir))
    records = join_rows(filter_valid_loans(_orig(spark, tables_dir)), labels)
    return information_values(records, RANKED_FIELDS)
