"""Queries over the origination records, each a function of `(spark, tables_dir)`.

`tables_dir` holds one Parquet dataset per table, named `<table>.parquet`.
Each query with an exact answer has a reference SQL statement beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions import features as fx
from loanrisk.layout import (
    CREDIT_SCORE_RANGE,
    FEATURE_NAMES,
    FEATURE_POSITIONS,
    LOAN_KEY,
    ORIGINATION_FIELDS,
    ORIGINATION_MIN_FIELDS,
    ORIGINATION_SENTINELS,
)
from loanrisk.operators import profile, sketches, validate
from loanrisk.operators.encode import ordinal_encode
from loanrisk.plans import features as feature_plan
from loanrisk.plans.sql_parts import DERIVED_CTE, FEATURE_CTES, KEPT_CTE, VOCABULARY_CTE
from loanrisk.plans.tables import read_table
from loanrisk.session import new_run_dir
from loanrisk.sources.tables import by_position, rename_features


def _orig(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_origination")


# --- naming and projection -------------------------------------------------

ORIGINATION_BY_POSITION_SQL = (
    "SELECT "
    + ", ".join(f'{name} AS "{i}"' for i, (name, _) in enumerate(ORIGINATION_FIELDS))
    + " FROM loan_origination"
)


def name_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination records with every column named by its field position."""
    return feature_plan.name_by_position(_orig(spark, tables_dir))


FEATURE_FIELDS_BY_POSITION_SQL = (
    "SELECT "
    + ", ".join(f'{ORIGINATION_FIELDS[p][0]} AS "{p}"' for p in FEATURE_POSITIONS)
    + " FROM loan_origination"
)


def project_origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve fields the feature job uses, by position, in field order."""
    return feature_plan.project_origination(
        feature_plan.name_by_position(_orig(spark, tables_dir))
    )


FEATURE_FIELDS_BY_NAME_SQL = (
    "SELECT "
    + ", ".join(
        f"{ORIGINATION_FIELDS[p][0]} AS {name}" for p, name in zip(FEATURE_POSITIONS, FEATURE_NAMES)
    )
    + " FROM loan_origination"
)


def rename_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positionally named feature fields mapped back to business names."""
    positional = feature_plan.project_origination(
        feature_plan.name_by_position(_orig(spark, tables_dir))
    )
    return rename_features(positional)


# --- validation ------------------------------------------------------------

CREDIT_SCORE_IN_RANGE_SQL = (
    "SELECT loan_sequence_number, credit_score, original_dti FROM loan_origination"
    " WHERE credit_score BETWEEN 301 AND 850"
)


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose credit score lies in 301..850."""
    low, high = CREDIT_SCORE_RANGE
    return validate.filter_range(_orig(spark, tables_dir), "credit_score", low, high).select(
        LOAN_KEY, "credit_score", "original_dti"
    )


VALID_LOANS_SQL = (
    "SELECT loan_sequence_number, credit_score, original_dti FROM loan_origination"
    " WHERE credit_score BETWEEN 301 AND 850 AND original_dti BETWEEN 0 AND 65"
)


def filter_valid_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a valid credit score and DTI."""
    return validate.filter_valid_loans(_orig(spark, tables_dir)).select(
        LOAN_KEY, "credit_score", "original_dti"
    )


_REASON_SQL = """CASE
  WHEN coalesce(credit_score BETWEEN 301 AND 850, false) = false
   AND coalesce(original_dti BETWEEN 0 AND 65, false) = false THEN 'credit_score,dti'
  WHEN coalesce(credit_score BETWEEN 301 AND 850, false) = false THEN 'credit_score'
  WHEN coalesce(original_dti BETWEEN 0 AND 65, false) = false THEN 'dti' END"""

QUARANTINED_RECORDS_SQL = f"""SELECT loan_sequence_number, credit_score, original_dti, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM loan_origination) r
WHERE reason IS NOT NULL"""


def quarantine_invalid_origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing records with the checks they fail; valid and quarantined
    records are stored as separate tables and the quarantine is returned."""
    orig = _orig(spark, tables_dir)
    marked = validate.with_validation_reason(orig)
    out = new_run_dir(spark, "quarantine_invalid_origination")
    # One pass writes both outcomes, split by a partition column.
    marked.withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    ).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return (
        spark.read.parquet(out)
        .where(F.col("outcome") == "quarantined")
        .select(LOAN_KEY, "credit_score", "original_dti", "reason")
    )


VALIDATION_OUTCOME_COUNTS_SQL = f"""SELECT o.outcome, coalesce(c.n, 0) AS n
FROM (VALUES ('valid'), ('credit_score'), ('dti'), ('credit_score,dti')) o(outcome)
LEFT JOIN (SELECT coalesce({_REASON_SQL}, 'valid') AS outcome, count(*) AS n
           FROM loan_origination GROUP BY 1) c USING (outcome)"""


def validation_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per validation outcome, all four outcomes present."""
    return validate.validation_outcome_counts(_orig(spark, tables_dir))


# --- derived fields and encoding -------------------------------------------

NORMALIZED_FLAGS_SQL = """SELECT loan_sequence_number,
  CASE WHEN super_conforming_flag = 'Y' THEN 'Y' ELSE 'N' END AS conforming_flag,
  CASE WHEN harp_indicator = 'Y' THEN 'Y' ELSE 'N' END AS harp_indicator
FROM loan_origination"""


def normalize_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Super conforming flag and HARP indicator reduced to Y or N."""
    return _orig(spark, tables_dir).select(
        LOAN_KEY,
        fx.normalize_flag("super_conforming_flag").alias("conforming_flag"),
        fx.normalize_flag("harp_indicator").alias("harp_indicator"),
    )


METRO_INDICATOR_SQL = """SELECT loan_sequence_number, msa,
  CAST(CASE WHEN msa > 0 THEN 1 ELSE 0 END AS INTEGER) AS metro_area
FROM loan_origination"""


def metro_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro area code and its 0/1 indicator."""
    return _orig(spark, tables_dir).select(LOAN_KEY, "msa", fx.metro_indicator("msa").alias("metro_area"))


ORDINAL_CODES_SQL = """WITH voc AS (
  SELECT feature, category,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'occupancy_status' AS feature, occupancy_status AS category FROM loan_origination
        UNION SELECT DISTINCT 'ppm', ppm_flag FROM loan_origination
        UNION SELECT DISTINCT 'property_type', property_type FROM loan_origination) v
  WHERE category IS NOT NULL)
SELECT o.loan_sequence_number, v1.code AS occupancy_status, v2.code AS ppm, v3.code AS property_type
FROM loan_origination o
LEFT JOIN voc v1 ON v1.feature = 'occupancy_status' AND v1.category = o.occupancy_status
LEFT JOIN voc v2 ON v2.feature = 'ppm' AND v2.category = o.ppm_flag
LEFT JOIN voc v3 ON v3.feature = 'property_type' AND v3.category = o.property_type"""


def ordinal_encode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy, prepayment penalty and property type codes over all records."""
    orig = _orig(spark, tables_dir).select(
        LOAN_KEY, "occupancy_status", F.col("ppm_flag").alias("ppm"), "property_type"
    )
    return ordinal_encode(orig, ["occupancy_status", "ppm", "property_type"])


ENCODING_VOCABULARY_SQL = f"""WITH {KEPT_CTE},
{DERIVED_CTE},
{VOCABULARY_CTE}
SELECT feature, category, code FROM vocabulary"""


def save_encoding_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored vocabulary of the five encoded features, written next to
    the feature table by the feature job."""
    out = new_run_dir(spark, "save_encoding_vocabulary")
    outputs = feature_plan.build_features(spark, _orig(spark, tables_dir), out)
    return outputs.vocabulary(spark)


FEATURE_TABLE_SQL = f"""WITH {FEATURE_CTES}
SELECT * FROM features"""


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table, read back after the feature job writes it."""
    out = new_run_dir(spark, "build_features")
    records = by_position(_orig(spark, tables_dir), ORIGINATION_FIELDS, ORIGINATION_MIN_FIELDS)
    outputs = feature_plan.build_features(spark, records, out)
    return outputs.features(spark)


# --- profiles --------------------------------------------------------------

DUPLICATE_ORIGINATION_KEYS_SQL = """SELECT loan_sequence_number, sum(copies) AS n_records,
       count(*) AS n_versions
FROM (SELECT *, count(*) AS copies FROM loan_origination GROUP BY ALL) v
GROUP BY loan_sequence_number HAVING sum(copies) > 1"""


def duplicate_origination_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan keys delivered more than once, with their distinct versions."""
    return profile.duplicate_origination_keys(_orig(spark, tables_dir))


def _field_profile_sql() -> str:
    parts = []
    for name, _ in ORIGINATION_FIELDS:
        sentinel = ORIGINATION_SENTINELS.get(name)
        if sentinel is None:
            sentinel_expr = "0"
        elif isinstance(sentinel, str):
            sentinel_expr = f"count(*) FILTER (WHERE {name} = '{sentinel}')"
        else:
            sentinel_expr = f"count(*) FILTER (WHERE {name} = {sentinel})"
        parts.append(
            f"SELECT '{name}' AS field, count(*) AS n_rows, count(*) - count({name}) AS n_null,"
            f" count(DISTINCT CAST({name} AS VARCHAR)) AS n_distinct, {sentinel_expr} AS n_sentinel"
            " FROM loan_origination"
        )
    return "\nUNION ALL\n".join(parts)


ORIGINATION_FIELD_PROFILE_SQL = _field_profile_sql()


def origination_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origination column: rows, NULLs, distinct values and sentinels."""
    return profile.origination_field_profile(_orig(spark, tables_dir))


def approx_credit_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of valid credit scores."""
    valid = validate.filter_valid_loans(_orig(spark, tables_dir))
    return sketches.approx_quantiles(valid, "credit_score").select(
        F.col("q").cast("double"), F.col("credit_score").cast("int")
    )

