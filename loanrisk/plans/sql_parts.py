"""Reference SQL building blocks shared by the queries' reference statements.

The statements state what each query returns in plain SQL over the tables
`loan_origination`, `monthly_performance` and `scorecards`; they run on
DuckDB and serve as independent checks of the DataFrame plans.
"""

from __future__ import annotations

from loanrisk.layout import DEFAULT_CLOSING_CODES, LOAN_KEY, NON_DEFAULT_STATUSES, PERFORMANCE_FIELDS
from loanrisk.operators.dedup import LATEST_ORDER


def _quoted(values: list[str]) -> str:
    return ", ".join("'" + v + "'" for v in values)


# The monthly 0/1 default flag of a performance record.
FLAG_SQL = (
    f"CAST(CASE WHEN coalesce(NOT (current_loan_delinquency_status IN ({_quoted(NON_DEFAULT_STATUSES)}))"
    f" OR zero_balance_code IN ({_quoted(DEFAULT_CLOSING_CODES)}), false) THEN 1 ELSE 0 END AS INTEGER)"
)

# Origination records passing both range checks.
KEPT_CTE = (
    "kept AS (SELECT * FROM loan_origination"
    " WHERE credit_score BETWEEN 301 AND 850 AND original_dti BETWEEN 0 AND 65)"
)

# Business-named features of the kept records, before encoding.
def _derived_cte(extra: str = "") -> str:
    return f"""derived AS (
  SELECT credit_score,
         CAST(CASE WHEN msa > 0 THEN 1 ELSE 0 END AS INTEGER) AS metro_area,
         occupancy_status, original_cltv AS cltv, original_dti AS dti, original_ltv AS upb,
         original_interest_rate, ppm_flag AS ppm, property_type, loan_sequence_number,
         CASE WHEN super_conforming_flag = 'Y' THEN 'Y' ELSE 'N' END AS conforming_flag,
         CASE WHEN harp_indicator = 'Y' THEN 'Y' ELSE 'N' END AS harp_indicator{extra}
  FROM kept)"""


DERIVED_CTE = _derived_cte()

# Code of each category: zero-based rank among a column's distinct values.
VOCABULARY_CTE = """vocabulary AS (
  SELECT feature, category,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'occupancy_status' AS feature, occupancy_status AS category FROM derived
        UNION SELECT DISTINCT 'ppm', ppm FROM derived
        UNION SELECT DISTINCT 'property_type', property_type FROM derived
        UNION SELECT DISTINCT 'conforming_flag', conforming_flag FROM derived
        UNION SELECT DISTINCT 'harp_indicator', harp_indicator FROM derived) v
  WHERE category IS NOT NULL)"""

# The stored feature table.
def _features_cte(extra: str = "") -> str:
    return f"""features AS (
  SELECT d.credit_score, d.metro_area, v1.code AS occupancy_status, d.cltv, d.dti, d.upb,
         d.original_interest_rate, v2.code AS ppm, v3.code AS property_type,
         d.loan_sequence_number, v4.code AS conforming_flag, v5.code AS harp_indicator{extra}
  FROM derived d
  LEFT JOIN vocabulary v1 ON v1.feature = 'occupancy_status' AND v1.category = d.occupancy_status
  LEFT JOIN vocabulary v2 ON v2.feature = 'ppm' AND v2.category = d.ppm
  LEFT JOIN vocabulary v3 ON v3.feature = 'property_type' AND v3.category = d.property_type
  LEFT JOIN vocabulary v4 ON v4.feature = 'conforming_flag' AND v4.category = d.conforming_flag
  LEFT JOIN vocabulary v5 ON v5.feature = 'harp_indicator' AND v5.category = d.harp_indicator)"""


FEATURES_CTE = _features_cte()

FEATURE_CTES = ",\n".join([KEPT_CTE, DERIVED_CTE, VOCABULARY_CTE, FEATURES_CTE])

# The same with the year of first payment of each feature row's own record.
VINTAGE_FEATURE_CTES = ",\n".join(
    [
        KEPT_CTE,
        _derived_cte(", CAST(first_payment_date // 100 AS INTEGER) AS vintage"),
        VOCABULARY_CTE,
        _features_cte(", d.vintage"),
    ]
)

# Per-loan record and flag counts, and the label.
LABELS_CTE = f"""counts AS (
  SELECT loan_sequence_number, count(*) AS n_rows, sum({FLAG_SQL}) AS n_flagged
  FROM monthly_performance GROUP BY loan_sequence_number),
labels AS (
  SELECT loan_sequence_number,
         CAST(CASE WHEN n_flagged / n_rows >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM counts)"""

JOINED_CTE = """joined AS (
  SELECT f.*, l.label FROM features f JOIN labels l USING (loan_sequence_number))"""

# Split side of each distinct joined loan.
SPLIT_CTE = """ranked AS (
  SELECT loan_sequence_number,
         row_number() OVER (ORDER BY md5('42:' || loan_sequence_number), loan_sequence_number) AS rn,
         count(*) OVER () AS n
  FROM (SELECT DISTINCT loan_sequence_number FROM joined) k),
sides AS (
  SELECT loan_sequence_number, CASE WHEN rn <= ceil(0.3 * n) THEN 'test' ELSE 'train' END AS side
  FROM ranked)"""

PREDICTOR_NAMES = [
    "cltv",
    "conforming_flag",
    "credit_score",
    "dti",
    "harp_indicator",
    "metro_area",
    "occupancy_status",
    "original_interest_rate",
    "ppm",
    "property_type",
    "upb",
]

# Scorecards pivoted to one row each: intercept `b` and one weight per predictor.
SCORECARD_WEIGHTS_CTE = (
    "cards AS (SELECT scorecard_id, "
    "sum(CASE WHEN term = 'intercept' THEN weight ELSE 0 END) AS b, "
    + ", ".join(f"sum(CASE WHEN term = '{p}' THEN weight ELSE 0 END) AS w_{p}" for p in PREDICTOR_NAMES)
    + " FROM scorecards GROUP BY scorecard_id)"
)

SCORE_EXPR = "c.b + " + " + ".join(f"c.w_{p} * f.{p}" for p in PREDICTOR_NAMES)

# Order of versions of one loan and month, latest first: the listed
# tie-breaks, then the remaining columns, greatest first, NULL last.
LATEST_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in LATEST_ORDER
    + [
        n
        for n, _ in PERFORMANCE_FIELDS
        if n not in LATEST_ORDER and n not in (LOAN_KEY, "monthly_reporting_period")
    ]
)
