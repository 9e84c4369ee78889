"""Queries scoring loans with the published scorecards, each a function of
`(spark, tables_dir)`, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.layout import LOAN_KEY
from loanrisk.operators import metrics
from loanrisk.operators.calibration import calibrate
from loanrisk.operators.join import join_features_labels
from loanrisk.operators.ranking import best_cutoffs
from loanrisk.operators.scorecards import load_scorecards, score_with_scorecards
from loanrisk.operators.scorecards import refusal_reasons as explain_refusals
from loanrisk.plans.loan_queries import WITH_JOINED, features_and_labels, joined_rows_by_vintage
from loanrisk.plans.sql_parts import (
    FEATURE_CTES,
    JOINED_CTE,
    LABELS_CTE,
    PREDICTOR_NAMES,
    SCORE_EXPR,
    SCORECARD_WEIGHTS_CTE,
    VINTAGE_FEATURE_CTES,
)
from loanrisk.plans.tables import read_table
from loanrisk.session import new_run_dir
from loanrisk.sources.tables import write_table


def _cards(spark: SparkSession, tables_dir: str):
    return load_scorecards(read_table(spark, tables_dir, "scorecards"))


SCORECARD_SCORES_SQL = f"""WITH {FEATURE_CTES},
{SCORECARD_WEIGHTS_CTE},
scored AS (SELECT f.loan_sequence_number, c.scorecard_id, {SCORE_EXPR} AS score
           FROM features f CROSS JOIN cards c)
SELECT loan_sequence_number, scorecard_id, score, 1 / (1 + exp(-score)) AS probability,
  CAST(CASE WHEN score > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM scored"""


def score_with_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row scored with every published scorecard."""
    features, _ = features_and_labels(spark, tables_dir)
    return score_with_scorecards(features, _cards(spark, tables_dir)).select(
        LOAN_KEY, "scorecard_id", "score", "probability", "prediction"
    )


def _scored_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, labels = features_and_labels(spark, tables_dir)
    joined = join_features_labels(features, labels)
    return score_with_scorecards(joined, _cards(spark, tables_dir), keep=(LOAN_KEY, "label"))


_SCORED_JOINED = f"""{WITH_JOINED},
{SCORECARD_WEIGHTS_CTE},
scored AS (SELECT f.label, c.scorecard_id,
                  CASE WHEN {SCORE_EXPR} > 0 THEN 1 ELSE 0 END AS prediction
           FROM joined f CROSS JOIN cards c)"""

SCORECARD_CONFUSION_SQL = f"""{_SCORED_JOINED},
cells AS (SELECT DISTINCT c.scorecard_id, l.label, p.prediction
          FROM cards c, (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction))
SELECT cells.scorecard_id, CAST(cells.label AS INTEGER) AS label,
  CAST(cells.prediction AS INTEGER) AS prediction, count(s.scorecard_id) AS n
FROM cells LEFT JOIN scored s
  ON s.scorecard_id = cells.scorecard_id AND s.label = cells.label
 AND s.prediction = cells.prediction
GROUP BY cells.scorecard_id, cells.label, cells.prediction"""


def scorecard_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of each scorecard against the derived labels."""
    return metrics.confusion_matrix(_scored_joined(spark, tables_dir), by=["scorecard_id"])


SCORECARD_ACCURACY_SQL = f"""{_SCORED_JOINED}
SELECT scorecard_id, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END) AS all_zero_accuracy
FROM scored GROUP BY scorecard_id"""


def scorecard_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each scorecard beside that of always predicting no default."""
    scored = _scored_joined(spark, tables_dir)
    return scored.groupBy("scorecard_id").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == 0).cast("double")).alias("all_zero_accuracy"),
    )


SCORECARD_PRECISION_RECALL_SQL = f"""{_SCORED_JOINED},
c AS (SELECT scorecard_id,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM scored GROUP BY scorecard_id)
SELECT scorecard_id, tp, fp, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""


def scorecard_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall on defaults of each scorecard."""
    return metrics.precision_recall(_scored_joined(spark, tables_dir), by=["scorecard_id"])


SCORECARD_ACCURACY_BY_VINTAGE_SQL = f"""WITH {VINTAGE_FEATURE_CTES},
{LABELS_CTE},
{JOINED_CTE},
{SCORECARD_WEIGHTS_CTE}
SELECT c.scorecard_id, f.vintage, count(*) AS n_rows,
  avg(CASE WHEN (CASE WHEN {SCORE_EXPR} > 0 THEN 1 ELSE 0 END) = f.label THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN f.label = 0 THEN 1.0 ELSE 0.0 END) AS all_zero_accuracy
FROM joined f CROSS JOIN cards c
GROUP BY c.scorecard_id, f.vintage"""


def scorecard_by_vintage_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each scorecard per year of first payment, to see which one
    holds up on later loans."""
    rows = joined_rows_by_vintage(spark, tables_dir)
    scored = score_with_scorecards(rows, _cards(spark, tables_dir), keep=("vintage", "label"))
    return scored.groupBy("scorecard_id", "vintage").agg(
        F.count("*").alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == 0).cast("double")).alias("all_zero_accuracy"),
    )


SCORECARD_CUTOFFS_SQL = f"""{WITH_JOINED},
{SCORECARD_WEIGHTS_CTE},
scored AS (SELECT c.scorecard_id, f.label, {SCORE_EXPR} AS score FROM joined f CROSS JOIN cards c),
ranks AS (
  SELECT *, rank() OVER (PARTITION BY scorecard_id ORDER BY score)
            + (count(*) OVER (PARTITION BY scorecard_id, score) - 1) / 2 AS rank
  FROM scored),
totals AS (
  SELECT scorecard_id, sum(label) AS bad, count(*) - sum(label) AS good,
         (sum(CASE WHEN label = 1 THEN rank END) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * (count(*) - sum(label)), 0) AS auc
  FROM ranks GROUP BY scorecard_id),
above AS (
  SELECT DISTINCT scorecard_id, score,
         coalesce(sum(label) OVER higher, 0) AS bad_above, coalesce(sum(1 - label) OVER higher, 0) AS good_above
  FROM scored
  WINDOW higher AS (PARTITION BY scorecard_id ORDER BY score DESC
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY scorecard_id ORDER BY bad_above * good - good_above * bad DESC, score DESC) AS place
  FROM above JOIN totals USING (scorecard_id) WHERE bad > 0 AND good > 0)
SELECT c.scorecard_id, t.auc, b.score AS cutoff, b.bad_above / b.bad AS recall, b.good_above / b.good AS false_positive_rate
FROM cards c LEFT JOIN totals t USING (scorecard_id)
LEFT JOIN chosen b ON b.scorecard_id = c.scorecard_id AND b.place = 1"""


def scorecard_cutoff_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each scorecard ranks defaulted loans, and its best cut-off."""
    cards = _cards(spark, tables_dir)
    found = best_cutoffs(_scored_joined(spark, tables_dir), "scorecard_id")
    names = spark.createDataFrame([(c.scorecard_id,) for c in cards], "scorecard_id string")
    return names.join(found, "scorecard_id", "left")


def calibrate_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probabilities for each scorecard's scores that agree with the defaults
    observed, for pricing and reserves."""
    return calibrate(_scored_joined(spark, tables_dir), "scorecard_id")


_TERM_POINTS = " UNION ALL ".join(
    f"SELECT id, loan_sequence_number, scorecard_id, score, '{p}' AS term, w_{p} * {p} AS part FROM scored" for p in PREDICTOR_NAMES
)

REFUSAL_REASONS_SQL = f"""WITH {FEATURE_CTES},
{SCORECARD_WEIGHTS_CTE},
numbered AS (SELECT row_number() OVER () AS id, * FROM features),
scored AS (SELECT f.*, c.*, {SCORE_EXPR} AS score FROM numbered f CROSS JOIN cards c),
parts AS ({_TERM_POINTS}),
points AS (SELECT *, part - min(part) OVER (PARTITION BY scorecard_id, term) AS points FROM parts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, scorecard_id ORDER BY points DESC, term) AS place
  FROM points WHERE points > 0 AND score > 0)
SELECT loan_sequence_number, scorecard_id, CAST(place AS INTEGER) AS reason_rank, term, points FROM ranked WHERE place <= 4"""


def refusal_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main reasons for each refusal, as a lender must explain it to the applicant."""
    features, _ = features_and_labels(spark, tables_dir)
    stored = spark.read.parquet(write_table(features, new_run_dir(spark, "refusal_reasons")))
    return explain_refusals(stored, _cards(spark, tables_dir))
