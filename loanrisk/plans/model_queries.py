"""Model queries: fit, predict, score, evaluate and the full workflow, each a
function of `(spark, tables_dir)`.

The fitted weights come from a numerical solver, so these queries have no
reference SQL; the tests compare them with an independent Newton solution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.layout import LOAN_KEY, PREDICTORS
from loanrisk.operators.early_warning import PAYMENT_PREDICTORS, early_warning_table, latest_news
from loanrisk.operators.grouped_model import backtest_on_next_group, fit_per_group
from loanrisk.operators.metrics import confusion_report
from loanrisk.operators.model import fit_logistic as fit_model
from loanrisk.operators.model import predict
from loanrisk.operators.rules import grow_rules
from loanrisk.plans.features import build_features, feature_table
from loanrisk.plans.labels import build_labels
from loanrisk.plans.loan_queries import WITH_JOINED, features_and_labels, joined_rows, joined_rows_by_vintage
from loanrisk.plans.sql_parts import SPLIT_CTE
from loanrisk.plans.tables import read_table, table_path
from loanrisk.plans.training import SplitData, split_joined
from loanrisk.plans.training import train_and_evaluate as evaluate_stored
from loanrisk.plans.training import underwriting_workflow as run_workflow
from loanrisk.session import new_run_dir


def _split(spark: SparkSession, tables_dir: str, job: str) -> tuple[SplitData, str]:
    out = new_run_dir(spark, job)
    return split_joined(spark, joined_rows(spark, tables_dir), f"{out}/split"), out


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weights of the model fitted on the train side."""
    split, _ = _split(spark, tables_dir, "fit_logistic")
    return fit_model(split.train(spark)).to_frame(spark)


def predict_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probability and predicted class of every test row."""
    split, _ = _split(spark, tables_dir, "predict_default")
    fit = fit_model(split.train(spark))
    return predict(split.test(spark), fit).select(LOAN_KEY, "label", "probability", "prediction")


def score_all_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every feature row, labelled or not, stored as a table."""
    split, out = _split(spark, tables_dir, "score_all_loans")
    fit = fit_model(split.train(spark))
    features, _ = features_and_labels(spark, tables_dir)
    scores = predict(features, fit).select(LOAN_KEY, "probability", "prediction")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test confusion matrix and accuracy of the model, from stored tables.

    The feature and label jobs store their tables first; evaluation then
    reads them back, as a separate job would.
    """
    out = new_run_dir(spark, "train_and_evaluate")
    features = build_features(spark, read_table(spark, tables_dir, "loan_origination"), f"{out}/features")
    labels_path = build_labels(
        spark, read_table(spark, tables_dir, "monthly_performance"), f"{out}/labels"
    )
    return evaluate_stored(spark, features.features_path, labels_path, f"{out}/model").report


def train_balanced_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test confusion matrix and balanced accuracy of a model for which both classes weigh
    equally, so that rare defaults count.  Its weights are stored next to the report."""
    split, out = _split(spark, tables_dir, "train_balanced_and_evaluate")
    fit = fit_model(split.train(spark), balanced=True)
    fit.to_frame(spark).coalesce(1).write.parquet(f"{out}/model")
    confusion_report(predict(split.test(spark), fit), balanced=True).coalesce(1).write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def underwriting_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short tree of readable rules learned on the train side, and how each one
    separates defaults on the test side."""
    split, _ = _split(spark, tables_dir, "underwriting_rules")
    return grow_rules(spark.read.parquet(split.path), split.point.is_test())


def underwriting_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole workflow from the two input tables to the stored report."""
    out = new_run_dir(spark, "underwriting_workflow")
    result = run_workflow(
        spark,
        table_path(tables_dir, "loan_origination"),
        table_path(tables_dir, "monthly_performance"),
        out,
    )
    return result.report


MAJORITY_CLASS_BASELINE_SQL_TEMPLATE = """{with_joined},
{split},
rows_by_side AS (SELECT j.label, s.side FROM joined j JOIN sides s USING (loan_sequence_number)),
majority AS (
  SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0)
              THEN 1 ELSE 0 END AS majority_label
  FROM rows_by_side WHERE side = 'train')
SELECT CAST(m.majority_label AS INTEGER) AS majority_label, count(*) AS test_rows,
  avg(CASE WHEN r.label = m.majority_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM rows_by_side r, majority m WHERE r.side = 'test' GROUP BY m.majority_label"""


MAJORITY_CLASS_BASELINE_SQL = MAJORITY_CLASS_BASELINE_SQL_TEMPLATE.format(
    with_joined=WITH_JOINED, split=SPLIT_CTE
)


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of always predicting the train side's most common label."""
    split, _ = _split(spark, tables_dir, "majority_class_baseline")
    counts = {
        int(r["label"]): int(r["count"])
        for r in split.train(spark).groupBy("label").count().collect()
    }
    majority = 1 if counts.get(1, 0) > counts.get(0, 0) else 0
    return split.test(spark).agg(
        F.lit(majority).cast("int").alias("majority_label"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") == majority).cast("double")).alias("accuracy"),
    )


def model_coefficient_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the model fitted per year of first payment, each beside the
    weight of the latest earlier year that has one."""
    path = f"{new_run_dir(spark, 'model_coefficient_drift')}/rows"
    joined_rows_by_vintage(spark, tables_dir).write.parquet(path)
    weights = fit_per_group(spark.read.parquet(path), "vintage")
    earlier = Window.partitionBy("term").orderBy("vintage").rowsBetween(Window.unboundedPreceding, -1)
    return weights.withColumn("previous_weight", F.last("weight", ignorenulls=True).over(earlier))


def rolling_vintage_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vintage tested with a model of all earlier ones, to see how the model
    would have done on new loans."""
    path = f"{new_run_dir(spark, 'rolling_vintage_backtest')}/rows"
    joined_rows_by_vintage(spark, tables_dir).write.parquet(path)
    return backtest_on_next_group(spark.read.parquet(path), "vintage")


def early_warning_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that an open loan defaults within the next year, from its application
    and its payment record, so that a lender can act in time.

    The model learns from months whose following year is known.  Its weights are
    stored next to the scores.  Raises `SingleClassError` if no such month, or every one, was
    followed by a default.
    """
    out = new_run_dir(spark, "early_warning_scores")
    perf = read_table(spark, tables_dir, "monthly_performance")
    features = feature_table(read_table(spark, tables_dir, "loan_origination"))
    features.join(early_warning_table(perf), LOAN_KEY).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    known = rows.where("defaults_within_year IS NOT NULL")
    fit = fit_model(known, [*PREDICTORS, *PAYMENT_PREDICTORS], "defaults_within_year")
    fit.to_frame(spark).coalesce(1).write.parquet(f"{out}/model")
    current = rows.where("defaults_within_year IS NULL").join(latest_news(perf), [LOAN_KEY, "as_of"])
    predict(current, fit).select(LOAN_KEY, "as_of", "probability").write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
