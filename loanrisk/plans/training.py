"""Training and evaluation, and the end-to-end underwriting workflow.

The joined feature and label rows are stored once, which cuts lineage for
the iterative fit; the split's cut point then turns train and test into
filters on that table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanrisk.layout import (
    FEATURE_FIELDS,
    LABEL_FIELDS,
    ORIGINATION_FIELDS,
    ORIGINATION_MIN_FIELDS,
    PERFORMANCE_FIELDS,
    PERFORMANCE_MIN_FIELDS,
    SPLIT_SEED,
    TEST_FRACTION,
)
from loanrisk.operators.join import join_features_labels
from loanrisk.operators.metrics import confusion_report
from loanrisk.operators.model import LogisticFit, fit_logistic, predict
from loanrisk.operators.split import SplitPoint, find_split_point
from loanrisk.plans.features import build_features
from loanrisk.plans.labels import build_labels
from loanrisk.sources.tables import by_position, read_features, scan_parquet
from loanrisk.sources.text import ingest_origination_files, ingest_performance_files


@dataclass
class SplitData:
    """Joined rows stored once, and the split's cut point.

    A row's side follows from comparing its loan's hash with the cut point,
    so the train and test reads are filters on the stored table.
    """

    path: str
    point: SplitPoint

    def side(self, spark: SparkSession, side: str) -> DataFrame:
        rows = spark.read.parquet(self.path)
        is_test = self.point.is_test()
        return rows.where(is_test if side == "test" else ~is_test)

    def train(self, spark: SparkSession) -> DataFrame:
        return self.side(spark, "train")

    def test(self, spark: SparkSession) -> DataFrame:
        return self.side(spark, "test")


def split_joined(
    spark: SparkSession,
    joined: DataFrame,
    out_path: str,
    fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> SplitData:
    """Store joined rows and find the cut point; every row of a loan lands on
    its loan's side.  Storing the rows cuts lineage for the iterative fit and
    lets the cut point be found from the stored table."""
    joined.write.mode("overwrite").parquet(out_path)
    point = find_split_point(spark.read.parquet(out_path), fraction, seed, stored=True)
    return SplitData(out_path, point)


@dataclass
class Evaluation:
    report: DataFrame
    fit: LogisticFit
    split: SplitData


def fit_and_evaluate(spark: SparkSession, split: SplitData) -> tuple[LogisticFit, DataFrame]:
    """Fit on the train side and return the model and its test predictions."""
    fit = fit_logistic(split.train(spark))
    return fit, predict(split.test(spark), fit)


def train_and_evaluate(
    spark: SparkSession, features_path: str, labels_path: str, out_dir: str
) -> Evaluation:
    """Join stored features and labels, split, fit, and report on the test side.

    Writes under `out_dir`: the split rows, the model's terms (`model`) and
    the report (`metrics`: one row per label and prediction with the test
    accuracy); each write replaces earlier output.
    """
    features = read_features(spark, features_path)
    labels = scan_parquet(spark, labels_path)
    split = split_joined(spark, join_features_labels(features, labels), f"{out_dir}/split")
    fit, predictions = fit_and_evaluate(spark, split)
    fit.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/model")
    confusion_report(predictions).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return Evaluation(spark.read.parquet(f"{out_dir}/metrics"), fit, split)


def read_input(
    spark: SparkSession, path: str, kind: str, input_format: str, ingest_dir: str
) -> DataFrame:
    """Origination or performance records, named and typed by field position.

    The input is Parquet stored in file order or pipe-delimited text.  Text is
    ingested into `ingest_dir`, which keeps the fields that the feature and label
    jobs use, and every unusable line with the reason.
    """
    origination = kind == "origination"
    if input_format == "parquet":
        fields = ORIGINATION_FIELDS if origination else PERFORMANCE_FIELDS
        minimum = ORIGINATION_MIN_FIELDS if origination else PERFORMANCE_MIN_FIELDS
        return by_position(scan_parquet(spark, path), fields, minimum)
    if input_format == "text":
        ingest = ingest_origination_files if origination else ingest_performance_files
        return ingest(spark, path, ingest_dir, FEATURE_FIELDS if origination else LABEL_FIELDS).records(spark)
    raise ValueError(f"unknown input format {input_format!r}")


def build_tables(
    spark: SparkSession,
    origination_path: str,
    performance_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> tuple[str, str]:
    """Store the feature table and the labels; returns their paths.

    The two jobs are submitted from separate threads so the scheduler runs them
    side by side.
    """

    def features() -> str:
        records = read_input(spark, origination_path, "origination", input_format, f"{output_dir}/ingested/origination")
        return build_features(spark, records, f"{output_dir}/features").features_path

    def labels() -> str:
        records = read_input(spark, performance_path, "performance", input_format, f"{output_dir}/ingested/performance")
        return build_labels(spark, records, f"{output_dir}/labels")

    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [pool.submit(features), pool.submit(labels)]
        return jobs[0].result(), jobs[1].result()


def training_table(
    spark: SparkSession,
    origination_path: str,
    performance_path: str,
    output_dir: str,
    input_format: str = "text",
) -> DataFrame:
    """The feature rows of all labelled loans with their label, from raw files.

    Only the fields in use are judged: others may hold anything, and lines may be
    wider than the layout.  Unusable lines are kept under `output_dir/ingested`.
    """
    features_path, labels_path = build_tables(spark, origination_path, performance_path, output_dir, input_format)
    return join_features_labels(read_features(spark, features_path), scan_parquet(spark, labels_path))


def underwriting_workflow(
    spark: SparkSession,
    origination_path: str,
    performance_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> Evaluation:
    """Build features and labels independently, store both, then train and
    evaluate on the stored tables.

    Training starts only after both tables are complete.  Every output under
    `output_dir` is replaced on a rerun.
    """
    features_path, labels_path = build_tables(spark, origination_path, performance_path, output_dir, input_format)
    return train_and_evaluate(spark, features_path, labels_path, f"{output_dir}/model")
