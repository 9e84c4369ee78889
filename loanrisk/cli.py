"""Command line for the jobs, for `spark-submit` or `python -m loanrisk`.

    loanrisk features ORIGINATION OUT [--format text|parquet]
    loanrisk labels PERFORMANCE OUT [--format text|parquet]
    loanrisk train FEATURES LABELS OUT
    loanrisk workflow ORIGINATION PERFORMANCE OUT [--format text|parquet]

Paths may be any URI the cluster's filesystem layer reads.  Every job
replaces its earlier output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loanrisk.plans.features import build_features
from loanrisk.plans.labels import build_labels
from loanrisk.plans.training import read_input, train_and_evaluate, underwriting_workflow


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanrisk", description="Mortgage default jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    features = sub.add_parser("features", help="validate, derive and encode origination records")
    features.add_argument("origination")
    features.add_argument("out")
    features.add_argument("--format", default="text", choices=["text", "parquet"])

    labels = sub.add_parser("labels", help="one default label per loan from monthly records")
    labels.add_argument("performance")
    labels.add_argument("out")
    labels.add_argument("--format", default="text", choices=["text", "parquet"])

    train = sub.add_parser("train", help="join stored tables, split, fit and evaluate")
    train.add_argument("features")
    train.add_argument("labels")
    train.add_argument("out")

    workflow = sub.add_parser("workflow", help="features and labels, then train and evaluate")
    workflow.add_argument("origination")
    workflow.add_argument("performance")
    workflow.add_argument("out")
    workflow.add_argument("--format", default="text", choices=["text", "parquet"])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"loanrisk-{args.job}").getOrCreate()
    if args.job == "features":
        records = read_input(spark, args.origination, "origination", args.format, f"{args.out}/ingested")
        build_features(spark, records, args.out)
    elif args.job == "labels":
        # The labels fill their whole folder, so the ingested lines lie beside it.
        records = read_input(spark, args.performance, "performance", args.format, f"{args.out.rstrip('/')}-ingested")
        build_labels(spark, records, args.out)
    elif args.job == "train":
        result = train_and_evaluate(spark, args.features, args.labels, args.out)
        result.report.orderBy("label", "prediction").show()
    else:
        result = underwriting_workflow(
            spark, args.origination, args.performance, args.out, input_format=args.format
        )
        result.report.orderBy("label", "prediction").show()
    return 0
