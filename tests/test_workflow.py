"""End-to-end jobs checked against a brute-force fit on the same rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from helpers import newton

from loanrisk.layout import PREDICTORS
from loanrisk.plans import model_queries
from loanrisk.plans.tables import table_path
from loanrisk.plans.training import underwriting_workflow


def _brute_force_report(spark, split):
    train = split.train(spark).toPandas()
    test = split.test(spark).toPandas()
    beta = newton(train[PREDICTORS].to_numpy(float), train["label"].to_numpy(float))
    score = beta[0] + test[PREDICTORS].to_numpy(float) @ beta[1:]
    pred = (score > 0).astype(int)
    cells = Counter(zip(test["label"].astype(int), pred))
    return {(a, p): cells.get((a, p), 0) for a in (0, 1) for p in (0, 1)}, score


def test_workflow_report_matches_brute_force_and_rerun_replaces(spark, small_dir, tmp_path):
    out = str(tmp_path / "run")
    orig, perf = table_path(small_dir, "loan_origination"), table_path(small_dir, "monthly_performance")
    first = underwriting_workflow(spark, orig, perf, out)
    first_rows = sorted(tuple(r) for r in first.report.collect())
    report = {(r[0], r[1]): (r[2], r[3]) for r in first_rows}
    expected, score = _brute_force_report(spark, first.split)
    assert np.min(np.abs(score)) > 1e-6  # no borderline rows in this data
    assert {k: v[0] for k, v in report.items()} == expected
    total = sum(expected.values())
    assert {round(v[1], 12) for v in report.values()} == {round((expected[0, 0] + expected[1, 1]) / total, 12)}

    n_features = spark.read.parquet(f"{out}/features/features").count()
    n_labels = spark.read.parquet(f"{out}/labels").count()
    second = underwriting_workflow(spark, orig, perf, out)
    assert sorted(tuple(r) for r in second.report.collect()) == first_rows
    assert spark.read.parquet(f"{out}/features/features").count() == n_features
    assert spark.read.parquet(f"{out}/labels").count() == n_labels
    terms = {r["term"]: r["weight"] for r in spark.read.parquet(f"{out}/model/model").collect()}
    assert set(terms) == {"intercept", *PREDICTORS}


def test_workflow_reads_pipe_delimited_text(spark, small_dir, tmp_path):
    def as_text(name):
        df = spark.read.parquet(table_path(small_dir, name))
        cols = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if f.dataType.typeName().startswith("timestamp"):
                c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            cols.append(F.coalesce(c.cast("string"), F.lit("")))
        path = str(tmp_path / name)
        df.select(F.concat_ws("|", *cols)).write.text(path)
        return path

    from_text = underwriting_workflow(
        spark, as_text("loan_origination"), as_text("monthly_performance"), str(tmp_path / "t"), "text"
    )
    from_parquet = underwriting_workflow(
        spark,
        table_path(small_dir, "loan_origination"),
        table_path(small_dir, "monthly_performance"),
        str(tmp_path / "p"),
    )
    assert sorted(tuple(r) for r in from_text.report.collect()) == sorted(
        tuple(r) for r in from_parquet.report.collect()
    )


def test_scores_of_all_loans_match_brute_force(spark, small_dir):
    scores = model_queries.score_all_loans(spark, small_dir).toPandas()
    features = model_queries.features_and_labels(spark, small_dir)[0].toPandas()
    assert len(scores) == len(features)
    weights = {r["term"]: r["weight"] for r in model_queries.fit_logistic(spark, small_dir).collect()}
    z = weights["intercept"] + sum(weights[p] * features[p].astype(float) for p in PREDICTORS)
    expected = pd.DataFrame({"k": features["loan_sequence_number"], "p": 1 / (1 + np.exp(-z))})
    got = scores.sort_values(["loan_sequence_number", "probability"])["probability"].to_numpy()
    exp = expected.sort_values(["k", "p"])["p"].to_numpy()
    assert np.allclose(got, exp, atol=1e-9)


def test_report_covers_the_test_side(spark, small_dir):
    # Accuracy is not a target here: the objective is fixed (unscaled inputs,
    # C = 1), so the model may trail the majority class on small samples.
    report = model_queries.train_and_evaluate(spark, small_dir).collect()
    baseline = model_queries.majority_class_baseline(spark, small_dir).first()
    total = sum(r["n"] for r in report)
    assert total == baseline["test_rows"]
    hits = sum(r["n"] for r in report if r["label"] == r["prediction"])
    assert {r["accuracy"] for r in report} == {hits / total}


def test_command_line_jobs(spark, small_dir, tmp_path):
    from loanrisk.cli import main

    out = str(tmp_path / "cli")
    orig, perf = table_path(small_dir, "loan_origination"), table_path(small_dir, "monthly_performance")
    assert main(["features", orig, f"{out}/features", "--format", "parquet"], spark) == 0
    assert main(["labels", perf, f"{out}/labels", "--format", "parquet"], spark) == 0
    assert main(["train", f"{out}/features/features", f"{out}/labels", f"{out}/model"], spark) == 0
    metrics = spark.read.parquet(f"{out}/model/metrics").collect()
    assert len(metrics) == 4
    direct = model_queries.train_and_evaluate(spark, small_dir).collect()
    assert sorted(tuple(r) for r in metrics) == sorted(tuple(r) for r in direct)
