"""Exact split, logistic fit against a Newton solution, and metrics."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import newton

from loanrisk.layout import PREDICTORS
from loanrisk.operators import metrics
from loanrisk.operators import split as split_mod
from loanrisk.operators.model import SingleClassError, fit_logistic, predict
from loanrisk.operators.split import find_split_point, split_sides, held_out_count
from loanrisk.plans.loan_queries import joined_rows
from loanrisk.plans.training import split_joined


def _brute_force_test_keys(keys, fraction=0.3, seed=42):
    ordered = sorted(set(keys), key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k))
    return set(ordered[: math.ceil(round(fraction * len(ordered), 9))])


@pytest.mark.parametrize("n, n_test", [(3, 1), (10, 3), (11, 4), (0, 0), (1, 1)])
def test_split_sizes(spark, n, n_test):
    keys = spark.createDataFrame([(f"L{i}",) for i in range(n)], "loan_sequence_number string")
    point = find_split_point(keys)
    assert point.n_test == n_test == held_out_count(n)
    sides = split_sides(keys).collect()
    assert sum(r["side"] == "test" for r in sides) == n_test


def test_split_matches_brute_force_with_refinement(spark, monkeypatch):
    # Force the prefix refinement path on a modest key set.
    monkeypatch.setattr(split_mod, "RANK_DIRECTLY_BELOW", 5)
    keys = [f"K{i:05d}" for i in range(3000)] + ["K00001", "K00002"]  # repeated keys
    df = spark.createDataFrame([(k,) for k in keys], "loan_sequence_number string")
    got = {r[0] for r in split_sides(df.repartition(7)).where("side = 'test'").collect()}
    assert got == _brute_force_test_keys(keys)


def test_split_ignores_order_and_partitioning(spark):
    keys = [f"L{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "loan_sequence_number string")
    a = find_split_point(df.coalesce(1))
    b = find_split_point(df.repartition(9).orderBy(F.rand(3)))
    assert (a.hash, a.key) == (b.hash, b.key)


def test_fit_matches_newton_solution(spark, small_dir, scratch):
    split = split_joined(spark, joined_rows(spark, small_dir), f"{scratch}/split")
    train = split.train(spark)
    pdf = train.select(*PREDICTORS, "label").toPandas()
    ref = newton(pdf[PREDICTORS].to_numpy(float), pdf["label"].to_numpy(float))
    fit = fit_logistic(train)
    got = np.array([fit.intercept] + [fit.weights[p] for p in PREDICTORS])
    close = (np.abs(got - ref) <= 1e-6) | (np.abs(got - ref) <= 1e-3 * np.abs(ref))
    assert close.all(), list(zip(["intercept"] + PREDICTORS, got, ref))


def test_prediction_expression_matches_mllib_transform(spark, small_dir, scratch):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    split = split_joined(spark, joined_rows(spark, small_dir), f"{scratch}/split")
    train, test = split.train(spark), split.test(spark)
    fit = fit_logistic(train)
    ours = predict(test, fit).select("loan_sequence_number", "probability").collect()
    assembled = VectorAssembler(inputCols=PREDICTORS, outputCol="x").transform(
        train.withColumn("y", F.col("label").cast("double"))
    )
    n = train.count()
    model = LogisticRegression(
        featuresCol="x", labelCol="y", regParam=1.0 / n, standardization=False, tol=1e-11, maxIter=500
    ).fit(assembled)
    theirs = model.transform(VectorAssembler(inputCols=PREDICTORS, outputCol="x").transform(test))
    theirs = theirs.select(vector_to_array("probability")[1].alias("p")).collect()
    a = sorted(r["probability"] for r in ours)
    b = sorted(r["p"] for r in theirs)
    assert np.allclose(a, b, atol=1e-9)


def test_single_class_train_side_fails(spark):
    rows = [(float(i), 0) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, label int")
    with pytest.raises(SingleClassError):
        fit_logistic(df, predictors=["x"])


def test_confusion_matrix_fills_empty_cells(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 0)], "label int, prediction int")
    cells = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 2, (1, 1): 0}
    assert metrics.accuracy(df).first()["accuracy"] == 0.5
    report = metrics.confusion_report(df).collect()
    assert {r["accuracy"] for r in report} == {0.5} and len(report) == 4


def test_published_matrix_accuracy(spark):
    # Rows rebuilt from a published confusion matrix: TN, FP, FN, TP.
    counts = {(0, 0): 185125, (0, 1): 2, (1, 0): 362, (1, 1): 1}
    df = spark.range(sum(counts.values())).select(
        F.when(F.col("id") < 185127, 0).otherwise(1).alias("label"),
        F.when((F.col("id") >= 185125) & (F.col("id") < 185127), 1)
        .when(F.col("id") == 185127, 1)
        .otherwise(0)
        .alias("prediction"),
    )
    cells = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == counts
    assert abs(metrics.accuracy(df).first()["accuracy"] - 185126 / 185490) < 1e-12


def test_precision_recall_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "label int, prediction int")
    row = metrics.precision_recall(df).first()
    assert (row["tp"], row["fp"], row["fn"]) == (0, 0, 1)
    assert row["precision"] is None and row["recall"] == 0.0


def test_weights_per_vintage_match_newton_solution(spark, small_dir):
    from loanrisk.plans.loan_queries import joined_rows_by_vintage
    from loanrisk.plans.model_queries import model_coefficient_drift

    rows = joined_rows_by_vintage(spark, small_dir).toPandas()
    got = {(r["vintage"], r["term"]): r for r in model_coefficient_drift(spark, small_dir).collect()}
    terms = ["intercept", *PREDICTORS]
    assert len(got) == rows["vintage"].nunique() * len(terms)
    previous = dict.fromkeys(terms)
    for vintage, part in sorted(rows.groupby("vintage")):
        x, y = part[PREDICTORS].to_numpy(float), part["label"].to_numpy(float)
        for i, term in enumerate(terms):
            row = got[vintage, term]
            assert row["n_rows"] == len(part)
            assert row["previous_weight"] == previous[term]
            if len(set(y)) < 2:
                assert row["weight"] is None
            else:
                previous[term] = row["weight"]
        if len(set(y)) == 2:
            weights = np.array([got[vintage, t]["weight"] for t in terms])
            xa = np.column_stack([np.ones(len(x)), x])
            slope = xa.T @ (1 / (1 + np.exp(-(xa @ weights))) - y) + np.r_[0, weights[1:]]
            assert np.abs(slope).max() < 1e-4 * np.abs(xa).sum(axis=0).max()
            assert np.abs(slope[0]) < 1e-5
