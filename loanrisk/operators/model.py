"""Logistic regression of default on the loan features, with MLlib.

The fitted objective is the sum of log-loss over training rows plus half the
squared weight norm (inverse strength `C = 1`), with an unpenalised
intercept, on unscaled predictors.  MLlib minimises the mean log-loss plus
`regParam / 2 * |w|^2`, so `regParam = 1 / (C * n_train)` with
`standardization=False` is the same optimum.  The optimiser is L-BFGS run in
distributed passes over the cached training rows; only the 12 coefficients
come back to the driver.  Scoring uses the coefficients as a column
expression, so prediction needs neither vectors nor Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.scoring import linear_score, predicted_class, probability
from loanrisk.layout import LOAN_KEY, PREDICTORS


class SingleClassError(ValueError):
    """The training rows hold one class only, so no model can be fitted."""


@dataclass
class LogisticFit:
    """Intercept and per-predictor weights of a fitted model."""

    intercept: float
    weights: dict[str, float]
    n_train: int = 0
    iterations: int = 0
    class_counts: dict[int, int] = field(default_factory=dict)

    def score(self) -> "F.Column":
        return linear_score(self.weights, self.intercept)

    def terms(self) -> list[tuple[str, float]]:
        """`('intercept', b)` followed by each predictor and its weight, in order."""
        return [("intercept", self.intercept)] + list(self.weights.items())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, weight double")


def model_inputs(
    joined: DataFrame, predictors: Sequence[str] = PREDICTORS, label: str = "label"
) -> DataFrame:
    """Key, the predictors as an `array<double>` in name order, and the label."""
    return joined.select(
        LOAN_KEY,
        F.array(*[F.col(p).cast("double") for p in predictors]).alias("features"),
        F.col(label).cast("int").alias("label"),
    )


def fit_logistic(
    train: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    label: str = "label",
    inverse_regularization: float = 1.0,
    max_iter: int = 500,
    tol: float = 1e-11,
    balanced: bool = False,
) -> LogisticFit:
    """Fit the model on the training rows (each row counts once, repeats included).

    With `balanced`, the rows of a class share half of the total weight, so that
    rare defaults count as much as all other loans.
    Raises `SingleClassError` when the rows hold fewer than two classes.
    """
    class_counts = {
        int(r[0]): int(r[1])
        for r in train.groupBy(F.col(label).cast("int")).count().collect()
        if r[0] is not None
    }
    if len(class_counts) < 2:
        raise SingleClassError(
            f"training rows hold a single class {sorted(class_counts)}; cannot fit a model"
        )
    n_train = sum(class_counts.values())
    weight = F.lit(1.0)
    if balanced:
        for value, count in class_counts.items():
            weight = F.when(F.col(label) == value, n_train / (len(class_counts) * count)).otherwise(weight)
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="_x", handleInvalid="error")
    data = assembler.transform(
        train.select(*[F.col(p).cast("double") for p in predictors], F.col(label).cast("double"), weight.alias("_weight"))
    ).select("_x", F.col(label).alias("_y"), "_weight")
    estimator = LogisticRegression(
        featuresCol="_x",
        labelCol="_y",
        weightCol="_weight",
        family="binomial",
        fitIntercept=True,
        standardization=False,
        elasticNetParam=0.0,
        regParam=1.0 / (inverse_regularization * n_train),
        maxIter=max_iter,
        tol=tol,
    )
    model = estimator.fit(data)
    weights = dict(zip(predictors, (float(w) for w in model.coefficients.toArray())))
    return LogisticFit(
        intercept=float(model.intercept),
        weights=weights,
        n_train=n_train,
        iterations=int(model.summary.totalIterations) if model.hasSummary else 0,
        class_counts=class_counts,
    )


def predict(df: DataFrame, fit: LogisticFit) -> DataFrame:
    """Adds `score`, `probability` and the predicted class `prediction`."""
    score = fit.score()
    return df.withColumn("score", score).withColumns(
        {"probability": probability(F.col("score")), "prediction": predicted_class(F.col("score"))}
    )
