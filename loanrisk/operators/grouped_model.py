"""Logistic regressions over groups of rows, all fitted together: one per group, or
one per group over everything before it.

Each Newton step is a single pass over the rows for all groups: every task
adds up loss, gradient and curvature per group, Spark sums these, and the driver
solves one small system per group.  Groups are meant to be few (years, regions);
what reaches the driver grows with their number, not with the rows.  The
objective is that of `loanrisk.operators.model`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanrisk.functions.scoring import linear_score, probability
from loanrisk.layout import PREDICTORS


@dataclass
class _Descent:
    """Newton's method for one group, with steps halved while they overshoot."""

    point: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    share: float = 1.0
    done: bool = False

    def candidate(self) -> np.ndarray:
        return self.point - self.share * self.step

    def update(self, sums: np.ndarray, penalty: np.ndarray, tolerance: float) -> None:
        """Take in loss, gradient and curvature of the candidate's log-loss."""
        at, size = self.candidate(), len(self.point)
        loss = sums[0] + penalty @ at**2 / 2
        if loss > self.loss + 1e-10 * abs(self.loss) and self.share > 1e-9:
            self.share /= 2
            return
        gradient = sums[1 : size + 1] + penalty * at
        curvature = sums[size + 1 :].reshape(size, size) + np.diag(penalty)
        self.point, self.loss, self.share = at, loss, 1.0
        self.step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        self.done = bool(np.all(np.abs(self.step) <= tolerance * np.maximum(np.abs(at), 1e-3)))


def _log_loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of the log-loss, one after the other."""
    score = x @ weights
    chance = np.exp(-np.logaddexp(0, -score))
    loss = np.sum(np.logaddexp(0, score) - y * score)
    curvature = (x * (chance * (1 - chance))[:, None]).T @ x
    return np.concatenate([[loss], x.T @ (chance - y), curvature.ravel()])


def _sums_per_model(
    rows: DataFrame,
    group: str,
    predictors: Sequence[str],
    label: str,
    weights: dict[int, np.ndarray],
    earlier: bool,
) -> dict[int, np.ndarray]:
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, part in batch.groupby(group):
                x = np.column_stack([np.ones(len(part)), part[list(predictors)].to_numpy(float)])
                y = part[label].to_numpy(float)
                for model, at in weights.items():
                    if key < model if earlier else key == model:
                        totals[model] = totals.get(model, 0) + _log_loss_sums(x, y, at)
        for key, sums in totals.items():
            yield pd.DataFrame({"key": key, "place": np.arange(len(sums)), "value": sums})

    wanted = F.col(group) < max(weights) if earlier else F.col(group).isin(list(weights))
    parts = rows.where(wanted).mapInPandas(add_up, "key int, place int, value double")
    found = parts.groupBy("key", "place").agg(F.sum("value").alias("value")).orderBy("key", "place").toPandas()
    return {int(key): part["value"].to_numpy() for key, part in found.groupby("key")}


def _prepare(
    stored: DataFrame, group: str, predictors: Sequence[str], label: str
) -> tuple[DataFrame, list[Row]]:
    """The rows to fit on, and per group how many carry each label."""
    rows = stored.where(F.col(group).isNotNull()).select(
        F.col(group).cast("int").alias(group), *[F.col(p).cast("double") for p in predictors], label
    )
    missing = F.array_max(F.array(*[F.col(p).isNull().cast("int") for p in predictors]))
    counts = (
        rows.groupBy(group)
        .agg(F.count("*").alias("n"), F.sum(label).alias("defaults"), F.max(missing).alias("gaps"))
        .orderBy(group)
        .collect()
    )
    if any(r["gaps"] for r in counts):
        raise ValueError("rows with a missing predictor can't be fitted")
    return rows, counts


def _fit(
    rows: DataFrame,
    group: str,
    predictors: Sequence[str],
    label: str,
    models: Sequence[int],
    earlier: bool,
    max_passes: int,
    tolerance: float,
) -> dict[int, np.ndarray]:
    """Intercept and weights of each model; `earlier` ones learn from all smaller groups."""
    size = len(predictors) + 1
    penalty = np.array([0.0] + [1.0] * len(predictors))
    fits = {key: _Descent(np.zeros(size), np.zeros(size)) for key in models}
    for _ in range(max_passes):
        at = {key: fit.candidate() for key, fit in fits.items() if not fit.done}
        if not at:
            return {key: fit.point for key, fit in fits.items()}
        for key, sums in _sums_per_model(rows, group, predictors, label, at, earlier).items():
            fits[key].update(sums, penalty, tolerance)
    raise RuntimeError(f"no optimum found within {max_passes} passes")


def fit_per_group(
    stored: DataFrame,
    group: str,
    predictors: Sequence[str] = PREDICTORS,
    label: str = "label",
    max_passes: int = 200,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Weights of one model per value of the integer column `group`.

    `stored` is read once per pass, so it should be a stored table.  Returns
    `(group, term, n_rows, weight)` with a row for the intercept and each
    predictor.  A group whose rows all carry one label has no best model: its
    weights are NULL.  Rows without a group are left out.  A missing predictor
    raises an error.
    """
    rows, counts = _prepare(stored, group, predictors, label)
    mixed = [r[group] for r in counts if 0 < r["defaults"] < r["n"]]
    fits = _fit(rows, group, predictors, label, mixed, False, max_passes, tolerance)
    terms = ["intercept", *predictors]
    table = [
        (r[group], term, r["n"], float(fits[r[group]][i]) if r[group] in fits else None)
        for r in counts
        for i, term in enumerate(terms)
    ]
    return stored.sparkSession.createDataFrame(table, f"`{group}` int, term string, n_rows bigint, weight double")


def backtest_on_next_group(
    stored: DataFrame,
    group: str,
    predictors: Sequence[str] = PREDICTORS,
    label: str = "label",
    max_passes: int = 200,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Test each value of the integer column `group` with a model of all smaller ones.

    Returns one row per group whose earlier rows carry both labels: `n_train` and
    `n_test` rows, and over the tested ones the `default_share`, the `mean_probability` and the
    mean `log_loss`.  All models are fitted together, with one pass over `stored` per step.
    """
    rows, counts = _prepare(stored, group, predictors, label)
    trained, defaults, before = {}, 0, 0
    for r in counts:
        if 0 < defaults < before:
            trained[r[group]] = before
        before, defaults = before + r["n"], defaults + r["defaults"]
    fits = _fit(rows, group, predictors, label, list(trained), True, max_passes, tolerance)

    score, n_train = F.lit(None).cast("double"), F.lit(None).cast("long")
    for key, point in fits.items():
        model = linear_score(dict(zip(predictors, point[1:].tolist(), strict=True)), float(point[0]))
        score = F.when(F.col(group) == key, model).otherwise(score)
        n_train = F.when(F.col(group) == key, F.lit(trained[key]).cast("long")).otherwise(n_train)
    scored = rows.where(F.col(group).isin(list(fits))).select(group, label, score.alias("score"))
    # ln(1 + e^z) without overflow, where z is the score turned against the label.
    against = F.when(F.col(label) == 1, -F.col("score")).otherwise(F.col("score"))
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    tested = scored.groupBy(group).agg(
        F.count("*").alias("n_test"),
        F.avg(label).alias("default_share"),
        F.avg(probability(F.col("score"))).alias("mean_probability"),
        F.avg(loss).alias("log_loss"),
    )
    return tested.select(group, n_train.alias("n_train"), "n_test", "default_share", "mean_probability", "log_loss")
