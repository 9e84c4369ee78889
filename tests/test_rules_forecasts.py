"""Rules, calibrated scores, forecasts and the balanced model against plain recounts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from helpers import duck
from pyspark.sql import functions as F

from loanrisk.layout import LOAN_KEY, PREDICTORS
from loanrisk.operators.calibration import calibrate
from loanrisk.operators.metrics import confusion_report
from loanrisk.operators.model import SingleClassError, fit_logistic
from loanrisk.operators.rules import grow_rules
from loanrisk.plans import loan_queries, model_queries, performance_queries, scorecard_queries
from loanrisk.plans.performance_queries import LATEST_LOAN_MONTH_SQL


def _tree(rows, predictors, depth, path=""):
    """All groups by trying every split; `rows` are (values, label, is_test)."""
    train = [r for r in rows if not r[2]]
    n, bad = len(train), sum(r[1] for r in train)
    test = [r for r in rows if r[2]]

    def impurity(part):
        d = sum(r[1] for r in part)
        return Fraction(d * (len(part) - d), len(part))

    best = None
    if len(path) < depth and 0 < bad < n:
        for k, name in enumerate(predictors):
            for threshold in sorted({r[0][k] for r in train})[:-1]:
                left, right = [r for r in train if r[0][k] <= threshold], [r for r in train if r[0][k] > threshold]
                found = (impurity(left) + impurity(right), name, threshold, k)
                best = min(best, found) if best else found
        if best and best[0] >= impurity(train):
            best = None
    counts = (n, bad, len(test), sum(r[1] for r in test))
    if best is None:
        return [(path, None, None, *counts)]
    _, name, threshold, k = best
    sides = [r for r in rows if r[0][k] <= threshold], [r for r in rows if r[0][k] > threshold]
    return [(path, name, threshold, *counts), *_tree(sides[0], predictors, depth, path + "L"), *_tree(sides[1], predictors, depth, path + "R")]


@pytest.mark.parametrize("seed", [1, 2])
def test_rules_match_a_search_of_all_splits(spark, seed):
    draw = random.Random(seed)
    rows = [([draw.randint(0, 9) / 4, draw.randint(0, 3), draw.randint(0, 1)], int(draw.random() < 0.3), draw.random() < 0.3) for _ in range(150)]
    rows += rows[:20]
    frame = spark.createDataFrame([(*map(float, v), y, t) for v, y, t in rows], "a double, b double, c double, label int, test boolean")
    got = grow_rules(frame, F.col("test"), ["a", "b", "c"], depth=3).collect()
    assert sorted(map(tuple, got)) == sorted(_tree(rows, ["a", "b", "c"], 3))


def test_equal_values_and_pure_groups_are_not_split(spark):
    frame = spark.createDataFrame([(1.0, 0), (1.0, 1), (1.0, 0)], "a double, label int")
    assert [tuple(r) for r in grow_rules(frame, F.lit(False), ["a"]).collect()] == [("", None, None, 3, 1, 0, 0)]
    pure = frame.where("label = 0")
    assert [tuple(r) for r in grow_rules(pure, F.lit(False), ["a"]).collect()] == [("", None, None, 2, 0, 0, 0)]


def test_rules_of_the_table(spark, odd_dir):
    joined = loan_queries.joined_rows(spark, odd_dir).select(LOAN_KEY, *PREDICTORS, "label").collect()
    side = {r[LOAN_KEY]: r["side"] for r in loan_queries.split_train_test(spark, odd_dir).collect()}
    rows = [([float(r[p]) for p in PREDICTORS], r["label"], side[r[LOAN_KEY]] == "test") for r in joined]
    assert sorted(map(tuple, model_queries.underwriting_rules(spark, odd_dir).collect())) == sorted(_tree(rows, PREDICTORS, 5))


def _isotonic(pairs):
    """Probability per score: the greatest, over starts up to it, of the least mean up to an end from it on."""
    by_score = defaultdict(list)
    for score, label in pairs:
        by_score[score].append(label)
    scores = sorted(by_score)
    n = np.cumsum([0] + [len(by_score[s]) for s in scores]).tolist()
    bad = np.cumsum([0] + [sum(by_score[s]) for s in scores]).tolist()
    size = len(scores)
    return {
        s: max(min(Fraction(bad[j] - bad[i], n[j] - n[i]) for j in range(k + 1, size + 1)) for i in range(k + 1))
        for k, s in enumerate(scores)
    }


def test_calibration_is_the_best_rising_function(spark):
    draw = random.Random(3)
    pairs = [(g, draw.randint(-20, 20) / 8, int(draw.random() < 0.4)) for g in "ab" for _ in range(120)]
    pairs += [("c", 1.0, 1), ("d", 2.0, 0), ("d", 2.0, 1), ("d", None, 1)]
    frame = spark.createDataFrame(pairs, "card string, score double, label int").repartition(5)
    got = defaultdict(list)
    for row in calibrate(frame, "card").orderBy("card", "from_score").collect():
        got[row["card"]].append(row)
    for card in "abcd":
        expected = _isotonic([(s, y) for c, s, y in pairs if c == card and s is not None])
        stretches = got[card]
        for score, probability in expected.items():
            (own,) = [r for r in stretches if r["from_score"] <= score <= r["to_score"]]
            assert Fraction(own["n_default"], own["n_rows"]) == probability
        assert len(stretches) == len(set(expected.values()))


def test_calibrated_scorecards_of_the_table(spark, small_dir):
    scored = scorecard_queries.score_with_scorecard(spark, small_dir)
    rows = scorecard_queries.calibrate_scorecards(spark, small_dir).orderBy("scorecard_id", "from_score").collect()
    joined = loan_queries.joined_rows(spark, small_dir)
    n, bad = joined.agg(F.count("*"), F.sum("label")).first()
    for card in {r["scorecard_id"] for r in scored.select("scorecard_id").distinct().collect()}:
        own = [r for r in rows if r["scorecard_id"] == card]
        assert (sum(r["n_rows"] for r in own), sum(r["n_default"] for r in own)) == (n, bad)
        assert all(a["to_score"] < b["from_score"] and a["probability"] < b["probability"] for a, b in zip(own, own[1:]))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_forecast_moves_loans_at_past_rates(spark, small_dir, odd_dir, tables):
    tables_dir = small_dir if tables == "small" else odd_dir
    records = duck(tables_dir).execute(
        f"""SELECT loan_sequence_number, monthly_reporting_period, zero_balance_code, current_loan_delinquency_status
        FROM ({LATEST_LOAN_MONTH_SQL})"""
    ).fetchall()
    state = {}
    for loan, period, code, status in records:
        outcome = "open" if code is None else "default" if code in ("03", "06", "09") else "closed"
        state[loan, period] = (outcome, status if code is None else None)
    pairs = defaultdict(Counter)
    for (loan, period), start in state.items():
        end = state.get((loan, period + 89 if period % 100 == 12 else period + 1))
        if start[0] == "open" and end:
            pairs[start][end] += 1
    last = max(period for _, period in state)
    names = sorted(set(state.values()), key=str)
    moves = np.array([[pairs[a][b] / pairs[a].total() if pairs[a] else float(a == b) for b in names] for a in names])
    loans = np.array([sum(s == a for (_, p), s in state.items() if p == last) for a in names], float)
    expected = {}
    for ahead in range(1, 13):
        loans = loans @ moves
        expected |= {(ahead, *a): n for a, n in zip(names, loans) if n > 0}
    got = {tuple(r)[:3]: r["expected_loans"] for r in performance_queries.default_forecast(spark, tables_dir).collect()}
    assert got == pytest.approx(expected)


def test_balanced_model_is_the_weighted_optimum(spark, small_dir):
    rows = loan_queries.joined_rows(spark, small_dir)
    fit = fit_logistic(rows, balanced=True)
    data = np.array(rows.select(*PREDICTORS, "label").collect(), float)
    x, y = np.column_stack([np.ones(len(data)), data[:, :-1]]), data[:, -1]
    weight = len(y) / 2 / np.where(y == 1, y.sum(), len(y) - y.sum())
    at = np.array([fit.intercept, *fit.weights.values()])
    gradient = x.T @ (weight * (1 / (1 + np.exp(-x @ at)) - y)) + np.r_[0, at[1:]]
    curvature = (x * (weight * 0.25)[:, None]).T @ x + np.eye(len(at))
    # At the optimum the gradient vanishes, measured in each term's own units.
    assert np.max(np.abs(gradient) / np.sqrt(np.diag(curvature))) < 1e-2
    with pytest.raises(SingleClassError):
        fit_logistic(rows.where("label = 0"), balanced=True)


def test_balanced_report(spark, small_dir):
    rows = spark.createDataFrame([(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 1), (1, 0)], "label int, prediction int")
    assert {r["balanced_accuracy"] for r in confusion_report(rows, balanced=True).collect()} == {0.625}
    assert {r["balanced_accuracy"] for r in confusion_report(rows.where("label = 0"), balanced=True).collect()} == {None}
    report = model_queries.train_balanced_and_evaluate(spark, small_dir)
    assert report.columns == ["label", "prediction", "n", "balanced_accuracy"]
    plain = model_queries.train_and_evaluate(spark, small_dir)
    assert report.count() == 4 and report.agg(F.sum("n")).first() == plain.agg(F.sum("n")).first()
