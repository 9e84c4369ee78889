"""Loans over time, exact ranks, and models tested on later loans.  All records are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from helpers import duck, newton
from pyspark.sql import functions as F

from loanrisk.layout import PREDICTORS
from loanrisk.operators.early_warning import PAYMENT_PREDICTORS
from loanrisk.operators.grouped_model import backtest_on_next_group
from loanrisk.operators.history import default_curves, label_history, labels_as_of, transition_rates
from loanrisk.operators.labels import default_labels
from loanrisk.operators.ranking import best_cutoffs, information_values, sums_before
from loanrisk.plans import model_queries, performance_queries
from loanrisk.plans.features import feature_table
from loanrisk.plans.loan_queries import joined_rows_by_vintage

PERFORMANCE = (
    "loan_sequence_number string, monthly_reporting_period int, current_loan_delinquency_status string,"
    " zero_balance_code string, loan_age int, received_at timestamp_ntz, source_file string,"
    " current_actual_upb double, current_deferred_upb double"
)


def _performance(spark, rows):
    """Rows of loan, period, status, age and year and month of arrival."""
    return spark.createDataFrame(
        [(k, p, s, None, a, datetime(*m, 15) if m else None, "f", 1.0, 0.0) for k, p, s, a, m in rows], PERFORMANCE
    )


def test_past_labels_can_be_repeated(spark, small_dir):
    perf = spark.read.parquet(f"{small_dir}/monthly_performance.parquet")
    history = performance_queries.label_history(spark, small_dir).cache()
    arrived = F.year("received_at") * 100 + F.month("received_at")
    for month in (200507, 200812, 201206, 209901):
        then = default_labels(perf.where(arrived <= month))
        assert Counter(labels_as_of(history, month).collect()) == Counter(then.collect())
    assert history.where("valid_to IS NULL").count() == perf.select("loan_sequence_number").distinct().count()


def test_label_history_merges_equal_months(spark):
    rows = [
        ("A", 201001, "5", 1, (2010, 2)), ("A", 201002, "0", 2, (2010, 3)), ("A", 201003, "0", 3, (2010, 4)),
        ("A", 201004, "0", 4, (2011, 1)), ("A", 201005, "5", 5, (2011, 2)), ("A", 201006, "5", 6, (2011, 2)),
        ("B", 201001, "0", 1, None), ("B", 201002, "4", 2, (2010, 5)), ("B", 201003, "4", 3, (2010, 6)),
    ]
    got = sorted((tuple(r) for r in label_history(_performance(spark, rows)).collect()), key=str)
    assert got == [
        ("A", 0, 201004, 201102), ("A", 1, 201002, 201004), ("A", 1, 201102, None),
        ("B", 0, None, 201005), ("B", 1, 201005, None),
    ]


def test_transitions_cross_the_year_and_no_gap(spark):
    rows = [
        ("A", 201011, "0", 1, (2010, 12)), ("A", 201012, "1", 2, (2011, 1)), ("A", 201101, None, 3, (2011, 2)),
        ("A", 201103, "1", 5, (2011, 4)),
        # Sent twice: the later version counts.
        ("B", 201012, "0", 1, (2011, 1)), ("B", 201012, "1", 1, (2011, 3)), ("B", 201101, "00", 2, (2011, 2)),
    ]
    got = {(r["status"], r["next_status"]): (r["n"], r["share"]) for r in transition_rates(_performance(spark, rows)).collect()}
    assert got == {("0", "1"): (1, 1.0), ("1", None): (1, 0.5), ("1", "00"): (1, 0.5)}


def test_curves_never_fall_and_keep_closed_loans(spark):
    rows = [
        ("A", 201001, "0", 1, (2010, 2)), ("A", 201002, "9", 2, (2010, 3)), ("A", 201002, "0", 2, (2010, 4)),
        ("B", 201001, "0", 1, (2010, 2)), ("B", 201005, "0", 5, (2010, 6)), ("C", 201001, "9", 1, (2010, 2)),
    ]
    orig = spark.createDataFrame(
        [("A", 200912), ("A", 200912), ("A", 201001), ("B", 200912), ("D", 200912)], "loan_sequence_number string, first_payment_date int"
    )
    got = sorted(tuple(r) for r in default_curves(orig, _performance(spark, rows)).collect())
    assert got == [(2009, 1, 2, 0, 0.0), (2009, 2, 2, 1, 0.5), (2009, 5, 2, 1, 0.5), (2010, 1, 1, 0, 0.0), (2010, 2, 1, 1, 1.0)]


def test_running_sums_over_many_ranges(spark):
    draw = np.random.default_rng(3)
    values = {g: np.unique(draw.integers(-500, 500, 300)).tolist() for g in "abc"}
    rows = [(g, float(v), int(draw.integers(0, 9))) for g, vs in values.items() for v in vs]
    got = sums_before(spark.createDataFrame(rows, "g string, x double, n long").repartition(5), "g", "x", ["n"])
    assert got.count() == len(rows)
    for g, x, n, before in got.collect():
        assert (g, x, n) in rows
        assert before == sum(r[2] for r in rows if r[0] == g and r[1] < x)


def test_cutoffs_with_ties_and_single_labels(spark):
    rows = [("a", s, l) for s, l in [(1.0, 0), (1.0, 1), (2.0, 0), (2.0, 0), (3.0, 1), (3.0, 0), (4.0, 1), (None, 1)]]
    rows += [("one", 1.0, 1), ("one", 2.0, 1)]
    got = {r[0]: tuple(r)[1:] for r in best_cutoffs(spark.createDataFrame(rows, "g string, score double, label int"), "g").collect()}
    pairs = [(b > g) + (b == g) / 2 for _, b, l in rows[:7] if l for _, g, m in rows[:7] if not m]
    # Above 2.0 lie two of three defaults and one of four others.
    assert got["a"] == pytest.approx((sum(pairs) / 12, 2.0, 2 / 3, 1 / 4))
    assert got["one"] == (None,) * 4


def test_information_value_of_equal_numbers(spark):
    """Equal numbers share a group, and a field that tells nothing is worth nothing."""
    rows = [(7, float(i % 40), "x" if i % 2 else None, i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "same int, number double, text string, label int")
    got = {r[0]: (r[1], r[2]) for r in information_values(table, ["same", "number", "text"]).collect()}
    assert got["same"] == (1, 0.0)
    assert got["number"][0] == 10
    assert got["text"] == (2, pytest.approx(2 * (40.5 - 0.5) / 41 * np.log(40.5 / 0.5)))


def _backtest(rows):
    expected = {}
    for vintage in sorted(rows["vintage"].unique()):
        train, test = rows[rows["vintage"] < vintage], rows[rows["vintage"] == vintage]
        if train["label"].nunique() < 2:
            continue
        beta = newton(train[PREDICTORS].to_numpy(float), train["label"].to_numpy(float))
        z, y = beta[0] + test[PREDICTORS].to_numpy(float) @ beta[1:], test["label"].to_numpy()
        loss = np.mean(np.logaddexp(0, np.where(y == 1, -z, z)))
        expected[vintage] = (len(train), len(test), y.mean(), np.mean(1 / (1 + np.exp(-z))), loss)
    return expected


def test_backtest_matches_separate_fits(spark, small_dir):
    expected = _backtest(joined_rows_by_vintage(spark, small_dir).toPandas())
    got = {r["vintage"]: tuple(r)[1:] for r in model_queries.rolling_vintage_backtest(spark, small_dir).collect()}
    assert len(got) > 3 and set(got) == set(expected)
    for vintage, row in got.items():
        assert row == pytest.approx(expected[vintage], rel=1e-4, abs=1e-7)


def test_backtest_needs_both_labels(spark):
    rows = spark.createDataFrame([(2001, 1.0, 0), (2002, 2.0, 0)], "v int, x double, label int")
    assert backtest_on_next_group(rows, "v", ["x"]).collect() == []


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_predicted_defaults_match_a_newton_solution(spark, request, tables):
    """The registered query, repeated rows included, against a fit of its own."""
    tables_dir = request.getfixturevalue(tables)
    from loanrisk.operators.split import split_sides
    from loanrisk.plans.loan_queries import joined_rows

    joined = joined_rows(spark, tables_dir)
    rows = joined.join(split_sides(joined), "loan_sequence_number").toPandas()
    train, test = rows[rows["side"] == "train"], rows[rows["side"] == "test"]
    beta = newton(train[PREDICTORS].to_numpy(float), train["label"].to_numpy(float))
    z = beta[0] + test[PREDICTORS].to_numpy(float) @ beta[1:]
    expected = sorted(zip(test["loan_sequence_number"], test["label"], 1 / (1 + np.exp(-z)), (z > 0).astype(int), strict=True))
    got = sorted(tuple(r) for r in model_queries.predict_default(spark, tables_dir).collect())
    assert [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in expected]
    assert np.allclose([r[2] for r in got], [r[2] for r in expected], rtol=1e-3, atol=1e-6)


def test_hot_loans_of_the_table(spark, small_dir):
    got = {r[0]: r[1] for r in performance_queries.approx_hot_loans(spark, small_dir).collect()}
    counts = duck(small_dir).execute("SELECT loan_sequence_number, count(*) FROM monthly_performance GROUP BY 1").fetchall()
    total = sum(n for _, n in counts)
    assert got == {k: n for k, n in counts if n > 0.01 * total}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_balances_roll_forward(spark, request, tables):
    """Sums depend on the order of adding up in their last digits, so they are compared as numbers."""
    tables_dir = request.getfixturevalue(tables)
    got = sorted(tuple(r) for r in performance_queries.balance_roll_forward(spark, tables_dir).collect())
    expected = sorted(duck(tables_dir).execute(performance_queries.BALANCE_ROLL_FORWARD_SQL).fetchall())
    assert len(got) == len(expected)
    for row, other in zip(got, expected, strict=True):
        assert row == pytest.approx(other, rel=1e-9, abs=1e-4)
        opening, added, unreported, repaid, defaulted, otherwise_closed, closing = row[1:]
        assert opening + added - unreported - repaid - defaulted - otherwise_closed == pytest.approx(closing, abs=1e-3)


def test_early_warnings_match_a_newton_solution(spark, small_dir):
    features = spark.read.parquet(f"{small_dir}/loan_origination.parquet")
    perf = spark.read.parquet(f"{small_dir}/monthly_performance.parquet")
    table = performance_queries.early_warning_table(spark, small_dir)
    rows = feature_table(features).join(table, "loan_sequence_number").toPandas()
    predictors = [*PREDICTORS, *PAYMENT_PREDICTORS]
    train = rows[rows["defaults_within_year"].notna()]
    beta = newton(train[predictors].to_numpy(float), train["defaults_within_year"].to_numpy(float))
    news = {r[0]: r[1] for r in perf.groupBy("loan_sequence_number").agg(F.max("received_at")).collect()}
    now = rows[rows["defaults_within_year"].isna()]
    now = now[[news[k].year * 100 + news[k].month == m for k, m in zip(now["loan_sequence_number"], now["as_of"], strict=True)]]
    chance = 1 / (1 + np.exp(-(beta[0] + now[predictors].to_numpy(float) @ beta[1:])))
    expected = sorted(zip(now["loan_sequence_number"], now["as_of"], chance, strict=True))
    got = sorted(tuple(r) for r in model_queries.early_warning_scores(spark, small_dir).collect())
    assert len(got) == len(expected) > 5
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert np.allclose([r[2] for r in got], [r[2] for r in expected], rtol=1e-3, atol=1e-6)
