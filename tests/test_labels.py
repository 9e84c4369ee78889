"""Monthly flags, per-loan rates and labels on hand-built records."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanrisk.functions.codes import is_default_closure, is_delinquent, monthly_default_flag
from loanrisk.operators.labels import default_labels, loan_default_rate

SCHEMA = "loan_sequence_number string, current_loan_delinquency_status string, zero_balance_code string"

# Made-up monthly records for the test, as (loan, status, code) per month;
# one space is a blank status.
RECORDS = [
    ("L1", "0", None), ("L1", "1", None), ("L1", "2", "01"),
    ("L2", "0", None), ("L2", "3", None),
    ("L3", "0", "03"), ("L3", "R", "09"), ("L3", None, "06"),
    ("L5", "XX", None), ("L5", "R", None), ("L5", " ", None), ("L5", None, None),
    ("L11", "12", None), ("L11", "XX", None), ("L11", "XX", None),
    ("L12", "00", None),
    ("L13", "0", "3"),
]
EXPECTED_LABELS = {"L1": 0, "L2": 1, "L3": 1, "L5": 0, "L11": 0, "L12": 1, "L13": 0}


def test_flags_follow_exact_text(spark):
    df = spark.createDataFrame(
        [("a", "00"), ("b", "RA"), ("c", " "), ("d", None), ("e", "XX"), ("f", "3"), ("g", "12")],
        "k string, status string",
    )
    got = {r["k"]: r["d"] for r in df.select("k", is_delinquent("status").alias("d")).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": None, "e": False, "f": True, "g": True}
    codes = spark.createDataFrame([("a", "03"), ("b", "3"), ("c", None), ("d", "09"), ("e", "01")], "k string, c string")
    got = {r["k"]: r["x"] for r in codes.select("k", is_default_closure("c").alias("x")).collect()}
    assert got == {"a": True, "b": False, "c": None, "d": True, "e": False}


def test_monthly_flag_is_never_null(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    flags = df.select(monthly_default_flag().alias("f"))
    assert flags.where(F.col("f").isNull()).count() == 0
    assert sorted(set(r["f"] for r in flags.collect())) == [0, 1]


def test_labels_on_hand_worked_cases(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    got = {r["loan_sequence_number"]: r["label"] for r in default_labels(df).collect()}
    assert got == EXPECTED_LABELS


def test_rate_counts_every_record(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    rates = {r[0]: (r[1], r[2]) for r in loan_default_rate(df).collect()}
    assert rates["L11"] == (3, 1 / 3)
    assert rates["L2"] == (2, 0.5)
    assert rates["L5"] == (4, 0.0)


def test_labels_do_not_depend_on_order_or_partitions(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    a = sorted(default_labels(df).collect())
    b = sorted(default_labels(df.repartition(5).orderBy(F.rand(7))).collect())
    assert a == b


def test_label_plan_has_one_exchange(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    plan = default_labels(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
