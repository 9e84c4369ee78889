"""Property checks on random records against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanrisk.operators.labels import default_labels, loan_flag_counts
from loanrisk.operators.split import find_split_point

# Made-up codes for the test: valid, padded, blank, junk and missing values.
STATUSES = ["0", "1", "2", "3", "12", "00", "XX", "R", "RA", " ", "", None]
CODES = ["01", "03", "06", "09", "3", "15", None]
NON_DEFAULT = {"XX", "0", "1", "2", "R", " "}

records = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.sampled_from(STATUSES), st.sampled_from(CODES)),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _flag(status, code):
    return int((status is not None and status not in NON_DEFAULT) or code in ("03", "06", "09"))


@SETTINGS
@given(rows=records, partitions=st.integers(min_value=1, max_value=5))
def test_labels_match_a_plain_count(spark, rows, partitions):
    df = spark.createDataFrame(
        rows, "loan_sequence_number string, current_loan_delinquency_status string, zero_balance_code string"
    ).repartition(partitions)
    counts = defaultdict(lambda: [0, 0])
    for loan, status, code in rows:
        counts[loan][0] += 1
        counts[loan][1] += _flag(status, code)
    got_counts = {r[0]: (r[1], r[2]) for r in loan_flag_counts(df).collect()}
    assert got_counts == {k: (n, f) for k, (n, f) in counts.items()}
    got = {r[0]: r[1] for r in default_labels(df).collect()}
    assert got == {k: int(f / n >= 0.5) for k, (n, f) in counts.items()}


@SETTINGS
@given(keys=st.lists(st.text(min_size=0, max_size=6), min_size=0, max_size=60))
def test_split_is_exact_disjoint_and_complete(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "loan_sequence_number string")
    point = find_split_point(df)
    distinct = set(keys)
    assert point.n_loans == len(distinct)
    assert point.n_test == math.ceil(round(0.3 * len(distinct), 9))
    sides = {r[0]: r[1] for r in df.select("loan_sequence_number", point.is_test().alias("t")).collect()}
    assert set(sides) == distinct
    assert sum(sides.values()) == point.n_test
