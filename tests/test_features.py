"""Validation, derived fields and ordinal codes on hand-built records."""

from __future__ import annotations

from loanrisk.layout import FEATURE_NAMES
from loanrisk.operators.encode import apply_vocabulary, fit_vocabulary
from loanrisk.operators.validate import validation_outcome_counts
from loanrisk.plans.features import feature_table

COLUMNS = (
    "loan_sequence_number string, credit_score int, original_dti int, msa int, "
    "occupancy_status string, ppm_flag string, property_type string, "
    "super_conforming_flag string, harp_indicator string, original_cltv int, "
    "original_ltv int, original_interest_rate double"
)

# Made-up origination records for the test, as (loan, score, dti, msa,
# occupancy, ppm, property, conforming, harp); one space is a blank flag.
# I and MH occur only in rejected records, and SF is the most frequent value
# while sorting last.
ROWS = [
    ("L1", 301, 0, 12345, "P", "N", "SF", "Y", None),
    ("L2", 850, 65, None, "S", "Y", "CO", None, "Y"),
    ("L3", 700, 30, 0, "P", "N", "PU", "y", "N"),
    ("L4", 700, 30, -1, "S", "N", "SF", " ", None),
    ("L5", 300, 30, 12345, "I", "N", "MH", "Y", "Y"),
    ("L6", 851, 30, 12345, "P", "N", "SF", "Y", "Y"),
    ("L7", None, 30, 12345, "P", "N", "SF", "Y", "Y"),
    ("L8", 700, 66, 12345, "P", "N", "SF", "Y", "Y"),
    ("L9", 700, -1, 12345, "P", "N", "SF", "Y", "Y"),
    ("L10", 700, None, 12345, "P", "N", "SF", "Y", "Y"),
]
# metro_area, then the codes of occupancy, ppm, property type, conforming, HARP.
EXPECTED = {
    "L1": (1, 0, 0, 2, 1, 0),
    "L2": (0, 1, 1, 0, 0, 1),
    "L3": (0, 0, 0, 1, 0, 0),
    "L4": (0, 1, 0, 2, 0, 0),
}


def _orig(spark):
    return spark.createDataFrame([r + (80, 80, 4.5) for r in ROWS], COLUMNS)


def test_features_on_hand_worked_cases(spark):
    out = feature_table(_orig(spark))
    assert out.columns == FEATURE_NAMES
    got = {
        r["loan_sequence_number"]: (
            r["metro_area"], r["occupancy_status"], r["ppm"], r["property_type"],
            r["conforming_flag"], r["harp_indicator"],
        )
        for r in out.collect()
    }
    assert got == EXPECTED


def test_outcome_counts_cover_all_outcomes(spark):
    got = {r["outcome"]: r["n"] for r in validation_outcome_counts(_orig(spark)).collect()}
    assert got == {"valid": 4, "credit_score": 3, "dti": 3, "credit_score,dti": 0}


def test_vocabulary_orders_by_code_point(spark):
    # Made-up categories mixing case, blanks and non-ASCII letters.
    values = ["b", "B", " ", "a", "é", "Z", "b"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    vocab = {r["category"]: r["code"] for r in fit_vocabulary(df, ["c"]).collect()}
    expected = {v: i for i, v in enumerate(sorted(set(values)))}
    assert vocab == expected


def test_unknown_category_gets_null_code(spark):
    fitted = fit_vocabulary(spark.createDataFrame([("a",), ("b",)], "c string"), ["c"])
    later = spark.createDataFrame([("b",), ("c",), (None,)], "c string")
    got = [r["c"] for r in apply_vocabulary(later, fitted, ["c"]).collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [1, None, None]


def test_large_vocabulary_is_joined_not_inlined(spark):
    df = spark.createDataFrame([(f"v{i:03d}",) for i in range(50)], "c string")
    vocab = fit_vocabulary(df, ["c"])
    joined = apply_vocabulary(df, vocab, ["c"], inline_limit=10)
    inlined = apply_vocabulary(df, vocab, ["c"])
    assert sorted(r["c"] for r in joined.collect()) == list(range(50))
    assert sorted(r["c"] for r in inlined.collect()) == list(range(50))


def test_vocabulary_ranked_across_range_partitions(spark):
    # Made-up category text, enough values to take the range-partitioned path.
    values = [f"{chr(65 + i % 26)}{i:04d}" for i in range(400)] + ["é1", " a", "z"]
    df = spark.createDataFrame([(v, v.lower()) for v in values], "a string, b string")
    local = {(r[0], r[1]): r[2] for r in fit_vocabulary(df, ["a", "b"]).collect()}
    ranged = {(r[0], r[1]): r[2] for r in fit_vocabulary(df, ["a", "b"], local_limit=10, rank_partitions=7).collect()}
    expected = {("a", v): i for i, v in enumerate(sorted(set(values)))}
    expected.update({("b", v): i for i, v in enumerate(sorted({x.lower() for x in values}))})
    assert local == expected
    assert ranged == expected
