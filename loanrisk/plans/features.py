"""The feature job: validate, derive and encode origination records.

Order matters: records are validated before any vocabulary is fitted, so a
category seen only in rejected records never shifts the codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.features import metro_indicator, normalize_flag
from loanrisk.layout import ENCODED_FEATURES, FEATURE_NAMES, FEATURE_POSITIONS, LOAN_KEY
from loanrisk.operators.encode import apply_vocabulary, fit_vocabulary
from loanrisk.operators.segments import vintage
from loanrisk.operators.validate import filter_valid_loans
from loanrisk.sources.tables import sink_features, write_table


def name_by_position(origination: DataFrame) -> DataFrame:
    """Every column renamed to its zero-based field position as text."""
    return origination.toDF(*[str(i) for i in range(len(origination.columns))])


def project_origination(positional: DataFrame) -> DataFrame:
    """The twelve fields the feature job uses, in field order, by position."""
    return positional.select(*[F.col(f"`{p}`") for p in FEATURE_POSITIONS])


def derive_features(valid: DataFrame, *extra: Column) -> DataFrame:
    """Business-named features before encoding; flags reduced to `Y`/`N`.
    `extra` columns are taken from the same record."""
    return valid.select(
        F.col("credit_score"),
        metro_indicator("msa").alias("metro_area"),
        F.col("occupancy_status"),
        F.col("original_cltv").alias("cltv"),
        F.col("original_dti").alias("dti"),
        F.col("original_ltv").alias("upb"),
        F.col("original_interest_rate"),
        F.col("ppm_flag").alias("ppm"),
        F.col("property_type"),
        F.col(LOAN_KEY),
        normalize_flag("super_conforming_flag").alias("conforming_flag"),
        normalize_flag("harp_indicator").alias("harp_indicator"),
        *extra,
    )


def encoding_vocabulary(origination: DataFrame) -> DataFrame:
    """Vocabulary of the five encoded features over the valid records."""
    return fit_vocabulary(derive_features(filter_valid_loans(origination)), ENCODED_FEATURES)


def encode_features(derived: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Apply a vocabulary to derived features; unknown categories give NULL."""
    return apply_vocabulary(derived, vocabulary, ENCODED_FEATURES).select(*FEATURE_NAMES)


def feature_table(origination: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Validated, encoded features; the vocabulary is fitted on the valid
    records unless one is given."""
    derived = derive_features(filter_valid_loans(origination))
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(derived, ENCODED_FEATURES)
    return encode_features(derived, vocab)


def features_by_vintage(origination: DataFrame) -> DataFrame:
    """The feature table with each record's `vintage`, its year of first payment."""
    derived = derive_features(filter_valid_loans(origination), vintage().alias("vintage"))
    vocab = fit_vocabulary(derived, ENCODED_FEATURES)
    return apply_vocabulary(derived, vocab, ENCODED_FEATURES).select(*FEATURE_NAMES, "vintage")


@dataclass
class FeatureOutputs:
    features_path: str
    vocabulary_path: str

    def features(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.features_path)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.vocabulary_path)


def build_features(spark: SparkSession, origination: DataFrame, out_dir: str) -> FeatureOutputs:
    """Store the feature table and its vocabulary under `out_dir`.

    The vocabulary is fitted once and stored before the features are
    encoded with it, so the stored codes are exactly those in the feature
    table.  Both writes replace earlier output.
    """
    derived = derive_features(filter_valid_loans(origination))
    vocab = fit_vocabulary(derived, ENCODED_FEATURES)
    vocab_path = write_table(vocab, f"{out_dir}/vocabulary")
    features_path = sink_features(encode_features(derived, vocab), f"{out_dir}/features")
    return FeatureOutputs(features_path, vocab_path)
