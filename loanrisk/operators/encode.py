"""Ordinal encoding of categorical columns with a stored vocabulary.

A vocabulary row is `(feature, category, code)`: the code of a category is its
zero-based rank among the distinct values of that column, ordered by code
point (Spark's binary string order), with case and blanks significant.
Fitting needs one pass with a map-side distinct; applying a vocabulary needs
no shuffle when it is small enough to inline, and a join when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vocabularies up to this many entries are inlined into the plan as literal
# maps.  A map lookup scans its keys, so only small vocabularies (loan codes
# have a handful of values) are inlined; larger ones go to a hash join.
INLINE_VOCABULARY_LIMIT = 256
# Up to this many distinct pairs are ranked on the driver when fitting.
LOCAL_RANK_LIMIT = 20_000

VOCABULARY_COLUMNS = ["feature", "category", "code"]


def fit_vocabulary(
    df: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    local_limit: int = LOCAL_RANK_LIMIT,
    rank_partitions: int | None = None,
) -> DataFrame:
    """Vocabulary of `columns` over the rows of `df`.

    `columns` maps a feature name to the source column holding its text, or
    lists columns that are their own feature names.  NULL is not a category.

    The distinct `(feature, category)` pairs come from one aggregate whose
    partial step runs in every task, so a category held by most rows costs
    one row per task.  Up to `local_limit` pairs are fetched in the same job
    and ranked on the driver (Python orders text by code point, like Spark).
    Beyond that the pairs are range-partitioned and stored once; per-partition
    counts (one small row per partition and feature) give each partition's
    starting code, and codes are numbered inside each range partition, so no
    task ever holds more than one range partition of a column's values.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    spark = df.sparkSession
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(feature).alias("feature"), F.col(src).cast("string").alias("category"))
                for feature, src in mapping.items()
            ]
        )
    ).alias("p")
    distinct = (
        df.select(pairs)
        .select("p.feature", "p.category")
        .where(F.col("category").isNotNull())
        .distinct()
    )
    head = distinct.limit(local_limit + 1).collect()
    if len(head) <= local_limit:
        by_feature: dict[str, list[str]] = {}
        for row in head:
            by_feature.setdefault(row["feature"], []).append(row["category"])
        rows = [
            (feature, category, code)
            for feature, values in by_feature.items()
            for code, category in enumerate(sorted(values))
        ]
        return spark.createDataFrame(rows, "feature string, category string, code int")
    return _ranked_in_ranges(distinct, rank_partitions)


def _ranked_in_ranges(distinct: DataFrame, n_partitions: int | None) -> DataFrame:
    spark = distinct.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once so that the partition of every pair is fixed across the
    # counting pass and the numbering pass.
    ranged = (
        distinct.repartitionByRange(n, "feature", "category")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part", "feature").count().collect()
    offsets = []
    for feature in sorted({r["feature"] for r in counts}):
        start = 0
        for r in sorted((r for r in counts if r["feature"] == feature), key=lambda r: r["_part"]):
            offsets.append((r["_part"], feature, start))
            start += r["count"]
    starts = spark.createDataFrame(offsets, "_part int, feature string, _start long")
    within = F.row_number().over(Window.partitionBy("_part", "feature").orderBy("category")) - 1
    numbered = ranged.join(F.broadcast(starts), ["_part", "feature"])
    return numbered.select(
        "feature", "category", (F.col("_start") + within).cast("int").alias("code")
    )


def apply_vocabulary(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    inline_limit: int = INLINE_VOCABULARY_LIMIT,
) -> DataFrame:
    """Replace each column by its code; values absent from the vocabulary give NULL.

    `columns` maps a feature name of the vocabulary to the column of `df` that
    holds its text (the column keeps its name).  The vocabulary's size is
    checked first: a small one is inlined as literal maps (no shuffle, stays
    in codegen); a large one is joined per column, leaving the strategy to
    adaptive execution.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    vocab = vocabulary.where(F.col("feature").isin(*mapping.keys()))
    # One bounded fetch both checks the size and brings a small vocabulary back.
    head = vocab.limit(inline_limit + 1).collect()
    if len(head) <= inline_limit:
        by_feature: dict[str, list[tuple[str, int]]] = {f: [] for f in mapping}
        for row in head:
            by_feature[row["feature"]].append((row["category"], int(row["code"])))
        out = df
        for feature, col_name in mapping.items():
            entries = by_feature[feature]
            if not entries:
                out = out.withColumn(col_name, F.lit(None).cast("int"))
                continue
            lookup = F.create_map(*[x for cat, code in entries for x in (F.lit(cat), F.lit(code))])
            out = out.withColumn(
                col_name, F.try_element_at(lookup, F.col(col_name).cast("string")).cast("int")
            )
        return out
    # The planner broadcasts the vocabulary if its bytes allow; else adaptive
    # execution splits the partitions of frequent categories.
    out = df
    for feature, col_name in mapping.items():
        codes = vocab.where(F.col("feature") == feature).select(
            F.col("category").alias("_category"), F.col("code").alias("_code")
        )
        out = (
            out.join(codes, F.col(col_name).cast("string") == F.col("_category"), "left")
            .withColumn(col_name, F.col("_code").cast("int"))
            .drop("_category", "_code")
        )
    return out


def ordinal_encode(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Fit a vocabulary on `df` and apply it to the same rows."""
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    return apply_vocabulary(df, fit_vocabulary(df, mapping), mapping)
