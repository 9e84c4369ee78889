"""Exact ranks and running sums over sorted values that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.session import new_run_dir

# Parts of a numeric field that hold about equally many records.
BINS = 10


def sums_before(df: DataFrame, group: str, order: str, values: Sequence[str]) -> DataFrame:
    """Adds `<value>_before`: the sum of each value over the group's rows with a smaller `order`.

    `df` has one row per group and value of `order`.  The rows are sorted into ranges
    and stored.  One small total per range and group then tells each range
    where it starts, and running sums stay within ranges.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "ranked")
    df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)

    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    starts = totals.select(group, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    smaller = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = {f"{v}_before": F.col(f"_{v}") + F.coalesce(F.sum(v).over(smaller), F.lit(0)) for v in values}
    return ranged.join(starts, [group, "_range"]).withColumns(summed).select(*df.columns, *summed)


def best_cutoffs(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """How well a score ranks defaults, per group, and the cut-off that separates them best.

    `auc` is the share of pairs of a defaulted and another row in which the former
    scores higher, equal scores counting half.  `cutoff` is the occurring score
    for which `recall` minus `false_positive_rate` of the rows above it is greatest (of equally good
    ones the greatest).  Counts are compared as whole numbers, so the choice is exact.
    Groups whose rows carry one label only have NULLs; rows without a score are left out.
    """
    exact = "decimal(38,0)"
    counts = scored.where(F.col(score).isNotNull()).groupBy(group, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("good"),
    )
    ranked = sums_before(counts, group, "score", ["bad", "good"])
    totals = ranked.groupBy(group).agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    bad_above = F.col("all_bad") - F.col("bad_before") - F.col("bad")
    good_above = F.col("all_good") - F.col("good_before") - F.col("good")
    # Multiplied out: recall - false_positive_rate has the same order as this difference.
    gain = bad_above.cast(exact) * F.col("all_good") - good_above.cast(exact) * F.col("all_bad")
    won = F.col("bad").cast(exact) * (2 * F.col("good_before") + F.col("good"))
    best = ranked.join(totals, group).groupBy(group).agg(
        F.max("all_bad").alias("all_bad"),
        F.max("all_good").alias("all_good"),
        F.sum(won.cast(exact)).alias("won"),
        F.max(
            F.struct(gain.cast(exact).alias("gain"), "score", bad_above.alias("bad_above"), good_above.alias("good_above"))
        ).alias("best"),
    )
    both = (F.col("all_bad") > 0) & (F.col("all_good") > 0)
    pairs = 2 * F.col("all_bad").cast("double") * F.col("all_good")
    return best.select(
        group,
        F.when(both, F.col("won").cast("double") / pairs).alias("auc"),
        F.when(both, F.col("best.score")).alias("cutoff"),
        F.when(both, F.col("best.bad_above") / F.col("all_bad")).alias("recall"),
        F.when(both, F.col("best.good_above") / F.col("all_good")).alias("false_positive_rate"),
    )


def information_values(labelled: DataFrame, fields: Sequence[str], label: str = "label") -> DataFrame:
    """How well each field separates defaulted from other records: its information value.

    A text field splits the records by value.  A number falls in one of BINS groups by
    the share of smaller numbers, so equal ones stay together.  NULL is a group of its
    own.  With 0.5 added to every count, a group that lacks a label still compares.
    All fields are ranked in one pass.
    """
    numeric = [f for f in fields if isinstance(labelled.schema[f].dataType, T.NumericType)]
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.lit(None).cast("string").alias("text") if f in numeric else F.col(f).cast("string").alias("text"),
                F.col(f).cast("double").alias("number") if f in numeric else F.lit(None).cast("double").alias("number"),
            )
            for f in fields
        ]
    )
    counts = labelled.select(F.inline(entries), F.col(label).alias("label")).groupBy("field", "text", "number").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("good"),
        F.count("*").alias("n"),
    )
    path = new_run_dir(labelled.sparkSession, "field-counts")
    counts.write.parquet(path)
    counts = labelled.sparkSession.read.parquet(path)

    numbers = sums_before(counts.where("number IS NOT NULL"), "field", "number", ["n"])
    given = numbers.groupBy("field").agg(F.sum("n").alias("given"))
    binned = numbers.join(given, "field").select(
        "field", F.expr(f"cast({BINS} * n_before div given AS string)").alias("part"), "bad", "good"
    )
    other = counts.where("number IS NULL").select("field", F.col("text").alias("part"), "bad", "good")
    groups = binned.union(other).groupBy("field", "part").agg(
        (F.sum("bad") + 0.5).alias("bad"), (F.sum("good") + 0.5).alias("good")
    )
    totals = groups.groupBy("field").agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    p, q = F.col("bad") / F.col("all_bad"), F.col("good") / F.col("all_good")
    return groups.join(totals, "field").groupBy("field").agg(
        F.count("*").alias("n_groups"), F.sum((p - q) * F.log(p / q)).alias("information_value")
    )
