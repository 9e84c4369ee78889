"""Prepare a training corpus: from raw documents to a weighted mix of sources.

Each stage takes what the one before it kept.  All but the last return the
columns of `documents`; the last returns one row for each time the mix reads a
document, with its place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontaminate import find_benchmark_text
from loanrisk.llm.exact_dedup import mark_copies
from loanrisk.llm.language import UNKNOWN, identify_language, learn_languages
from loanrisk.llm.mixing import mix
from loanrisk.llm.near_dedup import near_duplicates
from loanrisk.llm.storage import store

# A text whose best two languages differ by less has no clear language.
LEAST_MARGIN = 0.001


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages."""
    found = identify_language(F.col("text"), learn_languages(docs))
    marked = docs.select(F.struct("*").alias("row"), found.alias("found"))
    clear = (F.col("found.language") != UNKNOWN) & (F.col("found.margin") >= LEAST_MARGIN)
    return marked.filter(clear).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents equal but for the case of A-Z, keep the one with the largest id."""
    return mark_copies(docs).filter("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates(docs).filter("not kept").select(F.col("id").alias("doc_id")).distinct()
    # Stored, the ids have a known size: while they are few, Spark sends them to the texts.
    dropped = store(dropped, "pipeline-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    marked = docs.select(F.struct("*").alias("row"), find_benchmark_text(F.col("text"), benchmark).alias("found"))
    return marked.filter(F.size("found.spans") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read each source as often as its weight asks.

    Adds `reading` (1 for the first time a document is read) and `finish`, by
    which the first readings are ordered in the mix.  They replace columns of
    `docs` that have these names.
    """
    taken = mix(docs).filter("repeats > 0").select("id", "digest", "repeats", "finish").dropDuplicates(["id", "digest"])
    taken = store(taken, "pipeline-taken")
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("digest"))
    readings = F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("reading")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("finish", "reading")]
    return docs.select(F.struct("*").alias("row")).join(taken, same).select(*kept, "finish", readings)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
