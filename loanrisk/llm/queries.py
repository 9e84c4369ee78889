"""Corpus queries over a folder of Parquet tables.

Each is a function of `(spark, tables_dir)` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontaminate import covered_words, find_benchmark_text
from loanrisk.llm.exact_dedup import mark_copies
from loanrisk.llm.folds import fold
from loanrisk.llm.language import identify_language, learn_languages
from loanrisk.llm.language_model import score_texts
from loanrisk.llm.mixing import mix
from loanrisk.llm.near_dedup import near_duplicates
from loanrisk.llm.personal_data import KINDS, describe_spans, find_personal_data
from loanrisk.llm.quality import learn_quality, quality_score
from loanrisk.llm.repeated_text import remove_repeated_text
from loanrisk.llm.shingle_join import similar_sets
from loanrisk.llm.spelling import spelling_variants
from loanrisk.llm.url_filter import Rule, judge_urls, url_host
from loanrisk.llm.whitening import whiten

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
# Hosts with one of these in their name are listed as unwanted.
UNWANTED_HOST_TERMS = ["ads-", "adult-", "bets", "casino", "pills", "spam"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the copy that stays among texts equal after lower-casing A-Z."""
    docs = _table(spark, tables_dir, "documents")
    copies = mark_copies(docs, carry=["doc_id"])
    return copies.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words the weighted mix of sources takes."""
    mixed = mix(_table(spark, tables_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "finish")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the rule that its URL falls under and whether it may be crawled."""
    pages = _table(spark, tables_dir, "pages")
    host = url_host(F.col("url"))
    unwanted = pages.select(host.alias("host")).filter(host.rlike("|".join(UNWANTED_HOST_TERMS)))
    verdicts = judge_urls(pages, URL_RULES, unwanted)
    return verdicts.withColumnRenamed("id", "page_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language by compression, learned from four of five folds."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_languages(docs.filter(fold(F.col("doc_id")) != 0))
    found = docs.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), identify_language(F.col("text"), model).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.margin").alias("score")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words that repeat ten or more consecutive benchmark words."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select(
        "doc_id", find_benchmark_text(F.col("text"), _table(spark, tables_dir, "benchmark")).alias("found")
    )
    hit = covered_words(F.col("found.spans"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.col("found.longest").alias("longest_match"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group of near duplicates and whether it stays."""
    return near_duplicates(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is good text, learned from four of five folds."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.filter(fold(F.col("doc_id")) != 0))
    scored = docs.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), quality_score(F.col("text"), model, spark).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts and places of e-mail, IP, card and phone numbers."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [
        F.size(F.filter("plain", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(KINDS)
    ]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(describe_spans(F.col("plain")), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats earlier text, and a digest of the rest."""
    left = remove_repeated_text(_table(spark, tables_dir, "documents"))
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability under a language model of four of five folds."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_texts(docs, docs.filter(fold(F.col("doc_id")) != 1))
    return scored.select(
        F.col("id").alias("doc_id"),
        (fold(F.col("id")) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and component: its place along the four strongest directions."""
    return whiten(_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the group of texts that it shares 80 percent of its shingles with."""
    return similar_sets(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def word_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frequent word: the more common spelling that it should take, if any."""
    return spelling_variants(_table(spark, tables_dir, "documents"))
