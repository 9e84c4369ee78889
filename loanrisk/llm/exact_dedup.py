"""Exact duplicates by content sort.

Rows are dealt to tasks by ranges of their content, with splitters that Spark
samples, and each task sorts its range externally.  Equal texts then lie next
to each other and a comparison of neighbours finds where each run begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A text held by more than one row in HOT_SHARE is sorted in pieces.
HOT_SHARE = 1000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def mark_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Find rows whose texts are equal after lower-casing A-Z.

    Returns one row per input row: `row` (a struct of the columns named in
    `carry`, by default all, so that their names can't clash), `id`, `keep_id` (the largest id among equal
    texts), `group_size`, `kept` and `text_sha256` (lower-case hex of the
    normalised text).  Exactly one row of a group is kept, also when ids
    repeat.  Null texts equal empty ones.  Rows with a null id lose against
    all others.

    A text that many rows share would fill one task.  Such texts, at most
    HOT_SHARE of them by definition, are found by counting 64-bit hashes,
    sorted in pieces, and their pieces merged.
    """
    carry = docs.columns if carry is None else carry
    others = [docs[f"`{c}`"] for c in carry if c != text_column]
    keyed = docs.select(
        (F.struct(*others) if others else F.struct(F.lit(None).alias("none"))).alias("others"),
        docs[f"`{text_column}`"].alias("text"),
        docs[f"`{id_column}`"].alias("id"),
        F.xxhash64(lower_ascii(docs[f"`{text_column}`"])).alias("hash"),
        F.substring(lower_ascii(docs[f"`{text_column}`"]), 1, 16).alias("head"),
    )
    counts = keyed.groupBy("hash").agg(F.count("*").alias("rows"))
    counts = store(counts.filter("rows > 1"), "exact-dedup")
    limit = max(1, docs.count() // HOT_SHARE)
    hot = counts.filter(F.col("rows") > limit).select("hash", (F.col("rows") / limit).cast("int").alias("pieces"))
    keyed = keyed.join(F.broadcast(hot), "hash", "left").withColumn(
        "piece", F.when(F.col("pieces").isNull(), -1).otherwise(F.pmod(F.xxhash64("id"), "pieces").cast("int"))
    )

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ["head", "hash", "piece"]
    ranged = keyed.select("others", "text", "id", *ranges).repartitionByRange(partitions, *ranges)
    content = ranged.withColumn("content", lower_ascii(F.col("text")))
    row = [F.col("text" if c == text_column else f"others.`{c}`").alias(c) for c in carry]
    equal = Window.partitionBy(*ranges, "content")
    newest_first = equal.orderBy(F.desc_nulls_last("id"))
    runs = content.select(
        F.struct(*row).alias("row"),
        "id",
        F.first("id").over(newest_first).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"),
        (F.row_number().over(newest_first) == 1).alias("kept"),
        F.sha2("content", 256).alias("text_sha256"),
        (F.col("piece") >= 0).alias("in_pieces"),
    )
    if hot.isEmpty():
        return runs.drop("in_pieces")
    return _merge_pieces(store(runs, "exact-dedup"))


def _merge_pieces(runs: DataFrame) -> DataFrame:
    """Give the pieces of a split text their common survivor and size.

    Only the first row of each piece takes part: at most HOT_SHARE texts of
    HOT_SHARE pieces over all, and no more than twice HOT_SHARE pieces.
    """
    heads = runs.filter("in_pieces and kept")
    whole = heads.groupBy(F.col("text_sha256").alias("text")).agg(
        F.max("id").alias("whole_keep_id"), F.sum("group_size").alias("whole_size")
    )
    merged = runs.join(F.broadcast(whole), F.col("in_pieces") & (F.col("text_sha256") == F.col("text")), "left")
    return merged.select(
        "row",
        "id",
        F.coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("whole_size").isNull() | F.col("id").eqNullSafe(F.col("whole_keep_id")))).alias("kept"),
        "text_sha256",
    )
