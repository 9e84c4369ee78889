"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued.  A document's virtual finish
time is the number of its source's words up to and including it, divided by
the source's target.  Sorting all documents by that time interleaves the
sources in proportion to their targets, and the mix ends where the budget does.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# Queue positions are summed in this many slots per source before rows are ranked.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of words between whitespace characters; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: list[tuple[str | None, int]], weights=WEIGHTS, budget_share=BUDGET_SHARE, max_repeats=MAX_REPEATS
) -> list[tuple[str | None, int, float]]:
    """(source, size, target) for each source.

    Sources in code-point order, null last, take the weights in turn.  A
    target never exceeds `max_repeats` times its source; what it leaves goes to
    the others by weight, until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(ordered)}
    left = budget_share * sum(n for _, n in ordered)
    open_sources, targets = dict(ordered), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s, n in open_sources.items() if left * weight[s] / total >= max_repeats * n]
        if not full:
            targets |= {s: left * weight[s] / total for s in open_sources}
            break
        for s in full:
            targets[s] = float(max_repeats * open_sources.pop(s))
        left = budget_share * sum(n for _, n in ordered) - sum(targets.values())
    return [(s, n, targets[s]) for s, n in ordered]


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: `id`, `digest` (a hash of the text), `source`, `size` (words),
    `source_size`, `target` (words the mix wants of the source), `repeats` (0 to
    `max_repeats`), `taken` (`size * repeats`) and `finish` (virtual time of the
    first reading).  The order is fixed by a hash of the id, so reruns agree.
    Null texts have size 0.  An empty table gives an empty result.  One total
    per source reaches the driver.
    """
    spark = docs.sparkSession
    rows = store(
        docs.select(
            docs[f"`{id_column}`"].alias("id"),
            docs[f"`{source_column}`"].cast("string").alias("source"),
            word_count(docs[f"`{text_column}`"]).alias("size"),
            F.xxhash64(docs[f"`{id_column}`"].cast("string"), F.lit("mix")).alias("place"),
            F.xxhash64(docs[f"`{text_column}`"]).alias("digest"),
        ),
        "mixing",
    ).withColumn("slot", F.pmod(F.shiftright("place", 20), F.lit(SLOTS)).cast("int"))

    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(
        Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    slots = slots.select("source", "slot", F.coalesce(before, F.lit(0)).alias("earlier"))
    sizes = [(r["source"], r["words"]) for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    # From an Arrow table, Spark makes the rows without Python workers.
    names, source_sizes, wanted = zip(*source_targets(sizes, weights, budget_share, max_repeats), strict=True) if sizes else ((),) * 3
    targets = spark.createDataFrame(
        pa.table(
            {
                "source": pa.array(names, pa.string()),
                "source_size": pa.array(source_sizes, pa.int64()),
                "target": pa.array(wanted, pa.float64()),
            }
        )
    )
    starts = slots.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    starts = starts.select("s.source", "slot", "earlier", "source_size", "target")
    in_slot = Window.partitionBy("r.source", "r.slot").orderBy("place", "id", "size")
    queue = (
        rows.alias("r")
        .join(starts.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.slot") == F.col("s.slot")))
        .select(
            "id",
            "r.source",
            "size",
            "place",
            "digest",
            "source_size",
            "target",
            (F.col("earlier") + F.sum("size").over(in_slot.rowsBetween(Window.unboundedPreceding, 0))).alias("upto"),
        )
    )
    queue = store(queue, "mixing")
    budget = int(budget_share * sum(n for _, n in sizes))
    last = _last_taken(queue, budget, max_repeats)
    taken_in = [_order(r) <= last if last is not None else F.lit(False) for r in range(max_repeats)]
    repeats = sum((F.when(t, 1).otherwise(0) for t in taken_in), F.lit(0))
    return queue.select(
        "id",
        "digest",
        "source",
        "size",
        "source_size",
        "target",
        repeats.cast("int").alias("repeats"),
        (F.col("size") * repeats).cast("long").alias("taken"),
        _finish(0).alias("finish"),
    )


def _finish(repeat: int) -> Column:
    """Virtual finish time of a document's reading number `repeat`; 0 for an empty source."""
    words = F.col("source_size") * repeat + F.col("upto")
    return F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(0.0))


def _order(repeat: int) -> Column:
    return F.struct(_finish(repeat).alias("finish"), F.col("place").alias("place"), F.lit(repeat).alias("repeat"))


def _last_taken(queue: DataFrame, budget: int, max_repeats: int) -> Column | None:
    """Sort all readings by finish time and return the last one within the budget.

    The sorted ranges are stored with their numbers.  Sums of whole ranges tell
    in which one the budget ends, and only that range is summed row by row.
    """
    readings = queue.select("size", F.explode(F.array(*[_order(r) for r in range(max_repeats)])).alias("at"))
    readings = readings.select("size", "at.*").filter("size > 0")
    partitions = int(queue.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = readings.repartitionByRange(partitions, "finish", "place", "repeat").withColumn(
        "range", F.spark_partition_id()
    )
    ranged = store(ranged, "mixing")
    sums = ranged.groupBy("range").agg(F.sum("size").alias("words")).orderBy("range").collect()
    left, end = budget, None
    for r in sums:
        end = r["range"]
        if r["words"] > left:
            break
        left -= r["words"]
    else:
        left = None
    if end is None:
        return None
    within = ranged.filter(F.col("range") == end)
    if left is not None:
        upto = F.sum("size").over(Window.partitionBy("range").orderBy("finish", "place", "repeat"))
        within = within.withColumn("upto", upto).filter(F.col("upto") <= left)
        if within.isEmpty():
            within = ranged.filter(F.col("range") < end)
    found = within.agg(F.max(F.struct("finish", "place", "repeat")).alias("at")).first()["at"]
    if found is None:
        return None
    return F.struct(
        F.lit(found["finish"]).alias("finish"), F.lit(found["place"]).alias("place"), F.lit(found["repeat"]).alias("repeat")
    )
