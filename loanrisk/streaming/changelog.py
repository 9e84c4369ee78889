"""A changelog table fed by a streaming aggregation in update mode.

Each micro-batch's updated rows are written to `changes/batch=<id>/`,
replacing that folder if the batch is replayed after a failure, so the table
is exactly-once.  The current value of a key is its row from the greatest
batch id, found with a `max` over a struct led by the batch id: a partial
aggregate, with no window and no sort of the whole log.

`compact` folds the log into a snapshot and, once that is complete, notes its
folder in `snapshot-log`.  Readers know snapshots from that log alone, so one
that was cut off while being written is never read.  They
start from the latest snapshot and read only the batches after it, so the
cost of a read stays bounded however long the stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class ChangelogWriter:
    """`foreachBatch` callback writing one folder per micro-batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id:010d}")


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[int | None, DataFrame | None]:
    try:
        log = spark.read.schema("upto int, folder string").parquet(f"{root}/snapshot-log")
    except AnalysisException:
        return None, None
    newest = log.agg(F.max(F.struct("upto", "folder")).alias("s")).first()["s"]
    if newest is None:
        return None, None
    return newest["upto"], spark.read.parquet(f"{root}/snapshots/{newest['folder']}")


def _since_snapshot(spark: SparkSession, root: str) -> tuple[int | None, DataFrame | None, DataFrame | None]:
    """The batch up to which the newest snapshot reaches, its rows, and the changes after it."""
    upto, snapshot = _latest_snapshot(spark, root)
    try:
        changes = spark.read.parquet(f"{root}/changes")
    except AnalysisException:
        return upto, snapshot, None
    return upto, snapshot, changes if upto is None else changes.where(F.col("batch") > upto)


def _latest_rows(upto: int | None, snapshot: DataFrame | None, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last row of each key in the snapshot, if there is one, and the changes after it."""
    log = changes.withColumn("batch", F.col("batch").cast("int"))
    if snapshot is not None:
        log = snapshot.withColumn("batch", F.lit(upto)).unionByName(log)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = F.max(F.struct(F.col("batch"), *[F.col(c) for c in values])).alias("_r")
    out = log.groupBy(*keys).agg(latest)
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def read_current(
    spark: SparkSession, root: str, keys: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Latest row per key: the newest snapshot overlaid with later batches.

    A snapshot that no batch has followed is returned as it is stored.
    """
    root = root.rstrip("/")
    upto, snapshot, changes = _since_snapshot(spark, root)
    if snapshot is not None and (changes is None or changes.isEmpty()):
        return snapshot
    if changes is None:
        if schema is None:
            raise AnalysisException(f"no changelog at {root}")
        return spark.createDataFrame([], schema)
    return _latest_rows(upto, snapshot, changes, keys)


def compact(spark: SparkSession, root: str, keys: Sequence[str]) -> int | None:
    """Write the current state as a snapshot up to the last written batch.

    Only batches after the previous snapshot are read.  Older folders stay in
    place (readers skip them); returns the batch id the snapshot covers, or
    None when there is nothing to compact.
    """
    root = root.rstrip("/")
    upto, snapshot, changes = _since_snapshot(spark, root)
    if changes is None:
        return None
    last = changes.agg(F.max("batch")).first()[0]
    if last is None:
        return upto
    folder = uuid.uuid4().hex
    _latest_rows(upto, snapshot, changes, keys).write.parquet(f"{root}/snapshots/{folder}")
    entry = spark.createDataFrame([(int(last), folder)], "upto int, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/snapshot-log")
    return int(last)
