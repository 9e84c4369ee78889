"""Incremental label maintenance: per-delivery batches and merges.

Labels are kept with their per-loan counts (`n_rows`, `n_flagged`), which add
up across deliveries, so a new delivery is folded in by adding its counts
rather than by re-reading the history.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loanrisk.layout import FEATURE_NAMES, LOAN_KEY
from loanrisk.functions.codes import label_from_counts
from loanrisk.operators.labels import labels_from_counts, loan_flag_counts
from loanrisk.session import deal
from loanrisk.sources.tables import VersionedTable

COUNT_COLUMNS = ["n_rows", "n_flagged"]


def merge_counts(existing: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Per loan: existing counts plus the delivery's, the label they give,
    and `touched` for loans the delivery has records of.  Untouched loans keep
    their stored values.

    The delivery is reduced to per-loan counts before the full outer join, so
    each side reaches the join as one row per loan.
    """
    delta = loan_flag_counts(delivery).select(
        LOAN_KEY, F.col("n_rows").alias("d_rows"), F.col("n_flagged").alias("d_flagged")
    )
    if existing is None:
        merged = delta.select(
            LOAN_KEY,
            F.col("d_rows").alias("n_rows"),
            F.col("d_flagged").alias("n_flagged"),
            F.lit(True).alias("touched"),
        )
    else:
        old = existing.select(LOAN_KEY, *COUNT_COLUMNS)
        joined = old.join(delta, LOAN_KEY, "full_outer")
        merged = joined.select(
            LOAN_KEY,
            (F.coalesce("n_rows", F.lit(0)) + F.coalesce("d_rows", F.lit(0))).alias("n_rows"),
            (F.coalesce("n_flagged", F.lit(0)) + F.coalesce("d_flagged", F.lit(0))).alias("n_flagged"),
            F.col("d_rows").isNotNull().alias("touched"),
        )
    return merged.withColumn("label", label_from_counts())


def upsert_labels(table: VersionedTable, delivery: DataFrame, delivery_id: str | None = None) -> int:
    """Merge a delivery of monthly records into a versioned labels table.

    The merged table becomes the next committed version; the previous one
    stays readable until the commit completes.  The version is stored with
    `delivery_id`, so merging the same delivery again, for instance when a job
    is retried, changes nothing.  Returns the version that holds the delivery.
    """
    merged_before = table.version_of(delivery_id) if delivery_id is not None else None
    if merged_before is not None:
        return merged_before
    merged = merge_counts(table.read(), delivery).select(
        LOAN_KEY, "label", "n_rows", "n_flagged", "touched"
    )
    return table.commit(merged, delivery_id)


def upsert_features(
    table: VersionedTable,
    delivery_features: DataFrame,
    delivered_keys: DataFrame | None = None,
) -> int:
    """Merge new feature rows by loan key: every earlier row of a re-delivered
    loan is replaced by the delivery's rows; other loans keep their rows.

    `delivered_keys` lists every loan the delivery carries, valid or not, so
    a loan whose corrected record now fails validation loses its old rows
    too; by default the keys of `delivery_features` are used.  A left
    anti-join drops the replaced loans, then the delivery is appended.
    """
    delivery = delivery_features.select(*FEATURE_NAMES)
    keys = (delivered_keys if delivered_keys is not None else delivery).select(LOAN_KEY)
    existing = table.read()
    if existing is None:
        merged = delivery
    else:
        kept = existing.join(keys.distinct(), LOAN_KEY, "left_anti").select(*FEATURE_NAMES)
        merged = kept.unionByName(delivery)
    return table.commit(merged)


@dataclass
class IncrementalLabels:
    """Labels built one delivery file at a time, resumable after a stop.

    Each file is its own batch: its per-loan counts are written to its folder
    under `counts/`, and only then is the file noted in `committed_files`.  A
    file that is not noted there does not count, so a write interrupted
    part-way is redone by the next run and no record is lost or counted twice.
    With `parallel_files` above 1, that many files are counted at once; they
    are still committed in order.  Records without a file name form a batch of
    their own, the last one.
    """

    spark: SparkSession
    root: str
    parallel_files: int = 1

    @property
    def log_path(self) -> str:
        return f"{self.root}/committed_files"

    def _folder(self, name: str | None) -> str:
        return f"{self.root}/counts/{_escape(name)}"

    @staticmethod
    def file_names(deliveries: DataFrame, file_column: str = "source_file") -> list[str | None]:
        """Delivery file names in ascending order; None, if any, comes last."""
        rows = deliveries.select(file_column).distinct().collect()
        return sorted((r[0] for r in rows), key=lambda n: (n is None, n or ""))

    def committed_files(self) -> set[str | None]:
        """Files whose counts are complete."""
        try:
            log = self.spark.read.schema("file string").parquet(self.log_path)
        except AnalysisException:
            return set()
        return {r[0] for r in log.collect()}

    def _commit(self, names: list[str | None]) -> None:
        files = F.explode(F.array(*[F.lit(n).cast("string") for n in names])).alias("file")
        self.spark.range(1, numPartitions=1).select(files).write.mode("append").parquet(self.log_path)

    def _count_file(self, deliveries: DataFrame, file_column: str, name: str | None) -> None:
        batch = deliveries.where(F.col(file_column).isNull() if name is None else F.col(file_column) == name)
        loan_flag_counts(batch).select(LOAN_KEY, *COUNT_COLUMNS).write.mode("overwrite").parquet(self._folder(name))

    def run(
        self,
        deliveries: DataFrame,
        file_column: str = "source_file",
        max_files: int | None = None,
    ) -> list[str | None]:
        """Process uncommitted delivery files in ascending name order.

        `deliveries` holds the records of all files with their file name in
        `file_column`; reading it partitioned by that column lets each batch
        prune to its own file.  `max_files` bounds how many files this run
        processes.  Returns the files committed by this run.
        """
        done = self.committed_files()
        todo = [n for n in self.file_names(deliveries, file_column) if n not in done]
        if max_files is not None:
            todo = todo[:max_files]
        with ThreadPoolExecutor(max_workers=self.parallel_files) as pool:
            jobs = [pool.submit(self._count_file, deliveries, file_column, n) for n in todo]
            try:
                start = 0
                while start < len(todo):
                    jobs[start].result()
                    # Files that finished meanwhile share one entry in the log.
                    end = start + 1
                    while end < len(todo) and jobs[end].done() and jobs[end].exception() is None:
                        end += 1
                    self._commit(todo[start:end])
                    start = end
            except BaseException:
                pool.shutdown(wait=False, cancel_futures=True)
                raise
        return todo

    def labels(self) -> DataFrame:
        """Labels from the counts of all committed files.

        The counts are dealt by loan before they are added up, so a task keeps
        sums for its share of the loans only, not for all loans in what it reads.
        """
        committed = self.committed_files()
        if not committed:
            return self.spark.createDataFrame(
                [], f"{LOAN_KEY} string, label int, n_rows bigint, n_flagged bigint"
            )
        schema = f"{LOAN_KEY} string, n_rows bigint, n_flagged bigint"
        by_file = self.spark.read.schema(schema).parquet(*[self._folder(n) for n in committed])
        counts = deal(by_file, LOAN_KEY).groupBy(LOAN_KEY).agg(
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.sum("n_flagged").cast("long").alias("n_flagged"),
        )
        return labels_from_counts(counts)

    def write_labels(self) -> DataFrame:
        """Store the labels of all committed files; returns the stored labels."""
        self.labels().write.mode("overwrite").parquet(f"{self.root}/labels")
        return self.spark.read.parquet(f"{self.root}/labels")


def _escape(name: str | None) -> str:
    """A file name made safe as a single path segment; a digest of the
    original name keeps distinct names apart."""
    if name is None:
        return "unnamed"
    safe = "".join(c if c.isalnum() or c in ".-" else "-" for c in name)
    return f"file-{safe}-{hashlib.sha1(name.encode()).hexdigest()[:10]}"
