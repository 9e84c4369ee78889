"""Structured Streaming jobs over arriving performance and origination files.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
with the first unprocessed file and never counts or emits a record twice.
No record is dropped for arriving late: the aggregations are keyed by loan
or reporting month, not by event-time windows, so no watermark is needed
and late records simply update the key they belong to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loanrisk.functions.codes import label_from_counts, monthly_default_flag
from loanrisk.functions.features import is_valid_loan
from loanrisk.functions.scoring import predicted_class, probability
from loanrisk.layout import LABEL_FIELDS, LOAN_KEY, ORIGINATION_SCHEMA, PERFORMANCE_SCHEMA
from loanrisk.operators.scorecards import Scorecard
from loanrisk.plans.features import derive_features, encode_features
from loanrisk.streaming.changelog import ChangelogWriter, compact, read_current

PERIOD = "monthly_reporting_period"


@dataclass
class StreamLocations:
    """Folders of one streaming job: its input, its output and its checkpoint."""

    source: str
    output: str
    checkpoint: str


def read_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in `source`, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_streaming_labels(
    spark: SparkSession,
    where: StreamLocations,
    max_files_per_trigger: int | None = None,
    compact_after: bool = True,
) -> None:
    """Process every available performance file into the labels changelog.

    The running per-loan counts live in the stream's state store; each
    micro-batch writes the loans it touched, with their new counts and label.
    Partial aggregation inside the micro-batch collapses a loan's many
    re-sent records before they reach the state store.
    """
    records = read_stream(spark, where.source, PERFORMANCE_SCHEMA, max_files_per_trigger)
    counts = records.groupBy(LOAN_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(monthly_default_flag()).cast("long").alias("n_flagged"),
    )
    labelled = counts.select(
        LOAN_KEY, label_from_counts().alias("label"), "n_rows", "n_flagged"
    )
    query = (
        labelled.writeStream.outputMode("update")
        .foreachBatch(ChangelogWriter(where.output))
        .option("checkpointLocation", where.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    if compact_after:
        compact(spark, where.output, [LOAN_KEY])


def current_labels(spark: SparkSession, output: str) -> DataFrame:
    """The labels table as of the last processed micro-batch."""
    return read_current(
        spark,
        output,
        [LOAN_KEY],
        f"{LOAN_KEY} string, label int, n_rows bigint, n_flagged bigint",
    )


@dataclass
class PeriodCountsWriter:
    """`foreachBatch` callback storing one micro-batch's counts per month and loan.

    A batch isn't compared with earlier ones, so it costs the same however long the
    stream has run.  Its counts go to a folder of their own, which a replay of the batch
    replaces.  Readers add the batches up and see each loan once per month.
    """

    root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(PERIOD, LOAN_KEY).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(monthly_default_flag()).cast("long").alias("n_flagged"),
        )
        counts.write.mode("overwrite").parquet(f"{self.root}/loan-counts/batch={batch_id}")


def run_streaming_period_counts(
    spark: SparkSession, where: StreamLocations, max_files_per_trigger: int | None = None
) -> None:
    """Running record, flag and loan counts per reporting month."""
    records = read_stream(spark, where.source, PERFORMANCE_SCHEMA, max_files_per_trigger)
    # Spark reads all columns of the stream for a batch, whatever its writer uses.
    used = records.select(PERIOD, *LABEL_FIELDS)
    query = (
        used.writeStream.foreachBatch(PeriodCountsWriter(where.output))
        .option("checkpointLocation", where.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def current_period_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per reporting month: records, flagged records and distinct loans so far."""
    schema = f"{PERIOD} int, {LOAN_KEY} string, n_rows bigint, n_flagged bigint"
    try:
        counts = spark.read.schema(schema).parquet(f"{output}/loan-counts")
    except AnalysisException:
        counts = spark.createDataFrame([], schema)
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_flagged")]
    # A small file holds many loans.  Dealt first, and by number, they fill no task's memory.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_loan = counts.repartition(shares, PERIOD, LOAN_KEY).groupBy(PERIOD, LOAN_KEY).agg(*sums)
    return per_loan.groupBy(PERIOD).agg(*sums, F.count(LOAN_KEY).alias("n_loans"))


def run_streaming_scores(
    spark: SparkSession,
    where: StreamLocations,
    vocabulary: DataFrame,
    card: Scorecard,
    max_files_per_trigger: int | None = None,
) -> None:
    """Score arriving origination records with a scorecard.

    Only records passing the range checks are scored.  Codes come from a
    vocabulary fitted beforehand: a small one is inlined into the plan, so
    each micro-batch is a plain projection, and a larger one becomes a
    broadcast stream-static join.  Rows are appended to a Parquet sink whose
    log makes the output exactly-once across restarts.
    """
    records = read_stream(spark, where.source, ORIGINATION_SCHEMA, max_files_per_trigger)
    features = encode_features(derive_features(records.where(is_valid_loan())), vocabulary)
    score = card.score()
    scored = features.select(LOAN_KEY, score.alias("score")).select(
        LOAN_KEY,
        "score",
        probability(F.col("score")).alias("probability"),
        predicted_class(F.col("score")).alias("prediction"),
    )
    query = (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("path", where.output)
        .option("checkpointLocation", where.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_sink(spark: SparkSession, output: str, columns: Sequence[str]) -> DataFrame:
    """Rows committed by a Parquet streaming sink (its log lists the files)."""
    return spark.read.parquet(output).select(*columns)
