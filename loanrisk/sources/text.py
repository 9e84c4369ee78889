"""Readers for headerless, pipe-delimited loan files.

Lines are read as text and split on `|` inside the JVM, so every field keeps
its exact characters (one space stays one space, `'03'` stays `'03'`), an
empty field becomes NULL, and the number of fields of every line is known.
Nothing is trimmed and nothing is quoted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.layout import (
    LOAN_KEY,
    ORIGINATION_FIELDS,
    ORIGINATION_MIN_FIELDS,
    PERFORMANCE_FIELDS,
    PERFORMANCE_MIN_FIELDS,
    RECEIVED_AT_FORMAT,
)

_FIELDS = "_fields"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line, with the raw `line` and its `fields` split on `|`."""
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.text(paths)
        .select(F.col("value").alias("line"))
        .withColumn(_FIELDS, F.split(F.col("line"), r"\|", -1))
    )


def _field(i: int) -> Column:
    """Field `i` as text; NULL when empty or when the line is too short."""
    return F.nullif(F.get(F.col(_FIELDS), i), F.lit(""))


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Parse field text into `dtype`; unparseable numbers give NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(text, F.lit(RECEIVED_AT_FORMAT))
    if isinstance(dtype, T.TimestampNTZType):
        # Wall-clock time has no zone; going through the session's would shift hours it skips.
        return text.try_cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Whole numbers may be written as 700.0; a real fraction does not parse.
        number = text.try_cast("decimal(38,9)")
        return F.when(number == F.floor(number), number.try_cast(dtype))
    return text.try_cast(dtype)


def scan_performance(
    spark: SparkSession, path: str | list[str], width: int = len(PERFORMANCE_FIELDS)
) -> DataFrame:
    """Monthly performance text with every field a string named `_c0` ... by position.

    Short lines are padded with NULL and fields beyond `width` are dropped.
    """
    lines = read_lines(spark, path)
    return lines.select(*[_field(i).alias(f"_c{i}") for i in range(width)])


def scan_origination(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Origination text typed by field position into the origination schema.

    Text fields, the super conforming flag and program indicator included,
    stay text even when they look numeric.
    """
    lines = read_lines(spark, path)
    return lines.select(
        *[_typed(_field(i), t).alias(name) for i, (name, t) in enumerate(ORIGINATION_FIELDS)]
    )


@dataclass
class Ingested:
    """An ingest run's output: one dataset partitioned by `outcome`."""

    path: str
    names: list[str]

    def records(self, spark: SparkSession) -> DataFrame:
        """Typed records of well-formed lines."""
        return (
            spark.read.parquet(self.path)
            .where(F.col("outcome") == "valid")
            .select(*self.names)
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Malformed lines as read, with their field count and the reason."""
        return (
            spark.read.parquet(self.path)
            .where(F.col("outcome") == "quarantined")
            .select("line", "n_fields", "reason")
        )


def parse_with_checks(
    lines: DataFrame,
    fields: list[tuple[str, T.DataType]],
    min_fields: int,
    used: Collection[str] | None = None,
) -> DataFrame:
    """Typed records plus a `reason` for lines to quarantine.

    A line is quarantined when it has fewer than `min_fields` fields or when a
    non-empty numeric or timestamp field does not parse.  With `used`, only the
    fields named there are typed and judged, and a line must also have a loan key.
    """
    n_fields = F.size(F.col(_FIELDS))
    placed = [(i, name, t) for i, (name, t) in enumerate(fields) if used is None or name in used]
    # Texts, values and checks come one after the other.  Within one step, Spark would
    # parse a value again wherever an expression mentions it.
    texts = lines.select("*", *[_field(i).alias(f"_text{i}") for i, _, _ in placed])
    values = texts.select("*", *[_typed(F.col(f"_text{i}"), t).alias(name) for i, name, t in placed])
    bad_parse = [
        F.when(F.col(f"_text{i}").isNotNull() & F.col(name).isNull(), F.lit(name))
        for i, name, t in placed
        if not isinstance(t, T.StringType)
    ]
    unparseable = F.nullif(F.concat_ws(",", *bad_parse), F.lit(""))
    reason = F.when(
        n_fields < min_fields, F.concat(F.lit("too_few_fields:"), n_fields.cast("string"))
    ).when(unparseable.isNotNull(), F.concat(F.lit("unparseable:"), unparseable))
    if used is not None:
        key = [name for name, _ in fields].index(LOAN_KEY)
        reason = F.coalesce(reason, F.when(_field(key).isNull(), F.lit("no_loan_key")))
    names = [name for _, name, _ in placed]
    return values.select(*names, "line", n_fields.alias("n_fields"), reason.alias("reason"))


def _ingest(
    spark: SparkSession,
    path: str | list[str],
    out_dir: str,
    fields: list[tuple[str, T.DataType]],
    min_fields: int,
    used: Collection[str] | None,
) -> Ingested:
    parsed = parse_with_checks(read_lines(spark, path), fields, min_fields, used)
    names = [n for n, _ in fields if used is None or n in used]
    bad = F.col("reason").isNotNull()
    # One pass over the text: both outcomes land in one dataset, split by a
    # partition column, so the input is read once and readers prune by outcome.
    (
        parsed.select(
            *names,
            F.when(bad, F.col("line")).alias("line"),
            F.when(bad, F.col("n_fields")).alias("n_fields"),
            F.col("reason"),
            F.when(bad, F.lit("quarantined")).otherwise(F.lit("valid")).alias("outcome"),
        )
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(out_dir)
    )
    return Ingested(out_dir, names)


def ingest_origination_files(
    spark: SparkSession, path: str | list[str], out_dir: str, used: Collection[str] | None = None
) -> Ingested:
    """Type origination lines by field position and store them under `out_dir`.

    Lines with fewer than 29 fields, or with a number that does not parse, go
    to the quarantine table with the reason; the rest go to the records table.
    With `used`, for instance `FEATURE_FIELDS`, only those fields are stored, and
    whatever the others hold costs no line.
    """
    return _ingest(spark, path, out_dir, ORIGINATION_FIELDS, ORIGINATION_MIN_FIELDS, used)


def ingest_performance_files(
    spark: SparkSession, path: str | list[str], out_dir: str, used: Collection[str] | None = None
) -> Ingested:
    """Type monthly performance lines by field position and store them.

    Codes stay exact text.  Lines with fewer than 9 fields, or with a number
    or timestamp that does not parse, are quarantined with the reason.  `used`
    works as for origination files, for instance with `LABEL_FIELDS`.
    """
    return _ingest(spark, path, out_dir, PERFORMANCE_FIELDS, PERFORMANCE_MIN_FIELDS, used)
