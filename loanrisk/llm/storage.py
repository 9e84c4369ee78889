"""Intermediate tables, kept in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanrisk.session import new_run_dir


def store(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once and read it back, so that later steps neither recompute it
    nor depend on the executors that made it."""
    path = new_run_dir(df.sparkSession, job)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
