"""Locating the input tables of a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """`<tables_dir>/<name>.parquet`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet dataset of table `name` under `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))
