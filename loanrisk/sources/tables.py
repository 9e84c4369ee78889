"""Parquet tables: scans, sinks and versioned tables for merges.

Every sink replaces what was at its target.  A versioned table keeps each
committed state in its own folder plus a small commit log, so a merge can
read the current state while it writes the next one, and a failed write
never becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loanrisk.layout import FEATURE_NAMES, FEATURE_POSITIONS, LOAN_KEY


_COMMITS = "version int, source string, removed boolean"
_HOLDS = "version int, reader string, change int"


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a multi-file Parquet dataset (a folder, a file or a list of them)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def by_position(df: DataFrame, fields: list[tuple[str, T.DataType]], min_fields: int | None = None) -> DataFrame:
    """Name and type the columns of a table stored in file order by a
    declared positional layout: column `p` becomes field `p`.

    Extra trailing columns are dropped; a table narrower than `min_fields`
    (default: the whole layout) is rejected.
    """
    need = len(fields) if min_fields is None else min_fields
    if len(df.columns) < need:
        raise ValueError(f"expected at least {need} columns in file order, found {len(df.columns)}")
    return df.select(
        *[F.col(f"`{c}`").cast(t).alias(name) for c, (name, t) in zip(df.columns, fields)]
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write `df` as Parquet at `path`; by default replacing earlier output."""
    df.write.mode(mode).parquet(path)
    return path


def sink_features(features: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Store the feature table under business column names, with no index column."""
    return write_table(features.select(*FEATURE_NAMES), path, mode)


def sink_labels(labels: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Store one label per loan, replacing earlier labels at the target."""
    return write_table(labels.select(LOAN_KEY, F.col("label").cast("int")), path, mode)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read stored features back under business names.

    Tables stored with positional column names (`'0'`, `'4'`, ... `'28'`) are
    renamed; any column outside the twelve known ones, such as an index written
    by another tool, is dropped so it can never become a predictor.
    """
    df = scan_parquet(spark, path)
    return rename_features(df) if str(FEATURE_POSITIONS[0]) in df.columns else df.select(
        *FEATURE_NAMES
    )


def rename_features(df: DataFrame) -> DataFrame:
    """Map the twelve positional feature names to business names, in order."""
    return df.select(
        *[F.col(f"`{p}`").alias(name) for p, name in zip(FEATURE_POSITIONS, FEATURE_NAMES)]
    )


class VersionedTable:
    """A table stored as numbered snapshots with a commit log.

    `commit` writes the next snapshot, then appends its number to the log;
    readers only see committed snapshots.  An interrupted commit leaves an
    unlogged folder that the next commit overwrites.

    `expire` removes old snapshots.  A reader that needs one for longer names itself with
    `hold` until it calls `release`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self.holds_path = f"{self.root}/_holds"
        self._written: set[int] = set()

    def _snapshot_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def _read_log(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def _append(self, path: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def _log(self) -> DataFrame | None:
        """One row per snapshot: its `source`, and whether it has been removed."""
        log = self._read_log(self.log_path, _COMMITS)
        if log is None:
            return None
        return log.groupBy("version").agg(
            F.min("source").alias("source"), F.max(F.coalesce("removed", F.lit(False))).alias("removed")
        )

    def latest_version(self) -> int | None:
        log = self._log()
        return None if log is None else log.agg(F.max("version")).first()[0]

    def version_of(self, source: str) -> int | None:
        """The version committed with this `source`, removed ones included; None if there is none."""
        log = self._log()
        return None if log is None else log.where(F.col("source") == source).agg(F.min("version")).first()[0]

    def versions(self) -> dict[int, str | None]:
        """The versions that can be read, oldest first, with their sources."""
        log = self._log()
        rows = [] if log is None else log.where(~F.col("removed")).orderBy("version").collect()
        return {r["version"]: r["source"] for r in rows}

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or latest committed snapshot; None before the first commit.

        Raises `KeyError` for a version that was removed or never committed.
        """
        if version is None:
            version = self.latest_version()
            return None if version is None else self.spark.read.parquet(self._snapshot_path(version))
        if version not in self.versions():
            raise KeyError(f"version {version} of {self.root} can't be read")
        return self.spark.read.parquet(self._snapshot_path(version))

    def commit(self, df: DataFrame, source: str | None = None) -> int:
        """Store `df` as the next snapshot and make it current.

        `source` names what the snapshot added, for `version_of`.
        """
        current = self.latest_version()
        version = 0 if current is None else current + 1
        self._written.add(version)
        df.write.mode("overwrite").parquet(self._snapshot_path(version))
        self._append(self.log_path, [(version, source, False)], _COMMITS)
        return version

    def hold(self, version: int, reader: str) -> None:
        """Keep `version` from being removed while `reader` uses it."""
        self._append(self.holds_path, [(version, reader, 1)], _HOLDS)
        # The other way round, the version might go between the look and the note.
        if version not in self.versions():
            self.release(version, reader)
            raise KeyError(f"version {version} of {self.root} can't be read")

    def release(self, version: int, reader: str) -> None:
        self._append(self.holds_path, [(version, reader, -1)], _HOLDS)

    def held_versions(self) -> set[int]:
        holds = self._read_log(self.holds_path, _HOLDS)
        if holds is None:
            return set()
        open_holds = holds.groupBy("version", "reader").agg(F.sum("change").alias("open")).where("open > 0")
        return {r["version"] for r in open_holds.select("version").distinct().collect()}

    def expire(self, keep_latest: int = 3) -> list[str]:
        """Remove all but the latest versions and those held by a reader.

        Versions are first noted as removed, so that no reader starts on one, and then
        deleted.  A removal that stopped half-way is finished by the next call.  Only
        folders that this object wrote are deleted.  Those of earlier runs are
        returned, for whoever manages the storage.
        """
        if keep_latest < 1:
            raise ValueError("the current version has to stay")
        old = [v for v in list(self.versions())[:-keep_latest] if v not in self.held_versions()]
        if old:
            self._append(self.log_path, [(v, None, True) for v in old], _COMMITS)
        log = self._log()
        removed = [] if log is None else [r["version"] for r in log.where("removed").orderBy("version").collect()]
        held = self.held_versions()
        left = []
        for version in removed:
            path = self._snapshot_path(version)
            if version in held or not self._exists(path):
                continue
            if version in self._written:
                self._delete_snapshot(version)
            else:
                left.append(path)
        return left

    def _file_system(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def _exists(self, path: str) -> bool:
        files, target = self._file_system(path)
        return files.exists(target)

    def _delete_snapshot(self, version: int) -> None:
        files, target = self._file_system(self._snapshot_path(version))
        files.delete(target, True)
