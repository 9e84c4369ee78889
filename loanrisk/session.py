"""Session settings and the shared folder jobs write their tables under."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and re-plans joins at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Monthly records that one task sorts in about 80 MB, and the most that one should
# get (1.7 million took 370 MB).
EASY_ROWS_PER_TASK = 250_000
ROWS_PER_TASK = 2_000_000


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with `total_cores` executor cores.

    The initial shuffle partition count is generous (three per core) and
    adaptive execution merges them towards 256 MB each after the fact, so a
    shuffle neither spills from oversized partitions nor drowns in tiny
    ones.  Streaming state is kept in RocksDB so per-loan state can exceed
    executor memory.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def configure(builder: SparkSession.Builder, total_cores: int) -> SparkSession.Builder:
    """Apply `cluster_conf(total_cores)` to a session builder."""
    for key, value in cluster_conf(total_cores).items():
        builder = builder.config(key, value)
    return builder


def deal(df: DataFrame, *keys: str, by_range: bool = False) -> DataFrame:
    """The rows dealt by `keys`, so that a task neither sorts nor buffers many of them.

    The number of partitions is given, as adaptive execution would merge them up to a
    size in compressed bytes, whatever they take in memory.  Only a table that fits one
    task is left to it.  Up to `spark.shuffle.sort.bypassMergeThreshold` partitions, rows
    go straight to their files.  With more, each task buffers all that it reads, so there
    are more only where a task would otherwise get over `ROWS_PER_TASK` rows.
    """
    repartition = df.repartitionByRange if by_range else df.repartition
    unbuffered = int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    rows = df.count()
    parts = max(min(-(-rows // EASY_ROWS_PER_TASK), unbuffered), -(-rows // ROWS_PER_TASK))
    return repartition(parts, *keys) if parts > 1 else repartition(*keys)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs that store tables or cut lineage write below it, so the folder must
    be on a filesystem every executor can reach.
    """
    value = None
    try:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not value:
            value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return str(value).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/loanrisk/{job}/{uuid.uuid4().hex}"
