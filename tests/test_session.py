"""Session settings and the shared folder."""

from __future__ import annotations

from loanrisk.session import cluster_conf, new_run_dir, shared_dir


def test_cluster_conf_scales_with_cores():
    small, large = cluster_conf(8), cluster_conf(8000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "24000"
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert "RocksDB" in large["spark.sql.streaming.stateStore.providerClass"]


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(f"{root}/loanrisk/job/") and a != b
