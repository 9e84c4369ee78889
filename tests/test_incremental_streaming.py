"""Incremental labels, merges and streaming jobs, checked against a
brute-force recount of the same records."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from loanrisk.layout import FEATURE_NAMES, LABEL_FIELDS, PERFORMANCE_SCHEMA
from loanrisk.operators.incremental import IncrementalLabels, upsert_features, upsert_labels
from loanrisk.sources.tables import VersionedTable
from loanrisk.streaming import jobs as streaming

NON_DEFAULT = {"XX", "0", "1", "2", "R", " "}


def _record(loan, period, status, code, file, received):
    return (loan, period, 1000.0, status, 1, 359, None, None, code, None, 5.0, 0.0, file, received)


# Made-up monthly records: a hot loan re-sent in every file, repeated rows,
# blank and NULL statuses, padded and unpadded codes, and a late record.
RECORDS = [
    _record("HOT", 201001, "0", None, "f1", datetime(2010, 2, 1)),
    _record("HOT", 201001, "0", None, "f1", datetime(2010, 2, 1)),
    _record("HOT", 201002, "3", None, "f2", datetime(2010, 3, 1)),
    _record("HOT", 201002, "3", None, "f3", datetime(2010, 4, 1)),
    _record("A", 201001, " ", None, "f1", datetime(2010, 2, 2)),
    _record("A", 201002, None, "03", "f2", datetime(2010, 3, 2)),
    _record("B", 201001, "00", None, "f1", datetime(2010, 2, 3)),
    _record("B", 201002, "0", "3", "f3", datetime(2010, 9, 3)),
    _record("C", 201003, "XX", None, "f3", datetime(2010, 4, 3)),
    _record("C", 201003, "XX", None, "f3", datetime(2010, 4, 3)),
]


def _expected(records):
    counts = defaultdict(lambda: [0, 0])
    for r in records:
        status, code = r[3], r[8]
        flag = int((status is not None and status not in NON_DEFAULT) or code in ("03", "06", "09"))
        counts[r[0]][0] += 1
        counts[r[0]][1] += flag
    return {k: (int(f / n >= 0.5), n, f) for k, (n, f) in counts.items()}


def _frame(spark, records):
    return spark.createDataFrame(records, PERFORMANCE_SCHEMA)


def test_incremental_labels_survive_a_restart(spark, tmp_path):
    _frame(spark, RECORDS).write.partitionBy("source_file").parquet(str(tmp_path / "d"))
    deliveries = spark.read.schema(PERFORMANCE_SCHEMA).parquet(str(tmp_path / "d"))
    job = IncrementalLabels(spark, str(tmp_path / "labels"))
    assert job.run(deliveries, max_files=1) == ["f1"]
    # A write of the next file that stopped before the file was committed.
    partial = spark.createDataFrame([("A", 1, 1)], "loan_sequence_number string, n_rows bigint, n_flagged bigint")
    partial.write.mode("overwrite").parquet(job._folder("f2"))
    assert job.committed_files() == {"f1"}
    assert job.run(deliveries) == ["f2", "f3"]
    assert job.run(deliveries) == []
    got = {r[0]: (r[1], r[2], r[3]) for r in job.labels().collect()}
    assert got == _expected(RECORDS)


def test_records_without_a_file_name_are_counted(spark, scratch):
    records = [r[:12] + (None if r[12] == "f2" else r[12], r[13]) for r in RECORDS]
    job = IncrementalLabels(spark, scratch)
    assert job.run(_frame(spark, records)) == ["f1", "f3", None]
    assert job.run(_frame(spark, records)) == []
    assert {r[0]: (r[1], r[2], r[3]) for r in job.labels().collect()} == _expected(RECORDS)


def test_counts_are_dealt_by_loan_before_they_are_added_up(spark, scratch):
    job = IncrementalLabels(spark, scratch)
    job.run(_frame(spark, RECORDS))
    plan = job.labels()._jdf.queryExecution().executedPlan().toString()
    # Plans print from the last step to the first.
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(loan_sequence_number")


def test_merging_a_delivery_again_changes_nothing(spark, scratch):
    table = VersionedTable(spark, scratch)
    assert upsert_labels(table, _frame(spark, RECORDS[:5]), "may") == 0
    assert upsert_labels(table, _frame(spark, RECORDS[5:]), "june") == 1
    assert upsert_labels(table, _frame(spark, RECORDS[:5]), "may") == 0
    assert {r[0]: (r[1], r[2], r[3]) for r in table.read().collect()} == _expected(RECORDS)


def test_upsert_labels_updates_touched_and_keeps_others(spark, tmp_path):
    df = _frame(spark, RECORDS)
    cutoff = F.lit("2010-03-15 00:00:00").cast("timestamp_ntz")
    table = VersionedTable(spark, str(tmp_path / "labels"))
    upsert_labels(table, df.where(F.col("received_at") < cutoff))
    upsert_labels(table, df.where(F.col("received_at") >= cutoff))
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in table.read().collect()}
    exp = _expected(RECORDS)
    touched = {r[0] for r in RECORDS if r[13] >= datetime(2010, 3, 15)}
    assert got == {k: v + (k in touched,) for k, v in exp.items()}


def test_upsert_features_replaces_redelivered_loans(spark, tmp_path):
    def rows(key, score, n=1):
        return [(score, 1, 0, 80, 30, 80, 4.5, 0, 1, key, 0, 0)] * n

    schema = ", ".join(
        f"{n} {'double' if n == 'original_interest_rate' else 'string' if n == 'loan_sequence_number' else 'int'}"
        for n in FEATURE_NAMES
    )
    table = VersionedTable(spark, str(tmp_path / "features"))
    upsert_features(table, spark.createDataFrame(rows("A", 700, 2) + rows("B", 710), schema))
    second = spark.createDataFrame(rows("B", 720) + rows("C", 730), schema)
    keys = spark.createDataFrame([("B",), ("C",), ("D",)], "loan_sequence_number string")
    upsert_features(table, second, delivered_keys=keys)
    got = sorted((r["loan_sequence_number"], r["credit_score"]) for r in table.read().collect())
    assert got == [("A", 700), ("A", 700), ("B", 720), ("C", 730)]


def _stream_files(spark, records, source, chunks):
    for part in chunks:
        _frame(spark, [records[i] for i in part]).coalesce(1).write.mode("append").parquet(source)


def test_streaming_labels_resume_without_double_counting(spark, tmp_path):
    where = streaming.StreamLocations(str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp"))
    _stream_files(spark, RECORDS, where.source, [[0, 1, 4, 6], [2, 5]])
    streaming.run_streaming_labels(spark, where, max_files_per_trigger=1)
    # The second run leaves its batches uncompacted, so the read below
    # overlays them on the first run's snapshot.
    _stream_files(spark, RECORDS, where.source, [[3, 7, 8, 9]])
    streaming.run_streaming_labels(spark, where, max_files_per_trigger=1, compact_after=False)
    streaming.run_streaming_labels(spark, where, compact_after=False)  # nothing new
    got = {r[0]: (r[1], r[2], r[3]) for r in streaming.current_labels(spark, where.output).collect()}
    assert got == _expected(RECORDS)


def test_streaming_period_counts(spark, tmp_path):
    """Repeated and late records, a restart and a replayed batch count once."""
    where = streaming.StreamLocations(str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp"))
    _stream_files(spark, RECORDS, where.source, [[0, 1, 2], [3, 4, 5, 6]])
    streaming.run_streaming_period_counts(spark, where, max_files_per_trigger=1)
    _stream_files(spark, RECORDS, where.source, [[7, 8, 9]])
    streaming.run_streaming_period_counts(spark, where)
    streaming.run_streaming_period_counts(spark, where)  # nothing new
    streaming.PeriodCountsWriter(where.output)(_frame(spark, RECORDS[7:]), 2)
    got = {r[0]: (r[1], r[2], r[3]) for r in streaming.current_period_counts(spark, where.output).collect()}
    exp = defaultdict(lambda: [0, 0, set()])
    for r in RECORDS:
        flag = int((r[3] is not None and r[3] not in NON_DEFAULT) or r[8] in ("03", "06", "09"))
        exp[r[1]][0] += 1
        exp[r[1]][1] += flag
        exp[r[1]][2].add(r[0])
    assert got == {p: (n, f, len(loans)) for p, (n, f, loans) in exp.items()}


def test_period_counts_leave_unused_columns_unread(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(streaming.PeriodCountsWriter, "__call__", lambda _, batch, batch_id: seen.append(batch.columns))
    where = streaming.StreamLocations(str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp"))
    _stream_files(spark, RECORDS, where.source, [range(len(RECORDS))])
    streaming.run_streaming_period_counts(spark, where)
    assert seen == [["monthly_reporting_period", *LABEL_FIELDS]]


def test_a_missing_month_or_loan_is_counted_in_the_stream(spark, tmp_path):
    """Records without a month form one of their own; those without a loan add no loan."""
    where = streaming.StreamLocations(str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp"))
    odd = [_record(loan, month, "3", None, "f1", None) for loan, month in [("A", None), ("A", None), (None, 201001)]]
    _stream_files(spark, odd, where.source, [[0, 2], [1]])
    streaming.run_streaming_period_counts(spark, where, max_files_per_trigger=1)
    got = set(map(tuple, streaming.current_period_counts(spark, where.output).collect()))
    assert got == {(None, 2, 2, 1), (201001, 1, 1, 0)}


def test_a_batch_of_period_counts_needs_no_earlier_batch(spark, tmp_path):
    out = str(tmp_path / "counts")
    for batch_id in (5, 6):
        streaming.PeriodCountsWriter(out)(_frame(spark, RECORDS), batch_id)
    twice = {r[0]: (r[1], r[3]) for r in streaming.current_period_counts(spark, out).collect()}
    months = {r["monthly_reporting_period"] for r in _frame(spark, RECORDS).collect()}
    assert set(twice) == months and sum(n for n, _ in twice.values()) == 2 * len(RECORDS)
    assert all(loans <= n / 2 for n, loans in twice.values())


def test_streaming_labels_with_rocksdb_state(spark, tmp_path):
    from loanrisk.session import cluster_conf

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, cluster_conf(8)[key])
    try:
        where = streaming.StreamLocations(str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp"))
        _stream_files(spark, RECORDS, where.source, [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9]])
        streaming.run_streaming_labels(spark, where, max_files_per_trigger=1)
    finally:
        spark.conf.set(key, before)
    got = {r[0]: (r[1], r[2], r[3]) for r in streaming.current_labels(spark, where.output).collect()}
    assert got == _expected(RECORDS)


def test_incremental_labels_with_concurrent_files(spark, tmp_path):
    _frame(spark, RECORDS).write.partitionBy("source_file").parquet(str(tmp_path / "d"))
    deliveries = spark.read.schema(PERFORMANCE_SCHEMA).parquet(str(tmp_path / "d"))
    job = IncrementalLabels(spark, str(tmp_path / "labels"), parallel_files=3)
    assert job.run(deliveries) == ["f1", "f2", "f3"]
    got = {r[0]: (r[1], r[2], r[3]) for r in job.write_labels().collect()}
    assert got == _expected(RECORDS)
    assert job.committed_files() == {"f1", "f2", "f3"}


def test_half_written_snapshot_is_ignored(spark, scratch):
    """Only snapshots noted as complete are read, so none of the loans is lost."""
    from loanrisk.streaming.changelog import ChangelogWriter, compact, read_current

    loans = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "loan string, n int")
    ChangelogWriter(scratch)(loans, 0)
    loans.limit(1).write.parquet(f"{scratch}/snapshots/cut-off")
    assert read_current(spark, scratch, ["loan"]).count() == 3
    assert compact(spark, scratch, ["loan"]) == 0
    ChangelogWriter(scratch)(loans.limit(1).selectExpr("loan", "9 AS n"), 1)
    assert sorted(map(tuple, read_current(spark, scratch, ["loan"]).collect())) == [("A", 9), ("B", 2), ("C", 3)]


def test_a_snapshot_that_is_up_to_date_is_read_as_stored(spark, scratch):
    """Without later batches, the rows needn't be grouped again.  A missing key is one like any other."""
    from loanrisk.streaming.changelog import ChangelogWriter, compact, read_current

    loans = spark.createDataFrame([("A", 1), (None, 2), ("C", None)], "loan string, n int")
    ChangelogWriter(scratch)(loans, 0)
    ChangelogWriter(scratch)(loans.where("loan IS NULL").selectExpr("loan", "7 AS n"), 3)
    before = read_current(spark, scratch, ["loan"])
    assert [compact(spark, scratch, ["loan"]) for _ in range(2)] == [3, 3]
    assert len(list(Path(scratch, "snapshots").iterdir())) == 1
    ChangelogWriter(scratch)(loans.limit(0), 4)
    after = read_current(spark, scratch, ["loan"])
    assert after.schema == before.schema
    assert set(map(tuple, after.collect())) == set(map(tuple, before.collect())) == {("A", 1), (None, 7), ("C", None)}
    assert "Exchange" not in after._jdf.queryExecution().executedPlan().toString()
