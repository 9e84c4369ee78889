"""Text scans, ingest with quarantine, and Parquet sinks."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanrisk.layout import FEATURE_NAMES, PERFORMANCE_FIELDS
from loanrisk.sources import tables, text


def _write_lines(path: Path, lines: list[str]) -> str:
    path.mkdir(parents=True, exist_ok=True)
    (path / "part-0.txt").write_text("\n".join(lines) + "\n")
    return str(path)


def test_performance_scan_keeps_exact_text(spark, tmp_path):
    # Made-up records: a blank status, a padded code, an empty field, a short line.
    lines = ["L1|201001|1.0| |0|1|||03|||0.0|f1|", "L2|201001|1.0|00|0|1|||3", "L3"]
    got = text.scan_performance(spark, _write_lines(tmp_path / "perf", lines)).collect()
    by_key = {r["_c0"]: r for r in got}
    assert by_key["L1"]["_c3"] == " " and by_key["L1"]["_c8"] == "03" and by_key["L1"]["_c6"] is None
    assert by_key["L2"]["_c3"] == "00" and by_key["L2"]["_c8"] == "3" and by_key["L2"]["_c13"] is None
    assert by_key["L3"]["_c1"] is None


def test_origination_ingest_quarantines_malformed_lines(spark, tmp_path):
    fields = [""] * 31
    fields[0], fields[9], fields[19], fields[25], fields[27] = "700", "30", "L1", " ", "9"
    good = "|".join(fields)
    bad_number = good.replace("700", "7x0", 1).replace("L1", "L2")
    short = "|".join(["650"] + [""] * 20)  # 21 fields
    path = _write_lines(tmp_path / "orig", [good, bad_number, short])
    result = text.ingest_origination_files(spark, path, str(tmp_path / "out"))
    records = result.records(spark).collect()
    assert [(r["loan_sequence_number"], r["credit_score"], r["super_conforming_flag"], r["program_indicator"]) for r in records] == [("L1", 700, " ", "9")]
    reasons = sorted(r["reason"] for r in result.quarantine(spark).collect())
    assert reasons == ["too_few_fields:21", "unparseable:credit_score"]


def test_each_field_is_parsed_once(spark, tmp_path):
    lines = text.read_lines(spark, _write_lines(tmp_path / "perf", ["L1"]))
    used = ["loan_sequence_number", "current_interest_rate"]
    parsed = text.parse_with_checks(lines, PERFORMANCE_FIELDS, 9, used)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("as double)") == 1


def test_odd_numbers_are_judged_by_field(spark, tmp_path):
    # Made-up records: month, age and rate are written in unusual or broken ways.
    odd = {
        ("201001.0", " 3 ", "5"): ((201001, 3, 5.0), None),
        ("2.01e5", "", ""): ((201000, None, None), None),
        ("201001.5", "-0", " "): ((None, 0, None), "unparseable:monthly_reporting_period,current_interest_rate"),
        ("99999999999", "\x7f3", "NaN"): ((None, None, None), "unparseable:monthly_reporting_period,loan_age"),
    }
    lines = [f"L|{month}|||{age}||||||{rate}|||" for month, age, rate in odd]
    read = text.read_lines(spark, _write_lines(tmp_path / "perf", [*lines, *lines[:1], "x|y", ""]))
    parsed = text.parse_with_checks(read, PERFORMANCE_FIELDS, 9)
    rate = F.nanvl("current_interest_rate", F.lit(None))
    got = [tuple(r) for r in parsed.select("monthly_reporting_period", "loan_age", rate, "reason").collect()]
    expected = [(*values, reason) for values, reason in odd.values()]
    short = [(None, None, None, f"too_few_fields:{n}") for n in (2, 1)]
    assert got == [*expected, *expected[:1], *short]


def test_sinks_replace_earlier_output(spark, tmp_path):
    target = str(tmp_path / "labels")
    first = spark.createDataFrame([("A", 1), ("B", 0)], "loan_sequence_number string, label int")
    second = spark.createDataFrame([("C", 1)], "loan_sequence_number string, label int")
    tables.sink_labels(first, target)
    tables.sink_labels(second, target)
    assert [tuple(r) for r in tables.scan_parquet(spark, target).collect()] == [("C", 1)]


def test_read_features_renames_positional_and_drops_extras(spark, tmp_path):
    names = [str(p) for p in (0, 4, 7, 8, 9, 11, 12, 14, 17, 19, 25, 28)]
    row = (700, 1, 0, 80, 30, 80, 4.5, 0, 2, "L1", 1, 0)
    df = spark.createDataFrame([row], ",".join(f"`{n}` {t}" for n, t in zip(names, ["int"] * 6 + ["double"] + ["int"] * 2 + ["string"] + ["int"] * 2)))
    df = df.withColumn("__index_level_0__", F.lit(0))
    df.write.parquet(str(tmp_path / "f"))
    back = tables.read_features(spark, str(tmp_path / "f"))
    assert back.columns == FEATURE_NAMES
    assert tuple(back.first()) == row


def test_versioned_table_commits(spark, tmp_path):
    t = tables.VersionedTable(spark, str(tmp_path / "t"))
    assert t.read() is None
    t.commit(spark.createDataFrame([(1,)], "x int"))
    t.commit(spark.createDataFrame([(2,)], "x int"))
    assert t.latest_version() == 1
    assert [r["x"] for r in t.read().collect()] == [2]
    assert [r["x"] for r in t.read(0).collect()] == [1]


def _stored_snapshots(root: Path) -> list[int]:
    return sorted(int(p.name[1:]) for p in root.glob("v*"))


def test_old_versions_expire(spark, tmp_path, monkeypatch):
    t = tables.VersionedTable(spark, str(tmp_path / "t"))
    assert t.expire() == []
    for x in range(7):
        t.commit(spark.createDataFrame([(x,)], "x int"), f"day-{x}")
    t.hold(1, "reader")
    t.hold(2, "reader")
    t.release(2, "reader")

    delete, deleted = t._delete_snapshot, []

    def stop_after_one(version):
        if deleted:
            raise OSError("interrupted")
        deleted.append(version)
        delete(version)

    monkeypatch.setattr(t, "_delete_snapshot", stop_after_one)
    with pytest.raises(OSError, match="interrupted"):
        t.expire(keep_latest=3)
    assert _stored_snapshots(tmp_path / "t") == [1, 2, 3, 4, 5, 6]
    monkeypatch.setattr(t, "_delete_snapshot", delete)
    for _ in range(2):
        assert t.expire(keep_latest=3) == []
        assert _stored_snapshots(tmp_path / "t") == [1, 4, 5, 6]
        assert t.versions() == {1: "day-1", 4: "day-4", 5: "day-5", 6: "day-6"}
    assert [r["x"] for r in t.read(1).collect()] == [1]
    for gone in (0, 2, 9):
        with pytest.raises(KeyError):
            t.read(gone)
        with pytest.raises(KeyError):
            t.hold(gone, "late reader")
    # A delivery stays known after its version has gone, so merging it again changes nothing.
    assert t.version_of("day-2") == 2

    t.release(1, "reader")
    later = tables.VersionedTable(spark, str(tmp_path / "t"))
    assert later.expire(keep_latest=1) == [str(tmp_path / "t" / f"v{v:08d}") for v in (1, 4, 5)]
    assert list(later.versions()) == [6]
    assert t.expire(keep_latest=1) == []
    assert _stored_snapshots(tmp_path / "t") == [6]
    assert t.commit(spark.createDataFrame([(7,)], "x int")) == 7


def test_text_jobs_judge_only_fields_in_use(spark, scratch):
    """Unused or unusual fields cost nothing; unusable lines are kept aside.  The lines are made up."""
    from loanrisk.layout import FEATURE_FIELDS, LABEL_FIELDS
    from loanrisk.operators.labels import default_labels

    lines = [
        "A|201001|1.0|0|x|||||||||",
        "A|n/a|n/a|0|3||||03||||12.5|extra|more",
        "B|oops|oops|5|||||",
        "B|201001|1.0|5|1",
        "cut|off",
        "|201001|1.0|5|||||",
    ]
    path = _write_lines(Path(scratch) / "perf", lines)
    result = text.ingest_performance_files(spark, path, f"{scratch}/perf-ingested", LABEL_FIELDS)
    records = result.records(spark)
    assert records.columns == LABEL_FIELDS and records.count() == 3
    assert sorted(tuple(r) for r in default_labels(records).collect()) == [("A", 1), ("B", 1)]
    aside = sorted((r["line"], r["reason"]) for r in result.quarantine(spark).collect())
    assert aside == [(lines[3], "too_few_fields:5"), (lines[4], "too_few_fields:2"), (lines[5], "no_loan_key")]

    usable = ["700.0", "n/a", "n/a", "n/a", "1", "n/a", "n/a", "P", "80.0", "36.0"] + ["n/a"] + ["80"] + ["4.125"] + ["n/a"] * 15 + [" "]
    usable[19], usable[25] = "C", ""
    broken = [*usable[:9], "36.5", *usable[10:]]
    path = _write_lines(Path(scratch) / "orig", ["|".join(usable), "|".join([*usable, "more", "x"]), "|".join(broken)])
    result = text.ingest_origination_files(spark, path, f"{scratch}/orig-ingested", FEATURE_FIELDS)
    rows = result.records(spark).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    row = rows[0]
    assert (row["credit_score"], row["original_dti"], row["harp_indicator"], row["super_conforming_flag"]) == (700, 36, " ", None)
    assert [r["reason"] for r in result.quarantine(spark).collect()] == ["unparseable:original_dti"]


def test_arrival_times_keep_their_wall_clock(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from loanrisk.sources.text import _typed

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.createDataFrame([("2010-03-14 02:30:00.000000",)], "t string")
        assert str(text.select(_typed(F.col("t"), T.TimestampNTZType())).first()[0]) == "2010-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
