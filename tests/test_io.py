"""Reading with declared schemas, CSV publishing and the export jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F, types as T

from compare import diff
from qcgrade.operators import audits
from qcgrade.plans import export_jobs, report_queries
from qcgrade.plans.grading_run import GradingRun
from qcgrade.sources import sinks
from qcgrade.sources.readers import JdbcSplit, MissingColumnsError, conform, jdbc_options, read_tables
from qcgrade.sources.schemas import REVIEW_SCHEMA


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("r1", "a1")], "ResultID string, ActivityID string")
    with pytest.raises(MissingColumnsError):
        conform(df, "results")


def test_extra_columns_pass_and_types_are_declared(spark, smallest):
    tables = read_tables(spark, smallest)
    assert "Org_RsltComment" in tables.results.columns
    assert dict(tables.activities.dtypes)["StartDateTime"] == "timestamp_ntz"


def test_database_table_is_read_in_parts():
    whole = jdbc_options("jdbc:some:url", "tblResults", {"fetchsize": "5000"})
    assert whole == {"url": "jdbc:some:url", "dbtable": "tblResults", "fetchsize": "5000"}
    split = JdbcSplit("EntryDate", "2001-01-01", "2025-01-01", 48)
    assert jdbc_options("jdbc:some:url", "tblResults", split=split) == {
        "url": "jdbc:some:url", "dbtable": "tblResults", "partitionColumn": "EntryDate",
        "lowerBound": "2001-01-01", "upperBound": "2025-01-01", "numPartitions": "48"}


def test_csv_round_trip_keeps_values(spark):
    schema = T.StructType([
        T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType()),
        T.StructField("t", T.TimestampNTZType()), T.StructField("n", T.LongType()),
    ])
    # Made-up text with separators, quotes, line breaks, spaces and non-ASCII.
    rows = [
        ("a,b", 1e7, dt.datetime(2020, 1, 2, 3, 4, 5, 123456), 1),
        ("", 1.2345678901234567e-12, None, None),
        (None, None, dt.datetime(2008, 1, 1), 2),
        ('q"uo\nte é', -9999.0, dt.datetime(2024, 12, 31, 23, 59, 59, 999999), 3),
        (" B ", 123456789012345678.0, None, 5),
        ("NA", 2.0, None, 6),
    ]
    df = spark.createDataFrame(rows, schema)
    location = _fresh_dir()
    version = sinks.publish_csv(df, location)
    text = "".join(f.read_text() for f in Path(f"{location}/data/version={version}").rglob("*.csv"))
    assert "E7" not in text and "E-12" not in text and '\n"",' in text and "NA" in text
    back = sinks.read_published_csv(spark, location, schema)
    assert not diff(back.collect(), df.collect())


def test_na_text_null_and_blank_stay_apart(spark):
    rows = [(a, b, 1) for a in ("NA", None, "", "x") for b in ("NA", None, "")]
    df = spark.createDataFrame(rows, "a string, `b.c` string, n int")
    location = _fresh_dir()
    sinks.publish_csv(df, location)
    assert not diff(sinks.read_published_csv(spark, location, df.schema).collect(), df.collect())


def test_failing_inputs_are_stored_in_quarantine(spark, odd):
    run = GradingRun.from_location(spark, odd)
    found = report_queries.validate_inputs(spark, odd)
    assert "quarantine" in found.inputFiles()[0]
    assert not diff(found.collect(), audits.validate_inputs(run.tables, run.classified).collect())


def test_newest_committed_version_wins(spark):
    location = _fresh_dir()
    assert sinks.current_version(spark, location) is None
    sinks.publish_csv(spark.createDataFrame([(1,)], "x bigint"), location)
    second = sinks.publish_csv(spark.createDataFrame([(2,), (3,)], "x bigint"), location)
    # A version without a commit marker (a stopped run) is never read.
    spark.createDataFrame([(9,)], "x bigint").write.csv(f"{location}/data/version=zzzz-uncommitted")
    assert sinks.current_version(spark, location) == second
    back = sinks.read_published_csv(spark, location, T.StructType([T.StructField("x", T.LongType())]))
    assert sorted(r.x for r in back.collect()) == [2, 3]


def test_grading_run_export_matches_review(spark, odd):
    out = _fresh_dir()
    summary = export_jobs.grade_and_export(spark, odd, out)
    review = GradingRun.from_location(spark, odd).review
    written = export_jobs.read_review(spark, out)
    assert written.schema == REVIEW_SCHEMA
    assert not diff(written.collect(), review.collect())
    assert summary.rows_in == summary.rows_out == review.count()
    assert summary.pct_successful == 100.0
    assert sum(summary.tally.values()) == summary.rows_out


def test_review_reports_are_published(spark, smallest):
    out = _fresh_dir()
    versions = export_jobs.export_review_reports(spark, smallest, out)
    assert set(versions) == {"submission_review_rate", "clean_group_results"}
    rates = sinks.read_published_csv(spark, f"{out}/submission_review_rate", export_jobs.REVIEW_RATE_SCHEMA)
    assert rates.count() > 0


def test_write_back_is_idempotent(spark, smallest):
    first_out = _fresh_dir()
    changes = export_jobs.write_back_job(spark, smallest, first_out)
    once = sinks.read_published_parquet(spark, first_out)
    assert not diff(changes.select("ResultID", F.col("new_StoredDQL").alias("StoredDQL")).collect(),
                    once.select("ResultID", "StoredDQL").collect())
    original = read_tables(spark, smallest).results
    assert once.count() == original.count()
    assert once.columns == original.columns
    # Re-running on the written table must give the same table.
    staged = _fresh_dir()
    once.write.mode("overwrite").parquet(f"{staged}/results.parquet")
    for name in ("activities", "activity_groups", "anomalies"):
        spark.read.parquet(f"{smallest}/{name}.parquet").write.mode("overwrite").parquet(f"{staged}/{name}.parquet")
    second_out = _fresh_dir()
    export_jobs.write_back_job(spark, staged, second_out)
    twice = sinks.read_published_parquet(spark, second_out)
    assert not diff(once.collect(), twice.collect())
    changed = once.join(original.select("ResultID", F.col("StoredDQL").alias("old")), "ResultID")
    assert changed.where(~F.col("StoredDQL").eqNullSafe(F.col("old"))).where(
        ~F.col("StoredDQL").isin("A", "B", "C", "E")
    ).count() == 0


def test_text_sampling_times_are_read_as_dates(spark):
    # Made-up activity rows with text times in several shapes.
    rows = [("a1", "S1", "FM", "6/5/2010 7:57:00"), ("a2", "S1", "FM", "12/31/2024"),
            ("a3", "S1", "FM", "2010-06-05 07:57:00"), ("a4", "S1", "FM", None)]
    df = spark.createDataFrame(rows, "ActivityID string, SubID string, ActivityType string, StartDateTime string")
    got = {r.ActivityID: r.StartDateTime for r in conform(df, "activities").collect()}
    assert got == {"a1": dt.datetime(2010, 6, 5), "a2": dt.datetime(2024, 12, 31), "a3": None, "a4": None}


def test_grades_do_not_depend_on_row_order_or_partitioning(spark, smallest):
    tables = read_tables(spark, smallest)
    shuffled = type(tables)(*[
        df.repartition(7).orderBy(F.rand(seed=3)) for df in
        (tables.results, tables.activities, tables.activity_groups, tables.anomalies)
    ])
    a = GradingRun(tables, materialize=False).review.collect()
    b = GradingRun(shuffled, materialize=False).review.collect()
    assert not diff(a, b)


def test_stage_exports_write_every_stage(spark, smallest):
    out = _fresh_dir()
    summary = {r.stage: r.rows for r in export_jobs.export_stages(spark, smallest, out).collect()}
    run = GradingRun.from_location(spark, smallest)
    assert set(summary) == set(export_jobs.STAGES)
    assert summary["memberships"] == run.members.count()
    assert summary["resolved_grades"] == run.pending.count()


def test_stages_read_stored_memberships_and_are_compressed(spark, smallest, tmp_path):
    run = GradingRun.from_location(spark, smallest)
    plan = export_jobs.STAGES["memberships"](run)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    export_jobs.export_stages(spark, smallest, str(tmp_path / "out"), ("mixed_timeline",))
    parts = [p.name for p in (tmp_path / "out").rglob("part-*")]
    assert any(p.endswith(".csv.gz") for p in parts) and not any(p.endswith(".csv") for p in parts)


def test_write_back_joins_pending_results_only(spark):
    results = spark.createDataFrame([("R1", "preliminary", None), ("R2", "Final", "B"), ("R3", None, "C")],
                                    "ResultID string, RsltStatus string, StoredDQL string")
    final = spark.createDataFrame([("R1", "A"), ("R2", "A"), ("R3", "A")], "ResultID string, final_DQL string")
    rows = export_jobs.write_back_plan(results, final).select(*export_jobs.WRITE_BACK_COLUMNS).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("R1", "preliminary", None, "A", True), ("R2", "Final", "B", "B", False), ("R3", None, "C", "C", False)]
