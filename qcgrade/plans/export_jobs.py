"""Jobs that write grading outputs, and queries that read them back.

Every job takes an input location (the four source tables) and an output
location, and publishes each output as a new committed version (see
`qcgrade.sources.sinks`): a rerun after a stop publishes one complete output
and never mixes rows of two runs.

Grading runs materialise their distinct memberships in the session's
checkpoint directory (see `GradingRun`), which cuts the lineage of the large
joins before the many stages that read them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from qcgrade.functions.columns import is_pending
from qcgrade.operators import audits, profile, reports
from qcgrade.plans.grading_run import GradingRun
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy
from qcgrade.sources import sinks
from qcgrade.sources.schemas import REVIEW_SCHEMA

COMPRESSION = "gzip"  # of exported CSV files, a small part of their plain size
WRITE_BACK_GRADES = ("A", "B", "C", "E")
REVIEW_RATE_SCHEMA = T.StructType(
    [T.StructField("SubID", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("sum_a", "sum_b", "sum_c", "sum_e", "sum_anom", "total")]
    + [T.StructField("pct_anom", T.DoubleType())]
)
WRITE_BACK_COLUMNS = ["ResultID", "RsltStatus", "old_StoredDQL", "new_StoredDQL", "updated"]


@dataclass(frozen=True)
class RunSummary:
    """What a grading run records besides the review file."""

    review_version: str
    rows_in: int
    rows_out: int
    pct_successful: float | None
    tally: dict

    def as_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)


def grade_and_export(spark: SparkSession, input_location: str, output_location: str) -> RunSummary:
    """The whole grading run: read, grade, flag for review and publish the review CSV.

    Also publishes the run summary (rows to grade, rows graded, their
    percentage and the tally of final grades) under `<output>/summary`.
    """
    run = GradingRun.from_location(spark, input_location)
    review_location = f"{output_location.rstrip('/')}/review"
    version = sinks.publish_csv(run.review, review_location, COMPRESSION)
    written = sinks.read_published_csv(spark, review_location, REVIEW_SCHEMA, version)
    rows_in = run.pending.count()
    tally_rows = reports.grade_tally(written).collect()
    rows_out = sum(r["n"] for r in tally_rows)
    summary = RunSummary(
        review_version=version,
        rows_in=rows_in,
        rows_out=rows_out,
        pct_successful=(100.0 * rows_in / rows_out) if rows_out else None,
        tally={("NULL" if r["final_DQL"] is None else r["final_DQL"]): r["n"] for r in tally_rows},
    )
    sinks.publish_parquet(
        spark.createDataFrame([(summary.as_json(),)], "summary string"),
        f"{output_location.rstrip('/')}/summary",
    )
    return summary


def read_review(spark: SparkSession, output_location: str) -> DataFrame:
    """The newest published review table under an export's output location."""
    return sinks.read_published_csv(spark, f"{output_location.rstrip('/')}/review", REVIEW_SCHEMA)


def grade_review_export(spark: SparkSession, location: str) -> DataFrame:
    """Grade the tables at `location`, publish the review CSV and return it read back."""
    output = sinks.work_location(spark, "grade_review_export")
    grade_and_export(spark, location, output)
    return read_review(spark, output)


def export_review(spark: SparkSession, location: str) -> DataFrame:
    """Write the review table to a CSV folder and return it read back."""
    run = GradingRun.from_location(spark, location)
    output = sinks.work_location(spark, "export_review")
    version = sinks.publish_csv(run.review, output, COMPRESSION)
    return sinks.read_published_csv(spark, output, REVIEW_SCHEMA, version)


def export_review_reports(spark: SparkSession, input_location: str, output_location: str) -> dict[str, str]:
    """Publish the submission review rates and the memberships of clean groups as CSV."""
    run = GradingRun.from_location(spark, input_location)
    graded = sinks.stored(reports.graded_memberships(run.final, run.member_rows), "graded_memberships")
    rates = reports.submission_review_rate(graded, run.policy)
    clean = reports.clean_group_results(reports.clean_groups(reports.group_grade_rollup(graded, run.policy)),
                                        run.member_rows, run.hot_groups)
    base = output_location.rstrip("/")
    return {
        "submission_review_rate": sinks.publish_csv(rates, f"{base}/submission_review_rate", COMPRESSION),
        "clean_group_results": sinks.publish_csv(clean, f"{base}/clean_group_results", COMPRESSION),
    }


def review_reports_export(spark: SparkSession, location: str) -> DataFrame:
    """Publish both review reports and return the submission review rates read back."""
    output = sinks.work_location(spark, "review_reports_export")
    export_review_reports(spark, location, output)
    return sinks.read_published_csv(spark, f"{output}/submission_review_rate", REVIEW_RATE_SCHEMA)


def write_back_plan(results: DataFrame, final: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every results row with its stored DQL before and after merging accepted grades.

    A pending result whose final grade is exactly A, B, C or E takes that
    grade; every other row keeps its stored value, so results under review,
    without a usable grade or not pending are untouched. Only pending results
    meet the grades; the others are copied without being shuffled.
    """
    accepted = final.where(F.col("final_DQL").isin(*WRITE_BACK_GRADES)).select(
        "ResultID", F.col("final_DQL").alias("_accepted")
    )
    pending = F.coalesce(is_pending(F.col("RsltStatus"), policy), F.lit(False))
    joined = results.where(pending).join(accepted, "ResultID", "left").unionByName(
        results.where(~pending).withColumn("_accepted", F.lit(None).cast("string")))
    updated = F.col("_accepted").isNotNull()
    return joined.withColumns(
        {
            "old_StoredDQL": F.col("StoredDQL"),
            "new_StoredDQL": F.when(updated, F.col("_accepted")).otherwise(F.col("StoredDQL")),
            "updated": updated,
        }
    )


def write_back_job(spark: SparkSession, input_location: str, output_location: str) -> DataFrame:
    """Publish the results table with accepted final grades merged into StoredDQL.

    Returns each results row's status, its stored DQL before and after the merge,
    and whether it took a new grade.

    Every other column and row is copied unchanged. Running the job again on
    its own output gives the same table, because stored grades do not
    influence grading.
    """
    run = GradingRun.from_location(spark, input_location)
    results = run.tables.results
    plan = sinks.stored(write_back_plan(results, run.final, run.policy), "write_back_plan")
    merged = plan.withColumn("StoredDQL", F.col("new_StoredDQL"))
    sinks.publish_parquet(merged.select(*results.columns), output_location)
    return plan.select(*WRITE_BACK_COLUMNS)


def write_back_final_grades(spark: SparkSession, location: str) -> DataFrame:
    """Merge accepted grades into a stored copy of the results; returns what changed per row."""
    return write_back_job(spark, location, sinks.work_location(spark, "write_back_final_grades"))


def quarantine_job(spark: SparkSession, input_location: str, output_location: str) -> str:
    """Publish the failing input rows with their issues; the inputs stay unchanged."""
    run = GradingRun.from_location(spark, input_location)
    return sinks.publish_parquet(audits.validate_inputs(run.tables, run.classified), output_location)


# Stages that can be dumped for checking a run, by name.
STAGES = {
    "memberships": lambda run: run.member_rows,
    "qc_profile": lambda run: profile.published_profile(run.profile),
    "group_grades": lambda run: run.grades,
    "mixed_timeline": lambda run: run.timeline,
    "qc_validity": lambda run: run.validity,
    "spread_grades": lambda run: run.spread,
    "candidate_grades": lambda run: run.candidates,
    "resolved_grades": lambda run: run.resolved,
    "preliminary_grades": lambda run: run.preliminary,
}


def export_stages(spark: SparkSession, input_location: str, output_location: str,
                  stages: tuple[str, ...] = tuple(STAGES)) -> DataFrame:
    """Publish intermediate stages of one grading run as compressed CSV, one folder per stage.

    Returns one row per stage with its name, the published version and the
    rows written (counted from the written files).
    """
    run = GradingRun.from_location(spark, input_location)
    run.store_timeline()
    run.store_resolution()
    rows = []
    for name in stages:
        df = STAGES[name](run)
        location = f"{output_location.rstrip('/')}/{name}"
        version = sinks.publish_csv(df, location, COMPRESSION)
        written = sinks.read_published_csv(spark, location, df.schema, version).count()
        rows.append((name, version, written))
    return spark.createDataFrame(rows, "stage string, version string, rows bigint")


def stage_exports(spark: SparkSession, location: str) -> DataFrame:
    """Dump every intermediate stage of grading the tables at `location` as CSV."""
    return export_stages(spark, location, sinks.work_location(spark, "stage_exports"))
