"""Grading queries: each takes a Spark session and the folder of the four
source tables and returns one stage of the grading as a DataFrame.

The functions build a `GradingRun` over the folder and select the stage's
published columns; Spark plans and runs everything lazily when the caller
acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from qcgrade.operators import enrich, profile, resolve, spread
from qcgrade.operators.resolve import PRELIMINARY_COLUMNS
from qcgrade.plans.grading_run import GradingRun
from qcgrade.sources.readers import input_row_counts, read_tables


def _run(spark: SparkSession, location: str) -> GradingRun:
    return GradingRun.from_location(spark, location)


def _profile_run(spark: SparkSession, location: str, several_readers: bool = False) -> GradingRun:
    """A run for queries that read the memberships through the profile alone.

    With a single reader there is nothing to share, so the memberships are
    not materialised. `several_readers` stores the profile counts, for queries
    that join them with totals of their own.
    """
    return GradingRun.from_location(spark, location, materialize=False, store_profile=several_readers)


def read_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Rows read per source table, after checking required columns."""
    return input_row_counts(read_tables(spark, location))


def pending_results(spark: SparkSession, location: str) -> DataFrame:
    """Results awaiting a grade (status Preliminary, ignoring letter case)."""
    return _run(spark, location).pending.select(*enrich.PENDING_COLUMNS)


def enrich_results(spark: SparkSession, location: str) -> DataFrame:
    """One membership row per pending result and activity group (pool when none)."""
    return _run(spark, location).members


def qc_samples(spark: SparkSession, location: str) -> DataFrame:
    """Memberships that are QC samples."""
    return _run(spark, location).qc


def group_grade_mix(spark: SparkSession, location: str) -> DataFrame:
    """QC count and precision-grade mix per group key."""
    return profile.group_grade_mix(_profile_run(spark, location).stats)


def submission_grade_mix(spark: SparkSession, location: str) -> DataFrame:
    """QC count and precision-grade mix per submission key."""
    return profile.submission_grade_mix(_profile_run(spark, location).stats)


def submission_duplicate_counts(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate memberships per submission key."""
    return profile.submission_duplicate_counts(_profile_run(spark, location).stats)


def group_duplicate_counts(spark: SparkSession, location: str) -> DataFrame:
    """Duplicates and non-duplicates per group, characteristic and submission."""
    run = _profile_run(spark, location, several_readers=True)
    return profile.group_duplicate_counts(run.stats, *run.hot_profile_keys)


def qc_profile(spark: SparkSession, location: str) -> DataFrame:
    """The QC profile of each group, characteristic and submission."""
    return profile.published_profile(_profile_run(spark, location, several_readers=True).profile)


def grade_groups(spark: SparkSession, location: str) -> DataFrame:
    """Grade or marker of each group, characteristic and submission."""
    return _profile_run(spark, location, several_readers=True).grades


def mixed_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group rows whose QC grades disagree."""
    return _profile_run(spark, location, several_readers=True).mixed


def assign_group_grades(spark: SparkSession, location: str) -> DataFrame:
    """Every membership with each grade of its group key and how often it was given."""
    return _run(spark, location).assigned


def mixed_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Memberships of mixed group keys with times, m and a duplicate flag."""
    return _run(spark, location).timeline


def qc_validity(spark: SparkSession, location: str) -> DataFrame:
    """Ordered duplicates of mixed group keys with the time their grade applies after."""
    return _run(spark, location).validity


def worst_grade_per_timestamp(spark: SparkSession, location: str) -> DataFrame:
    """Worst duplicate grade per mixed group key and sampling time."""
    return spread.worst_grade_per_timestamp(_run(spark, location).timeline_keys)


def spread_grades(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate grades spread by date over the results of mixed groups."""
    return _run(spark, location).spread


def candidate_grades(spark: SparkSession, location: str) -> DataFrame:
    """Competing grades of each pending result and where they come from."""
    return _run(spark, location).candidates


def membership_counts(spark: SparkSession, location: str) -> DataFrame:
    """Group memberships per pending result."""
    return _profile_run(spark, location).k


def resolve_multi_group(spark: SparkSession, location: str) -> DataFrame:
    """One grade for each result with more than one membership."""
    return resolve.resolve_multi_group(_run(spark, location).resolution)


def resolve_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Exactly one preliminary grade per pending result."""
    return _run(spark, location).resolved


def preliminary_grades(spark: SparkSession, location: str) -> DataFrame:
    """Pending results with activity columns and preliminary grade."""
    return _run(spark, location).preliminary.select(*PRELIMINARY_COLUMNS)


def classify_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Each anomaly flag with its review code."""
    return _run(spark, location).classified.select("AnomalyID", "ResultID", "AnomalyType", "code")


def anomaly_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per pending result, the anomaly flags that can send it to review."""
    return _run(spark, location).anomaly_counts


def final_grades(spark: SparkSession, location: str) -> DataFrame:
    """The review table: preliminary and final grade and anomaly counts per pending result."""
    return _run(spark, location).review


def trace_group_timeline(spark: SparkSession, location: str, act_grp_id: str | None = None,
                         char_id: str | None = None) -> DataFrame:
    """Audit one mixed group key's QC timeline with worst grades per time.

    Without a group key, the mixed key with the most duplicate rows is traced
    (ties to the smallest ActGrpID, then CharID).
    """
    run = _run(spark, location)
    validity = run.validity
    if act_grp_id is None or char_id is None:
        chosen = (
            validity.groupBy(*profile.GROUP_KEY).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), "ActGrpID", "CharID").limit(1).select(*profile.GROUP_KEY)
        )
        # A one-row table: the broadcast size is fixed.
        picked = validity.join(F.broadcast(chosen), profile.GROUP_KEY, "left_semi")
    else:
        picked = validity.where((F.col("ActGrpID") == act_grp_id) & (F.col("CharID") == char_id))
    worst = spread.worst_grade_per_timestamp(run.timeline_keys).select(
        *profile.GROUP_KEY, "StartDateTime", "worst_grade"
    )
    joined = picked.join(
        worst,
        (picked["ActGrpID"] == worst["ActGrpID"]) & (picked["CharID"] == worst["CharID"])
        & picked["StartDateTime"].eqNullSafe(worst["StartDateTime"]),
        "left",
    )
    return joined.select(
        "position", picked["ResultID"], picked["StartDateTime"], "AgencyPREC", "is_latest",
        "applicable_after", "latest_time", "worst_grade",
    ).orderBy("position")


def trace_results_by_pattern(spark: SparkSession, location: str, id_text: str = "0064-",
                             char_id: str = "ec") -> DataFrame:
    """Candidate grades of results whose ID contains `id_text`, for one characteristic, by time."""
    run = _run(spark, location)
    res = run.res_act.where(
        F.col("ResultID").contains(id_text) & (F.col("CharID") == char_id)
    ).select("ResultID", "CharID", "StartDateTime")
    return res.join(run.candidates, "ResultID", "inner").select(
        "ResultID", "CharID", "StartDateTime", "candidate", "source"
    ).orderBy(F.col("StartDateTime").asc_nulls_last(), "ResultID", F.col("candidate").asc_nulls_first())
