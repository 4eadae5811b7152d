"""Report and audit queries over a grading run.

Each function takes a Spark session and the folder of the four source
tables, and returns one report. Reports read the stages of one
`GradingRun`, so Spark plans the grading they depend on only once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from qcgrade.functions.columns import is_duplicate, is_qc_sample
from qcgrade.operators import audits, detection, reports, resolve, spread
from qcgrade.operators.anomalies import REVIEW_TRIGGER_CODES, graded_results
from qcgrade.operators.enrich import attach_activity
from qcgrade.operators.profile import GROUP_KEY, graded_profile
from qcgrade.plans import export_jobs
from qcgrade.plans.grading_run import GradingRun
from qcgrade.sources import sinks
from qcgrade.sources.readers import read_table, read_tables


def _run(spark: SparkSession, location: str) -> GradingRun:
    return GradingRun.from_location(spark, location)


def _profile_run(spark: SparkSession, location: str) -> GradingRun:
    """A run that reads the memberships through the profile alone, so only the profile counts are stored."""
    return GradingRun.from_location(spark, location, materialize=False, store_profile=True)


# -- run summaries -------------------------------------------------------------

def grade_tally(spark: SparkSession, location: str) -> DataFrame:
    """Review rows per final grade."""
    return reports.grade_tally(_run(spark, location).review)


def reconcile_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows to grade, rows graded and their percentage (the run's success check)."""
    run = _run(spark, location)
    return reports.reconcile_counts(run.pending, run.review)


# -- group and submission review reports ---------------------------------------

def graded_memberships(spark: SparkSession, location: str) -> DataFrame:
    """Each membership with its result's final grade."""
    run = _run(spark, location)
    return reports.graded_memberships(run.final, run.member_rows)


def group_grade_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per activity group: its submission and memberships per final grade."""
    run = _run(spark, location)
    return reports.group_grade_rollup(reports.graded_memberships(run.final, run.member_rows), run.policy)


def clean_groups(spark: SparkSession, location: str) -> DataFrame:
    """Activity groups with no membership sent to review."""
    return reports.clean_groups(group_grade_rollup(spark, location))


def clean_group_results(spark: SparkSession, location: str) -> DataFrame:
    """Memberships of clean activity groups."""
    run = _run(spark, location)
    rollup = reports.group_grade_rollup(reports.graded_memberships(run.final, run.member_rows), run.policy)
    return reports.clean_group_results(reports.clean_groups(rollup), run.member_rows, run.hot_groups)


def submission_review_rate(spark: SparkSession, location: str) -> DataFrame:
    """Per submission: memberships per final grade and percentage sent to review."""
    run = _run(spark, location)
    return reports.submission_review_rate(reports.graded_memberships(run.final, run.member_rows), run.policy)


# -- review queue ----------------------------------------------------------------

def review_queue(spark: SparkSession, location: str) -> DataFrame:
    """Results sent to review, with the reasons that sent each one."""
    run = _run(spark, location)
    return reports.review_queue(run.graded, run.policy)


def review_reason_tally(spark: SparkSession, location: str) -> DataFrame:
    """Results sent to review per reason."""
    return reports.review_reason_tally(review_queue(spark, location))


def ungraded_results(spark: SparkSession, location: str) -> DataFrame:
    """Review rows with a null or blank final grade, with their membership count."""
    run = _run(spark, location)
    final = F.col("final_DQL")
    return run.graded.where(final.isNull() | (final == "")).select(
        "ResultID", "CharID", "AgencyPREC", "prelim_DQL", "final_DQL", "k"
    )


def grade_agreement_with_org(spark: SparkSession, location: str) -> DataFrame:
    """Cross-tabulation of the organisation's own DQL against the final grade."""
    review = _run(spark, location).review
    return review.groupBy("QCorigDQL", "final_DQL").agg(F.count(F.lit(1)).cast("bigint").alias("n")).withColumn(
        "agrees", F.coalesce(F.col("QCorigDQL") == F.col("final_DQL"), F.lit(False))
    )


def grade_changes_vs_stored(spark: SparkSession, location: str) -> DataFrame:
    """Pending results whose final grade differs from the stored DQL."""
    graded = _run(spark, location).graded
    return graded.where(~F.col("final_DQL").eqNullSafe(F.col("StoredDQL"))).select(
        "ResultID", "CharID", F.col("StoredDQL").alias("stored_DQL"), "final_DQL"
    )


def grade_lineage(spark: SparkSession, location: str) -> DataFrame:
    """Per pending result: memberships, candidate source and count, and both grades."""
    run = _run(spark, location)
    return graded_results(resolve.grade_lineage(run.resolution), run.classified, run.policy).select(
        "ResultID", "k", "source", "n_candidates", "prelim_DQL", "final_DQL"
    )


def multi_group_results(spark: SparkSession, location: str) -> DataFrame:
    """Pending results with more than one membership, their groups and resolved grade."""
    run = _run(spark, location)
    groups = run.member_rows.groupBy("ResultID").agg(
        F.count(F.lit(1)).cast("bigint").alias("k"),
        F.array_sort(F.collect_set("ActGrpID")).alias("groups"),
    ).where(F.col("k") > 1)
    return groups.join(run.resolved, "ResultID", "left").select(
        "ResultID", "k", F.size("groups").cast("bigint").alias("n_groups"), "groups", "prelim_DQL"
    )


def spread_gap_results(spark: SparkSession, location: str) -> DataFrame:
    """Results of mixed groups that take no spread grade."""
    run = _run(spark, location)
    gaps = run.resolution.where(F.col("mixed") & F.col("spread_set").isNull())
    return resolve.resolve_conflicts(gaps, keep=["StartDateTime", "AgencyPREC"])


def mixed_group_spread_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per mixed group key: duplicates, grades, results and how many took a spread grade."""
    run = _run(spark, location)
    tl = run.timeline_keys
    dup = F.col("is_duplicate")
    base = tl.groupBy(*GROUP_KEY).agg(
        F.max("m").cast("bigint").alias("m"),
        F.countDistinct(F.when(dup, F.col("ResultID"))).cast("bigint").alias("duplicates"),
        F.countDistinct(F.when(dup, F.col("AgencyPREC"))).cast("bigint").alias("distinct_grades"),
        F.countDistinct("ResultID").cast("bigint").alias("results"),
    )
    matched = spread.spread_matches(tl, run.thresholds, run.hot_group_keys)
    spread_n = matched.groupBy(*GROUP_KEY).agg(F.countDistinct("ResultID").alias("_spread"))
    out = base.join(spread_n, GROUP_KEY, "left").withColumn(
        "spread", F.coalesce(F.col("_spread"), F.lit(0)).cast("bigint")
    )
    return out.select(*GROUP_KEY, "m", "duplicates", "distinct_grades", "results", "spread",
                      (F.col("results") - F.col("spread")).cast("bigint").alias("unspread"))


# -- group grade reports ---------------------------------------------------------

def group_grade_marker_tally(spark: SparkSession, location: str) -> DataFrame:
    """Group rows per grade or marker, and how many are pool rows."""
    run = _profile_run(spark, location)
    return run.grades.groupBy("group_grade").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("ActGrpID") == run.policy.pool_group).cast("bigint").alias("pool_rows"),
    )


def fallback_graded_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group rows graded by the submission fallback (no A, B or C in the group)."""
    run = _profile_run(spark, location)
    g = graded_profile(run.profile, run.policy)
    grade = F.col("group_grade")
    reached = (
        grade.isNotNull() & ~grade.startswith(run.policy.qc_marker_prefix)
        & (F.col("share_a") == 0) & (F.col("share_b") == 0) & (F.col("share_c") == 0)
    )
    return g.where(reached).select(
        "ActGrpID", "CharID", "SubID", "group_grade", "qc_count", "sub_dup_count", "sub_qc_count",
        "sub_share_a", "sub_share_b",
    )


def under_covered_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group rows that failed the duplicate coverage test."""
    run = _profile_run(spark, location)
    g = graded_profile(run.profile, run.policy)
    return g.where(F.col("group_grade").startswith(run.policy.qc_marker_prefix)).select(
        "ActGrpID", "CharID", "SubID", "group_grade", "dup_count", "nondup_count"
    )


def qc_missing_grades(spark: SparkSession, location: str) -> DataFrame:
    """Group keys whose QC samples include null or blank precision grades."""
    qc = _run(spark, location).qc
    p = F.col("AgencyPREC")
    return qc.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("qc_count"),
        F.count_if(p.isNull()).cast("bigint").alias("null_grades"),
        F.count_if(p == "").cast("bigint").alias("blank_grades"),
    ).where((F.col("null_grades") + F.col("blank_grades")) > 0)


def pool_membership_share(spark: SparkSession, location: str) -> DataFrame:
    """Per characteristic: memberships, those in the pool, and the pool's submissions."""
    run = _run(spark, location)
    pool = F.col("ActGrpID") == run.policy.pool_group
    sub = F.col("SubID")
    return run.members.groupBy("CharID").agg(
        F.count(F.lit(1)).cast("bigint").alias("memberships"),
        F.count_if(pool).cast("bigint").alias("pool"),
        (F.countDistinct(F.when(pool, sub)) + F.when(F.count_if(pool & sub.isNull()) > 0, 1).otherwise(0))
        .cast("bigint").alias("pool_submissions"),
    ).select("CharID", "memberships", "pool", (F.col("pool") / F.col("memberships")).alias("pool_share"),
             "pool_submissions")


def precision_grades_by_qc_type(spark: SparkSession, location: str) -> DataFrame:
    """Precision grades per QC sample type among pending results (each result once)."""
    run = _run(spark, location)
    qc = run.res_act.where(is_qc_sample(F.col("ActivityType"), run.policy))
    return qc.groupBy("ActivityType", "AgencyPREC").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def qc_coverage_by_submission(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate coverage of pending results per submission key, against the 10% target."""
    run = _run(spark, location)
    t = F.col("ActivityType")
    dup = is_duplicate(t, run.policy)
    agg = run.res_act.groupBy("SubID", "CharID").agg(
        F.count_if(dup).cast("bigint").alias("duplicates"),
        F.count_if(t.isNotNull() & ~dup).cast("bigint").alias("others"),
        F.count_if(t.isNull()).cast("bigint").alias("untyped"),
    )
    return agg.withColumns({
        "coverage_pct": F.try_divide(F.col("duplicates") * 100.0, F.col("others").cast("double")),
        "meets_target": F.col("duplicates") * run.policy.coverage_ratio >= F.col("others"),
    })


# -- final grade summaries -------------------------------------------------------

def final_grade_by_characteristic(spark: SparkSession, location: str) -> DataFrame:
    """Final grade counts per characteristic."""
    review = _run(spark, location).review
    return review.groupBy("CharID", "final_DQL").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def final_grade_by_submission(spark: SparkSession, location: str) -> DataFrame:
    """Per submission: results per final grade (each result once) and the share sent to review."""
    run = _run(spark, location)
    counts = reports.final_grade_counts(run.graded, ["SubID"], run.policy)
    known = F.col("n_a") + F.col("n_b") + F.col("n_c") + F.col("n_e") + F.col("n_anom")
    return counts.select(
        "SubID", "results", "n_a", "n_b", "n_c", "n_e", "n_anom",
        (F.col("results") - known).cast("bigint").alias("n_other"),
        (F.col("n_anom") * 100.0 / F.col("results")).alias("pct_review"),
    )


def station_grade_summary(spark: SparkSession, location: str) -> DataFrame:
    """Final grade counts per monitoring location and characteristic."""
    run = _run(spark, location)
    located = attach_activity(run.review, run.tables.activities, ["MLocID"])
    counts = reports.final_grade_counts(located, ["MLocID", "CharID"], run.policy)
    return counts.select("MLocID", "CharID", "results", "n_a", "n_b", "n_c", "n_e", "n_anom")


def monthly_grade_trend(spark: SparkSession, location: str) -> DataFrame:
    """Final grade counts per calendar month of sampling."""
    review = _run(spark, location).review
    month = F.trunc(F.col("StartDateTime").cast("date"), "month").alias("month")
    return review.groupBy(month, "final_DQL").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def anomaly_rate_by_characteristic(spark: SparkSession, location: str) -> DataFrame:
    """Per characteristic: results, those with counted anomalies and those sent to review."""
    run = _run(spark, location)
    agg = run.review.groupBy("CharID").agg(
        F.count(F.lit(1)).cast("bigint").alias("results"),
        F.count_if(reports.any_counted_anomaly()).cast("bigint").alias("flagged"),
        F.count_if(F.col("final_DQL") == run.policy.review_grade).cast("bigint").alias("reviewed"),
    )
    return agg.withColumn("review_pct", F.col("reviewed") * 100.0 / F.col("results"))


def submission_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """One scorecard per submission: volume, QC, duplicates, groups, grades and review share."""
    run = _run(spark, location)
    policy = run.policy
    t = F.col("ActivityType")
    final = F.col("final_DQL")
    cards = run.graded.groupBy("SubID").agg(
        F.count(F.lit(1)).cast("bigint").alias("results"),
        F.count_if(is_qc_sample(t, policy)).cast("bigint").alias("qc"),
        F.count_if(is_duplicate(t, policy)).cast("bigint").alias("duplicates"),
        F.count_if(final.isin(*policy.grades)).cast("bigint").alias("graded"),
        F.count_if(final == policy.review_grade).cast("bigint").alias("review"),
        F.min("StartDateTime").alias("first_sample"),
        F.max("StartDateTime").alias("last_sample"),
    )
    groups = run.member_keys.groupBy(F.col("SubID").alias("_sub")).agg(
        F.countDistinct("ActGrpID").cast("bigint").alias("groups"))
    joined = cards.join(groups, F.col("SubID").eqNullSafe(F.col("_sub")), "left")
    return joined.select(
        "SubID", "results", "qc", "duplicates", F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
        "graded", "review", (F.col("review") * 100.0 / F.col("results")).alias("review_pct"),
        "first_sample", "last_sample",
    )


# -- anomaly reports ---------------------------------------------------------------

def _flags(run: GradingRun) -> DataFrame:
    return audits.flags_with_pending(run.classified, run.pending)


def anomaly_code_tally(spark: SparkSession, location: str) -> DataFrame:
    """Anomaly flags per review code, over all flags and over pending results."""
    return audits.anomaly_code_tally(_flags(_run(spark, location)))


def unknown_anomaly_types(spark: SparkSession, location: str) -> DataFrame:
    """Unknown anomaly types and how many results they silence."""
    return audits.unknown_anomaly_types(_flags(_run(spark, location)))


def hidden_anomaly_results(spark: SparkSession, location: str) -> DataFrame:
    """Pending results whose review-triggering flags are hidden by an unknown flag."""
    run = _run(spark, location)
    code = F.col("code")
    per_result = run.classified.groupBy("ResultID").agg(
        F.count_if(code.isin(*REVIEW_TRIGGER_CODES)).cast("bigint").alias("known_flags"),
        F.count_if(code.isNull()).cast("bigint").alias("unknown_flags"),
    ).where((F.col("known_flags") > 0) & (F.col("unknown_flags") > 0))
    return per_result.join(run.final, "ResultID", "inner")


def submission_percentile_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Submission and station percentile-tail anomaly flags for all measured results."""
    tables = read_tables(spark, location)
    return detection.submission_percentile_anomalies(tables.results, tables.activities)


def ambient_percentile_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Ambient percentile-tail flags and violations of the standards stored beside the results."""
    tables = read_tables(spark, location)
    standards = read_table(spark, location, "wq_standards")
    return detection.ambient_percentile_anomalies(tables.results, tables.activities, standards)


# -- source table audits ------------------------------------------------------------

def validate_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Input rows that break links or codes grading relies on, one row per issue.

    The rows are written to a quarantine table and returned from there.
    """
    quarantine = sinks.work_location(spark, "quarantine")
    version = export_jobs.quarantine_job(spark, location, quarantine)
    return sinks.read_published_parquet(spark, quarantine, version)


def orphan_results(spark: SparkSession, location: str) -> DataFrame:
    """Pending results whose activity cannot be found, with a likely intended one."""
    run = _run(spark, location)
    return audits.orphan_results(run.pending, run.tables.activities)


def repeated_memberships(spark: SparkSession, location: str) -> DataFrame:
    """Activity-to-group links stored more than once."""
    return audits.repeated_memberships(read_tables(spark, location).activity_groups)


def repeated_result_entries(spark: SparkSession, location: str) -> DataFrame:
    """Measurements stored twice under different result IDs."""
    return audits.repeated_result_entries(read_tables(spark, location).results)


def status_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Results per stored status and whether it is graded."""
    return audits.status_breakdown(read_tables(spark, location).results)


def activity_type_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per activity type: role in grading, activities and pending results."""
    run = _run(spark, location)
    return audits.activity_type_profile(run.tables.activities, run.pending, run.policy)
