"""Checks of the source tables: broken links, unknown codes, repeated rows.

These find the input rows that make grading surprising (results with no
activity, repeated junction rows, unknown anomaly types) so that data
stewards can correct them. Inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from qcgrade.functions.columns import grade_role, is_pending
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy
from qcgrade.sources.readers import SourceTables

ISSUE_COLUMNS = ["table_name", "row_key", "issue"]


def _issues(df: DataFrame, table: str, key: str, issue: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                     F.lit(issue).alias("issue"))


def validate_inputs(tables: SourceTables, classified: DataFrame) -> DataFrame:
    """One row per failing input row and issue, over all rows of every table."""
    res, act, grp, anom = tables.results, tables.activities, tables.activity_groups, tables.anomalies
    act_ids = act.select("ActivityID")
    parts = [
        _issues(res.where(F.col("ActivityID").isNull()), "results", "ResultID", "null_activity"),
        _issues(res.where(F.col("ActivityID").isNotNull()).join(act_ids, "ActivityID", "left_anti"),
                "results", "ResultID", "unknown_activity"),
        _issues(act.where(F.col("ActivityType").isNull()), "activities", "ActivityID", "null_type"),
        _issues(act.where(F.col("StartDateTime").isNull()), "activities", "ActivityID", "null_time"),
        _issues(act.where(F.col("SubID").isNull()), "activities", "ActivityID", "null_submission"),
        _issues(grp.join(act_ids, "ActivityID", "left_anti"), "activity_groups", "ActivityID",
                "unknown_activity"),
        _issues(grp.where(F.col("ActGrpID").isNull()), "activity_groups", "ActivityID", "null_group"),
        _issues(
            grp.groupBy(*grp.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1)
            .withColumn("_extra", F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("_copies")))),
            "activity_groups", "ActivityID", "repeated_row",
        ),
        _issues(classified.where(F.col("code").isNull()), "anomalies", "AnomalyID", "unknown_type"),
        _issues(anom.join(res.select("ResultID"), "ResultID", "left_anti"), "anomalies", "AnomalyID",
                "unknown_result"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_results(pending: DataFrame, activities: DataFrame) -> DataFrame:
    """Pending results with no exactly matching activity, and a likely intended one.

    The near match compares IDs trimmed of surrounding white space and without
    letter case; it is given only when exactly one activity matches that way.
    """
    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    unmatched = pending.where(F.col("ActivityID").isNotNull()).join(
        activities.select("ActivityID"), "ActivityID", "left_anti"
    )
    candidates = activities.groupBy(norm(F.col("ActivityID")).alias("_norm")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ActivityID").alias("_id")
    )
    matched = unmatched.withColumn("_norm", norm(F.col("ActivityID"))).join(candidates, "_norm", "left")
    with_near = matched.select(
        "ResultID", "ActivityID", "CharID", F.when(F.col("_n") == 1, F.col("_id")).alias("near_match")
    )
    nulls = pending.where(F.col("ActivityID").isNull()).select(
        "ResultID", "ActivityID", "CharID", F.lit(None).cast("string").alias("near_match")
    )
    return with_near.unionByName(nulls)


def repeated_memberships(activity_groups: DataFrame) -> DataFrame:
    """(ActivityID, ActGrpID) links stored in two or more junction rows."""
    return (
        activity_groups.groupBy("ActivityID", "ActGrpID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def repeated_result_entries(results: DataFrame) -> DataFrame:
    """Measurements stored twice: same activity, characteristic, value and unit."""
    keyed = results.where(
        F.col("ActivityID").isNotNull() & F.col("CharID").isNotNull() & F.col("Result").isNotNull()
    )
    return (
        keyed.groupBy("ActivityID", "CharID", "Result", "Unit")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
             F.array_sort(F.collect_list("ResultID")).alias("result_ids"))
        .where(F.col("copies") >= 2)
    )


def status_breakdown(results: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows per stored status, and whether that status is graded."""
    return results.groupBy("RsltStatus").agg(F.count(F.lit(1)).cast("bigint").alias("n")).withColumn(
        "graded", F.coalesce(is_pending(F.col("RsltStatus"), policy), F.lit(False))
    )


def activity_type_profile(activities: DataFrame, pending: DataFrame,
                          policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per stored activity type: its role, its activities and their pending results."""
    per_activity = pending.where(F.col("ActivityID").isNotNull()).groupBy("ActivityID").agg(
        F.count(F.lit(1)).alias("_pending")
    )
    joined = activities.select("ActivityID", "ActivityType").join(per_activity, "ActivityID", "left")
    return joined.groupBy("ActivityType").agg(
        F.count(F.lit(1)).cast("bigint").alias("activities"),
        F.coalesce(F.sum("_pending"), F.lit(0)).cast("bigint").alias("pending"),
    ).select("ActivityType", grade_role(F.col("ActivityType"), policy).alias("role"), "activities", "pending")


def flags_with_pending(classified: DataFrame, pending: DataFrame) -> DataFrame:
    """Anomaly flags with a flag telling whether their result is pending."""
    ids = pending.select("ResultID", F.lit(True).alias("_pending"))
    return classified.join(ids, "ResultID", "left").withColumn(
        "is_pending", F.coalesce(F.col("_pending"), F.lit(False))
    ).drop("_pending")


def unknown_anomaly_types(flags: DataFrame) -> DataFrame:
    """Anomaly types outside the known ones, with the results they silence."""
    unknown = flags.where(F.col("code").isNull())
    return unknown.groupBy("AnomalyType").agg(
        F.count(F.lit(1)).cast("bigint").alias("flags"),
        F.countDistinct("ResultID").cast("bigint").alias("results"),
        F.countDistinct(F.when(F.col("is_pending"), F.col("ResultID"))).cast("bigint").alias("pending"),
    )


def anomaly_code_tally(flags: DataFrame) -> DataFrame:
    """Flags per review code (null code one value), over all flags and pending results."""
    return flags.groupBy("code").agg(
        F.count(F.lit(1)).cast("bigint").alias("flags"),
        F.countDistinct("ResultID").cast("bigint").alias("results"),
        F.count_if(F.col("is_pending")).cast("bigint").alias("pending_flags"),
    )
