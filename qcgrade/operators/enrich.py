"""Pending results, their activities and their activity-group memberships.

Results join activities and the activity-group junction on ActivityID. Both
joins use one key expression, so Spark shuffles the results once and the
second join reuses the first join's partitioning. Results without an
ActivityID would all hash to one shuffle partition; their key falls back to
the ResultID, which spreads them evenly, and an explicit condition keeps
them from matching anything. The key is an expression rather than a column, so
it isn't shuffled beside the ActivityID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.functions.columns import is_pending, is_qc_sample
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy

PENDING_COLUMNS = ["ResultID", "ActivityID", "CharID", "Result", "AgencyPREC", "RsltStatus"]
ACTIVITY_COLUMNS = ["SubID", "ActivityType", "StartDateTime"]
MEMBERSHIP_COLUMNS = [
    "ResultID", "ActivityID", "CharID", "SubID", "ActivityType", "StartDateTime",
    "AgencyPREC", "ActGrpID",
]

def pending_results(results: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Results whose status is the pending status, ignoring letter case only."""
    return results.where(is_pending(F.col("RsltStatus"), policy))


def same_activity(df: DataFrame, other: DataFrame, column: str) -> Column:
    """Whether `column` of `other` is the ActivityID of `df`, as a condition of a left join.

    Null ActivityIDs take the (unique) ResultID as shuffle key, so that they don't pile
    into one partition; the second part stops them from matching.
    """
    return (F.coalesce(df["ActivityID"], df["ResultID"]) == other[column]) & df["ActivityID"].isNotNull()


def attach_activity(df: DataFrame, activities: DataFrame, columns: list[str]) -> DataFrame:
    """`df` with the given columns of the activity whose ActivityID matches exactly; no match gives nulls."""
    act = activities.select(F.col("ActivityID").alias("_act_id"), *[F.col(c) for c in columns])
    return df.join(act, same_activity(df, act, "_act_id"), "left").drop("_act_id")


def results_with_activity(pending: DataFrame, activities: DataFrame) -> DataFrame:
    """Each pending result with SubID, ActivityType and StartDateTime of its activity."""
    return attach_activity(pending, activities, ACTIVITY_COLUMNS)


def memberships(res_act: DataFrame, activity_groups: DataFrame,
                policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per pending result and junction row of its ActivityID.

    A result with no junction row, or a junction row with a null group, is
    placed in the pool group. Repeated junction rows repeat the membership.
    """
    links = activity_groups.select(F.col("ActivityID").alias("_grp_act_id"), F.col("ActGrpID").alias("_grp_id"))
    return res_act.join(links, same_activity(res_act, links, "_grp_act_id"), "left").select(
        *[F.col(c) for c in MEMBERSHIP_COLUMNS if c != "ActGrpID"],
        F.coalesce(F.col("_grp_id"), F.lit(policy.pool_group)).alias("ActGrpID"),
    )


def enrich_results(pending: DataFrame, activities: DataFrame, activity_groups: DataFrame,
                   policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Memberships of the pending results (the group and submission keys are column pairs)."""
    return memberships(results_with_activity(pending, activities), activity_groups, policy)


def membership_keys(res_act: DataFrame, activity_groups: DataFrame,
                    policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Distinct memberships with `mn`, how many junction rows repeat each.

    One row per (ResultID, ActGrpID); the other columns depend on the result alone.
    The junction rows are counted before they meet the results, so the memberships
    themselves are never shuffled to find their repeats. They are dealt out by activity,
    which serves the count and the join alike.
    """
    links = activity_groups.select(
        F.col("ActivityID").alias("_grp_act_id"), F.coalesce("ActGrpID", F.lit(policy.pool_group)).alias("_grp_id")
    ).repartition("_grp_act_id").groupBy("_grp_act_id", "_grp_id").agg(F.count(F.lit(1)).alias("_links"))
    return res_act.join(links, same_activity(res_act, links, "_grp_act_id"), "left").select(
        "ResultID", F.coalesce("_grp_id", F.lit(policy.pool_group)).alias("ActGrpID"), "CharID", "SubID", "ActivityID",
        "ActivityType", "StartDateTime", "AgencyPREC", F.coalesce("_links", F.lit(1)).cast("bigint").alias("mn"),
    )


def qc_samples(members: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Memberships that are QC samples: typed, and not exactly a routine type."""
    return members.where(is_qc_sample(F.col("ActivityType"), policy))
