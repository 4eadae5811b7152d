"""QC profile and group grades (duplicate coverage and precision-grade mixes).

All counts come from one aggregation of the memberships per
(ActGrpID, CharID, SubID). Group-key and submission-key figures are sums
over that aggregated table, joined back with one row per key; this replaces
separate aggregates and full outer joins of the memberships. Every
aggregation combines map-side, and the joins back can be split for skew, so
a hot group (such as the pool) or a large submission costs no more than any
other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from qcgrade.functions.columns import is_duplicate, is_qc_sample
from qcgrade.operators.skew import join_splitting_hot_keys
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy

GROUP_KEY = ["ActGrpID", "CharID"]
SUBMISSION_KEY = ["SubID", "CharID"]
PROFILE_KEY = ["ActGrpID", "CharID", "SubID"]
_LETTERS = ("a", "b", "c", "e")


def membership_stats(members: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Counts per (ActGrpID, CharID, SubID) from which every profile figure derives.

    Accepts memberships, or distinct memberships weighted by their repeat
    count `mn`.
    """
    t, p = F.col("ActivityType"), F.col("AgencyPREC")
    weight = F.col("mn") if "mn" in members.columns else F.lit(1)

    def count(pred):
        return F.sum(F.when(pred, weight).otherwise(0)).cast("bigint")

    qc = is_qc_sample(t, policy)
    grade_counts = [count(qc & (p == grade)).alias(f"n_qc_{letter}") for letter, grade in zip(_LETTERS, policy.grades)]
    return members.groupBy(*PROFILE_KEY).agg(
        F.sum(weight).cast("bigint").alias("n_rows"),
        count(t.isNull()).alias("n_untyped"),
        count(is_duplicate(t, policy)).alias("n_dup"),
        count(qc).alias("n_qc"),
        count(qc & p.isNull()).alias("n_qc_null"),
        *grade_counts,
    )


def added_stats(stats: DataFrame) -> DataFrame:
    """Profile counts of several sets of memberships added up."""
    return stats.groupBy(*PROFILE_KEY).agg(*[F.sum(c).alias(c) for c in stats.columns if c not in PROFILE_KEY])


def _grade_mix(stats: DataFrame, key: list[str], prefix: str, count_name: str) -> DataFrame:
    agg = stats.groupBy(*key).agg(
        F.sum("n_qc").alias("_qc"),
        F.sum("n_qc_null").alias("_null"),
        *[F.sum(f"n_qc_{x}").alias(f"_{x}") for x in _LETTERS],
    ).where(F.col("_qc") > 0)
    known = F.col("_null") == 0
    counts = {f"{prefix}count_{x}": F.when(known, F.col(f"_{x}")).cast("bigint") for x in _LETTERS}
    shares = {
        f"{prefix}share_{x}": (F.col(f"{prefix}count_{x}") / F.col("_qc")).cast("double")
        for x in _LETTERS
    }
    out = agg.withColumn(count_name, F.col("_qc").cast("bigint")).withColumns(counts).withColumns(shares)
    return out.select(*key, count_name, *counts, *shares)


def group_grade_mix(stats: DataFrame) -> DataFrame:
    """Per group key with QC samples: QC count and count and share of A, B, C, E.

    One null precision grade in the key makes all counts and shares null.
    """
    return _grade_mix(stats, GROUP_KEY, "", "qc_count")


def submission_grade_mix(stats: DataFrame) -> DataFrame:
    """Per submission key with QC samples: QC count and count and share of A, B, C, E."""
    out = _grade_mix(stats, SUBMISSION_KEY, "sub_", "sub_qc_count")
    return out


def submission_duplicate_counts(stats: DataFrame) -> DataFrame:
    """Duplicate memberships per submission key; null if any membership is untyped."""
    return stats.groupBy(*SUBMISSION_KEY).agg(
        F.when(F.sum("n_untyped") == 0, F.sum("n_dup")).cast("bigint").alias("sub_dup_count")
    )


# A submission key joins on (SubID is null, SubID or '', CharID): an equi-join
# key under which a null SubID is one value of its own.
SUBMISSION_JOIN = ["_sub_is_null", "_sub_value", "CharID"]


def with_submission_key(df: DataFrame) -> DataFrame:
    """`df` with the columns of `SUBMISSION_JOIN`."""
    return df.withColumns(
        {"_sub_is_null": F.col("SubID").isNull(), "_sub_value": F.coalesce(F.col("SubID"), F.lit(""))}
    )


def group_totals(stats: DataFrame) -> DataFrame:
    """Per group key: QC samples, null grades and grade counts over all its submissions."""
    return stats.groupBy(*GROUP_KEY).agg(
        F.sum("n_qc").alias("_g_qc"),
        F.sum("n_qc_null").alias("_g_null"),
        *[F.sum(f"n_qc_{x}").alias(f"_g_{x}") for x in _LETTERS],
    )


def submission_totals(stats: DataFrame) -> DataFrame:
    """Per submission key: untyped and duplicate memberships, QC samples and grade counts."""
    return with_submission_key(stats).groupBy(*SUBMISSION_JOIN).agg(
        F.sum("n_untyped").alias("_s_untyped"),
        F.sum("n_dup").alias("_s_dup"),
        F.sum("n_qc").alias("_s_qc"),
        F.sum("n_qc_null").alias("_s_null"),
        *[F.sum(f"n_qc_{x}").alias(f"_s_{x}") for x in _LETTERS],
    )


def with_totals(stats: DataFrame, hot_groups: list | None = None, hot_submissions: list | None = None) -> DataFrame:
    """Profile rows with their group-key and submission-key totals attached.

    The totals are aggregates with one row per key joined back, rather than
    windows, so that a submission or group with many profile rows is split
    across tasks (`hot_*` list such keys; see `operators.skew`).
    """
    keyed = with_submission_key(stats)
    joined = join_splitting_hot_keys(keyed, group_totals(stats), GROUP_KEY, "inner", hot_groups)
    return join_splitting_hot_keys(joined, submission_totals(stats), SUBMISSION_JOIN, "inner", hot_submissions)


def group_duplicate_counts(stats: DataFrame, hot_groups: list | None = None,
                           hot_submissions: list | None = None) -> DataFrame:
    """Duplicates and non-duplicates per profile row, with the submission's duplicates."""
    t = with_totals(stats, hot_groups, hot_submissions)
    known = F.col("n_untyped") == 0
    return t.select(
        *PROFILE_KEY,
        F.when(known, F.col("n_dup")).cast("bigint").alias("dup_count"),
        F.when(known, F.col("n_rows") - F.col("n_dup")).cast("bigint").alias("nondup_count"),
        F.when(F.col("_s_untyped") == 0, F.col("_s_dup")).cast("bigint").alias("sub_dup_count"),
    )


PROFILE_COLUMNS = [
    "ActGrpID", "CharID", "SubID", "dup_count", "nondup_count", "sub_dup_count", "qc_count",
    "share_a", "share_b", "share_c", "share_e", "sub_qc_count",
    "sub_share_a", "sub_share_b", "sub_share_c", "sub_share_e",
]


def qc_profile(stats: DataFrame, hot_groups: list | None = None, hot_submissions: list | None = None) -> DataFrame:
    """One profile per (ActGrpID, CharID, SubID) with every missing number set to 0.

    Besides the published columns it carries the exact grade counts behind the
    shares (`_grp_*`, `_sub_*`, 0 where a share is 0), so that grading can test
    share equalities on integers.
    """
    t = with_totals(stats, hot_groups, hot_submissions)
    known = F.col("n_untyped") == 0
    qc_count, sub_qc = F.col("_g_qc"), F.col("_s_qc")
    grp_known = (F.col("_g_null") == 0) & (qc_count > 0)
    sub_known = (F.col("_s_null") == 0) & (sub_qc > 0)
    cols = {
        "dup_count": F.when(known, F.col("n_dup")).otherwise(0),
        "nondup_count": F.when(known, F.col("n_rows") - F.col("n_dup")).otherwise(0),
        "sub_dup_count": F.when(F.col("_s_untyped") == 0, F.col("_s_dup")).otherwise(0),
        "qc_count": qc_count,
        "sub_qc_count": sub_qc,
    }
    for x in _LETTERS:
        cols[f"_grp_{x}"] = F.when(grp_known, F.col(f"_g_{x}")).otherwise(0)
        cols[f"_sub_{x}"] = F.when(sub_known, F.col(f"_s_{x}")).otherwise(0)
    out = t.select(*PROFILE_KEY, *[c.cast("bigint").alias(n) for n, c in cols.items()])
    shares = {}
    for x in _LETTERS:
        shares[f"share_{x}"] = F.when(F.col("qc_count") > 0, F.col(f"_grp_{x}") / F.col("qc_count")).otherwise(0.0)
        shares[f"sub_share_{x}"] = F.when(
            F.col("sub_qc_count") > 0, F.col(f"_sub_{x}") / F.col("sub_qc_count")
        ).otherwise(0.0)
    out = out.withColumns(shares)
    internal = [f"_grp_{x}" for x in _LETTERS] + [f"_sub_{x}" for x in _LETTERS]
    return out.select(*PROFILE_COLUMNS, *internal)


def published_profile(profile: DataFrame) -> DataFrame:
    """The profile without its internal count columns."""
    return profile.select(*PROFILE_COLUMNS)


def group_grade_expr(policy: GradingPolicy = DEFAULT_POLICY):
    """Rule for a profile row's grade; the first case that holds wins.

    (1) no duplicates and no other rows: null; (2) 10 * duplicates < others:
    'QC p%' with p = floor(100 * duplicates / others); (3) all QC grades A, B
    or C: that grade; (4) no A, B or C: the submission fallback B or E;
    (5) otherwise 'Mixed'.
    """
    q, n = F.col("dup_count"), F.col("nondup_count")
    qc = F.col("qc_count")
    pct = F.expr("(100 * dup_count) div nondup_count").cast("string")
    a_num, a_den = policy.fallback_a_share
    sub_qc = F.col("sub_qc_count")
    fallback = (
        (F.col("sub_dup_count") > policy.fallback_min_duplicates)
        & (sub_qc > 0)
        & (F.col("_sub_a") + F.col("_sub_b") == sub_qc)
        & (F.col("_sub_a") * a_den >= sub_qc * a_num)
    )
    none_abc = (F.col("_grp_a") == 0) & (F.col("_grp_b") == 0) & (F.col("_grp_c") == 0)
    return (
        F.when((q == 0) & (n == 0), F.lit(None).cast("string"))
        .when(q * policy.coverage_ratio < n, F.concat(F.lit(policy.qc_marker_prefix), pct, F.lit("%")))
        .when((qc > 0) & (F.col("_grp_a") == qc), F.lit(policy.grades[0]))
        .when((qc > 0) & (F.col("_grp_b") == qc), F.lit(policy.grades[1]))
        .when((qc > 0) & (F.col("_grp_c") == qc), F.lit(policy.grades[2]))
        .when(none_abc, F.when(fallback, F.lit(policy.fallback_grade)).otherwise(F.lit(policy.fallback_else_grade)))
        .otherwise(F.lit(policy.mixed_marker))
    )


def grade_groups(profile: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """A grade or marker per profile row: A, B, C, E, 'QC n%', 'Mixed' or null."""
    return profile.select(*PROFILE_KEY, group_grade_expr(policy).alias("group_grade"))


def graded_profile(profile: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The profile with its grade, for reports that explain grades."""
    return profile.withColumn("group_grade", group_grade_expr(policy))


def mixed_groups(grades: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Profile rows whose QC grades disagree (graded 'Mixed')."""
    return grades.where(F.col("group_grade") == policy.mixed_marker).select(*PROFILE_KEY)
