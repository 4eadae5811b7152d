"""Reports over the review table and the group memberships.

All reports are aggregations that combine map-side before their shuffle, so
a large submission or the pool group does not concentrate work in one task.
Counts over memberships follow the grading rule that one unknown grade makes
the group's counts unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from qcgrade.functions.columns import count_unless_unknown
from qcgrade.operators.anomalies import COUNTED_CODES, review_reasons
from qcgrade.operators.skew import join_splitting_hot_keys
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy

_FINAL = ("a", "b", "c", "e")


def grade_tally(review: DataFrame) -> DataFrame:
    """Rows per final grade; null and '' are separate groups."""
    return review.groupBy("final_DQL").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def reconcile_counts(pending: DataFrame, review: DataFrame) -> DataFrame:
    """One row: rows to grade, rows graded and 100 * in / out (null when nothing was graded).

    Both counts come from one aggregation over the two tables' rows, each
    tagged with the side it counts for.
    """
    sides = pending.select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        review.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    )
    counts = sides.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_out"),
    )
    return counts.select(
        "rows_in", "rows_out",
        F.try_divide(F.col("rows_in") * 100.0, F.col("rows_out").cast("double")).alias("pct_successful"),
    )


def graded_memberships(final: DataFrame, members: DataFrame) -> DataFrame:
    """Each membership with its result's final grade."""
    return members.select("ResultID", "ActGrpID", "CharID", "SubID", "ActivityID").join(
        final.select("ResultID", "final_DQL"), "ResultID", "left"
    )


def _grade_sums(policy: GradingPolicy, prefix: str = "sum_") -> list:
    final = F.col("final_DQL")
    names = [f"{prefix}{x}" for x in _FINAL] + [f"{prefix}anom"]
    values = list(policy.grades) + [policy.review_grade]
    return [count_unless_unknown(final == v, final).alias(n) for n, v in zip(names, values)]


def _total(prefix: str = "sum_"):
    cols = [F.col(f"{prefix}{x}") for x in _FINAL] + [F.col(f"{prefix}anom")]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("bigint").alias("total")


def group_grade_rollup(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per ActGrpID across characteristics: its submission and memberships per final grade.

    The submission is that of the membership with the smallest (ActivityID,
    ResultID), memberships without an activity sorting last.
    """
    order = F.struct(F.col("ActivityID").isNull(), F.col("ActivityID"), F.col("ResultID"))
    agg = graded.groupBy("ActGrpID").agg(F.min_by("SubID", order).alias("SubID"), *_grade_sums(policy))
    return agg.select("ActGrpID", "SubID", *[f"sum_{x}" for x in _FINAL], "sum_anom", _total())


def clean_groups(rollup: DataFrame) -> DataFrame:
    """Groups in which no membership was sent to review (unknown counts excluded)."""
    return rollup.where(F.col("sum_anom") == 0)


def clean_group_results(clean: DataFrame, members: DataFrame, hot: list | None = None) -> DataFrame:
    """Memberships of clean groups, without grades.

    `hot` lists groups too large for one shuffle partition (see `operators.skew`).
    """
    return join_splitting_hot_keys(members, clean.select("ActGrpID"), ["ActGrpID"], "left_semi", hot).select(
        "ResultID", "ActivityID", "CharID", "SubID", "ActivityType", "StartDateTime",
        "AgencyPREC", "ActGrpID",
    )


def submission_review_rate(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per submission: memberships per final grade and the percentage sent to review."""
    agg = graded.groupBy("SubID").agg(*_grade_sums(policy))
    out = agg.select("SubID", *[f"sum_{x}" for x in _FINAL], "sum_anom", _total())
    return out.withColumn(
        "pct_anom", F.try_divide(F.col("sum_anom") * 100.0, F.col("total").cast("double"))
    )


def final_grade_counts(df: DataFrame, keys: list[str], policy: GradingPolicy = DEFAULT_POLICY,
                       prefix: str = "n_") -> DataFrame:
    """Rows per key and per exact final grade A, B, C, E and Anom (nulls never null counts)."""
    final = F.col("final_DQL")
    values = list(policy.grades) + [policy.review_grade]
    names = [f"{prefix}{x}" for x in _FINAL] + [f"{prefix}anom"]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("results"),
        *[F.count_if(final == v).cast("bigint").alias(n) for n, v in zip(names, values)],
    )


def review_queue(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Results sent to review with the reasons that sent each one, from review rows with their SubID."""
    sent = graded.where(F.col("final_DQL") == policy.review_grade)
    reasons = review_reasons(policy)
    return sent.select(
        "ResultID", "CharID", "SubID", "prelim_DQL", *[c.alias(n) for n, c in reasons.items()]
    )


REVIEW_REASONS = {
    "marker": "by_marker",
    "ambient_99": "by_ambient_99",
    "wqs": "by_wqs",
    "submission_ambient_95": "by_submission_ambient_95",
}


def review_reason_tally(queue: DataFrame) -> DataFrame:
    """Exactly one row per reason with the number of queued results it applies to."""
    counts = queue.agg(*[F.count_if(F.col(c)).alias(r) for r, c in REVIEW_REASONS.items()])
    stack = ", ".join(f"'{r}', `{r}`" for r in REVIEW_REASONS)
    return counts.select(F.expr(f"stack({len(REVIEW_REASONS)}, {stack}) AS (reason, n)")).select(
        "reason", F.col("n").cast("bigint")
    )


def any_counted_anomaly():
    return F.greatest(*[F.col(c) for c in COUNTED_CODES]) > 0
