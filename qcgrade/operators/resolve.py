"""From group grades to one preliminary grade per pending result.

Written directly, resolution pairs every membership with every grade row of
its group key and sorts the repeated grades per result. Here each group key is first
reduced to its distinct grades with counts (at most about sixteen), each
membership key to its repeat count, and a result's multiset of grades is
kept as an array of (grade, count) pairs. Selecting the (k-1)-th smallest
grade, counting repeats, is then a running sum over that short array.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.functions.columns import has_own_grade
from qcgrade.operators.enrich import ACTIVITY_COLUMNS
from qcgrade.operators.profile import GROUP_KEY
from qcgrade.operators.skew import join_splitting_hot_keys
from qcgrade.operators.spread import covers
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy


def key_grade_counts(grades: DataFrame) -> DataFrame:
    """Per group key and distinct grade (null included): how many profile rows gave it."""
    return grades.groupBy(*GROUP_KEY, "group_grade").agg(F.count(F.lit(1)).alias("_gn"))


def member_key_counts(member_keys: DataFrame) -> DataFrame:
    """Per result and group key: how many memberships (repeated junction rows count)."""
    return member_keys.select("ResultID", *GROUP_KEY, F.col("mn").alias("_mn"))


def assign_group_grades(member_keys: DataFrame, grades: DataFrame, hot: list | None = None) -> DataFrame:
    """Each membership key with every grade its group key received and how often (n)."""
    joined = join_splitting_hot_keys(member_key_counts(member_keys), key_grade_counts(grades), GROUP_KEY,
                                     "inner", hot)
    return joined.select(
        "ResultID", *GROUP_KEY, "group_grade", (F.col("_mn") * F.col("_gn")).cast("bigint").alias("n")
    )


def membership_counts(member_keys: DataFrame) -> DataFrame:
    """k, the number of memberships of each pending result."""
    return member_keys.groupBy("ResultID").agg(F.sum("mn").cast("bigint").alias("k"))


def key_grades(grades: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per group key: its distinct grades with counts, and the bounds of the grades it spreads by time.

    `ranges` is null for keys that are not mixed.
    """
    lists = key_grade_counts(grades).groupBy(*GROUP_KEY).agg(
        F.collect_list(F.struct(F.col("group_grade").alias("g"), F.col("_gn").alias("n"))).alias("grades"))
    ranges = thresholds.groupBy(*GROUP_KEY).agg(F.collect_list(F.struct("spread_grade", "lo", "hi")).alias("ranges"))
    return lists.join(ranges, GROUP_KEY, "left")


def resolution_inputs(member_keys: DataFrame, grades: DataFrame, thresholds: DataFrame,
                      hot: list | None = None) -> DataFrame:
    """Per pending result: own grade, activity columns, k, group grade multiset and spread set.

    The memberships meet their group keys once, for group grades and spread grades alike.
    Every pending result has a membership, and its other columns are the same in all of
    them. `mixed` tells whether one of its group keys is mixed; `spread_set` is null
    for results that no spread grade covers. Results that keep their own grade have an empty
    `grade_list`, as no group grade counts for them. Few results have several rows to combine, so
    rows are dealt out by result as they are: lists begun before the shuffle would only make it larger.
    """
    own = ["AgencyPREC", *ACTIVITY_COLUMNS]
    members = member_keys.select("ResultID", *GROUP_KEY, *own, F.col("mn").alias("_mn"))
    joined = join_splitting_hot_keys(members, key_grades(grades, thresholds), GROUP_KEY, "inner", hot)
    scaled = F.transform(
        "grades", lambda x: F.struct(x["g"].alias("g"), (x["n"] * F.col("_mn")).cast("bigint").alias("n"))
    )
    covering = F.filter("ranges", lambda x: covers(F.col("StartDateTime"), x["lo"], x["hi"]))
    taken = F.when(F.size(covering) > 0, F.transform(covering, lambda x: x["spread_grade"]))
    needed = F.when(~has_own_grade(F.col("AgencyPREC")), scaled)
    rows = joined.select("ResultID", *own, "_mn", needed.alias("_grades"), taken.alias("_taken"),
                         F.col("ranges").isNotNull().alias("mixed"))
    per_result = rows.repartition("ResultID").groupBy("ResultID").agg(
        *[F.max(c).alias(c) for c in own],
        F.sum("_mn").cast("bigint").alias("k"),
        F.flatten(F.collect_list("_grades")).alias("grade_list"),
        F.flatten(F.collect_list("_taken")).alias("_spread"),
        F.max("mixed").alias("mixed"),
    )
    spread_set = F.when(F.size("_spread") > 0, F.array_distinct(F.array_compact("_spread")))
    return per_result.withColumn("spread_set", spread_set).drop("_spread")


def _kth_smallest(pairs: Column, k: Column) -> Column:
    """The k-th smallest grade of a (g, n) multiset, counting repeats (k >= 1)."""
    start = F.struct(F.lit(0).cast("bigint").alias("acc"), F.lit(None).cast("string").alias("ans"))

    def step(s, x):
        acc = s["acc"] + x["n"]
        return F.struct(
            acc.alias("acc"),
            F.when(s["ans"].isNull() & (acc >= k), x["g"]).otherwise(s["ans"]).alias("ans"),
        )

    return F.aggregate(F.array_sort(pairs), start, step, lambda s: s["ans"])


def _second_greatest_distinct(values: Column) -> Column:
    """The only value of a sorted distinct array, else its second-greatest."""
    return F.when(F.size(values) == 1, F.get(values, 0)).otherwise(F.element_at(values, -2))


def _parts(df: DataFrame) -> dict[str, Column]:
    grade_list = F.col("grade_list")
    spread = F.col("spread_set")
    known = F.filter(grade_list, lambda x: x["g"].isNotNull())
    return {
        "own": has_own_grade(F.col("AgencyPREC")),
        "has_spread": spread.isNotNull() & (F.size(spread) > 0),
        "has_null": F.exists(grade_list, lambda x: x["g"].isNull()),
        "spread_one": _second_greatest_distinct(F.array_sort(spread)),
        "spread_many": F.array_min(spread),
        "group_one": _second_greatest_distinct(F.array_sort(F.array_distinct(F.transform(known, lambda x: x["g"])))),
        "group_many": _kth_smallest(known, F.col("k") - 1),
    }


def prelim_expr(df: DataFrame) -> Column:
    """Rule for the preliminary grade of one result; the first case that holds wins."""
    p = _parts(df)
    k = F.col("k")
    return (
        F.when(p["own"], F.col("AgencyPREC"))
        .when(p["has_spread"] & (k == 1), p["spread_one"])
        .when(p["has_spread"], p["spread_many"])
        .when(p["has_null"], F.lit(None).cast("string"))
        .when(k == 1, p["group_one"])
        .otherwise(p["group_many"])
    )


def resolve_multi_group(inputs: DataFrame) -> DataFrame:
    """One grade per result with k > 1: own, else smallest spread, else (k-1)-th smallest."""
    p = _parts(inputs)
    grade = (
        F.when(p["own"], F.col("AgencyPREC"))
        .when(p["has_spread"], p["spread_many"])
        .when(p["has_null"], F.lit(None).cast("string"))
        .otherwise(p["group_many"])
    )
    return inputs.where(F.col("k") > 1).select("ResultID", "k", grade.alias("grade"))


def resolve_conflicts(inputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly one preliminary grade per pending result, with the `keep` columns of `inputs`."""
    return inputs.select("ResultID", *keep, prelim_expr(inputs).alias("prelim_DQL"))


def _candidates(p: dict[str, Column]) -> Column:
    """The competing grades of one result, each once."""
    group_values = F.array_distinct(F.transform(F.col("grade_list"), lambda x: x["g"]))
    return (
        F.when(p["own"], F.array(F.col("AgencyPREC")))
        .when(p["has_spread"], F.col("spread_set"))
        .otherwise(group_values)
    )


def resolve_to_worst(inputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One preliminary grade per result: the worst candidate other than 'E', whatever its groups.

    'E' if there is no other; null if a candidate is unknown.
    """
    candidates = _candidates(_parts(inputs))
    graded = F.array_max(F.filter(candidates, lambda g: g != "E"))
    worst = F.when(~F.exists(candidates, lambda g: g.isNull()), F.coalesce(graded, F.lit("E")))
    return inputs.select("ResultID", *keep, worst.alias("prelim_DQL"))


def candidate_grades(inputs: DataFrame) -> DataFrame:
    """Competing grades per result: own grade, else spread grades, else group grades."""
    p = _parts(inputs)
    cands = _candidates(p)
    source = F.when(p["own"], F.lit("own")).when(p["has_spread"], F.lit("spread")).otherwise(F.lit("group"))
    return inputs.select("ResultID", F.explode(cands).alias("candidate"), source.alias("source"))


PRELIMINARY_COLUMNS = [
    "ResultID", "ActivityID", "CharID", "SubID", "ActivityType", "StartDateTime", "Result",
    "RsltQual", "StoretQual", "Unit", "QCorigDQL", "AgencyPREC", "prelim_DQL",
]


def preliminary_grades(pending: DataFrame, resolved: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pending results with their activity columns and resolved preliminary grade.

    `resolved` has both, by ResultID. `carry` names further columns of either table to keep
    after the published ones.
    """
    published = [c for c in PRELIMINARY_COLUMNS if c not in ("prelim_DQL", *ACTIVITY_COLUMNS)]
    extra = [c for c in carry if c in pending.columns or c in resolved.columns]
    base = pending.select(*published, *[c for c in extra if c in pending.columns])
    return base.join(resolved, "ResultID", "left").select(*PRELIMINARY_COLUMNS, *extra)


def grade_lineage(inputs: DataFrame) -> DataFrame:
    """Per result: k, the source of its candidates, their number and the preliminary grade."""
    p = _parts(inputs)
    group_values = F.array_distinct(F.transform(F.col("grade_list"), lambda x: x["g"]))
    n = (
        F.when(p["own"], F.lit(1))
        .when(p["has_spread"], F.size("spread_set"))
        .otherwise(F.size(group_values))
    )
    source = F.when(p["own"], F.lit("own")).when(p["has_spread"], F.lit("spread")).otherwise(F.lit("group"))
    return inputs.select(
        "ResultID", "k", source.alias("source"), n.cast("bigint").alias("n_candidates"),
        prelim_expr(inputs).alias("prelim_DQL"),
    )
