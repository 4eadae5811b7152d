"""Spreading the duplicate grades of mixed groups over their results by date.

Within a mixed group key (ActGrpID, CharID) the duplicates are ordered by
ActivityID then ResultID. Each duplicate's grade applies to results up to
its time when it is first or unbounded, and after its `applicable_after`
time otherwise. Written directly, spreading joins every result with every
duplicate of its group on four ORed range tests. Here those tests collapse
into two thresholds per group key and grade:

    lo = latest duplicate time among rows that are first or unbounded
    hi = earliest of all applicable_after times and of the latest-time rows

and a result at time r takes the grade exactly when r <= lo or r > hi. The
join's right side then holds one row per group key and grade, so it is a
plain equi-join followed by a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from qcgrade.functions.columns import is_duplicate, null_aware_max, when_known
from qcgrade.operators.ordering import positioned
from qcgrade.operators.profile import GROUP_KEY
from qcgrade.operators.skew import join_splitting_hot_keys
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy

TIMELINE_COLUMNS = [
    "ResultID", "ActivityID", "ActGrpID", "CharID", "SubID", "ActivityType",
    "StartDateTime", "AgencyPREC", "m", "is_duplicate",
]
VALIDITY_COLUMNS = [
    "ActGrpID", "CharID", "position", "ResultID", "ActivityID", "StartDateTime",
    "AgencyPREC", "latest_time", "is_latest", "applicable_after",
]


def mixed_group_keys(mixed: DataFrame) -> DataFrame:
    """Mixed group keys with m, the number of their mixed profile rows."""
    return mixed.groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("m"))


def mixed_timeline_keys(member_keys: DataFrame, mixed: DataFrame,
                        policy: GradingPolicy = DEFAULT_POLICY, hot: list | None = None) -> DataFrame:
    """Distinct memberships of mixed group keys, with repeat count mn, m and a duplicate flag.

    `hot` lists group keys too large for one shuffle partition (see `operators.skew`).
    """
    keys = mixed_group_keys(mixed)
    tl = join_splitting_hot_keys(member_keys, keys, GROUP_KEY, "inner", hot)
    return tl.withColumn(
        "is_duplicate", F.coalesce(is_duplicate(F.col("ActivityType"), policy), F.lit(False))
    ).select(*TIMELINE_COLUMNS, "mn")


def mixed_timeline(timeline_keys: DataFrame) -> DataFrame:
    """Memberships of mixed group keys, repeated junction rows repeated."""
    return timeline_keys.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("mn").cast("int")))).select(
        *TIMELINE_COLUMNS
    )


def ordered_duplicates(timeline: DataFrame) -> DataFrame:
    """Each duplicate membership of a mixed key once, with its place in the key's timeline.

    `timeline` holds distinct memberships of mixed keys with their repeat count `mn`
    (see `mixed_timeline_keys`). A duplicate counts `copies` times: once for each
    stored membership and each mixed profile row (submission) of its key. `position`
    is that of its first copy; `prev_*` and `next_*` come from the duplicates before
    and after it. Ordering uses `ordering.positioned`, so a large mixed group (such
    as the pool) is sorted across many tasks.
    """
    t = F.col("StartDateTime")
    whole = Window.partitionBy(*GROUP_KEY)
    rows = timeline.where(F.col("is_duplicate")).withColumn("copies", F.col("mn") * F.col("m"))
    return positioned(
        rows, GROUP_KEY, ["ActivityID", "ResultID"], ["AgencyPREC", "StartDateTime"], weight="copies",
        block_aggregates={"_tmax": F.max(t), "_tnull": F.count_if(t.isNull())},
        key_totals={
            "latest_time": F.when(F.sum("_tnull").over(whole) == 0, F.max("_tmax").over(whole))
        },
    )


def qc_validity(ordered: DataFrame, policy: GradingPolicy = DEFAULT_POLICY, every_copy: bool = True) -> DataFrame:
    """Per duplicate copy of a mixed key: position, latest time, applicable_after.

    `ordered` comes from `ordered_duplicates`. Copies of a duplicate are neighbours
    of each other. Those between its first and last copy are all alike, so without
    `every_copy` one of them stands for the rest.
    """
    copies = F.col("copies")
    one = F.lit(1).cast("bigint")
    numbers = F.sequence(one, copies) if every_copy else F.array_distinct(F.array(one, F.least(one + 1, copies), copies))
    rows = ordered.withColumn("_copy", F.explode(numbers))
    first, last = F.col("_copy") == 1, F.col("_copy") == copies
    g, t = F.col("AgencyPREC"), F.col("StartDateTime")
    rows = rows.withColumns({
        "position": F.col("position") + F.col("_copy") - 1,
        "_prev_g": F.when(first, F.col("prev_AgencyPREC")).otherwise(g),
        "_prev_t": F.when(first, F.col("prev_StartDateTime")).otherwise(t),
        "_next_g": F.when(last, F.col("next_AgencyPREC")).otherwise(g),
        "is_latest": t == F.col("latest_time"),
    })
    ts = "timestamp_ntz"
    first_worse = F.when(F.col("position") != 1, F.lit(False)).otherwise(g > F.col("_next_g"))
    offset = t + F.expr(f"INTERVAL {int(policy.applicable_offset_seconds)} SECONDS")
    applicable = when_known(
        first_worse, t,
        when_known(
            g > F.col("_prev_g"), F.col("_prev_t"),
            when_known(g > F.col("_next_g"), t, when_known(F.col("is_latest"), t, offset, ts), ts),
            ts,
        ),
        ts,
    )
    return rows.withColumn("applicable_after", applicable).select(*VALIDITY_COLUMNS)


def worst_grade_per_timestamp(timeline: DataFrame) -> DataFrame:
    """Worst duplicate grade per mixed group key and time (null if a grade is null)."""
    # Repeated memberships change neither the worst grade nor the distinct count.
    return timeline.where(F.col("is_duplicate")).groupBy(*GROUP_KEY, "StartDateTime").agg(
        null_aware_max(F.col("AgencyPREC")).alias("worst_grade"),
        F.countDistinct("ResultID").cast("bigint").alias("n_duplicates"),
    )


def spread_thresholds(timeline: DataFrame, ordered: DataFrame, policy: GradingPolicy = DEFAULT_POLICY,
                      worst_per_time: bool = False) -> DataFrame:
    """Per mixed group key and duplicate grade: the `lo` and `hi` bounds of its range.

    With `worst_per_time` a duplicate passes on the worst duplicate grade of its group key
    and time instead of its own; the times it applies to stay the same.
    """
    validity = qc_validity(ordered, policy, every_copy=False)
    if worst_per_time:
        worst = worst_grade_per_timestamp(timeline).select(*[F.col(c).alias(f"_{c}") for c in GROUP_KEY],
                                                           F.col("StartDateTime").alias("_time"), "worst_grade")
        same = [F.col(c) == F.col(f"_{c}") for c in GROUP_KEY] + [F.col("StartDateTime").eqNullSafe(F.col("_time"))]
        validity = validity.join(worst, same, "left").withColumn("AgencyPREC", F.col("worst_grade"))
    t = F.col("StartDateTime")
    open_start = (F.col("position") == 1) | F.col("applicable_after").isNull()
    return validity.groupBy(*GROUP_KEY, F.col("AgencyPREC").alias("spread_grade")).agg(
        F.max(F.when(open_start, t)).alias("lo"),
        F.least(F.min("applicable_after"), F.min(F.when(F.col("is_latest"), t))).alias("hi"),
    )


def covers(time: Column, lo: Column, hi: Column) -> Column:
    """Whether a grade with the bounds `lo` and `hi` applies at a time."""
    return (time <= lo) | (time > hi)


def spread_matches(timeline: DataFrame, thresholds: DataFrame, hot: list | None = None) -> DataFrame:
    """Timeline rows with each grade of their key whose range covers their time."""
    joined = join_splitting_hot_keys(timeline, thresholds, GROUP_KEY, "inner", hot)
    return joined.where(covers(F.col("StartDateTime"), F.col("lo"), F.col("hi")))


def spread_grades(timeline: DataFrame, thresholds: DataFrame, hot: list | None = None) -> DataFrame:
    """Distinct (ResultID, spread_grade) pairs taken by time from mixed groups."""
    return spread_matches(timeline, thresholds, hot).select("ResultID", "spread_grade").distinct()
