"""How far duplicate samples differ from the routine samples they repeat.

A duplicate's partner is the latest routine result of the same submission, station,
characteristic and unit in the 15 minutes up to its own time. Rows meet in slots of
15 minutes: each routine value enters its own slot and the next one, so a partner always
shares the duplicate's slot, and a station with a long record is never one group.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from qcgrade.operators.detection import is_measured
from qcgrade.operators.enrich import attach_activity
from qcgrade.operators.ordering import positioned
from qcgrade.operators.quantiles import value_ranks
from qcgrade.policy import DEFAULT_POLICY, GradingPolicy
from qcgrade.sources.sinks import stored

MINUTES = 15
PRECISION_COLUMNS = ["ResultID", "ActivityType", "CharID", "partner_ResultID", "duplicate_value", "partner_value",
                     "difference_pct"]
SERIES = ["MLocID", "CharID"]


def relative_difference(a: Column, b: Column) -> Column:
    """Difference of two measurements in percent of their mean size, from 0 to 200.

    Null when either is no measurement or both are 0.
    """
    size = F.abs(a) + F.abs(b)
    return F.when(is_measured(a) & is_measured(b) & (size != 0), 200 * F.abs(a - b) / size)


def duplicate_pairs(results: DataFrame, activities: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each duplicate's result with its partner, the difference, and the duplicate's station and time.

    Of several partners sampled at the latest time, the smallest ResultID counts.
    Duplicates without a partner keep null partner columns, as do those without a
    submission, station, characteristic or time.
    """
    rows = attach_activity(results.select("ResultID", "ActivityID", "CharID", "Unit", "Result"), activities,
                           ["SubID", "MLocID", "ActivityType", "StartDateTime"])
    rows = rows.where(F.col("ActivityType").isin(*policy.duplicate_types, *policy.routine_types)).select(
        "ResultID", "ActivityType", "SubID", "MLocID", "CharID", F.lower("Unit").alias("unit"), "StartDateTime", "Result",
        F.col("ActivityType").isin(*policy.duplicate_types).alias("is_duplicate"))
    known = [F.col(c).isNotNull() for c in ("SubID", "MLocID", "CharID", "StartDateTime")]
    placed = reduce(operator.and_, known)
    slot = F.floor(F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', StartDateTime)") / MINUTES)
    partner = F.struct("StartDateTime", F.col("ResultID").alias("id"), F.col("Result").alias("value"))

    same = ["SubID", "MLocID", "CharID", "unit"]
    routine = rows.where(placed & ~F.col("is_duplicate")).groupBy(*same, "StartDateTime").agg(
        F.min_by(partner, "ResultID").alias("partner"))
    routine = routine.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    duplicates = rows.where("is_duplicate")
    timeline = duplicates.where(placed).withColumn("slot", slot).unionByName(routine, allowMissingColumns=True)
    # Routine rows sort before duplicates of the same time, so the last one seen is the partner.
    earlier = Window.partitionBy(*same, "slot").orderBy("StartDateTime", F.col("is_duplicate").asc_nulls_first())
    latest = F.last("partner", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    near = F.col("latest.StartDateTime") >= F.col("StartDateTime") - F.expr(f"INTERVAL {MINUTES} MINUTES")
    paired = timeline.withColumn("latest", latest).where("is_duplicate").withColumn("partner", F.when(near, F.col("latest")))
    alone = duplicates.where(~placed)
    out = paired.drop("slot", "latest").unionByName(alone, allowMissingColumns=True)
    return out.select(
        "ResultID", "ActivityType", "CharID", F.col("partner.id").alias("partner_ResultID"),
        F.col("Result").alias("duplicate_value"), F.col("partner.value").alias("partner_value"),
        relative_difference(F.col("Result"), F.col("partner.value")).alias("difference_pct"), "MLocID", "StartDateTime")


def quality_shifts(pairs: DataFrame) -> DataFrame:
    """Pettitt's change-point test on each station's and characteristic's duplicate differences.

    u after i values is how many pairs across that point rise minus how many fall. It is
    the running sum, in time order, of each value's greater values less its smaller ones:
    pairs on the same side cancel. So one ranking by value and one by time replace
    comparing all pairs, and both spread a long series over many tasks.
    """
    difference = F.round("difference_pct", 6)
    series = stored(pairs.where(difference.isNotNull() & ~F.isnan(difference)).select(
        *SERIES, "StartDateTime", "ResultID", difference.alias("x")), "duplicate-differences")
    ranks = value_ranks(series, SERIES, "x").select(
        *SERIES, "x", (F.col("total") - 2 * F.col("below") - F.col("copies")).alias("lead"), F.col("total").alias("n"))
    ordered = positioned(series.join(ranks, [*SERIES, "x"]), SERIES, ["StartDateTime", "ResultID"], ["x"], weight="lead")
    u = F.col("position") - 1 + F.col("lead")
    point = F.struct((-F.abs(u)).alias("size"), "StartDateTime", "ResultID", u.alias("u"))
    shifts = ordered.where("n >= 2").groupBy(*SERIES).agg(F.max("n").alias("n"), F.min(point).alias("at"))
    before = F.struct("StartDateTime", "ResultID") <= F.struct("at.StartDateTime", "at.ResultID")
    means = series.join(shifts, SERIES).groupBy(*SERIES, "n", "at").agg(
        F.avg(F.when(before, F.col("x"))).alias("mean_before"), F.avg(F.when(~before, F.col("x"))).alias("mean_after"))
    n, shift = F.col("n").cast("double"), F.col("at.u").cast("double")
    return means.select(
        *SERIES, F.col("n").alias("duplicates"), F.col("at.ResultID").alias("last_ResultID"), F.col("at.u").alias("u"),
        F.least(F.lit(1.0), 2 * F.exp(-6 * shift * shift / (n * n * n + n * n))).alias("p_value"), "mean_before", "mean_after")
