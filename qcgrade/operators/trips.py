"""Proposing sampling trips for activities that belong to no group.

Activities of a submission form sessions: a gap of more than four hours starts a new one.
An activity without a group takes the group of the session's nearest activity that has
one. Times are numbered with running counts (`ordering.positioned`), of sessions and of
times with a grouped activity, so the grouped times before and after any activity are
found by their number and a submission of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from qcgrade.operators.enrich import same_activity
from qcgrade.operators.ordering import positioned
from qcgrade.sources.sinks import stored

GAP_HOURS = 4
NEW_TRIP = "T-"


def proposed_trips(activities: DataFrame, activity_groups: DataFrame) -> DataFrame:
    """(ActivityID, trip) for every ungrouped activity with a submission and a time.

    Of the nearest grouped activities the smallest ActivityID counts, and its greatest
    group. A session without any grouped activity is a trip of its own, named after its
    smallest ActivityID.
    """
    groups = activity_groups.dropna(subset=["ActivityID", "ActGrpID"]).groupBy("ActivityID").agg(F.max("ActGrpID").alias("group"))
    placed = stored(
        activities.dropna(subset=["SubID", "StartDateTime"]).select("ActivityID", "SubID", "StartDateTime").join(
            groups, "ActivityID", "left"), "grouped-activities")
    grouped = F.when(F.col("group").isNotNull(), F.struct("ActivityID", "group"))
    times = placed.groupBy("SubID", "StartDateTime").agg(F.min(grouped).alias("known"), F.min("ActivityID").alias("smallest"))

    times = times.withColumn("has_known", F.col("known").isNotNull().cast("long"))
    numbered = positioned(times, ["SubID"], ["StartDateTime"], ["StartDateTime"], weight="has_known").withColumnRenamed(
        "position", "next_known")  # number of the first grouped time at or after this one
    gap = F.col("StartDateTime") > F.col("prev_StartDateTime") + F.expr(f"INTERVAL {GAP_HOURS} HOURS")
    starts = numbered.select("SubID", "StartDateTime", "known", "smallest", "next_known",
                             F.when(F.col("prev_StartDateTime").isNull() | gap, 1).otherwise(0).cast("long").alias("starts"))
    times = positioned(starts, ["SubID"], ["StartDateTime"], ["starts"], weight="starts").withColumn(
        "session", F.col("position") - 1 + F.col("starts"))
    times = stored(times.select("SubID", "StartDateTime", "session", "known", "smallest", "next_known"), "session-times")

    known = times.where("known IS NOT NULL").select(
        "SubID", "session", F.col("next_known").alias("number"), F.col("StartDateTime").alias("known_time"), "known")
    loose = placed.where("group IS NULL").select("SubID", "StartDateTime").distinct().join(times, ["SubID", "StartDateTime"])
    seconds = F.abs(F.expr("timestampdiff(MICROSECOND, StartDateTime, known_time)"))
    beside = loose.select("SubID", "StartDateTime", "session",
                          F.explode(F.array(F.col("next_known") - 1, F.col("next_known"))).alias("number"))
    nearest = beside.join(known, ["SubID", "session", "number"]).groupBy("SubID", "StartDateTime").agg(
        F.min(F.struct(seconds.alias("distance"), "known")).getField("known").getField("group").alias("trip"))
    own = times.groupBy("SubID", "session").agg(F.concat(F.lit(NEW_TRIP), F.min("smallest")).alias("own_trip"))
    trips = loose.select("SubID", "StartDateTime", "session").join(nearest, ["SubID", "StartDateTime"], "left").join(
        own, ["SubID", "session"])
    return placed.where("group IS NULL").join(trips, ["SubID", "StartDateTime"]).select(
        "ActivityID", F.coalesce("trip", "own_trip").alias("trip"))


def with_trips(member_keys: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct memberships with `trips`: the proposed groups of their activity and how often each was proposed.

    `trips` is null where none is proposed. The memberships must still be dealt out by activity
    (see `enrich.membership_keys`); then they aren't shuffled for this.
    """
    counted = trips.groupBy("ActivityID", "trip").agg(F.count(F.lit(1)).alias("n"))
    per_activity = counted.groupBy(F.col("ActivityID").alias("_trip_act_id")).agg(
        F.collect_list(F.struct(F.col("trip").alias("ActGrpID"), F.col("n").alias("mn"))).alias("trips"))
    return member_keys.join(per_activity, same_activity(member_keys, per_activity, "_trip_act_id"), "left").drop("_trip_act_id")


def trip_memberships(placed: DataFrame) -> DataFrame:
    """The memberships after the proposed links: linked activities leave the pool for their trip."""
    own = F.array(F.struct("ActGrpID", "mn"))
    rest = [c for c in placed.columns if c not in ("ActGrpID", "mn", "trips")]
    return placed.select(*rest, F.inline(F.coalesce("trips", own)))


def completed_groups(activity_groups: DataFrame, trips: DataFrame) -> DataFrame:
    """`activity_groups` with the proposed links; linked activities lose their rows without a group."""
    empty = (activity_groups["ActivityID"] == trips["ActivityID"]) & activity_groups["ActGrpID"].isNull()
    return activity_groups.join(trips, empty, "left_anti").unionByName(
        trips.select("ActivityID", F.col("trip").alias("ActGrpID")), allowMissingColumns=True)
