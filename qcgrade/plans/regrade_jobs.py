"""Jobs that correct an input or a rule, grade again and compare the two gradings.

Each takes an input location and an output location, publishes what it corrected as a
new version of the output (see `qcgrade.sources.sinks`) and leaves the source tables as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from qcgrade.operators import anomalies as an
from qcgrade.operators import detection, enrich, repairs, resolve, spread, trips, upkeep
from qcgrade.plans.grading_run import GradingRun
from qcgrade.sources import sinks
from qcgrade.sources.readers import read_table, read_tables


def _final(run: GradingRun, name: str) -> DataFrame:
    return run.final.select("ResultID", F.col("final_DQL").alias(name))


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


# -- anomaly flags ---------------------------------------------------------------------

def refresh_flags_job(spark: SparkSession, input_location: str, output_location: str,
                      stored_flags: DataFrame | None = None) -> DataFrame:
    """Detect anomalies anew and publish the anomalies table brought up to date.

    `stored_flags` replaces the stored anomalies table, such as the version that an earlier
    refresh published. Returns what became of every flag.
    """
    flags = stored_flags if stored_flags is not None else read_table(spark, input_location, "anomalies")
    found = detection.detected_anomalies(
        *[read_table(spark, input_location, t) for t in ("results", "activities", "wq_standards")])
    refresh = sinks.stored(upkeep.flag_refresh(flags, found), "flag-refresh")
    sinks.publish_parquet(upkeep.refreshed_flags(flags, refresh), output_location)
    return refresh


def refresh_anomaly_flags(spark: SparkSession, location: str) -> DataFrame:
    """Bring the stored anomaly flags up to date with the measurements; returns the status of each flag."""
    return refresh_flags_job(spark, location, sinks.work_location(spark, "refresh_anomaly_flags"))


# -- repaired inputs ---------------------------------------------------------------------

def repair_and_regrade(spark: SparkSession, input_location: str, output_location: str) -> DataFrame:
    """Publish the log of typing faults repaired in the inputs; compare grades before and after."""
    tables = read_tables(spark, input_location)
    repaired, log = repairs.repaired_tables(tables)
    sinks.publish_parquet(log, output_location)
    before = _final(GradingRun(tables), "stored_DQL").withColumn("was_pending", F.lit(True))
    graded = _final(GradingRun(repaired), "repaired_DQL").join(before, "ResultID", "left")
    was_pending = F.coalesce("was_pending", F.lit(False))
    return graded.select("ResultID", was_pending.alias("was_pending"), "stored_DQL", "repaired_DQL",
                         (~was_pending | _differs("stored_DQL", "repaired_DQL")).alias("changed"))


def repaired_input_regrade(spark: SparkSession, location: str) -> DataFrame:
    """Results whose final grade typing faults in the inputs had changed."""
    return repair_and_regrade(spark, location, sinks.work_location(spark, "repaired_input_regrade"))


# -- trips of ungrouped activities ---------------------------------------------------------

def link_trips_and_regrade(spark: SparkSession, input_location: str, output_location: str) -> DataFrame:
    """Publish activity_groups completed with proposed trips; compare grades with and without them."""
    tables = read_tables(spark, input_location)
    proposed = sinks.stored(trips.proposed_trips(tables.activities, tables.activity_groups), "proposed-trips")
    sinks.publish_parquet(trips.completed_groups(tables.activity_groups, proposed), output_location)
    run, completed = GradingRun(tables), GradingRun(tables)
    keys = enrich.membership_keys(run.res_act, tables.activity_groups, run.policy)
    placed = sinks.stored(trips.with_trips(keys, proposed), "trip-memberships")
    run.member_keys, completed.member_keys = placed.drop("trips"), trips.trip_memberships(placed)
    linked = placed.where("trips IS NOT NULL").select("ResultID", "trips").distinct().select(
        "ResultID", F.explode("trips").alias("_trip")).select(
        "ResultID", F.col("_trip.ActGrpID").alias("trip"), F.explode(F.sequence(F.lit(1), F.col("_trip.mn"))).alias("_copy"))
    graded = _final(run, "pool_DQL").join(_final(completed, "trip_DQL"), "ResultID").join(linked, "ResultID", "left")
    return graded.select("ResultID", "trip", "pool_DQL", "trip_DQL", _differs("pool_DQL", "trip_DQL").alias("changed"))


def ungrouped_trip_regrade(spark: SparkSession, location: str) -> DataFrame:
    """Results whose final grade changes once ungrouped activities join the trip they belong to."""
    return link_trips_and_regrade(spark, location, sinks.work_location(spark, "ungrouped_trip_regrade"))


# -- documented rules ------------------------------------------------------------------------

def documented_review(run: GradingRun) -> DataFrame:
    """The review table of `run` under the rules as the grading procedure describes them.

    The established grading departs from its description in three places. Here duplicates
    sampled at one time pass on the worst of their grades, the worst candidate grade wins
    however many groups a result has, and unknown anomaly types are ignored instead of
    hiding a result's other flags.
    """
    thresholds = spread.spread_thresholds(run.timeline_keys, run.ordered_duplicates, run.policy, worst_per_time=True)
    inputs = resolve.resolution_inputs(run.member_keys, run.grades, thresholds, run.hot_group_keys)
    resolved = resolve.resolve_to_worst(inputs, keep=enrich.ACTIVITY_COLUMNS)
    return an.final_grades(resolve.preliminary_grades(run.pending, resolved), run.classified.where("code IS NOT NULL"),
                           run.policy)


def documented_rules_regrade(spark: SparkSession, location: str) -> DataFrame:
    """Results whose final grade depends on where grading departs from its described rules."""
    run = GradingRun.from_location(spark, location)
    described = documented_review(run).select("ResultID", F.col("final_DQL").alias("documented_DQL"))
    return _final(run, "code_DQL").join(described, "ResultID").select(
        "ResultID", "code_DQL", "documented_DQL", _differs("code_DQL", "documented_DQL").alias("changed"))
