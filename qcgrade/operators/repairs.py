"""Repairs of known typing faults in the source tables, with a log of every change.

Only spelling is repaired: spaces around codes, letter case, activity references that
differ from one activity by these alone, and links stored more than once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.policy import DEFAULT_POLICY, GradingPolicy
from qcgrade.sources.readers import SourceTables
from qcgrade.sources.sinks import stored

LOG_COLUMNS = ["table_name", "row_key", "column_name", "old_value", "new_value"]
BEFORE = "_before_"
BROADCAST_REPAIRS = 500_000  # most repaired references that every task gets whole; more are joined by shuffle


def known_type(anomaly_type: Column, policy: GradingPolicy) -> Column:
    """The known anomaly type equal to this one apart from case and outer spaces, else the type itself."""
    spelt = F.create_map(*[F.lit(x) for t in policy.anomaly_codes for x in (t.lower(), t)])
    return F.coalesce(spelt[F.lower(F.trim(anomaly_type))], anomaly_type)


def reference_repairs(results: DataFrame, activities: DataFrame) -> DataFrame:
    """(_lost, _found): references of results to no activity, and the one activity spelt alike. Stored once."""
    alike = lambda c: F.lower(F.trim(c))
    known = activities.select(F.col("ActivityID").alias("_known"))
    lost = results.select("ActivityID").distinct().join(known, F.col("ActivityID") == F.col("_known"), "left_anti").dropna()
    single = known.groupBy(alike("_known").alias("_alike")).agg(F.min("_known").alias("_found"), F.max("_known").alias("_last"))
    found = lost.withColumn("_alike", alike("ActivityID")).join(single.where("_found = _last"), "_alike")
    return stored(found.select(F.col("ActivityID").alias("_lost"), "_found"), "reference-repairs")


def repaired_references(results: DataFrame, activities: DataFrame) -> DataFrame:
    """`results` whose ActivityID, if no activity has it, is that of the one activity spelt alike."""
    found = reference_repairs(results, activities)
    if found.count() <= BROADCAST_REPAIRS:
        found = F.broadcast(found)
    # Null references take the ResultID as shuffle key, so that they don't share one partition.
    same = (F.coalesce("ActivityID", "ResultID") == F.col("_lost")) & F.col("ActivityID").isNotNull()
    return results.join(found, same, "left").withColumn("ActivityID", F.coalesce("_found", "ActivityID")).select(
        *results.columns)


def _with_before(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({BEFORE + c: F.col(c) for c in columns})


def _changes(df: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """One log row per cell of `columns` that differs from what `_with_before` kept."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(BEFORE + c).alias("old_value"), F.col(c).alias("new_value"))
                      for c in columns])
    changed = df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.inline(cells))
    return changed.where("NOT old_value <=> new_value")


def repaired_tables(tables: SourceTables, policy: GradingPolicy = DEFAULT_POLICY) -> tuple[SourceTables, DataFrame]:
    """The tables with known typing faults repaired, and the log of changed cells.

    Characteristics, statuses, precision grades and activity types lose outer spaces;
    characteristics become lower case, grades and activity types upper case. Unmatched
    activity references and misspelt anomaly types take the spelling they almost have.
    Links stored more than once count once; each copy left out is a log row of its own
    with column `ActGrpID` and a null new value. Nulls stay null.
    """
    trimmed = lambda c: F.trim(F.col(c))
    checked = {"results": ["ActivityID", "CharID", "AgencyPREC", "RsltStatus"], "activities": ["ActivityType"],
               "anomalies": ["AnomalyType"]}
    results = repaired_references(_with_before(tables.results, checked["results"]), tables.activities).withColumns({
        "CharID": F.lower(trimmed("CharID")), "AgencyPREC": F.upper(trimmed("AgencyPREC")), "RsltStatus": trimmed("RsltStatus")})
    activities = _with_before(tables.activities, checked["activities"]).withColumn(
        "ActivityType", F.upper(trimmed("ActivityType")))
    anomalies = _with_before(tables.anomalies, checked["anomalies"]).withColumn(
        "AnomalyType", known_type(F.col("AnomalyType"), policy))
    links = tables.activity_groups.groupBy("ActivityID", "ActGrpID").agg(F.count(F.lit(1)).cast("int").alias("copies"))

    log = _changes(results, "results", "ResultID", checked["results"])
    log = log.unionByName(_changes(activities, "activities", "ActivityID", checked["activities"]))
    log = log.unionByName(_changes(anomalies, "anomalies", "AnomalyID", checked["anomalies"]))
    log = log.unionByName(links.where("copies > 1").select(
        F.lit("activity_groups").alias("table_name"), F.col("ActivityID").alias("row_key"),
        F.lit("ActGrpID").alias("column_name"), F.col("ActGrpID").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"), F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("copy")).drop("copy"))
    kept = replace(
        tables, results=results.select(*tables.results.columns), activities=activities.select(*tables.activities.columns),
        anomalies=anomalies.select(*tables.anomalies.columns), activity_groups=links.select("ActivityID", "ActGrpID"))
    return kept, log
