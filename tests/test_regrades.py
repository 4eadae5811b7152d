"""Corrected inputs graded again, against plain SQL over the corrected tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from builders import Tables, day
from compare import diff, duckdb_over
from qcgrade.operators import repairs, trips
from qcgrade.plans import regrade_jobs
from qcgrade.plans.grading_run import GradingRun
from qcgrade.plans.reference_sql import reference_sql
from qcgrade.sources import sinks
from qcgrade.sources.readers import read_table, read_tables


def graded(folder: str, replaced: dict) -> dict:
    """Final grade per result by the reference SQL, with some tables replaced."""
    con = duckdb_over(folder)
    for table, df in replaced.items():
        con.register("given", df.toArrow())
        con.execute(f"CREATE OR REPLACE TEMP TABLE t_{table} AS SELECT * FROM given")
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM t_{table}")
    return dict(con.sql(f"SELECT ResultID, final_DQL FROM ({reference_sql('final_grades')})").fetchall())


def test_second_refresh_changes_nothing(spark, smallest):
    output = sinks.work_location(spark, "refresh-test")
    first = regrade_jobs.refresh_flags_job(spark, smallest, output).groupBy("status").count().collect()
    assert {r.status for r in first} == {"kept", "new", "withdrawn", "other"}
    before, after = read_table(spark, smallest, "anomalies"), sinks.read_published_parquet(spark, output)
    assert after.columns == before.columns
    assert after.select("AnomalyID").distinct().count() == after.count()
    assert after.exceptAll(before).count() == {r.status: r["count"] for r in first}["new"]
    second = regrade_jobs.refresh_flags_job(spark, smallest, output, after)
    assert {r.status for r in second.select("status").distinct().collect()} == {"kept", "other"}


def test_repairs_and_their_log(spark):
    t = Tables()  # made-up rows, each with one typing fault
    good = t.sample(activity_id="S1-A1-FM", groups=("G1", "G1", None, None))
    lost = t.sample(activity_id="S1-A1-FM", char=" EC", grade="b ", status="Preliminary ")
    t.results[1] = (lost, " s1-a1-fm", *t.results[1][2:])
    t.sample(activity_id="S1-X", kind=" qlqd")
    t.sample(activity_id="s1-x")
    unclear = t.sample()
    t.results[-1] = (unclear, "S1-x", *t.results[-1][2:])  # two activities are spelt like this
    t.flag(good, " belowloq")
    t.flag(good, "no such type")
    repaired, log = repairs.repaired_tables(t.build(spark))
    assert {tuple(r) for r in log.collect()} == {
        ("results", lost, "ActivityID", " s1-a1-fm", "S1-A1-FM"), ("results", lost, "CharID", " EC", "ec"),
        ("results", lost, "AgencyPREC", "b ", "B"), ("results", lost, "RsltStatus", "Preliminary ", "Preliminary"),
        ("activities", "S1-X", "ActivityType", " qlqd", "QLQD"), ("anomalies", "1", "AnomalyType", " belowloq", "BelowLOQ"),
        ("activity_groups", "S1-A1-FM", "ActGrpID", "G1", None), ("activity_groups", "S1-A1-FM", "ActGrpID", None, None)}
    assert repaired.results.count() == 5 and repaired.activity_groups.where("ActivityID = 'S1-A1-FM'").count() == 2


def test_trips_go_to_the_nearest_grouped_activity(spark):
    t = Tables()  # made-up activities; hours after day 1
    for name, hour, groups in [
        ("a", 0, ("G1", "G2")), ("b", 1, ()), ("c", 2, ("G3",)), ("d", 6, (None,)), ("e", 10.1, ()), ("f", 11, ()),
        ("g", 30, ("G4",)), ("h", 30, ("G5",)), ("i", 30, ()), ("j", 32, ()),
    ]:
        t.sample(activity_id=name, when=day(1, int(hour * 3600)), groups=groups)
    t.sample(activity_id="k", sub=None, groups=())
    tables = t.build(spark)
    got = trips.proposed_trips(tables.activities, tables.activity_groups)
    # b is as near to a as to c; d is exactly 4 hours after c, e more than 4 after d.
    assert {tuple(r) for r in got.collect()} == {
        ("b", "G2"), ("d", "G3"), ("e", "T-e"), ("f", "T-e"), ("i", "G4"), ("j", "G4")}
    links = trips.completed_groups(tables.activity_groups, got)
    assert links.count() == 11 and links.where("ActGrpID IS NULL").count() == 0


PLAIN_TRIPS = """
WITH grouped AS (SELECT ActivityID, max(ActGrpID) AS g FROM activity_groups WHERE ActGrpID IS NOT NULL GROUP BY ALL),
timed AS (SELECT a.ActivityID, a.SubID, a.StartDateTime AS t, g.g,
                 t > lag(t) OVER (PARTITION BY a.SubID ORDER BY t) + INTERVAL 4 HOUR AS gap
          FROM activities a LEFT JOIN grouped g USING (ActivityID) WHERE a.SubID IS NOT NULL AND t IS NOT NULL),
sessions AS (SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY SubID ORDER BY t) AS s FROM timed),
named AS (SELECT *, min(ActivityID) OVER (PARTITION BY SubID, s) AS smallest FROM sessions)
SELECT l.ActivityID, coalesce(k.g, 'T-' || l.smallest) FROM named l
LEFT JOIN named k ON k.SubID = l.SubID AND k.s = l.s AND k.g IS NOT NULL WHERE l.g IS NULL
QUALIFY row_number() OVER (PARTITION BY l.ActivityID ORDER BY abs(epoch_us(k.t) - epoch_us(l.t)), k.ActivityID) = 1
"""


def test_own_grades_change_only_to_review(spark, smallest):
    changed = regrade_jobs.documented_rules_regrade(spark, smallest).where("changed")
    own = read_table(spark, smallest, "results").where("AgencyPREC <> ''").select("ResultID")
    assert {r.documented_DQL for r in changed.join(own, "ResultID").select("documented_DQL").distinct().collect()} <= {"Anom"}


def test_few_repaired_references_need_no_shuffle_of_the_results(spark, odd, monkeypatch):
    tables = read_tables(spark, odd)
    near = repairs.repaired_references(tables.results, tables.activities)
    assert "hashpartitioning" not in near._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(repairs, "BROADCAST_REPAIRS", -1)
    assert not diff(near.collect(), repairs.repaired_references(tables.results, tables.activities).collect())


def test_trip_memberships_equal_those_of_the_completed_groups(spark, smallest):
    tables = read_tables(spark, smallest)
    proposed = sinks.stored(trips.proposed_trips(tables.activities, tables.activity_groups), "proposed")
    keys = GradingRun(tables, materialize=False).member_keys
    moved = trips.trip_memberships(trips.with_trips(keys, proposed))
    completed = replace(tables, activity_groups=trips.completed_groups(tables.activity_groups, proposed))
    want = GradingRun(completed, materialize=False).member_keys
    assert not diff(moved.select(*want.columns).collect(), want.collect())
