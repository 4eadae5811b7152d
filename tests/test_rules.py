"""Golden cases for each branch of the grading rules, on hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F, types as T

from builders import Tables, day
from qcgrade.operators import anomalies as an
from qcgrade.operators import resolve
from qcgrade.plans.grading_run import GradingRun


def _run(spark, t: Tables) -> GradingRun:
    return GradingRun(t.build(spark), materialize=False)


def _grade(spark, t, sub="S1", group="G1", char="ec"):
    rows = _run(spark, t).grades.where(
        (F.col("ActGrpID") == group) & (F.col("CharID") == char) & F.col("SubID").eqNullSafe(sub)
    ).collect()
    assert len(rows) == 1
    return rows[0]["group_grade"]


def _group(dups, routine=0, extra=()):
    t = Tables()
    for g in dups:
        t.sample(kind="QFQMR", grade=g)
    for _ in range(routine):
        t.sample(kind="FM")
    for kind, grade in extra:
        t.sample(kind=kind, grade=grade)
    return t


@pytest.mark.parametrize(
    "dups, routine, extra, expected",
    [
        (["A"], 10, (), "A"),                       # exactly 10% coverage passes
        (["A"], 11, (), "QC 9%"),                   # below 10%: marker with floor(100q/n)
        ([], 5, (), "QC 0%"),                       # no duplicates at all
        (["B", "B"], 0, (), "B"),                   # no other rows: coverage passes
        (["C"], 3, (), "C"),
        (["E"], 3, (), "E"),                        # no A, B or C: fallback gives E
        (["A", "B"], 3, (), "Mixed"),
        (["A", None], 3, (), "E"),                  # one null grade zeroes the shares
        (["A"], 3, (("QFB", ""),), "Mixed"),        # a blank grade dilutes the shares
        (["A"], 2, ((None, None),), None),          # a null type zeroes both counts
    ],
)
def test_group_grade_rule(spark, dups, routine, extra, expected):
    assert _grade(spark, _group(dups, routine, extra)) == expected


def test_submission_fallback_b_in_shared_pool(spark):
    t = Tables()
    for _ in range(6):
        t.sample(sub="S1", kind="QFQMR", grade="A", groups=())
    t.sample(sub="S2", kind="QFQMR", grade=None, groups=())
    r1 = t.sample(sub="S1", kind="FM", groups=())
    r2 = t.sample(sub="S2", kind="FM", groups=())
    run = _run(spark, t)
    assert _grade(spark, t, "S1", "XXXX") == "B"
    assert _grade(spark, t, "S2", "XXXX") == "E"
    prelim = {r["ResultID"]: r["prelim_DQL"] for r in run.resolved.collect()}
    assert prelim[r1] == "B" and prelim[r2] == "B"


def test_duplicate_in_two_groups_counts_twice(spark):
    t = Tables()
    t.sample(kind="QFQMR", grade="A", groups=("G1", "G2"))
    rows = _run(spark, t).stats.groupBy("SubID").agg(F.sum("n_dup").alias("d")).collect()
    assert rows[0]["d"] == 2


def _spread_case(spark, grades, days=(4, 8, 12), order=None):
    """Duplicates on the given days (ActivityID rising unless `order` says otherwise)."""
    t = Tables()
    routine = {}
    ids = order or list(range(len(grades)))
    for i, (g, d) in enumerate(zip(grades, days)):
        t.sample(kind="QFQMR", grade=g, when=day(d), activity_id=f"S1-D{ids[i]}")
    for d in (2, 4, 6, 8, 10, 14):
        routine[d] = t.sample(kind="FM", when=day(d), activity_id=f"S1-R{d:02d}")
    run = _run(spark, t)
    spread = {}
    for r in run.spread.collect():
        spread.setdefault(r["ResultID"], set()).add(r["spread_grade"])
    prelim = {r["ResultID"]: r["prelim_DQL"] for r in run.resolved.collect()}
    return {d: ("".join(sorted(spread.get(rid, set()))), prelim[rid]) for d, rid in routine.items()}


SPREAD_CASES = {
    "T1": (["A", "B"], None, {2: ("A", "A"), 4: ("A", "A"), 6: ("B", "B"), 8: ("B", "B"), 10: ("B", "B"), 14: ("B", "B")}),
    "T2": (["B", "A"], None, {d: ("AB", "A") for d in (2, 4, 6, 8, 10, 14)}),
    "T3": (["A", "A", "B"], None, {2: ("A", "A"), 4: ("A", "A"), 6: ("", "Mixed"), 8: ("", "Mixed"),
                                   10: ("AB", "A"), 14: ("AB", "A")}),
    "T4": (["A", "C", "A"], None, {2: ("A", "A"), 4: ("A", "A"), 6: ("AC", "A"), 8: ("AC", "A"),
                                   10: ("AC", "A"), 14: ("AC", "A")}),
    "T5": (["C", "B", "A"], None, {2: ("AC", "A"), 4: ("AC", "A"), 6: ("AC", "A"), 8: ("AC", "A"),
                                   10: ("ABC", "B"), 14: ("ABC", "B")}),
    "T6": (["A", "B", "C"], None, {2: ("A", "A"), 4: ("A", "A"), 6: ("B", "B"), 8: ("B", "B"),
                                   10: ("BC", "B"), 14: ("BC", "B")}),
    # T1 with the day-8 duplicate ordered first by ActivityID.
    "T7": (["A", "B"], [1, 0], {2: ("AB", "A"), 4: ("AB", "A"), 6: ("B", "B"), 8: ("B", "B"),
                                10: ("B", "B"), 14: ("B", "B")}),
}


@pytest.mark.parametrize("case", sorted(SPREAD_CASES))
def test_spreading(spark, case):
    grades, order, expected = SPREAD_CASES[case]
    days = (4, 8, 12) if len(grades) == 3 else (4, 8)
    assert _spread_case(spark, grades, days, order) == expected


def test_same_day_duplicates_use_raw_grades(spark):
    got = _spread_case(spark, ["A", "B"], days=(4, 4))
    assert got[2] == ("A", "A") and got[4] == ("A", "A")
    assert all(got[d] == ("AB", "A") for d in (6, 8, 10, 14))


def test_lone_and_null_time_validity(spark):
    t = Tables()
    t.sample(kind="QFQMR", grade="A", when=day(4), activity_id="S1-D0")
    t.sample(kind="QFQMR", grade="B", when=None, activity_id="S1-D1")
    t.activities[-1] = ("S1-D1", "S1", "QFQMR", None, "L1")
    t.sample(kind="QFQMR", grade="C", when=day(9), activity_id="S1-D2")
    for d in (2, 3, 5):
        t.sample(kind="FM", when=day(d))
    rows = sorted(_run(spark, t).validity.collect(), key=lambda r: r["position"])
    # One null time nulls the latest time and every is-latest flag.
    assert all(r["latest_time"] is None and r["is_latest"] is None for r in rows)
    # B > A: the previous time; C > B: the previous (null) time.
    assert [r["applicable_after"] for r in rows] == [None, day(4), None]


RESOLUTION_SCHEMA = T.StructType([
    T.StructField("ResultID", T.StringType()),
    T.StructField("AgencyPREC", T.StringType()),
    T.StructField("k", T.LongType()),
    T.StructField("grade_list", T.ArrayType(T.StructType([
        T.StructField("g", T.StringType()), T.StructField("n", T.LongType())]))),
    T.StructField("spread_set", T.ArrayType(T.StringType())),
])

M_CASES = [
    ("M1", None, 1, [("A", 1)], None, "A"),
    ("M2", None, 1, [("B", 1), ("E", 1)], None, "B"),
    ("M3", None, 1, [("A", 1), ("B", 1)], None, "A"),
    ("M4", None, 1, [("A", 1), ("B", 1), ("C", 1)], None, "B"),
    ("M5", None, 2, [("A", 1), ("C", 1)], None, "A"),
    ("M6", None, 2, [("E", 2)], None, "E"),
    ("M7", None, 3, [("A", 1), ("B", 1), ("C", 1)], None, "B"),
    ("M8", None, 3, [("A", 1), ("E", 2)], None, "E"),
    ("M9", None, 2, [("A", 1), ("QC 0%", 1)], None, "A"),
    ("M10", None, 2, [("A", 1), (None, 1)], None, None),
    ("M11", None, 2, [("A", 1), ("Mixed", 1)], ["C"], "C"),
    ("M12", "C", 1, [("A", 1)], None, "C"),
    ("blank own grade", "", 1, [("B", 1)], None, "B"),
    ("spread k=1 second greatest", None, 1, [("Mixed", 1)], ["A", "B", "C"], "B"),
]


def test_resolution_table(spark):
    rows = [(c[0], c[1], c[2], c[3], c[4]) for c in M_CASES]
    inputs = spark.createDataFrame(rows, RESOLUTION_SCHEMA)
    got = {r["ResultID"]: r["prelim_DQL"] for r in resolve.resolve_conflicts(inputs).collect()}
    assert got == {c[0]: c[5] for c in M_CASES}


def test_multi_group_own_and_spread(spark):
    inputs = spark.createDataFrame([(c[0], c[1], c[2], c[3], c[4]) for c in M_CASES], RESOLUTION_SCHEMA)
    got = {r["ResultID"]: r["grade"] for r in resolve.resolve_multi_group(inputs).collect()}
    assert got == {c[0]: c[5] for c in M_CASES if c[2] > 1}


def test_results_with_own_grade_carry_no_group_grades(spark):
    t = Tables()
    own = t.sample(grade="C", kind="QFQMR")
    plain = t.sample()
    lists = {r["ResultID"]: r["grade_list"] for r in _run(spark, t).resolution.collect()}
    assert lists[own] == [] and len(lists[plain]) == 1


F_CASES = [
    ("F1", "A", [], "A"),
    ("F2", "A", ["Highest99%AmbientValues"], "Anom"),
    ("F3", "B", ["Highest95%SubmValues"], "B"),
    ("F4", "B", ["Highest95%SubmValues", "Lowest5%AmbientValues"], "Anom"),
    ("F5", "A", ["ViolatesWQStandard"], "Anom"),
    ("F6", "C", ["ViolatesWQStandard"], "C"),
    ("F7", "E", ["Highest99%AmbientValues"], "E"),
    ("F8", "A", ["BelowLOQ", "OutOfRange"], "A"),
    ("F9", "A", ["ViolatesWQStandard", "UnlistedType"], "A"),
    ("F10", "QC 9%", [], "Anom"),
    ("F11", "Mixed", [], "Anom"),
    ("F12", None, ["ViolatesWQStandard"], None),
    ("F13", "", [], ""),
    ("blank with WQS", "", ["ViolatesWQStandard"], "Anom"),
    ("lower case", "a", [], "Anom"),
]


def test_final_grade_rule(spark):
    pending = spark.createDataFrame([(c[0], c[1]) for c in F_CASES], "ResultID string, prelim_DQL string")
    flags = [(i, c[0], t) for i, c in enumerate(F_CASES) for t in c[2]]
    anomalies = spark.createDataFrame(flags, "AnomalyID bigint, ResultID string, AnomalyType string")
    counts = an.anomaly_counts(pending, an.classify_anomalies(anomalies))
    final = pending.join(counts, "ResultID").select("ResultID", an.final_grade_expr().alias("final_DQL"))
    assert {r["ResultID"]: r["final_DQL"] for r in final.collect()} == {c[0]: c[3] for c in F_CASES}
    f9 = counts.where(F.col("ResultID") == "F9").first()
    assert [f9[c] for c in an.COUNTED_CODES] == [0] * 5


def test_pending_status_ignores_case_only(spark):
    t = Tables()
    kept = [t.sample(status=s) for s in ("Preliminary", "preliminary", "PRELIMINARY")]
    for s in ("Preliminary ", "Final", None):
        t.sample(status=s)
    assert sorted(r["ResultID"] for r in _run(spark, t).pending.collect()) == sorted(kept)


def test_one_review_row_per_pending_result(spark):
    t = Tables()
    for g in ("A", "B", None, ""):
        t.sample(kind="QFQMR", grade=g, groups=("G1", "G2", "G2"))
    for _ in range(5):
        t.sample(kind="FM", groups=("G1", "G1"))
    t.sample(kind="FM", groups=(), activity_id="missing")
    t.activities = [a for a in t.activities if a[0] != "missing"]
    run = _run(spark, t)
    review = run.review.collect()
    assert len(review) == len(t.results) == len({r["ResultID"] for r in review})
