"""Percentile-tail and standards anomaly detection against a brute-force count."""

from __future__ import annotations

import math
import random

from qcgrade.operators import detection


def _smallest_at_least(values, p):
    """Smallest value v with at least p percent of values <= v."""
    ordered = sorted(values)
    n = len(ordered)
    rank = math.ceil(p * n / 100)
    return ordered[rank - 1]


def test_tail_flags_match_brute_force(spark):
    rng = random.Random(7)
    results, activities = [], []
    # Made-up measurements: two submissions, three stations, two characteristics, one of
    # which holds most rows, repeated values and the -9999 sentinel that must be ignored.
    for i in range(900):
        sub = "S1" if i % 3 else "S2"
        aid = f"{sub}-A{i}"
        activities.append((aid, sub if i % 50 else None, f"L{i % 3}"))
        value = -9999.0 if i % 97 == 0 else float(rng.choice(range(500)))
        results.append((f"R{i}", aid, "ph" if i % 10 else "do", value, None))
    res = spark.createDataFrame(results, "ResultID string, ActivityID string, CharID string, Result double, Unit string")
    act = spark.createDataFrame(activities, "ActivityID string, SubID string, MLocID string")
    rules = detection.SUBMISSION_RULES + detection.AMBIENT_RULES
    got = detection.anomaly_flags(detection.measured_values(res, act), rules).collect()

    by_id = {a[0]: a for a in activities}
    rows = [(rid, by_id[aid][1], by_id[aid][2], char, v) for rid, aid, char, v, _ in results if v != -9999.0]
    expected = set()
    for rule in rules:
        groups = {}
        for rid, sub, loc, char, v in rows:
            key = tuple({"SubID": sub, "MLocID": loc, "CharID": char}[k] for k in rule.keys)
            if None not in key:
                groups.setdefault(key, []).append((rid, v))
        for members in groups.values():
            values = [v for _, v in members]
            lo, hi = _smallest_at_least(values, rule.lower), _smallest_at_least(values, rule.upper)
            expected |= {(rid, rule.lower_type, lo) for rid, v in members if v < lo}
            expected |= {(rid, rule.upper_type, hi) for rid, v in members if v > hi}
    assert len(got) == len(expected)
    assert {(r.ResultID, r.AnomalyType, r.threshold) for r in got} == expected


def test_standard_violations(spark):
    # Made-up limits: two standards for ph in one unit, one of another unit, one without limits.
    standards = spark.createDataFrame(
        [("ph", "SU", 6.5, 8.5, 6.0, 9.0), ("ph", "su", None, 8.8, None, None), ("ph", "mV", 0.0, 1.0, 0.0, 1.0),
         ("ph", None, 0.0, 0.0, 0.0, 0.0), ("do", "mg/L", None, None, None, None)],
        "CharID string, Unit string, ProtectiveMin double, ProtectiveMax double, LessProtectiveMin double, LessProtectiveMax double")
    values = [("R1", "ph", 9.5, "su"), ("R2", "ph", 8.7, "SU"), ("R3", "ph", 7.0, "SU"), ("R4", "zz", 1e9, "SU"),
              ("R5", "ph", 9.5, None), ("R6", "do", -5.0, "mg/l"), ("R7", "ph", 6.2, "Su")]
    rows = spark.createDataFrame([(i, None, None, c, v, u) for i, c, v, u in values],
                                 "ResultID string, SubID string, MLocID string, CharID string, Result double, Unit string")
    strict, lenient = "ViolatesWQStandard", "ViolatesLessProtectiveWQStandard"
    got = {(r.ResultID, r.AnomalyType, r.threshold) for r in detection.anomaly_flags(rows, (), standards).collect()}
    assert got == {("R1", strict, 8.5), ("R1", lenient, 9.0), ("R2", strict, 8.5), ("R7", strict, 6.5)}
