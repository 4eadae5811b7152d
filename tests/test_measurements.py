"""Duplicate precision, station standards and trends on made-up measurements, against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import pytest

from qcgrade.operators import precision, stations

NOON = dt.datetime(2021, 5, 4, 12, 7)
RESULTS = "ResultID string, ActivityID string, CharID string, Unit string, Result double"
ACTIVITIES = "ActivityID string, SubID string, MLocID string, ActivityType string, StartDateTime timestamp_ntz"


def paired(spark, samples):
    """Partner and difference per duplicate; a sample is (ResultID, type, seconds after noon, value, other fields)."""
    results, activities = [], []
    for name, kind, seconds, value, other in samples:
        row = {"sub": "S", "loc": "L", "char": "ec", "unit": "uS"} | other
        time = None if seconds is None else NOON + dt.timedelta(seconds=seconds)
        results.append((name, f"A-{name}", row["char"], row["unit"], value))
        activities.append((f"A-{name}", row["sub"], row["loc"], kind, time))
    pairs = precision.duplicate_pairs(spark.createDataFrame(results, RESULTS), spark.createDataFrame(activities, ACTIVITIES))
    return {r.ResultID: (r.partner_ResultID, r.difference_pct) for r in pairs.collect()}


def test_partner_window_includes_both_ends(spark):
    quarter = 15 * 60
    for start in range(0, 2 * quarter, 420):  # wherever the window lies on the clock
        times = {"at": start, "first": start - quarter, "early": start - quarter - 1, "late": start + 1}
        for name, seconds in times.items():
            got = paired(spark, [("d", "QFQMR", start, 3.0, {}), (name, "FM", seconds, 1.0, {})])
            assert got == {"d": (name, 100.0) if name in ("at", "first") else (None, None)}


def test_latest_partner_wins_then_the_smallest_id(spark):
    routine = [("r9", "FM", -60, 4.0, {}), ("r10", "LSR", -60, 2.0, {}), ("r1", "FMC", -61, 9.0, {}), ("x", "QLQD", -1, 5.0, {})]
    got = paired(spark, [("d", "QLQD", 0, 2.0, {}), *routine])
    assert got == {"d": ("r10", 0.0), "x": ("r10", 200 * 3 / 7)}  # duplicates are no partners


@pytest.mark.parametrize("duplicate, routine, matches", [
    ({"unit": "us"}, {"unit": "US"}, True), ({"unit": None}, {"unit": None}, True), ({"unit": None}, {}, False),
    ({"char": "EC"}, {}, False), ({"char": None}, {"char": None}, False), ({"sub": None}, {"sub": None}, False),
    ({"loc": None}, {"loc": None}, False), ({"loc": "M"}, {}, False)])
def test_partners_share_station_characteristic_and_unit(spark, duplicate, routine, matches):
    got = paired(spark, [("d", "QFQMR", 0, 1.0, duplicate), ("r", "FMDL", 0, 1.0, routine)])
    assert got == {"d": ("r", 0.0) if matches else (None, None)}


def test_difference_needs_two_measurements(spark):
    values = {"a": (0.0, 0.0), "b": (None, 1.0), "c": (1.0, math.nan), "d": (-9999.0, 1.0), "e": (-1.0, 1.0), "f": (0.0, 2.0)}
    samples = [(side + name, kind, 0, value, {"loc": name}) for name, both in values.items()
               for side, kind, value in zip("dr", ("QFQMR", "FM"), both)]
    samples.append(("no time", "QFQMR", None, 1.0, {}))
    got = paired(spark, samples)
    assert got.pop("no time") == (None, None)
    assert got == {"d" + n: ("r" + n, 200.0 if n in "ef" else None) for n in values}


def test_quality_shifts_equal_comparing_all_pairs(spark):
    dice, rows, want = random.Random(4), [], {}
    for station in range(12):
        n = (1, 2, 3)[station] if station < 3 else dice.randint(10, 60)
        values = [float(dice.randint(0, 6)) for _ in range(n)]
        if station > 8:  # a planted shift
            values[n // 2:] = [v + 50 for v in values[n // 2:]]
        for i, x in enumerate(values):  # every two share a time, so that the ResultID decides
            rows.append((f"S{station}", "ec", NOON + dt.timedelta(days=i // 2), f"R{i:03d}", x))
        rows.append((f"S{station}", "ec", NOON, "R", None))
        u = [sum((b > a) - (b < a) for a in values[:i] for b in values[i:]) for i in range(1, n)]
        if u:
            at = max(range(n - 1), key=lambda i: (abs(u[i]), -i))
            if station > 8:
                assert at == n // 2 - 1
            p = min(1.0, 2 * math.exp(-6 * u[at] ** 2 / (n ** 3 + n ** 2)))
            want[f"S{station}"] = ("ec", n, f"R{at:03d}", u[at], p, statistics.mean(values[:at + 1]), statistics.mean(values[at + 1:]))
    dice.shuffle(rows)
    pairs = spark.createDataFrame(rows, "MLocID string, CharID string, StartDateTime timestamp_ntz, ResultID string, difference_pct double")
    got = {r[0]: tuple(r)[1:] for r in precision.quality_shifts(pairs).collect()}
    assert got.keys() == want.keys()
    for station, row in want.items():
        assert got[station][:4] == row[:4] and got[station][4:] == pytest.approx(row[4:])


def test_values_count_once_however_many_standards_match(spark):
    standards = spark.createDataFrame(
        [("ph", "SU", 6.5, 8.5, 6.0, 9.0), ("ph", "su", None, 8.8, None, None), ("do", "mg/L", None, None, 1.0, None),
         ("ec", None, 0.0, 1.0, None, None)],
        "CharID string, Unit string, ProtectiveMin double, ProtectiveMax double, LessProtectiveMin double, LessProtectiveMax double")
    values = spark.createDataFrame(
        [("L1", "ph", "SU", 9.5), ("L1", "ph", "Su", 8.7), ("L1", "ph", "su", 7.0), ("L1", "ph", "su", 7.0), ("L1", "ph", "mV", 99.0),
         (None, "ph", "SU", 7.0), (None, "ph", "SU", 5.0), ("L1", "do", "mg/L", 0.5), ("L1", "ec", None, 9.0), ("L1", "PH", "SU", 1.0)],
        "MLocID string, CharID string, Unit string, Result double")
    got = {tuple(r) for r in stations.standards_assessment(values, standards).collect()}
    assert got == {("L1", "ph", 4, 2, 1, 50.0), (None, "ph", 2, 1, 1, 50.0)}


def test_trends_equal_comparing_all_years(spark):
    dice, rows, months = random.Random(5), [], {}
    for _ in range(900):
        key = dice.choice(["L1", "L2"]), dice.choice(["mg/L", "MG/l", None, ""])
        year, month = dice.randint(2015, 2022), dice.randint(1, 4)
        value = float(dice.randint(0, 9) + (year if key[0] == "L2" else 0))
        rows.append((key[0], "do", dt.datetime(year, month, dice.randint(1, 28)), value, key[1]))
        series = key[0], key[1] and key[1].lower()
        months.setdefault(series, {}).setdefault((month, year), []).append(value)
    odd = [("L3", "do", dt.datetime(2020, 1, 1), 1.0, "mg/L"), (None, "do", NOON, 1.0, "mg/L"), ("L1", "do", None, 1.0, "mg/L"),
           ("L1", "do", NOON, math.inf, "mg/L")]  # one value alone, and rows that take no part
    values = spark.createDataFrame(rows + odd, "MLocID string, CharID string, StartDateTime timestamp_ntz, Result double, Unit string")
    got = {(r.MLocID, r.unit): (r.comparisons, r.s, r.slope, r.z) for r in stations.seasonal_trends(values).collect()}
    assert got.keys() == months.keys()
    for series, found in months.items():
        rises, v = [], 0.0
        for month in range(1, 5):
            years = sorted((year, statistics.median_low(x)) for (m, year), x in found.items() if m == month)
            rises += [((b[1] - a[1]), b[0] - a[0]) for a, b in itertools.combinations(years, 2)]
            spread = lambda n: n * (n - 1) * (2 * n + 5)
            same = [sum(y[1] == x for y in years) for x in {y[1] for y in years}]
            v += (spread(len(years)) - sum(map(spread, same))) / 18
        s = sum((rise > 0) - (rise < 0) for rise, _ in rises)
        z = (s - (s > 0) + (s < 0)) / math.sqrt(v) if s else 0.0
        assert got[series] == pytest.approx((len(rises), s, statistics.median(rise / apart for rise, apart in rises), z))
