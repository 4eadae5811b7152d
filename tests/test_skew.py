"""Hot-key joins give the same rows as plain joins, and grading is unchanged."""

from __future__ import annotations

import pytest

from compare import diff
from qcgrade.operators import profile, reports, skew
from qcgrade.operators.skew import find_hot_keys, join_splitting_hot_keys
from qcgrade.plans.grading_run import GradingRun
from qcgrade.policy import GradingPolicy
from qcgrade.sources.readers import read_tables


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_split_join_equals_plain_join(spark, how):
    # Made-up rows: key 'h' is hot, 'm' has no match on the small side.
    big = spark.createDataFrame([("h", i) for i in range(50)] + [("c", 1), ("m", 2)], "k string, v long")
    small = spark.createDataFrame([("h", "x"), ("h", "y"), ("c", "z")], "k string, w string")
    hot = find_hot_keys(big, ["k"], 10)
    assert hot == [("h",)]
    got = join_splitting_hot_keys(big, small, ["k"], how, hot)
    want = big.join(small, ["k"], how)
    assert not diff(got.select(*want.columns).collect(), want.collect())


def test_only_the_largest_keys_are_listed(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    rows = spark.createDataFrame([(k,) for k in "aaaabbbccccc"], "k string")
    assert find_hot_keys(rows, ["k"], 3) == [("c",), ("a",)]


def test_clean_groups_with_every_large_group_hot(spark, odd):
    run = GradingRun(read_tables(spark, odd), GradingPolicy(hot_key_rows=5))
    clean = run.member_rows.select("ActGrpID").distinct()
    assert run.hot_groups
    assert reports.clean_group_results(clean, run.member_rows, run.hot_groups).count() == run.member_rows.count()
