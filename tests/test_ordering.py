"""Split-group ordering equals a plain window, whatever the partitioning."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window, functions as F

from compare import diff
from qcgrade.operators.ordering import positioned


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_positioned_matches_window(spark, partitions):
    rng = random.Random(partitions)
    # Made-up rows: one key holds most rows, others are small; values include nulls.
    rows = []
    for i in range(600):
        key = "hot" if i % 5 else f"k{i % 7}"
        rows.append((key, f"{rng.randrange(10**6):07d}", i, rng.choice(["A", "B", None, ""]), rng.randrange(100)))
    df = spark.createDataFrame(rows, "k string, o1 string, o2 long, g string, v long")
    got = positioned(df, ["k"], ["o1", "o2"], ["g", "v"], partitions=partitions,
                     block_aggregates={"_vmax": F.max("v")},
                     key_totals={"vmax": F.max("_vmax").over(Window.partitionBy("k"))})
    w = Window.partitionBy("k").orderBy("o1", "o2")
    want = df.select(
        "k", "o1", "o2", "g", "v",
        F.row_number().over(w).cast("bigint").alias("position"),
        F.lag("g").over(w).alias("prev_g"), F.lag("v").over(w).alias("prev_v"),
        F.lead("g").over(w).alias("next_g"), F.lead("v").over(w).alias("next_v"),
        F.max("v").over(Window.partitionBy("k")).alias("vmax"),
    )
    cols = want.columns
    assert not diff(got.select(*cols).collect(), want.collect())


@pytest.fixture(scope="module")
def validity(spark, data_dir):
    from qcgrade.plans import grading_queries

    folder = os.path.join(data_dir, "sf0.1")
    return {name: getattr(grading_queries, name)(spark, folder) for name in ("qc_validity", "spread_grades")}


def test_validity_rows_do_not_depend_on_the_columns_read(validity):
    full = validity["qc_validity"]
    rows = full.collect()
    others = [c for c in full.columns if c not in ("ActGrpID", "CharID")]
    for pair in [("position", c) for c in others if c != "position"]:
        want = [tuple(r[c] for c in ("ActGrpID", "CharID", *pair)) for r in rows]
        assert not diff(full.select("ActGrpID", "CharID", *pair).collect(), want), pair


def test_results_do_not_depend_on_exchange_reuse(spark, data_dir, validity):
    from qcgrade.plans import grading_queries

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for name, before in validity.items():
            again = getattr(grading_queries, name)(spark, os.path.join(data_dir, "sf0.1"))
            assert not diff(again.collect(), before.collect()), name
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_copies_take_up_positions(spark):
    # Made-up rows: a duplicate with five copies between two single ones.
    rows = [("k", "a1", 1, "A"), ("k", "a2", 5, "C"), ("k", "a3", 1, "B")]
    df = spark.createDataFrame(rows, "k string, o string, n long, g string")
    got = positioned(df, ["k"], ["o"], ["g"], weight="n").orderBy("o")
    assert [(r.position, r.prev_g, r.next_g) for r in got.collect()] == [(1, None, "C"), (2, "A", "B"), (7, "C", None)]
