"""The streamed review table and its change log against grading from scratch."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from compare import diff
from qcgrade.plans.grading_run import GradingRun
from qcgrade.sources import sinks


def grades(tables, batched, number) -> dict:
    """Both grades per result after the batches up to `number`."""
    seen = replace(tables, results=batched.where(f"batch <= {number}").drop("batch"))
    rows = GradingRun(seen).review.select("ResultID", "prelim_DQL", "final_DQL").collect()
    return {r.ResultID: (r.prelim_DQL, r.final_DQL) for r in rows}


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files of this session's block manager."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f.name for folder in folders for f in Path(folder).rglob("shuffle_*.data")}


def test_shuffle_files_of_stored_tables_go_at_once(spark):
    before = shuffle_files(spark)
    with sinks.shuffle_files_dropped(spark):
        rows = sinks.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
        assert spark.conf.get(sinks.SHUFFLE_CLEANUP) == "true"
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert rows.count() == 7
