"""Intermediate tables of long jobs."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from qcgrade.sources.sinks import work_location


ROWS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> SparkSession:
    """`spark`, set to hand Python at most 1,000 rows at a time: whole texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """`df` written once below the session's shared checkpoint folder and read back.

    Later steps read the table instead of running its plan again, also when an
    executor is lost. Raises RuntimeError if the session names no such folder.
    """
    path = work_location(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def release_memory() -> None:
    """Hand memory that a finished task has freed back to the system.

    Python workers live on between tasks, and what they keep counts against the executor.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)
