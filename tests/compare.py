"""Helpers that compare a Spark DataFrame with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("results", "activities", "activity_groups", "anomalies", "wq_standards")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the source tables of `folder` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when both row multisets are equal, else a short description."""
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
