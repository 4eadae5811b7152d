"""Exact percentiles of any group, from counts per value.

Equal values of a group are counted first, which combines on every executor before
anything is shuffled. The distinct values are then ranked with `ordering.positioned`,
so a group that holds most of the table is ranked by many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from qcgrade.operators.ordering import positioned

# Largest table joined by broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 100_000


def value_ranks(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per distinct value of each group: `copies`, `below` (smaller values) and `total` (all values).

    Keys and values must not be null.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies"))
    total = F.sum("_size").over(Window.partitionBy(*keys)).alias("total")
    ranked = positioned(counts, keys, [value], [value], weight="copies", key_totals={"total": total})
    return ranked.select(*keys, value, "copies", (F.col("position") - 1).alias("below"), "total")


def percentiles(values: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]) -> DataFrame:
    """One row per group with `p<percent>`: the smallest of its values that at least that
    percentage of its values don't exceed. At 50 it is the smaller of two middle values."""
    reached = (F.col("below") + F.col("copies")) * 100
    return value_ranks(values, keys, value).groupBy(*keys).agg(
        *[F.min(F.when(reached >= F.col("total") * p, F.col(value))).alias(f"p{p}") for p in percents])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """`df`, marked for a broadcast join if it has at most `BROADCAST_ROWS` rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
