"""Positions and neighbours within ordered groups, with large groups split.

A window partitioned by a group key sorts each group in one task, which
stalls when one group (such as the pool) holds a large share of the rows.
Here the rows are range-partitioned on (key, order) instead, so a large
group spreads over several contiguous partitions. Positions and neighbours
are computed inside each (partition, key) block, and the block boundaries
are stitched from a small table with one row per block: the number of rows
before the block, and the last row of the previous block and the first row
of the next one.

Range bounds come from a sample, so partitioning the same rows twice can give
other blocks. The rows are therefore written once with their block number, and
everything else reads that table.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from qcgrade.sources.sinks import stored

_PID = "_block"


def positioned(rows: DataFrame, key: Sequence[str], order: Sequence[str], carry: Sequence[str],
               block_aggregates: Mapping[str, Column] | None = None,
               key_totals: Mapping[str, Column] | None = None,
               partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """`rows` with `position` (1..n per key, in `order`) and `prev_<c>`, `next_<c>` per carried column.

    With `weight`, a column of whole numbers, a row takes up that many positions and
    `position` is its first one. Needs a checkpoint folder (see `sinks.stored`).
    `order` must be unique within a key. `block_aggregates` are aggregates per
    block; `key_totals` are window expressions over the blocks of one key
    (`Window.partitionBy(*key)`) that may read them, and become columns of
    every row of that key.
    """
    key, order, carry = list(key), list(order), list(carry)
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        rows.repartitionByRange(n, *[F.col(c) for c in key + order]).withColumn(_PID, F.spark_partition_id()),
        "ordered-rows",
    )
    taken = F.col(weight) if weight else F.lit(1)
    local_w = Window.partitionBy(_PID, *key).orderBy(*order)
    before_w = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns(
        {"_lrn": F.row_number().over(local_w), "_taken": F.coalesce(F.sum(taken).over(before_w), F.lit(0))}
        | {f"_lprev_{c}": F.lag(c).over(local_w) for c in carry}
        | {f"_lnext_{c}": F.lead(c).over(local_w) for c in carry}
    )
    sort_key = F.struct(*[F.col(c) for c in order])
    values = F.struct(*[F.col(c) for c in carry])
    blocks = local.groupBy(_PID, *key).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(taken).alias("_size"),
        F.min_by(values, sort_key).alias("_first"),
        F.max_by(values, sort_key).alias("_last"),
        *[agg.alias(name) for name, agg in (block_aggregates or {}).items()],
    )
    by_key = Window.partitionBy(*key).orderBy(_PID)
    blocks = blocks.withColumns(
        {
            "_offset": F.coalesce(
                F.sum("_size").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_before": F.lag("_last").over(by_key),
            "_after": F.lead("_first").over(by_key),
        }
    ).withColumns(dict(key_totals or {}))
    stitched = local.join(
        blocks.select(_PID, *key, "_cnt", "_offset", "_before", "_after", *(key_totals or {})),
        [_PID, *key],
        "inner",
    )
    first, last = F.col("_lrn") == 1, F.col("_lrn") == F.col("_cnt")
    out = stitched.withColumn("position", (F.col("_offset") + F.col("_taken") + 1).cast("bigint")).withColumns(
        {f"prev_{c}": F.when(first, F.col("_before")[c]).otherwise(F.col(f"_lprev_{c}")) for c in carry}
        | {f"next_{c}": F.when(last, F.col("_after")[c]).otherwise(F.col(f"_lnext_{c}")) for c in carry}
    )
    helpers = [_PID, "_lrn", "_taken", "_cnt", "_offset", "_before", "_after"]
    helpers += [f"_lprev_{c}" for c in carry] + [f"_lnext_{c}" for c in carry]
    return out.drop(*helpers)
