"""Joins that split hot keys away from the shuffle.

When one key holds a large share of a table's rows (the pool group does,
being every ungrouped activity of a characteristic), a shuffle join sends
all of them to one task. `find_hot_keys` lists the largest keys with at least
`hot_rows` rows using a map-side-combined count, `MAX_HOT_KEYS` of them at
most, so the list has a fixed bound however large the table is. A key beyond
it is smaller than all listed ones and takes the ordinary join. `join_splitting_hot_keys` then joins the rows of those
keys through a broadcast of the other side's rows for them (bounded too,
since the other side holds a bounded number of rows per key: one count per
grade, one threshold pair per grade) and all other rows through the
ordinary shuffle join. Without hot keys it is the plain join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

MAX_HOT_KEYS = 10_000


def find_hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int, rows: str | None = None) -> list[tuple]:
    """The `MAX_HOT_KEYS` largest keys of `df` with at least `hot_rows` rows.

    `rows` names a column that says how many rows each row of `df` stands for.
    """
    counts = df.groupBy(*keys).agg(F.sum(F.col(rows) if rows else F.lit(1)).alias("_rows"))
    largest = counts.where(F.col("_rows") >= hot_rows).orderBy(F.desc("_rows"), *keys).limit(MAX_HOT_KEYS)
    return [tuple(r) for r in largest.select(*keys).collect()]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str,
                            hot: Sequence[tuple] | None) -> DataFrame:
    """`big.join(small, keys, how)`, with the rows of `hot` keys joined by broadcast.

    `how` is 'inner', 'left' or 'left_semi'; `small` must hold a bounded number of rows per
    key. Key columns must not be null.
    """
    keys = list(keys)
    if not hot:
        return big.join(small, keys, how)
    key_schema = ", ".join(f"`{k}` {dict(big.dtypes)[k]}" for k in keys)
    hot_df = F.broadcast(big.sparkSession.createDataFrame(list(hot), key_schema))
    cold = big.join(hot_df, keys, "left_anti").join(small, keys, how)
    small_hot = small.join(hot_df, keys, "left_semi")
    warm = big.join(hot_df, keys, "left_semi").join(F.broadcast(small_hot), keys, how)
    return cold.unionByName(warm)
