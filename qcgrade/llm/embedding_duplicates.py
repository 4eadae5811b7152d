"""Near-duplicate vectors by cosine, compared tile by tile in principal-component order.

A rotation leaves inner products as they are. After rotating unit vectors onto
their principal components, the first few dimensions carry most of the product and
the norms of what is left bound the rest. Tiles of vectors are therefore compared
on the leading dimensions first; pairs that cannot reach the threshold any more are
dropped, and the cosine of the others is computed from the vectors as given.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from qcgrade.llm.components import connected_components
from qcgrade.llm.vectors import matrices, usable
from qcgrade.llm.work import stored

TILE = 4096
STRIP = 512
LEADING = (8, 24)
PAIRS = 100_000
ROTATION_ROWS = 5000


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def principal_axes(vectors: pa.ListArray) -> dict[int, np.ndarray]:
    """For each vector length a rotation onto principal components, the strongest first."""
    return {m.shape[1]: np.linalg.eigh(unit(m).T @ unit(m))[1][:, ::-1] for _, m in matrices(vectors)}


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a cosine of at least `threshold`."""
    left, right = unit(left), unit(right)
    a, b = left @ axes, right @ axes
    ends = [0, *(d for d in LEADING if d < a.shape[1])]
    rest = [[np.sqrt((x[:, d:] ** 2).sum(1)) for d in ends[1:]] for x in (a, b)]
    rows, columns = [], []
    for at in range(0, len(a), STRIP):
        strip = a[at:at + STRIP]
        product = np.zeros((len(strip), len(b)))
        possible = np.ones(product.shape, bool)
        for i, (low, high) in enumerate(zip(ends, ends[1:])):
            product += strip[:, low:high] @ b[:, low:high].T
            possible = product + np.outer(rest[0][i][at:at + STRIP], rest[1][i]) >= threshold - 1e-9
            if not possible.any():
                break
        r, c = np.nonzero(possible)
        for i in range(0, len(r), PAIRS):
            x, y = r[i:i + PAIRS] + at, c[i:i + PAIRS]
            near = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            rows.append(x[near])
            columns.append(y[near])
    return tuple(np.concatenate(x) if x else np.empty(0, int) for x in (rows, columns))


def lowest_reachable(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest node it reaches over the links `a[i]`-`b[i]` (row numbers)."""
    label = nodes.copy()
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if (before == label).all():
            return label


def tiles(vectors: DataFrame) -> DataFrame:
    """Vectors (`node`, `copies`, `vector`) packed into rows of up to `TILE` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in matrices(batch.column("vector")):
                for i in range(0, len(at), TILE):
                    rows = at[i:i + TILE]
                    yield pa.RecordBatch.from_pydict({
                        "tile": pa.array([int(batch.column("node")[int(rows[0])].as_py())], pa.int64()),
                        "size": pa.array([matrix.shape[1]], pa.int32()),
                        "nodes": [batch.column("node").to_numpy()[rows].tobytes()],
                        "copies": [batch.column("copies").to_numpy()[rows].tobytes()],
                        "vectors": [matrix[i:i + TILE].astype(float).tobytes()]})

    return vectors.mapInArrow(pack, "tile long, size int, nodes binary, copies binary, vectors binary")


def near_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least `threshold`: one row per row of `vectors`.

    Columns: the key, `n_links` (other rows linked directly), `component_id` (the
    smallest key reachable over links, the row's own included) and `kept` (the key
    is its component's). Null, empty and zero vectors and those with null or
    non-finite components link with nothing; vectors of different lengths don't
    link. Equal vectors are compared once and counted as often as they occur. The
    rotation is fitted on up to 5,000 vectors; it changes the speed, not the result.
    """
    linking = usable(F.col(vector)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.when(linking, F.col(vector)).alias("vector"))
    distinct = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sample = distinct.select("vector").limit(ROTATION_ROWS).toArrow().column("vector").combine_chunks()
    axes = principal_axes(sample if isinstance(sample, pa.ListArray) else sample.chunk(0)) if len(sample) else {}
    packed = stored(tiles(distinct.repartition(1 + distinct.count() // TILE).select("node", "copies", "vector")), "tiles")
    names = packed.select("tile", "size")
    pairs = names.withColumnRenamed("tile", "other").join(names, "size").where("tile <= other").select("tile", "other")
    other = packed.select(*[F.col(c).alias("other" if c == "tile" else f"other_{c}") for c in packed.columns])
    pairs = pairs.join(packed, "tile").join(other, "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sides = [[np.frombuffer(row[p + c], kind) for c, kind in (("nodes", "i8"), ("copies", "i8"), ("vectors", "f8"))]
                         for p in ("", "other_")]
                (a_nodes, a_copies, a), (b_nodes, b_copies, b) = sides
                size = row["size"]
                x, y = close_pairs(a.reshape(-1, size), b.reshape(-1, size), axes.get(size, np.eye(size)), threshold)
                if row["tile"] == row["other"]:  # one set of rows on both sides
                    x, y, nodes, copies = x[x < y], y[x < y], a_nodes, a_copies
                else:
                    y, nodes, copies = y + len(a_nodes), np.concatenate([a_nodes, b_nodes]), np.concatenate([a_copies, b_copies])
                links = np.bincount(x, copies[y], len(nodes)) + np.bincount(y, copies[x], len(nodes))
                label = lowest_reachable(nodes, x, y)
                found = links > 0
                yield pa.RecordBatch.from_pydict({
                    "node": nodes[found], "links": links[found].astype(np.int64), "reached": label[found]})

    found = stored(pairs.mapInArrow(compare, "node long, links long, reached long"), "vector-links")
    groups = connected_components(found.select("node", "reached"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = stored(
        distinct.join(counts, "node", "left").join(groups, "node", "left").select(
            "vector", "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component")), "vector-groups")
    first = stored(member.groupBy("component").agg(F.min("key").alias("component_id")), "vector-group-keys")
    labels = stored(member.join(first, "component").select("vector", "n_links", "component_id"), "vector-labels")
    out = rows.join(labels, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
