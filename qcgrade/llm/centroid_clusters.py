"""Centroid clustering of integer vectors through dictionaries of subvectors.

Vectors are cut into blocks of a few dimensions. Each chunk of vectors stores every
distinct subvector of a block once and a code per vector, which loses nothing.
A round measures each subvector's squared distance to all centroids once; the
distance of a vector is the sum of the distances its codes point at. All
arithmetic is on integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from qcgrade.llm.vectors import usable
from qcgrade.llm.work import free_name, release_memory, stored

# Dimensions in a block: few, so that subvectors repeat.
BLOCK = 2
# Greatest magnitude of a component: squared distances of up to 128 dimensions then fit a long.
LARGEST = 1 << 27
CODES = "ids {ids}, vectors long, codes array<int>, sizes array<int>, entries array<long>"
SUMS = "cluster int, members long, totals array<long>"


def encode(vectors: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Codes (vector by block), dictionary sizes by block, and all distinct subvectors in a row."""
    codes, sizes, entries = [], [], []
    for start in range(0, vectors.shape[1], BLOCK):
        distinct, code = np.unique(vectors[:, start:start + BLOCK], axis=0, return_inverse=True)
        codes.append(code.reshape(-1))
        sizes.append(len(distinct))
        entries.append(distinct.reshape(-1))
    return np.stack(codes, 1).astype(np.int32), sizes, np.concatenate(entries)


def dictionaries(sizes: list[int], entries: np.ndarray, dimensions: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Each block's dimensions and its distinct subvectors."""
    at = 0
    for size, start in zip(sizes, range(0, dimensions, BLOCK)):
        width = min(BLOCK, dimensions - start)
        yield slice(start, start + width), entries[at:at + size * width].reshape(size, width)
        at += size * width


def nearest_centroid(codes: np.ndarray, sizes: list[int], entries: np.ndarray,
                     centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid (ties: the smaller number) of every vector, and its squared distance."""
    distance = np.zeros((len(codes), len(centroids)), np.int64)
    for block, (where, distinct) in enumerate(dictionaries(sizes, entries, centroids.shape[1])):
        partial = ((distinct[:, None, :] - centroids[None, :, where]) ** 2).sum(2)
        distance += partial[codes[:, block]]
    best = distance.argmin(1)
    return best.astype(np.int32), distance[np.arange(len(codes)), best]


def cluster_totals(codes: np.ndarray, sizes: list[int], entries: np.ndarray, cluster: np.ndarray,
                   clusters: int, dimensions: int) -> np.ndarray:
    """Componentwise sums per cluster: how often it uses each subvector, times the subvector."""
    totals = np.zeros((clusters, dimensions), np.int64)
    for block, (where, distinct) in enumerate(dictionaries(sizes, entries, dimensions)):
        used = np.bincount(cluster.astype(np.int64) * len(distinct) + codes[:, block], minlength=clusters * len(distinct))
        totals[:, where] = used.reshape(clusters, len(distinct)) @ distinct
    return totals


def digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components, written in decimal with commas between."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, list[int], np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, count, codes, sizes, entries = (batch.column(i)[row] for i in range(5))
            yield (ids.values, codes.values.to_numpy().reshape(count.as_py(), -1), sizes.as_py(),
                   entries.values.to_numpy())


def _encoded(vectors: DataFrame, key: str) -> DataFrame:
    """One row per chunk of vectors (columns: the key, then the integer vector), dictionary-encoded."""
    ids = T.ArrayType(vectors.schema[key].dataType)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, sizes, entries = encode(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1))
            columns = [pa.array([0, batch.num_rows], pa.int32()), batch.column(0)]
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(*columns), pa.array([batch.num_rows], pa.int64()),
                pa.array([codes.reshape(-1)], pa.list_(pa.int32())), pa.array([sizes], pa.list_(pa.int32())),
                pa.array([entries], pa.list_(pa.int64())),
            ], ["ids", "vectors", "codes", "sizes", "entries"])
        release_memory()

    return stored(vectors.mapInArrow(chunks, CODES.format(ids=ids.simpleString())), "vector-codes")


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every non-empty centroid replaced by the floor of its vectors' mean; the others stay."""
    clusters, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(clusters, np.int64)
        for _, codes, sizes, entries in _chunks(batches):
            cluster, _ = nearest_centroid(codes, sizes, entries, centroids)
            members += np.bincount(cluster, minlength=clusters)
            totals += cluster_totals(codes, sizes, entries, cluster, clusters, dimensions)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(clusters), pa.int32()), pa.array(members), pa.array(list(totals), pa.list_(pa.int64())),
        ], ["cluster", "members", "totals"])

    exact = "decimal(38,0)"
    means = chunks.mapInArrow(sums, SUMS).select("cluster", "members", F.posexplode("totals")).groupBy("cluster", "pos").agg(
        F.sum(F.col("members").cast(exact)).alias("n"), F.sum(F.col("col").cast(exact)).alias("total"))
    moved = centroids.copy()
    for row in means.where("n > 0").collect():  # clusters times dimensions rows, whatever the number of vectors
        moved[row.cluster, row.pos] = int(row.total) // int(row.n)
    return moved


def cluster_vectors(df: DataFrame, key: str, vector: str, seeds: Column, clusters: int, rounds: int,
                    dimensions: int, scale: int) -> DataFrame:
    """Each vector's cluster after `rounds` rounds of moving centroids to their vectors' means.

    Components become floor(`scale` * x). The vectors with the smallest `seeds` values
    are the first centroids, in that order (ties: by vector). Returns one row per kept
    row of `df`, repeated rows and null keys included: the key, `cluster`, `distance`
    (squared), `cluster_inertia` and `inertia` (distances summed over the cluster and
    over all) and `centroid_sha256`, a digest of the final centroid.

    Vectors that are null, of another length, or have a component that is null, not
    finite or beyond 2**27 once scaled take no part. With fewer vectors than
    `clusters` there are as many clusters as vectors; an empty table gives no rows.
    """
    order = free_name(df.select(key), "seed")
    whole = free_name(df.select(key), "whole")
    kept = df.where(usable(F.col(vector)) & (F.size(vector) == dimensions)).select(
        F.col(key), F.transform(vector, lambda x: x.cast("double") * scale).alias(whole), seeds.alias(order)
    ).where(F.forall(whole, lambda x: F.abs(x) <= LARGEST)).withColumn(whole, F.transform(whole, lambda x: F.floor(x)))
    first = kept.orderBy(order, whole).limit(clusters).select(whole).collect()
    chunks = _encoded(kept.select(key, whole), key)
    centroids = np.array([row[0] for row in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if first else 0):
        centroids = _moved(chunks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, sizes, entries in _chunks(batches):
            cluster, distance = nearest_centroid(codes, sizes, entries, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], [key, "cluster", "distance"])
        release_memory()

    schema = T.StructType([df.schema[key], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    found = stored(chunks.mapInArrow(assigned, schema), "vector-clusters")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row per cluster
    summary = [(k, inertia[k], sum(inertia.values()), digest(centroids[k])) for k in inertia]
    totals = df.sparkSession.createDataFrame(
        summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
