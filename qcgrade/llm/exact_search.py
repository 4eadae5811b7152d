"""Exact nearest vectors by inner product, pruned with segment statistics.

Vectors are cut into segments, first one, then 4, then 16. The means and standard
deviations of two vectors' segments bound how near they can be: the inner product
of two segments is at most size * (mean * mean + deviation * deviation), which is
the same as a lower bound on their distance. Candidates that cannot enter a
query's list at a coarse resolution are never looked at in a finer one, and only
the survivors are computed in full.

A first search over a share of the vectors gives each query a score that its list
reaches at least. The search over all vectors starts from it, so that tasks return
few matches that do not make the list, however many tasks there are.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from qcgrade.llm.vectors import matrices, usable
from qcgrade.llm.work import stored

SEGMENTS = (1, 4, 16)
QUERY_BLOCK = 1024
# Queries sent to all tasks at once; more of them take further passes over the vectors.
PASS_BLOCKS = 16
CANDIDATES = 1024
PAIRS = 100_000
# One in so many vectors takes part in the first search.
FIRST_SHARE = 32


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that their inner product is the bound."""
    parts = np.array_split(rows.astype(float), min(segments, rows.shape[1]), axis=1)
    return np.stack([np.sqrt(p.shape[1]) * f(p, axis=1) for p in parts for f in (np.mean, np.std)], axis=1)


class BestMatches:
    """The best `k` candidates met so far for each query of a block, of those that reach its floor."""

    def __init__(self, queries: np.ndarray, k: int, floors: list | None = None):
        self.queries, self.k = queries, k
        self.levels = [segment_statistics(queries, s) for s in SEGMENTS]
        self.norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        self.enough = np.full(len(queries), -np.inf)  # the k-th best score
        for query, score in floors or []:
            self.enough[query] = score
        self.found = np.empty((3, 0), np.int64)  # query, score, id

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        slack = 1e-9 * np.outer(self.norms, np.sqrt((rows.astype(float) ** 2).sum(1))) + 1e-6
        query, row = np.nonzero(np.ones(slack.shape, bool))
        for own, segments in zip(self.levels, SEGMENTS):
            theirs = segment_statistics(rows, segments)
            if len(query) == slack.size:
                bound = (own @ theirs.T)[query, row]
            else:
                bound = np.concatenate([np.einsum("ij,ij->i", own[query[i:i + PAIRS]], theirs[row[i:i + PAIRS]])
                                        for i in range(0, len(query), PAIRS)] or [np.empty(0)])
            near = bound + slack[query, row] >= self.enough[query]
            query, row = query[near], row[near]
        for i in range(0, len(query), PAIRS):
            q, r = query[i:i + PAIRS], row[i:i + PAIRS]
            score = np.einsum("ij,ij->i", self.queries[q], rows[r])
            better = score >= self.enough[q]
            self.keep(np.stack([q[better], score[better], ids[r[better]]]))

    def keep(self, new: np.ndarray) -> None:
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        place = np.arange(found.shape[1]) - first
        self.found = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.enough[last[0]] = last[1]


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors (`id`, `vector` of integers) packed into rows of up to `rows` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at, matrix in matrices(batch.column("vector")):
                for i in range(0, len(at), rows):
                    part = matrix[i:i + rows]
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([part.shape[1]], pa.int32()), "ids": [ids[at[i:i + rows]].tobytes()],
                        "vectors": [np.ascontiguousarray(part).tobytes()]})

    return vectors.mapInArrow(pack, "size int, ids binary, vectors binary")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
            vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The `k` vectors with the highest inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Components x count as floor(scale * x), so scores are exact integers. Queries
    are the rows where `is_query` holds; a query's own row is no candidate, while
    other rows with the same key are. Ties go to the smaller key. Fewer than `k`
    candidates are all returned. Rows without a key and vectors that are null,
    empty or hold null or non-finite components take no part, and only vectors of
    one length are compared. A repeated query row gets the same ranks once more.
    """
    spark = vectors.sparkSession
    usable_rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
    scaled = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    columns = [F.col(key).cast("long").alias("id"), scaled.alias("vector")]
    queries = blocks(usable_rows.where(is_query).select(*columns).repartition(1 + usable_rows.where(is_query).count() // QUERY_BLOCK), QUERY_BLOCK)
    queries = stored(queries.withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    numbers = [block for _, block in sorted(queries.select("size", "block").collect())]
    candidates = blocks(usable_rows.select(*columns), 8 * CANDIDATES)
    share = blocks(usable_rows.where(F.pmod(F.xxhash64(key), F.lit(FIRST_SHARE)) == 0).select(*columns), 8 * CANDIDATES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, BestMatches]] = {}
        for batch in batches:
            for at, row in enumerate(batch.drop_columns(["floors"]).to_pylist()):
                matrix = lambda name: np.frombuffer(row[name], np.int64).reshape(-1, row["size"])
                if row["block"] not in best:
                    floors = [(f["query"], f["score"]) for f in batch.column("floors")[at].as_py() or []]
                    best[row["block"]] = np.frombuffer(row["query_ids"], np.int64), BestMatches(matrix("queries"), k + 1, floors)
                ids, rows = np.frombuffer(row["ids"], np.int64), matrix("vectors")
                for i in range(0, len(ids), CANDIDATES):
                    best[row["block"]][1].add(ids[i:i + CANDIDATES], rows[i:i + CANDIDATES])
        for block, (ids, matches) in best.items():
            query, score, found = matches.found
            own = (matches.queries[query] ** 2).sum(1)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block] * len(query), pa.int64()), "query": query, "query_id": ids[query],
                "vec_id": found, "score": score, "own": (ids[query] == found) & (score == own)})

    def searched(some: DataFrame, among: DataFrame, name: str) -> DataFrame:
        return stored(among.join(F.broadcast(some), "size").mapInArrow(
            search, "block long, query long, query_id long, vec_id long, score long, own boolean"), name)

    best_first = [F.desc("score"), F.asc("vec_id")]
    rank = F.row_number().over(Window.partitionBy("block", "query").orderBy(*best_first))
    no_floors = F.lit(None).cast("array<struct<query:bigint,score:bigint>>")
    passes = []
    for first in range(0, len(numbers), PASS_BLOCKS):
        some = queries.where(F.col("block").isin(numbers[first:first + PASS_BLOCKS])).withColumnsRenamed(
            {"ids": "query_ids", "vectors": "queries"})
        first_matches = searched(some.withColumn("floors", no_floors), share, "first-matches")
        floors = first_matches.withColumn("rank", rank).where(F.col("rank") == k + 1).groupBy("block").agg(
            F.collect_list(F.struct("query", "score")).alias("floors"))  # one for each of a block's queries
        passes.append(searched(some.join(floors, "block", "left"), candidates, "matches"))
    if not passes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    once = F.row_number().over(Window.partitionBy("block", "query", "own").orderBy(*best_first))
    others = found.withColumn("once", once).where("not own or once > 1")
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
