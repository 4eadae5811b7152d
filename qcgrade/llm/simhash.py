"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through an embedding: the number of set bits in each
two-bit segment. One differing bit changes one of these counts by one, so the
Manhattan distance of two count vectors never exceeds the number of differing
bits. The counts are cut into groups; within distance d at most d groups can
differ, so two near fingerprints share a grid cell made of the counts of all
groups but some d. Only fingerprints that share a cell are compared bit by bit.
More groups give more and finer cells: their number follows the table's size.
"""

from __future__ import annotations

from itertools import combinations
from math import comb
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.llm.components import connected_components
from qcgrade.llm.work import free_name, release_memory, stored

SEED = 42
# Fingerprints of one cell compared by one task; larger cells are split into pairs of blocks.
BLOCK = 2048
# Up to this many fingerprints of a cell are compared across all cells at once.
SMALL_CELL = 8
# Work of sending one fingerprint to one cell, in comparisons of two fingerprints.
SENDING = 8
SEGMENTS = 32
# Bits of information in a segment's count, which is 0, 1, 1 or 2 for its four values.
SEGMENT_BITS = 1.5


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, total, 1 << 16):
        part = words[at:at + (1 << 16) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in map(b" ".join, grams)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash (bigint) of whole texts: A-Z lower-cased, words split at ASCII white space.

    A bit is set if it is set in more than half of the shingles' XXH64 values.
    A text with fewer words than a shingle is one shingle; null and texts without
    words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())
        release_memory()

    return hashed(text)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by `keys` as tables that never cut a group of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = [batch.column(k) for k in keys]
        changes = np.zeros(batch.num_rows - 1, bool)
        for c in last:
            values = c.to_numpy(zero_copy_only=False)
            changes |= values[1:] != values[:-1]
        cut = np.flatnonzero(changes)
        if len(cut):
            at = int(cut[-1]) + 1
            held[-1] = batch.slice(0, at)
            yield pa.Table.from_batches(held)
            held = [batch.slice(at)]
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(values: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that connect what is within `distance` bits among `values`, without cycles."""
    left, right = [], []
    rest = values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= distance
            if near.any():
                found = rest[near]
                left += [value] * len(found)
                right += list(found)
                reached += list(found)
                rest = rest[~near]
    return left, right


def segment_groups(rows: int, distance: int) -> int:
    """How many groups of segments make links among `rows` fingerprints cheapest to find.

    Each fingerprint goes to one cell for every way to leave out `distance` groups
    and meets the others there. Any number above `distance` finds the same links.
    A cell holds at least two groups: fingerprints of real texts resemble each other,
    and those that agree in a single group are many more than the estimate says.
    """

    def work(groups: int) -> float:
        cells = 2 ** (SEGMENTS * SEGMENT_BITS * (groups - distance) / groups)
        return comb(groups, distance) * (SENDING + rows / cells)

    return min(range(distance + 2, SEGMENTS + 1), key=work)


def near_links(prints: DataFrame, distance: int = 3, groups: int | None = None) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints at most `distance` bits apart.

    `prints` holds distinct bigint fingerprints in its only column. Within one
    cell, only links that connect something new are returned, so a dense group of
    n fingerprints gives fewer than n links per cell and not all pairs. `groups` of
    segments shape the cells, not the result (see `segment_groups`, the default).
    """
    name = prints.columns[0]
    groups = groups or segment_groups(prints.count(), distance)
    bits = [sum(3 << 2 * s for s in range(SEGMENTS) if s * groups // SEGMENTS == g) for g in range(groups)]
    masks = [sum(kept) for kept in combinations(bits, groups - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value, low_bits = F.col(name), F.lit(0x5555555555555555)
    odd, even = F.shiftrightunsigned(value, 1).bitwiseAND(low_bits), value.bitwiseAND(low_bits)
    counts = odd.bitwiseXOR(even).bitwiseOR(F.shiftleft(odd.bitwiseAND(even), 1))  # 0 to 2 in each segment
    cells = prints.select(value.alias("value"), F.posexplode(F.array(*[counts.bitwiseAND(F.lit(m)) for m in signed])))
    cells = cells.withColumnsRenamed({"pos": "grid", "col": "cell"})
    sizes = stored(cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "cell-sizes")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    pairs = (
        cells.join(sizes, ["grid", "cell"]).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("grid", "cell", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "value")
    )
    keys = ["grid", "cell", "first", "second"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, keys):
            values = rows["value"].to_numpy().view(np.uint64)
            columns = [rows[k].to_numpy() for k in keys]
            new = np.ones(len(values), bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            starts = np.flatnonzero(new)
            sizes_ = np.diff(np.append(starts, len(values)))
            group = np.repeat(np.arange(len(starts)), sizes_)
            small = np.repeat(sizes_ <= SMALL_CELL, sizes_)
            left, right = [], []
            for step in range(1, SMALL_CELL):
                a, b = values[:-step], values[step:]
                near = small[:-step] & (group[:-step] == group[step:]) & (np.bitwise_count(a ^ b) <= distance)
                left += list(a[near])
                right += list(b[near])
            for g in np.flatnonzero(sizes_ > SMALL_CELL):
                found = spanning_links(values[starts[g]:starts[g] + sizes_[g]], distance)
                left += found[0]
                right += found[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (left, right)], ["a", "b"])

    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """Groups of near-duplicate documents: rows (`key`, `fingerprint`, `component_id`).

    Documents link if their fingerprints differ in at most `distance` bits;
    `component_id` is the smallest key reachable over links, the document's own
    included (null only if all keys of the group are null). Every row of `docs`
    gives one row, repeated rows and null texts included. Equal fingerprints are
    compared once, however many documents share them.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")),
                    "fingerprints")
    lowest = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct-fingerprints")
    links = near_links(lowest.select("fingerprint"), distance)
    groups = connected_components(links)
    member = lowest.join(groups, lowest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "key", F.coalesce("component", "fingerprint").alias("component"))
    member = stored(member, "fingerprint-groups")
    first = stored(member.groupBy("component").agg(F.min("key").alias("component_id")), "group-keys")
    labels = stored(member.join(first, "component").select("fingerprint", "component_id"), "fingerprint-labels")
    return prints.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                  distance: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate group, that with the smallest key.

    Of repeated rows one stays as well. Columns are unchanged.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("at"))),
                  "numbered-documents")
    groups = near_duplicates(rows, row, text, shingle, distance)
    kept = groups.where(F.col(row) == F.col("component_id")).select(F.col(f"{row}.at").alias("at"))
    return rows.join(kept, rows[row]["at"] == kept["at"], "left_semi").drop(row)
