"""Packs tokenised documents into sequences of a fixed length.

Documents are cut into full sequences and one rest each. The rests are packed by
their length histogram: lengths are placed longest first, each into the emptiest
packs that still have room, and packs filled alike are kept as one pattern with a
count. The work depends on the sequence length only, not on the number of
documents. Patterns then meet the documents again by rank: the k-th document
whose rest has some length takes the k-th slot of that length.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from dataclasses import dataclass
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from qcgrade.llm.bpe_codec import BytePairCodec
from qcgrade.llm.text_pieces import PIECE, byte_batches
from qcgrade.llm.work import release_memory, stored

# Task counts above this many rows are joined by a shuffle instead of a broadcast.
BROADCAST_ROWS = 1_000_000
PART_CHARACTERS = 1 << 20
# How byte-level vocabularies split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Part(NamedTuple):
    """Tokens `start` to `start + size` of the rests of length `length` with ranks from `rank` on."""

    length: int
    rank: int
    start: int
    size: int


@dataclass
class Pattern:
    """`count` sequences filled alike; the i-th holds the parts' i-th documents."""

    count: int
    parts: list[Part]

    @property
    def filled(self) -> int:
        return sum(p.size for p in self.parts)

    def take(self, n: int) -> "Pattern":
        """The first `n` sequences, removed from this pattern."""
        taken = Pattern(n, list(self.parts))
        self.count -= n
        self.parts = [p._replace(rank=p.rank + n) for p in self.parts]
        return taken


def pack_histogram(histogram: dict[int, int], size: int) -> list[Pattern]:
    """Shortest-pack-first patterns of a length histogram; no rest is cut."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left and (room := max((r for r in by_room if by_room[r]), default=0)) >= length:
            pattern = by_room[room].pop()
            placed = pattern.take(min(pattern.count, left))
            placed.parts.append(Part(length, rank, 0, length))
            by_room[room - length].append(placed)
            left, rank = left - placed.count, rank + placed.count
            if pattern.count:
                by_room[room].append(pattern)
        each = size // length
        for n, copies in ((left // each, each), (1, left % each)):
            if n and copies:
                parts = [Part(length, rank + i * n, 0, length) for i in range(copies)]
                by_room[size - copies * length].append(Pattern(n, parts))
                rank += n * copies
    return [p for patterns in by_room.values() for p in patterns]


def fill_gaps(patterns: list[Pattern], size: int) -> list[Pattern]:
    """Cuts the emptiest sequences' contents to fill the others to the brim.

    What remains at the end is less than one sequence; it is laid out in
    sequences whose lengths are powers of two, which need no padding.
    """
    full = [p for p in patterns if p.filled == size]
    open_ = sorted((p for p in patterns if p.filled < size), key=lambda p: p.filled)
    while open_ and (len(open_) > 1 or open_[0].count > 1):
        if len(open_) == 1:
            open_.append(open_[0].take(open_[0].count // 2))
        giver, taker = open_[0], open_.pop()
        n = min(giver.count, taker.count)
        if taker.count > n:
            rest, taker = taker, taker.take(n)
            open_.append(rest)
        if giver.count > n:
            giver = giver.take(n)
        else:
            open_.pop(0)
        while giver.parts and taker.filled < size:
            part = giver.parts.pop()
            moved = min(part.size, size - taker.filled)
            taker.parts.append(part._replace(size=moved))
            if moved < part.size:
                giver.parts.append(part._replace(start=part.start + moved, size=part.size - moved))
        (full if taker.filled == size else open_).append(taker)
        if giver.parts:
            open_.insert(0, giver)
    return full + [p for last in open_ for p in powers_of_two(last)]


def powers_of_two(last: Pattern) -> list[Pattern]:
    """One sequence laid out anew as sequences with power-of-two lengths, longest first."""
    parts, out = last.parts[::-1], []
    while parts:
        room = 1 << (sum(p.size for p in parts).bit_length() - 1)
        out.append(Pattern(1, []))
        while room:
            part = parts.pop()
            moved = min(part.size, room)
            out[-1].parts.append(part._replace(size=moved))
            room -= moved
            if moved < part.size:
                parts.append(part._replace(start=part.start + moved, size=part.size - moved))
    return out


def text_encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE vocabulary file whose ids follow its merge order.

    It gives the ids that the `tokenizers` library gives, special strings in a text included.
    """
    own = BytePairCodec(tokenizer_file)
    ranks = {token: i for i, token in enumerate(own.token_bytes) if token and i not in own.specials.values()}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=own.specials)


def text_ids(encoder: tiktoken.Encoding, text: str) -> bytes:
    """Ids of a whole text; long ones are encoded in parts that no token crosses."""
    if len(text) <= PART_CHARACTERS or any(s in text for s in encoder.special_tokens_set):
        parts = [text]
    else:
        parts = map("".join, byte_batches(PIECE.findall(text), PART_CHARACTERS))
    return b"".join(array("I", encoder.encode(p, allowed_special="all")).tobytes() for p in parts)


def tokenised(docs: DataFrame, key: str, text: str, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Ids of each document with `end_id` last, and its ranks within the task.

    `full_rank` counts the full sequences, `rest_rank` the rests of the same
    length, that came before it in task `task` from documents with the same `_set`.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = f"`{key}` {dict(docs.dtypes)[key]}, ids binary, n long, task int, full_rank long, rest int, rest_rank long, _set string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen: dict[tuple[str, int], int] = defaultdict(int)
        for rows in batches:
            at = 0
            for texts in byte_batches((t.as_py() or "" for t in rows.column(1)), 4 << 20):
                ids = [text_ids(encoder, t) + end for t in texts]
                n = [len(i) // 4 for i in ids]
                full_rank, rest_rank = [], []
                sets = rows.column(2).slice(at, len(n))
                for tokens, own in zip(n, sets.to_pylist()):
                    full_rank.append(seen[own, size])
                    rest_rank.append(seen[own, tokens % size])
                    seen[own, size] += tokens // size
                    seen[own, tokens % size] += tokens % size > 0
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(at, len(n)), pa.array(ids, pa.binary()), pa.array(n, pa.int64()),
                     pa.array([task] * len(n), pa.int32()), pa.array(full_rank, pa.int64()),
                     pa.array([t % size for t in n], pa.int32()), pa.array(rest_rank, pa.int64()), sets],
                    [key, "ids", "n", "task", "full_rank", "rest", "rest_rank", "_set"])
                at += len(n)
        del encoder
        release_memory()

    return docs.select(key, text, "_set").mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 1024,
         key: str = "doc_id", text: str = "text", apart: str | None = None) -> DataFrame:
    """Packs every document into sequences of `size` tokens; one row per piece.

    A document is its ids under `tokenizer_file` and then `end_id`; a null text
    counts as empty. Rows: the key, `start` (the document's ids before the piece),
    `length`, `ids` (little-endian unsigned 32-bit integers), `doc_tokens`,
    `sequence_id` and `offset` (the piece's place in its sequence, without gaps).
    All sequences are full, but for a last handful with power-of-two lengths. Documents that
    differ in the text column `apart`, such as their language, never share a sequence; the
    pieces then have that column too. It should have few values.
    Repeated rows and keys are packed as documents of their own; no documents give
    no rows. Only counts per length reach the driver.
    """
    # A null is a value of its own.
    own = F.coalesce(F.concat(F.lit("="), F.col(apart)), F.lit("")) if apart else F.lit("")
    docs = docs.withColumn("_set", own)
    tokens = stored(tokenised(docs, key, text, tokenizer_file, end_id, size), "tokenised", compression="zstd")
    per_task = tokens.groupBy("task", "_set", F.col("rest").alias("length")).agg(F.count(F.lit(1)).alias("n")).where(
        "length > 0"
    ).unionByName(tokens.groupBy("task", "_set").agg(F.sum(F.floor(F.col("n") / size)).alias("n")).withColumn("length", F.lit(size)))
    earlier = Window.partitionBy("_set", "length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = stored(per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "task-lengths")
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    for r in per_task.groupBy("_set", "length").agg(F.sum("n").alias("n")).collect():
        histograms[r["_set"]][r["length"]] = r["n"]

    first, starts, slots = 0, [], []
    for name, histogram in sorted(histograms.items()):
        starts.append((name, first))
        first += histogram.pop(size, 0)  # sequences filled by one document come first
        for pattern in fill_gaps(pack_histogram(histogram, size), size):
            offset = 0
            for p in pattern.parts:
                slots.append((name, p.length, p.rank, p.rank + pattern.count, p.start, p.size, first, offset))
                offset += p.size
            first += pattern.count
    slots = docs.sparkSession.createDataFrame(
        slots, "_set string, length int, low long, high long, cut long, size long, first long, offset long")
    starts = docs.sparkSession.createDataFrame(starts, "_set string, first long")

    before = per_task.select("task", "_set", "length", "before")
    if per_task.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    piece = lambda start, length: F.expr(f"substring(ids, cast(4 * ({start}) as int) + 1, cast(4 * ({length}) as int))")
    columns = [F.col(key), "start", "length", "ids", F.col("n").alias("doc_tokens"), "sequence_id", "offset"]
    if apart:
        columns.append(F.when(F.col("_set") != "", F.expr("substring(_set, 2)")).alias(apart))
    whole = (
        tokens.where(F.col("n") >= size).join(before.where(F.col("length") == size).drop("length"), ["task", "_set"])
        .join(F.broadcast(starts), "_set")
        .withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("n") / size) - 1)))
        .withColumns({"start": F.col("i") * size, "length": F.lit(size).cast("long"), "offset": F.lit(0).cast("long"),
                      "sequence_id": F.col("first") + F.col("before") + F.col("full_rank") + F.col("i")})
        .withColumn("ids", piece("start", "length"))
    )
    rests = (
        tokens.where(F.col("rest") > 0).withColumnRenamed("rest", "length").join(before, ["task", "_set", "length"])
        .withColumn("rank", F.col("before") + F.col("rest_rank"))
        .join(F.broadcast(slots), ["_set", "length"]).where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .withColumns({"start": F.col("n") - F.col("length") + F.col("cut"),
                      "sequence_id": F.col("first") + F.col("rank") - F.col("low")})
        .drop("length").withColumnRenamed("size", "length").withColumn("ids", piece("start", "length"))
    )
    return whole.select(*columns).unionByName(rests.select(*columns))
