"""Finds and removes long passages that occur more than once in a corpus.

A passage is repeated if a string of `span` bytes that covers it also starts
somewhere else. Every such string is assigned to the smallest hash among its
32-byte substrings, its key, so equal strings meet under one key. Neighbouring
strings with one key form a segment. Segments that occur twice as a whole are
repeated throughout, and keys that occur once are not; only the segments between
these cases are compared by their suffixes.

For that, segments are sorted by key and cut into phrases at word ends. A suffix
array over the phrases, with the bytes that neighbours share, groups what follows a
phrase start; together with the bytes before it, that names every string. Keys with
very many segments spread over several tasks. Their strings are compared across tasks
by hash, so no task holds all segments of a key.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.llm.suffix_order import suffix_array
from qcgrade.llm.work import free_name, release_memory, stored

KEY_BYTES = 32
# Long texts are read in parts of this many bytes, and segments compared in groups of as many.
PART_BYTES = 1 << 19
GROUP_BYTES = 1 << 20
END = 0xFF  # ends a segment; no UTF-8 text holds this byte
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number for each byte, and the powers of the hash factor and of its inverse."""
    byte_values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    powers = []
    for base in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        powers.append(np.cumprod(row))
    return byte_values, *powers


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any substring of a byte array, by its start and length."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = hash_tables(GROUP_BYTES + 2 * PART_BYTES)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.inverse[start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:len(values) - width + 1], forward[width - 1:len(values)])


def segments_of(data: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one key: start, number of strings, key, hash of the bytes, key seen twice."""
    hashes = Hashes(data)
    keys = hashes.of(np.arange(len(data) - KEY_BYTES + 1), KEY_BYTES)
    lowest = sliding_minimum(keys, span - KEY_BYTES + 1)
    start = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    count = np.diff(np.append(start, len(lowest)))
    key = lowest[start]
    repeats = np.zeros(len(start), bool)
    for i in np.flatnonzero(count > 1):
        repeats[i] = np.count_nonzero(keys[start[i]:start[i] + count[i] + span - KEY_BYTES] == key[i]) > 1
    return start, count, key, hashes.of(start, count + span - 1), repeats


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def string_names(data: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """A number for the `span` bytes from each start, equal for equal strings only.

    `data` is segments that each end in `END`; no string crosses an end.
    """
    space = (data == 0x20) & (np.append(0, data[:-1]) % 4 == 1)  # word ends after about a quarter of the letters
    cuts = np.append(0, np.flatnonzero(space | (data == END)) + 1)
    raw = data.tobytes()
    phrases = [raw[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
    # No phrase is the start of another, as its last two bytes occur nowhere else in it, so
    # numbering phrases in order makes the order of phrase suffixes that of their bytes.
    number = {p: i for i, p in enumerate(sorted(set(phrases)))}
    order = np.array(suffix_array([number[p] for p in phrases]), np.int64)
    rank = np.empty(len(order) + 1, np.int64)
    rank[order], rank[-1] = np.arange(len(order)), len(order)

    views = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(span, np.uint8)), span)
    at = cuts[:-1][order]
    shared = np.zeros(len(order) + 1, np.int64)  # bytes in common with the suffix before in order, up to span
    for i in range(1, len(at), 1 << 14):
        differs = views[at[i:i + (1 << 14)]] != views[at[i - 1:i - 1 + len(at[i:i + (1 << 14)])]]
        shared[i:i + len(differs)] = np.where(differs.any(1), differs.argmax(1), span)

    # The next phrase that the string itself shows: a cut depends on the two bytes before it.
    following = np.searchsorted(cuts, starts + 2)
    before = np.minimum(cuts[following] - starts, span)  # bytes up to the next phrase
    right = np.zeros(len(starts), np.int64)
    by_length = np.argsort(before, kind="stable")
    edges = np.searchsorted(before[by_length], np.arange(span + 1))
    positions = np.arange(len(shared))
    for length in range(span):
        some = by_length[edges[length]:edges[length + 1]]
        if len(some):
            first = np.maximum.accumulate(np.where(shared < span - length, positions, 0))
            right[some] = first[rank[following[some]]]
    left = Hashes(data).of(starts, before)
    return mixed(left + mixed(right.astype(np.uint64) * np.uint64(1 << 10) + before.astype(np.uint64)))


def seen_twice(names: np.ndarray) -> np.ndarray:
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    out = np.zeros(len(names), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def text_segments(texts: DataFrame, span: int) -> DataFrame:
    """The segments of every text: its hash and size, `start`, `count`, `key`, `content`, `repeats`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for row, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for at in range(0, len(data) - span + 1, PART_BYTES):
                    start, *rest = segments_of(data[at:at + PART_BYTES + span - 1], span)
                    found.append((np.full(len(start), row), start + at, *rest))
            if found:
                row, start, count, key, content, repeats = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_pydict({
                    "text_hash": batch.column("text_hash").take(pa.array(row)),
                    "bytes": batch.column("bytes").take(pa.array(row)), "start": start, "count": count,
                    "key": key.view(np.int64), "content": content.view(np.int64), "repeats": repeats})
        hash_tables.cache_clear()
        release_memory()

    return texts.mapInArrow(
        run, "text_hash long, bytes int, start long, count long, key long, content long, repeats boolean")


def segment_bytes(texts: DataFrame, span: int) -> DataFrame:
    """Cuts the listed segments (`wanted`) out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                data, rows = text.as_py().encode(), wanted.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"key": r["key"], "content": r["content"], "segments": r["segments"],
                      "data": data[r["start"]:r["start"] + r["count"] + span - 1]} for r in rows],
                    pa.schema([("key", pa.int64()), ("content", pa.int64()), ("segments", pa.int64()), ("data", pa.binary())]))

    return texts.mapInArrow(run, "key long, content long, segments long, data binary")


def compared(segments: DataFrame, span: int, buckets: int) -> DataFrame:
    """Runs of repeated strings in each segment, as far as one group of segments shows them.

    Rows with a `bucket` hold the strings to compare with other groups, for keys that
    have segments there: packed hashes, and the segment and place of each.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and size + len(row["data"]) > GROUP_BYTES:
                    yield held
                    held, size = [], 0
                held.append(row)
                size += len(row["data"]) + 1
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches):
            data = np.frombuffer(b"".join(r["data"] + b"\xff" for r in rows), np.uint8)
            size = np.array([len(r["data"]) for r in rows])
            first = np.cumsum(size + 1) - size - 1
            count = size - span + 1
            row = np.repeat(np.arange(len(rows)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            starts = first[row] + place
            names = string_names(data, starts, span)
            repeated = seen_twice(names)
            key, content = (np.array([r[c] for r in rows]) for c in ("key", "content"))
            low, high = runs_of(np.insert(repeated, np.cumsum(count)[:-1], False))  # runs end with their segment
            owner = np.searchsorted(np.cumsum(count + 1), low, side="right")
            shift = (np.cumsum(count + 1) - count - 1)[owner]
            empty = pa.array([None] * len(low), pa.binary())
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([None] * len(low), pa.int32()), "key": key[owner], "content": content[owner],
                "low": low - shift, "high": high - shift, "hashes": empty, "places": empty})
            _, inverse, here = np.unique(key, return_inverse=True, return_counts=True)
            split = here[inverse] < np.array([r["segments"] for r in rows])
            left = np.flatnonzero(split[row])
            left = left[np.unique(names[left], return_index=True)[1]]  # one of each string
            if len(left):
                hashes = Hashes(data).of(starts[left], span)
                bucket = (hashes % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                places = np.stack([key[row[left]], content[row[left]], place[left]], 1)
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([bucket[part[0]]], pa.int32()), "key": [0], "content": [0], "low": [0], "high": [0],
                        "hashes": [hashes[part].tobytes()], "places": [places[part].tobytes()]})
        hash_tables.cache_clear()
        release_memory()

    return segments.mapInArrow(
        run, "bucket int, key long, content long, low long, high long, hashes binary, places binary")


def across_groups(left: DataFrame, buckets: int) -> DataFrame:
    """Strings that occur in several groups, as runs of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        hashes = np.concatenate([np.frombuffer(h.as_py(), np.uint64) for b in rows for h in b.column("hashes")])
        places = np.concatenate([np.frombuffer(p.as_py(), np.int64).reshape(-1, 3) for b in rows for p in b.column("places")])
        key, content, at = places[seen_twice(hashes)].T
        yield pa.RecordBatch.from_pydict({"key": key, "content": content, "low": at, "high": at + 1})

    return left.select("bucket", "hashes", "places").repartition(buckets, "bucket").mapInArrow(
        run, "key long, content long, low long, high long")


def repeated_strings(docs: DataFrame, text: str = "text", span: int = 400) -> DataFrame:
    """Where repeated strings start: rows (`text_hash`, `bytes`, `runs`) for each text that has any.

    `runs` is an array of (`low`, `high`): every string of `span` bytes that starts
    in low..high-1 also starts elsewhere in `docs`. Texts are named by their hash
    and size in bytes, so equal texts share one row.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("bytes"), F.col(text).alias("text"))
    texts = texts.where(F.col("bytes") >= span)
    place = ["text_hash", "bytes", "start", "count", "key", "content", "repeats"]
    segments = stored(text_segments(texts, span).groupBy(*place).agg(F.count(F.lit(1)).alias("copies")), "segments")
    contents = stored(
        segments.groupBy("key", "content").agg(F.sum("copies").alias("n"), F.max("repeats").alias("repeats")), "contents")
    keys = stored(contents.groupBy("key").agg(F.count(F.lit(1)).alias("segments")).where("segments > 1"), "shared-keys")
    open_ = (F.col("segments") > 1) | (F.col("repeats") & (F.col("n") == 1))
    contents = stored(
        contents.join(keys, "key", "left").fillna(1, ["segments"]).withColumn("open", open_)
        .where("open or n > 1").drop("repeats"), "repeated-contents")
    segments = stored(segments.drop("repeats", "copies").join(contents, ["key", "content"]), "repeated-segments")

    wanted = segments.where("open").groupBy("text_hash", "bytes").agg(
        F.collect_list(F.struct("key", "content", "segments", "start", "count")).alias("wanted"))
    # One copy of each text is enough; copies combine before the shuffle, so none gathers in one task.
    single = texts.groupBy("text_hash", "bytes").agg(F.first("text").alias("text"))
    data = segment_bytes(single.join(wanted, ["text_hash", "bytes"]).select("text", "wanted"), span)
    data = data.groupBy("key", "content").agg(F.first("segments").alias("segments"), F.first("data").alias("data"))
    data = data.repartitionByRange(buckets, "key", "content").sortWithinPartitions("key", "content")
    found = stored(compared(data, span, buckets), "compared-segments")
    within = found.where("bucket is null").select("key", "content", "low", "high").unionByName(
        across_groups(found.where("bucket is not null"), buckets))
    within = stored(within, "repeated-runs")

    partly = segments.where("n = 1").join(within, ["key", "content"]).select(
        "text_hash", "bytes", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    wholly = segments.where("n > 1").select(
        "text_hash", "bytes", F.col("start").alias("low"), (F.col("start") + F.col("count")).alias("high"))
    return partly.unionByName(wholly).groupBy("text_hash", "bytes").agg(
        F.sort_array(F.collect_list(F.struct("low", "high"))).alias("runs"))


def without(data: bytes, runs: list[dict], span: int) -> tuple[bytes, int]:
    """`data` without the bytes that the strings starting in `runs` cover, and the number of gaps."""
    kept, at, gaps = [], 0, 0
    for run in runs:
        low, high = run["low"], run["high"] + span - 1
        if low > at or not gaps:
            kept.append(data[at:low])
            gaps += 1
        at = max(at, high)
    return b"".join([*kept, data[at:]]), gaps


def long_passages(data: bytes, runs: list[dict], span: int, size: int, words: int) -> list[dict]:
    """The passages that `runs` cover, if they have `size` bytes or `words` whole words."""
    joined: list[dict] = []
    for run in runs:
        if joined and run["low"] <= joined[-1]["high"]:
            joined[-1]["high"] = max(joined[-1]["high"], run["high"])
        else:
            joined.append(dict(run))

    def whole_words(low: int, high: int) -> int:
        cut = sum(len(data[max(0, at - 1):at + 1].strip()) == 2 for at in (low, high) if 0 < at < len(data))
        return len(data[low:high].decode("utf-8", "ignore").split()) - cut

    ends = [(run, run["high"] + span - 1) for run in joined]
    return [run for run, end in ends if end - run["low"] >= size or whole_words(run["low"], end) >= words]


def remove_repeated(docs: DataFrame, text: str = "text", span: int = 400, words: int | None = None) -> DataFrame:
    """`docs` with what is left of each text in `kept` (binary, UTF-8), and `removed_spans`.

    Every byte covered by a string of `span` bytes that also starts elsewhere goes,
    in all places, the first one included. Strings are judged on the texts as given
    and never cross documents. Cuts may fall inside a character. Null texts count
    as empty and stay as short texts do. Repeated rows are copies of each other.
    Existing columns with one of the two names are replaced.

    With `words`, shorter passages of at least so many whole words go too. They are
    found by strings of four bytes a word, so words of under three letters on
    average can escape. A passage is then what such strings cover without a break.
    """
    size = span
    if words is not None:
        span = min(size, max(KEY_BYTES, 4 * words - 1))
    names = [free_name(docs, n) for n in ("text_hash", "bytes", "runs")]
    docs = docs.drop("kept", "removed_spans")
    runs = stored(repeated_strings(docs, text, span), "text-runs").toDF(*names)
    named = docs.withColumns({names[0]: F.xxhash64(text), names[1]: F.octet_length(text)})

    @F.arrow_udf("kept binary, removed_spans long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for t, r in zip(texts, runs):
            data, found = (t.as_py() or "").encode(), r.as_py() or []
            out.append(without(data, found if words is None else long_passages(data, found, span, size, words), span))
        return pa.StructArray.from_arrays(
            [pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.int64())], ["kept", "removed_spans"])

    cut_texts = named.join(runs, names[:2], "left").withColumn(names[2], cut(text, names[2]))
    return cut_texts.select(*docs.columns, F.col(names[2])["kept"].alias("kept"),
                            F.col(names[2])["removed_spans"].alias("removed_spans"))


def remaining_text(kept: str = "kept") -> Column:
    """What `remove_repeated` left as text, without the parts of characters cut in two."""

    @F.arrow_udf("string")
    def text(kept: pa.Array) -> pa.Array:
        return pa.array([None if k.as_py() is None else k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())

    return text(kept)
