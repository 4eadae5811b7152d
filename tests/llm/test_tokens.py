"""Token counts, byte-pair codec and packing against the tokenizers library and each other."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qcgrade.llm import bpe_codec, packing, token_counts

# Made-up fragments that tokenizers treat in special ways.
FRAGMENTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "é", "́", "中", "한", "Σ", "\x1c", " ", "\x85", "12", "!",
             "<|endoftext|>", "<|startoftext|>", "<|", "ll", "\r\n", " ", "😀"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(1)
    made = ["".join(dice.choice(FRAGMENTS) for _ in range(dice.randint(0, 25))) for _ in range(3000)]
    return [None, "", " ", "same text", "same text", "long word " * 30_000, "x" * 50_000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 5 else None, t, "mine", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int").repartition(3)


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for t in texts]
    got = token_counts.with_token_counts(docs, vocabulary("word_bpe_49k.json"), 10).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted(want)
    assert all(r.over_limit == (r.n_tokens > 10) for r in got)


def test_ids_equal_the_library_and_decode_to_the_text(docs, texts):
    file = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = docs.select("text", bpe_codec.encode("text", file).alias("made")).withColumn(
        "back", bpe_codec.decode("made", file)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.made == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_packing_keeps_every_id_once_and_pads_nothing(docs, texts):
    file, size = vocabulary("byte_bpe_50k.json"), 64
    library = Tokenizer.from_file(file)
    pieces = packing.pack(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-5))), file, 0, size).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(by_doc[i if i != 5 else -5], key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]]
        assert ends[-1] == size or (ends[-1] < size and ends[-1] & (ends[-1] - 1) == 0)


@pytest.mark.parametrize("histogram", [{}, {1: 1}, {5: 3, 3: 7, 1: 2}, {63: 1000, 2: 5}, {n: n * 7 % 13 for n in range(1, 64)}])
def test_patterns_hold_every_rest_once(histogram):
    histogram = {k: v for k, v in histogram.items() if v}
    patterns = packing.fill_gaps(packing.pack_histogram(dict(histogram), 64), 64)
    tokens = defaultdict(int)
    for p in patterns:
        assert p.filled <= 64
        for part in p.parts:
            for rank in range(part.rank, part.rank + p.count):
                for at in range(part.start, part.start + part.size):
                    tokens[part.length, rank, at] += 1
    assert set(tokens.values()) <= {1}
    assert len(tokens) == sum(k * v for k, v in histogram.items())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    file = vocabulary("byte_bpe_50k.json")
    assert packing.pack(docs, file, 0).count() == 0
    assert token_counts.with_token_counts(docs, file, 10).count() == 0
    assert docs.select(bpe_codec.encode("text", file)).count() == 0
