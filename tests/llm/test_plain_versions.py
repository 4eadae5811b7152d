"""Parts of the corpus operators against plain versions that follow the definition."""

from __future__ import annotations

import itertools
import operator
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from qcgrade.llm import language_crf, quality_rules, queries, simhash


@pytest.mark.parametrize("text, size", [
    (None, 3), ("", 3), ("\v \f", 3), ("One", 3), ("a b c d a b c É é", 3), ("x " * 999 + "y", 2), ("A\x00b\x85c d e f", 3)])
def test_fingerprint_bit_is_set_in_over_half_the_shingles(text, size):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, size) % (1 << 64) == want


def test_forward_backward_equals_summing_over_all_label_sequences():
    dice = np.random.default_rng(5)
    lengths, labels = np.array([5, 3, 1]), 3
    scores, transitions = dice.normal(size=(9, labels)), dice.normal(size=(labels, labels))
    want, changes, start = np.zeros_like(scores), np.zeros_like(transitions), 0
    for length in lengths:
        some, steps, total = np.zeros((length, labels)), np.zeros_like(transitions), 0.0
        for path in itertools.product(range(labels), repeat=int(length)):
            pairs = list(zip(path, path[1:]))
            weight = np.exp(sum(scores[start + t, k] for t, k in enumerate(path)) + sum(transitions[p] for p in pairs))
            total += weight
            some[range(length), path] += weight
            for p in pairs:
                steps[p] += weight
        want[start:start + length] = some / total
        changes += steps / total
        start += length
    got, moved = language_crf.marginals(scores, lengths, transitions)
    assert np.allclose(got, want) and np.allclose(moved, changes)


def test_quality_score_equals_adding_the_weights_of_matching_rules(spark):
    dice = random.Random(2)
    texts = [None, "", "..."] + [" ".join(dice.choices(["good", "WORDS", "12", "!!", "a.b,"], k=dice.randint(1, 30))) for _ in range(60)]
    rules = quality_rules.QualityRules({
        (("bytes", ">", 20.0), ("capitals", "<=", 0.1)): 1.5, (("distinct_words", "<=", 0.5),): -2.25, (("digits", ">", 0.0),): 0.5}, -0.25)
    rows = quality_rules.with_quality(spark.createDataFrame([(t,) for t in texts], "text string"), rules).collect()
    compare = {">": operator.gt, "<=": operator.le}
    for text, score in rows:
        text = text or ""
        size, words = max(1, len(text.encode())), text.split()
        facts = {"bytes": len(text.encode()), "capitals": sum("A" <= c <= "Z" for c in text) / size,
                 "digits": sum("0" <= c <= "9" for c in text) / size, "distinct_words": len(set(words)) / max(1, len(words))}
        odds = -0.25 + sum(w for rule, w in rules.weights.items() if all(compare[op](facts[s], x) for s, op, x in rule))
        assert abs(score - 1 / (1 + np.exp(-odds))) < 1e-12


def test_language_stage_without_any_known_language_keeps_the_documents(spark):
    docs = spark.createDataFrame([("some words", None), ("été", None), ("12", None), (None, None)], "text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.language(spark, docs, "").collect()} == {("some words", None), ("été", None)}


def test_language_stage_fills_in_missing_languages(spark):
    dice = random.Random(6)
    text = lambda letters: " ".join("".join(dice.choices(letters, k=4)) for _ in range(20))  # made-up languages
    rows = [(text("abcd"), "one") for _ in range(30)] + [(text("wxyz"), "two") for _ in range(30)]
    unknown = [(text("abcd"), None), (text("wxyz"), None)]
    kept = corpus_pipeline.language(spark, spark.createDataFrame(rows + unknown, "text string, lang string"), "").collect()
    assert sorted(map(tuple, kept)) == sorted(rows + [(unknown[0][0], "one"), (unknown[1][0], "two")])


def test_language_found_in_a_text_decides_where_it_is_packed(spark):
    dice = random.Random(7)
    text = lambda letters: " ".join("".join(dice.choices(letters, k=3)) for _ in range(60))  # made-up languages
    rows = [(i, text("abcd"), "one") for i in range(40)] + [(i, text("wxyz"), "two") for i in range(40, 80)]
    rows += [(80, text("abcd"), "two"), (81, text("wxyz") * 12, None)]  # one wrong and one missing language
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = corpus_pipeline.sequences(spark, corpus_pipeline.language(spark, docs, ""), "").collect()
    assert {p.doc_id: p.lang for p in pieces} == {i: "one" if i < 40 or i == 80 else "two" for i in range(82)}
    packed = {}
    for p in pieces:
        packed.setdefault(p.sequence_id, set()).add(p.lang)
    assert all(len(languages) == 1 for languages in packed.values())
    assert sorted(packed) == list(range(len(packed)))
    for doc in {p.doc_id for p in pieces}:
        own = [p for p in pieces if p.doc_id == doc]
        assert sum(p.length for p in own) == own[0].doc_tokens


def test_repeats_stage_drops_documents_of_which_nothing_is_left(spark):
    dice = random.Random(8)
    words = lambda n: " ".join("".join(dice.choices("abcdefgh", k=6)) for _ in range(n))
    shared, own = words(80), words(20)
    docs = spark.createDataFrame([(1, shared, 9), (2, f"{own} {shared}", 9), (3, own[:50], 9)], "doc_id long, text string, n_chars int")
    left = {r.doc_id: (r.text.strip(), r.n_chars) for r in corpus_pipeline.repeats(spark, docs, "").collect()}
    assert left.keys() == {2, 3} and left[2][0] == own and left[3] == (own[:50], 50)


def test_queries_return_whole_tables(spark, smallest):
    pages = queries.page_articles(spark, smallest)
    assert pages.columns == ["page_id", "url", "text", "n_chars"]
    assert pages.where("n_chars = length(text)").count() == spark.read.parquet(f"{smallest}/pages.parquet").count()
    clusters = queries.embedding_clusters(spark, smallest)
    assert clusters.select("cluster").distinct().count() <= 40
    assert clusters.where(F.col("distance") < 0).count() == 0
    assert clusters.select("vec_id").distinct().count() == spark.read.parquet(f"{smallest}/embeddings.parquet").where(
        "size(embedding) = 64").count()
