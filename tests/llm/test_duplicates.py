"""Near duplicates, repeated passages and vector search against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from qcgrade.llm import embedding_duplicates, exact_search, repeated_passages, simhash, work
from qcgrade.llm.suffix_order import suffix_array


def groups(size: int, linked) -> list[int]:
    label = list(range(size))
    for a in range(size):
        for b in range(a):
            if linked(a, b) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def test_suffix_array_equals_sorting():
    dice = random.Random(3)
    for _ in range(3000):
        s = [dice.randint(0, dice.choice([0, 1, 2, 5])) for _ in range(dice.randint(0, 14))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_simhash_groups(spark):
    dice = random.Random(4)
    base = [dice.choice("alpha beta gamma delta epsilon".split()) + str(dice.randint(0, 9)) for _ in range(150)]
    texts = [None, "", " \n", "one two", "ONE  two"]  # made-up texts: odd ones, then edited copies
    for _ in range(60):
        words = list(base)
        for _ in range(dice.randint(0, 3)):
            words[dice.randrange(150)] = "new"
        texts.append(" ".join(words))
    prints = [simhash.simhash(t, 3) & (1 << 64) - 1 for t in texts]
    want = groups(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(want))
    left = simhash.one_per_group(docs.unionByName(docs))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(want))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_fingerprints_link_whatever_the_grid(spark):
    dice = random.Random(9)
    values = {dice.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for _ in range(6):
            for bit in dice.sample(range(64), dice.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = groups(len(signed), lambda a, b: ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= 3)
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    place = {v: i for i, v in enumerate(signed)}
    for number in (None, 4, 6, 8):
        links = {(place[r.a], place[r.b]) for r in simhash.near_links(prints, 3, number).collect()}
        assert all(((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
        assert groups(len(signed), lambda a, b: (a, b) in links or (b, a) in links) == want


def test_larger_tables_of_fingerprints_get_finer_cells():
    numbers = [simhash.segment_groups(10 ** e, 3) for e in range(13)]
    assert numbers == sorted(numbers) and numbers[0] == 5 and numbers[-1] > 8


def test_repeated_passages_go(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 3000)  # so that one key spreads over groups
    dice, span = random.Random(5), 70
    base = ["".join(dice.choice("ab  cd efgé") for _ in range(300)) for _ in range(5)]
    texts = [None, "", "short", "a" * 300] + [
        "".join(dice.choice(base)[dice.randint(0, 80):dice.randint(100, 300)] for _ in range(dice.randint(1, 4)))
        for _ in range(150)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + span] for d in data for i in range(len(d) - span + 1))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bytes int").repartition(4)
    got = {r.doc_id: (bytes(r.kept), r.removed_spans) for r in repeated_passages.remove_repeated(docs, span=span).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - span + 1):
            gone[at:at + span] |= seen[d[at:at + span]] > 1
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert got[i] == (kept, int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1)))


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    dice = random.Random(13)
    words = lambda n, size=4: " ".join("".join(dice.choices("abcdefghij", k=size)) for _ in range(n))  # made-up texts
    passages = {"51 words": words(51), "50 words": words(50), "50 long words": words(50, 6), "400 bytes": words(40, 10)}
    rows = [(name, f"{words(30)} <{i} {passage} {i}> {words(30)}") for name, passage in passages.items() for i in (1, 2)]
    docs = spark.createDataFrame(rows, "name string, text string")
    left = {name: passages[name] in text for name, text in corpus_pipeline.repeats(spark, docs, "").collect()}
    assert left == {"51 words": False, "50 words": True, "50 long words": True, "400 bytes": False}


def test_vectors(spark):
    dice = np.random.default_rng(6)
    rows = dice.normal(size=(120, 12))
    rows[60:90] = rows[:30] + 0.2 * dice.normal(size=(30, 12))
    rows[90:100] = rows[0]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0]]
    vectors = spark.createDataFrame(
        [(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>").repartition(3)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(120, dtype=bool)
    want = groups(120, lambda a, b: near[a, b]) + list(range(120, 126))
    got = sorted(embedding_duplicates.near_vectors(vectors).collect())
    assert [(r.n_links, r.component_id) for r in got] == list(zip([*near.sum(1), *[0] * 6], want))

    whole = np.floor(1024 * rows).astype(int)
    found = exact_search.nearest(vectors.where("size(embedding) != 2"), F.col("vec_id") % 10 == 0, k=5)
    zero = [122]  # the zero vector is a vector like others here
    ids, all_rows = np.array([*range(120), *zero]), np.vstack([whole, np.zeros((1, 12), int)])
    for r in found.where("query_id < 120").collect():
        score = all_rows @ whole[r.query_id]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != r.query_id]
        assert (r.vec_id, r.score) == (ids[order[r["rank"] - 1]], score[order[r["rank"] - 1]])
    assert found.where("query_id < 120").count() == 60


def test_query_vectors_stay_spread_over_tasks(spark, monkeypatch):
    plans = []

    def stored(df, name):
        if name == "query-blocks":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return work.stored(df, name)

    monkeypatch.setattr(exact_search, "stored", stored)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 4)
    monkeypatch.setattr(exact_search, "PASS_BLOCKS", 3)
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    found = exact_search.nearest(vectors, F.lit(True), k=1).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (39, 38), *((i, 39) for i in range(1, 39))}
    assert len(plans) == 1 and "SinglePartition" not in plans[0]


def test_tasks_return_few_matches_that_do_not_make_the_list(spark, monkeypatch):
    rows = {}

    def stored(df, name):
        out = work.stored(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(exact_search, "stored", stored)
    monkeypatch.setattr(exact_search, "FIRST_SHARE", 4)
    values = np.random.default_rng(7).integers(-9, 10, (1500, 6))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(values.astype(float).tolist())],
                                    "vec_id long, embedding array<double>").repartition(30)
    got = exact_search.nearest(vectors, F.col("vec_id") % 50 == 0, k=5, scale=1).collect()
    want = []
    for query in range(0, 1500, 50):
        order = [i for i in np.lexsort((np.arange(1500), -(values @ values[query]))) if i != query][:5]
        want += [(query, n + 1, i, values[i] @ values[query]) for n, i in enumerate(order)]
    assert sorted(map(tuple, got)) == want
    assert rows["matches"] < 30 * 6 * 30 / 4  # queries, matches each task may return for one, tasks
