"""Preference formatting against a plain version; learned models by held-out accuracy."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from qcgrade.llm import language_crf, quality_rules
from qcgrade.llm.preference_chat import preference_examples


def written(turn) -> str:
    return f"<|{turn[1] or 'user'}|>\n{turn[2] or ''}\n<|end|>\n"


def test_preference_pairs_share_their_longest_common_prefix(spark):
    dice, rows, want = random.Random(7), [], {}
    for pair in range(80):  # made-up conversations from few words, so that many start alike
        sides = {side: [(n, dice.choice(["user", "assistant", None]) if n > 1 else "system", dice.choice(["yes", "", None]))
                        for n in range(dice.randint(0, 5))] for side in ("chosen", "rejected")}
        rows += [(pair, side, *turn, "kept out") for side, turns in sides.items() for turn in turns]
        a, b = sides.values()
        if a and b:
            shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x[1:] != y[1:]), min(len(a), len(b)))
            want[pair] = ("".join(map(written, a[:shared])), *("".join(map(written, t[shared:])) for t in (a, b)),
                          [t[1] == "assistant" for t in a[shared:]])
    rows += rows[:20] + [(None, "chosen", 0, "user", "no pair", ""), (999, "other", 0, "user", "no side", "")]
    turns = spark.createDataFrame(rows, "pair_id int, side string, turn int, role string, text string, prompt string")
    got = {r.pair_id: r for r in preference_examples(turns).collect()}
    assert got.keys() == want.keys()
    for pair, (prompt, chosen, rejected, trained) in want.items():
        r = got[pair]
        assert (r.prompt, "".join(s.text for s in r.chosen), "".join(s.text for s in r.rejected)) == (prompt, chosen, rejected)
        assert [s.trained for s in r.chosen] == [x for t in trained for x in (False, t)]
    assert preference_examples(turns.limit(0)).count() == 0


def test_quality_rules_score_held_out_texts(spark):
    dice = random.Random(8)
    good = lambda: " ".join(dice.choice(["river", "water", "sample", "clear", "cold"]) for _ in range(dice.randint(20, 60))) + "."
    poor = lambda: " ".join(str(dice.randint(0, 9999)) + dice.choice("!?#") for _ in range(dice.randint(20, 60)))
    texts = [(i, (good if i % 2 else poor)(), "mine") for i in range(600)]  # made-up texts
    odd = [(600, None, None), (601, "", "x"), (602, "long " * 100_000, "x"), (None, "no key", "x"), (1, "twice", "x")]
    docs = spark.createDataFrame(texts + odd, "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id int, quality int")
    rules = quality_rules.fit_quality_rules(docs, labels)
    assert rules.weights
    scored = quality_rules.with_quality(docs, rules)
    assert scored.columns == docs.columns and scored.count() == len(texts + odd)
    rows = scored.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [(r.score >= 0.5) == r.doc_id % 2 for r in rows if r.doc_id and 400 <= r.doc_id < 600]
    assert sum(held_out) >= 0.98 * len(held_out)
    unlabelled = quality_rules.fit_quality_rules(docs, labels.limit(0))
    assert {r.score for r in quality_rules.with_quality(docs, unlabelled).collect()} == {0.5}
    assert quality_rules.with_quality(docs.limit(0), rules).count() == 0


def test_language_of_held_out_and_mixed_texts(spark):
    dice = random.Random(9)
    sounds = {"one": ["ka", "to", "mi"], "two": ["sch", "ein", "urg"], "three": ["é", "oux", "lle"]}  # made-up languages
    word = lambda lang: "".join(dice.choice(sounds[lang]) for _ in range(dice.randint(2, 4)))
    text = lambda lang, n=30: " ".join(word(lang) for _ in range(n))
    examples = [(text(lang), lang) for lang in sounds for _ in range(60)] + [(None, "one"), ("kato", None), ("", "two")]
    model = language_crf.fit_language_model(spark.createDataFrame(examples, "text string, lang string"), sample_words=20_000)
    assert model.languages == sorted(sounds)
    cases = [(text(lang), lang) for lang in sounds for _ in range(30)]
    cases += [(text("one", 40) + " " + text("two", 10), "one"), (text("three", 60_000), "three")]
    cases += [(None, "und"), ("", "und"), ("12 -- !", "und")]
    docs = spark.createDataFrame(cases, "text string, label string").repartition(3)
    rows = docs.select("text", "label", language_crf.language("text", model).alias("found")).collect()
    assert [r for r in rows if r.found.label != r.label] == []
    mixed = next(r for r in rows if r.text and len(r.text.split()) == 50)
    assert abs(mixed.found.share - 0.8) < 0.05  # words are labelled one by one
    nothing = language_crf.fit_language_model(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r.found.label for r in docs.select(language_crf.language("text", nothing).alias("found")).collect()} == {"und"}


def test_language_sample_ignores_row_order_and_copies(spark):
    dice = random.Random(10)
    text = lambda letters: " ".join("".join(dice.choices(letters, k=4)) for _ in range(8))  # made-up languages
    rows = [(text("abcd"), "first") for _ in range(3900)] + [(text("wxyz"), "last") for _ in range(100)]
    fit = lambda rows: language_crf.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string").coalesce(1), sample_texts=200, sample_words=4000)
    model = fit(rows)
    assert model.languages == ["first", "last"]
    again = fit(rows[::-1] + rows[:100] * 50)
    assert again.features == model.features and (again.weights == model.weights).all()


def test_language_of_long_words_comes_from_their_inner_letters(spark):
    dice = random.Random(11)
    run = lambda letters, n: "xyx" + "".join(dice.choices(letters, k=n)) + "yxy"  # made-up languages without spaces
    texts = lambda n, size: [(run(letters, size), lang) for lang, letters in (("one", "abcd"), ("two", "efgh")) for _ in range(n)]
    for size in (10, 200):
        examples = spark.createDataFrame(texts(40, size), "text string, lang string")
        model = language_crf.fit_language_model(examples, sample_words=4000)
        cases = texts(20, 200) + texts(1, 50_000)
        found = language_crf.label_texts([text for text, _ in cases], language_crf.WordScores(model))
        assert [label for label, _ in found] == [lang for _, lang in cases]


def test_pipeline_keeps_texts_in_many_languages(spark):
    dice = random.Random(12)
    letters = {"one": "abcd", "two": "efgh", "three": "ijkl", "four": "mnop", "five": "qrst"}  # made-up languages
    text = lambda lang: " ".join("".join(dice.choices(letters[lang], k=4)) for _ in range(20))
    rows = [(text(lang), lang) for lang in letters for _ in range(40)]
    mixed = " ".join(text(lang) for lang in letters)
    docs = spark.createDataFrame(rows + [(mixed, None), ("12 -- !", None)], "text string, lang string")
    kept = corpus_pipeline.language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([text for text, _ in rows] + [mixed])
