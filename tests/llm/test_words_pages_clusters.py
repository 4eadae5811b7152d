"""Spelling variants, centroid clusters and main texts against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qcgrade.llm.centroid_clusters import cluster_vectors, digest
from qcgrade.llm.main_text import main_text, with_main_text
from qcgrade.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_comparing_all_words(spark):
    dice = random.Random(7)
    made_up = ["".join(dice.choice("abé") for _ in range(dice.randint(4, 7))) for _ in range(160)]
    texts = [None, "", "... 123"] + [
        dice.choice(", $.").join(w.upper() if dice.random() < 0.2 else w for w in dice.choices(made_up, k=40, weights=[1.05 ** i for i in range(160)]))
        for _ in range(120)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    found = re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts))
    known = {w: n for w, n in Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found).items() if len(w) > 4 and n > 2}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    best = {w: min(near[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: b if b and known[b] >= 2 * known[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    assert any(form.values()) and any(form[f] for f in form.values() if f)  # some chains
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want
    assert spelling_variants(docs.limit(2)).count() == 0


def test_clusters_equal_plain_rounds(spark):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(6, 5))
    vectors = [(centres[i % 6] + dice.normal(size=5) / 3).tolist() for i in range(300)] + [[0.5] * 5] * 40
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e9] * 5]
    rows = [(i if i else None, v, i) for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "id long, v array<double>, cluster int").repartition(3)
    got = cluster_vectors(df, "id", "v", F.coalesce("id", F.lit(0)), clusters=9, rounds=4, dimensions=5, scale=16)
    whole = np.floor(np.array(vectors) * 16).astype(int)
    centroids = whole[:9].copy()
    for turn in range(5):
        distance = ((whole[:, None] - centroids) ** 2).sum(2)
        cluster = distance.argmin(1)
        if turn < 4:
            for k in set(cluster.tolist()):
                centroids[k] = whole[cluster == k].sum(0) // (cluster == k).sum()
    nearest = distance.min(1)
    want = [(i or None, int(k), int(d), int(nearest[cluster == k].sum()), int(nearest.sum()), digest(centroids[k]))
            for i, (k, d) in enumerate(zip(cluster, nearest))]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0] or 0) == want
    few = cluster_vectors(df.where("id < 3"), "id", "v", F.col("id"), 9, 4, 5, 16).collect()
    assert sorted(r.cluster for r in few) == [0, 1] and {r.inertia for r in few} == {0}
    assert cluster_vectors(df.limit(0), "id", "v", F.col("id"), 9, 4, 5, 16).count() == 0


MENU = "<div class='top'><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport and more</a></div>"
PARTS = "<p>A first paragraph, with <b>some</b>&nbsp;words &amp; signs.<p>Short.</p>"

# Made-up pages: each pairs a layout with the article in it.
PAGES = [
    (None, ""), ("", ""), ("no markup &lt;at all&gt;", "no markup <at all>"), ("<nav>menu</nav><script>1 < 2</script>", ""),
    (f"<title>t</title><nav>menu</nav><article><h1>Title\n line</h1>{PARTS}</article><footer>end</footer>",
     "Title line\nA first paragraph, with some words & signs.\nShort."),
    (f"<body>{MENU}<div id=main><h2>Title</h2><div>{PARTS}<ul><li>one<li>two</ul></div></div>"
     f"<div class='side-bar sidebar'>{PARTS * 9}</div><section id=comments>{PARTS * 9}</section>",
     "Title\nA first paragraph, with some words & signs.\nShort.\none\ntwo"),
    (f"<form><header>Site</header><main class='with-sidebar'><header><h1>T</h1></header>{PARTS}<aside>{PARTS}</aside>"
     "<div style='display:none'>x</div><div class=cookie-notice>We use cookies</div></main></form>",
     "T\nA first paragraph, with some words & signs.\nShort."),
    (f"<div class=post><h1>T</h1>{PARTS}<div class=adBox>Buy</div></div><div id=userComments>{PARTS * 9}</div>",
     "T\nA first paragraph, with some words & signs.\nShort."),
    (f"<article><h1>T</h1>{PARTS}</article><section><article>{PARTS * 9}</article></section>",
     "T\nA first paragraph, with some words & signs.\nShort."),
    (f"<main><h1>T</h1></main><div>{PARTS}</div>", "A first paragraph, with some words & signs.\nShort."),
    ("<article><p><b>never closed<br>here<p>next</article>", "never closed here\nnext"),
    ("<article>" + "<b>" * 30_000 + "deep" + "</i>" * 30_000 + "<p>" + "word " * 50_000, "deep\n" + " ".join(["word"] * 50_000)),
]


@pytest.mark.parametrize("html, article", PAGES, ids=range(len(PAGES)))
def test_main_text(html, article):
    assert main_text(html) == article


def test_main_text_column(spark):
    pages = spark.createDataFrame([(h, "old") for h, _ in PAGES * 2], "html string, text string")
    got = with_main_text(pages)
    assert got.columns == pages.columns
    assert sorted(r.text for r in got.collect()) == sorted(a for _, a in PAGES * 2)
