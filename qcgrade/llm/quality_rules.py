"""A text quality classifier made of rules that Spark evaluates itself.

Shallow decision trees over text statistics propose rules: every path from a root
to a node is a conjunction of threshold tests. A logistic regression with an L1
penalty gives most of them no weight; the rest become one column expression, so
scoring a corpus runs no model code.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.llm.work import release_memory, stored

Test = tuple[str, str, float]  # statistic, "<=" or ">", threshold
SAMPLE_ROWS = 20_000
FIT_TASKS = 2


def _byte_kinds() -> bytes:
    """The kind of each UTF-8 byte: 0 other, 1 capital, 2 digit, 3 full stop or comma, 4 other sign, 5 line end."""
    kinds = np.zeros(256, np.uint8)
    for kind, characters in enumerate([string.ascii_uppercase, string.digits, ".,", string.punctuation, "\n"], 1):
        at = np.frombuffer(characters.encode(), np.uint8)
        kinds[at[kinds[at] == 0]] = kind
    return kinds.tobytes()


STATISTICS = ["bytes", "word_length", "distinct_words", "capitals", "digits", "stops", "signs", "lines"]
BYTE_KINDS = _byte_kinds()


def text_statistics(text: Column | str) -> Column:
    """Statistics of a whole text as a struct of doubles; null counts as empty."""

    @F.arrow_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.zeros((len(texts), len(STATISTICS)))
            for row, text in zip(rows, texts):
                text = text.as_py() or ""
                data, words = text.encode().translate(BYTE_KINDS), text.split()
                size, count = max(1, len(data)), max(1, len(words))
                kinds = [data.count(kind) / size for kind in range(1, 6)]
                row[:] = len(data), len(text) / count, len(set(words)) / count, *kinds
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], STATISTICS)
        release_memory()

    return measured(text)


def tree_rules(debug_string: str, names: list[str]) -> list[tuple[Test, ...]]:
    """The conjunction of tests that leads to each node of a printed decision tree."""
    path: list[Test] = []
    rules = []
    for line in debug_string.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1]) - 2  # printed trees are indented by two and one more for each level
            path[depth:] = [(names[int(found[2])], found[3], float(found[4]))]
            rules.append(tuple(path))
    return rules


def rule_condition(rule: tuple[Test, ...]) -> str:
    """A rule as an SQL condition over the columns of `text_statistics`."""
    return " AND ".join(f"{statistic} {op} {threshold!r}D" for statistic, op, threshold in rule)


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules; `intercept` is the log-odds of a text that no rule matches."""

    weights: dict[tuple[Test, ...], float]
    intercept: float

    def score(self) -> Column:
        """Probability (0 to 1) of good quality, over the columns of `text_statistics`."""
        terms = [f"{self.intercept!r}D", *(f"if({rule_condition(r)}, {w!r}D, 0D)" for r, w in self.weights.items())]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", sample_rows: int = SAMPLE_ROWS, trees: int = 10,
                      depth: int = 3, penalty: float = 0.001) -> QualityRules:
    """Learns rules from labelled documents, label 1 being good quality.

    At most `sample_rows` labels are used, chosen evenly by a hash of their key;
    rows without key or label are skipped. Without examples of both labels the
    result has no rules and gives every text the score 0.5.
    """
    labels = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label")).dropna()
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < F.lit(share * (1 << 20))).limit(sample_rows)
    examples = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    names = STATISTICS
    examples = stored(examples.select("label", text_statistics("_text").alias("_is")).select("label", "_is.*"), "quality-examples")
    examples = examples.coalesce(FIT_TASKS)  # a bounded sample, read many times
    if examples.select("label").distinct().count() < 2:
        return QualityRules({}, 0.0)
    vectors = examples.withColumn("features", array_to_vector(F.array(*names)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=1, featureSubsetStrategy="onethird")
    rules = sorted({r for t in forest.fit(vectors).trees for r in tree_rules(t.toDebugString, names)})
    if not rules:
        return QualityRules({}, 0.0)
    matched = examples.select("label", array_to_vector(
        F.expr(f"array({', '.join(f'if({rule_condition(r)}, 1D, 0D)' for r in rules)})")).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=30).fit(matched)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if w}
    return QualityRules(weights, float(lasso.intercept))


def with_quality(docs: DataFrame, rules: QualityRules, text: str = "text", column: str = "score") -> DataFrame:
    """`docs` with each whole text's quality score (0 to 1) in `column`; null counts as empty."""
    kept = [c for c in docs.columns if c.lower() != column.lower()]
    named = docs.select(F.struct("*").alias("_row"), text_statistics(text).alias("_is")).select("_row", "_is.*")
    return named.select(*[F.col("_row").getField(c).alias(c) for c in kept], rules.score().alias(column))
