"""Language identification with a linear-chain conditional random field over words.

Each word gets a score per language from its affixes, its character n-grams and
the word itself; learned transitions say how likely the language changes from one
word to the next. Forward-backward turns both into a distribution over languages
for every word, so texts that switch languages are labelled word by word, and a
text's language is the one that most of its words are expected to have.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.llm.text_pieces import byte_batches
from qcgrade.llm.work import release_memory

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
REMEMBERED_WORDS = 400_000
LONG_WORD = 64


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def word_features(word: str) -> list[str]:
    """Affixes (marked at the word's edge), inner 2- and 3-grams, and the word itself.

    Scripts without spaces make words of whole sentences; from `LONG_WORD` letters on,
    a word has each of its n-grams once, however often it repeats them.
    """
    edged = f"^{word}$"
    if len(word) < LONG_WORD:
        grams = [word[i:i + n] for n in (2, 3) for i in range(len(word) - n + 1)]
    else:
        grams = dict.fromkeys(word[i:i + n] for n in (2, 3) for i in range(len(word) - n + 1))
    return [edged[:3], edged[:4], edged[-3:], edged[-4:], f"={word}", *grams]


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label distribution of every word, and the expected number of each transition.

    `scores` holds the word scores of all sequences one after another; sequences
    come longest first, so those still running at any step are the first ones.
    """
    starts = np.cumsum(lengths) - lengths
    local = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left") if len(lengths) else []
    state = None
    for t, n in enumerate(running):
        at = starts[:n] + t
        state = local[at] if state is None else (state[:n] @ step) * local[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    changes = np.zeros_like(step)
    for t in range(len(running) - 2, -1, -1):
        n = running[t + 1]
        at = starts[:n] + t
        after = local[at + 1] * backward[at + 1]
        state = after @ step.T
        joint = (forward[at] / (forward[at] * state).sum(1, keepdims=True)).T @ after
        changes += joint * step
        backward[at] = state / state.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True), changes


@dataclass
class LanguageModel:
    """Feature weights and transitions; `languages` are the labels in column order."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Known features of all words one after another, and each word's number of them.

        Row 0 has no weight; every word has it, so none is without features.
        """
        get = self.features.get
        found = [[0, *(r for r in map(get, word_features(w)) if r)] for w in words]
        return np.fromiter((r for f in found for r in f), np.int64), np.fromiter(map(len, found), np.int64)

    def word_scores(self, words: list[str]) -> np.ndarray:
        rows, counts = self.rows(words)
        return np.add.reduceat(self.weights[rows], np.cumsum(counts) - counts, axis=0)


def spliced(examples: list[tuple[str, str]], length: int, total: int, seed: int) -> list[list[tuple[str, str]]]:
    """Sequences of (word, language) made of runs of words from different texts."""
    dice = random.Random(seed)
    texts = [(w, lang) for text, lang in examples if (w := words_of(text))]
    sequences: list[list[tuple[str, str]]] = []
    while texts and len(sequences) * length < total:
        row: list[tuple[str, str]] = []
        while len(row) < length:
            words, lang = dice.choice(texts)
            at = dice.randrange(len(words))
            row += [(w, lang) for w in words[at:at + dice.randint(4, length)]]
        sequences.append(row[:length])
    return sequences


def fit_language_model(examples: DataFrame, text: str = "text", language: str = "lang", sample_texts: int = 3000,
                       sample_words: int = 250_000, length: int = 50, passes: int = 4,
                       longest: int = 20_000) -> LanguageModel:
    """Learns from texts with a known language; rows with a null in either column are skipped.

    The `sample_texts` texts with the lowest hashes among those of up to `longest`
    characters are brought together, and `sample_words` words of training sequences
    are spliced from them. Copies of a text with one language count once, so neither
    they nor the order of the rows decide what is learned. Texts of several languages follow
    each other in one sequence, which teaches the transitions of code-switched text.
    """
    rows = examples.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).dropna()
    rows = rows.where(F.length("text") <= longest).withColumn("hash", F.xxhash64("text"))
    # Only slightly more texts than needed are sorted: those below the hash that about so many stay under.
    distinct = rows.agg(F.approx_count_distinct("hash", 0.02)).first()[0]
    share = min(1.0, (1.2 * sample_texts + 50) / max(1, distinct))
    highest = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    rows = rows.where(F.col("hash") <= F.lit(highest)).distinct().orderBy("hash", "text", "lang").limit(sample_texts)
    sample = sorted((r["text"], r["lang"]) for r in rows.collect())
    languages = sorted({lang for _, lang in sample})
    sequences = spliced(sample, length, sample_words, seed=1)
    model = LanguageModel(languages, {"": 0}, np.zeros((1, len(languages))), np.zeros((len(languages),) * 2))
    if not sequences:
        return model
    words = sorted({w for s in sequences for w, _ in s})
    seen: dict[str, int] = {}
    for w in words:
        for f in word_features(w):
            seen[f] = seen.get(f, 0) + 1
    kept = sorted(f for f, n in seen.items() if n > 1 or f[0] == "=")
    model.features.update({f: i for i, f in enumerate(kept, 1)})
    model.weights = np.zeros((len(kept) + 1, len(languages)))
    number = {lang: i for i, lang in enumerate(languages)}
    squares, step_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(passes):
        for at in range(0, len(sequences), 128):
            batch = sequences[at:at + 128]
            labels = np.array([[number[lang] for _, lang in s] for s in batch])
            features, counts = model.rows([w for s in batch for w, _ in s])
            scores = np.add.reduceat(model.weights[features], np.cumsum(counts) - counts, axis=0)
            expected, changes = marginals(scores, np.full(len(batch), length), model.transitions)
            expected[np.arange(labels.size), labels.ravel()] -= 1
            np.add.at(changes, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), -1)
            slope = np.stack([np.bincount(features, np.repeat(e, counts), len(model.weights)) for e in expected.T], 1)
            slope[0] = 0
            squares += slope ** 2
            step_squares += changes ** 2
            model.weights -= 0.3 * slope / np.sqrt(squares)
            model.transitions -= 0.3 * changes / np.sqrt(step_squares)
    return model


class WordScores:
    """Scores of the distinct words a task has met, so that each is computed once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.scores = np.empty((0, len(self.model.languages)))

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        new = sorted(set(words) - self.number.keys())
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        return self.scores[np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))]


def label_texts(texts: list[str], known: WordScores) -> list[tuple[str, float]]:
    """The language expected for most words of each text, and the share it is expected to have."""
    model = known.model
    split = [words_of(t) for t in texts]
    order = sorted((i for i, w in enumerate(split) if w), key=lambda i: -len(split[i]))
    out = [(UNKNOWN, 0.0)] * len(texts)
    if not order or not model.languages:
        return out
    lengths = np.array([len(split[i]) for i in order])
    labels, _ = marginals(known.of([w for i in order for w in split[i]]), lengths, model.transitions)
    shares = np.add.reduceat(labels, np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
    for i, share in zip(order, shares):
        out[i] = model.languages[int(share.argmax())], float(min(1.0, share.max()))
    return out


def language(text: Column | str, model: LanguageModel) -> Column:
    """Language of each whole text: struct of `label` and `share` (0 to 1).

    The label is `und` with share 0 for null texts, texts without a letter, and
    models that learned no language.
    """

    @F.arrow_udf("label string, share double")
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordScores(model)
        for texts in batches:
            found: list[tuple[str, float]] = []
            for batch in byte_batches((t.as_py() or "" for t in texts), 2 << 20):
                found += label_texts(batch, known)
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["label", "share"])
        del known
        release_memory()

    return labelled(text)
