"""Prepares a raw document table for language-model training, stage by stage.

Documents of poor quality and those without a letter go, and each document gets the language
that its text is in. One of each group of near duplicates stays, passages that repeat across the
corpus are cut out, and what remains is packed into training sequences of one language each. Every stage but the last keeps
the columns of its input; each result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from qcgrade.llm import language_crf, packing, quality_rules, repeated_passages, simhash
from qcgrade.llm.work import free_name, small_batches, stored

MIN_QUALITY = 0.5
SURE_LANGUAGE = 0.9
END_OF_DOCUMENT = 0


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that rules learned from the labelled ones score at 0.5 or more."""
    small_batches(spark)
    rules = quality_rules.fit_quality_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = free_name(docs, "quality_score")
    return quality_rules.with_quality(docs, rules, column=score).where(F.col(score) >= MIN_QUALITY).drop(score)


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter; fills in a null `lang`, and corrects one that the text contradicts.

    A known `lang` changes only if at least nine tenths of the words are found to be in another.
    Texts in several languages or in one that was not learned stay. If no document has a
    language, there is nothing to learn from: all with a letter stay, their `lang` null.
    """
    small_batches(spark)
    column = free_name(docs, "found_language")
    found = docs.where(F.regexp_like("text", F.lit(r"\p{L}"))).withColumn(
        column, language_crf.language("text", language_crf.fit_language_model(docs)))
    label = F.nullif(F.col(column)["label"], F.lit(language_crf.UNKNOWN))
    sure = F.when(F.col(column)["share"] >= SURE_LANGUAGE, label)
    return found.withColumn("lang", F.coalesce(sure, "lang", label)).drop(column)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints differ in at most 3 bits."""
    small_batches(spark)
    return simhash.one_per_group(docs, shingle=3, distance=3)


def repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 400 bytes or of more than 50 words that repeat; `n_chars` follows the text.

    Documents of which nothing is left go.
    """
    small_batches(spark)
    cut = repeated_passages.remove_repeated(docs, span=400, words=51).withColumn("text", repeated_passages.remaining_text())
    cut = cut.where("text <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens, each in one language."""
    small_batches(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, vocabulary, END_OF_DOCUMENT, 1024, apart="lang")


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeats", repeats),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
