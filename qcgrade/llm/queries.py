"""Corpus jobs as functions of (spark, folder of tables).

Each reads its tables as a whole and reduces an operator's output to a digest
(counts, checksums, hashes) that two runs can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from qcgrade.llm import (
    bpe_codec, centroid_clusters, embedding_duplicates, exact_search, language_crf, main_text, packing, quality_rules,
    repeated_passages, simhash, token_counts,
)
from qcgrade.llm.work import small_batches

CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name in ("documents", "pages"):
        small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """A fixed fold number per document, so that the same documents are always held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, _tokenizer("word_bpe_49k.json"), CONTEXT_TOKENS).drop("text")


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of every document's token ids and of the text they decode to."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select("doc_id", bpe_codec.encode("text", vocabulary).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe_codec.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles differ in at most 3 bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = language_crf.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_crf.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.label").alias("lang_pred"), F.col("found.share").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 3) == 1
    rules = quality_rules.fit_quality_rules(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality_rules.with_quality(docs, rules)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other embeddings of every hundredth embedding, by integer inner product."""
    return exact_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_duplicates.near_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without its passages of 400 bytes or more that repeat."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return repeated_passages.remove_repeated(docs, span=400).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.col("removed_spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        repeated_passages.remaining_text().alias("text"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after 5 rounds around 40 centroids, on components times 256."""
    seeds = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return centroid_clusters.cluster_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", seeds,
                                             clusters=40, rounds=5, dimensions=64, scale=256)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = main_text.with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
