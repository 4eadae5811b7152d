"""Token counts of texts, for budgeting and filtering a training corpus."""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

from qcgrade.llm.text_pieces import PieceTable, byte_batches


@lru_cache(maxsize=4)
def length_table(tokenizer_file: str) -> PieceTable:
    """Token counts per piece for one vocabulary, shared by the tasks of a worker."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def lengths(pieces: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceTable(lengths, specials)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text as the `tokenizers` library counts them.

    No begin, end or added special tokens are counted; special strings inside a
    text count as the one token they are. Null and empty texts have 0 tokens.
    Only counts leave the Python worker. Texts are encoded in batches of about
    one megabyte whatever their number, and long texts are split at white space
    no token crosses, so a batch never holds the encoding of a whole long text.
    The tokenizer file must exist on every executor.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = length_table(tokenizer_file)
        for texts in batches:
            counts: list[int] = []
            for batch in byte_batches(t.as_py() or "" for t in texts):
                counts += map(sum, table.values(batch))
            yield pa.array(counts, pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int, text: str = "text") -> DataFrame:
    """`docs` with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    Every row is kept, repeated rows and null texts included; columns of `docs`
    that already have one of the three names are replaced.
    """
    return docs.withColumns({
        "n_bytes": F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long"),
        "n_tokens": token_count(F.col(text), tokenizer_file),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
