"""Byte-level BPE encoding and decoding over a pair occurrence index.

Merging words one by one looks for the best pair of each word again and again.
Here all distinct words of a batch lie in one symbol chain, and an index maps
each merge rank to every position where its pair occurs. Ranks are taken in
ascending order; applying one merges all its occurrences and only touches the
lists of the neighbouring pairs.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from tokenizers import pre_tokenizers

from qcgrade.llm.text_pieces import LATIN_WORD, PieceTable, byte_batches

PLAIN_WORD = re.compile(LATIN_WORD)
# Characters of text whose new words are merged together; a merge costs little more for many words.
WORD_BATCH = 6 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others, in order, take the
    characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class BytePairCodec:
    """Merge ranks, ids and token bytes of a byte-level BPE vocabulary file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        self.id_of_byte = np.array([vocab[c] for c in byte_characters()])
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.specials.values()]))
        for token, i in vocab.items():
            if token not in self.specials:
                self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()
        if any(i != rank + 256 for rank, i in self.merges.values()):
            raise ValueError(f"the ids of {tokenizer_file} do not follow its merges")
        self.no_symbol = len(self.token_bytes)
        pairs = sorted((a * (self.no_symbol + 1) + b, i) for (a, b), (_, i) in self.merges.items())
        self.pairs, self.made = np.array(pairs).reshape(-1, 2).T.copy()
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit integers."""
        words: dict[str, int] = {}  # each distinct word and its number
        in_piece: list[list[int]] = []
        for piece in pieces:
            if piece in self.specials:
                in_piece.append([-self.specials[piece] - 1])
            elif PLAIN_WORD.fullmatch(piece):
                in_piece.append([words.setdefault(piece, len(words))])
            else:
                in_piece.append([words.setdefault(piece[a:b], len(words))
                                 for _, (a, b) in self.split.pre_tokenize_str(piece)])
        ids = self.encode_words(list(words))
        return [b"".join([ids[n] if n >= 0 else array("i", [-n - 1]).tobytes() for n in numbers]) for numbers in in_piece]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word after all merges, as little-endian 32-bit integers."""
        if not words:
            return []
        data = np.frombuffer("\0".join([*words, ""]).encode(), np.uint8)
        symbols = self.id_of_byte[data]
        ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
        symbols[ends] = self.no_symbol  # ends a word; no pair holds it
        following, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

        # Merges are named by the id they make, which grows with their rank.
        positions: dict[int, list[int]] = {}
        active: list[int] = []

        def note(made: np.ndarray, at: np.ndarray) -> None:
            for m, p in zip(made[made >= 0].tolist(), at[made >= 0].tolist()):
                if m in positions:
                    positions[m].append(p)
                else:
                    positions[m] = [p]
                    heapq.heappush(active, m)

        note(self.merged(symbols[:-1], symbols[1:]), np.arange(len(symbols) - 1))
        while active:
            new = heapq.heappop(active)
            at = np.unique(positions.pop(new))
            other = following[at]
            left = self.merged(symbols[at], symbols[other]) == new  # other merges may have taken one of the two
            at, other = at[left], other[left]
            if len(at) and symbols[at[0]] == symbols[other[0]]:  # in a run of equal symbols, every second pair
                free, taken = [], -1
                for i, (one, two) in enumerate(zip(at.tolist(), other.tolist())):
                    if one != taken:
                        free.append(i)
                        taken = two
                at, other = at[free], other[free]
            symbols[at], symbols[other] = new, self.no_symbol
            after = following[other]
            following[at], before[after] = after, at
            prior = before[at]  # -1 for the first word, where the last end mark stands in
            note(self.merged(np.full(len(at), new), symbols[after]), at)
            note(self.merged(symbols[prior], np.full(len(at), new)), prior)
        kept = symbols != self.no_symbol
        ids, last = symbols[kept].astype("<i4").tobytes(), 4 * np.cumsum(kept)[ends]
        return [ids[a:b] for a, b in zip([0, *last.tolist()], last.tolist())]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair of ids merges to, or -1."""
        pair = left * (self.no_symbol + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.made[at], -1)

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, special tokens written out."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_file)


@lru_cache(maxsize=2)
def id_table(tokenizer_file: str) -> PieceTable:
    own = codec(tokenizer_file)
    return PieceTable(own.encode_pieces, list(own.specials))


def id_lists(texts: list[bytes]) -> pa.ListArray:
    """An Arrow list of 32-bit ids per text, from their joined bytes."""
    offsets = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts])]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(texts), "<i4")))


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """Token ids (array<int>) of each whole text under a byte-level BPE vocabulary.

    Equals the `tokenizers` library without added special tokens, truncation or
    padding; special strings inside a text become their own id. Null and empty
    texts give an empty array. The file must exist on every executor.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = id_table(tokenizer_file)
        for texts in batches:
            out: list[bytes] = []
            for batch in byte_batches((t.as_py() or "" for t in texts), WORD_BATCH):
                out += map(b"".join, table.values(batch))
            yield id_lists(out)

    return encoded(text)


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """The text of each array of token ids; null or empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(tokenizer_file)
        for lists in batches:
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield pa.array([own.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return decoded(ids)
