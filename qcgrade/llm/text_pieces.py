"""Splits texts where no tokenizer rule looks across, so pieces can be tokenised alone.

A piece is a run of non-space characters with at most one white-space character
before it, or white space that belongs to no following word; a plain Latin word is
parted from the punctuation after it. Byte-level and word-end BPE vocabularies both
start a new token run at every such boundary, so the tokens of a text are the
tokens of its pieces in order. Text corpora repeat
their pieces, so each distinct piece is tokenised once and its result reused.
"""

from __future__ import annotations

import re
from typing import Any, Callable, Iterable, Sequence

# Unicode white space; Python's own \s also holds four separators that vocabularies don't.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word of Latin letters, up to white space or an ASCII sign, with a space before it or not.
LATIN_WORD = r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+(?=[\0-/:-@\[-`{-\x7f]|\Z)"
PIECE = re.compile(f"{LATIN_WORD}|[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
BATCH_BYTES = 1 << 20
REMEMBERED_PIECES = 600_000


def byte_batches(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterable[list[str]]:
    """Consecutive texts grouped so that each group holds about `limit` characters."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text) + 1
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceTable:
    """A value per distinct piece, computed in batches and remembered by the worker.

    `compute` maps a list of pieces to their values. When more than `remembered`
    pieces are held, the table starts afresh, which bounds a worker's memory.
    `whole` are strings (special tokens) that also end a run of text: they are
    split off first, so white space before them is treated as the text's end.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[Any]], whole: Sequence[str] = (),
                 remembered: int = REMEMBERED_PIECES):
        self.compute = compute
        self.remembered = remembered
        self.known: dict[str, Any] = {}
        self.specials = re.compile("(" + "|".join(map(re.escape, whole)) + ")") if whole else None

    def pieces(self, text: str) -> list[str]:
        if self.specials is None or not self.specials.search(text):
            return PIECE.findall(text)
        out: list[str] = []
        for i, part in enumerate(self.specials.split(text)):
            out += [part] if i % 2 else PIECE.findall(part)
        return out

    def values(self, texts: Sequence[str]) -> list[list[Any]]:
        """For each text the values of its pieces, in order."""
        split = [self.pieces(t) for t in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            if len(self.known) + len(new) > self.remembered:
                self.known.clear()
                new = set().union(*split)
            for batch in byte_batches(sorted(new)):
                self.known.update(zip(batch, self.compute(batch)))
        get = self.known.__getitem__
        return [list(map(get, p)) for p in split]
