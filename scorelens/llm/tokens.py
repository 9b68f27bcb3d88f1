"""Token ids and token counts of whole texts, with a public tokenizer's file."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Characters of text that are encoded at a time.
BATCH_CHARS = 2_000_000


def in_batches(texts: Iterable[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about equal length; a longer text is a list of its own."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > chars:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def byte_alphabet() -> dict[int, int]:
    """The printable character by which byte-level tokenizers write each byte: itself, or one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + n for n, b in enumerate(others)}


class PieceMemory(dict):
    """Token ids of pieces of text under one tokenizer, remembered, as most pieces of a corpus recur.

    `value` turns a piece's list of ids into what is kept; values of adjoining pieces add up. `lower` says
    that the tokenizer ignores case, so that spellings of a word are encoded once. A plain
    Latin word goes straight to the tokenizer's model, and a comma or full stop after one is looked up
    by itself, as tokenizers part words and marks anyway; all else takes the whole pipeline. Memory is
    bounded: beyond `limit` bytes, by a rough count, all is forgotten and learned anew.
    """

    ALPHABET = byte_alphabet()

    def __init__(self, definition: str, value: Callable[[list[int]], object], lower: bool, limit: int = 250_000_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallel part
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.value, self.lower = self.tokenizer.model, value, lower
        self.limit, self.used = limit, 0
        gc.freeze()  # else each full garbage collection walks all remembered pieces

    @staticmethod
    def _is_word(piece: str) -> bool:
        word = piece[1:] if piece[:1] == " " else piece
        return word.isalpha() and (word.isascii() or max(word) < "\u0100")

    def _word(self, piece: str) -> object:
        plain = piece.isascii() and piece[0] != " "
        spelled = piece if plain else piece.encode().decode("latin-1").translate(self.ALPHABET)
        return self.value([t.id for t in self.model.tokenize(spelled)])

    def unknown(self, pieces: set[str]) -> set[str]:
        """Pieces not remembered. Subtracting the keys would walk all of the memory."""
        return {p for p in pieces if p not in self}

    def learn(self, pieces: set[str]) -> None:
        """Make sure that all these pieces are known."""
        if self.used > self.limit:
            self.clear()
            self.used = 0
        new = self.unknown(pieces)
        marked = {p for p in new if p[-1:] in (",", ".") and self._is_word(p[:-1])}
        new = (new - marked) | self.unknown({",", ".", *[p[:-1] for p in marked]})
        words = {p: p.lower() if self.lower else p for p in new if self._is_word(p)}
        self.update([(p, self._word(p)) for p in self.unknown(set(words.values()))])
        self.update([(p, self[low]) for p, low in words.items()])
        for batch in in_batches(new - words.keys()):
            encoded = self.tokenizer.encode_batch(batch, add_special_tokens=False)
            self.update((p, self.value(e.ids)) for p, e in zip(batch, encoded, strict=True))
        self.update((p, self[p[:-1]] + self[p[-1]]) for p in marked)
        self.used += sum(map(len, new)) + 150 * (len(new) + len(marked))


@cache
def length_memory(definition: str) -> PieceMemory:
    """One memory of token counts for all tasks of a Python worker."""
    return PieceMemory(definition, len, lower=False)


def safe_pieces(text: str) -> list[str]:
    """A text cut before every single space that a non-space follows.

    Byte-level BPE joins such a space to what follows it and never joins anything across the cut, so
    the pieces have the same tokens as the whole text.
    """
    pieces = text.split(" ")
    if all(p and not p[0].isspace() for p in pieces[1:]):
        return [pieces[0], *[" " + p for p in pieces[1:]]]
    return re.split(r"(?= \S)", text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Tokens of every whole text (doc_id, text) under a byte-level BPE, in the `tokenizers` format.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens). No special
    tokens are added; a special token's string inside a text counts as the library treats it. Null and
    empty texts have no tokens. Only lengths leave the Python workers.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")  # a few MB; executors need no file

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = length_memory(definition)
        for rows in batches:
            n_bytes, n_tokens = [], []
            for texts in in_batches(t.as_py() or "" for t in rows["text"]):
                cut = [safe_pieces(t) for t in texts]
                known.learn(set().union(*cut))
                n_bytes += [len(t.encode()) for t in texts]
                n_tokens += [sum(map(known.__getitem__, pieces)) for pieces in cut]
            over = [n > limit for n in n_tokens]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(over, pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        lengths, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
