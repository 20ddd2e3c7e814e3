"""Token ids of many texts in a worker: each distinct piece of text is encoded once.

A piece is a stretch of text that the tokenizer never merges across: cutting
there leaves the ids unchanged. Words repeat, so looking pieces up costs far
less than running the merge rules over every text, and a text of any length is
handled piece by piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters with the Unicode property White_Space, which tokenizer patterns call \s.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Byte-level BPE keeps white space: one space joins the word after it, the rest
# of a run stands alone.
KEEPING_SPACE = re.compile(f"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]")
DROPPING_SPACE = re.compile(f"[^{SPACE}]+")
# Texts without any of these have single spaces and line feeds only, at which plain
# string methods cut several times faster than the patterns.
UNCOMMON = ["  ", " \n", "\n\n", "\0", *"\t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"]
UNCOMMON += map(chr, range(0x2000, 0x200B))
# Characters of pieces remembered by one encoder before it starts afresh.
REMEMBERED_CHARS = 14_000_000
BATCH_BYTES = 4_000_000


class PieceEncoder:
    """Ids of texts by a `tokenizers` file, without begin or end tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.special = [t["content"] for t in settings["added_tokens"]]
        byte_level = (settings["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        self.keeps_space = byte_level
        self.size = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.chars = 0
        self.flat = np.zeros(1 << 20, np.uint32)
        self.used = 0
        self.lengths = np.zeros(1 << 18, np.int64)
        self.offsets = np.zeros(1 << 18, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        first = len(self.index)
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(lengths.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while first + len(pieces) > len(self.lengths):
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
            self.offsets = np.concatenate([self.offsets, np.zeros_like(self.offsets)])
        self.flat[self.used : self.used + total] = np.fromiter(
            (i for one in ids for i in one), np.uint32, total
        )
        here = slice(first, first + len(pieces))
        self.lengths[here] = lengths
        self.offsets[here] = self.used + np.cumsum(lengths) - lengths
        self.index.update(zip(pieces, range(first, first + len(pieces))))
        self.used += total
        self.chars += sum(map(len, pieces))

    def pieces(self, text: str) -> list[str]:
        if any(s in text for s in self.special):
            return [text]  # special strings change what stands beside them
        if any(c in text for c in UNCOMMON):
            return (KEEPING_SPACE if self.keeps_space else DROPPING_SPACE).findall(text)
        if self.keeps_space:
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return text.split()

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of each piece, pieces of each text)."""
        if self.chars > REMEMBERED_CHARS:
            self._forget()
        pieces: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            before = len(pieces)
            pieces += self.pieces(text)
            counts[k] = len(pieces) - before
        if new := set(pieces).difference(self.index):
            self._learn(sorted(new))
        return np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces)), counts

    def lengths_of(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        number, counts = self._look_up(texts)
        return _sums(self.lengths[number], counts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids one after the other, number of ids of each text)."""
        number, counts = self._look_up(texts)
        lengths = self.lengths[number]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self.offsets[number] - ends + lengths, lengths) + np.arange(total)
        return self.flat[at], _sums(lengths, counts)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `values`; run k holds counts[k] of them."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a file; a reused worker keeps what it has learnt."""
    return PieceEncoder(path)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text's ids."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def text_slices(batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch of (id, text) rows into runs of about `max_bytes` of text."""
    size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch) -> list[str]:
    """The texts of a batch of (id, text) rows; a null text is empty."""
    return [t or "" for t in batch.column(1).to_pylist()]
