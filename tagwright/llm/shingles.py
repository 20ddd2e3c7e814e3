"""Word shingles of texts as sorted 64-bit hashes, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 500_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """64-bit hash of each word, remembered while the worker lives."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def word_hashes(of: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, of), np.uint64, len(of))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others (splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words. A text with fewer words is
    one shingle; a text without words has none."""
    h = word_hashes(words(text))
    if not len(h):
        return h
    run = min(size, len(h))
    value = np.full(len(h) - run + 1, run, np.uint64)
    for k in range(run):
        value = value * MULTIPLIER + h[k : len(h) - run + 1 + k]
    return np.unique(mixed(value))
