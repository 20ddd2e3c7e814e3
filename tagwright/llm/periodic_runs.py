"""Stretches of text that repeat with a fixed period, found by block convolution.

A run is a stretch of consecutive words in which words q apart are equal, for the
smallest such q, and which no neighbouring word extends. It counts if it holds four
periods and six words.

For each power of two B, runs with B <= q < 2B are searched together. The words are cut
into blocks of B. A run of four periods holds a whole block and its copy q words later,
so every block is compared with the windows that start B to 2B - 1 words after it. All
sums of squared differences between word numbers come from one number-theoretic
transform; a sum of zero is a copy, and its distance is a period to extend from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwright.llm.tokens import text_slices, texts_of

PERIODS = 4
MIN_WORDS = 6
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A prime with roots of unity for transforms of up to 2**23 values, and a generator.
PRIME, GENERATOR = 998_244_353, 3
# Values transformed or compared at once, which bounds a task's memory.
CHUNK = 1 << 20


@lru_cache(maxsize=None)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first size / 2 powers of a root of unity of order `size`."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    width = size
    while width > 1:
        halves = rows.reshape(count, -1, 2, width // 2)
        low, high = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) * _roots(width, False) % PRIME], 2)
        width //= 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undo `transform`."""
    count, size = rows.shape
    width = 2
    while width <= size:
        halves = rows.reshape(count, -1, 2, width // 2)
        low, high = halves[:, :, 0], halves[:, :, 1] * _roots(width, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], 2)
        width *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def block_copies(x: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) of every block of `size` values of x that occurs again
    `size` to 2 * size - 1 places later. Sums are taken modulo PRIME, so a rare pair may
    be no copy; none is missed."""
    blocks = len(x) // size
    padded = np.concatenate([x, np.full(3 * size, -1)]) % PRIME
    starts, distances = [], []
    step = max(CHUNK // (2 * size), 1)
    for first in range(0, blocks, step):
        at = np.arange(first, min(first + step, blocks)) * size
        block = padded[at[:, None] + np.arange(size)]
        window = padded[at[:, None] + np.arange(size, 3 * size)]
        reversed_block = np.zeros_like(window)
        reversed_block[:, 0] = block[:, 0]
        reversed_block[:, 2 * size - np.arange(1, size)] = block[:, 1:]
        products = inverse_transform(transform(reversed_block) * transform(window) % PRIME)[:, :size]
        squares = np.cumsum(window * window % PRIME, 1)
        sliding = squares[:, size - 1 : 2 * size - 1].copy()
        sliding[:, 1:] -= squares[:, : size - 1]
        own = (block * block % PRIME).sum(1, keepdims=True)
        row, shift = np.nonzero((own + sliding - 2 * products) % PRIME == 0)
        starts.append(at[row])
        distances.append(shift + size)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(distances)


def _equal_from(x: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many of the places at, at + step, ... equal the place `distance` later; at
    most `most`."""
    found = np.empty(len(at), np.int64)
    rows = max(CHUNK // most, 1)
    offsets = np.arange(most) * step
    for first in range(0, len(at), rows):
        here = slice(first, first + rows)
        left = at[here, None] + offsets
        right = np.clip(left + distance[here, None], 0, len(x) - 1)
        differs = x[np.clip(left, 0, len(x) - 1)] != x[right]
        found[here] = np.where(differs.any(1), differs.argmax(1), most)
    return found


def _candidates(x: np.ndarray) -> np.ndarray:
    """Mark the words that can stand in a run: in a stretch of such words each occurs at
    least four times. x holds a different negative number between any two texts."""
    kept = x >= 0
    while True:
        stretch = np.cumsum(~kept)
        places = np.flatnonzero(kept)
        if not len(places):
            return kept
        _, which, times = np.unique(
            stretch[places] * (x.max() + 1) + x[places], return_inverse=True, return_counts=True
        )
        _, of, length = np.unique(stretch[places], return_inverse=True, return_counts=True)
        good = (times[which] >= PERIODS) & (length[of] >= MIN_WORDS)
        if good.all():
            return kept
        kept[places[~good]] = False


def find_runs(x: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in x, by start, then period. x holds word
    numbers, and a different negative number before, between and after texts."""
    kept = _candidates(x)
    breaks = np.flatnonzero(~kept)
    lengths = np.diff(breaks) - 1
    firsts, lengths = breaks[:-1][lengths > 0] + 1, lengths[lengths > 0]
    found = [np.zeros((0, 3), np.int64)]
    size = 1
    while len(lengths) and PERIODS * size <= lengths.max():
        # The stretches that are long enough for this scale, each after a value of its own.
        long = lengths >= PERIODS * size
        firsts, lengths = firsts[long], lengths[long]
        ends = np.cumsum(lengths + 1)
        place = np.repeat(firsts - 1 - (ends - lengths - 1), lengths + 1) + np.arange(ends[-1])
        y = x[place]
        y[ends - lengths - 1] = -np.arange(len(ends)) - 1
        y = np.append(y, -len(ends) - 1)
        place = np.append(place, -1)

        start, distance = block_copies(y, size)
        start, distance = _unexplained(start, distance, size, y, place, np.concatenate(found))
        # Neighbouring blocks with copies at one distance belong together.
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        new = np.r_[True, (np.diff(start) != size) | (np.diff(distance) != 0)][: len(start)]
        last = np.r_[new[1:], True][: len(start)]
        start, end, distance = start[new], start[last] + size, distance[new]
        start = start - _equal_from(y, start - 1, distance, -1, size)
        end = end + _equal_from(y, end, distance, 1, size)
        length = end - start + distance
        good = length >= np.maximum(PERIODS * distance, MIN_WORDS)
        found.append(np.stack([place[start[good]], length[good], distance[good]], 1))
        size *= 2
    runs = np.concatenate(found)
    # A run repeats with multiples of its period too; the smallest one names it.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _unexplained(start, distance, size, y, place, runs):
    """Leave out pairs inside a known run whose period divides their distance, and those
    that are no copies."""
    if len(runs):
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        before = np.searchsorted(runs[:, 0], place[start], "right") - 1
        run = runs[np.maximum(before, 0)]
        inside = (before >= 0) & (place[start] + distance + size <= run[:, 0] + run[:, 1])
        new = ~inside | (distance % run[:, 2] != 0)
        start, distance = start[new], distance[new]
    same = _equal_from(y, start, distance, 1, size) == size
    return start[same], distance[same]


def _texts_runs(texts: list[str]) -> Iterator[tuple[list[dict], str]]:
    """(runs, text without repeats) of each text."""
    number: dict[str, int] = {}
    of = [WORD.findall(text) for text in texts]
    sizes = np.array([len(words) for words in of])
    begins = np.cumsum(sizes + 1) - sizes
    x = np.empty(int(sizes.sum()) + len(of) + 1, np.int64)
    x[np.r_[0, begins + sizes]] = -np.arange(len(of) + 1) - 1
    for begin, words in zip(begins, of):
        x[begin : begin + len(words)] = [number.setdefault(w, len(number)) for w in words]
    runs = find_runs(x)
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    bounds = np.searchsorted(owner, np.arange(len(of) + 1))
    for k, words in enumerate(of):
        own = runs[bounds[k] : bounds[k + 1]] - [begins[k], 0, 0]
        if len(own):
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, own[:, 0] + own[:, 2], 1)
            np.add.at(repeated, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
        yield [dict(zip(("start", "length", "period"), run)) for run in own.tolist()], " ".join(words)


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            runs, collapsed = zip(*_texts_runs(texts_of(part)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(runs, RUNS), pa.array(collapsed, pa.string())],
                names=["id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of each text.

    `runs` lists start (number of the first word, from 0), length and period in words, by
    start, then period. `collapsed` is the text with the first period of each run only, its
    words joined by one space. Words stand between ASCII white space; a null or empty text
    has no runs and an empty `collapsed`. Rows are handled one by one, so repeated or null
    ids stay as they are, and other columns don't matter. An empty table gives an empty
    result. Texts of up to 33 million words are searched for all periods.
    """
    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(
        _runs, f"id {key}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
    return found.withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: the number of runs, the longest run (ties: the first, then the
    smallest period; nulls without runs), and digests of all runs and of the collapsed text.

    `runs_sha256` covers each run's `start,length,period` and a line feed.
    """
    first = F.array_sort(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("s"), r["period"].alias("p")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs, id_col, text_col).withColumn("best", F.get(first, F.lit(0)))
    return found.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.s").alias("start"),
        (-F.col("best.n")).alias("length"),
        F.col("best.p").alias("period"),
        F.floor(1000 * -F.col("best.n") / F.col("best.p")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("\n", lines, F.array(F.lit(""))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
