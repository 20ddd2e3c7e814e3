"""Distinct sampled SentencePiece segmentations: Gumbel top-k without replacement.

The pieces of a vocabulary span a lattice over each word; a text is a chain of word
lattices. A segmentation is drawn with a probability proportional to the product of
its pieces' weights. Perturbed A* search finds the k segmentations with the highest
Gumbel-perturbed log-probabilities, which is a sample of k without replacement: the
best leaf of a set is an ordinary draw from it, and what is left of the set splits,
at every step of that draw, into sets with a perturbed maximum of their own.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# A word with the space marks before it; no piece reaches across its start.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Texts whose words are built into lattices at once. Few enough to stay in the processor's cache.
BATCH_TEXTS = 200
# Bits of a character's code.
CHARACTER_BITS = 21


class Lattices:
    """Piece lattices of words, kept as arrays over the states of all words learnt.

    A state is a position in a word. Its outgoing edges, one for each piece that starts
    there, lie side by side from `low[state]` on, with cumulative probabilities in `total`.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        n = self.model.vocab_size()
        score = np.array([self.model.get_score(i) for i in range(n)])
        # BPE models store merge ranks instead of log-probabilities; by Zipf's law the
        # weight of a piece falls with its rank.
        ranks = np.array_equal(score, np.round(score))
        self.weight = -np.log1p(np.maximum(-score, 0)) if ranks else score
        self.byte = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self._plant(
            (self.model.id_to_piece(i), i)
            for i in range(n)
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        )
        self.learn(set())

    def _plant(self, pieces: Iterable[tuple[str, int]]) -> None:
        """Keep the pieces as a tree of characters: `step_to` has the node that a node and a
        character lead to, in the order of `step`; `piece` has the piece that ends in a node."""
        steps: dict[int, int] = {}
        ends = {}
        for piece, i in pieces:
            node = 0
            for character in piece:
                node = steps.setdefault(node << CHARACTER_BITS | ord(character), len(steps) + 1)
            ends[node] = i
        self.step, self.step_to = np.array(sorted(steps.items()), np.int64).T.copy()
        self.piece = np.full(len(steps) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())

    def _edges(self, code: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(positions, tokens, weights) of the edges over one character, two and so on.
        `left` is the number of characters from each position to the end of its word."""
        at, node, found = np.arange(len(code)), np.zeros(len(code), np.int64), []
        while len(at):
            key = node << CHARACTER_BITS | code[at + len(found)]
            step = np.minimum(np.searchsorted(self.step, key), len(self.step) - 1)
            on = self.step[step] == key
            at, node = at[on], self.step_to[step[on]]
            token = self.piece[node]
            ends = token >= 0
            found.append((at[ends], token[ends], self.weight[token[ends]]))
            on = left[at] > len(found)
            at, node = at[on], node[on]
        if found:  # a character without a piece becomes bytes
            bare = np.ones(len(code), bool)
            bare[found[0][0]] = False
            kinds, kind = np.unique(code[bare], return_inverse=True)
            weight = np.array([self.weight[self.byte[list(chr(c).encode())]].sum() for c in kinds])
            extra = (np.flatnonzero(bare), (-kinds - 1)[kind], weight[kind] if len(kinds) else weight)
            found[0] = tuple(np.concatenate(both) for both in zip(found[0], extra))
        return found

    def learn(self, words: set[str]) -> None:
        """Build the lattices of `words` in place of earlier ones, for all words at once and
        from the last character to the first."""
        ordered = sorted(words)
        length = np.fromiter(map(len, ordered), np.int64, len(ordered))
        code = np.frombuffer("".join(ordered).encode("utf-32-le"), "<u4").astype(np.int64)
        end = np.cumsum(length)
        left = np.repeat(end, length) - np.arange(len(code))
        # States are numbered by their distance from the end of the word.
        order = np.argsort(left, kind="stable")
        state = np.empty(len(code), np.int64)
        state[order] = np.arange(len(code))
        self.first = dict(zip(ordered, state[end - length].tolist()))

        found = self._edges(code, left)
        count = np.zeros(len(code), np.int64)
        for at, _, _ in found:
            count[at] += 1
        self.low = np.concatenate([[0], np.cumsum(count[order])])
        edges = int(self.low[-1])
        self.total, self.log_p = np.empty(edges), np.empty(edges)
        self.next, self.token = np.empty(edges, np.int64), np.empty(edges, np.int32)
        free = self.low[state]
        for size, (at, token, weight) in enumerate(found, 1):
            edge = free[at]
            free[at] += 1
            self.token[edge], self.log_p[edge] = token, weight
            inside = left[at] > size
            self.next[edge] = -1
            self.next[edge[inside]] = state[at[inside] + size]

        ahead = np.zeros(len(code) + 1)  # the last one stands for the end of a word
        bounds = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
        for here, there in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            low, high = self.low[here], self.low[there]
            starts, each = self.low[here:there] - low, np.diff(self.low[here : there + 1])
            value = self.log_p[low:high] + ahead[self.next[low:high]]
            most = np.maximum.reduceat(value, starts)
            ahead[here:there] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, each)), starts))
            self.log_p[low:high] = np.minimum(value - np.repeat(ahead[here:there], each), 0.0)

        self.total[:] = np.exp(self.log_p)
        edge, last = self.low[:-1] + 1, self.low[1:]
        while len(edge):
            on = edge < last
            edge, last = edge[on], last[on]
            self.total[edge] += self.total[edge - 1]
            edge = edge + 1
        self.total[self.low[1:] - 1] = 2.0  # rounding never leads past the last edge

    def draw(self, state: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Edges of one path from each state to the end of its word, in order."""
        word, order, edges = np.arange(len(state)), [], []
        while len(state):
            edge = self.low[state]
            chance = rng.random(len(state))
            on = np.flatnonzero(self.total[edge] <= chance)
            while len(on):
                edge[on] += 1
                on = on[self.total[edge[on]] <= chance[on]]
            order.append(word)
            edges.append(edge)
            state = self.next[edge]
            on = state >= 0
            state, word = state[on], word[on]
        if not edges:
            return np.zeros(0, np.int64)
        return np.concatenate(edges)[np.argsort(np.concatenate(order), kind="stable")]

    def ids_of(self, path: np.ndarray) -> np.ndarray:
        """Token ids along a path; a character without a piece gives its bytes."""
        ids = self.token[path]
        bare = ids < 0
        if bare.any():
            code = -ids[bare] - 1
            size = np.ones(len(ids), np.int64)
            size[bare] += (code >= 0x80).astype(int) + (code >= 0x800) + (code >= 0x10000)
            spelled = code.astype("<u4").tobytes().decode("utf-32-le").encode()
            ids, bare = np.repeat(ids, size), np.repeat(bare, size)
            ids[bare] = self.byte[np.frombuffer(spelled, np.uint8)]
        return ids

    def sample(self, text: str, k: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """`sample_words` of a text."""
        return self.sample_words(WORD.findall(text), k, rng)

    def sample_words(
        self, words: list[str], k: int, rng: np.random.Generator
    ) -> list[tuple[np.ndarray, float, float]]:
        """Up to k distinct segmentations as (ids, log-probability, log inclusion
        probability given the k+1st), best perturbed value first."""
        starts = np.fromiter(map(self.first.__getitem__, words), np.int64, len(words))
        found: list[tuple[np.ndarray, float, float]] = []
        # (-perturbed maximum, tie-break, known path, its length, edges ruled out next)
        open_sets = [(-rng.gumbel(), 0, np.zeros(0, np.int64), 0, ())]
        made, threshold = 1, -np.inf
        while open_sets:
            top, _, path, fixed, out = heapq.heappop(open_sets)
            if len(found) == k:
                threshold = -top
                break
            if len(path):
                path = self._redrawn(path, fixed, out, starts, rng)
            else:
                path = self.draw(starts, rng)
            log_p = self.log_p[path]
            found.append((path, float(log_p.sum()), -top))
            if not len(path):
                break
            # Split what is left of the set: the same path up to a step, then another edge.
            taken = np.exp(log_p[fixed:])
            if out:
                taken[0] += np.exp(self.log_p[list(out)]).sum()
            before = np.cumsum(log_p)[fixed:] - log_p[fixed:]
            with np.errstate(divide="ignore"):
                mass = before + np.log(np.where(taken < 1 - 1e-12, 1 - taken, 0))
            value = -np.logaddexp(top, -(mass + rng.gumbel(size=len(mass))))
            value[np.isneginf(mass)] = -np.inf
            need = k + 1 - len(found)
            best = np.argpartition(-value, need)[:need] if need < len(value) else np.arange(len(value))
            best = best[np.argsort(-value[best])]
            for i in best[np.isfinite(value[best])]:
                ruled = (*(out if i == 0 else ()), int(path[fixed + i]))
                open_sets.append((-value[i], made, path, fixed + int(i), ruled))
                made += 1
            open_sets = heapq.nsmallest(need, open_sets)
        result = []
        for path, log_p, _ in found:
            ids = self.ids_of(path)
            with np.errstate(over="ignore", divide="ignore"):
                inclusion = float(np.log(-np.expm1(-np.exp(log_p - threshold)))) if np.isfinite(threshold) else 0.0
            if np.isneginf(inclusion):
                inclusion = log_p - threshold  # 1 - exp(-x) is x for the smallest x
            result.append((ids, log_p, inclusion))
        return result

    def _redrawn(self, path, fixed: int, out: tuple, starts: np.ndarray, rng) -> np.ndarray:
        """Keep the path up to `fixed`, avoid the edges `out` there and draw the rest."""
        state = int(np.searchsorted(self.low, path[fixed], "right")) - 1
        low, high = int(self.low[state]), int(self.low[state + 1])
        left = [e for e in range(low, high) if e not in out]
        p = np.exp(self.log_p[left])
        edge = left[min(int(np.searchsorted(np.cumsum(p), rng.random() * p.sum(), "right")), len(left) - 1)]
        words_done = int((self.next[path[:fixed]] == -1).sum()) + 1
        after = self.next[edge]
        rest = starts[words_done:] if after < 0 else np.concatenate([[after], starts[words_done:]])
        return np.concatenate([path[:fixed], [edge], self.draw(rest, rng)])


@lru_cache(maxsize=2)
def lattices(path: str) -> Lattices:
    return Lattices(path)


def sample_segmentations(
    docs: DataFrame, model: str, k: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, sample, ids, log_prob, log_inclusion, round_trip): up to k distinct
    segmentations of each text by a SentencePiece model.

    The random numbers of a row depend on the seed and its id only, so a repeated task
    or another partitioning gives the same samples. `round_trip` says that decoding the
    ids gives the text as the model normalises it. A null or empty text has one empty
    segmentation; a text with fewer than k segmentations has them all. Repeated rows give
    repeated samples. Nothing is shuffled and no other columns are read.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = lattice.model.normalize([t or "" for t in part.column(1).to_pylist()])
                split = [WORD.findall(t) for t in texts]
                lattice.learn(set().union(*split))
                rows = []
                for n, (key, words) in enumerate(zip(part.column(0).to_pylist(), split)):
                    rng = np.random.default_rng([seed, xxhash.xxh64_intdigest(str(key))])
                    rows += [(n, i, *s) for i, s in enumerate(lattice.sample_words(words, k, rng))]
                nth, number, ids, log_p, inclusion = zip(*rows)
                decoded = lattice.model.decode([one.tolist() for one in ids])
                same = [
                    d == texts[n].replace(SPACE, " ").removeprefix(" ") for n, d in zip(nth, decoded)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(nth)),
                        pa.array(number, pa.int32()),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array(log_p, pa.float64()),
                        pa.array(inclusion, pa.float64()),
                        pa.array(same),
                    ],
                    names=["id", "sample", "ids", "log_prob", "log_inclusion", "round_trip"],
                )

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {key}, sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
    return rows.mapInArrow(sample, schema).withColumnRenamed("id", id_col)


def sampled_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """In which different ways can each document be cut into pieces, for training with
    subword regularisation?"""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
