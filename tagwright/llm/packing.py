"""Pack documents into training sequences by multiway Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm import tokens

SCHEMA = (
    "id {key}, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Assign each size to one of `windows` windows so that their sums are near equal.

    Every size starts as a partial partition with one filled window. The two
    partial partitions with the largest imbalance are merged again and again, the
    fullest window of one with the emptiest of the other, until one is left.
    Ties go to the earlier item, so equal input gives equal output.
    """
    n = len(sizes)
    if windows == 1 or n <= 1:
        return np.zeros(n, np.int64)
    parts: dict[int, np.ndarray] = {}
    for k, size in enumerate(sizes):
        parts[k] = np.zeros(windows, np.int64)
        parts[k][0] = size
    heap = [(-int(size), k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    for new in range(n, 2 * n - 1):
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = parts.pop(a) + parts.pop(b)[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        total -= total[-1]
        parts[new] = total
        heapq.heappush(heap, (-int(total[0]), new))
        merges.append((new, a, b, order))
    window = {2 * n - 2: np.arange(windows)}
    for new, a, b, order in reversed(merges):
        own = np.empty(windows, np.int64)
        own[order] = window.pop(new)
        window[a], window[b] = own, own[::-1]
    return np.array([window[k][0] for k in range(n)])


def cut_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into (document, start, length) pieces.

    Full windows are cut off first. What remains is cut into near-equal pieces of
    at most an eighth of a window, so that the windows can be balanced closely.
    """
    small = max(1, capacity // 8)
    full = lengths // capacity
    rest = lengths - full * capacity
    parts = -(-rest // small)
    counts = full + parts
    doc = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    part = nth - full[doc]
    share = rest[doc] / np.maximum(parts[doc], 1)
    low, high = np.floor(part * share), np.floor((part + 1) * share)
    start = np.where(part < 0, nth * capacity, full[doc] * capacity + low).astype(np.int64)
    length = np.where(part < 0, capacity, high - low).astype(np.int64)
    return doc, start, length


def assign_windows(length: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each piece. No window exceeds `capacity`: when differencing leaves
    one too full, the number of windows rises by one and the pieces are dealt again."""
    window = np.empty(len(length), np.int64)
    whole = length == capacity
    window[whole] = np.arange(whole.sum())
    rest = np.flatnonzero(~whole)
    if len(rest):
        count = -(-int(length[rest].sum()) // capacity)
        while True:
            own = difference(length[rest], count)
            if np.bincount(own, length[rest]).max() <= capacity:
                break
            count += 1
        window[rest] = own + whole.sum()
    return window


def _pack(ids: np.ndarray, lengths: np.ndarray, keys: pa.Array, capacity: int, first: int, with_ids: bool):
    """One Arrow batch of pieces for a group of documents, and its number of sequences."""
    doc, start, length = cut_pieces(lengths, capacity)
    window = assign_windows(length, capacity)
    order = np.lexsort((start, doc, window))
    doc, start, length, window = doc[order], start[order], length[order], window[order]
    ends = np.cumsum(length)
    opening = np.flatnonzero(np.diff(window, prepend=-1))
    offset = ends - length - np.repeat(
        (ends - length)[opening], np.diff([*opening, len(window)])
    )
    at = (np.cumsum(lengths) - lengths)[doc] + start
    raw = memoryview(np.ascontiguousarray(ids, "<u4").view(np.uint8))
    crc = [zlib.crc32(raw[a:b]) for a, b in zip((4 * at).tolist(), (4 * (at + length)).tolist())]
    columns = {
        "id": keys.take(pa.array(doc)),
        "start": pa.array(start, pa.int64()),
        "length": pa.array(length, pa.int64()),
        "ids_crc32": pa.array(crc, pa.int64()),
        "doc_tokens": pa.array(lengths[doc], pa.int64()),
        "sequence_id": pa.array(first + window, pa.int64()),
        "offset": pa.array(offset, pa.int64()),
    }
    if with_ids:
        flat = ids[np.repeat(at - ends + length, length) + np.arange(ends[-1])].astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(flat))
    batch = pa.RecordBatch.from_pydict(columns)
    return batch, int(window.max()) + 1


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    capacity: int = 1024,
    group_tokens: int = 131_072,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of all documents, dealt to sequences of at most `capacity` tokens.

    Each document is encoded and closed with `end_id`; a null or empty text is that
    one token. A row is one piece: where it starts in its document, its ids (unless left
    out), the sequence it belongs to and its offset there. Offsets of a sequence run from 0
    without gaps. Documents are packed in the partitions they are read in, in groups
    of about `group_tokens`, so nothing is shuffled and memory stays bounded; only
    `id_col` and `text_col` are read. Repeated rows and null ids are packed like any
    other; an empty table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def packed():
            ids, lengths, keys = zip(*held)
            held.clear()
            return _pack(
                np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(keys), capacity, sequence, with_ids
            )

        for batch in batches:
            for part in tokens.text_slices(batch, group_tokens * 3):
                ids, lengths = tokens.with_end(*encode(tokens.texts_of(part)), end_id)
                held.append((ids, lengths, part.column(0)))
                if sum(len(h[0]) for h in held) >= group_tokens:
                    out, used = packed()
                    sequence += used
                    yield out
        if held:
            yield packed()[0]

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = SCHEMA.format(key=key) + (", ids array<int>" if with_ids else "")
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Which part of which document goes where in the packed training sequences?"""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer, with_ids=False)
