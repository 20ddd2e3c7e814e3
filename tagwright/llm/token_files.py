r"""Token ids in binary files, each id in the fewest bits its vocabulary needs.

A file holds the documents of one range of ids in ascending order. All numbers are
little-endian:

    magic        8 bytes   b"TOKBITS1"
    header       4 int64   documents, tokens, bits per id, ids per block
    null ids     1 byte for each document (1: the document has no id)
    doc ids      int64 for each document
    doc starts   int64 for each document and one more: first id of the document
    blocks       int64 for each block and one more: byte offset in the payload
    payload      ids, lowest bit first; every block starts on a whole byte
    end          one line feed

Since every id of a block has the same width, numpy unpacks a block in one step,
and any document is read from the few blocks that hold it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwright.llm import tokens
from tagwright.llm.storage import shared_folder

MAGIC = b"TOKBITS1"
BLOCK = 65_536  # a multiple of 8, so that full blocks fill whole bytes at any width
FILE_TOKENS = 1_000_000


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each id, one after the other, padded to whole bytes."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, : width // 8].tobytes()
    bits = np.unpackbits(raw, axis=1, bitorder="little")[:, :width]
    return np.packbits(bits.reshape(-1), bitorder="little").tobytes()


def unpack_bits(payload: bytes | memoryview, width: int, count: int) -> np.ndarray:
    """The first `count` ids of packed bytes."""
    raw = np.frombuffer(payload, np.uint8)
    out = np.zeros((count, 4), np.uint8)
    if width % 8 == 0:
        out[:, : width // 8] = raw[: count * width // 8].reshape(count, -1)
    else:
        bits = np.unpackbits(raw, count=count * width, bitorder="little").reshape(count, width)
        packed = np.packbits(bits, axis=1, bitorder="little")
        out[:, : packed.shape[1]] = packed
    return out.view("<u4").reshape(-1)


def file_bytes(keys: list[int | None], ids: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """One file of documents, without its closing line feed."""
    blocks = [pack_bits(ids[k : k + BLOCK], width) for k in range(0, len(ids), BLOCK)]
    head = np.array([len(keys), len(ids), width, BLOCK], "<i8")
    return b"".join(
        [
            MAGIC,
            head.tobytes(),
            np.array([k is None for k in keys], np.uint8).tobytes(),
            np.array([k or 0 for k in keys], "<i8").tobytes(),
            np.concatenate([[0], np.cumsum(lengths)]).astype("<i8").tobytes(),
            np.cumsum([0, *map(len, blocks)]).astype("<i8").tobytes(),
            *blocks,
        ]
    )


@dataclass
class TokenFile:
    """Random access to the documents of one file's bytes."""

    data: bytes

    def __post_init__(self):
        if self.data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.documents, self.tokens, self.width, self.block = np.frombuffer(
            self.data, "<i8", 4, 8
        ).tolist()
        at = 40 + self.documents
        self.null = np.frombuffer(self.data, np.uint8, self.documents, 40).astype(bool)
        self.keys = np.frombuffer(self.data, "<i8", self.documents, at)
        at += 8 * self.documents
        self.starts = np.frombuffer(self.data, "<i8", self.documents + 1, at)
        at += 8 * (self.documents + 1)
        count = -(-self.tokens // self.block) + 1
        self.blocks = np.frombuffer(self.data, "<i8", count, at)
        self.payload = at + 8 * count

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids start..end of the file, unpacking only the blocks that hold them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        view = memoryview(self.data)[self.payload :]
        parts = [
            unpack_bits(
                view[self.blocks[k] : self.blocks[k + 1]],
                self.width,
                min(self.block, self.tokens - k * self.block),
            )
            for k in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * self.block : end - first * self.block]

    def document(self, nth: int) -> np.ndarray:
        return self.ids(int(self.starts[nth]), int(self.starts[nth + 1]))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every document, close it with `end_id` and write files in id order.

    The texts are dealt to tasks by ranges of the integer id; each task writes files
    of about FILE_TOKENS ids through Spark's committer, so a repeated task leaves one
    copy. A null or empty text is one end token. Documents without an id come first;
    rows that repeat an id are kept, ordered by text. An empty table writes no files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        width = max(encoder.size - 1, end_id, 1).bit_length()
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def file():
            keys, ids, lengths = zip(*held)
            held.clear()
            data = file_bytes(sum(keys, []), np.concatenate(ids), np.concatenate(lengths), width)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["value"])

        for batch in batches:
            for part in tokens.text_slices(batch):
                ids, lengths = encoder.encode(tokens.texts_of(part))
                ids, lengths = tokens.with_end(ids, lengths, end_id)
                held.append((part.column(0).to_pylist(), ids, lengths))
                if sum(len(h[1]) for h in held) >= FILE_TOKENS:
                    yield file()
        if held:
            yield file()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    # The text writer stores bytes as they are and closes each row with a line feed;
    # one row for each file makes that the end mark of the format.
    (
        ordered.mapInArrow(encode, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files of `path`,
    or all but the ids.

    `start` counts the ids of all documents before it. It needs the totals of the
    files alone: one small row for each file, summed up in id order.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select("path", "content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(data.as_py())
                first = None if file.null[0] else int(file.keys[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([first], pa.int64()), pa.array([file.tokens])],
                    names=["path", "first_id", "tokens"],
                )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(data.as_py())
                ids = file.ids(0, file.tokens)
                raw = memoryview(ids.astype("<u4").tobytes())
                ends = (file.starts * 4).tolist()
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
                columns = {
                    "path": pa.array([name] * file.documents),
                    "doc_id": pa.array(file.keys, mask=file.null),
                    "within": pa.array(file.starts[:-1]),
                    "n_tokens": pa.array(np.diff(file.starts)),
                    "ids_crc32": pa.array(crc, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(file.starts, pa.int32()), pa.array(ids.view(np.int32))
                    )
                yield pa.RecordBatch.from_pydict(columns)

    sizes = files.mapInArrow(totals, "path string, first_id long, tokens long")
    # Files of equal first id hold one repeated id; their names keep the written order.
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start")
    )
    docs = files.mapInArrow(
        decode,
        "path string, doc_id long, within long, n_tokens long, ids_crc32 long"
        + (", ids array<int>" if with_ids else ""),
    )
    start = (F.col("file_start") + F.col("within")).alias("start")
    return docs.join(starts, "path").select(
        "doc_id", start, "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])
    )


def stored_document_tokens(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None, path: str | None = None
) -> DataFrame:
    """Write all documents as token files, then list from the files where each one lies."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or shared_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path, with_ids=False)
