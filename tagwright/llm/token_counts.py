"""Token counts of whole texts, computed in Arrow batches that return lengths only."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm import tokens

# A single space between two ASCII words. SentencePiece models that never merge
# across words give the same ids when a text is cut there and the space dropped,
# since a word's leading mark is added again at the start of each part.
BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
PART_CHARS = 20_000


def _parts(text: str) -> Iterator[str]:
    """Cut a long text at safe boundaries into parts of about PART_CHARS."""
    start = 0
    while len(text) - start > PART_CHARS and (
        cut := BETWEEN_WORDS.search(text, start + PART_CHARS)
    ):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


@lru_cache(maxsize=2)
def _sentencepiece_lengths(path: str) -> Callable[[list[str]], np.ndarray]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    mark = "▁"
    merges_words = any(
        mark in model.id_to_piece(i).lstrip(mark) for i in range(model.vocab_size())
    )

    def lengths(texts: list[str]) -> np.ndarray:
        parts = [[t] if merges_words else list(_parts(t)) for t in texts]
        ids = model.encode([p for one in parts for p in one], num_threads=1)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        owner = np.repeat(np.arange(len(parts)), [len(one) for one in parts])
        return np.bincount(owner, counts, len(parts)).astype(np.int64)

    return lengths


def token_lengths(path: str) -> Callable[[list[str]], np.ndarray]:
    """Counting function for a tokenizer file: `tokenizers` JSON or SentencePiece model."""
    if path.endswith(".model"):
        return _sentencepiece_lengths(path)
    return tokens.encoder(path).lengths_of


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens) of every row of `docs`; other columns are not read.

    Texts go to the tokenizer in batches of about equal bytes, long ones cut where
    the tokenizer never merges, and only the lengths return to Spark. There is no
    shuffle. A null or empty text has 0 bytes and 0 tokens; repeated rows and null
    ids come back as they are; an empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = token_lengths(tokenizer)
        for batch in batches:
            for part in tokens.text_slices(batch):
                texts = tokens.texts_of(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(lengths(texts), pa.int64())],
                    names=["id", "n_bytes", "n_tokens"],
                )

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    counted = rows.mapInArrow(count, f"id {key}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession,
    tables_dir: str,
    tokenizer: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """How many tokens does each document have, and does it exceed a context of `limit`?"""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
