"""Near-duplicate documents: MinHash bands, verified links, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.components import bucket_components
from tagwright.llm.shingles import MULTIPLIER, mixed, shingles
from tagwright.llm.storage import stored

# With 60 bands of 8 minima, two texts of similarity 0.8 share no band with a
# probability below 0.00002.
BANDS = 60
ROWS = 8
# Signatures estimate the similarity with a standard error of at most 0.023. Pairs
# estimated this far below the threshold are not compared in full.
ESTIMATE_MARGIN = 0.12


@lru_cache(maxsize=1)
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of the universal hash functions x -> a * x + b."""
    rng = np.random.default_rng(20_240_229)
    size = (BANDS * ROWS, 1)
    a = rng.integers(0, 1 << 32, size, np.uint32) | np.uint32(1)
    return a, rng.integers(0, 1 << 32, size, np.uint32)


def signature(grams: np.ndarray) -> np.ndarray:
    """The least value that each hash function takes on a set of shingles."""
    a, b = _hash_family()
    x = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(a), np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(x), 1024):
        least = np.minimum(least, (a * x[None, k : k + 1024] + b).min(axis=1))
    return least


def _bands(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different for equal minima of different bands."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        key = mixed(key * MULTIPLIER + column)
    return key.view(np.int64)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, low, high, minima, bands = [], [], [], [], []
            for text in batch.column(1):
                grams = shingles(text.as_py(), size)
                count.append(len(grams))
                if len(grams):
                    low.append(int(np.bitwise_xor.reduce(grams).view(np.int64)))
                    high.append(int(np.add.reduce(mixed(grams + MULTIPLIER)).view(np.int64)))
                    own = signature(grams)
                    minima.append(own.astype("<u2").tobytes())
                    bands.append(_bands(own))
                else:
                    for column in (low, high, minima, bands):
                        column.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(count, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(minima, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "low", "high", "minima", "bands"],
            )

    return sketch


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(text.as_py(), size).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(grams, pa.binary())], names=["id", "grams"]
            )

    return sets


def _verified(percent: int):
    """Keep the pairs whose full sets overlap by `percent` or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x = np.frombuffer(one.as_buffer(), np.uint64)
                y = np.frombuffer(other.as_buffer(), np.uint64)
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int((large[at] == small).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return verify


def _estimated(percent: int):
    """Keep the pairs whose signatures do not rule out the similarity."""
    least = BANDS * ROWS * (percent / 100 - ESTIMATE_MARGIN)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                np.count_nonzero(
                    np.frombuffer(one.as_buffer(), "<u2") == np.frombuffer(other.as_buffer(), "<u2")
                )
                >= least
                for one, other in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return estimate


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """(a, b, column of a, column of b) of each pair."""
    one = table.select(F.col("id").alias("a"), F.col(column).alias("of_a"))
    other = table.select(F.col("id").alias("b"), F.col(column).alias("of_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b")


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int):
    """The pairs that are similar enough, by signature first and then by full sets."""
    likely = stored(
        _with_both(pairs, classes, "minima").mapInArrow(_estimated(percent), "a long, b long"), "pairs"
    )
    ids = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(
        texts.join(ids, "id", "left_semi").mapInArrow(_sets(size), "id long, grams binary"), "sets"
    )
    return stored(
        _with_both(likely, sets, "grams").mapInArrow(_verified(percent), "a long, b long"), "links"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of `docs`.

    Two documents are linked when their sets of word shingles overlap by `percent` or
    more (intersection to union); a component holds all that links reach and is named
    by its smallest id, which is the one document kept.

    1. Documents with equal sets form a class, handled through its smallest id.
    2. Classes that share a band of minima are candidates. Each is compared with the
       smallest id of its bucket; verified links give first components.
    3. Where a bucket still spans several components, the pairs across components are
       compared too. A large group of copies has become one component by then, so the
       pairs within it are never listed, and no link between components is missed.

    The id is an integer. A text without words has no shingles, is linked with nothing
    and kept. Rows that repeat an id count as one document. A row without an id is kept
    only if no row with an id has the same set. Other columns are not read. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            _sketches(shingle_words),
            "id long, n_shingles long, low long, high long, minima binary, bands array<long>",
        ),
        "sketches",
    )
    same = ["low", "high", "n_shingles"]
    named = sketches.where("n_shingles > 0 and id is not null")
    first = named.groupBy(same).agg(F.min("id").alias("class"))
    classes = stored(
        named.join(first.withColumnRenamed("class", "id"), [*same, "id"], "left_semi"), "classes"
    )
    members = classes.select("id", F.explode("bands").alias("band"))
    groups = bucket_components(
        members, lambda pairs: _links(pairs, classes, texts, shingle_words, percent)
    )

    found = (
        first.join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select(*same, F.coalesce("component", "class").alias("component_id"))
    )
    rows = sketches.select("id", *same)
    keyed = rows.where("n_shingles > 0").join(found, same, "left")
    empty = rows.where("n_shingles = 0").withColumn("component_id", F.col("id"))
    out = keyed.select("id", "n_shingles", "component_id").union(
        empty.select("id", "n_shingles", "component_id")
    )
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull())
    return out.withColumn("kept", kept).withColumnRenamed("id", id_col)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of which, by overlap of two-word shingles?"""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle_words=2)
