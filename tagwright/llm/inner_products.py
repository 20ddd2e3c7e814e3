"""Exact top-k inner products: longest vectors first, pruned by Cauchy-Schwarz bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwright.llm.storage import stored

# Components in a block of vectors, 8 bytes each. Each query is sent once to every block it
# meets, so larger blocks mean fewer copies.
BLOCK_CELLS = 1 << 20
# Queries and vectors compared at once within a pair of blocks.
STEP = 1024
# Leading coordinates after rotation that the first bound looks at.
HEAD = 16
BLOCK = "block int, ids binary, vectors binary, longest double"


def _matrix(column, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.array([len(v) for v in column], np.int64)
    out = np.zeros((len(lengths), width))
    for k, values in enumerate(column):
        out[k, : lengths[k]] = values.values.to_numpy(zero_copy_only=False)
    return out


def _blocks(width: int, partitions: int):
    """Every batch as one matrix, numbered differently in every partition."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1), width)
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number], pa.int32()),
                    pa.array([ids.tobytes()], pa.binary()),
                    pa.array([vectors.tobytes()], pa.binary()),
                    pa.array([float(np.sqrt((vectors**2).sum(1)).max())]),
                ],
                names=["block", "ids", "vectors", "longest"],
            )
            number += partitions

    return block


def rotation(blocks: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from the sum of their
    outer products: one width x width matrix for each task, whatever the row count."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for data in batch.column(0):
                v = np.frombuffer(data.as_buffer()).reshape(-1, width)
                total += v.T @ v
        at = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "value"])

    sums = blocks.select("vectors").mapInArrow(gram, "at long, value double")
    rows = sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    total = np.array([r["value"] for r in rows]).reshape(width, width)
    return np.linalg.eigh(total)[1][:, ::-1].copy()


def _k_best(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The k highest scores of each row, ties to the smaller id, in order of the rows."""
    order = np.lexsort((ids, -score, row))
    row, ids, score = row[order], ids[order], score[order]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    keep = np.arange(len(row)) - np.repeat(first, np.diff([*first, len(row)])) < k
    return [row[keep], ids[keep], score[keep]]


def best_scores(
    q_ids: np.ndarray, q: np.ndarray, v_ids: np.ndarray, v: np.ndarray,
    turn: np.ndarray, least: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of pairs in one block that can be among the k best.

    The product over the leading rotated coordinates plus the product of the remaining
    lengths bounds each score from above. Where that bound reaches the query's k-th best
    score so far (`least`, which rises from step to step), floating-point products tell
    which pairs still can; only these get exact integer products.
    """
    rq, rv = q @ turn, v @ turn
    length = lambda m: np.sqrt((m**2).sum(1))
    q_rest, v_rest, q_length, v_length = length(rq[:, HEAD:]), length(rv[:, HEAD:]), length(q), length(v)
    # Components are whole numbers, added up as 64-bit integers.
    whole_q, whole_v = q.astype(np.int64), v.astype(np.int64)
    best = [np.zeros(0, np.int64)] * 3
    least = least.copy()
    for at in range(0, len(v), STEP):
        here = slice(at, at + STEP)
        slack = 1e-6 * (1 + q_length * v_length[here].max())
        bound = rq[:, :HEAD] @ rv[here, :HEAD].T + np.outer(q_rest, v_rest[here])
        can = (bound >= (least - slack)[:, None]) & (q_ids[:, None] != v_ids[None, here])
        asked = np.flatnonzero(can.any(1))
        if not len(asked):
            continue
        can = can[asked]
        near = np.where(can, q[asked] @ v[here].T, -np.inf)
        beat = least[asked]
        if near.shape[1] > k and np.isinf(beat).any():
            beat = np.maximum(beat, np.partition(near, -k, 1)[:, -k])
        row, col = np.nonzero(can & (near >= (beat - 2 * slack[asked])[:, None]))
        row, col = asked[row], col + at
        score = np.empty(len(row), np.int64)
        for start in range(0, len(row), 65_536):
            some = slice(start, start + 65_536)
            score[some] = np.einsum("ij,ij->i", whole_q[row[some]], whole_v[col[some]])
        best = _k_best(*(np.concatenate(x) for x in zip(best, (row, v_ids[col], score))), k)
        last = np.flatnonzero(np.diff(best[0], append=-1))
        full = last[np.bincount(best[0], minlength=len(q))[best[0][last]] == k]
        least[best[0][full]] = np.maximum(least[best[0][full]], best[2][full])
    return q_ids[best[0]], best[1], best[2]


def _scored(turn: np.ndarray, width: int, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = [np.frombuffer(row[c], np.int64) for c in ("q_ids", "ids")]
                data = [np.frombuffer(row[c]).reshape(-1, width) for c in ("q_vectors", "vectors")]
                least = np.array(row["beat"] or np.full(len(ids[0]), -np.inf))
                for at in range(0, len(ids[0]), STEP):
                    here = slice(at, at + STEP)
                    found = best_scores(ids[0][here], data[0][here], ids[1], data[1], turn, least[here], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in found], names=["query_id", "vec_id", "score"]
                    )

    return score


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the k highest inner products of each query.

    Components are turned into floor(256 * x) and scores are exact integers; ties go to
    the smaller id, and a query is not its own candidate. Vectors are sorted by length
    and cut into blocks. The queries meet the block of the longest vectors first, which
    gives each a k-th best score to beat; they then meet only those blocks whose longest
    vector could beat it, and within a block only the vectors that the rotated partial
    sums leave open. Queries and blocks meet in a shuffle; one block at most is broadcast,
    whatever the number of vectors.

    Null vectors, those with a null or non-finite component and rows without an id take
    no part. Shorter vectors count as filled up with zeros. A repeated row is a candidate
    each time. Scores must fit 64-bit integers. Empty input gives an empty result.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("double"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
        .where(~F.exists(vector_col, bad))
        .select(F.col(id_col).cast("long").alias("id"), whole.alias("v"), is_query.alias("is_query"))
        .withColumn("size", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    )
    rows = stored(rows, "vectors")
    width, count = rows.agg(F.max(F.size("v")), F.count("*")).first()
    result = "query_id long, vec_id long, score long"
    if not count or not width:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    block_rows = max(BLOCK_CELLS // width, 1)
    parts = -(-count // block_rows)
    ordered = rows.repartitionByRange(parts, F.desc("size"), "id").sortWithinPartitions(F.desc("size"), "id")
    blocks = stored(ordered.select("id", "v").mapInArrow(_blocks(width, parts), BLOCK), "vector-blocks", block_rows)
    q_parts = -(-count // (50 * block_rows))
    asked = rows.where("is_query").select("id", "v").repartition(q_parts, "id")
    queries = stored(asked.mapInArrow(_blocks(width, q_parts), BLOCK), "query-blocks", block_rows).select(
        F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("longest").alias("q_longest")
    )
    turn = rotation(blocks, width)

    columns = ["q_ids", "q_vectors", "ids", "vectors", "beat"]
    pairs = queries.crossJoin(F.broadcast(blocks.where("block = 0")))
    pairs = pairs.withColumn("beat", F.lit(None).cast("array<double>")).select(columns)
    first = stored(pairs.mapInArrow(_scored(turn, width, k), result), "first-scores", 1)

    # The scores to beat, in the order of the ids of each query block.
    limits = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least")
    )
    order = queries.select("q_block", "q_ids").mapInArrow(
        _positions, "q_block int, nth int, query_id long"
    )
    nth = F.struct("nth", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    beats = order.join(limits, "query_id", "left").groupBy("q_block").agg(
        F.transform(F.sort_array(F.collect_list(nth)), lambda b: b["least"]).alias("beat")
    )
    # Numbers and longest vectors of the blocks decide which of them a query block meets.
    lengths = blocks.where("block > 0").agg(F.collect_list(F.struct("block", "longest"))).scalar()
    can_beat = lambda b: b["longest"] * F.col("q_longest") * (1 + 1e-9) >= F.array_min("beat")
    met = queries.hint("merge").join(beats, "q_block").withColumn("lengths", lengths)
    meets = met.withColumn("meets", F.explode(F.filter("lengths", can_beat)))
    # A task for each block or so: their work is far larger than their data.
    dealt = meets.select("q_ids", "q_vectors", "beat", F.col("meets.block").alias("block")).repartition(parts, "block")
    pairs = dealt.hint("merge").join(blocks, "block").select(columns)
    later = stored(pairs.mapInArrow(_scored(turn, width, k), result), "scores", 1)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.union(later)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
    )


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position of each query in its block."""
    for batch in batches:
        for block, data in zip(batch.column(0), batch.column(1)):
            ids = np.frombuffer(data.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), block.as_py(), np.int32)),
                    pa.array(np.arange(len(ids), dtype=np.int32)),
                    pa.array(ids),
                ],
                names=["q_block", "nth", "query_id"],
            )


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which five vectors have the highest inner product with each query vector?"""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
