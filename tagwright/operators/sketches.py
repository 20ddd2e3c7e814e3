"""Bounded-memory summaries of word and term counts.

Heavy hitters use mergeable Misra-Gries summaries (Misra and Gries, 1982;
Agarwal et al., "Mergeable Summaries", 2012). Each task folds its Arrow
batches into a summary of at most m counters: add the batch's exact counts,
then subtract the (m+1)-th largest counter from all and drop those that fall
to zero. Only the summaries (m rows per task) are shuffled and summed. An
estimate never exceeds the true count and falls short by at most the total
subtracted, which is below N / (m + 1) for N counted items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, count bigint, shortfall bigint"


def _summaries(items: DataFrame, column: str, m: int) -> DataFrame:
    """One Misra-Gries summary per task over the array<string> `column`.

    Each summary row carries the task's total subtraction in `shortfall` on a
    row with a null item.
    """

    def fold(batches):
        import pandas as pd

        counts = pd.Series(dtype="int64")
        shortfall = 0
        for pdf in batches:
            exploded = pdf[column].explode().dropna()
            if exploded.empty:
                continue
            counts = counts.add(exploded.value_counts(), fill_value=0).astype("int64")
            if len(counts) > m:
                cut = int(counts.nlargest(m + 1).iloc[-1])
                counts = counts - cut
                counts = counts[counts > 0]
                shortfall += cut
        yield pd.DataFrame(
            {
                "item": list(counts.index) + [None],
                "count": list(counts.values.astype("int64")) + [0],
                "shortfall": [0] * len(counts) + [shortfall],
            }
        )

    return items.select(column).mapInPandas(fold, SUMMARY_SCHEMA)


def heavy_hitters(items: DataFrame, column: str, m: int) -> tuple[DataFrame, DataFrame]:
    """Merged summary (item, estimate) and the total shortfall (one row)."""
    parts = _summaries(items, column, m)
    merged = (
        parts.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.sum("count").cast("bigint").alias("estimate"))
    )
    shortfall = parts.agg(F.coalesce(F.sum("shortfall"), F.lit(0)).cast("bigint").alias("shortfall"))
    return merged, shortfall


def top_words(words: DataFrame, column: str, k: int = 1000, eps: float = 0.0005) -> DataFrame:
    """(word, estimate) for the k words with the largest estimated count.

    With m = ceil(2 / eps) counters the estimates are within eps * N / 2 of the
    exact counts, so every word far enough above the k-th count is kept and
    none far enough below it.
    """
    m = int(math.ceil(2.0 / eps))
    merged, _ = heavy_hitters(words, column, m)
    return (
        merged.orderBy(F.desc("estimate"), F.asc("item"))
        .limit(k)
        .select(F.col("item").alias("word"), "estimate")
    )


def frequent_terms(docs: DataFrame, column: str, n_docs: int, n_items: int,
                   support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """(term, estimate) for terms in at least `support` of the documents.

    `column` holds each document's distinct terms. The summary size is chosen
    from the item count so the shortfall stays below error * n / 2; adding the
    exact shortfall makes every estimate an upper bound within error * n.
    Terms in fewer than (support - error) * n documents are left out.
    """
    if n_docs == 0:
        return docs.sparkSession.createDataFrame([], "term string, estimate bigint")
    m = max(int(math.ceil(n_items / (error * n_docs / 2.0))), 1)
    merged, shortfall = heavy_hitters(docs, column, m)
    short = int(shortfall.collect()[0].shortfall)
    threshold = (support - error / 2.0) * n_docs
    return merged.select(
        F.col("item").alias("term"), (F.col("estimate") + F.lit(short)).cast("bigint").alias("estimate")
    ).where(F.col("estimate") >= F.lit(threshold))
