"""Suggestions for the word lists: misspellings of known words, and words of like meaning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwright.functions.text import Lookup, lemma_table

MIN_LENGTH = 4
VOCABULARY_SIZE = 5000
SUGGESTIONS = 5
# Words compared with all others by one task at a time, and contexts held as a dense table.
BLOCK, CONTEXTS = 100, 256


def answers_per_word(answers: DataFrame) -> DataFrame:
    """(word, n_answers) from one row per answer with an array `tokens`."""
    words = answers.select(F.explode(F.array_distinct("tokens")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n_answers"))


def known_words(words: DataFrame, stop_words: DataFrame, synonyms: DataFrame, nouns: DataFrame,
                exceptions: DataFrame) -> DataFrame:
    """(word): all words of the lists, and those of `words` that reduce to a listed noun."""
    listed = [
        stop_words.select("word"), synonyms.select("word"), synonyms.select("replacement"),
        nouns.select("lemma"), exceptions.select("form"), exceptions.select("lemma"),
    ]
    forms = lemma_table(nouns, exceptions).select(F.col("form").alias("word"))
    known = words.select("word").join(forms, "word", "left_semi")
    for part in listed:
        known = known.union(part)
    return known.where("word is not null").distinct()


def _shortened(word: str) -> Column:
    """A word and all forms of it with one character left out."""
    return F.expr(
        f"array_distinct(array_append(transform(sequence(1, length({word})), "
        f"i -> concat(substring({word}, 1, i - 1), substring({word}, i + 1))), {word}))"
    )


def corrections(words: DataFrame, known: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, rank, candidate, n_answers, candidate_answers) for unknown words of at least
    `min_length` characters: the known words one keystroke away, most used first.

    Two words within one edit of each other agree after at most one character is left out
    of each. So words meet under their shortened forms, and only those pairs are compared.
    """
    longest = known.agg(F.coalesce(F.max(F.length("word")), F.lit(0))).first()[0]
    unknown = words.join(known, "word", "left_anti").where(F.length("word").between(min_length, longest + 1))
    targets = known.join(words, "word", "left").select(
        F.col("word").alias("candidate"), F.coalesce("n_answers", F.lit(0)).alias("candidate_answers")
    ).where(F.length("candidate") >= min_length - 1)
    left = unknown.withColumn("form", F.explode(_shortened("word")))
    pairs = left.join(targets.withColumn("form", F.explode(_shortened("candidate"))), "form").drop("form").distinct()
    near = pairs.withColumn("distance", F.levenshtein("word", "candidate", 2))
    # Two replacements may be one exchange of neighbours.
    places = F.expr("filter(sequence(1, length(word)), i -> substring(word, i, 1) != substring(candidate, i, 1))")
    equal_length = (F.col("distance") == 2) & (F.length("word") == F.length("candidate"))
    near = near.withColumn("differ", F.when(equal_length, places))
    swapped = F.expr(
        "size(differ) = 2 and differ[1] = differ[0] + 1 "
        "and substring(word, differ[0], 2) = reverse(substring(candidate, differ[0], 2))"
    )
    found = near.where((F.col("distance") == 1) | F.coalesce(swapped, F.lit(False)))
    order = F.struct((-F.col("candidate_answers")).alias("a"), "candidate", "candidate_answers")
    ranked = found.groupBy("word", "n_answers").agg(F.sort_array(F.collect_list(order)).alias("c"))
    return ranked.select("word", "n_answers", F.posexplode("c").alias("p", "c")).select(
        "word", (F.col("p") + 1).alias("rank"), "c.candidate", "n_answers", "c.candidate_answers"
    )


def _similar(words: list[str], w: np.ndarray, c: np.ndarray, weight: np.ndarray, top: int):
    """A function that compares the words of some blocks with all others."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(c, kind="stable")
        row, column, value = w[order], c[order], weight[order]
        length = np.sqrt(np.bincount(row, value * value, len(words)))
        for batch in batches:
            for block in batch.column(0).to_pylist():
                first, last = block * BLOCK, min((block + 1) * BLOCK, len(words))
                dots = np.zeros((last - first, len(words)))
                for at in range(0, len(words), CONTEXTS):
                    here = slice(*np.searchsorted(column, [at, at + CONTEXTS]))
                    table = np.zeros((len(words), CONTEXTS))
                    table[row[here], column[here] - at] = value[here]
                    dots += table[first:last] @ table.T
                found = np.round(dots / np.maximum(length[first:last, None] * length, 1e-300), 6)
                found[np.arange(last - first), np.arange(first, last)] = 0
                rows = []
                for k, scores in enumerate(found):
                    # Words stand in code-point order, which a stable sort keeps among ties.
                    best = [int(v) for v in np.argsort(-scores, kind="stable")[:top] if scores[v] > 0]
                    rows += [(words[first + k], n, words[v], float(scores[v])) for n, v in enumerate(best, 1)]
                names = ["word", "rank", "candidate", "similarity"]
                types = [pa.string(), pa.int32(), pa.string(), pa.float64()]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=names)

    return similar


def like_words(answers: DataFrame, k: int = VOCABULARY_SIZE, top: int = SUGGESTIONS) -> DataFrame:
    """(word, rank, candidate, similarity): for each of the `k` most used words, those that
    keep the most similar company.

    answers: one row per answer with an array `tokens`. A word is described by how much more
    often than by chance each other word stands in the same answers (the positive logarithm
    of the ratio); similarity is the cosine of two descriptions. The table of pairs has at
    most k * k / 2 rows. It is counted by Spark, where equal answers are counted together,
    and sent to the tasks, each of which compares some of the words with all.
    """
    spark = answers.sparkSession
    answers = answers.where(F.size("tokens") > 0).checkpoint()
    total = answers.count()
    most_used = answers_per_word(answers).orderBy(F.desc("n_answers"), "word").limit(k).collect()
    most_used.sort(key=lambda r: r.word)
    words, n = [r.word for r in most_used], np.array([r.n_answers for r in most_used], float)
    number = Lookup({word: str(i) for i, word in enumerate(words)})
    numbers = F.transform(F.array_distinct("tokens"), lambda t: number.get(t).cast("int"))
    sets = answers.select(F.array_sort(F.array_compact(numbers)).alias("s")).groupBy("s").count()
    first = sets.select("s", "count", F.posexplode("s").alias("at", "w"))
    pairs = first.select("w", "count", F.explode(F.expr("slice(s, at + 2, size(s))")).alias("c"))
    both = pairs.groupBy("w", "c").agg(F.sum("count").alias("n")).toPandas()
    w, c = both["w"].to_numpy(np.int64), both["c"].to_numpy(np.int64)
    ratio = total * both["n"].to_numpy(float) / (n[w] * n[c]) if len(both) else np.zeros(0)
    more = ratio > 1
    w, c, weight = w[more], c[more], np.log(ratio[more])
    run = _similar(words, np.r_[w, c], np.r_[c, w], np.r_[weight, weight], top)
    blocks = -(-len(words) // BLOCK)
    return spark.range(0, blocks, 1, max(blocks, 1)).mapInArrow(
        run, "word string, rank int, candidate string, similarity double"
    )
