"""How toxic is a text? Two class-conditional Kneser-Ney models, compared per word.

An expression is a word or the stem that several words begin with. For each class, toxic
and ordinary, its probability comes from the number of different surroundings (word before,
word after) it was seen in, so copied passages count once. From each number a discount is
taken off, and what that leaves is dealt by the counts of both classes together. Expressions
whose class counts tell no more than the shared ones have no entry: for them both models
give the shared probability, and their ratio is 1.

A text's evidence is its log-likelihood under the toxic model less that under the ordinary
one, divided by its number of words. A logistic curve turns it into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwright.llm.storage import stored
from tagwright.llm.tokens import text_slices, texts_of

WORD = re.compile(r"[^\W\d_]+")
END = "\n"  # closes a whole word; no word holds it
DISCOUNT = 0.75
# Shortest stem, and how many different words have to begin with one.
STEM_CHARS, STEM_WORDS = 3, 4
# Expressions seen less often are left to the shared counts, and so are those whose class
# counts fit the shared ones (likelihood ratio statistic).
MIN_COUNT, MIN_RATIO = 5, 30.0
# Most labelled texts of each class that a model is learnt from, and most expressions in it.
LABELLED_TEXTS, EXPRESSIONS = 5_000, 200_000
# Longer words are cut: no stem needs more.
WORD_CHARS = 40


@dataclass
class ToxicityModel:
    """expressions: log ratio of the toxic to the ordinary probability; whole words end
    with END. slope and intercept: of the curve from the evidence per word to the score."""

    expressions: dict[str, float]
    slope: float = 1.0
    intercept: float = 0.0


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    return [w[:WORD_CHARS] for w in WORD.findall(text.lower())]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different (toxic, word, words around it) of each batch of (toxic, text) rows."""
    for batch in batches:
        for part in text_slices(batch):
            seen = set()
            for toxic, text in zip(part.column(0).to_pylist(), texts_of(part)):
                words = words_of(text)
                around = (xxhash.xxh64_intdigest(f"{a} {b}") >> 1 for a, b in zip(["", *words], [*words[1:], ""]))
                seen.update(zip(words, around, [toxic] * len(words)))
            columns = list(zip(*seen)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.bool_())],
                names=["word", "around", "toxic"],
            )


def labelled_sample(labelled: DataFrame, key: str, per_class: int = LABELLED_TEXTS) -> DataFrame:
    """(key, toxic) of at most `per_class` rows of each class, picked by a hash of the key."""
    rows = labelled.where("toxic is not null").select(key, F.col("toxic").cast("boolean").alias("toxic"))
    order = F.xxhash64(F.col(key).cast("string"))
    toxic, ordinary = (rows.where(c).orderBy(order, key).limit(per_class) for c in ("toxic", "not toxic"))
    return toxic.union(ordinary)


def _entries(counts: DataFrame, limit: int) -> DataFrame:
    """(expression, log_ratio) from (word, toxic, ordinary) counts of surroundings."""
    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    n_toxic, n_ordinary, toxic_types, ordinary_types = counts.agg(
        F.coalesce(F.sum(toxic), F.lit(0)), F.coalesce(F.sum(ordinary), F.lit(0)),
        F.count_if(toxic > 0), F.count_if(ordinary > 0),
    ).first()
    both = max(n_toxic + n_ordinary, 1)

    def probability(count: Column, total: int, kinds: int) -> Column:
        shared = (toxic + ordinary) / both
        return (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * shared) / max(total, 1)

    def part(count: Column, total: int) -> Column:
        expected = (toxic + ordinary) * (total / both)
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    ratio = F.log(probability(toxic, n_toxic, toxic_types) / probability(ordinary, n_ordinary, ordinary_types))
    tells = 2 * (part(toxic, n_toxic) + part(ordinary, n_ordinary))

    common = counts.where(toxic + ordinary >= MIN_COUNT)
    whole = common.withColumn("expression", F.concat("word", F.lit(END)))
    lengths = F.sequence(F.lit(STEM_CHARS), F.length("word") - 1)
    begun = counts.where(F.length("word") > STEM_CHARS).withColumn("n", F.explode(lengths))
    stems = (
        begun.groupBy(F.expr("substring(word, 1, n)").alias("expression"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("words"))
        .where((F.col("words") >= STEM_WORDS) & (toxic + ordinary >= MIN_COUNT))
    )
    columns = ["expression", ratio.alias("log_ratio"), tells.alias("tells")]
    telling = stored(
        whole.select(*columns).union(stems.select(*columns)).where(F.col("tells") >= MIN_RATIO)
        .orderBy(F.desc("tells"), "expression").limit(limit),
        "toxic-expressions",
    )
    # A common word that begins with such a stem keeps its own ratio.
    own = (
        whole.where(F.length("word") > STEM_CHARS).withColumn("n", F.explode(lengths))
        .select(*columns, F.expr("substring(word, 1, n)").alias("stem"))
        .join(telling.select(F.col("expression").alias("stem")), "stem", "left_semi")
        .select("expression", "log_ratio", "tells").distinct()
        .orderBy(F.desc("tells"), "expression").limit(limit)
    )
    return telling.union(own).select("expression", "log_ratio")


class Evidence(dict):
    """Log ratio of each word, remembered while the worker lives: that of the word itself,
    or else of the longest known stem it begins with."""

    LIMIT = 1_000_000

    def __init__(self, expressions: dict[str, float]):
        super().__init__()
        self.expressions = expressions

    def __missing__(self, word: str) -> float:
        if len(self) > self.LIMIT:
            self.clear()
        forms = [word + END, *(word[:n] for n in range(len(word) - 1, STEM_CHARS - 1, -1))]
        value = next((self.expressions[f] for f in forms if f in self.expressions), 0.0)
        self[word] = value
        return value

    def per_word(self, text: str) -> float:
        words = words_of(text)
        return sum(map(self.__getitem__, words)) / max(len(words), 1)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve by Newton's method, with a weak pull to 0
    that keeps them finite where the classes don't overlap."""
    scale = max(float(np.abs(evidence).max(initial=0.0)), 1e-9)
    x = np.stack([evidence / scale, np.ones_like(evidence)], 1)
    beta, pull = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - pull @ beta
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + pull, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def train(labelled: DataFrame, text_col: str = "text", toxic_share: float | None = None) -> ToxicityModel:
    """Learn from rows with a text and a boolean `toxic`; null labels are left out.

    The rows should be a bounded sample (see `labelled_sample`): one number per row comes to
    the driver to fit the curve. `toxic_share` is the share of toxic texts to expect, by
    default that of the rows. Without rows of both classes every text scores that share.
    """
    rows = labelled.where("toxic is not null").select("toxic", F.col(text_col).alias("text"))
    around = rows.mapInArrow(_surroundings, "word string, around long, toxic boolean").distinct()
    counts = stored(
        around.groupBy("word").agg(
            F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary")
        ),
        "toxic-words",
    )
    expressions = {r[0]: r[1] for r in _entries(counts, EXPRESSIONS).collect()}
    found = rows.mapInArrow(_evidence(expressions), "id boolean, evidence double").toPandas()
    toxic = found["id"].to_numpy(float)
    share = toxic.mean() if toxic_share is None and len(toxic) else toxic_share or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel({}, 0.0, float(np.log(share / (1 - share))))
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    return ToxicityModel(expressions, *_fit_curve(found["evidence"].to_numpy(float), toxic, weight))


def _evidence(expressions: dict[str, float]):
    """A function over batches of (id, text) rows that gives the evidence per word."""

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Evidence(expressions)
        for batch in batches:
            values = [known.per_word(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.float64())], names=["id", "evidence"]
            )

    return evidence


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of each text: 0 to 1, higher where it is more likely toxic.

    A null or empty text, or one without letters, has no evidence and scores what the
    curve gives for that. Rows are scored one by one, so repeated or null ids stay as they
    are. An empty table gives an empty result.
    """
    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_evidence(model.expressions), f"id {key}, evidence double")
    return found.select(
        F.col("id").alias(id_col),
        (1 / (1 + F.exp(-(F.lit(model.slope) * F.col("evidence") + F.lit(model.intercept))))).alias("score"),
    )


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out & F.col("toxic").isNotNull())
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    # The sample has at most two times LABELLED_TEXTS rows, so it is sent to the texts.
    sample = F.broadcast(stored(labelled_sample(labels, "doc_id"), "labelled"))
    model = train(docs.select("doc_id", "text").join(sample, "doc_id"), toxic_share=share)
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
