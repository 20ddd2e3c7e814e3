"""TF-IDF features over consolidated responses.

Terms are runs of two or more letters, digits or '_' after lower-casing. The
vocabulary is the k terms with the highest total count in training, ties to
the smaller term; it is indexed in code-point order. Weights are
count * (ln((1 + n) / (1 + df)) + 1), scaled to unit length per response.

Tables are long and sparse: (response, term, count) and (response, term,
weight). The vocabulary and IDF tables have at most k rows, a proven bound,
so they are broadcast into the joins that use them. `vectorize` gives the same
weights as MLlib sparse vectors, computed inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwright.functions.text import terms

VOCABULARY_SIZE = 5000


def term_counts(responses: DataFrame, text: str = "response") -> DataFrame:
    """(response, term, count) for each distinct response and term in it.

    `response` keys the rows; the terms come from column `text`, which is the
    response itself unless the caller keys documents by something else.
    """
    return (
        responses.select("response", F.explode(terms(text)).alias("term"))
        .groupBy("response", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_vocabulary(counts: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(term, term_index, total): the k terms with the largest total count.

    The cut is a distributed top-k (each task keeps k rows); only the k
    chosen rows are numbered, in one small window.
    """
    totals = counts.groupBy("term").agg(F.sum("count").cast("bigint").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(k)
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        "total",
    )


def idf_weights(counts: DataFrame, vocabulary: DataFrame, n: int) -> DataFrame:
    """(term, df, idf) for the vocabulary; n counts responses without terms too."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (
        df.join(F.broadcast(vocabulary.select("term")), "term")
        .select(
            "term",
            "df",
            (F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"),
        )
    )


def tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """(response, term, weight): unit-length TF-IDF over vocabulary terms.

    Terms outside the vocabulary are ignored; a response with none gives no
    rows (a zero vector).
    """
    raw = counts.join(F.broadcast(idf.select("term", "idf")), "term").select(
        "response", "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("response")))
    return raw.select("response", "term", (F.col("raw") / norm).alias("weight"))


class Vectorizer:
    """A fitted vocabulary and IDF as MLlib stages.

    The vocabulary and IDF vector are collected from tables of at most k rows.
    """

    def __init__(self, vocabulary: DataFrame, idf: DataFrame):
        rows = (
            vocabulary.join(idf, "term").select("term", "term_index", "idf").collect()
        )
        rows.sort(key=lambda r: r.term_index)
        self.terms = [r.term for r in rows]
        self.idf = [float(r.idf) for r in rows]

    @property
    def size(self) -> int:
        return len(self.terms)

    def transform(
        self, responses: DataFrame, text: str = "response", output: str = "features"
    ) -> DataFrame:
        """Add a sparse unit-length TF-IDF vector column for column `text`."""
        counted = CountVectorizerModel.from_vocabulary(
            self.terms or ["\u0000"], inputCol="_terms", outputCol="_tf"
        ).transform(responses.withColumn("_terms", terms(text)))
        scaled = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [0.0]), inputCol="_tf", outputCol="_tfidf"
        ).transform(counted)
        normed = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output).transform(scaled)
        return normed.drop("_terms", "_tf", "_tfidf")
