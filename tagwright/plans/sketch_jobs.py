"""Approximate statistics over cleaned new answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.functions.text import clean_text, split_on_spaces, terms
from tagwright.operators import sketches
from tagwright.plans.common import Inputs
from tagwright.plans.text_jobs import cleaned_submissions


def approx_vocabulary(spark: SparkSession, tables_dir: str, k: int = 1000, eps: float = 0.0005) -> DataFrame:
    """About the k most frequent words of cleaned answers, count error <= eps * N."""
    answers = cleaned_submissions(Inputs(spark, tables_dir))
    words = answers.select(split_on_spaces("text").alias("words"))
    return sketches.top_words(words, "words", k, eps)


def approx_distinct_answers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty cleaned answers per survey.

    Copies of an answer are the same text, so no de-duplication pass is needed.
    """
    inputs = Inputs(spark, tables_dir)
    subs = inputs.table("submissions").where(F.col("answer").isNotNull())
    texts = subs.select("survey_code", clean_text("answer", inputs.word_lists).alias("text"))
    return (
        texts.where(F.col("text") != "")
        .groupBy("survey_code")
        .agg(F.approx_count_distinct("text", rsd).cast("double").alias("estimate"))
    )


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-bound estimates of how many answers contain each common term."""
    answers = cleaned_submissions(Inputs(spark, tables_dir))
    docs = answers.select(F.array_distinct(terms("text")).alias("terms")).checkpoint()
    sizes = docs.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("items")).collect()[0]
    return sketches.frequent_terms(docs, "terms", int(sizes.n), int(sizes["items"]))
