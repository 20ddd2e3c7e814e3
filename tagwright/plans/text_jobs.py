"""Cleaning steps over new answers, one job per step.

Each job reads distinct submissions with an answer and applies the cleaning
chain up to its step, so every step can be checked on real answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwright.functions import text as T
from tagwright.plans.common import Inputs


def _answers(spark: SparkSession, tables_dir: str):
    inputs = Inputs(spark, tables_dir)
    return inputs, inputs.submissions().select("submission_id", "answer")


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, subs = _answers(spark, tables_dir)
    return subs.select("submission_id", T.lowercase("answer").alias("text"))


def strip_special_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, subs = _answers(spark, tables_dir)
    return subs.select(
        "submission_id", T.strip_special_chars(T.lowercase("answer")).alias("text")
    )


def _tokens(text):
    return T.tokenize(T.strip_special_chars(T.lowercase(text)))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, subs = _answers(spark, tables_dir)
    return subs.select("submission_id", _tokens("answer").alias("tokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, subs = _answers(spark, tables_dir)
    lists = inputs.word_lists
    return subs.select(
        "submission_id", T.remove_stop_words(_tokens("answer"), lists.stop_words).alias("tokens")
    )


def _synonym_tokens(inputs, text):
    lists = inputs.word_lists
    return T.map_tokens(T.remove_stop_words(_tokens(text), lists.stop_words), lists.synonyms)


def map_synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, subs = _answers(spark, tables_dir)
    return subs.select("submission_id", _synonym_tokens(inputs, "answer").alias("tokens"))


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, subs = _answers(spark, tables_dir)
    lemmas = T.map_tokens(_synonym_tokens(inputs, "answer"), inputs.word_lists.lemmas)
    return subs.select("submission_id", lemmas.alias("tokens"))


def rejoin_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, subs = _answers(spark, tables_dir)
    lemmas = T.map_tokens(_synonym_tokens(inputs, "answer"), inputs.word_lists.lemmas)
    return subs.select("submission_id", T.rejoin_tokens(lemmas).alias("text"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, subs = _answers(spark, tables_dir)
    return subs.select("submission_id", T.clean_text("answer", inputs.word_lists).alias("text"))


def cleaned_submissions(inputs: Inputs) -> DataFrame:
    """(submission_id, survey_code, submitted_at, text) of distinct answers."""
    return inputs.submissions().select(
        "submission_id",
        "survey_code",
        "submitted_at",
        T.clean_text("answer", inputs.word_lists).alias("text"),
    )


__all__ = [
    "clean_text",
    "cleaned_submissions",
    "lemmatize",
    "lowercase",
    "map_synonyms",
    "rejoin_tokens",
    "remove_stop_words",
    "strip_special_chars",
    "tokenize",
]
