"""Readers for the input tables, each with a declared schema.

A declared schema keeps a scan from inferring types file by file and lets
Spark prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "survey_files": (
        "file_id bigint, folder string, file_name string, uploaded_at timestamp_ntz, "
        "size_bytes bigint, sheet_names array<string>"
    ),
    "sheet_cells": (
        "file_id bigint, sheet_no int, row_no int, col_no int, cell_type string, value string"
    ),
    "workbook_files": (
        "workbook_id bigint, folder string, file_name string, uploaded_at timestamp_ntz, content binary"
    ),
    "submissions": (
        "submission_id bigint, survey_code string, question_no int, respondent string, "
        "answer string, channel string, submitted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "surveys": (
        "survey_code string, title string, question string, codebook array<string>, "
        "opened_at timestamp_ntz, closes_at timestamp_ntz"
    ),
    "stop_words": "word string",
    "synonyms": "word string, replacement string",
    "noun_lemmas": "lemma string",
    "lemma_exceptions": "form string, lemma string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of `tables_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
