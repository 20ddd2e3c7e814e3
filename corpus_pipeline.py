"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes the documents its predecessor kept. All but the last return the
columns of `documents`; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.identifiers import mask_identifiers
from tagwright.llm.lines import without_repeated_lines
from tagwright.llm.near_duplicates import near_duplicate_groups
from tagwright.llm.packing import pack_documents
from tagwright.llm.quality import quality_verdicts
from tagwright.llm.storage import shared_folder, written


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or don't read like their language."""
    return quality_verdicts(docs).where("quality.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one occurrence of lines that recur across documents."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near copies. Documents without an id stay."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(
        docs.columns
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put labels in place of personal identifiers."""
    return mask_identifiers(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line repeats", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`. Each result is written to shared storage and
    read again by the next stage, so a lost executor costs one stage at most."""
    path = shared_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, tables_dir), f"{path}/{number}")
    return docs
