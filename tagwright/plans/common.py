"""Shared inputs of the jobs: tables of one folder and the frames derived from them."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.config import tune_session
from tagwright.functions.text import WordLists
from tagwright.operators import responses as R
from tagwright.sources import workbooks as wb
from tagwright.sources.tables import read_table

# Uploads before this instant train the models of the held-out evaluation.
DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)


class Inputs:
    """Lazily built frames over the tables in `tables_dir`.

    Derived frames are plain DataFrames (nothing is collected) except the word
    lists and label names, whose sizes are checked before they reach the driver.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, pattern: str = "Final"):
        self.spark = tune_session(spark)
        self.dir = tables_dir
        self.pattern = pattern

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @cached_property
    def word_lists(self) -> WordLists:
        return WordLists.from_tables(
            self.table("stop_words"),
            self.table("synonyms"),
            self.table("noun_lemmas"),
            self.table("lemma_exceptions"),
        )

    @cached_property
    def files(self) -> DataFrame:
        return wb.select_files(self.table("survey_files"), self.pattern)

    def sheet_rows(self, sheet: str = "last") -> DataFrame:
        return wb.sheet_rows(self.files, self.table("sheet_cells"), sheet)

    def layout(self, sheet: str = "last") -> DataFrame:
        return wb.sheet_layout(self.files, self.table("sheet_cells"), sheet)

    def checked_rows(self, skip_rows: int = 1) -> DataFrame:
        """Sheet rows after skipping leading rows and dropping null responses."""
        return R.drop_null_responses(R.skip_leading_rows(self.sheet_rows(), skip_rows))

    @cached_property
    def coded(self) -> DataFrame:
        """Coded rows with raw response text (ingest)."""
        return R.coded_rows(self.checked_rows())

    @cached_property
    def prepared(self) -> DataFrame:
        """Coded rows with cleaned response text."""
        return R.clean_responses(self.coded, self.word_lists)

    @cached_property
    def reused(self) -> DataFrame:
        """The prepared rows written once to the checkpoint folder, for jobs that
        read them several times (each read would otherwise rescan the cells)."""
        return self.prepared.checkpoint()

    @cached_property
    def labels(self) -> list[str]:
        return R.label_set(self.coded)

    def side(self, train: bool, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
        cond = F.col("uploaded_at") < F.lit(cutoff)
        return self.reused.where(cond if train else ~cond)

    def consolidated_side(self, train: bool, cutoff: dt.datetime = DEFAULT_CUTOFF):
        """(wide consolidated table, its labels) of uploads before / from cutoff."""
        rows = self.side(train, cutoff)
        labels = R.label_set(rows)
        return R.consolidate(rows, labels), labels

    def submissions(self) -> DataFrame:
        """Distinct submissions with an answer.

        A re-delivery repeats its original row exactly, so a distinct over the
        columns the jobs use drops it. That is a hash aggregation with map-side
        combining, cheaper than keeping the first row per id, which sorts.
        """
        subs = self.table("submissions").where(F.col("answer").isNotNull())
        return subs.select("submission_id", "survey_code", "answer", "submitted_at").distinct()
