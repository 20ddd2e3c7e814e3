"""Jobs over a small survey made up here: a sheet without labels, answers that clean to the
same text, and an unreadable label cell."""

import datetime as dt

import pytest

from tagwright.plans import pipelines, table_jobs
from tagwright.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    folder, day = str(tmp_path_factory.mktemp("survey")), dt.datetime(2025, 5, 1)
    sheets = {
        1: [["Why?", "Pay"], *([f"Low pay{'!' * k}", "1"] for k in range(20)), ["unclear", "x"]],
        2: [["Why?"], ["first"], ["Plain answer"], ["Another one"]],
    }
    tables = {
        "survey_files": [(f, "s", f"{f}_Final.xlsx", day, 1, ["Answers"]) for f in sheets],
        "sheet_cells": [
            (f, 1, r, c, "s", v) for f, rows in sheets.items() for r, row in enumerate(rows, 1) for c, v in enumerate(row, 1)
        ],
        "stop_words": [("the",)], "synonyms": [("wage", "pay")], "noun_lemmas": [("answer",)],
        "lemma_exceptions": [("children", "child")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def test_splits_keep_rows_of_sheets_without_labels(spark, survey):
    for job in (table_jobs.split_by_source, table_jobs.split_disjoint, table_jobs.write_splits_by_source):
        rows = [r for r in job(spark, survey).collect() if r.file_id == 2]
        assert sorted((r.row_no, r.response, r.label, r.value) for r in rows) == [
            (2, "plain answer", None, None), (3, "another one", None, None),
        ]
        assert sorted(r.split for r in rows) == ["test", "train"]


def test_label_split_keeps_equal_documents_once(spark, survey, scratch):
    """Nineteen answers are left after the first is dropped. All clean to one text, so each
    side has one document."""
    report = pipelines.sort_responses_by_label_split(spark, survey, scratch).collect()
    assert [tuple(r) for r in report] == [("Pay", 1, 1.0, 1.0, 1.0, 1)]
    bad = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [tuple(r) for r in bad] == [(1, 21, "Pay", "x")]
    assert spark.read.parquet(f"{scratch}/blank_test").count() == 1
