"""The two-survey fixture: cells of small invented workbooks, read end to end."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagwright.operators import responses as R
from tagwright.sources import workbooks as wb

T0 = dt.datetime(2025, 3, 1)


def _cells(file_id, sheet_no, grid):
    """grid: list of rows, each a list of (value, cell_type) or None."""
    out = []
    for r, row in enumerate(grid, start=1):
        for c, cell in enumerate(row, start=1):
            if cell is not None:
                value, kind = cell if isinstance(cell, tuple) else (cell, "s")
                out.append((file_id, sheet_no, r, c, kind, value))
    return out


@pytest.fixture(scope="module")
def two_surveys(spark):
    files = spark.createDataFrame(
        [
            (1, "s", "q1_Final.xlsx", T0, 100, ["Summary", "Responses"]),
            (2, "s", "q2_Final.xlsx", T0, 100, ["Sheet1"]),
            (3, "s", "q3_final.xlsx", T0, 100, ["Sheet1"]),
            (4, "s", "~$q1_Final.xlsx", T0, 165, []),
        ],
        "file_id bigint, folder string, file_name string, uploaded_at timestamp_ntz, size_bytes bigint, sheet_names array<string>",
    )
    q1 = [
        ["What should we improve?", "Pay", "Staff"],
        ["skipped", ("1", "n"), None],
        ["The salaries are LOW!", ("1", "n"), None],
        ["salaries... low", ("1", "n"), None],
        [None, ("1", "n"), ("1", "n")],
        ["Managers don't listen", None, ("1", "n")],
        ["N/A", None, None],
        ["It is.", ("0", "n"), ("0", "n")],
        ["Low salaries, rude managers", ("1", "n"), ("1", "n")],
        [("42", "n"), None, None],
    ]
    q2 = [
        ["Any other comments?", "Staff", "Hours"],
        ["skipped", ("1", "n"), ("1", "n")],
        ["managers don't listen!", ("1", "n"), None],
        ["Long shifts", None, ("1", "n")],
        ["Café work-life", None, ("1", "n")],
    ]
    cells = (
        _cells(1, 1, [["Total", ("12", "n")]])
        + _cells(1, 2, q1)
        + _cells(2, 1, q2)
        + _cells(3, 1, [["Other?", "Pay"], ["text", ("1", "n")]])
    )
    cells_df = spark.createDataFrame(
        cells, "file_id bigint, sheet_no int, row_no int, col_no int, cell_type string, value string"
    )
    return files, cells_df


def test_selection_skips_lower_case_and_lock_files(two_surveys):
    files, _ = two_surveys
    assert sorted(r.file_id for r in wb.select_files(files).collect()) == [1, 2]


def test_two_surveys_consolidate(two_surveys, fixture_lists):
    files, cells = two_surveys
    rows = wb.sheet_rows(wb.select_files(files), cells)
    coded = R.coded_rows(R.drop_null_responses(R.skip_leading_rows(rows, 1)))
    prepared = R.clean_responses(coded, fixture_lists)
    labels = R.label_set(prepared)
    assert labels == ["Hours", "Pay", "Staff"]
    wide = R.consolidate(prepared.where(F.col("response") != ""), labels)
    got = sorted((r.response, tuple(r["values"])) for r in wide.collect())
    assert got == [
        ("42", (0, 0, 0)),
        ("café worklife", (1, 0, 0)),
        ("long shift", (1, 0, 0)),
        ("low salary rude manager", (0, 1, 1)),
        ("manager dont listen", (0, 0, 2)),
        ("salary low", (0, 2, 0)),
    ]


def test_scan_keeps_blank_rows_and_numbers(two_surveys):
    files, cells = two_surveys
    rows = wb.sheet_rows(wb.select_files(files), cells).where("file_id = 1").collect()
    assert [r.row_no for r in sorted(rows, key=lambda r: r.row_no)] == list(range(1, 10))
    by_row = {r.row_no: r for r in rows}
    assert by_row[4].response is None and by_row[6].response is None
    assert by_row[9].response == "42" and by_row[9].is_number
    assert [c.label for c in by_row[1].cells] == ["Pay", "Staff"]


def test_header_names(spark):
    files = spark.createDataFrame(
        [(9, "s", "x_Final.xlsx", T0, 1, ["S"])],
        "file_id bigint, folder string, file_name string, uploaded_at timestamp_ntz, size_bytes bigint, sheet_names array<string>",
    )
    cells = spark.createDataFrame(
        _cells(9, 1, [["Q", "Pay", None, "Pay", "N/A", "Pay"], ["a", ("1", "n"), None, None, None, ("x", "s")]]),
        "file_id bigint, sheet_no int, row_no int, col_no int, cell_type string, value string",
    )
    layout = wb.sheet_layout(wb.select_files(files), cells).first()
    assert [x.name for x in layout.labels] == ["Pay", "Unnamed: 2", "Pay.1", "Unnamed: 4", "Pay.2"]
    rows = wb.sheet_rows(wb.select_files(files), cells)
    bad = R.quarantined_cells(rows).collect()
    assert [(b.label, b.cell) for b in bad] == [("Pay.2", "x")]
    assert R.coded_rows(rows).count() == 0


def test_label_values(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "1.0", " 1", "2", "x", "1.5", "0", None]], "c string")
    got = [r.v for r in df.select(R.parse_label_value(F.col("c")).alias("v")).collect()]
    assert got == [1, 1, 1, 2, None, None, 0, None]


def test_label_cell_with_a_line_feed_is_not_a_number(spark):
    df = spark.createDataFrame([("1\n",), ("1",)], "c string")
    assert [r.v for r in df.select(R.parse_label_value(F.col("c")).alias("v")).collect()] == [None, 1]


def test_rows_of_a_sheet_without_labels_stay(spark):
    coded = spark.createDataFrame(
        [(1, 2, "good", []), (2, 2, "fine", [("Pay", 1)])],
        "file_id long, row_no int, response string, marks array<struct<label:string,value:long>>",
    )
    found = {tuple(r) for r in R.long_marks(coded).collect()}
    assert found == {(1, 2, "good", None, None), (2, 2, "fine", "Pay", 1)}
