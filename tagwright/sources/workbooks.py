"""Coded survey workbooks, stored as one row per cell.

An upload is one workbook file (`survey_files`); its cells live in
`sheet_cells`. The response sheet of a workbook is its last sheet: row 1 holds
the question in column 1 and one label name per further column, and each later
row is one coded answer.

The scanner turns the cells of one sheet per upload into *sheet rows*: one row
per data row with the response text and an array of (label, cell) pairs in
column order. Keeping the labels of a data row together lets row-level rules
(skip, drop, quarantine, cleaning) run once per answer in a narrow stage; the
long (row, label) shape is produced by `explode` only at the end.

Shuffles: the cells of the chosen sheets are grouped once by (upload, row) and
once, partially aggregated, by upload for the sheet's header and extent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts read as empty: the default missing-value markers of the
# spreadsheet reader the coded workbooks were designed for.
NULL_MARKERS = [
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

LOCK_FILE_PREFIX = "~$"

SHEET_ROW_SCHEMA = (
    "file_id bigint, uploaded_at timestamp_ntz, row_no bigint, question string, "
    "response string, is_number boolean, "
    "cells array<struct<label:string,cell:string>>"
)


def read_cell(value: Column) -> Column:
    """A cell's text, or null when it is null or a null marker."""
    return F.when(value.isNull() | value.isin(NULL_MARKERS), F.lit(None)).otherwise(value)


def select_files(survey_files: DataFrame, pattern: str = "Final") -> DataFrame:
    """Current versions of uploads whose file name contains `pattern`.

    Uploads with the same (folder, file_name) are versions of one file; the
    current one has the latest uploaded_at, then the larger file_id. Office
    lock files ('~$' names) are skipped. The version pick is a grouped max, so
    it aggregates partially before its shuffle.
    Returns (file_id, folder, file_name, uploaded_at, n_sheets).
    """
    named = survey_files.where(
        F.col("file_name").contains(pattern) & ~F.col("file_name").startswith(LOCK_FILE_PREFIX)
    )
    latest = named.groupBy("folder", "file_name").agg(
        F.max(
            F.struct(
                "uploaded_at",
                "file_id",
                F.size("sheet_names").cast("int").alias("n_sheets"),
            )
        ).alias("v")
    )
    return latest.select(
        F.col("v.file_id").alias("file_id"),
        "folder",
        "file_name",
        F.col("v.uploaded_at").alias("uploaded_at"),
        F.col("v.n_sheets").alias("n_sheets"),
    )


def _column_names(header: Column, max_col: Column) -> Column:
    """Names of columns 1..max_col from a map col_no -> header text.

    A missing, empty or null-marker header is 'Unnamed: <col_no - 1>'; the
    k-th repeat of a name gets '.k'.
    """
    cols = F.when(max_col >= 1, F.sequence(F.lit(1), max_col)).otherwise(
        F.array().cast("array<int>")
    )

    def raw(c):
        text = F.element_at(header, c)
        return F.when(
            text.isNull() | (text == "") | text.isin(NULL_MARKERS),
            F.concat(F.lit("Unnamed: "), (c - 1).cast("string")),
        ).otherwise(text)

    raw_names = F.transform(cols, raw)
    return F.transform(
        raw_names,
        lambda name, i: F.struct(
            (i + 1).alias("col_no"),
            F.when(
                F.size(F.filter(F.slice(raw_names, 1, i), lambda y: y == name)) == 0, name
            )
            .otherwise(
                F.concat(
                    name,
                    F.lit("."),
                    F.size(F.filter(F.slice(raw_names, 1, i), lambda y: y == name)).cast(
                        "string"
                    ),
                )
            )
            .alias("name"),
        ),
    )


def sheet_layout(files: DataFrame, sheet_cells: DataFrame, sheet: str = "last") -> DataFrame:
    """One row per selected upload with its chosen sheet's shape and names.

    Returns (file_id, uploaded_at, sheet_no, max_row, question, labels) where
    labels is array<struct<col_no, name>> for columns 2 and on, in column order.
    Uploads without sheets are left out.
    """
    target = files.where(F.col("n_sheets") >= 1).select(
        "file_id",
        "uploaded_at",
        (F.col("n_sheets") if sheet == "last" else F.lit(1)).cast("int").alias("sheet_no"),
    )
    cells = sheet_cells.join(target.select("file_id", "sheet_no"), ["file_id", "sheet_no"])
    extent = cells.groupBy("file_id").agg(
        F.max("row_no").alias("max_row"),
        F.max("col_no").alias("max_col"),
        F.map_from_entries(
            F.collect_set(F.when(F.col("row_no") == 1, F.struct("col_no", "value")))
        ).alias("header"),
    )
    names = _column_names(F.col("header"), F.col("max_col"))
    return target.join(extent, "file_id", "left").select(
        "file_id",
        "uploaded_at",
        "sheet_no",
        F.coalesce("max_row", F.lit(0)).alias("max_row"),
        read_cell(F.element_at("header", 1)).alias("question"),
        F.coalesce(F.slice(names, 2, F.greatest(F.size(names) - 1, F.lit(0))), F.array().cast(
            "array<struct<col_no:int,name:string>>"
        )).alias("labels"),
    )


def sheet_rows(files: DataFrame, sheet_cells: DataFrame, sheet: str = "last") -> DataFrame:
    """Scan the chosen sheet of every upload in `files` into sheet rows.

    `files` is select_files' output. `sheet` is 'last' (the response sheet) or
    'first'. Data rows run from spreadsheet row 2 to the sheet's last row with
    any cell, blank rows included; row_no = spreadsheet row - 1. Returns
    SHEET_ROW_SCHEMA: response is null when its cell is absent, null-valued or
    a null marker; is_number marks numeric response cells; cells holds every
    label column's raw text in column order (null when empty).
    """
    layout = sheet_layout(files, sheet_cells, sheet)
    chosen = sheet_cells.join(
        layout.select("file_id", "sheet_no"), ["file_id", "sheet_no"]
    ).where(F.col("row_no") >= 2)
    # collect_set drops exact copies of a cell, so map keys stay unique.
    by_row = chosen.groupBy("file_id", "row_no").agg(
        F.map_from_entries(
            F.collect_set(F.struct("col_no", F.struct("cell_type", "value")))
        ).alias("row_cells")
    )
    rows = layout.select(
        "file_id",
        "uploaded_at",
        "question",
        "labels",
        F.explode(
            F.when(F.col("max_row") >= 2, F.sequence(F.lit(2), "max_row")).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("row_no"),
    )
    joined = rows.join(by_row, ["file_id", "row_no"], "left")
    first = F.element_at("row_cells", 1)
    return joined.select(
        "file_id",
        "uploaded_at",
        (F.col("row_no") - 1).cast("bigint").alias("row_no"),
        "question",
        read_cell(first["value"]).alias("response"),
        F.coalesce(first["cell_type"] == "n", F.lit(False)).alias("is_number"),
        F.transform(
            "labels",
            lambda lab: F.struct(
                lab["name"].alias("label"),
                read_cell(F.element_at("row_cells", lab["col_no"])["value"]).alias("cell"),
            ),
        ).alias("cells"),
    )


def long_cells(rows: DataFrame) -> DataFrame:
    """Sheet rows as one row per data row and label (file_id, row_no, question,
    response, label, cell); a sheet without labels gives label and cell null."""
    return rows.select(
        "file_id",
        "row_no",
        "question",
        "response",
        F.explode_outer("cells").alias("c"),
    ).select(
        "file_id",
        "row_no",
        "question",
        "response",
        F.col("c.label").alias("label"),
        F.col("c.cell").alias("cell"),
    )


def label_names(layout: DataFrame) -> DataFrame:
    """(file_id, question, labels array<string>) of each scanned upload."""
    return layout.select(
        "file_id", "question", F.transform("labels", lambda x: x["name"]).alias("labels")
    )
