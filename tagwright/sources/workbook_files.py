"""Real .xlsx uploads as cells, and tables as .xlsx files.

Reading: every upload is opened once to check it and to list its sheets. Its sheets are
then dealt over the tasks, so one upload with many sheets, or many uploads that arrived
together, keep all of them busy. An upload that can't be read is set aside with a reason and
gives no cells at all.

Writing: rows are numbered by a distributed sort and cut into parts of one sheet each.
Every part is one file, and its rows stream from the sort into the archive.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.operators.responses import number_in_order
from tagwright.sources import xlsx
from tagwright.sources.versioned_store import file_system
from tagwright.sources.workbooks import LOCK_FILE_PREFIX

CELLS = "sheet_no int, sheet_name string, row_no int, col_no int, cell_type string, value string"
MAX_SHEET_ROWS = 1_048_576
ROWS_PER_BATCH = 50_000


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, sheet_no, sheet_name, content, reason) for every sheet of each (id, content) row,
    or one row with the reason why there is none."""
    for batch in batches:
        for key, content in zip(batch.column(0), batch.column(1)):
            data = content.as_py() or b""
            try:
                rows = [(n, name, data, None) for n, name in enumerate(xlsx.sheet_names(data), 1)]
            except xlsx.UnreadableWorkbook as error:
                rows = [(None, None, None, str(error))]
            numbers, names, contents, reasons = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(key, len(rows)),
                    pa.array(numbers, pa.int32()),
                    pa.array(names, pa.string()),
                    pa.array(contents, pa.binary()),
                    pa.array(reasons, pa.string()),
                ],
                names=["id", "sheet_no", "sheet_name", "content", "reason"],
            )


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, sheet_names) of each (id, content) row; no names if it can't be read."""
    for batch in batches:
        names = []
        for content in batch.column(1):
            try:
                names.append(xlsx.sheet_names(content.as_py() or b""))
            except xlsx.UnreadableWorkbook:
                names.append([])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.string()))], names=["id", "sheet_names"])


def list_sheets(uploads: DataFrame, key: str = "workbook_id") -> DataFrame:
    """(key, sheet_names) of uploads, in workbook order; empty for those that can't be read."""
    kind = uploads.schema[key].dataType.simpleString()
    files = uploads.select(F.col(key).alias("id"), "content")
    return files.mapInArrow(_names, f"id {kind}, sheet_names array<string>").withColumnRenamed("id", key)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each (id, sheet_no, sheet_name, content, reason) row. A reason, found before or now,
    is passed on in a row of its own."""
    names = ["id", "reason", *(part.split()[0] for part in CELLS.split(", "))]
    types = [None, pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string()]

    def pack(key, rows):
        columns = list(zip(*rows))
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types[1:])]
        return pa.RecordBatch.from_arrays([pa.repeat(key, len(rows)), *arrays], names=names)

    for batch in batches:
        for key, number, title, content, reason in zip(*batch.columns):
            if reason.is_valid:
                yield pack(key, [(reason.as_py(), *[None] * 6)])
                continue
            data, sheet_no, name, rows = content.as_py(), number.as_py(), title.as_py(), []
            try:
                for row_no, col_no, kind, value in xlsx.cells(data, sheet_no):
                    rows.append((None, sheet_no, name, row_no, col_no, kind, value))
                    if len(rows) == ROWS_PER_BATCH:
                        yield pack(key, rows)
                        rows = []
            except (xlsx.UnreadableWorkbook, ValueError) as error:
                rows.append((str(error), *[None] * 6))
            if rows:
                yield pack(key, rows)


def read_uploads(uploads: DataFrame, store: str, key: str = "workbook_id") -> tuple[DataFrame, DataFrame]:
    """(cells, unreadable) of uploads with columns `key`, file_name and content.

    cells: key, sheet_no, sheet_name, row_no, col_no, cell_type, value. unreadable: key,
    reason. Both are written below the folder `store` and read back. Office lock files are
    no uploads and are left out.
    """
    spark = uploads.sparkSession
    kind = uploads.schema[key].dataType.simpleString()
    files = uploads.where(~F.col("file_name").startswith(LOCK_FILE_PREFIX)).select(
        F.col(key).alias("id"), "content"
    )
    listed = files.mapInArrow(_listed, f"id {kind}, sheet_no int, sheet_name string, content binary, reason string")
    found = listed.repartition("id", "sheet_no").mapInArrow(_cells, f"id {kind}, reason string, {CELLS}")
    found.write.mode("overwrite").parquet(f"{store}/read")
    found = spark.read.schema(found.schema).parquet(f"{store}/read")

    bad = found.where("reason is not null").groupBy("id").agg(F.min("reason").alias("reason"))
    bad.withColumnRenamed("id", key).write.mode("overwrite").parquet(f"{store}/unreadable")
    unreadable = spark.read.schema(f"{key} {kind}, reason string").parquet(f"{store}/unreadable")
    good = found.where("reason is null").drop("reason").withColumnRenamed("id", key)
    good.join(unreadable, key, "left_anti").write.mode("overwrite").parquet(f"{store}/cells")
    return spark.read.schema(f"{key} {kind}, {CELLS}").parquet(f"{store}/cells"), unreadable


def _written(header: list[str], folder: str, prefix: str):
    """A function that writes the (part, position, text, values) rows of each part, in
    order, as one workbook and gives (part, file, n_rows)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        files, base = file_system(folder)
        for part, members in groupby(rows, itemgetter(0)):
            # The header's row comes first and has no position.
            lines = (header if at is None else [text, *values] for _, at, text, values in members)
            name = f"{base}/{prefix}{part:05d}.xlsx"
            # Another attempt at this part may be writing too: the name is given when all is there.
            attempt = f"{base}/.{uuid.uuid4().hex}"
            with files.open_output_stream(attempt) as file:
                count = xlsx.write_workbook(file, lines)
            files.move(attempt, name)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "file": [name], "n_rows": [count - 1]})

    return write


def write_parts(rows: DataFrame, parts: DataFrame, header: list[str], folder: str, prefix: str = "part-") -> DataFrame:
    """Write (part, position, text, values) rows as one workbook for each of `parts`, a table
    of part numbers, in order of position. A part without rows is a header. Returns (part,
    file, n_rows). `folder` is a new folder on storage that all executors share."""
    spark = rows.sparkSession
    rows = rows.select(F.col("part").cast("long").alias("part"), "position", "text", "values")
    heads = parts.select(F.col("part").cast("long").alias("part")).select(
        "part", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("position", "text", "values"))
    )
    files, base = file_system(folder)
    files.create_dir(base)
    ordered = rows.union(heads).repartition("part").sortWithinPartitions("part", "position")
    written = ordered.mapInArrow(_written(header, folder, prefix), "part long, file string, n_rows long")
    written.write.parquet(f"{folder}/.files")
    return spark.read.schema(written.schema).parquet(f"{folder}/.files")


def write_table(
    table: DataFrame, header: list[str], folder: str, rows_per_sheet: int = MAX_SHEET_ROWS - 1
) -> DataFrame:
    """Write (text, values) rows in code-point order of the text as one-sheet workbooks in
    `folder`, a new folder on storage that all executors share: part-00001.xlsx and so on.

    Row 1 of every part is `header`. `values` is an array of numbers for the columns after
    the first; a null leaves its cell out. Texts are never cut, also where a spreadsheet
    program would show 32,767 characters only. A table without rows is one part with a
    header. Returns (part, file, n_rows).
    """
    spark = table.sparkSession
    text, values = table.columns
    numbered = number_in_order(table.select(F.col(text).alias("text"), F.col(values).alias("values")), ["text"])
    position = F.col("position") - 1
    parts = max(-(-numbered.count() // rows_per_sheet), 1)
    rows = numbered.select((F.floor(position / rows_per_sheet) + 1).alias("part"), "position", "text", "values")
    return write_parts(rows, spark.range(1, parts + 1).toDF("part"), header, folder)


def read_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """(part, sheet_no, row_no, col_no, cell_type, value) of the files of `write_table`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.xlsx").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    parts = files.select(name.alias("file_name"), F.regexp_extract(name, r"(\d+)", 1).cast("int").alias("part"), "content")
    found, unreadable = read_uploads(parts, store, "part")
    for row in unreadable.take(1):
        raise ValueError(f"part {row.part} in {folder} can't be read: {row.reason}")
    return found.drop("sheet_name")
