"""Tables handed back to coders as .xlsx files."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.config import scratch_folder
from tagwright.functions.text import WordLists, clean_text
from tagwright.operators import bayes
from tagwright.operators import responses as R
from tagwright.plans.common import Inputs
from tagwright.plans.model_jobs import HeldOut
from tagwright.plans.pipelines import SubmissionLabeller
from tagwright.sources import workbooks as wb
from tagwright.sources.versioned_store import Table, VersionedStore
from tagwright.sources.workbook_files import MAX_SHEET_ROWS, list_sheets, read_folder, read_uploads, write_parts, write_table

# Which files are the current ones of each workbook.
FILES = {"files": Table("workbook string, folder string, part bigint, file string, n_rows bigint", ["workbook"])}


def export_workbooks(
    tables: dict[str, tuple[DataFrame, list[str]]], output_dir: str, rows_per_sheet: int = MAX_SHEET_ROWS - 1
) -> DataFrame:
    """Write (response, values) tables with their label names as one-sheet workbooks.

    The files of one run lie in a folder of their own below `output_dir`, one sub-folder per
    table. The table `files` there lists the current ones and is swapped when all are
    written, so a rerun replaces earlier files at once. Returns that table. The tables are
    written at the same time, as a sheet of a million rows keeps one task busy for long.
    """
    run = uuid.uuid4().hex

    def one(name: str) -> DataFrame:
        table, labels = tables[name]
        folder = f"{output_dir.rstrip('/')}/{run}/{name}"
        files = write_table(table.select("response", "values"), ["response", *labels], folder, rows_per_sheet)
        return files.select(F.lit(name).alias("workbook"), F.lit(folder).alias("folder"), "part", "file", "n_rows")

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        listed = reduce(DataFrame.union, pool.map(one, tables))
    store = VersionedStore(listed.sparkSession, f"{output_dir.rstrip('/')}/files", FILES, buckets=1)
    store.replace({"files": (listed, listed.union(store.read("files")))})
    return store.read("files")


def write_workbooks(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the consolidated responses, the same sheet with its labels erased, and the
    predictions for the test responses as workbooks; return the cells of the written files."""
    held = HeldOut(spark, tables_dir)
    labels = R.label_set(held.inputs.reused)
    responses = R.consolidate(held.inputs.reused, labels).checkpoint()
    experiment = held.experiment()
    predictions = bayes.predict_lists(experiment.naive_bayes_model, experiment.test)
    tables = {
        "responses": (responses, labels),
        "blank": (responses.withColumn("values", F.transform("values", lambda v: F.lit(None).cast("bigint"))), labels),
        "predictions": (predictions.withColumnRenamed("predicted", "values"), held.train_labels),
    }
    files = export_workbooks(tables, output_dir or scratch_folder(spark, "workbooks"))

    def cells(row) -> DataFrame:
        found = read_folder(spark, row.folder, scratch_folder(spark, "workbooks_read"))
        return found.select(F.lit(row.workbook).alias("workbook"), "*")

    folders = files.select("workbook", "folder").distinct().collect()
    with ThreadPoolExecutor(max_workers=len(folders)) as pool:
        return reduce(DataFrame.union, pool.map(cells, folders))


def label_uploads(
    uploads: DataFrame, model: bayes.NaiveBayesModel, lists: WordLists, output_dir: str, pattern: str = "Final"
) -> DataFrame:
    """Label the answers of raw .xlsx uploads and hand each upload back as a filled workbook.

    uploads: (workbook_id, folder, file_name, uploaded_at, content). The current version of
    each file whose name holds `pattern` is read; one that can't be read is listed with a
    reason in `output_dir`/read/unreadable. Returns (workbook_id, row_no, label, response,
    coded, predicted): one row per answer and label of the model, with the coder's own mark
    where the upload has a readable one. The filled workbooks, one row per answer, lie in
    `output_dir`/filled.
    """
    named = uploads.withColumnRenamed("workbook_id", "file_id")
    sheets = list_sheets(named, "file_id").checkpoint()
    files = wb.select_files(named.drop("content").join(sheets, "file_id"), pattern).checkpoint()
    cells, _ = read_uploads(named.join(files.select("file_id"), "file_id", "left_semi"), f"{output_dir}/read", "file_id")
    rows = R.drop_null_responses(R.skip_leading_rows(wb.sheet_rows(files, cells))).checkpoint()

    marks = F.transform("cells", lambda c: F.struct(c["label"].alias("label"), R.parse_label_value(c["cell"]).alias("value")))
    answers = rows.select(
        F.struct("file_id", "row_no", "response", marks.alias("marks")).alias("response"),
        clean_text("response", lists).alias("text"),
    )
    labelled = bayes.predict_lists(model, answers, "text").select("response.*", "predicted").checkpoint()
    labels = bayes.label_names(model)
    filled = labelled.select(
        F.col("file_id").alias("part"), F.col("row_no").alias("position"),
        F.col("response").alias("text"), F.col("predicted").alias("values"),
    )
    parts = files.where("n_sheets > 0").select(F.col("file_id").alias("part"))
    write_parts(filled, parts, ["response", *labels], f"{output_dir}/filled", "upload-")

    names = F.array(*map(F.lit, labels)).cast("array<string>")
    each = F.explode(F.arrays_zip(names.alias("label"), "predicted")).alias("p")
    own = F.get(F.filter("marks", lambda m: m["label"] == F.col("label")), F.lit(0))["value"]
    return labelled.select("file_id", "row_no", "response", "marks", each).select("*", "p.label").select(
        F.col("file_id").alias("workbook_id"), "row_no", "label", "response", own.alias("coded"), "p.predicted"
    )


def label_workbook_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Label newly uploaded .xlsx surveys with a model of all coded workbooks."""
    inputs = Inputs(spark, tables_dir)
    model = SubmissionLabeller(inputs).model
    target = output_dir or scratch_folder(spark, "labelled_uploads")
    return label_uploads(inputs.table("workbook_files"), model, inputs.word_lists, target)
