"""Response tables: validation, cleaning, union and consolidation.

Shapes used here:

* sheet rows (see `tagwright.sources.workbooks`): one row per data row with
  its raw label cells.
* coded rows: one row per data row with `marks`, an array of
  (label, value) in the upload's column order, value a whole number or null.
* wide tables: one row per data row or response with `values`, an array of
  label values aligned to a label list held on the driver. The label list is
  the union schema of the surveys; it is small (a few names per codebook) and
  its size is checked before it is collected.
* long tables: one row per (row or response, label) - the form every query
  returns, produced by a narrow explode at the end.

Working per row until the end keeps cleaning and validation to one pass per
answer, and consolidation to one grouped aggregation keyed by the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwright.functions.text import WordLists, clean_text

MAX_LABELS = 10_000

LONG_COLUMNS = ["file_id", "row_no", "response", "label", "value"]


def parse_label_value(cell: Column) -> Column:
    """A label cell as a whole number: trimmed of spaces, decimal digits with an
    optional all-zero fraction ('1', '1.0', ' 1', '2'); anything else is null."""
    digits = F.regexp_extract(F.trim(cell), r"^([+-]?[0-9]+)(\.0*)?\z", 1)
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def _is_bad(cell: Column) -> Column:
    return cell.isNotNull() & parse_label_value(cell).isNull()


def skip_leading_rows(rows: DataFrame, skip_rows: int = 1) -> DataFrame:
    """Drop data rows numbered 1..skip_rows of every upload."""
    return rows.where(F.col("row_no") > F.lit(skip_rows)) if skip_rows else rows


def drop_null_responses(rows: DataFrame) -> DataFrame:
    """Keep data rows whose response is present (blank-looking text stays)."""
    return rows.where(F.col("response").isNotNull())


def coded_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows whose label cells all read as whole numbers, with `marks`.

    Rows holding any unreadable label cell are left out whole; see
    `quarantined_cells` for where they go.
    """
    ok = rows.where(~F.exists("cells", lambda c: _is_bad(c["cell"])))
    return ok.select(
        "file_id",
        "uploaded_at",
        "row_no",
        "response",
        "is_number",
        F.transform(
            "cells",
            lambda c: F.struct(
                c["label"].alias("label"), parse_label_value(c["cell"]).alias("value")
            ),
        ).alias("marks"),
    )


def quarantined_cells(rows: DataFrame) -> DataFrame:
    """(file_id, row_no, label, cell) for every unreadable label cell."""
    bad = rows.where(F.exists("cells", lambda c: _is_bad(c["cell"])))
    return (
        bad.select("file_id", "row_no", F.explode("cells").alias("c"))
        .where(_is_bad(F.col("c.cell")))
        .select("file_id", "row_no", F.col("c.label").alias("label"), F.col("c.cell").alias("cell"))
    )


def clean_responses(coded: DataFrame, lists: WordLists) -> DataFrame:
    """Replace each response by its cleaned text (no merging, no dropping)."""
    return coded.withColumn("response", clean_text("response", lists))


def long_marks(coded: DataFrame) -> DataFrame:
    """Coded rows as (file_id, row_no, response, label, value). A row of a sheet without
    label columns stays, with a null label and value."""
    return coded.select("file_id", "row_no", "response", F.explode_outer("marks").alias("m")).select(
        "file_id", "row_no", "response", F.col("m.label").alias("label"), F.col("m.value").alias("value")
    )


def label_set(coded: DataFrame, limit: int = MAX_LABELS) -> list[str]:
    """Distinct label names of coded rows, sorted by code point."""
    names = (
        coded.select(F.explode(F.transform("marks", lambda m: m["label"])).alias("label"))
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(names) > limit:
        raise ValueError(f"more than {limit} distinct label names")
    return sorted(r.label for r in names)


def _labels_literal(labels: list[str]) -> Column:
    return F.array(*[F.lit(x) for x in labels]).cast("array<string>")


def with_values(coded: DataFrame, labels: list[str]) -> DataFrame:
    """Add `values`: this row's value for each name in `labels` (null if its
    upload has no such label or the cell was empty)."""
    lookup = F.map_from_entries("marks")
    return coded.withColumn(
        "values",
        F.transform(_labels_literal(labels), lambda name: F.try_element_at(lookup, name)),
    )


def explode_values(wide: DataFrame, labels: list[str], keys: list[str]) -> DataFrame:
    """A wide table as one row per key and label, in label order."""
    names = _labels_literal(labels)
    return wide.select(
        *keys,
        F.explode(
            F.transform(
                "values",
                lambda v, i: F.struct(
                    F.element_at(names, i + 1).alias("label"), v.alias("value")
                ),
            )
        ).alias("lv"),
    ).select(*keys, F.col("lv.label").alias("label"), F.col("lv.value").alias("value"))


def union_surveys(coded: DataFrame, labels: list[str]) -> DataFrame:
    """One row per data row and label of `labels`; absent labels are null."""
    return explode_values(
        with_values(coded, labels), labels, ["file_id", "row_no", "response"]
    )


def consolidate(coded: DataFrame, labels: list[str]) -> DataFrame:
    """One row per distinct non-empty response: `values` holds each label's sum
    over the rows with exactly that response, 0 when all are null.

    A grouped aggregation on the response alone: partial sums run before the
    shuffle, so a response repeated millions of times costs one row per task.
    """
    wide = with_values(coded.where(F.col("response") != ""), labels)
    sums = [
        F.coalesce(F.sum(F.col("values")[i]), F.lit(0)).cast("bigint") for i in range(len(labels))
    ]
    return wide.groupBy("response").agg(
        F.array(*sums).cast("array<bigint>").alias("values") if labels
        else F.array().cast("array<bigint>").alias("values")
    )


def pivot_first(coded: DataFrame, labels: list[str]) -> DataFrame:
    """One row per distinct non-empty response: each label's value from the
    earliest (file_id, row_no) row giving one, else 0."""
    wide = with_values(coded.where(F.col("response") != ""), labels)
    pos = F.struct("file_id", "row_no")
    firsts = [
        F.coalesce(
            F.min_by(F.col("values")[i], F.when(F.col("values")[i].isNotNull(), pos)),
            F.lit(0),
        ).cast("bigint")
        for i in range(len(labels))
    ]
    return wide.groupBy("response").agg(
        F.array(*firsts).cast("array<bigint>").alias("values") if labels
        else F.array().cast("array<bigint>").alias("values")
    )


def distinct_rows(coded: DataFrame, labels: list[str]) -> DataFrame:
    """Keep, of data rows equal in response and every label value (nulls equal),
    the one with the smallest (file_id, row_no). Returns wide rows."""
    wide = with_values(coded, labels)
    kept = wide.groupBy("response", "values").agg(
        F.min(F.struct("file_id", "row_no")).alias("first")
    )
    return kept.select(
        F.col("first.file_id").alias("file_id"),
        F.col("first.row_no").alias("row_no"),
        "response",
        "values",
    )


def binarize(long: DataFrame) -> DataFrame:
    """Label sums as 0/1 marks: 1 when the sum is 1 or more."""
    return long.withColumn("value", (F.col("value") >= 1).cast("bigint"))


def fill_missing_labels(long: DataFrame) -> DataFrame:
    """Empty label cells become 0."""
    return long.withColumn("value", F.coalesce("value", F.lit(0)).cast("bigint"))


def filter_label_positive(long: DataFrame) -> DataFrame:
    """Rows whose value is exactly 1."""
    return long.where(F.col("value") == 1)


def drop_columns_matching(long: DataFrame, substring: str = "mlResponses") -> DataFrame:
    """Drop label rows whose label name contains `substring` (case-sensitive)."""
    return long.where(~F.col("label").contains(substring))


def blank(long: DataFrame) -> DataFrame:
    """The same (response, label) pairs with every value erased."""
    return long.withColumn("value", F.lit(None).cast("bigint"))


def number_in_order(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add `position`, 1..n in ascending order of `order` (code-point order for
    strings), consecutive and distinct.

    Rows are range-partitioned on the sort key (so the sort spreads over the
    cluster), written once as a checkpoint so both passes see the same ranges,
    counted per range, and numbered within each range after the sizes of the
    ranges before it. Only one count per range reaches the driver.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    sizes = sorted((r["_range"], r["count"]) for r in ranged.groupBy("_range").count().collect())
    offsets, total = {}, 0
    for rng, count in sizes:
        offsets[rng] = total
        total += count
    if offsets:
        offset = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    else:
        offset = F.create_map().cast("map<int,bigint>")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.select(
        *df.columns,
        (F.try_element_at(offset, F.col("_range")) + within).cast("bigint").alias("position"),
    )


def sort_consolidated(long: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number consolidated rows 1..n by response, then label, as exported."""
    return number_in_order(long, ["response", "label"], partitions)


def attach_labels(text: DataFrame, marks: DataFrame, keys: list[str]) -> DataFrame:
    """Align response text with label cells on row identity (full outer join):
    one row per matching pair; unmatched rows keep nulls on the other side."""
    return text.join(marks, keys, "full")
