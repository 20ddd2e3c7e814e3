"""Jobs over the clean response table: union, consolidation, splits, templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.config import scratch_folder
from tagwright.functions.text import clean_text, split_on_spaces
from tagwright.operators import responses as R
from tagwright.operators import splits as S
from tagwright.plans.common import Inputs

LONG = ["file_id", "row_no", "response", "label", "value"]


def prepare_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.long_marks(Inputs(spark, tables_dir).prepared)


def union_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return R.union_surveys(inputs.prepared, inputs.labels)


def _consolidated(inputs: Inputs) -> DataFrame:
    return R.consolidate(inputs.prepared, inputs.labels)


def consolidate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return R.explode_values(_consolidated(inputs), inputs.labels, ["response"])


def pivot_first_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return R.explode_values(R.pivot_first(inputs.prepared, inputs.labels), inputs.labels, ["response"])


def sort_consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sort_consolidated(consolidate_labels(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    kept = R.distinct_rows(inputs.prepared, inputs.labels)
    return R.explode_values(kept, inputs.labels, ["file_id", "row_no", "response"])


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.binarize(consolidate_labels(spark, tables_dir))


def filter_label_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.filter_label_positive(prepare_responses(spark, tables_dir))


def fill_missing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.fill_missing_labels(prepare_responses(spark, tables_dir))


def blank_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.blank(consolidate_labels(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over consolidated responses cleaned a second time."""
    inputs = Inputs(spark, tables_dir)
    again = _consolidated(inputs).select(clean_text("response", inputs.word_lists).alias("text"))
    words = again.select(F.explode(split_on_spaces("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    responses = _consolidated(Inputs(spark, tables_dir)).select("response")
    return S.seeded_positions(responses, ["response"], seed).select("response", "position")


def _split_by_source(inputs: Inputs, seed: int = 42) -> DataFrame:
    split = S.split_by_source(inputs.prepared, seed)
    return split.select(
        "file_id", "row_no", "response", "split", F.explode_outer("marks").alias("m")
    ).select(
        "file_id",
        "row_no",
        "response",
        F.col("m.label").alias("label"),
        F.col("m.value").alias("value"),
        "split",
    )


def split_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split_by_source(Inputs(spark, tables_dir))


def split_disjoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_test_seen_in_train(_split_by_source(Inputs(spark, tables_dir)))


def split_holdout(spark: SparkSession, tables_dir: str, seed: int = 13) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    split = S.split_holdout(_consolidated(inputs), seed)
    return R.explode_values(split, inputs.labels, ["response", "split"]).select(
        "response", "label", "value", "split"
    )


def split_label_datasets(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return split_holdout(spark, tables_dir, seed)


def split_label_positives(spark: SparkSession, tables_dir: str, seed: int = 13) -> DataFrame:
    long = consolidate_labels(spark, tables_dir)
    return S.split_label_positives(long, seed).select("response", "label", "value", "split")


def split_stratified(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    wide = _consolidated(inputs)
    long = R.explode_values(wide, inputs.labels, ["response"])
    sides = S.split_stratified(wide, long, seed)
    return R.explode_values(
        sides.join(wide, "response"), inputs.labels, ["split", "response"]
    ).select("response", "label", "value", "split")


def split_balanced(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Consolidated responses split 80/20 with every label near 80/20 and none on both sides."""
    inputs = Inputs(spark, tables_dir)
    split = S.split_balanced(_consolidated(inputs).checkpoint(), seed)
    return R.explode_values(split, inputs.labels, ["response", "split"]).select(
        "response", "label", "value", "split"
    )


def _label_test_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_label_datasets(spark, tables_dir).where(F.col("split") == S.TEST)


def blank_template_from_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    tests = _label_test_sets(spark, tables_dir)
    return tests.select("response", "label").distinct().select(
        "response", "label", F.lit(None).cast("bigint").alias("value")
    )


def blank_template_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    tests = _label_test_sets(spark, tables_dir)
    return tests.select(
        F.col("label").alias("set_label"), "response", F.lit(None).cast("bigint").alias("value")
    )


def write_splits_by_source(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write split_by_source partitioned by split and upload, replacing any
    earlier output, and return the rows read back."""
    target = output_dir or scratch_folder(spark, "splits_by_source")
    S.write_by_source(S.split_by_source(Inputs(spark, tables_dir).prepared), target)
    back = spark.read.schema(
        "row_no bigint, response string, label string, value bigint, split string, file_id bigint"
    ).parquet(target)
    return back.select("file_id", "row_no", "response", "label", "value", "split")
