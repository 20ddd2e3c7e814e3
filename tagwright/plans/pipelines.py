"""End-to-end runs: split, consolidate, train, report, label.

* volume split: every upload is split 80/20 by rows, each side consolidated,
  a model trained on one side and scored on the other.
* label split: responses consolidated on their raw text, cleaned, and split
  through each label's positives.
* new answers: a model trained on all coded workbooks labels the answers
  arriving from the survey platform.

Runs that keep their outputs write them as Parquet below `output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.config import scratch_folder
from tagwright.functions.text import clean_text
from tagwright.operators import bayes, metrics
from tagwright.operators import responses as R
from tagwright.operators import splits as S
from tagwright.plans.common import Inputs
from tagwright.plans.experiment import Experiment, pairs
from tagwright.plans.text_jobs import cleaned_submissions

REPORT_SCHEMA = "label string, class bigint, precision double, recall double, f1 double, support bigint"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def volume_split(inputs: Inputs, output_dir: str, model: str = "naive_bayes", seed: int = 42) -> DataFrame:
    """Split each upload 80/20, consolidate both sides, train on one, report on
    the other, and fill the blank test template. Returns the report."""
    spark = inputs.spark
    out = output_dir.rstrip("/")
    split = S.split_by_source(inputs.prepared, seed).checkpoint()
    S.write_by_source(split, f"{out}/splits")
    sides = {}
    for side in (S.TRAIN, S.TEST):
        rows = split.where(F.col("split") == side)
        labels = R.label_set(rows)
        wide = R.consolidate(rows, labels)
        _write(R.explode_values(wide, labels, ["response"]), f"{out}/consolidated_{side}")
        sides[side] = labels
    read_long = "response string, label string, value bigint"
    train_long = spark.read.schema(read_long).parquet(f"{out}/consolidated_train")
    test_long = spark.read.schema(read_long).parquet(f"{out}/consolidated_test")
    train_wide = _wide(train_long, sides[S.TRAIN])
    _write(R.blank(test_long), f"{out}/blank_test")
    test_responses = test_long.select("response").distinct()
    exp = Experiment(train_wide, sides[S.TRAIN], test_responses)
    predictions = exp.predict(model)
    _write(predictions.select("response", "label", F.col("predicted").alias("value")), f"{out}/filled_test")
    filled = spark.read.schema(read_long).parquet(f"{out}/filled_test").withColumnRenamed("value", "predicted")
    matched = pairs(test_long, filled)
    _write(metrics.label_accuracy(matched), f"{out}/accuracy")
    _write(metrics.classification_report(matched), f"{out}/report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/report")


def _wide(long: DataFrame, labels: list[str]) -> DataFrame:
    """Long (response, label, value) back to wide `values` in `labels` order."""
    lookup = F.map_from_entries(F.collect_list(F.struct("label", "value")))
    grouped = long.groupBy("response").agg(lookup.alias("m"))
    return grouped.select(
        "response",
        F.transform(
            F.array(*[F.lit(x) for x in labels]).cast("array<string>"),
            lambda name: F.coalesce(F.try_element_at("m", name), F.lit(0)).cast("bigint"),
        ).alias("values"),
    )


def sort_responses_by_volume_split(spark: SparkSession, tables_dir: str,
                                   output_dir: str | None = None) -> DataFrame:
    target = output_dir or scratch_folder(spark, "volume_split")
    return volume_split(Inputs(spark, tables_dir), target, "naive_bayes")


def sort_responses_by_volume_split_forest(spark: SparkSession, tables_dir: str,
                                          output_dir: str | None = None) -> DataFrame:
    target = output_dir or scratch_folder(spark, "volume_split_forest")
    return volume_split(Inputs(spark, tables_dir), target, "random_forest")


def label_split(inputs: Inputs, output_dir: str, seed: int = 42) -> DataFrame:
    """Consolidate on raw text (no row skipped), drop the first response in
    code-point order, clean, split through label positives, train naive Bayes
    on one side and report on the other.

    Rows stay keyed by their raw text. On each side, rows that are equal in cleaned text
    and all label values are one document. Rows with unreadable label cells are set aside."""
    spark = inputs.spark
    out = output_dir.rstrip("/")
    rows = inputs.checked_rows(skip_rows=0).checkpoint()
    _write(R.quarantined_cells(rows), f"{out}/quarantine")
    coded = R.coded_rows(rows)
    labels = R.label_set(coded)
    raw = _consolidate_raw(coded, labels)
    _write(R.explode_values(raw, labels, ["response"]), f"{out}/consolidated_raw")
    stored = _wide(
        spark.read.schema("response string, label string, value bigint").parquet(f"{out}/consolidated_raw"),
        labels,
    )
    first = stored.agg(F.min("response").alias("r"))
    kept = stored.join(first, stored.response == first.r, "left_anti")
    cleaned = kept.withColumn("text", clean_text("response", inputs.word_lists))
    long = R.explode_values(cleaned, labels, ["response"])
    sides = S.split_label_positives(long, seed).select("split", "response").distinct()
    documents = cleaned.join(sides, "response").groupBy("split", "text", "values")
    with_sides = documents.agg(F.min("response").alias("response")).checkpoint()
    train = with_sides.where(F.col("split") == S.TRAIN).drop("split")
    test = with_sides.where(F.col("split") == S.TEST).drop("split")
    test_long = R.explode_values(test, labels, ["response"])
    _write(R.blank(test_long), f"{out}/blank_test")
    exp = Experiment(train, labels, test.select("response", "text"))
    matched = pairs(test_long, exp.naive_bayes())
    _write(metrics.label_accuracy(matched), f"{out}/accuracy")
    _write(metrics.classification_report(matched), f"{out}/report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/report")


def _consolidate_raw(coded: DataFrame, labels: list[str]) -> DataFrame:
    """Label sums per distinct raw response (blank-looking text included)."""
    wide = R.with_values(coded, labels)
    sums = [F.coalesce(F.sum(F.col("values")[i]), F.lit(0)).cast("bigint") for i in range(len(labels))]
    return wide.groupBy("response").agg(F.array(*sums).cast("array<bigint>").alias("values"))


def sort_responses_by_label_split(spark: SparkSession, tables_dir: str,
                                  output_dir: str | None = None) -> DataFrame:
    target = output_dir or scratch_folder(spark, "label_split")
    return label_split(Inputs(spark, tables_dir), target)


class SubmissionLabeller:
    """Naive Bayes trained on every coded workbook, or one that was stored, for labelling
    answers. Equal texts get equal labels."""

    def __init__(self, inputs: Inputs | None = None, model: bayes.NaiveBayesModel | None = None):
        if model is None:
            labels = R.label_set(inputs.reused)
            model = Experiment(R.consolidate(inputs.reused, labels), labels).naive_bayes_model
        self.model = model
        self.labels = bayes.label_names(model)

    def score(self, answers: DataFrame) -> DataFrame:
        """(text, label, predicted) of each distinct `text` among the answers. A text that
        cleaned to '' or has no known term scores on the prior."""
        texts = answers.select(F.col("text").alias("response")).distinct()
        return bayes.predict(self.model, texts).select(F.col("response").alias("text"), "label", "predicted")

    def label(self, answers: DataFrame, *keys: str) -> DataFrame:
        """(keys, label, predicted) for cleaned answers with a column `text`; the keys are
        submission_id and survey_code unless given. Each answer is scored where it is."""
        keys = keys or ("submission_id", "survey_code")
        rows = answers.select(F.struct(*keys).alias("response"), "text")
        found = bayes.predict(self.model, rows, "text")
        return found.select("response.*", "label", "predicted")


def label_new_submissions(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Label every distinct new answer, write the predictions and return them."""
    inputs = Inputs(spark, tables_dir)
    predictions = SubmissionLabeller(inputs).label(cleaned_submissions(inputs))
    target = output_dir or scratch_folder(spark, "submission_labels")
    predictions.write.mode("overwrite").parquet(target)
    return spark.read.schema(
        "submission_id bigint, survey_code string, label string, predicted bigint"
    ).parquet(target)


def marked_answers(answers: DataFrame, labeller: SubmissionLabeller, *keys: str) -> DataFrame:
    """(keys, label, n_answers, n_marked): answers in each group, and those predicted to
    carry the label.

    Equal texts of a group are counted before they are labelled, so a text that many
    people gave is one row.
    """
    counted = answers.groupBy(*keys, "text").agg(F.count(F.lit(1)).alias("n"))
    marked = F.when(F.col("predicted") >= 1, F.col("n")).otherwise(0)
    return (
        labeller.label(counted, *keys, "n")
        .groupBy(*keys, "label")
        .agg(F.sum("n").alias("n_answers"), F.sum(marked).cast("bigint").alias("n_marked"))
    )


def predicted_label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new answers predicted to carry each label, by survey and week of submission."""
    inputs = Inputs(spark, tables_dir)
    week = F.to_date(F.date_trunc("week", "submitted_at"))
    answers = cleaned_submissions(inputs).withColumn("week", week)
    shares = marked_answers(answers, SubmissionLabeller(inputs), "survey_code", "week")
    return shares.withColumn("share", F.col("n_marked") / F.col("n_answers"))
