"""Held-out evaluation jobs: uploads before a cutoff train, later uploads test.

TRAIN and TEST are each consolidated (one row per distinct cleaned response,
label values summed) over their own uploads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.config import scratch_folder
from tagwright.operators import bayes, features, metrics
from tagwright.operators import responses as R
from tagwright.plans.common import DEFAULT_CUTOFF, Inputs
from tagwright.plans.experiment import Experiment, pairs


class HeldOut:
    """TRAIN, TEST and the experiment between them, built once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                 k: int = features.VOCABULARY_SIZE):
        self.inputs = Inputs(spark, tables_dir)
        self.train, self.train_labels = self.inputs.consolidated_side(True, cutoff)
        self.test, self.test_labels = self.inputs.consolidated_side(False, cutoff)
        self.k = k

    def experiment(self) -> Experiment:
        return Experiment(self.train, self.train_labels, self.test.select("response"), self.k)

    def test_truth(self) -> DataFrame:
        return R.explode_values(self.test, self.test_labels, ["response"])


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    held = HeldOut(spark, tables_dir)
    return Experiment(held.train, held.train_labels).train_counts


def top_vocabulary(spark: SparkSession, tables_dir: str, k: int = features.VOCABULARY_SIZE) -> DataFrame:
    return HeldOut(spark, tables_dir, k=k).experiment().vocabulary


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HeldOut(spark, tables_dir).experiment().idf


def tfidf_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HeldOut(spark, tables_dir).experiment().train_weights


def tfidf_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HeldOut(spark, tables_dir).experiment().test_weights


def naive_bayes_multilabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HeldOut(spark, tables_dir).experiment().naive_bayes()


def fill_blank_template(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fill the blank TEST template with naive Bayes predictions, write it
    keyed by response, and return what was written."""
    predictions = naive_bayes_multilabel(spark, tables_dir).select(
        "response", "label", F.col("predicted").alias("value")
    )
    target = output_dir or scratch_folder(spark, "filled_template")
    predictions.write.mode("overwrite").parquet(target)
    return spark.read.schema("response string, label string, value bigint").parquet(target)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    held = HeldOut(spark, tables_dir)
    return pairs(held.test_truth(), held.experiment().naive_bayes())


def label_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.label_accuracy(_pairs(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_pairs(spark, tables_dir))


def report_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.report_averages(classification_report(spark, tables_dir))


def accuracy_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far can each label's accuracy and macro F1 be trusted, given the test responses?"""
    return metrics.accuracy_intervals(_pairs(spark, tables_dir))


def tune_label_thresholds(
    spark: SparkSession, tables_dir: str,
    tune_from: dt.datetime = dt.datetime(2025, 7, 1), test_from: dt.datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """How sure must the model be before it marks an answer with each label?

    Uploads before `tune_from` train it, those until `test_from` set each label's threshold,
    and later ones show what it gains over marking whatever is more likely than not.
    Returns (label, threshold, tune_f1, test_f1, untuned_f1).
    """
    inputs = Inputs(spark, tables_dir)
    at = F.col("uploaded_at")
    spans = {"fit": at < F.lit(tune_from), "tune": (at >= F.lit(tune_from)) & (at < F.lit(test_from)), "test": at >= F.lit(test_from)}
    sets = {}
    for name, span in spans.items():
        rows = inputs.reused.where(span)
        labels = R.label_set(rows)
        sets[name] = R.consolidate(rows, labels), labels
    model = Experiment(*sets["fit"]).naive_bayes_model
    kinds = model.classes.groupBy("label").agg(
        F.bool_or(F.col("class") >= 1).alias("some"), F.bool_or(F.col("class") < 1).alias("other")
    ).where("some and other").select("label")

    def scored(name: str) -> DataFrame:
        wide, labels = sets[name]
        names = F.array(*map(F.lit, bayes.label_names(model))).cast("array<string>")
        margins = bayes.mark_margins(model, wide).select(
            "response", F.explode(F.arrays_zip(names.alias("label"), "margin")).alias("m")
        ).select("response", "m.*")
        truth = R.explode_values(wide, labels, ["response"]).join(kinds, "label", "left_semi")
        return truth.join(margins, ["response", "label"]).select("label", "margin", (F.col("value") >= 1).alias("marked"))

    best = metrics.best_thresholds(scored("tune")).checkpoint()
    test = scored("test").join(best, "label").checkpoint()
    tuned = metrics.f1_from(test, F.col("margin") >= F.col("threshold")).withColumnRenamed("f1", "test_f1")
    untuned = metrics.f1_from(test, F.col("margin") > 0).withColumnRenamed("f1", "untuned_f1")
    return best.withColumnRenamed("f1", "tune_f1").join(tuned, "label").join(untuned, "label")


def random_forest_multilabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HeldOut(spark, tables_dir).experiment().random_forest()


def svm_multilabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HeldOut(spark, tables_dir).experiment().svm()


def svm_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SVM for the first training label in code-point order only."""
    held = HeldOut(spark, tables_dir)
    first = held.train_labels[:1]
    return held.experiment().svm(labels=first)


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """classification_report of naive Bayes, random forest and SVM on one TEST."""
    held = HeldOut(spark, tables_dir)
    exp = held.experiment()
    truth = held.test_truth()
    out = None
    for model in ("naive_bayes", "random_forest", "svm"):
        rep = metrics.classification_report(pairs(truth, exp.predict(model))).select(
            F.lit(model).alias("model"), "*"
        )
        out = rep if out is None else out.unionByName(rep)
    return out
