"""Forest and SVM acceptance: separable labels and an XOR pattern."""

import random

import pytest
from pyspark.sql import functions as F

from tagwright.operators import svm
from tagwright.plans.experiment import Experiment

KEYWORDS = ["pay", "staff", "hours"]
FILLER = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta"]


@pytest.fixture(scope="module")
def separable(spark):
    rng = random.Random(7)
    rows = []
    for i in range(200):
        marks = [rng.random() < 0.4 for _ in KEYWORDS]
        words = [k for k, m in zip(KEYWORDS, marks) if m] + rng.sample(FILLER, 3)
        rng.shuffle(words)
        rows.append((f"r{i:03d}", " ".join(words), [int(m) for m in marks]))
    df = spark.createDataFrame(rows, "response string, text string, values array<bigint>")
    train = df.where(F.col("response") < "r160")
    test = df.where(F.col("response") >= "r160")
    return train, test


def _accuracy(pred, test):
    truth = test.select("response", F.posexplode("values").alias("i", "value")).select(
        "response", F.element_at(F.array(*[F.lit(k) for k in KEYWORDS]), F.col("i") + 1).alias("label"), "value"
    )
    joined = truth.join(pred, ["response", "label"])
    return {r.label: r.acc for r in joined.groupBy("label").agg(
        F.avg((F.col("value") == F.col("predicted")).cast("double")).alias("acc")).collect()}


def test_forest_separable(separable):
    train, test = separable
    exp = Experiment(train, KEYWORDS, test.select("response", "text"))
    acc = _accuracy(exp.random_forest(), test)
    assert set(acc) == set(KEYWORDS) and min(acc.values()) >= 0.95


def test_svm_separable(separable):
    train, test = separable
    exp = Experiment(train, KEYWORDS, test.select("response", "text"))
    acc = _accuracy(exp.svm(), test)
    assert set(acc) == set(KEYWORDS) and min(acc.values()) >= 0.95


def test_svm_fits_xor(spark):
    phrases = {"red cat": 1, "blue dog": 1, "red dog": 0, "blue cat": 0}
    rows = [(f"{p}#{i}", p, [v]) for p, v in phrases.items() for i in range(25)]
    train = spark.createDataFrame(rows, "response string, text string, values array<bigint>")
    test = spark.createDataFrame([(p, p) for p in phrases], "response string, text string")
    pred = {r.response: r.predicted for r in Experiment(train, ["L"], test).svm().collect()}
    assert pred == phrases


def test_one_class_label_predicts_it(spark):
    rows = [(f"r{i}", f"word{i % 5} other", [0, 2 if i % 2 else 0]) for i in range(20)]
    train = spark.createDataFrame(rows, "response string, text string, values array<bigint>")
    test = spark.createDataFrame([("t1", "word1 other"), ("t2", "unknown")], "response string, text string")
    pred = Experiment(train, ["Zero", "Even"], test).random_forest().collect()
    assert {r.predicted for r in pred if r.label == "Zero"} == {0}
    assert {r.predicted for r in pred if r.label == "Even"} <= {0, 2}


def test_forest_takes_more_than_a_hundred_classes(spark):
    rows = [(f"r{i}", f"word{i % 101}", [i % 101]) for i in range(202)]
    train = spark.createDataFrame(rows, "response string, text string, values array<bigint>")
    test = spark.createDataFrame([("t", "word7")], "response string, text string")
    exp = Experiment(train, ["Many"], test)
    assert 0 <= exp.random_forest(trees=2).first().predicted <= 100


def test_svm_keeps_a_two_example_class_in_its_place(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        value = 4 if i < 2 else int(i % 10 == 0)
        words = rng.sample(FILLER, 3) + ["pay"] * (value == 1) + ["rare"] * (value == 4)
        rows.append((f"r{i}", " ".join(words), [value]))
    train = spark.createDataFrame(rows, "response string, text string, values array<bigint>")
    exp = Experiment(train, ["L"], train.select("response", "text"))
    found = exp.svm().join(train, "response").select("predicted", F.col("values")[0].alias("value"))
    right = found.where("predicted = value").count()
    assert right >= 0.95 * 400 and found.where("predicted = 4").count() <= 2


def test_svm_fits_read_rows_where_they_lie(spark, monkeypatch):
    """The rows are dealt over the tasks once, not again for each label and class."""
    plans, fit = [], svm.fit_binary

    def watched(rows, *rest):
        plans.append(rows._jdf.queryExecution().toString())
        return fit(rows, *rest)

    monkeypatch.setattr(svm, "fit_binary", watched)
    rows = [(f"{word} {k}x", [v, v % 2]) for k in range(8) for v, word in enumerate(["pay", "staff", "hours"])]
    train = spark.createDataFrame(rows, "response string, values array<bigint>")
    found = Experiment(train, ["A", "B"], train.select("response")).svm().collect()
    assert {(r.response, r.label): r.predicted for r in found} == {
        (text, label): v for text, values in rows for label, v in zip("AB", values)
    }
    assert len(plans) == 4 and not any("Exchange" in plan for plan in plans)
