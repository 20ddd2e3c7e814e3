"""Random forests, one per label, on TF-IDF vectors.

Each label is a multi-class problem over the values seen in training. MLlib
trains the forest distributed (trees grow level by level over all
partitions); the driver loops only over the labels, a small fixed set. A label
with a single training value predicts it without fitting.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# MLlib's deepest allowed tree; the forests are meant to grow without a limit.
MAX_DEPTH = 30

# Feature cells (rows x width) per training partition. Iterative fitting runs
# one job per pass, so partitions far smaller than this only add task overhead.
CELLS_PER_PARTITION = 8_000_000


def training_partitions(spark, rows: int, width: int) -> int:
    """Partitions for `rows` training rows of `width` features: enough to keep
    each near CELLS_PER_PARTITION cells, never more than the cluster's cores."""
    wanted = math.ceil(max(rows, 1) * max(width, 1) / CELLS_PER_PARTITION)
    return max(1, min(spark.sparkContext.defaultParallelism, wanted))


def label_classes(truth: DataFrame) -> dict[str, list[int]]:
    """Training values of each label, sorted (labels x classes, a small table)."""
    rows = truth.where(F.col("value").isNotNull()).select("label", "value").distinct().collect()
    out: dict[str, list[int]] = {}
    for r in rows:
        out.setdefault(r.label, []).append(int(r.value))
    return {k: sorted(v) for k, v in sorted(out.items())}


def class_number(value: Column, classes: list[int]) -> Column:
    """Training values as class numbers, in a column `target`. Their count stands in the
    column's metadata, since MLlib refuses to infer more than 100 classes from the rows."""
    lit = F.array(*[F.lit(c) for c in classes]).cast("array<bigint>")
    nominal = {"ml_attr": {"type": "nominal", "vals": [str(c) for c in classes]}}
    return (F.array_position(lit, value) - 1).cast("double").alias("target", metadata=nominal)


def fits_at_once(spark, partitions: int | None) -> int:
    """How many fits on `partitions` partitions fill the cluster's cores."""
    return max(1, spark.sparkContext.defaultParallelism // max(partitions or 1, 1))


def predict_per_label(classes_by_label: dict[str, list[int]], rows_of, test: DataFrame, fit_one,
                      partitions: int | None = None) -> DataFrame:
    """Fit one model per label with `fit_one(rows, n_classes)` and predict `test`.

    `rows_of(label, classes)` gives a label's training rows (features, target) in
    `partitions` partitions (see training_partitions); test: (response, features).
    Labels are fitted concurrently from a small thread pool, as many at a time
    as there are cores for their partitions, so small fits fill the cluster
    while large ones still run one after another. Returns
    (response, label, predicted).
    """
    spark = test.sparkSession

    def one(item):
        label, classes = item
        lit = F.array(*[F.lit(c) for c in classes]).cast("array<bigint>")
        if len(classes) == 1:
            return test.select(
                "response", F.lit(label).alias("label"), F.lit(classes[0]).cast("bigint").alias("predicted")
            )
        model = fit_one(rows_of(label, classes), len(classes))
        return model.transform(test).select(
            "response",
            F.lit(label).alias("label"),
            F.element_at(lit, F.col("prediction").cast("int") + 1).alias("predicted"),
        )

    workers = min(fits_at_once(spark, partitions), max(len(classes_by_label), 1))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(one, classes_by_label.items()))
    if not parts:
        return spark.createDataFrame([], "response string, label string, predicted bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forest_fitter(trees: int = 100, seed: int = 13, max_depth: int = MAX_DEPTH):
    def fit_one(rows: DataFrame, n_classes: int):
        return RandomForestClassifier(
            featuresCol="features",
            labelCol="target",
            numTrees=trees,
            maxDepth=max_depth,
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            subsamplingRate=1.0,
            seed=seed,
        ).fit(rows)

    return fit_one


def random_forest(train: DataFrame, truth: DataFrame, test: DataFrame, trees: int = 100,
                  seed: int = 13, max_depth: int = MAX_DEPTH, partitions: int | None = None) -> DataFrame:
    """train, test: (response, features); truth: (response, label, value)."""

    def rows_of(label: str, classes: list[int]) -> DataFrame:
        own = truth.where(F.col("label") == label).select("response", class_number(F.col("value"), classes))
        rows = train.join(own, "response")
        return rows.repartition(partitions) if partitions else rows

    fitter = forest_fitter(trees, seed, max_depth)
    return predict_per_label(label_classes(truth), rows_of, test, fitter, partitions)
