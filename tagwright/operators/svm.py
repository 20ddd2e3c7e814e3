"""RBF-kernel SVMs through random Fourier features.

The kernel exp(-gamma * |x - y|^2) is approximated by z(x) = sqrt(2/D) *
cos(W x + b) with W drawn from N(0, 2 * gamma) and b uniform on [0, 2 pi)
(Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007).
A linear SVM on z then approximates the kernel SVM. The map runs in Arrow
batches on the executors: every task draws the same W and b from the seed, so
nothing is broadcast, and the sparse TF-IDF rows are multiplied with NumPy. Only the
sparse rows are shuffled and stored. Each fit makes the D features of a response again,
which take about fifty times the space.
The linear SVMs are MLlib's LinearSVC, one-vs-rest when a label has more than
two values, with regParam = 1 / (C * n) to match the C-penalised objective.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwright.operators.forest import class_number, fits_at_once, label_classes, predict_per_label

FEATURE_DIM = 512
MAX_ITER = 100
# Responses whose features a task holds at once.
SLICE_ROWS = 1000


def kernel_gamma(weights: DataFrame, n: int, vocabulary_size: int) -> float:
    """1 / (V * var), the variance taken over all n x V training cells."""
    row = weights.agg(F.sum("weight").alias("s"), F.sum(F.col("weight") ** 2).alias("ss")).collect()[0]
    cells = float(n) * float(vocabulary_size)
    if cells == 0:
        return 1.0
    mean = (row.s or 0.0) / cells
    var = (row.ss or 0.0) / cells - mean * mean
    return 1.0 / (vocabulary_size * var) if var > 0 else 1.0


@dataclass(frozen=True)
class FourierSpace:
    """The random features of one kernel over a vocabulary."""

    vocabulary_size: int
    gamma: float
    dim: int = FEATURE_DIM
    seed: int = 13

    def features(self, sparse_rows: DataFrame, key: str) -> DataFrame:
        """(key, indices, values) -> (key, features) with D random features."""
        size, gamma, dim, seed = self.vocabulary_size, self.gamma, self.dim, self.seed

        def fmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(seed)
            w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(size, dim))
            b = rng.uniform(0.0, 2.0 * np.pi, size=dim)
            scale = np.sqrt(2.0 / dim)
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    part = batch.slice(at, SLICE_ROWS)
                    proj = np.tile(b, (part.num_rows, 1))
                    ends = np.cumsum(part.column(1).value_lengths().to_numpy())
                    indices, values = part.column(1).flatten().to_numpy(), part.column(2).flatten().to_numpy()
                    for i, (start, end) in enumerate(zip([0, *ends], ends)):
                        if start < end:
                            proj[i] += values[start:end] @ w[indices[start:end]]
                    z = pa.array((scale * np.cos(proj)).ravel())
                    offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * dim)
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, z)], names=[key, "z"])

        kind = sparse_rows.schema[key].dataType.simpleString()
        mapped = sparse_rows.select(key, "indices", "values").mapInArrow(fmap, f"{key} {kind}, z array<double>")
        return mapped.select(key, array_to_vector("z").alias("features"))


def sparse_rows(responses: DataFrame, weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(response, indices, values) per response; a zero vector has empty arrays."""
    indexed = weights.join(F.broadcast(vocabulary.select("term", "term_index")), "term")
    grouped = indexed.groupBy("response").agg(
        F.array_sort(F.collect_list(F.struct("term_index", "weight"))).alias("pairs")
    )
    return responses.select("response").join(grouped, "response", "left").select(
        "response",
        F.coalesce(F.transform("pairs", lambda p: p["term_index"]), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.transform("pairs", lambda p: p["weight"]), F.array().cast("array<double>")).alias("values"),
    )


def fit_binary(rows: DataFrame, n_train: int, c: float = 1.0) -> LinearSVCModel:
    """A linear SVM whose weights can be an optimum.

    All-zero weights cost c * n, so no optimum is longer than sqrt(2 * c * n). The solver
    can leave that ball when a class has very few examples, as the hinge loss has no
    gradient at its kinks. Such a fit is repeated with half the steps, which stops before.
    """
    longest = math.sqrt(2.0 * c * max(n_train, 1))
    steps = MAX_ITER
    while True:
        model = LinearSVC(
            featuresCol="features",
            labelCol="target",
            regParam=1.0 / (c * max(n_train, 1)),
            standardization=False,
            maxIter=steps,
        ).fit(rows)
        if steps == 0 or model.coefficients.norm(2) <= longest:
            return model
        steps //= 2


class OneVsRestSVM:
    """One linear SVM for each class; the largest margin wins, ties to the smaller class."""

    def __init__(self, models: list[LinearSVCModel]):
        self.models = models

    def transform(self, rows: DataFrame) -> DataFrame:
        margins = []
        for k, model in enumerate(self.models):
            rows = model.setPredictionCol("").setRawPredictionCol(f"margin_{k}").transform(rows)
            margins.append(vector_to_array(F.col(f"margin_{k}"))[1])
        best = F.array_position(F.array(*margins), F.array_max(F.array(*margins))) - 1
        return rows.withColumn("prediction", best.cast("double"))


def svm_fitter(n_train: int, c: float = 1.0, at_once: int = 1):
    """Fits the classes of a label `at_once` at a time: MLlib keeps all features for each fit."""

    def fit_one(rows: DataFrame, n_classes: int):
        if n_classes == 2:
            return fit_binary(rows, n_train, c)

        def against_rest(k: int) -> LinearSVCModel:
            own = (F.col("target") == k).cast("double")
            return fit_binary(rows.select("features", own.alias("target")), n_train, c)

        with ThreadPoolExecutor(max_workers=min(n_classes, at_once)) as pool:
            return OneVsRestSVM(list(pool.map(against_rest, range(n_classes))))

    return fit_one


def svm(train: DataFrame, truth: DataFrame, test: DataFrame, space: FourierSpace, n_train: int,
        c: float = 1.0, partitions: int | None = None) -> DataFrame:
    """train, test: (response, indices, values) from `sparse_rows`; truth: (response, label, value).

    A response's values for all labels stand beside its terms, so the rows are dealt over
    the tasks once and not again for each fit."""
    classes = label_classes(truth)
    marks = truth.groupBy("response").agg(F.collect_list(F.struct("label", "value")).alias("marks"))
    rows = train.join(marks, "response").select("indices", "values", "marks")
    rows = (rows.repartition(partitions) if partitions else rows).checkpoint()

    def rows_of(label: str, values: list[int]) -> DataFrame:
        own = F.explode(F.filter("marks", lambda m: m["label"] == label)).alias("mark")
        marked = rows.select("indices", "values", own).select("indices", "values", F.col("mark.value").alias("value"))
        return space.features(marked, "value").select("features", class_number(F.col("value"), values))

    at_once = max(1, fits_at_once(train.sparkSession, partitions) // max(len(classes), 1))
    features = space.features(test.checkpoint(), "response")
    return predict_per_label(classes, rows_of, features, svm_fitter(n_train, c, at_once), partitions)
