"""One train/test experiment: features, models, predictions and metrics.

Training and test responses are materialised once with `checkpoint()` into
the session's shared checkpoint folder. That cuts the long scan-clean-merge
lineage that every later step reuses, and it survives the loss of executors
(unlike cached blocks, which would be recomputed from the raw cells).

The materialised rows are numbered. Terms, weights and label values are counted under
these numbers and meet their texts again only in a result, so a text of thousands of terms
is not copied and shuffled once for each of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwright.operators import bayes, features, forest, metrics, svm
from tagwright.operators import responses as R


def numbered(texts: DataFrame) -> DataFrame:
    """`texts` materialised with a number `id` for each row."""
    return texts.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _by_number(texts: DataFrame, *columns: str) -> DataFrame:
    """Numbered rows with their number in the place of the response."""
    return texts.select(F.col("id").alias("response"), *columns)


def with_texts(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows found under the numbers of `texts`, with the responses themselves."""
    rest = [c for c in found.columns if c != "response"]
    named = found.withColumnRenamed("response", "id").join(texts.select("id", "response"), "id")
    return named.select("response", *rest)


class Experiment:
    """Train on `train` and score `test`.

    train: (response, values[, text]) with `values` aligned to `train_labels`.
    test: (response[, text]) - the documents to label, one row each.
    `text`, when present, is the document to featurise and `response` only
    keys it; otherwise the response is the document.
    """

    def __init__(
        self,
        train: DataFrame,
        train_labels: list[str],
        test: DataFrame | None = None,
        k: int = features.VOCABULARY_SIZE,
    ):
        self.labels = train_labels
        self.text_col = "text" if "text" in train.columns else "response"
        self.train = numbered(train)
        self.test = numbered(test) if test is not None else None
        self.k = k

    @cached_property
    def n(self) -> int:
        return self.train.count()

    @cached_property
    def _counts(self) -> DataFrame:
        """(response, term, count) of the training texts, by number."""
        texts = self.train.select(F.col("id").alias("response"), F.col(self.text_col).alias("text"))
        return features.term_counts(texts, "text").checkpoint()

    @property
    def train_counts(self) -> DataFrame:
        return with_texts(self._counts, self.train)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return features.top_vocabulary(self._counts, self.k).checkpoint()

    @cached_property
    def vocabulary_size(self) -> int:
        return self.vocabulary.count()

    @cached_property
    def idf(self) -> DataFrame:
        return features.idf_weights(self._counts, self.vocabulary, self.n).checkpoint()

    @cached_property
    def _weights(self) -> DataFrame:
        return features.tfidf(self._counts, self.idf)

    @property
    def train_weights(self) -> DataFrame:
        return with_texts(self._weights, self.train)

    @cached_property
    def _test_weights(self) -> DataFrame:
        text = "text" if "text" in self.test.columns else "response"
        texts = self.test.select(F.col("id").alias("response"), F.col(text).alias("text"))
        return features.tfidf(features.term_counts(texts, "text"), self.idf)

    @property
    def test_weights(self) -> DataFrame:
        return with_texts(self._test_weights, self.test)

    @cached_property
    def truth(self) -> DataFrame:
        """Training (response, label, value)."""
        return R.explode_values(self.train, self.labels, ["response"])

    @cached_property
    def _truth(self) -> DataFrame:
        return R.explode_values(_by_number(self.train, "values"), self.labels, ["response"])

    @cached_property
    def naive_bayes_model(self) -> bayes.NaiveBayesModel:
        """The fitted model, its tables materialised once (a frozen model)."""
        model = bayes.fit(self._weights, self._truth, self.idf, self.vocabulary_size)
        return bayes.NaiveBayesModel(model.classes.checkpoint(), model.terms.checkpoint(), self.idf)

    def naive_bayes(self) -> DataFrame:
        """(response, label, predicted, score) for every test response and label."""
        text = "text" if "text" in self.test.columns else "response"
        return bayes.predict(self.naive_bayes_model, self.test, text)

    @cached_property
    def _vectorizer(self) -> features.Vectorizer:
        return features.Vectorizer(self.vocabulary, self.idf)

    def random_forest(self, trees: int = 100, seed: int = 13) -> DataFrame:
        train = self._vectorizer.transform(self.train, self.text_col).select("response", "features")
        text = "text" if "text" in self.test.columns else "response"
        test = self._vectorizer.transform(self.test, text).select("response", "features")
        parts = forest.training_partitions(self.train.sparkSession, self.n, self.vocabulary_size)
        return forest.random_forest(train, self.truth, test, trees=trees, seed=seed, partitions=parts)

    def svm(self, labels: list[str] | None = None) -> DataFrame:
        size = max(self.vocabulary_size, 1)
        space = svm.FourierSpace(size, svm.kernel_gamma(self._weights, self.n, size))
        train = svm.sparse_rows(_by_number(self.train), self._weights, self.vocabulary)
        test = svm.sparse_rows(_by_number(self.test), self._test_weights, self.vocabulary)
        truth = self._truth if labels is None else self._truth.where(F.col("label").isin(labels))
        parts = forest.training_partitions(self.train.sparkSession, self.n, svm.FEATURE_DIM)
        return svm.svm(train, truth, with_texts(test, self.test), space, self.n, partitions=parts)

    def predict(self, model: str) -> DataFrame:
        if model == "naive_bayes":
            return self.naive_bayes().select("response", "label", "predicted")
        if model == "random_forest":
            return self.random_forest()
        if model == "svm":
            return self.svm()
        raise ValueError(f"unknown model {model!r}")


def pairs(test_truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """(label, truth, pred) matched by label name and response."""
    return test_truth.join(predictions, ["response", "label"]).select(
        "label", F.col("value").alias("truth"), F.col("predicted").alias("pred")
    )


def report(test_truth: DataFrame, predictions: DataFrame) -> DataFrame:
    return metrics.classification_report(pairs(test_truth, predictions))
