"""Multinomial naive Bayes for every label at once, from aggregates.

For label l and class c (a value of l seen in training): n_c responses,
N(c, t) the summed TF-IDF weight of term t over them, N(c) their total weight
and V the vocabulary size. A response x scores

    score(c) = ln(n_c / n) + sum_t x_t * ln((N(c, t) + 1) / (N(c) + V))
             = ln(n_c / n) - S(x) * ln(N(c) + V) + sum_{t: N(c,t) > 0} x_t * ln(N(c, t) + 1)

with S(x) the sum of x's weights, because ln(0 + 1) = 0 for terms a class never
saw. The prior is not smoothed, and a zero vector scores on the prior alone. The
best class wins, ties within 1e-9 to the smaller class.

Fitting is two grouped sums. The weights are added up within batches of responses first,
so no row is made for each label and term of a response. The fitted model lists only the
(class, term) pairs seen in training. It is sent to the tasks, where texts are weighted
and scored in whole Arrow batches: nothing is shuffled, and the work follows the pairs
that a batch's terms meet, whatever the number of labels and classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwright.functions.text import terms as terms_of

TIE = 1e-9
# Numbers held at once by a task: when scoring, responses of a slice times classes; when
# fitting, terms times labels, summed over the responses of a slice.
SLICE_SCORES = 2_000_000


@dataclass
class NaiveBayesModel:
    """classes: label, class, log_prior, log_denominator. terms: label, class, term,
    log_numerator. idf: term, idf of the vocabulary."""

    classes: DataFrame
    terms: DataFrame
    idf: DataFrame

    TABLES = {
        "classes": "label string, class bigint, log_prior double, log_denominator double",
        "terms": "label string, class bigint, term string, log_numerator double",
        "idf": "term string, idf double",
    }

    def tables(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self, name).select(*(part.split()[0] for part in schema.split(", ")))
            for name, schema in self.TABLES.items()
        }


def _added_up(cell: np.ndarray, weight: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in `cell`, all below `size`, and the sum of weights of each."""
    if size > 8 * len(cell):  # few of many: sorting takes less than a table of all
        cells, place = np.unique(cell, return_inverse=True)
        return cells, np.bincount(place, weight, len(cells))
    cells = np.flatnonzero(np.bincount(cell, minlength=size))
    return cells, np.bincount(cell, weight, size)[cells]


def _class_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, class, term, n_ct) of a few responses at a time, each of which comes as lists
    of its terms, their weights, its labels and their values."""
    for batch in batches:
        n_terms, n_labels = (pc.list_value_length(batch.column(k)).to_numpy().astype(np.int64) for k in (0, 2))
        run = np.cumsum(n_terms * n_labels) // SLICE_SCORES
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            terms, weights, labels, values = (column.flatten() for column in batch.slice(start, end - start))
            terms, labels = terms.dictionary_encode(), labels.dictionary_encode()
            found, value = np.unique(values.to_numpy(), return_inverse=True)
            mark = labels.indices.to_numpy().astype(np.int64) * len(found) + value
            marks, mark = np.unique(mark, return_inverse=True)
            # Every label of a response meets every term of it.
            length = np.repeat(n_terms[start:end], n_labels[start:end])
            first = np.repeat(np.cumsum(n_terms[start:end]) - n_terms[start:end], n_labels[start:end])
            entry = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
            size = len(terms.dictionary)
            cell = np.repeat(mark, length) * size + terms.indices.to_numpy()[entry]
            cells, sums = _added_up(cell, weights.to_numpy()[entry], len(marks) * size)
            label, place = np.divmod(marks[cells // size], len(found))
            yield pa.RecordBatch.from_arrays(
                [
                    labels.dictionary.take(pa.array(label)),
                    pa.array(found[place]),
                    terms.dictionary.take(pa.array(cells % size)),
                    pa.array(sums),
                ],
                names=["label", "class", "term", "n_ct"],
            )


def fit(weights: DataFrame, truth: DataFrame, idf: DataFrame, vocabulary_size: int) -> NaiveBayesModel:
    """Fit from (response, term, weight) and (response, label, value); `idf` is the table
    the weights were made with."""
    truth = truth.where(F.col("value").isNotNull())
    counts = truth.groupBy("label", F.col("value").alias("class")).agg(
        F.count(F.lit(1)).alias("n_c")
    )
    words = weights.groupBy("response").agg(F.collect_list(F.struct("term", "weight")).alias("w"))
    marks = truth.groupBy("response").agg(F.collect_list(F.struct("label", "value")).alias("m"))
    sums = (
        words.join(marks, "response")
        .select("w.term", "w.weight", "m.label", "m.value")
        .mapInArrow(_class_sums, "label string, class bigint, term string, n_ct double")
        .groupBy("label", "class", "term")
        .agg(F.sum("n_ct").alias("n_ct"))
        .checkpoint()
    )
    totals = sums.groupBy("label", "class").agg(F.sum("n_ct").alias("n_c_total"))
    per_label = F.sum("n_c").over(Window.partitionBy("label"))
    classes = counts.join(totals, ["label", "class"], "left").select(
        "label",
        "class",
        F.log(F.col("n_c") / per_label).alias("log_prior"),
        F.log(F.coalesce("n_c_total", F.lit(0.0)) + F.lit(float(vocabulary_size))).alias(
            "log_denominator"
        ),
    )
    terms = sums.select("label", "class", "term", F.log1p("n_ct").alias("log_numerator"))
    return NaiveBayesModel(classes, terms, idf)


class Scorer:
    """A fitted model as arrays, for scoring in tasks.

    Classes stand in order of label and value; `first` and `label_of` tie them to labels.
    """

    def __init__(self, model: NaiveBayesModel):
        tables = {name: table.toPandas() for name, table in model.tables().items()}
        classes = tables["classes"].sort_values(["label", "class"], ignore_index=True)
        self.labels = sorted(set(classes["label"]))
        self.label_of = np.searchsorted(self.labels, classes["label"]) if len(classes) else np.zeros(0, int)
        self.first = np.flatnonzero(np.r_[True, np.diff(self.label_of) != 0])[: len(self.labels)]
        self.values = classes["class"].to_numpy(np.int64)
        self.priors = classes["log_prior"].to_numpy(float)
        self.denominators = classes["log_denominator"].to_numpy(float)

        idf = tables["idf"].sort_values("term", ignore_index=True)
        self.vocabulary = pa.array(idf["term"], pa.string())
        self.idf = idf["idf"].to_numpy(float)
        place = dict(zip(idf["term"], range(len(idf))))
        number = {key: n for n, key in enumerate(zip(classes["label"], classes["class"]))}
        seen = tables["terms"]
        term = np.fromiter(map(place.__getitem__, seen["term"]), np.int64, len(seen))
        self.seen_class = np.fromiter(map(number.__getitem__, zip(seen["label"], seen["class"])), np.int64, len(seen))
        self.seen_value = seen["log_numerator"].to_numpy(float)
        order = np.lexsort((self.seen_class, term))
        self.seen_class, self.seen_value = self.seen_class[order], self.seen_value[order]
        self.begins = np.searchsorted(term[order], np.arange(len(idf) + 1))

    def weights(self, terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(response, term, weight) of a batch's responses: unit-length TF-IDF weights."""
        lengths = pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False)
        response = np.repeat(np.arange(len(terms)), lengths)
        found = pc.fill_null(pc.index_in(terms.flatten(), value_set=self.vocabulary), -1)
        found = found.to_numpy(zero_copy_only=False).astype(np.int64)
        known, size = found >= 0, max(len(self.idf), 1)
        pairs, counts = np.unique(response[known] * size + found[known], return_counts=True)
        response, term = pairs // size, pairs % size
        weight = counts * self.idf[term]
        norm = np.sqrt(np.bincount(response, weight * weight, len(terms)))
        return response, term, weight / norm[response]

    def scores(self, terms: pa.ListArray) -> np.ndarray:
        """Score of each response for each class."""
        n, classes = len(terms), len(self.values)
        response, term, weight = self.weights(terms)
        mass = np.bincount(response, weight, n)
        known = self.begins[term + 1] - self.begins[term]
        ends = np.cumsum(known)
        entry = np.repeat(self.begins[term] - ends + known, known) + np.arange(known.sum())
        cell = np.repeat(response, known) * classes + self.seen_class[entry]
        dots = np.bincount(cell, np.repeat(weight, known) * self.seen_value[entry], n * classes)
        return dots.reshape(n, classes) + self.priors - mass[:, None] * self.denominators

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of the winning class, highest score) per response and label."""
        highest = np.maximum.reduceat(scores, self.first, axis=1)
        places = np.where(scores >= highest[:, self.label_of] - TIE, np.arange(len(self.values)), len(self.values))
        return np.minimum.reduceat(places, self.first, axis=1), highest


def apply(model: NaiveBayesModel, docs: DataFrame, text: str,
          result: Callable[[Scorer, np.ndarray], list[np.ndarray]], columns: str) -> DataFrame:
    """(response, columns) for each row of `docs`, whose terms come from its column `text`.

    `result` turns the scores of a slice into one array per column, with a row per response
    and a value per label; each becomes a column of lists in the order of the label names.
    """
    scorer = Scorer(model)
    names = [part.split()[0] for part in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(SLICE_SCORES // max(len(scorer.values), 1), 1)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                arrays = [part.column(0)]
                if len(scorer.values):
                    found = result(scorer, scorer.scores(part.column(1)))
                else:
                    found = [np.zeros((part.num_rows, 0), np.int64)] * len(names)
                for values, name in zip(found, names):
                    ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * values.shape[1])
                    arrays.append(pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1))))
                yield pa.RecordBatch.from_arrays(arrays, names=["response", *names])

    kind = docs.schema["response"].dataType.simpleString()
    return docs.select("response", terms_of(text).alias("terms")).mapInArrow(run, f"response {kind}, {columns}")


def label_names(model: NaiveBayesModel) -> list[str]:
    """The model's labels in code-point order, as lists of results are aligned."""
    return sorted(r.label for r in model.classes.select("label").distinct().collect())


def predict_lists(model: NaiveBayesModel, docs: DataFrame, text: str = "response") -> DataFrame:
    """(response, predicted, score): lists with the class and its score for each label."""

    def result(scorer: Scorer, scores: np.ndarray) -> list[np.ndarray]:
        place, _ = scorer.best(scores)
        return [scorer.values[place], np.take_along_axis(scores, place, 1)]

    return apply(model, docs, text, result, "predicted array<bigint>, score array<double>")


def predict(model: NaiveBayesModel, docs: DataFrame, text: str = "response") -> DataFrame:
    """(response, label, predicted, score) for every row of `docs` and every label."""
    names = F.array(*map(F.lit, label_names(model))).cast("array<string>")
    lists = predict_lists(model, docs, text)
    each = F.explode(F.arrays_zip(names.alias("label"), "predicted", "score")).alias("p")
    return lists.select("response", each).select("response", "p.label", "p.predicted", "p.score")


def margins(model: NaiveBayesModel, docs: DataFrame, text: str = "response") -> DataFrame:
    """(response, margin): for each label the highest class score less the second highest,
    rounded to 6 decimals; infinity for a label with one class."""

    def result(scorer: Scorer, scores: np.ndarray) -> list[np.ndarray]:
        highest = np.maximum.reduceat(scores, scorer.first, axis=1)
        places = np.where(scores == highest[:, scorer.label_of], np.arange(scores.shape[1]), scores.shape[1])
        place = np.minimum.reduceat(places, scorer.first, axis=1)
        rest = scores.copy()
        np.put_along_axis(rest, place, -np.inf, 1)
        return [np.round(highest - np.maximum.reduceat(rest, scorer.first, axis=1), 6)]

    return apply(model, docs, text, result, "margin array<double>")


def mark_margins(model: NaiveBayesModel, docs: DataFrame, text: str = "response") -> DataFrame:
    """(response, margin): for each label the highest score among classes of 1 or more less
    the highest among the others, rounded to 6 decimals; infinite where one kind is absent."""

    def result(scorer: Scorer, scores: np.ndarray) -> list[np.ndarray]:
        marked = np.maximum.reduceat(np.where(scorer.values >= 1, scores, -np.inf), scorer.first, axis=1)
        other = np.maximum.reduceat(np.where(scorer.values < 1, scores, -np.inf), scorer.first, axis=1)
        return [np.round(marked - other, 6)]

    return apply(model, docs, text, result, "margin array<double>")
