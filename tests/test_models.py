import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tagwright.operators import bayes, features
from tagwright.plans.experiment import Experiment


@pytest.fixture(scope="module")
def tiny(spark):
    train = spark.createDataFrame(
        [("low salary", 2), ("low low morale", 0), ("x", 0)], "response string, value bigint"
    )
    counts = features.term_counts(train.select("response"))
    vocab = features.top_vocabulary(counts)
    idf = features.idf_weights(counts, vocab, 3)
    weights = features.tfidf(counts, idf)
    truth = train.selectExpr("response", "'L' as label", "value")
    return counts, vocab, idf, weights, truth


def test_idf_and_weights(tiny):
    _, vocab, idf, weights, _ = tiny
    got = {r.term: round(r.idf, 6) for r in idf.collect()}
    assert got == {"low": 1.287682, "morale": 1.693147, "salary": 1.693147}
    w = {(r.response, r.term): round(r.weight, 6) for r in weights.collect()}
    assert w == {
        ("low salary", "low"): 0.605349,
        ("low salary", "salary"): 0.795961,
        ("low low morale", "low"): 0.835592,
        ("low low morale", "morale"): 0.549351,
    }
    assert [r.term for r in vocab.orderBy("term_index").collect()] == ["low", "morale", "salary"]


def test_vocabulary_ties_break_by_term(tiny):
    counts = tiny[0]
    top2 = features.top_vocabulary(counts, 2).collect()
    assert sorted(r.term for r in top2) == ["low", "morale"]


def test_naive_bayes_scores(spark, tiny):
    _, _, idf, weights, truth = tiny
    model = bayes.fit(weights, truth, idf, 3)
    docs = spark.createDataFrame([("salary",), ("unseen",)], "response string")
    got = {r.response: (r.label, r.predicted, round(r.score, 6)) for r in bayes.predict(model, docs).collect()}
    assert got == {"salary": ("L", 0, -1.883642), "unseen": ("L", 0, -0.405465)}


@pytest.mark.parametrize("slice_scores, slices", [(1, 50), (10_000, 1)])
def test_fitting_adds_weights_up_within_batches(monkeypatch, slice_scores, slices):
    """One row for each class and term of a slice, however many responses share them."""
    monkeypatch.setattr(bayes, "SLICE_SCORES", slice_scores)
    rows = [(["low", "pay"], [0.6, 0.8], ["Hours", "Staff"], [k % 2, 3]) for k in range(50)]
    columns = [pa.array(column) for column in zip(*rows)]
    batch = pa.RecordBatch.from_arrays(columns, names=["term", "weight", "label", "value"])
    found = [row for part in bayes._class_sums(iter([batch])) for row in part.to_pylist()]
    assert len(found) == (slices * 4 if slices > 1 else 6)
    sums = Counter()
    for row in found:
        sums[row["label"], row["class"], row["term"]] += row["n_ct"]
    low = {("Hours", 0, "low"): 15, ("Hours", 1, "low"): 15, ("Staff", 3, "low"): 30}
    pay = {("Hours", 0, "pay"): 20, ("Hours", 1, "pay"): 20, ("Staff", 3, "pay"): 40}
    assert sums == pytest.approx(low | pay)


@pytest.mark.parametrize("slice_scores", [1, 10_000])
def test_scores_match_the_formula(spark, monkeypatch, slice_scores):
    """Many labels and classes, in slices of any size, against one sum per class."""
    monkeypatch.setattr(bayes, "SLICE_SCORES", slice_scores)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["low", "pay", "shift", "rude", "noise", "late"], k=rng.randrange(1, 6))) for _ in range(60)]
    texts = sorted(set(texts))
    truth = [(t, f"label {k}", rng.randrange(1 + k)) for t in texts for k in range(12)]
    counts = features.term_counts(spark.createDataFrame([(t,) for t in texts], "response string"))
    vocabulary = features.top_vocabulary(counts, 5)
    idf = features.idf_weights(counts, vocabulary, len(texts))
    weights = features.tfidf(counts, idf)
    model = bayes.fit(weights, spark.createDataFrame(truth, "response string, label string, value bigint"), idf, 5)
    x = {}
    for r in weights.collect():
        x.setdefault(r.response, {})[r.term] = r.weight
    terms = {t for row in x.values() for t in row}
    expected, gaps = {}, {}
    for label in {k for _, k, _ in truth}:
        classes = {}
        for text, name, value in truth:
            if name == label:
                classes.setdefault(value, []).append(text)
        for text in texts:
            scores = {}
            for value, members in classes.items():
                seen = {t: sum(x.get(m, {}).get(t, 0) for m in members) for t in terms}
                total = sum(seen.values()) + 5
                scores[value] = math.log(len(members) / len(texts)) + sum(
                    w * math.log((seen[t] + 1) / total) for t, w in x.get(text, {}).items()
                )
            top = sorted(scores.values())[::-1]
            expected[text, label] = min(v for v, s in scores.items() if s >= top[0] - 1e-9)
            gaps[text, label] = top[0] - top[1] if len(top) > 1 else math.inf
    docs = spark.createDataFrame([(t,) for t in texts], "response string")
    assert {(r.response, r.label): r.predicted for r in bayes.predict(model, docs).collect()} == expected
    names = bayes.label_names(model)
    for row in bayes.margins(model, docs).collect():
        assert row.margin == pytest.approx([gaps[row.response, n] for n in names], abs=2e-6)


def test_long_texts_are_not_repeated_beside_their_terms(spark, monkeypatch):
    """Weights and marks reach the fit under short keys; results name the texts again."""
    text = " ".join(f"word{k}" for k in range(500))
    train = spark.createDataFrame([(text, [1]), ("pay", [0])], "response string, values array<bigint>")
    keys, fit = [], bayes.fit

    def watched(weights, truth, *rest):
        for table in (weights, truth):
            keys.extend(str(r.response) for r in table.select("response").collect())
        return fit(weights, truth, *rest)

    monkeypatch.setattr(bayes, "fit", watched)
    experiment = Experiment(train, ["Pay"], train.select("response"))
    assert {r.response: r.predicted for r in experiment.naive_bayes().collect()} == {text: 1, "pay": 0}
    assert len(keys) == 503 and max(map(len, keys)) < 30
    found = experiment.train_weights.collect()
    assert len(found) == 501 and {r.response for r in found} == {text, "pay"}


def test_vector_form_agrees(spark, tiny):
    _, vocab, idf, weights, _ = tiny
    vec = features.Vectorizer(vocab, idf)
    rows = vec.transform(spark.createDataFrame([("low salary",), ("x",)], "response string")).collect()
    by = {r.response: r.features for r in rows}
    assert round(by["low salary"][0], 6) == 0.605349 and round(by["low salary"][2], 6) == 0.795961
    assert by["x"].numNonzeros() == 0
