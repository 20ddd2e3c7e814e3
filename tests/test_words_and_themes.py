"""Word suggestions and themes against plain computations on small made-up answers."""

import math
import random

import numpy as np

from tagwright.operators import features, words


def one_edit(a: str, b: str) -> bool:
    letters = set(a + b)
    forms = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + x + a[i:] for i in range(len(a) + 1) for x in letters}
    forms |= {a[:i] + x + a[i + 1 :] for i in range(len(a)) for x in letters}
    forms |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in forms


def test_corrections_find_every_word_one_edit_away(spark):
    rng = random.Random(3)
    make = lambda: "".join(rng.choices("abcé日", k=rng.randrange(2, 7)))
    known = {make() for _ in range(150)} | {"manager", "pay", "leaf"}
    used = {w: rng.randrange(1, 5) for w in {make() for _ in range(300)} | {"mangaer", "pays", "pya", "aa" * 9000, "leafs"}}
    frame = spark.createDataFrame(list(used.items()), "word string, n_answers long")
    found = words.corrections(frame, spark.createDataFrame([(w,) for w in known], "word string"), 4)
    expected = set()
    for word in used:
        if len(word) in range(4, 9) and word not in known:
            near = sorted((-used.get(c, 0), c) for c in known if one_edit(word, c))
            expected |= {(word, n, c, used[word], -u) for n, (u, c) in enumerate(near, 1)}
    assert set(map(tuple, found.collect())) == expected
    assert ("mangaer", 1, "manager", used["mangaer"], 0) in expected


def test_known_words_include_reducible_forms(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    known = words.known_words(
        frame([("salaries", 1), ("runs", 1), ("leaves", 2)], "word string, n_answers long"), frame([("the",)], "word string"),
        frame([("tea", "drink")], "word string, replacement string"), frame([("salary",), ("leaf",)], "lemma string"),
        frame([("leaves", "leaf")], "form string, lemma string"),
    )
    assert {r.word for r in known.collect()} == {"salaries", "leaves", "the", "tea", "drink", "salary", "leaf"}


def test_like_words_match_the_definition(spark, monkeypatch):
    monkeypatch.setattr(words, "BLOCK", 7)
    monkeypatch.setattr(words, "CONTEXTS", 5)
    rng = random.Random(5)
    vocabulary = [f"w{k:02d}" for k in range(24)]
    answers = [rng.choices(vocabulary, range(1, 25), k=rng.randrange(0, 8)) for _ in range(300)]
    frame = spark.createDataFrame([(a,) for a in answers], "tokens array<string>")
    sets = [set(a) for a in answers if a]
    n = {w: sum(w in s for s in sets) for w in vocabulary}
    top = sorted(vocabulary, key=lambda w: (-n[w], w))[:20]

    def weight(a, b):
        both = sum(a in s and b in s for s in sets)
        ratio = len(sets) * both / (n[a] * n[b])
        return math.log(ratio) if a != b and ratio > 1 else 0.0

    rows = {a: np.array([weight(a, b) for b in top]) for a in top}
    expected = {}
    for a in top:
        norm = lambda x: np.sqrt(x @ x)
        scores = [(-round(float(rows[a] @ rows[b] / (norm(rows[a]) * norm(rows[b]))), 6), b) for b in top if b != a and norm(rows[a]) and norm(rows[b])]
        expected |= {(a, k): (b, -s) for k, (s, b) in enumerate(sorted(scores)[:5], 1) if s < 0}
    found = {(r.word, r["rank"]): (r.candidate, r.similarity) for r in words.like_words(frame, k=20).collect()}
    assert found == expected and len(found) > 50
