"""Conversation repair, periodic runs and toxicity against plain searches and held-out
texts. All texts and turns are made up for the test, insults included."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tagwright.llm import conversation_repair, periodic_runs, toxicity
from tagwright.llm.conversation_repair import Conversation

SPACE = " \t\n\v\f\r"


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        content = text.strip(SPACE)
        if not content:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if content[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns):
    """(cost, audit, repaired turns) by trying all series of edits."""
    faults = faults_of(turns)
    best = (4 * len(turns), "D" * len(turns), [])

    def fits(roles):
        return re.fullmatch("s?(ua)*u?", roles)

    def go(i, roles, cost, audit, kept):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit, kept), key=lambda b: b[:2])
        if i < len(turns):
            role, text = turns[i]
            extra = 3 * (faults[i] == "truncated")
            go(i + 1, roles, cost + 4, audit + "D", kept)
            if faults[i] not in ("blank", "duplicate"):
                if role and fits(roles + role[0]):
                    go(i + 1, roles + role[0], cost + extra, audit + "K", [*kept, (role, text)])
                for new in ("user", "assistant"):
                    if fits(roles + new[0]):
                        go(i + 1, roles + new[0], cost + 3 + extra, audit + "R", [*kept, (new, text)])
        if not audit.endswith("III"):
            for new in ("user", "assistant"):
                if fits(roles + new[0]):
                    go(i, roles + new[0], cost + 3, audit + "I", [*kept, (new, "")])

    go(0, "", 0, "", [])
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "user", "assistant", "", "tool"]
    texts = ["a.", "b", "", " ", "c!", "d.", "e.", "f"]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(6))] for _ in range(700)]


def test_repairs_are_the_cheapest(conversations):
    for turns in conversations:
        one, edits = Conversation(), []
        for number, turn in enumerate(turns):
            edits += one.add(number, *turn)
        edits += one.end()
        found = one.cost, "".join(e.kind for e in edits), [(e.role, e.text) for e in edits if e.kind != "D"]
        assert found == cheapest(turns), turns


def test_open_edits_stay_few():
    one, out = Conversation(), 0
    for number in range(20_000):
        role = ["user", "assistant"][number % 2 if number % 9 else 0]
        out += len(one.add(number, role, f"turn {number}" + "." * (number % 4 > 0)))
        assert number - out < 20
    assert len(one.seen) == 20_000


TURNS = "conv_id long, turn long, role string, text string, id string, step int"


def test_repaired_tables(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x", 1), (1, 1, "user", "Hello.", None, 1), (1, 3, "assistant", "Hi.", "x", 1),
        (1, 3, "assistant", "Hi.", "x", 1), (2, None, None, None, "x", 1), (2, 5, "user", "Why?", "x", 1),
        (None, 1, "user", "No id", "x", None),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in conversation_repair.repair_summaries(turns).collect()}
    assert found[1][1:8] == (1, 0, 1, 0, 1, 4, "KKKD")
    lines = "system:Be kind.\nuser:Hello.\nassistant:Hi."
    assert found[1].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert (found[2].blank, found[2].gaps, found[2].cost, found[2].audit) == (1, 0, 7, "DKI")
    assert (found[None].truncated, found[None].audit) == (1, "D")
    edited = conversation_repair.repaired_turns(turns).where("conv_id = 2").orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in edited] == [("D", "", ""), ("K", "user", "Why?"), ("I", "assistant", "")]
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_repair.repair_summaries(nothing).count() == conversation_repair.repaired_turns(nothing).count() == 0


def plain_runs(words):
    """(start, length, period) of all runs by comparing words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search(spark):
    rng, texts = random.Random(8), [None, "", " \n ", "x", "x " * 5, "x\t" * 6, "é 界 " * 5000, "a b c d " * 4 + "a"]
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(150):
            words += [str(rng.randrange(rng.choice([2, 5, 40]))) for _ in range(rng.randrange(1, 14))] * rng.randrange(1, 7)
        texts.append(" ".join(words))
    rows = [(k, t, "x", None) for k, t in enumerate(texts)] + [(None, texts[6], "y", 1), (7, texts[7], "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int")
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    for row in found:
        words = (texts[6 if row.doc_id is None else row.doc_id] or "").split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 10_000, 2)]
        assert [tuple(r) for r in row.runs] == runs
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert row.collapsed == collapsed
        digest = digests[row.doc_id]
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert digest.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        best = min(((-n, s, q) for s, n, q in runs), default=None)
        expected = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
        assert (digest.n_runs, *digest[2:6]) == (len(runs), *expected)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_toxicity_of_texts_not_seen(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choices(["ba", "do", "ki", "lu", "me", "ta"], k=3)) for _ in range(300)]
    insults = ["dolt", "oaf", *(f"grub{end}" for end in ("ling", "ber", "so", "ta", "ki", "mo", "ne"))]

    def text(toxic):
        words = rng.choices(plain, k=rng.randrange(20, 90))
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "!", "##"]))
        return " ".join(words).capitalize()

    rows = [(k, text(k % 5 == 0), k % 5 == 0, "x") for k in range(1200)]
    rows += [(2000, "Unheard words with a grubzor and one more grubwix.", True, "x"), (2001, None, None, None), (2002, "", False, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean, id string")
    model = toxicity.train(docs.where("doc_id < 800"))
    truth = {r[0]: r[2] for r in rows}
    found = toxicity.score(docs.where("doc_id >= 800"), model).collect()
    assert len(found) == 403 and all(0 <= r.score <= 1 for r in found)
    wrong = [r.doc_id for r in found if truth[r.doc_id] is not None and (r.score >= 0.5) != truth[r.doc_id]]
    assert len(wrong) <= 4 and 2000 not in wrong
    scores = {r.doc_id: r.score for r in found}
    assert scores[2001] == scores[2002] < 0.5
    assert toxicity.score(docs.limit(0), model).count() == 0
    one_class = toxicity.train(docs.where("not toxic"), toxic_share=0.2)
    assert toxicity.score(docs.where("doc_id = 0"), one_class).first().score == pytest.approx(0.2)


def test_sample_is_bounded(spark):
    labels = spark.range(500).select("id", F.when(F.col("id") < 400, F.col("id") % 2).cast("int").alias("toxic"))
    sample = toxicity.labelled_sample(labels, "id", per_class=30)
    assert [r["count"] for r in sample.groupBy("toxic").count().collect()] == [30, 30]
