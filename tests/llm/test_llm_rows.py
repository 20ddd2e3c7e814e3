"""Operators on small tables built here, odd rows included. All texts are made up."""

import glob
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwright.llm import identifiers, inner_products, near_duplicates
from tagwright.llm import packing, quality, segmentations, storage, token_counts, token_files
from tagwright.llm.shingles import words
from tagwright.llm.tokens import PieceEncoder

SCHEMA = "doc_id long, text string, lang string, id string, band int, n long"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and river stone cloud green walks under table".split()) + rng.choice(["", "", ",", str(rng.randrange(99))]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, rng.randrange(60, 140)) for _ in range(6)]
    near = base[0].replace("river", "stream", 1)
    odd = [None, "", " \n\t ", "x", "<|endoftext|> a  b", "é 界   ok\r\n\n", "longword" * 4000]
    return [*base, base[1], near, *odd, base[1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts, a null id, a repeated row, and extra columns named like inner ones."""
    rows = [(i, t, "en", "x", 1, None) for i, t in enumerate(texts)]
    rows += [(None, texts[2], None, None, None, None), rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_library_s_ids(name):
    encoder, rng = PieceEncoder(tokenizer(name)), random.Random(1)
    parts = [*" \n\t\r.,'<|!", "ab", " the", "'s", "é", "́", "　", "\x1c", "\x85", "<|endoftext|>"]
    samples = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    ids, lengths = encoder.encode(samples)
    expected = [encoder.tokenizer.encode(s, add_special_tokens=False).ids for s in samples]
    assert ids.tolist() == [i for one in expected for i in one]
    assert lengths.tolist() == encoder.lengths_of(samples).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts(docs, empty, texts, name):
    count = token_counts.token_lengths(tokenizer(name))
    found = token_counts.count_tokens(docs, tokenizer(name)).collect()
    assert len(found) == docs.count()
    for row in found:
        text = texts[2 if row.doc_id is None else row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count([text])[0])
    assert token_counts.count_tokens(empty, tokenizer(name)).count() == 0


def test_long_texts_are_cut_without_changing_the_count():
    from sentencepiece import SentencePieceProcessor

    path, text = tokenizer("piece_bpe_32k.model"), sentence(random.Random(2), 12_000)
    whole = SentencePieceProcessor(model_file=path).encode(text)
    assert token_counts.token_lengths(path)([text, "a"]).tolist() == [len(whole), 1]


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 24, 32])
def test_bits_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, np.uint32)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-width * len(ids) // 8)
    assert np.array_equal(token_files.unpack_bits(packed, width, len(ids)), ids)


def test_token_file_gives_single_documents():
    lengths = np.array([3, 0, 70_000, 5])
    ids = np.arange(lengths.sum()).astype(np.uint32) % 40_000
    file = token_files.TokenFile(token_files.file_bytes([None, 4, 7, 9], ids, lengths, 17))
    assert file.document(0).tolist() == [0, 1, 2] and len(file.document(1)) == 0
    assert np.array_equal(file.document(2), ids[3:70_003]) and file.document(3).tolist() == ids[-5:].tolist()


def test_token_files_round_trip(spark, docs, empty, texts, scratch):
    encoder = PieceEncoder(tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(docs, scratch + "/files", tokenizer("word_bpe_49k.json"))
    found = token_files.read_token_files(spark, scratch + "/files").orderBy("start").collect()
    keys = [r.doc_id for r in found]
    assert keys[0] is None and keys[1:] == sorted(k for k in keys if k is not None) and len(keys) == docs.count()
    start = 0
    for row in found:
        ids = encoder.encode([texts[2 if row.doc_id is None else row.doc_id] or ""])[0].tolist() + [1]
        assert (row.ids, row.start) == (ids, start)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_places_every_token_once(docs, empty, texts):
    path = tokenizer("byte_bpe_50k.json")
    encoder, found = PieceEncoder(path), packing.pack_documents(docs, path, capacity=64, group_tokens=2000).collect()
    by_doc, by_sequence = {}, {}
    for row in found:
        assert len(row.ids) == row.length > 0
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for key in [k for k in by_doc if k not in (None, 3)]:
        pieces = sorted(by_doc[key], key=lambda r: r.start)
        assert sum((p.ids for p in pieces), []) == encoder.encode([texts[key] or ""])[0].tolist() + [0]
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(3).integers(1, 129, 700)
    sums = np.bincount(packing.difference(sizes, 50), sizes)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 8


def jaccard_groups(texts, size):
    sets = {}
    for key, text in enumerate(texts):
        w = words(text)
        sets[key] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return sets, root


def test_near_duplicates_match_brute_force(docs, empty, texts):
    sets, root = jaccard_groups(texts, 2)
    for row in near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect():
        if row.doc_id is None:
            assert not row.kept and row.component_id == 2
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_quality_counts_match_brute_force(docs, empty, texts):
    found = quality.quality_verdicts(docs)
    assert found.columns == [*docs.columns, "quality"] and found.count() == docs.count()
    for row in found.where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        w = re.findall(r"[^ \t-\r]+", text)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert q.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (q.base_failed and q.kept)
    assert quality.quality_verdicts(empty).count() == 0


def test_identifiers_by_form_and_by_context(spark):
    # Invented people and numbers.
    known = [(i, f"Please ring me at +1 (555) 010-{1000 + i} today", "a") for i in range(8)]
    rows = known + [
        (20, "Please ring me at 555-0199-77 today", "a"),
        (21, "In version 12 of 2024, mail a.b@c.example.org or 10.0.0.256 or 10.0.0.25.", "a"),
        (22, "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "a"),
        (23, None, "a"), (None, "x@y.zz", None), (24, "a" * 50_000 + "", "a"), (20, None, "b"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    masked = {(r.doc_id, r.text_hash): r.text for r in identifiers.mask_identifiers(frame).collect()}
    assert len(masked) == len(rows) and masked[0, "a"] == "Please ring me at [PHONE] today"
    assert masked[20, "a"] == "Please ring me at [PHONE] today" and masked[20, "b"] is None
    assert masked[21, "a"] == "In version 12 of 2024, mail [EMAIL] or 10.0.0.256 or [IP]."
    assert masked[22, "a"] == "card [CARD] and 4111 1111 1111 1112"
    assert masked[None, None] == "[EMAIL]" and masked[24, "a"] == rows[-2][1]
    assert identifiers.mask_identifiers(frame.limit(0)).count() == 0


def test_identifiers_behind_one_word_or_another_number(spark):
    # Invented numbers behind varying words.
    openers = "amber birch cedar daisy elder fern grape hazel iris".split()
    rows = [(i, f"{w} Tel: +1 (555) 010-{1000 + i}") for i, w in enumerate(openers)]
    rows += [(20, "maple Tel: 555-0199-77"), (21, "Tel: 555-0188-66"), (22, "ring 555-0177-55 Tel 555-0166-44")]
    rows += [(30 + i, f"+1 (555) 020-{1000 + i} {w} evenings") for i, w in enumerate(["weekday"] * 9)]
    rows += [(40, "555-0155-33 weekday"), (41, "order 555-0144-22 shipped")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(frame).collect()}
    assert masked[20] == "maple Tel: [PHONE]" and masked[21] == "Tel: [PHONE]"
    assert masked[22] == "ring 555-0177-55 Tel [PHONE]"
    assert masked[40] == "[PHONE] weekday" and masked[41] == rows[-1][1]


def test_secrets_by_form_and_by_context(spark):
    # Secrets and card numbers drawn at random for this test.
    rng = random.Random(3)
    key = lambda n: "7" + "".join(rng.choices("0123456789abcdef", k=n - 2)) + "e"
    rows = [(i, f"set token = {key(40)}. Then go on") for i in range(9)]
    rows += [(20, "set token = 83-11-40-9x then"), (21, "token = 4111 1111 1111 1112"), (22, "token = 10.0.0.256 x")]
    rows += [(30, "version_1_1_1_1_1_1_1_1_1_1_1_1_1_1_1_1_1_1_1_1 " + "a1" * 20_000), (31, "plain" * 20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(frame).collect()}
    assert all(masked[i] == "set token = [SECRET]. Then go on" for i in range(9))
    assert masked[20] == "set token = [SECRET] then"
    assert all(masked[i] == text for i, text in rows if i > 20)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(300, 24)).round(1).tolist())]
    rows += [(400, rows[7][1]), (401, None), (402, [float("nan")] * 24), (403, [None, 1.0]), (404, [1.0, 2.0]), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = inner_products.top_inner_products(frame, F.col("vec_id") % 50 == 0).collect()
    whole = {i: np.floor(256 * np.array(v + [0.0] * (24 - len(v)))).astype(int) for i, v in rows if i is not None and i < 401 or i == 404}
    expected = set()
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert inner_products.top_inner_products(frame.limit(0), F.lit(True)).count() == 0


def test_inner_products_broadcast_one_block_at_most(spark, monkeypatch):
    """All vectors together are above the limit, one block is far below it."""
    monkeypatch.setattr(inner_products, "BLOCK_CELLS", 64 * 1024)
    monkeypatch.setattr(inner_products, "STEP", 100)
    v = np.random.default_rng(8).integers(-9, 10, (10_000, 64))
    v[1000:1020] = v[5]
    frame = spark.createDataFrame(list(enumerate((v / 256).tolist())), "vec_id long, embedding array<double>")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4m")
    try:
        found = inner_products.top_inner_products(frame, F.col("vec_id") % 50 == 0).collect()
    finally:
        spark.conf.set(limit, before)
    queries = np.arange(0, 10_000, 50)
    scores = v[queries] @ v.T
    scores[np.arange(200), queries] = -(10**9)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    expected = {(50 * q, n + 1, int(i), int(scores[q, i])) for q in range(200) for n, i in enumerate(best[q])}
    assert {tuple(r) for r in found} == expected


def test_segmentations_are_distinct_draws_without_replacement(docs, empty):
    lattice = segmentations.lattices(tokenizer("piece_bpe_32k.model"))
    lattice.learn({"▁the"} - set(lattice.first))
    first, weights, n = Counter(), 0.0, 3000
    probability = {}
    for seed in range(n):
        found = lattice.sample("▁the", 3, np.random.default_rng(seed))
        assert len({tuple(ids) for ids, _, _ in found}) == 3
        first[tuple(found[0][0])] += 1
        probability |= {tuple(ids): np.exp(p) for ids, p, _ in found}
        weights += sum(np.exp(p - inclusion) for _, p, inclusion in found)
    assert sum(probability.values()) == pytest.approx(1) and weights / n == pytest.approx(1, abs=0.05)
    assert all(abs(first[ids] / n - p) < 0.05 for ids, p in probability.items())
    rows = segmentations.sample_segmentations(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert all(r.round_trip for r in rows) and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert segmentations.sample_segmentations(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_lattices_of_many_words_give_each_path_its_share():
    """Against a plain sum over all ways to cut a word, in words with and without own pieces."""
    lattice = segmentations.Lattices(tokenizer("piece_bpe_32k.model"))
    model = lattice.model
    pieces = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def paths(word):
        if not word:
            return [((), 0.0)]
        found = []
        for n in range(1, len(word) + 1):
            ids = [pieces[word[:n]]] if word[:n] in pieces else []
            if n == 1 and not ids:
                ids = [int(lattice.byte[b]) for b in word[0].encode()]
            if ids:
                found += [((*ids, *rest), sum(lattice.weight[ids]) + p) for rest, p in paths(word[n:])]
        return found

    chosen = ["▁table", "▁x😀y", "▁", "▁界é", "\x00"]
    lattice.learn(set(chosen) | {f"▁other{n}" for n in range(50)})
    for word in chosen:
        all_paths = dict(paths(word))
        whole = np.logaddexp.reduce(list(all_paths.values()))
        drawn = lattice.sample_words([word], 1000, np.random.default_rng(1))
        assert {tuple(ids.tolist()) for ids, _, _ in drawn} == set(all_paths)
        assert all(p == pytest.approx(all_paths[tuple(ids.tolist())] - whole) for ids, p, _ in drawn)


def test_stored_tables_leave_no_shuffle_files(spark, scratch):
    def shuffled():
        root = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
        return {f for part in root.split(",") for f in glob.glob(f"{part}/blockmgr-*/*/shuffle_*.data")}

    frame = spark.range(1000).repartition(3, "id")
    before = shuffled()
    frame.write.parquet(f"{scratch}/plain")
    plain = shuffled()
    assert plain - before
    table = storage.written(frame, f"{scratch}/written")
    deadline = time.time() + 20
    while shuffled() - plain and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled() - plain
    assert table.count() == 1000
