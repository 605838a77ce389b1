"""Corpus operators against brute-force versions, exact round trips and held-out texts, on small made-up rows.

All texts, addresses, numbers and secrets here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import archives, decontaminate, forest, licenses, near_duplicates, packing, personal_data, quality, suffix_tree, token_files, words
from deskpulse.llm.components import connected_components
from deskpulse.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, id string, path string"  # with columns that clash with working names
WORDS = [f"w{n}" for n in range(400)]


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    base = _text(rng, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 60, 119)]
    rows = [None, "", "  \n ", "one", "ONE", "two words", " ".join(base), *near, " ".join(base).upper(), _text(rng, 30_000), *(_text(rng, n) for n in (5, 50, 300))]
    return [(n, t, "x", "y") for n, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*texts, (None, "a text without an id", None, None), texts[7]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encoded(texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary())
    return {n: plain.encode(t or "", add_special_tokens=False).ids for n, t, *_ in texts}


def test_components(spark):
    links = [(n, n + 1) for n in range(10, 60)] + [(5, 3), (3, 5), (8, 8), (100, 10), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, to long")).collect()}
    assert got == {**dict.fromkeys([*range(10, 61), 100], 10), 3: 3, 5: 3, 8: 8}


def test_near_duplicates_match_all_pairs(docs, empty, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)  # so that one group spans several blocks
    sets = {}
    for n, text, *_ in texts:
        w = (text or "").lower().split()
        sets[n] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {n: n for n in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    rows = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns


def test_packing_is_gapless_and_whole(docs, empty, encoded):
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary(), capacity=64).collect()
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(pieces.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 64)
        pieces[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == {n: [*ids, 2] for n, ids in encoded.items()}
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(empty, vocabulary()).count() == 0


def test_fullest_sequence_closes_first():
    fit = packing.BestFit(10, 2)
    assert [fit.place(n) for n in (6, 8, 7, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 7)]
    fit = packing.BestFit(10, 2)  # a full sequence closes none
    assert [fit.place(n) for n in (6, 8, 10, 2)] == [(0, 0), (1, 0), (2, 0), (1, 8)]


def test_token_files_round_trip(docs, empty, encoded, scratch_dir):
    manifest = token_files.write_tokens(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), f"file://{scratch_dir}/t", vocabulary(), file_tokens=500)
    start = 0
    for r in token_files.read_tokens(manifest).orderBy("doc_id").collect():
        assert (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, [*encoded[r.doc_id], 0])
        start += r.n_tokens
    ids = np.random.default_rng(1).integers(0, 1 << np.random.default_rng(2).integers(1, 32, 5000), dtype=np.uint32)
    token_files.write_token_file(f"{scratch_dir}/one.dac", [7], [ids])
    with token_files.TokenFile(f"{scratch_dir}/one.dac") as file:
        for at in (0, 511, 512, 4999):
            assert file.ids(at, at + 1)[0] == ids[at]
        assert (file.ids(100, 4100) == ids[100:4100]).all()
    assert token_files.token_store(empty, vocabulary()).count() == 0


def test_personal_data(spark):
    text = "Write to jo.do+x@mail.example.org, call +1 (555) 010-9999 or 10.0.0.256 10.0.0.7; card 4111 1111 1111 1111, token = \"abc123def\" at https://example.org/~jo."
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "@ + a@b 1.2.3"), (None, "9" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in personal_data.personal_data(df).collect()}
    assert found[1] == [("email", "jo.do+x@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("address", "https://example.org/~jo"), ("account", "abc123def")]
    assert not (found[2] or found[3] or found[None])
    masked = [r.text for r in personal_data.mask_personal_data(df).collect()]
    assert masked[0].startswith("Write to [EMAIL], call [PHONE] or 10.0.0.256 [IP]; card [CARD],") and masked[1] is None


def test_license_places(spark):
    df = spark.createDataFrame([(1, "x Released under the MIT License. mit license"), (2, "Licensed under the Apach Licence, Version 2.0"), (3, None), (4, "commit licenses")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, [(p.label, p.word, p.words, p.edits, p.exact_phrase) for p in r.places]) for r in licenses.license_places(df).collect()}
    assert got[1] == (8, [("mit", 1, 5, 0, False), ("mit", 4, 2, 0, True), ("mit", 6, 2, 0, True)])
    assert got[2] == (8, [("apache", 0, 8, 2, False)])
    assert got[3] == (0, []) and got[4] == (2, [])


def test_quality_on_held_out_texts(spark, empty):
    rng = random.Random(1)
    rows = [(n, " ".join(w + "!!" * (n % 2) for w in _text(rng, 40).split()), 1 - n % 2) for n in range(300)]
    df = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(df, df.where("doc_id < 200")).collect()}
    assert all((scores[n] >= 0.5) == good for n, _, good in rows[200:]) and 0 <= scores[900] <= 1
    assert {r.score for r in quality.quality_scores(df, df.where("false")).collect()} == {0.5}
    assert quality.keep_good_texts(empty, df).count() == 0


def test_text_scores(spark, docs, empty):
    rng = random.Random(2)
    passage = _text(rng, 60)
    rows = [(n, f"{_text(rng, 30)} {passage if n % 3 else ''}", n % 10 != 0) for n in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scored = suffix_tree.text_scores(df, F.col("learn")).collect()
    held = [r for r in scored if r.doc_id % 10 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) and all(r.n_tokens == len(rows[r.doc_id][1].split()) + 1 for r in scored)
    assert suffix_tree.text_scores(docs, F.lit(True)).count() == docs.count()
    assert suffix_tree.text_scores(empty, F.lit(True)).count() == 0


def test_text_scores_learn_from_runs_spread_over_batches(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(n, f"{_text(rng, 40)} rare{n % 20} follower{n % 20} {_text(rng, 40)}", True) for n in range(400)]
    rows += [(1000 + n, f"rare{n} follower{n}", False) for n in range(20)] + [(2000 + n, f"rare{n} follower{(n + 1) % 20}", False) for n in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scores = lambda: {r.doc_id: (r.n_known, r.base_score, r.score) for r in suffix_tree.text_scores(df, F.col("learn")).collect()}
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        shared = scores()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert all(shared[1000 + n][2] > shared[2000 + n][2] + 2 for n in range(20))
    monkeypatch.setattr(suffix_tree, "SHARED", 1e-3)  # nearly all of the tree is met in the join
    for doc, values in scores().items():
        assert values == pytest.approx(shared[doc])


def test_text_scores_learn_contexts_of_three_words(spark):
    rng = random.Random(7)
    rows = [(n, f"{_text(rng, 20)} start{n % 4} so it end{n % 4} it {_text(rng, 9)} it {_text(rng, 9)} it {_text(rng, 9)}", True) for n in range(2000)]
    rows += [(5000 + n, f"start{n} so it end{n}", False) for n in range(4)] + [(6000 + n, f"start{n} so it end{(n + 1) % 4}", False) for n in range(4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    score = {r.doc_id: r.score for r in suffix_tree.text_scores(df, F.col("learn")).collect()}
    assert all(score[5000 + n] > score[6000 + n] + 1.5 for n in range(4))


def test_text_scores_keep_no_counts_on_disk(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(suffix_tree, "new_work_dir", lambda *_: f"file://{scratch_dir}/scores")
    df = spark.createDataFrame([(n, "one two three four") for n in range(40)], "doc_id long, text string")
    scored = suffix_tree.text_scores(df, F.lit(True))
    assert sorted(os.listdir(f"{scratch_dir}/scores")) == ["texts", "tree"] and scored.count() == 40


def test_files_are_read_by_several_tasks(spark, scratch_dir, empty):
    df = spark.range(200).selectExpr("id doc_id", "id page_id", "concat('http://example.org/', id) url", "repeat(cast(id as string), 50) html", "repeat(cast(id as string), 50) text")
    archived = archives.read_archives(archives.write_archives(df, f"file://{scratch_dir}/w", file_bytes=1500))
    stored = token_files.read_tokens(token_files.write_tokens(df, f"file://{scratch_dir}/t", vocabulary(), file_tokens=600))
    for read in (archived, stored):
        assert read.count() == 200 and read.select(F.spark_partition_id()).distinct().count() > 5


def test_slow_texts_of_a_megabyte():
    notices = "Released under the MIT License. " * 30_000
    assert len(licenses.find_places(notices)[1]) == 60_000  # each has a phrase and a notice
    assert personal_data.find_spans("token" + " " * 1_000_000) == []  # takes hours where white space is searched again from each place


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {n: v.tolist() for n, v in enumerate(rng.normal(size=(300, 8)))} | {n: [1.0] * 8 for n in range(300, 330)}
    odd = [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [float("nan")] * 8), (904, [1.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found: dict = {}
    for r in forest.nearest(df, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    best = {q: sorted((n for n in vectors if n != q), key=lambda n: (np.linalg.norm(np.subtract(vectors[n], vectors[q])), n))[:5] for q in vectors if q % 10 == 0}
    assert found.keys() == best.keys() and found[310] == [300, 301, 302, 303, 304]
    assert np.mean([len({*found[q]} & {*best[q]}) / 5 for q in best]) >= 0.9
    assert forest.nearest(df.where("false"), F.lit(True)).count() == 0


def test_nearest_vectors_of_small_tables():
    for rows in (2, 8, 11, 13, 16):
        vectors, ids = np.random.default_rng(rows).normal(size=(rows, 8)), np.arange(rows)
        table, planes = {"vector": vectors, "id": ids, "row": ids}, forest.fit_planes(vectors)
        query, *_ = forest.search(forest.hash_index(table, planes), table, planes, 10)
        assert np.bincount(query).tolist() == [min(10, rows - 1)] * rows


def test_nearest_vectors_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 40)
    vectors = np.random.default_rng(6).normal(size=(100, 4))
    rows = [(n // 2, v.tolist()) for n, v in enumerate(vectors)]  # every id stands twice
    found = forest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 7, k=5, share=1.0).collect()
    expected = []
    for row in (14, 15):
        apart = sorted((float(np.linalg.norm(v - vectors[row])), n // 2) for n, v in enumerate(vectors) if n != row)
        expected += [(rank, other, round(score, 9)) for rank, (score, other) in enumerate(apart[:5], 1)]
    assert sorted((r.rank, r.vec_id, round(r.score, 9)) for r in found) == sorted(expected)


def test_archives_round_trip(spark, scratch_dir):
    long = "ä" * 600
    rows = [(1, "http://a/ b", long, 0), (2, None, long, 0), (3, "http://c", None, 0), (4, "http://d", "short", 0), (5, "http://e", "short", 0), (9, "http://f", long, 0), (None, "http://g", long, 0), (None, "http://h", "short", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    manifest = archives.write_archives(pages, f"file://{scratch_dir}/w", file_bytes=800)
    got = {r.url: r for r in archives.read_archives(manifest).collect()}
    for n, url, html, _ in rows:
        payload, revisit, n = (html or "").encode(), html == long and n != 9, (url or "about:blank").replace(" ", "%20")
        assert (got[n].payload_bytes, got[n].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[n].record_type, got[n].refers_to, got[n].html) == (("revisit", 9, None) if revisit else ("response", None, html or ""))
    assert manifest.count() > 1 and not [f for f in os.listdir(f"{scratch_dir}/w") if f.endswith(".tmp")]


def test_benchmark_passages(spark, docs, empty):
    rng = random.Random(3)
    items = [(n, _text(rng, 20 + 7 * n)) for n in range(6)]
    rows = [(n, f"{_text(rng, 11 * n)} {text} {_text(rng, 200)}") for n, text in items] + [(50, _text(rng, 5000)), (51, None), (52, items[3][1])]
    df, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*items, (7, None), (8, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in decontaminate.benchmark_passages(df, benchmark).collect()}
    assert got == {**{(n, n): (11 * n, 1.0) for n, _ in items}, (52, 3): (0, 1.0)}
    assert {r.doc_id for r in decontaminate.without_benchmark_passages(df, benchmark).collect()} == {50, 51}
    assert decontaminate.benchmark_passages(docs, benchmark.where("false")).count() == decontaminate.benchmark_passages(empty, benchmark).count() == 0


def test_benchmark_passages_at_every_place_and_length():
    rng = random.Random(8)
    items = [_text(rng, n) for n in (3, 5, 6, 9, 20, 37, 38, 61, 150, 304)] + [" ".join(["w1", "w2"] * 20)]
    found = decontaminate.Items(list(range(len(items))), pa.array(items))
    find = lambda texts: found.find(*words.shingle(*words.hash_words(*words.text_buffer(pa.array(texts))), decontaminate.SHINGLE))
    for before in range(9):  # words of another text that stand before the copies
        ahead = _text(rng, 5 + before)
        assert find([ahead, *items]) == [(n + 1, n, 0, 1.0) for n in range(len(items))]
        shorter = [" ".join(text.split()[:-2]) for text in items[4:10]]
        assert [hit[:3] for hit in find([ahead, *shorter])] == [(n + 1, n + 4, 0) for n in range(len(shorter))]


def test_benchmark_passages_match_all_windows():
    rng = random.Random(9)
    few = lambda n: rng.choices("ab", k=n)
    items = [few(n) for n in (12, 15, 30)] + [_text(rng, n).split() for n in (20, 45)]
    texts = [few(60), few(14)]
    for item in items * 4:
        copy = [*item]
        copy[rng.randrange(len(copy))] = "changed"
        texts.append([*few(rng.randrange(9)), *copy[rng.randrange(3) :], *few(rng.randrange(9))])
    cut = lambda text: [tuple(text[k : k + 5]) for k in range(len(text) - 4)]
    expected = []
    for (t, text), (i, item) in itertools.product(enumerate(map(cut, texts)), enumerate(map(cut, items))):
        size, own = min(len(item), len(text)), Counter(item)
        alike = [(own & (window := Counter(text[k : k + size]))).total() / (own | window).total() for k in range(len(text) - size + 1)]
        if max(alike) >= decontaminate.SIMILARITY:
            expected.append((t, i, alike.index(max(alike)), max(alike)))
    found = decontaminate.Items(list(range(len(items))), pa.array(map(" ".join, items)))
    assert expected and found.find(*words.shingle(*words.hash_words(*words.text_buffer(pa.array(map(" ".join, texts)))), 5)) == expected
