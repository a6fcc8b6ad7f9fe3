"""The corpus operators on small rows made up for the tests, odd ones included."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from reelhouse.llm import bpe, discriminant, jaccard, outliers, packing, pitman_yor, urls, vectors
from reelhouse.llm.rows import pack, unpack

DOCS = "doc_id long, text string, lang string, source string, kept string, n_words int, ids string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_text(rng, words):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8))) + rng.choice(["", "", "", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, rng.randint(60, 200)).capitalize(), "en", rng.choice("ab"), "x", 1, "y") for i in range(500)]
    rows += [(1000 + i, " ".join(w.upper() + "###" for w in made_up_text(rng, 90).split()), "en", "a", None, None, None) for i in range(30)]
    return rows + [(2000, None, None, None, None, None, None), (2001, "", "en", None, None, None, None), (None, rows[0][1], None, "a", None, None, None),
                   (2002, "a " * 500, "en", "a", None, None, None), rows[1], rows[1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


def test_quality_rules_reject_the_odd_ones(docs, rows):
    got = outliers.quality_rules(docs, min_rows=50).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept for r in got}
    assert not any(kept[i] for i in (*range(1000, 1030), 2000, 2001, 2002))
    assert sum(kept[i] for i in range(500)) >= 498


def test_quality_rules_reject_a_page_that_fills_a_third_of_a_source(spark):
    """The advertisement is made up for the test."""
    rng = random.Random(5)
    texts = [(i, made_up_text(rng, rng.randint(60, 200)).capitalize(), "en", "a") for i in range(325)]
    page = " ".join(w.upper() + rng.choice("!$") for w in made_up_text(rng, 80).split())
    got = outliers.quality_rules(spark.createDataFrame(texts + [(1000 + i, page, "en", "a") for i in range(175)], "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.kept for r in got if r.doc_id >= 1000) and all(r.kept for r in got if r.doc_id < 1000)


def test_classifier_on_held_out_rows(spark, docs):
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i in (*range(500), *range(1000, 1030))] + [(None, 1, 0), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = [r for r in discriminant.classify_quality(docs, labels).collect() if r.doc_id is not None and r.doc_id < 2000]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert np.mean([r.predicted == int(r.doc_id < 1000) for r in held]) > 0.95
    assert {r.score for r in discriminant.classify_quality(docs, labels.limit(0)).collect()} == {0.5}


ODD_TEXTS = ["", " ", "  a  b", "don't\n\n stop  ", "x" * 3000, "é ü " * 400, "1234 567" * 90, " \n" * 700, "日本語 テキスト" * 120, "end.\r\n\tNext  one's"]


@pytest.mark.parametrize("leaf", [1, 7, 64, 8192])
def test_tree_encoding_equals_the_library(leaf):
    ranks = {bytes(p): i for i, p in enumerate(bpe.load_codec(RANKS).pieces)}
    codec, whole = bpe.Codec(ranks, leaf_chars=leaf, cached_words=50), tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(leaf)
    for text in ODD_TEXTS + ["".join(rng.choice(" \n\tab'sé1.") for _ in range(300)) for _ in range(60)]:
        ids = np.frombuffer(codec.encode(text), np.uint32)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_packing_places_every_token_once(docs, rows):
    codec = bpe.load_codec(RANKS)
    pieces = packing.pack_documents(docs, RANKS, length=256).collect()
    taken = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    at = 0
    for sequence, offset, length in taken:
        assert sequence * 256 + offset == at and offset + length <= 256
        at += length
    assert at == sum(len(codec.encode(r[1] or "")) // 4 + 1 for r in rows)
    mine = sorted((p for p in pieces if p.doc_id == 5), key=lambda p: p.start)
    assert b"".join(bytes(p.ids) for p in mine) == codec.encode(rows[5][1]) + b"\1\0\0\0"


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((12, 32))
    x = (centers[rng.integers(0, 12, 400)] + rng.choice([.15, .3], (400, 1)) * rng.standard_normal((400, 32))).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 32, 0), (903, [None] + [1.0] * 31, 0), (904, [float("nan")] * 32, 0), (905, rows[0][1], None), (906, [1.0], 0)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block=60).collect()}
    good = [r for r in rows if r[0] <= 900]
    y = np.array([r[1] for r in good], float)
    y /= np.linalg.norm(y, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    want = ((y @ y.T >= .93) & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[r[0]].n_links for r in good])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(901, 907)) and got[900].component_id == got[0].component_id


def test_similar_documents_match_brute_force(spark, docs, rows):
    rng = random.Random(3)
    near = []
    for i in range(60):
        words = rows[i % 6][1].split()
        words[rng.randrange(len(words))] = "changed"
        near.append((3000 + i, " ".join(words), None, None, None, None, None))
    got = jaccard.similar_documents(docs.union(spark.createDataFrame(near, DOCS)), block=8).collect()
    sets = []
    for doc, text, *_ in rows + near:
        w = (text or "").split()
        sets.append((doc, {tuple(w[i:i + min(5, len(w))]) for i in range(len(w) - min(5, len(w)) + 1)} if w else set()))
    want = sorted(((doc, sum(bool(a) and len(a & b) >= .8 * len(a | b) for _, b in sets) - bool(a)) for doc, a in sets), key=repr)
    assert sorted(((r.doc_id, r.n_links) for r in got), key=repr) == want
    assert sum(w[1] for w in want) > 300


def test_model_beats_word_counts_on_held_out_rows(docs, rows):
    got = pitman_yor.score_texts(docs).collect()
    assert len(got) == len(rows)
    words = [t.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split() + [None] for t in (r[1] or "" for r in rows)]
    train = [w for r, ws in zip(rows, words) if r[0] is None or zlib.crc32(str(r[0]).encode()) % 5 != 1 for w in ws]
    counts = {}
    for w in train:
        counts[w] = counts.get(w, 0) + 1
    norm = np.log10(len(train) + .5 * (len(counts) + 1))
    want = {r[0]: (len(ws), sum(w in counts for w in ws), sum(np.log10(counts.get(w, 0) + .5) - norm for w in ws)) for r, ws in zip(rows, words)}
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], len(train))
        assert r.base_score == pytest.approx(want[r.doc_id][2])
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_model_tells_whole_words_apart(spark):
    """All first words end alike, and each settles the word after it."""
    rng = random.Random(4)
    names = ["".join(rng.choice("bcdfgklmprst") for _ in range(4)) for _ in range(40)]
    texts = [(i, " ".join(f"{n}ing {n[::-1]}o" for n in rng.choices(names, k=60))) for i in range(300)]
    got = [r for r in pitman_yor.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect() if r.held_out]
    assert sum(r.score for r in got) > -1.1 * sum(r.n_tokens for r in got) > 0.7 * sum(r.base_score for r in got)


def test_frequent_pairs_cost_one_entry_a_batch():
    texts = pa.RecordBatch.from_pydict({"_row": range(2000), "_id": range(2000), "train": [1] * 2000, "raw": [b"same words"] * 2000})
    (asked,) = pitman_yor._ask(1)(pitman_yor._batches(10**6)(iter([texts])))
    assert [unpack(v.as_py())[-1].tolist() for v in asked.column("value")] == [[2000] * 3]


def test_words_travel_as_numbers():
    texts = [[b"one two three", b"two"], [b"three four", b""]]
    batches = pa.table({"batch": [0, 1], "value": [pack(np.arange(2), np.ones(2, np.int64), np.array([len(t) for t in ts]), np.frombuffer(b"".join(ts), np.uint8)) for ts in texts]})
    spelled = pa.Table.from_batches(pitman_yor._spell(1)(iter(batches.to_batches())))
    told = [[{"place": x["place"], "value": x["value"]}] for x in pitman_yor._number(spelled).to_pylist()]
    asked = pa.Table.from_batches(pitman_yor._ask(1)(iter(batches.append_column("told", [told]).to_batches())))
    numbers = [np.cumsum(unpack(v.as_py())[0]).tolist() for v in asked.column("value")]
    assert [len(n) for n in numbers] == [4, 3] and set(numbers[0]) | set(numbers[1]) == set(range(5)) and len(set(numbers[0]) & set(numbers[1])) == 2


def test_pairs_stay_in_place_while_they_are_seated(spark, monkeypatch):
    plans, informed = [], pitman_yor.informed

    def seen(*args):
        out = informed(*args)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out
    monkeypatch.setattr(pitman_yor, "informed", seen)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(1, "a b a b"), (2, "b a")], "doc_id long, text string")
        assert pitman_yor.score_texts(docs, sweeps=1, samples=1).count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for plan in plans:
        kept = plan[plan.index("SortMergeJoin"):].split("Aggregate")[0]
        assert "Scan ExistingRDD" in kept and "Exchange" not in kept


def test_seating_moves_only_counts(spark, monkeypatch):
    tables = pitman_yor._tables

    def checked(*args):
        def run(batches):
            for batch in batches:
                assert "asked" not in batch.schema.names
                yield from tables(*args)(iter([batch]))
        return run
    monkeypatch.setattr(pitman_yor, "_tables", checked)
    docs = spark.createDataFrame([(1, "a b a b"), (2, "b a")], "doc_id long, text string")
    assert pitman_yor.score_texts(docs, sweeps=1, samples=1).count() == 2


def test_url_rules(spark):
    pages = [(i, f"https://{'spam' if i % 4 == 0 else 'fine'}.shop.example.com/{'win' if i % 2 == 0 else 'en'}/{i}") for i in range(400)]
    odd = [(900, "http://A.Example.NET/en/x?q"), (901, "http://x.net/a"), (902, "http://x.net"), (903, None), (904, "no scheme"), (905, "http://notnet/a"), (906, "ftp://b.example.com/de/1#z")]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(300)] + [(None, 0, 0)], "doc_id long, quality int, toxic int")
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages + odd, "page_id long, url string"), labels).collect()}
    assert all((got[i].verdict == "block") == (i % 4 == 0) for i in range(400))
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(900, 907)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("x.net", "/a", "net/", "block"), ("x.net", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("notnet", "/a", None, "allow"), ("b.example.com", "/de/1", "example.com/de/", "block")]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (outliers.quality_rules(none), discriminant.classify_quality(none, labels), bpe.round_trip(none, RANKS), packing.pack_documents(none, RANKS),
                  jaccard.similar_documents(none), pitman_yor.score_texts(none), urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), labels),
                  vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert found.count() == 0
