"""Sharding, spelling variants and hard negatives against brute force, on rows made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm import hard_negatives, sharding, variants

DOCS = "doc_id long, text string, shard string, size string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choice("aeglnrstüé") for _ in range(rng.randint(3, 9))) for _ in range(rng.randint(5, 400))) for _ in range(900)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    rows += [(2000 + i, "one page that many sites copy", None, None) for i in range(20)]
    return rows + [(3000, None, None, None), (3001, "", None, None), (None, texts[0], None, None), rows[1], rows[1], (3002, "word " * 4000, None, None)]


def test_shards_are_even_and_keep_equal_texts_together(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = sharding.assign_shards(docs, shards=8, carry=("doc_id", "text")).collect()
    assert sorted((repr(r.row.doc_id), r.size, r.tokens, r.text_crc32) for r in got) == sorted(
        (repr(i), len((t or "").encode()) + 1, len((t or "").split()), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    by_shard, by_text = {}, {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
        by_text.setdefault(r.row.text or "", set()).add(r.shard)
    assert set(by_shard) == set(range(8)) and all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    for tolerance, measure in ((.02, lambda r: r.size), (.1, lambda r: r.tokens), (.15, lambda r: 1)):
        sums = [sum(map(measure, s)) for s in by_shard.values()]
        assert max(sums) - min(sums) <= tolerance * np.mean(sums) + 1


def test_a_text_that_exceeds_a_shard_is_spread(spark):
    rows = [(i, "the same text in half of all rows") for i in range(500)] + [(i, f"text number {i} of its own kind") for i in range(500, 1000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shards=4).collect()
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= .02 * min(sizes.values())
    assert len({r.shard for r in got if r.row.doc_id < 500}) == 3


def test_written_shards_hold_whole_rows(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, DOCS)
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.select(*docs.columns).collect(), key=repr) == sorted(docs.collect(), key=repr)
    assert back.select("_shard").distinct().count() == 4


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abeinorstÉé") for _ in range(rng.randint(6, 10))) for _ in range(40)]
    texts = [" ".join(rng.choice(words[:12] if rng.random() < .8 else words) for _ in range(60)) for _ in range(60)]
    for i in range(0, 60, 2):  # a slip of the pen in every second text
        word = rng.choice(words[:12])
        at = rng.randrange(len(word))
        texts[i] += f". {(word[:at] + rng.choice(['', 'x', word[at] * 2]) + word[at + 1:]).upper()}; {word[:at]}y{word[at:]}!"
    texts += [None, "", texts[0], "ab" * 30_000, "aaaaaaaa aaaaaaaa aaaaaaa aaaaaaa"]
    got = variants.spelling_variants(spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int"), ratio=3).collect()

    def lower(w):
        return "".join(c.lower() if c.isascii() else c for c in w)
    n = {w: c for w, c in Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")).items() if len(w) >= 7 and c >= 2}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 3 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert len(got) == len(n) and sum(f is not None for f in form.values()) > 5


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 90)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((700, 6)).astype(np.float32)
    x[100:300] = x[100]  # ties
    rows = [(i, v.tolist(), int(i % 3), "x") for i, v in enumerate(x)]
    odd = [(710, None, 1, None), (720, [None] * 6, 1, None), (730, [float("inf")] * 6, 1, None), (740, x[0].tolist(), None, None),
           (None, x[0].tolist(), 1, None), rows[10], rows[10], (750, [1.0], 1, None), (760, [], 1, None), (770, [0.0] * 6, 1, None)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, score string"), anchor_every=10).collect()
    good = rows + [odd[-1]]
    ids, labels = (np.array([r[i] for r in good]) for i in (0, 2))
    whole = np.floor(256 * np.array([r[1] for r in good], float)).astype(int)
    want = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        other = order[labels[order] != labels[i]]
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fit = other[(100 * scores[other] >= 80 * scores[p]) & (scores[other] <= scores[p])][:5]
            want |= {(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fit)}
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 500


def test_empty_tables(spark, rows):
    none = spark.createDataFrame(rows, DOCS).limit(0)
    assert sharding.assign_shards(none).count() == variants.spelling_variants(none).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
