"""Language-model scoring with a hierarchical Pitman-Yor model of word pairs.

Every word is the context of the one after it. A context is a restaurant whose
customers are the words seen after it; all contexts share one parent restaurant
over single words, which draws from a uniform base. Gibbs sampling seats the
customers, and predictive probabilities are averaged over several seatings.

Pairs of words lie in a square of blocks: the context's hash names the row and the
word's the column, so a frequent word or context is spread over many blocks.
Given the state of all restaurants, each pair is seated on its own. A block sends its
table counts to the places that keep a column's words or a row's contexts, and
gets their new state back in the order it asked.

Texts travel in batches of some megabytes. A batch asks each block once for its
distinct pairs and adds up the answers itself, so a pair that every document
holds costs one number per batch. Words are numbered first, as numbers take fewer
bytes than hashes. Texts and pairs are laid out once and stay in their partitions:
what is asked and answered comes to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelhouse.llm.passages import words_of
from reelhouse.llm.rows import NO_ID, order_id, pack, unpack
from reelhouse.llm.superkmers import range_hashes
from reelhouse.session import checkpoint_root

DISCOUNT, STRENGTH = 0.7, 10.0
END_TOKEN = np.uint64(0x6A09E667F3BCC909)
STATE = "block long, words boolean, value binary, tables double, parents double, types long, tokens long"


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every token: words with A-Z in lower case, then one end per text."""
    text = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
    starts, ends = words_of(text)
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    words = np.bincount(doc, minlength=len(texts))
    at, last = np.arange(len(starts)) + doc, np.cumsum(words) + np.arange(len(texts))
    token, owner = np.empty(len(starts) + len(texts), np.uint64), np.empty(len(starts) + len(texts), np.int64)
    token[at], token[last], owner[at], owner[last] = range_hashes(text, starts, ends, 0), END_TOKEN, doc, np.arange(len(texts))
    return token, owner


def pairs_of(texts: list[bytes], side: int) -> tuple[np.ndarray, ...]:
    """Distinct pairs by block, word and context, and every token's pair and document.

    Returns the words' hashes, block, word and context of each pair, and pair and
    document of each token. A text's first word follows the end of another text.
    """
    token, owner = tokens_of(texts)
    words, word = np.unique(token, return_inverse=True)
    context = np.r_[word[-1], word[:-1]]
    place, n = (words % np.uint64(side)).astype(np.int64), len(words)
    keys, pair = np.unique(((place[context] * side + place[word]) * n + word) * n + context, return_inverse=True)
    return words, keys // (n * n), keys // n % n, keys % n, pair, owner


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers one after another and return its number of tables.

    ``opening`` is the weight of a new table. Where many already sit, an eighth as many
    arrive together, as the odds hardly move in between.
    """
    tables = np.minimum(customers, 1)
    waiting, seated = np.flatnonzero(customers > 1), 1
    while len(waiting):
        group = np.minimum(max(1, seated // 8), customers[waiting] - seated)
        new = opening[waiting] / (opening[waiting] + seated - discount * tables[waiting])
        tables[waiting] += rng.binomial(group, np.clip(new, 0, 1))
        seated += max(1, seated // 8)
        waiting = waiting[customers[waiting] > seated]
    return tables


def pack_counts(*arrays: np.ndarray) -> bytes:
    """Whole numbers from zero up, each array in as few bytes as its largest needs."""
    return pack(*[x.astype(np.min_scalar_type(int(x.max(initial=0)))) for x in arrays])


def steps_of(keys: np.ndarray) -> np.ndarray:
    """Differences of ascending keys, from zero on; they are smaller than the keys."""
    return np.diff(keys, prepend=np.uint64(0))


def unpack_counts(value: bytes) -> list[np.ndarray]:
    return [x.astype(np.int64) for x in unpack(value)]


def parent_opening(totals: dict) -> float:
    return (STRENGTH + DISCOUNT * totals["parents"]) / (totals["types"] + 1)


def context_opening(tables: np.ndarray) -> np.ndarray:
    return STRENGTH + DISCOUNT * tables


def prior(sent: np.ndarray, parents: np.ndarray, totals: dict) -> np.ndarray:
    """Probability of each word in the parent restaurant."""
    return (sent - DISCOUNT * parents + parent_opening(totals)) / (STRENGTH + totals["tables"])


def seat(block: int, step: int, seen: np.ndarray, word: np.ndarray, context: np.ndarray, state: dict, totals: dict) -> np.ndarray:
    """Tables of each pair of a block, drawn from the state before; equal arguments give equal tables."""
    weight = context_opening(state[False][0])[context] * prior(*state[True][:2], totals)[word]
    return draw_tables(seen, weight, DISCOUNT, np.random.default_rng([block, step]))


def _batches(batch_bytes: int):
    """Pack rows into batches, each named by its first row."""
    def send(rows: list[tuple]) -> pa.RecordBatch:
        ids, train, sizes = np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64), np.array([len(r[3]) for r in rows], np.int64)
        value = pack(ids, train, sizes, np.frombuffer(b"".join(r[3] for r in rows), np.uint8))
        return pa.RecordBatch.from_arrays([pa.array([rows[0][0]]), pa.array([value], pa.binary())], names=["batch", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("_row", "_id", "train", "raw")]):
                rows.append(tuple(x.as_py() for x in row))
                size += len(rows[-1][3]) + 1
                if size >= batch_bytes:
                    yield send(rows)
                    rows, size = [], 0
        if rows:
            yield send(rows)
    return run


def _open_batch(value: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    ids, train, sizes, text = unpack(value)
    text, stops = text.tobytes(), np.cumsum(sizes)
    return ids, train, [text[a:b] for a, b in zip(stops - sizes, stops)]


def _spell(side: int):
    """Send the hashes of each batch's words, in ascending order, to the places that number them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch.column("batch"), batch.column("value")):
                words = np.unique(tokens_of(_open_batch(value.as_py())[2])[0])
                place = (words % np.uint64(side)).astype(np.int64)
                found = np.unique(place)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([name.as_py()] * len(found), pa.int64()), pa.array([pack(words[place == p]) for p in found], pa.binary())],
                                                 names=["place", "batch", "value"])
    return run


def _number(table: pa.Table) -> pa.Table:
    """Number the different words of one place in the order of their hashes, and answer every batch."""
    parts = [unpack(v.as_py())[0] for v in table.column("value")]
    _, at = np.unique(np.concatenate(parts), return_inverse=True)
    values = [pack_counts(np.diff(part, prepend=0)) for part in np.split(at, np.cumsum([len(p) for p in parts])[:-1])]
    return pa.table({"batch": table.column("batch"), "place": table.column("place"), "value": pa.array(values, pa.binary())})


def _numbers(words: np.ndarray, side: int, told: pa.Scalar) -> np.ndarray:
    """The numbers that a batch was told for its words; each place counts from zero."""
    out, place = np.empty(len(words), np.uint64), (words % np.uint64(side)).astype(np.int64)
    for x in told:
        out[place == x["place"].as_py()] = np.cumsum(unpack_counts(x["value"].as_py())[0])
    return out


def _ask(side: int):
    """Send each batch's distinct pairs, with their counts in the texts learned from, to their blocks.

    Words go by the numbers in ``told``, or by their hashes where there is no such column.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (name, value) in enumerate(zip(batch.column("batch"), batch.column("value"))):
                _, train, texts = _open_batch(value.as_py())
                words, block, word, context, pair, owner = pairs_of(texts, side)
                if "told" in batch.schema.names:
                    words = _numbers(words, side, batch.column("told")[i])
                seen = np.bincount(pair, train[owner], len(block)).astype(np.int64)
                edges = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
                values = []
                for a, b in zip(edges, edges[1:]):
                    (w, wi), (u, ui) = (np.unique(x[a:b], return_inverse=True) for x in (word, context))
                    values.append(pack_counts(steps_of(words[w]), steps_of(words[u]), np.diff(wi, prepend=0), ui, seen[a:b]))
                yield pa.RecordBatch.from_arrays([pa.array(block[edges[:-1]]), pa.array([name.as_py()] * len(values), pa.int64()), pa.array(values, pa.binary())],
                                                 names=["block", "batch", "value"])
    return run


def _merge(batches: pa.Array, values: pa.Array) -> pa.Scalar:
    """Add up the pairs of one block, and note which of them each batch asked for."""
    parts = [unpack(v.as_py()) for v in values]
    for p in parts:
        p[:2] = [np.cumsum(x, dtype=np.uint64) for x in p[:2]]
    words, contexts = (np.unique(np.concatenate([p[i] for p in parts])) for i in (0, 1))
    keys, pair = np.unique(np.concatenate([np.searchsorted(words, p[0])[np.cumsum(p[2], dtype=np.int64)] * len(contexts) + np.searchsorted(contexts, p[1])[p[3]] for p in parts]), return_inverse=True)
    seen = np.bincount(pair, np.concatenate([p[4] for p in parts])).astype(np.int64)
    counts = pack_counts(steps_of(words), steps_of(contexts), np.diff(keys // len(contexts), prepend=0), keys % len(contexts), seen)
    asked = pack(batches.to_numpy(), np.array([len(p[2]) for p in parts]), np.diff(pair, prepend=0).astype(np.int32))
    return pa.scalar({"counts": counts, "asked": asked})


def _open_counts(value: bytes) -> tuple[np.ndarray, ...]:
    """Numbers of a block's words and contexts, and word, context and count of each pair."""
    words, contexts, *pairs = unpack(value)
    words, contexts = (np.cumsum(x, dtype=np.uint64) for x in (words, contexts))
    word, context, seen = (x.astype(np.int64) for x in pairs)
    return words, contexts, np.cumsum(word), context, seen


def _states(told: pa.Scalar) -> dict[int, dict[bool, list[np.ndarray]]]:
    """What a block was told: by step, the arrays of its contexts (False) and words (True)."""
    out = {}
    for x in told:
        out.setdefault(x["step"].as_py(), {})[x["words"].as_py()] = unpack_counts(x["value"].as_py())
    return out


def _tables(side: int, step: int, totals: dict | None):
    """Seat the pairs of each block and send the tables of its words and contexts to where these are kept.

    In the first step every pair has one table, and the customers are sent too. Later
    steps name words and contexts by their ranks in that place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (block, value) in enumerate(zip(batch.column("block").to_pylist(), batch.column("counts"))):
                words, contexts, word, context, seen = _open_counts(value.as_py())
                sent = [np.minimum(seen, 1), seen]
                if step:
                    state = _states(batch.column("told")[i])[step - 1]
                    sent = [seat(block, step, seen, word, context, state, totals)]
                    words, contexts = (np.cumsum(state[x][-1]).astype(np.uint64) for x in (True, False))
                values = [pack_counts(steps_of(keys), *[np.bincount(at, x, len(keys)).astype(np.int64) for x in sent])
                          for keys, at in ((words, word), (contexts, context))]
                yield pa.RecordBatch.from_arrays([pa.array([block % side, side + block // side]), pa.array([block] * 2), pa.array(values, pa.binary())],
                                                 names=["place", "block", "value"])
    return run


def _settle(side: int, step: int, totals: dict | None):
    """Add up the tables of one place's words or contexts, seat the parent's customers, and answer every block."""
    def run(table: pa.Table) -> pa.Table:
        place, blocks = table.column("place")[0].as_py(), table.column("block").to_pylist()
        parts = [unpack(v.as_py()) for v in table.column("value")]
        keys, at = np.unique(np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts]), return_inverse=True)
        sums = [np.bincount(at, np.concatenate(x), len(keys)).astype(np.int64) for x in list(zip(*parts))[1:]]
        found = [0, 0, 0, 0]
        if place < side:
            parents = np.minimum(sums[0], 1) if step == 0 else draw_tables(sums[0], np.full(len(keys), parent_opening(totals)), DISCOUNT, np.random.default_rng([place, step]))
            sums.insert(1, parents)
            found = [sums[0].sum(), parents.sum(), (sums[0] > 0).sum(), sums[2].sum() if step == 0 else 0]
        values = [pack_counts(*[x[part] for x in sums], np.diff(part, prepend=0)) for part in np.split(at, np.cumsum([len(p[0]) for p in parts])[:-1])]
        kinds = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
        once = [pa.array([x.item() if i == 0 and place < side else 0 for i in range(len(blocks))], kind) for x, kind in zip(map(np.asarray, found), kinds)]
        return pa.table([pa.array(blocks, pa.int64()), pa.array([place < side] * len(blocks)), pa.array(values, pa.binary()), *once],
                        names=["block", "words", "value", "tables", "parents", "types", "tokens"])
    return run


def _answer(steps: range, totals: list[dict]):
    """Tell each batch the log10 probability of the pairs it asked for, and their words' counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (block, value, asked) in enumerate(zip(batch.column("block").to_pylist(), batch.column("counts"), batch.column("asked"))):
                _, _, word, context, seen = _open_counts(value.as_py())
                states = _states(batch.column("told")[i])
                customers, words = states[0][False][1], states[0][True][2]
                mean = np.zeros(len(seen))
                for step in steps:
                    tables, now = seat(block, step, seen, word, context, states[step - 1], totals[step - 1]), states[step]
                    back = context_opening(now[False][0])[context] * prior(*now[True][:2], totals[step])[word]
                    mean += (seen - DISCOUNT * tables + back) / (STRENGTH + customers[context]) / len(steps)
                names, sizes, pair = unpack(asked.as_py())
                score, known = np.log10(mean).astype(np.float32), words[word]
                values = [pack(score[part], known[part].astype(np.min_scalar_type(int(known.max())))) for part in np.split(np.cumsum(pair), np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([block] * len(names), pa.int64()), pa.array(values, pa.binary())], names=["batch", "block", "value"])
    return run


def _score(side: int):
    """Add up the answers for each text of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, told in zip(batch.column("value"), batch.column("told")):
                ids, train, texts = _open_batch(value.as_py())
                *_, pair, owner = pairs_of(texts, side)
                answers = [unpack(x["value"].as_py()) for x in sorted(told, key=lambda x: x["block"].as_py())]
                score, words = (np.concatenate(x)[pair].astype(float) for x in zip(*answers))
                sums = [np.bincount(owner, x, len(ids)) for x in (np.ones(len(pair)), words > 0, np.log10(words + 0.5), score)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(train == 0), *[pa.array(s) for s in sums]], names=["_id", "held_out", "n", "known", "base", "score"])
    return run


def lay_out(rows: DataFrame) -> DataFrame:
    """Checkpoint rows that are dealt out by a column, so that joins on it leave them in place.

    Spark only keeps the partitioning of a plan that does not adapt while it runs.
    """
    conf = rows.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return rows.checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def informed(rows: DataFrame, key: str, messages: DataFrame) -> DataFrame:
    """Add to each row what it is told: all messages with its key."""
    told = messages.groupBy(key).agg(F.collect_list(F.struct(*[c for c in messages.columns if c != key])).alias("told"))
    return rows.join(told, key)


def score_texts(docs: DataFrame, folds: int = 5, held_fold: int = 1, sweeps: int = 6, samples: int = 4,
                batch_bytes: int = 8_000_000, block_bytes: int = 8_000_000) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), and that of a smoothed count of single words.

    The model learns from rows whose crc32 of the id, modulo ``folds``, is not
    ``held_fold``; rows without an id are learned from. Returns doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score and score. A missing or empty text
    is one end token; repeated rows are learned from and scored each. Probabilities
    are averaged over ``samples`` seatings after ``sweeps`` others.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    source = docs.select(F.monotonically_increasing_id().alias("_row"), order_id("doc_id").alias("_id"), (~held).cast("long").alias("train"),
                         F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("raw"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = math.ceil(math.sqrt(max(spark.sparkContext.defaultParallelism, size / block_bytes)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    batches = lay_out(source.mapInArrow(_batches(batch_bytes), "batch long, value binary").repartition(parts, "batch"))
    numbers = batches.mapInArrow(_spell(side), "place long, batch long, value binary").groupBy("place").applyInArrow(_number, "batch long, place long, value binary")
    asked = informed(batches, "batch", numbers).mapInArrow(_ask(side), "block long, batch long, value binary")
    merge = arrow_udf(_merge, "counts binary, asked binary")
    pairs = lay_out(asked.repartition(parts, "block").groupBy("block").agg(merge("batch", "value").alias("pairs")).select("block", "pairs.*"))
    counts = pairs.select("block", "counts")  # what the batches asked is only needed for the answers

    state, states, totals = None, [], []
    for step in range(sweeps + samples + 1):
        last = totals[-1] if totals else None
        sent = (informed(counts, "block", state) if step else counts).mapInArrow(_tables(side, step, last), "place long, block long, value binary")
        state = sent.groupBy("place").applyInArrow(_settle(side, step, last), STATE).withColumn("step", F.lit(step)).checkpoint()
        found = state.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tables", "parents", "types", "tokens")]).first().asDict()
        totals.append(found)
        state = state.select("block", "step", "words", "value")
        if step == 0 or step >= sweeps:  # the answers need no others
            states.append(state)
    steps, tokens, types = range(sweeps + 1, sweeps + samples + 1), totals[0]["tokens"], totals[0]["types"]
    answers = informed(pairs, "block", reduce(DataFrame.unionByName, states)).mapInArrow(_answer(steps, totals), "batch long, block long, value binary")
    scores = informed(batches, "batch", answers).mapInArrow(_score(side), "_id long, held_out boolean, n double, known double, base double, score double")
    norm = float(np.log10(tokens + 0.5 * (types + 1)))
    return scores.select(F.nullif("_id", F.lit(NO_ID)).alias("doc_id"), "held_out", F.col("n").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
                        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("n") * norm).alias("base_score"), "score")
