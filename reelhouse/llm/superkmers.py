"""Finding windows that repeat across documents, without moving each window on its own.

Consecutive windows that share a minimiser (the smallest hash among the short
grams inside the window) travel together as one packed string, to the bucket that
the minimiser names. Equal windows have equal minimisers, so they always meet.
Buckets hold a few megabytes each, unless a passage stands in many documents: the
strings across its edges differ from document to document and share a bucket.

Most strings of most texts occur once, and packed strings overlap, so together they
are longer than the texts. Short hashes therefore meet first: a shared window holds
its minimiser and, on one side of it, at least half of what remains. Only strings with
such a half that occurs again travel.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.llm.rows import order_id, pack, unpack

#: No UTF-8 text holds this byte, so it ends each text and each packed string.
END = 255
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 2**64))
SPANS = "_id long, _hash long, first int, last int"
LOW = np.uint64(2**32 - 1)
#: Pieces in which a bucket is searched, so that its sorted positions fit a processor's cache.
PIECES = 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        x, span = np.minimum(x[:-span], x[span:]), span * 2
    return np.minimum(x[:len(x) - width + span], x[width - span:]) if width > span else x


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (STEP, BACK))


def range_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hash of each byte range, from prefix sums of a polynomial over the bytes."""
    table = mix(np.arange(256, dtype=np.uint64) + np.uint64(seed * 256 + 1))
    up, down = powers(1 << len(text).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(table[text] * up[:len(text)])]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Marks the values that ``known``, which is sorted, holds."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all given slices, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass
class Runs:
    """Windows that travel together: bytes ``[start, stop)`` of the text, from window ``first`` of document ``doc``."""

    start: np.ndarray
    stop: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def take(self, index: np.ndarray) -> Runs:
        return Runs(*[getattr(self, f)[index] for f in self.__dataclass_fields__])


def run_edges(minimum: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of valid neighbours with one minimiser."""
    same = valid[1:] & valid[:-1] & (minimum[1:] == minimum[:-1])
    return np.flatnonzero(valid & ~np.r_[False, same][:len(valid)]), np.flatnonzero(valid & ~np.r_[same, False][:len(valid)])


def halves(gram: np.ndarray, low: np.ndarray, first: np.ndarray, last: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, run, which) of the strings that end (1) or begin (2) with a run's minimiser and hold ``side`` units more.

    ``low`` is the smallest of the ``gram`` hashes in each window, and runs span the windows ``first`` to ``last``.
    """
    if not len(first):
        return first, first, first.astype(np.uint64)
    width = len(gram) - len(low) + 1
    around = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(~sliding_min(~np.r_[around, low, around], width) == gram)
    run, owner, rest = np.searchsorted(first, at, side="right") - 1, np.full(len(at), -1), np.arange(len(at))
    while len(rest):  # the runs whose windows hold the place, last one first
        rest = rest[(run[rest] >= 0) & (last[run[rest]] + width > at[rest])]
        hit = low[first[run[rest]]] == gram[at[rest]]
        owner[rest[hit]] = run[rest[hit]]
        rest = rest[~hit]
        run[rest] -= 1
    at, owner = at[owner >= 0], owner[owner >= 0]
    start, owner, which = np.r_[at - side, at], np.r_[owner, owner], np.repeat(np.array([1, 2], np.uint64), len(at))
    inside = (start >= 0) & (start + side < len(gram))
    return start[inside], owner[inside], which[inside]


def surplus_copies(text: np.ndarray, runs: Runs, order: np.ndarray) -> np.ndarray:
    """Marks strings that equal two others, of which one lies in an earlier document.

    Their windows all repeat, and the two that stay stand for them, so a string
    that fills a third of the corpus is soon down to two copies per task.
    """
    sizes, key = runs.stop - runs.start, range_hashes(text, runs.start, runs.stop, 0)
    by = np.lexsort((order[runs.doc], key))
    new = np.r_[True, key[by][1:] != key[by][:-1]]
    head = np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))
    late = np.flatnonzero(np.arange(len(by)) - head >= 2)
    mark = np.zeros(len(by), bool)
    if len(late):
        mine, first, second = by[late], by[head[late]], by[head[late] + 1]
        good = ((sizes[mine] == sizes[first]) & (sizes[mine] == sizes[second])
                & (order[runs.doc[mine]] > order[runs.doc[first]]) & (order[runs.doc[second]] > order[runs.doc[first]]))
        mine, first, second = mine[good], first[good], second[good]
        for i in range(0, len(mine), 20_000):
            a, b, c = mine[i:i + 20_000], first[i:i + 20_000], second[i:i + 20_000]
            if len(a):
                x, y, z = (text[slices(runs.start[k], sizes[a])] for k in (a, b, c))
                differs = np.add.reduceat((x != y) | (x != z), np.r_[0, np.cumsum(sizes[a])[:-1]])
                mark[a[differs == 0]] = True
    return mark


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def keyed_texts(docs: DataFrame, carry: Column, total: int, part_bytes: int = 2_000_000) -> DataFrame:
    """(part, row, raw, ``_id``, ``_hash``): what ``carry`` takes along, the text's bytes, the row's key and its part of about ``part_bytes``."""
    keyed = docs.select(carry.alias("row"), F.col("text").cast("binary").alias("raw"), order_id("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    return keyed.select(part_of(total, part_bytes), "*")


def part_of(total: int, part_bytes: int = 2_000_000) -> Column:
    return F.pmod(F.xxhash64("_id", "_hash"), F.lit(total // part_bytes + 1)).alias("part")


def pack_hashes(hashes: np.ndarray) -> tuple[bytes, int]:
    """Sorted 32-bit hashes as differences, byte by byte, since their high bytes are mostly zero, and their number."""
    steps = np.diff(hashes.astype(np.uint32), prepend=np.uint32(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True), len(steps)


def unpack_hashes(value: bytes, size: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(value, decompressed_size=4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)


def cut_pieces(table: pa.Table, cut: Callable, piece_bytes: int = 125_000) -> tuple[np.ndarray, ...]:
    """Ids, hashes, text, runs, minimisers and halves (hash and run) of a part, cut in pieces that fit a processor's cache."""
    table = table.filter(table.column("raw").is_valid())
    ids, hashes = (table.column(c).to_numpy() for c in ("_id", "_hash"))
    texts = [raw.as_py() + b"\xff" for raw in table.column("raw")]
    ends = np.cumsum([0, *map(len, texts)])
    text, found, runs, first = np.frombuffer(b"".join(texts), np.uint8), [], 0, 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(ends, ends[first] + piece_bytes)))
        part, minimiser, half, owner = cut(text[ends[first]:ends[min(stop, len(texts))]], ends[first:stop + 1] - ends[first], True)
        found.append((part.start + ends[first], part.stop + ends[first], part.doc + first, part.first, part.windows, minimiser, half, owner + runs))
        runs, first = runs + len(part.start), stop
    *fields, minimiser, half, owner = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 8
    return ids, hashes, text, Runs(*fields), minimiser, half, owner


def repeated_spans(texts: DataFrame, total: int, cut: Callable[[np.ndarray, np.ndarray, bool], tuple],
                   judge: Callable[[np.ndarray, Runs, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
                   bucket_bytes: int = 2_000_000, hashed_bytes: int = 16_000_000) -> DataFrame:
    """(``_id``, ``_hash``, first, last): windows of a row of ``keyed_texts`` that also start in a row with a smaller id.

    ``cut`` turns a text (bytes, with the offsets of its documents) into runs and
    their minimisers and, if asked, the hashes of their halves with the run of each;
    ``judge`` gets the text of all strings with some minimisers, which its runs fill
    in order, and the documents' ids, and returns run, first and last window of
    what repeats.
    """
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, places = max(least, total // bucket_bytes), np.uint64(max(least, total // hashed_bytes))

    def short(half: np.ndarray) -> np.ndarray:
        """Place where a hash meets its equals, then the 32 bits that are compared there."""
        return (half & LOW) % places << np.uint64(32) | half >> np.uint64(32)

    def ask(table: pa.Table) -> pa.Table:
        keys = np.unique(short(cut_pieces(table, cut)[5].astype(np.uint64)))
        place = (keys >> np.uint64(32)).astype(np.int64)
        edges = np.r_[0, np.flatnonzero(np.diff(place)) + 1, len(place)] if len(place) else np.zeros(1, int)
        values = [pack_hashes(keys[a:b] & LOW) for a, b in zip(edges, edges[1:])]
        return pa.table([pa.array(place[edges[:-1]] if len(place) else place), pa.array([table.column("part")[0].as_py()] * len(values), pa.int64()),
                         pa.array([v[0] for v in values], pa.binary()), pa.array([v[1] for v in values], pa.int64())], names=["place", "part", "hashes", "size"])

    def compare(table: pa.Table) -> pa.Table:
        """Tell each part which of its hashes other parts have too."""
        parts = [unpack_hashes(v.as_py(), n.as_py()) for v, n in zip(table.column("hashes"), table.column("size"))]
        known = np.sort(np.concatenate(parts))
        twice = np.unique(known[1:][known[1:] == known[:-1]])
        values = [pack_hashes(p[among(p, twice)]) for p in parts]
        return pa.table([table.column("place"), table.column("part"), pa.array([v[0] for v in values], pa.binary()), pa.array([v[1] for v in values], pa.int64())],
                        names=["place", "part", "hashes", "size"])

    def send(table: pa.Table, told: pa.Table) -> pa.Table:
        ids, hashes, text, runs, minimiser, half, owner = cut_pieces(table, cut)
        keys, at, count = np.unique(short(half.astype(np.uint64)), return_inverse=True, return_counts=True)
        twice = [unpack_hashes(v.as_py(), n.as_py()).astype(np.uint64) | np.uint64(p.as_py()) << np.uint64(32)
                 for p, v, n in zip(*[told.column(c) for c in ("place", "hashes", "size")])]
        again = (count > 1) | among(keys, np.sort(np.concatenate(twice)) if twice else keys[:0])
        live = np.unique(owner[again[at]]).astype(np.int64)
        runs, minimiser = runs.take(live), minimiser[live]
        surplus = surplus_copies(text, runs, ids) if len(live) else np.zeros(0, bool)
        settled, runs = runs.take(np.flatnonzero(surplus)), runs.take(np.flatnonzero(~surplus))
        rest, goal = (x.astype(np.int64) for x in np.divmod(minimiser[~surplus].astype(np.uint64), np.uint64(buckets)))
        piece = (rest % PIECES).astype(np.uint8)
        by = np.argsort(goal, kind="stable")
        runs, goal, piece = runs.take(by), goal[by], piece[by]
        edges = np.r_[0, np.flatnonzero(np.diff(goal)) + 1, len(goal)] if len(goal) else np.zeros(1, int)
        out = [(int(goal[a]), runs.take(np.arange(a, b)), piece[a:b], True) for a, b in zip(edges, edges[1:])]
        if len(settled.start):
            out.append((int(hashes[0] % buckets), settled, piece[:0], False))
        values = []
        for _, part, pieces, travels in out:
            used, doc = np.unique(part.doc, return_inverse=True)
            sizes = part.stop - part.start
            body = text.take(slices(part.start, sizes)) if travels else np.zeros(0, np.uint8)
            values.append(pack(ids[used], hashes[used], np.diff(doc, prepend=0).astype(np.int32), part.first.astype(np.int32),
                               part.windows.astype(np.int32), sizes.astype(np.int32), pieces, body))
        return pa.table([pa.array([o[0] for o in out], pa.int64()), pa.array(values, pa.binary())], names=["bucket", "strings"])

    def meet(table: pa.Table) -> pa.Table:
        ids, hashes, doc, first, windows, sizes, piece, body = [], [], [], [], [], [], [], []
        found, base = [], 0
        for value in table.column("strings"):
            i, h, d, f, w, s, p, text = unpack(value.as_py())
            d = np.cumsum(d)
            if not len(text):
                found.append((i[d], h[d], f, f + w - 1))
                continue
            for to, x in zip((ids, hashes, doc, first, windows, sizes, piece, body), (i, h, d + base, f, w, s, p, text)):
                to.append(x)
            base += len(i)
        if ids:
            ids, hashes, doc, first, windows, sizes, piece, body = map(np.concatenate, (ids, hashes, doc, first, windows, sizes, piece, body))
            stop = np.cumsum(sizes, dtype=np.int64)
            runs = Runs(stop - sizes, stop, doc, first, windows)
            surplus = surplus_copies(body, runs, ids)
            whole = runs.take(np.flatnonzero(surplus))
            found.append((ids[whole.doc], hashes[whole.doc], whole.first, whole.first + whole.windows - 1))
            for p in np.unique(piece[~surplus]):
                # The strings of a piece move together, so that runs and text are one sequence.
                some = runs.take(np.flatnonzero(~surplus & (piece == p)))
                sizes = some.stop - some.start
                text = body.take(slices(some.start, sizes))
                some.stop = np.cumsum(sizes)
                some.start = some.stop - sizes
                run, a, b = judge(text, some, ids)
                found.append((ids[some.doc[run]], hashes[some.doc[run]], some.first[run] + a, some.first[run] + b))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table({"_id": columns[0], "_hash": columns[1], "first": columns[2].astype(np.int32), "last": columns[3].astype(np.int32)})

    grouped, hashed = texts.groupBy("part"), "place long, part long, hashes binary, size long"
    told = grouped.applyInArrow(ask, hashed).groupBy("place").applyInArrow(compare, hashed).filter("size > 0")
    strings = grouped.cogroup(told.groupBy("part")).applyInArrow(send, "bucket long, strings binary")
    return strings.groupBy("bucket").applyInArrow(meet, SPANS)


def spans_of(valid: np.ndarray, run: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group marked windows into (run, first, last), counted from the run's start."""
    at = np.flatnonzero(valid)
    if not len(at):
        return at, at, at
    breaks = (np.diff(at) != 1) | (run[at[1:]] != run[at[:-1]])
    a, b = at[np.r_[True, breaks]], at[np.r_[breaks, True]]
    return run[a], a - start[run[a]], b - start[run[a]]


def with_spans(texts: DataFrame, total: int, spans: DataFrame, apply: Callable[[bytes, np.ndarray | None], tuple], schema: StructType) -> DataFrame:
    """``row`` of each text and what ``apply`` makes of its bytes and the (first, last) windows found in it, or none.

    ``schema`` holds the columns that ``apply`` returns.
    """
    kinds = to_arrow_schema(schema)

    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by([("_id", "ascending"), ("_hash", "ascending")])
        keys, windows = (np.stack([found.column(c).to_numpy() for c in names], axis=1) for names in (("_id", "_hash"), ("first", "last")))
        edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)] if len(keys) else np.zeros(1, int)
        of = {tuple(keys[a].tolist()): windows[a:b] for a, b in zip(edges, edges[1:])}
        out = [apply(raw or b"", of.get(key)) for raw, *key in zip(*[table.column(c).to_pylist() for c in ("raw", "_id", "_hash")]) for key in [tuple(key)]]
        return pa.table([table.column("row"), *[pa.array([o[i] for o in out], kind.type) for i, kind in enumerate(kinds)]], names=["row", *kinds.names])
    own = StructType([texts.schema["row"], *schema.fields])
    return texts.groupBy("part").cogroup(spans.select(part_of(total), "*").groupBy("part")).applyInArrow(run, own)


def covered(spans: np.ndarray, width: int, size: int) -> np.ndarray:
    """Marks what the windows of ``spans`` (first, last) cover in a sequence of ``size``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1] + width, -1)
    return np.cumsum(change)[:size] > 0
