"""N-gram Jaccard join with Bayesian pruning of candidates.

Texts are sets of word n-grams, summarised by MinHash values. Texts that agree on
one band of values are candidates. Their values are compared a few at a time, and
a pair is dropped once the posterior probability that its similarity reaches the
threshold falls below a tolerance. Those that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.links import allowed_pairs, block_pairs, by_group, components, forest
from reelhouse.llm.passages import grams, words_of
from reelhouse.llm.rows import NO_ID, order_id
from reelhouse.llm.superkmers import range_hashes
from reelhouse.session import checkpoint_root

BANDS, ROWS = 32, 4  # a pair at 0.8 agrees on no band with probability 5e-8
STEP = 16


def shingles(raw: bytes, width: int) -> np.ndarray:
    """Distinct hashes of the text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    text = np.frombuffer(raw, np.uint8)
    starts, ends = words_of(text)
    return np.unique(grams(range_hashes(text, starts, ends, 0), min(width, len(starts)))) if len(starts) else np.zeros(0, np.uint64)


def signature(values: np.ndarray) -> np.ndarray:
    """MinHash values: the least product with each of a fixed set of odd factors."""
    factors = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for i in range(0, len(values), 512):
        least = np.minimum(least, (values[i:i + 512, None] * factors).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def fewest_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For 16, 32, ... compared values, the fewest equal ones with which a pair may still reach the threshold.

    The prior similarity is uniform, so after ``m`` of ``n`` matches it is
    Beta(m + 1, n - m + 1); its tail is summed on a fine grid.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        tail = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        out.append(int(np.argmax(tail >= tolerance)))
    return np.array(out)


def _prune(threshold: float, tolerance: float):
    need = fewest_matches(threshold, tolerance)

    def work(part: pd.DataFrame) -> pd.DataFrame:
        values = np.stack([np.frombuffer(s, np.uint32) for s in part["sig"]])
        a, b = np.nonzero(np.triu(allowed_pairs(part["_side"].to_numpy())))
        same = np.zeros(len(a), np.int32)
        for i, least in enumerate(need):
            block = values[:, i * STEP:(i + 1) * STEP]
            for k in range(STEP):
                same += block[a, k] == block[b, k]
            alive = same >= least
            a, b, same = a[alive], b[alive], same[alive]
        linked = np.zeros((len(part), len(part)), bool)
        linked[a, b] = linked[b, a] = True
        parent, child = forest(linked)
        nodes = part["node"].to_numpy()
        return pd.DataFrame({"id_a": nodes[parent], "id_b": nodes[child]})
    return work


def _verify(threshold: float, width: int):
    def work(part: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(bytes(raw), width) for raw in part["raw"]]
        sizes = np.array([len(s) for s in sets])
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        by = np.argsort(column, kind="stable")
        column, row = column[by], row[by]
        common = np.zeros((len(sets), len(sets)), np.float32)
        last = int(column[-1]) + 1 if len(column) else 0
        for a in range(0, last, 4096):
            i, j = np.searchsorted(column, (a, a + 4096))
            has = np.zeros((len(sets), 4096), np.float32)
            has[row[i:j], column[i:j] - a] = 1
            common += has @ has.T
        linked = (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6) & allowed_pairs(part["_side"].to_numpy())
        nodes, copies = part["node"].to_numpy(), part["copies"].to_numpy()
        parent, child = forest(linked)
        some = np.flatnonzero(linked.any(axis=1))
        return pd.DataFrame({"id_a": np.r_[nodes[some], nodes[child]], "id_b": np.r_[np.full(len(some), None), nodes[parent]],
                             "links": np.r_[(linked[some] @ copies).astype(np.int64), np.zeros(len(child), np.int64)]})
    return work


def similar_documents(docs: DataFrame, threshold: float = 0.8, width: int = 5, tolerance: float = 1e-6, block: int = 600) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose sets of ``width``-word n-grams have a Jaccard similarity of ``threshold``.

    Returns doc_id, class_id (smallest id in the group), n_links (other rows that
    are similar, equal texts included) and kept, true for one row of each group, and
    the text's ``_hash``. Equal texts are compared once. Missing texts and texts
    without words link with nothing; a row without an id comes after all others.
    """
    checkpoint_root(docs.sparkSession)
    node = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5(F.col("text").cast("binary")))
    rows = docs.select("doc_id", "text", order_id("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), node.alias("node"))
    classes = rows.filter("node is not null").groupBy("node").agg(F.min("_id").alias("least"), F.count(F.lit(1)).alias("copies"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [signature(shingles(raw.as_py(), width)).tobytes() for raw in batch.column("raw")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(values, pa.binary())], names=["node", "sig"])
    signed = (rows.filter("node is not null").select("node", F.col("text").cast("binary").alias("raw")).mapInArrow(sign, "node string, sig binary")
              .groupBy("node").agg(F.first("sig").alias("sig"))).checkpoint()
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("sig", i * (4 * ROWS) + 1, F.lit(4 * ROWS))))
    listed = signed.select("node", F.explode(bands).alias("band"))
    mark = F.xxhash64("node")
    sizes = listed.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(mark).alias("x"), F.sum(F.shiftright(mark, 20)).alias("s")).filter("size > 1")
    # Near copies share many bands; bands with the same members are compared once.
    chosen = sizes.groupBy("size", "x", "s").agg(F.min("band").alias("band")).select("band", "size")
    members = listed.join(chosen, "band").join(signed, "node")
    near = by_group(block_pairs(members, "band", "node", "size", block).select("_group", "_side", "node", "sig"),
                    _prune(threshold, tolerance), "id_a string, id_b string").distinct().checkpoint()
    groups = components(near).withColumnRenamed("id", "node")
    group_sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    least = classes.checkpoint()
    texts = (rows.join(groups.join(group_sizes, "component").join(least, "node"), "node").filter(F.col("_id") == F.col("least"))
             .dropDuplicates(["node"]).select("node", "component", "size", "copies", F.col("text").cast("binary").alias("raw")))
    found = by_group(block_pairs(texts, "component", "node", "size", block // 2).select("_group", "_side", "node", "raw", "copies"),
                     _verify(threshold, width), "id_a string, id_b string, links long").checkpoint()
    edges = found.filter("id_b is not null").select("id_a", "id_b").distinct()
    linked = components(edges).withColumnRenamed("id", "node")
    links = found.groupBy(F.col("id_a").alias("node")).agg(F.sum("links").alias("links"))
    joined = least.join(linked, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("class_id"))
    judged = joined.join(smallest, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.drop("text").join(judged, "node", "left")
            .select("doc_id", F.coalesce("class_id", "_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "_id", "_hash")
            .withColumns({"kept": F.col("_id") == F.col("class_id"), "class_id": F.nullif("class_id", F.lit(NO_ID))}))
