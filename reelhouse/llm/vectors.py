"""Embedding near-dedup with a pivot-permutation index.

Vectors are described by the reference points nearest to them, in order of
nearness. Similar vectors see the same points nearby, so each vector waits in the
lists of its nearest points, pairs that share enough points are candidates, and
the cosine decides. The number of points grows with the square root of the
largest label, which keeps the lists short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.links import allowed_pairs, block_pairs, by_group, components, forest
from reelhouse.session import checkpoint_root


def reference_points(count: int, dim: int) -> np.ndarray:
    """Random directions, the same in every task; they need no sample and cannot crowd into one dense group."""
    points = np.random.default_rng(dim).standard_normal((count, dim))
    return points / np.linalg.norm(points, axis=1)[:, None]


def _nearest(points: int, near: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby(batch["vec"].map(len)):
                close = np.stack(part["vec"].to_numpy()).astype(float) @ reference_points(points, dim).T
                yield part.assign(points=list(np.argsort(-close, axis=1)[:, :near].astype(np.int32)))
    return run


def _compare(min_cosine: float, shared: int):
    def work(part: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(part["vec"].to_numpy()).astype(float)
        lengths = np.linalg.norm(x, axis=1)
        close = (x @ x.T) / np.outer(lengths, lengths) >= min_cosine
        a, b = np.nonzero(np.triu(close & allowed_pairs(part["_side"].to_numpy())))
        points, here = np.stack(part["points"].to_numpy()), part["point"].iloc[0]
        good = np.zeros(len(a), bool)
        for i in range(0, len(a), 100_000):
            mine = points[a[i:i + 100_000]]
            both = (mine[:, :, None] == points[b[i:i + 100_000]][:, None, :]).any(axis=2)
            # A pair meets in the list of every shared point and counts in the first.
            good[i:i + 100_000] = (both.sum(axis=1) >= shared) & (np.where(both, mine, 2**31 - 1).min(axis=1) == here)
        linked = np.zeros(close.shape, bool)
        linked[a[good], b[good]] = linked[b[good], a[good]] = True
        nodes, copies = part["node"].to_numpy(), part["copies"].to_numpy()
        parent, child = forest(linked)
        some = np.flatnonzero(linked.any(axis=1))
        return pd.DataFrame({"id_a": np.r_[nodes[some], nodes[child]], "id_b": np.r_[np.full(len(some), None), nodes[parent]],
                             "links": np.r_[(linked[some] @ copies).astype(np.int64), np.zeros(len(child), np.int64)]})
    return work


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, near: int = 6, shared: int = 2, block: int = 1500) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding, label) of one label whose cosine is at least ``min_cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest
    id reachable) and kept. Equal vectors are compared once and counted as often as
    they occur. Rows without a label and vectors that are missing, zero or not
    finite throughout link with nothing; so do vectors of different lengths. Pairs
    that share fewer than ``shared`` of their ``near`` nearest points are missed.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vec = F.col("embedding").cast("array<float>")
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    node = F.when(sound, F.concat_ws(":", "label", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    rows = vectors.select("vec_id", node.alias("node"))
    distinct = (vectors.select("vec_id", F.col("label").cast("string").alias("label"), node.alias("node"), vec.alias("vec")).filter("node is not null").groupBy("node")
                .agg(F.first("label").alias("label"), F.first("vec").alias("vec"), F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))).checkpoint()
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    points = max(64, 2 ** math.ceil(math.log2(2 * math.sqrt(largest) + 1)))
    listed = (distinct.select("node", "label", "vec", "copies")
              .mapInPandas(_nearest(points, near), "node string, label string, vec array<float>, copies long, points array<int>")
              .withColumn("point", F.explode("points")).withColumn("list", F.concat_ws(":", "label", F.size("vec"), "point")))
    sizes = listed.groupBy("list").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    found = by_group(block_pairs(listed.join(sizes, "list"), "list", "node", "size", block).select("_group", "_side", "node", "vec", "copies", "points", "point"),
                     _compare(min_cosine, shared), "id_a string, id_b string, links long").checkpoint()
    edges = found.filter("id_b is not null").select("id_a", "id_b").distinct()
    groups = components(edges)
    joined = (distinct.select("node", "least", "copies").join(groups.withColumnRenamed("id", "node"), "node", "left")
              .join(found.groupBy(F.col("id_a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    judged = joined.join(least, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(judged, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
