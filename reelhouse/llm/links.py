"""Pairwise work inside groups of any size: bounded blocks in, spanning forests out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, id_col: str, size: str, block: int) -> DataFrame:
    """Deal each group's members into blocks and give every pair of blocks a ``_group`` of its own.

    A member carries ``_side``: 0 and 1 for the two blocks of a pair, 0 for both
    sides of a block that meets itself. Groups of up to ``block`` members stay whole.
    """
    blocks = F.ceil(F.col(size) / F.lit(block)).cast("int")
    mine = F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (members.withColumn("_mine", mine).withColumn("_other", other)
            .withColumns({"_group": F.xxhash64(F.lit(3), F.col(group), F.least("_mine", "_other"), F.greatest("_mine", "_other")),
                          "_side": (F.col("_mine") > F.col("_other")).cast("int")})
            .drop("_mine", "_other"))


def by_group(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each ``_group``, ordered by ``node``; many small groups share one call from Spark.

    With one order everywhere, forests of groups that overlap repeat the same edges.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def done(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
            edges = np.flatnonzero(np.diff(part["_group"].to_numpy())) + 1
            out = [work(part.iloc[a:b]) for a, b in zip(np.r_[0, edges], np.r_[edges, len(part)]) if b - a > 1]
            if out:
                yield pd.concat(out, ignore_index=True)
        for batch in batches:
            if not len(batch):
                continue
            if batch["_group"].iloc[0] == batch["_group"].iloc[-1] and (not held or held[-1]["_group"].iloc[-1] == batch["_group"].iloc[0]):
                held.append(batch)
                continue
            whole = pd.concat([*held, batch], ignore_index=True)
            last = whole["_group"].to_numpy() == whole["_group"].iloc[-1]
            yield from done(whole[~last])
            held = [whole[last]]
        if held:
            yield from done(pd.concat(held, ignore_index=True))
    return rows.repartition("_group").sortWithinPartitions("_group", "node").mapInPandas(run, schema)


def allowed_pairs(side: np.ndarray) -> np.ndarray:
    """Pairs that a block pair has to compare: across the two sides, or all within a single block."""
    if side.any():
        return side[:, None] != side[None, :]
    return ~np.eye(len(side), dtype=bool)


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest of a symmetric boolean matrix; one edge at most for each row."""
    fresh = linked.any(axis=1)
    parents, children = [], []
    while fresh.any():
        front = np.flatnonzero(fresh)[:1]
        fresh[front] = False
        while len(front):
            reach = linked[front]
            new = np.flatnonzero(reach.any(axis=0) & fresh)
            parents.append(front[reach[:, new].argmax(axis=0)])
            children.append(new)
            fresh[new] = False
            front = new
    return (np.concatenate(parents), np.concatenate(children)) if parents else (np.zeros(0, int), np.zeros(0, int))


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (id_a, id_b); nodes that are connected share a component.

    Each round joins every node with its smallest neighbour, rewrites the edges and
    drops those that became loops or repeats, so the graph shrinks until no edge is
    left. Ids should be hashes: in random order few rounds suffice.
    """
    pairs = edges.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    pairs = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels = pairs.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    while not pairs.isEmpty():
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
        labels = (labels.join(least.withColumnRenamed("a", "component"), "component", "left")
                  .select("id", F.coalesce("m", "component").alias("component"))).checkpoint()
        pairs = (pairs.join(least, "a").select("b", F.col("m").alias("x")).join(least.select(F.col("a").alias("b"), F.col("m").alias("y")), "b")
                 .filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()).checkpoint()
    return labels
