"""Hard-negative mining: rows of other labels that score nearly as high as an anchor's positives.

Each positive opens a window of scores, and its upper limit lies at the positive's
own score. The limits of all positives of an anchor split the scores into disjoint
slots. Tasks compare blocks of anchors with blocks of rows and keep the best few
rows of every slot, which are combined over all blocks. Read from the highest
score down, the slots follow one another, so every window finds its rows at the
start of a run of them, however much windows overlap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

ANCHOR_BLOCK, ROW_BLOCK = 4096, 8192
#: Anchors whose scores with a block of rows are held at once.
SLICE = 64
FOUND = "anchor_id long, slot int, vec_id long, score long"


def sound_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vec) with components as whole numbers of ``1 / scale``, one row for each id."""
    vec = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    largest = F.array_max(F.transform("vec", lambda x: F.abs(x))).cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vec.alias("vec"))
            .filter(largest * largest * F.size("vec") < 2.0**53)
            .groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("row")).select("vec_id", "row.*"))


def compare(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], pick: Callable[..., tuple[np.ndarray, ...]], keep: int) -> DataFrame:
    """The best ``keep`` rows of every slot of every anchor, where ``pick`` says which pairs count and in which slot.

    All anchors meet all rows, block by block; each pair of blocks is one group.
    """
    a_blocks, r_blocks = (max(1, math.ceil(n / size)) for n, size in zip(sizes, (ANCHOR_BLOCK, ROW_BLOCK)))

    def deal(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        fresh = side.select(*[F.col(c).alias(c) for c in side.columns])  # both sides come from one table
        return (fresh.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "_dim": F.size("vec")})
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("_a", "_r", "_dim"))

    def work(a: pa.Table, r: pa.Table) -> pa.Table:
        found = list(best(a, r)) if len(a) and len(r) else []
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["anchor_id", "slot", "vec_id", "score"])

    def best(a: pa.Table, r: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids = r.column("vec_id").to_numpy()
        other = matrix(r.column("vec")).T
        for start in range(0, len(a), SLICE):
            part = a.slice(start, SLICE)
            scores = (matrix(part.column("vec")) @ other).astype(np.int64)
            row, col, slot = pick(part, r, scores)
            found = scores[row, col]
            order = np.lexsort((ids[col], -found, slot, row))
            row, col, slot, found = row[order], col[order], slot[order], found[order]
            group = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(slot) != 0)][:len(row)])
            first = np.repeat(group, np.diff(np.r_[group, len(row)]))
            top = np.arange(len(row)) - first < keep
            yield part.column("vec_id").to_numpy()[row[top]], slot[top], ids[col[top]], found[top]

    found = deal(anchors, "_a", a_blocks, "_r", r_blocks).cogroup(deal(rows, "_r", r_blocks, "_a", a_blocks)).applyInArrow(work, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).filter(F.col("place") <= keep)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """List values of one length as rows; whole numbers below 2**53 are exact as doubles."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _same_label(keep: int):
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        good = anchors.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()
        good &= anchors.column("vec_id").to_numpy()[:, None] != rows.column("vec_id").to_numpy()
        if scores.shape[1] > keep:  # only rows that reach the last place have to be sorted
            reach = np.partition(np.where(good, scores, np.iinfo(np.int64).min), -keep, axis=1)[:, -keep]
            good &= scores >= reach[:, None]
        row, col = np.nonzero(good)
        return row, col, np.zeros(len(row), np.int32)
    return pick


def _in_windows(low: int, high: int):
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        positives = anchors.column("positives").to_pylist()
        limits = np.full((len(positives), max(map(len, positives))), np.iinfo(np.int64).max)
        for i, p in enumerate(positives):
            limits[i, :len(p)] = np.array(p) * high
        floor = np.array([min(p) * low for p in positives])
        top = np.array([max(p) * high for p in positives])
        scores = scores * 100
        good = (scores >= floor[:, None]) & (scores <= top[:, None])
        good &= anchors.column("label").to_numpy()[:, None] != rows.column("label").to_numpy()
        row, col = np.nonzero(good)
        return row, col, (scores[row, col, None] > limits[row]).sum(axis=1).astype(np.int32)
    return pick


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """Training triples from ``vectors`` (vec_id, embedding, label).

    Anchors are the rows whose id is divisible by ``anchor_every``. A row's score is
    its inner product with the anchor, in whole numbers, as components are rounded
    down to multiples of ``1 / scale``; equal scores are ranked by id. Positives are
    the best other rows of the anchor's label. The negatives of a positive are the
    best rows of other labels that score ``low`` to ``high`` percent of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without an id, a label or a vector take no part, nor do
    those with a missing or infinite component, or components so large that scores
    were no longer exact (from about 46,000 in 64 dimensions). Of rows with one id, the
    one with the smallest label, then vector, counts. Vectors of different lengths
    are not compared. Other columns are ignored; an empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    rows = sound_rows(vectors, scale).checkpoint()
    anchors = rows.filter(F.col("vec_id") % anchor_every == 0)
    sizes = anchors.count(), rows.count()
    near = (compare(anchors, rows, sizes, _same_label(positives), positives)
            .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).checkpoint()
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_score").alias("positives"))
    slots = compare(anchors.join(limits, "vec_id"), rows, sizes, _in_windows(low, high), negatives)
    falling = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id"))))
    below_limit = F.filter("falling", lambda r: -100 * r["below"] <= high * F.col("positive_score"))
    return (near.join(slots.groupBy("anchor_id").agg(falling.alias("falling")), "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(below_limit, 1, negatives)).alias("place", "row"))
            .filter(-100 * F.col("row.below") >= low * F.col("positive_score"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "row.negative_id", "positive_score",
                    (-F.col("row.below")).alias("negative_score")))
