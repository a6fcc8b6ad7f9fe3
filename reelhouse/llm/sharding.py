"""Sharding: vector bin packing that balances the bytes, tokens and rows of all shards at once.

Documents with equal texts form a group and go to one shard. A group is a vector
of its bytes, tokens and rows as parts of a shard's capacity, and goes where the
dot product with the remaining capacity is highest; large groups go first. Bytes
count most, as the sizes of the shards are what has to be equal. Groups
above a ten-thousandth of the corpus are few whatever its size, so they are placed
together. All others are dealt into cells, and each cell fills its part of the
capacity that is left. A group that exceeds a whole shard is spread over several.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.rows import whole_row
from reelhouse.session import checkpoint_root, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Groups with more than this part of all bytes, tokens or rows are placed before the others.
LARGE = 1 / 10_000
#: How much bytes, tokens and rows count.
IMPORTANCE = np.array([30., 1., 1.])


def place(weights: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each row of ``weights``; ``room`` (one row for each shard) shrinks as it fills.

    Remaining capacity is taken in parts of what a shard had at the start, so that
    shards with less room fill up together with the others.
    """
    chosen = np.zeros(len(weights), np.int32)
    scale = IMPORTANCE / np.maximum(room, 1e-9)
    open_part = room * scale
    for i in np.argsort(-weights.max(axis=1), kind="stable"):
        chosen[i] = shard = int((open_part @ weights[i]).argmax())
        open_part[shard] -= weights[i] * scale[shard]
    room[:] = open_part / scale
    return chosen


def _place_cell(total: np.ndarray, room: np.ndarray):
    """Place the groups of one cell, which gets the part of ``room`` that it has of all small groups."""
    left = room.sum(axis=0)

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("a", "ascending"), ("b", "ascending")])
        weights = np.stack([cell.column(c).to_numpy() for c in ("bytes", "tokens", "rows")], axis=1) * len(room) / total
        part = np.divide(weights.sum(axis=0), left, out=np.zeros(3), where=left > 0)
        return pa.table({"a": cell.column("a"), "b": cell.column("b"), "shard": place(weights, room * part)})
    return run


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pick one of the shards open to each row in turn, and number the rows of each shard within the partition."""
    part = TaskContext.get().partitionId()
    turns, filled = Counter(), Counter()
    for batch in batches:
        shards, places = [], []
        for key, choices in zip(batch.column("a").to_pylist(), batch.column("shards").to_pylist()):
            shard = choices[0]
            if len(choices) > 1:
                shard = choices[(part + turns[key]) % len(choices)]
                turns[key] += 1
            shards.append(shard)
            places.append(filled[shard])
            filled[shard] += 1
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row", "size", "tokens", "text_crc32")), pa.array([part] * len(shards), pa.int32()),
             pa.array(shards, pa.int32()), pa.array(places, pa.int64())],
            names=["row", "size", "tokens", "text_crc32", "part", "shard", "place"])


def assign_shards(docs: DataFrame, shards: int = 16, tokens: Column | None = None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Give every row of ``docs`` (with a ``text``) a shard and a slot in it.

    Returns ``row`` (a struct of the ``carry`` columns), size (UTF-8 bytes of the
    text plus 1 for its end), tokens, text_crc32, shard (from 0) and slot (from 0,
    without gaps). ``tokens`` is a column that counts a row's tokens; by default,
    they are its words. A missing text counts as empty. Repeated rows are equal
    texts and stay together; so do texts of any length. A group of equal texts is
    only spread if it exceeds a whole shard in bytes, tokens or rows. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    path = scratch_path(spark, "measured")
    docs.select(whole_row(docs.select(*carry)).alias("row"), (F.octet_length(text) + 1).cast("long").alias("size"),
                (F.regexp_count(text, F.lit(WORD)) if tokens is None else F.coalesce(tokens, F.lit(0))).cast("long").alias("tokens"),
                F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).write.parquet(path)
    measured = spark.read.parquet(path)
    groups = measured.groupBy("a", "b").agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).checkpoint()
    found = groups.agg(F.count(F.lit(1)), F.sum("bytes"), F.sum("tokens"), F.sum("rows")).first()
    total = np.maximum(np.array([x or 0 for x in found[1:]], float), 1)

    is_large = F.greatest(*[F.col(c) / float(t) for c, t in zip(("bytes", "tokens", "rows"), total)]) > LARGE
    # At most three groups in ten thousand parts, each above one part of the bytes, tokens or rows.
    large = groups.filter(is_large).orderBy("a", "b").collect()
    weights = np.array([[g.bytes, g.tokens, g.rows] for g in large], float).reshape(-1, 3) * shards / total
    pieces = np.maximum(np.ceil(weights.max(axis=1, initial=0)), 1).astype(int)
    room = np.ones((shards, 3))
    chosen = place(np.repeat(weights / pieces[:, None], pieces, axis=0), room)
    ends = np.cumsum(pieces)
    placed_large = spark.createDataFrame([(g.a, g.b, chosen[end - n:end].tolist()) for g, n, end in zip(large, pieces, ends)],
                                         "a long, b long, shards array<int>")
    cells = max(1, math.ceil(found[0] / 50_000))
    placed_small = (groups.filter(~is_large).groupBy(F.pmod("a", F.lit(cells)).alias("cell"))
                    .applyInArrow(_place_cell(total, np.maximum(room, 0)), "a long, b long, shard int")
                    .select("a", "b", F.array("shard").alias("shards")))
    # Rows of large groups never meet in one task: their few shards travel to them.
    placed = (measured.join(F.broadcast(placed_large), ["a", "b"])
              .unionByName(measured.join(F.broadcast(placed_large), ["a", "b"], "left_anti").join(placed_small, ["a", "b"])))
    path = scratch_path(spark, "sharded")
    kind = measured.schema["row"].dataType.simpleString()
    (placed.select("row", "size", "tokens", "text_crc32", "a", "shards")
     .mapInArrow(_number, f"row {kind}, size long, tokens long, text_crc32 long, part int, shard int, place long").write.parquet(path))
    numbered = spark.read.parquet(path)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return numbered.join(starts, ["shard", "part"]).select("row", "size", "tokens", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` as Parquet with one folder for each shard, all columns as they are."""
    rows = assign_shards(docs, shards, carry=tuple(docs.columns))
    rows.select(F.col("shard").alias("_shard"), "row.*").write.partitionBy("_shard").parquet(path)
