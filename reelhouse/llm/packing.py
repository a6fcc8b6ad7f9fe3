"""Packing: all documents' tokens form one stream, which is cut into training sequences of equal length.

The first pass tokenizes each document once, writes the ids and notes where the
document starts within its partition. Prefix sums over the partitions' totals
give global positions, so the second pass cuts every document on its own. Only
the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.bpe import load_codec
from reelhouse.session import scratch_path


def _tokenize(ranks_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, end = load_codec(ranks_path), np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [np.frombuffer(codec.encode(text.as_py() or "") + end, "<u4") for text in rows.column("text")]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                # Small ids take two bytes each.
                stored = [(x.astype("<u2") if x.max() < 2**16 else x).tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int64)), pa.array(starts), pa.array(sizes),
                     pa.array(stored, pa.binary())], names=["doc_id", "part", "start", "size", "ids"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                row, begins, ends, pieces = [], [], [], []
                first, sizes = rows.column("first").to_numpy(), rows.column("size").to_numpy()
                for i, (at, size, raw) in enumerate(zip(first.tolist(), sizes.tolist(), rows.column("ids"))):
                    ids = np.frombuffer(raw.as_py(), "<u2" if len(raw.as_py()) == 2 * size else "<u4").astype("<u4")
                    edges = [0, *range(length - at % length, size, length), size]
                    for a, b in zip(edges, edges[1:]):
                        row.append(i)
                        begins.append(a)
                        ends.append(b)
                        pieces.append(ids[a:b].tobytes())
                row, begins, ends = (np.array(x, np.int64) for x in (row, begins, ends))
                at = first[row] + begins
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), pa.array(begins), pa.array(ends - begins), pa.array(sizes[row]),
                     pa.array(at // length), pa.array(at % length), pa.array(pieces, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document (doc_id, text) that lies in one sequence.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens (with the end id), sequence_id, offset in the sequence, and ids
    (32-bit little-endian). A missing text counts as empty and still takes one
    end id; repeated rows are packed each; an empty table gives no pieces.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = scratch_path(docs.sparkSession, "tokens")
    (docs.select("doc_id", "text").mapInArrow(_tokenize(ranks_path, end_id), f"doc_id {kind}, part long, start long, size long, ids binary")
     .write.option("compression", "zstd").parquet(path))
    stored = docs.sparkSession.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass, so one task can add them up.
    offsets = stored.groupBy("part").agg(F.sum("size").alias("_total")).select(
        "part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    placed = stored.join(offsets, "part").select("doc_id", (F.col("start") + F.col("_before")).alias("first"), "size", "ids")
    return placed.mapInArrow(_cut(length), f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``pack_documents`` with a checksum in place of each piece's ids."""
    return pack_documents(docs, ranks_path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
