"""Row identity, filtering by verdicts, and packed payloads shared by the corpus operators."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows without an id come after every row that has one.
NO_ID = 2**63 - 1
#: Type and length of a packed array.
HEAD = struct.Struct("<3sq")


def order_id(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_id`` and ``_hash``, which together tell rows apart wherever their results can differ.

    Ids may repeat or be missing; two rows with equal id and text get equal
    results, so they may share a key.
    """
    return docs.withColumns({"_id": order_id(id_col), "_hash": F.xxhash64(F.col(text_col))})


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct, so that no column can clash with those an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is in ``kept`` (columns ``_id`` and ``_hash``), columns unchanged."""
    keys = kept.select("_id", "_hash").distinct()
    keyed = docs.select(whole_row(docs).alias("row"), order_id("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    return keyed.join(keys, ["_id", "_hash"], "left_semi").select("row.*")


def pack(*arrays: np.ndarray) -> bytes:
    """One-dimensional arrays as one compressed value, so that a shuffle moves few large rows.

    Many values are small, so a short header takes the place of NumPy's file format,
    which costs more time than their content.
    """
    arrays = [np.ascontiguousarray(a) for a in arrays]
    heads = b"".join(HEAD.pack(a.dtype.str.encode(), len(a)) for a in arrays)
    raw = b"".join([len(arrays).to_bytes(2, "little"), heads, *[a.tobytes() for a in arrays]])
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def unpack(value: bytes) -> list[np.ndarray]:
    raw = pa.decompress(value[8:], decompressed_size=int.from_bytes(value[:8], "little"), codec="zstd", asbytes=True)
    first = 2 + HEAD.size * int.from_bytes(raw[:2], "little")
    out, at = [], first
    for kind, size in HEAD.iter_unpack(raw[2:first]):
        out.append(np.frombuffer(raw, kind.decode(), size, at).copy())
        at += out[-1].nbytes
    return out
