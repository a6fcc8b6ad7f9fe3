"""Byte-level BPE: encoding whole texts by joining the encodings of their halves, and decoding.

A text is encoded as a tree. Halves are encoded on their own; where they meet,
a window around the boundary is encoded again. The window grows until both of
its ends lie at a blank between two non-blank characters. No match of the split
pattern spans such a place, whatever follows or precedes it, so all tokens
outside the window are final. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STABLE = re.compile(r"(?<=\S) (?=\S)")


class _Blanks(Exception):
    """A text has blanks other than single ones between words."""


class _Words(dict):
    """Encodings of words that follow a single blank; it starts anew when full."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Blanks
        if len(self) >= self.limit:
            self.clear()
        out = self[word] = self.encode(" " + word)
        return out


class Codec:
    """Encodes texts to token ids as 32-bit little-endian integers, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf_chars: int = 8192, cached_words: int = 700_000):
        self.encoding = tiktoken.Encoding("bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.leaf_chars = leaf_chars
        self.words = _Words(self.plain, cached_words)

    def plain(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def leaf(self, text: str) -> bytes:
        """Encode word by word: a text falls apart at its stable blanks."""
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _Blanks
            return self.plain(first) + b"".join(map(self.words.__getitem__, rest))
        except _Blanks:
            first, *rest = STABLE.split(text)
            return self.plain(first) + b"".join(self.words.get(w) or self.plain(" " + w) for w in rest)

    def encode(self, text: str) -> bytes:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: bytes, right: str, right_ids: bytes) -> bytes:
        """Encoding of ``left + right`` from those of its parts."""
        size, start = 32, 0
        while size < len(left):
            if found := list(STABLE.finditer(left, len(left) - size)):
                start = found[-1].start()
                break
            size *= 2
        size, end = 32, len(right)
        while size < len(right):
            if found := STABLE.search(right, 0, size):
                end = found.start()
                break
            size *= 2
        before, after = len(self.leaf(left[start:])), len(self.leaf(right[:end]))
        return left_ids[:len(left_ids) - before] + self.leaf(left[start:] + right[:end]) + right_ids[after:]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """The codec of a rank file (a base64 token and its rank on each line), once per Python process."""
    with open(path, "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})


def _lists(values: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) // 4 for v in values], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), np.int32)))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids array<int>) for every row; a missing or empty text has no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks_path)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [codec.encode(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids)], names=["doc_id", "ids"])
    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for; missing ids decode to nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks_path)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                raw = [codec.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else b"" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(raw, pa.binary())], names=[*part.schema.names, "decoded"])
    source = encoded.select("doc_id", "ids")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    coded = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
