"""Substring dedup over words: remove word windows that already start in an earlier document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.llm.superkmers import END, STEP, Runs, covered, halves, keyed_texts, mix, range_hashes, repeated_spans, run_edges, sliding_min, spans_of, text_bytes, with_spans

GRAM = 3


def words_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are neither ASCII blanks nor ``END``."""
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32, END]] = True
    inside = np.r_[False, ~blank[text], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def grams(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbours."""
    n = max(0, len(values) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * STEP + values[i:i + n]
    return mix(out)


def cut_words(width: int):
    side = (width - GRAM) // 2

    def cut(text: np.ndarray, offsets: np.ndarray, with_halves: bool = False) -> tuple:
        starts, ends = words_of(text)
        doc = np.searchsorted(offsets, starts, side="right") - 1
        none = np.zeros(0, np.int64)
        if len(starts) < width:
            return (Runs(none, none, none, none, none), *[none.astype(np.uint64), none.astype(np.uint64), none][:3 if with_halves else 1])
        words = range_hashes(text, starts, ends, 0)
        gram = grams(words, GRAM)
        low = sliding_min(gram, width - GRAM + 1)
        a, b = run_edges(low, doc[:len(low)] == doc[width - 1:])
        before = np.searchsorted(doc, np.arange(len(offsets)))
        # One more byte, so that the packed string ends in a blank or in END.
        found = Runs(starts[a], ends[b + width - 1] + 1, doc[a], a - before[doc[a]], b - a + 1), low[a]
        if not with_halves:
            return found
        start, run, which = halves(gram, low, a, b, side)
        return *found, mix(grams(words, GRAM + side)[start] ^ which), run
    return cut


def sort_windows(width: int):
    """Sort all windows of a bucket; of equal ones, those beyond the smallest document id repeat.

    Windows count as equal when two independent 64-bit hashes agree.
    """
    def judge(text: np.ndarray, runs: Runs, ids: np.ndarray):
        sizes = runs.stop - runs.start
        starts, ends = words_of(text)
        run = np.searchsorted(np.cumsum(sizes), starts, side="right")
        n = max(0, len(starts) - width + 1)
        valid = np.flatnonzero(run[:n] == run[width - 1:]) if n else np.zeros(0, np.int64)
        one, two = (grams(range_hashes(text, starts, ends, seed), width)[valid] for seed in (1, 2)) if n else (valid, valid)
        by = np.argsort(one, kind="stable")
        same = one[by][1:] == one[by][:-1]
        if (same & (two[by][1:] != two[by][:-1])).any():
            by = np.lexsort((two, one))
            same = (one[by][1:] == one[by][:-1]) & (two[by][1:] == two[by][:-1])
        repeats = np.zeros(len(starts), bool)
        if len(by):
            new = np.flatnonzero(np.r_[True, ~same])
            owner = ids[runs.doc[run[valid[by]]]]
            least = np.repeat(np.minimum.reduceat(owner, new), np.diff(np.r_[new, len(by)]))
            repeats[valid[by[owner > least]]] = True
        return spans_of(repeats, run, np.searchsorted(run, np.arange(len(sizes))))
    return judge


def remove_repeated_words(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop words of ``docs`` (doc_id, text) covered by a window that also starts in a document with a smaller id.

    A window is ``width`` consecutive words of one document. Returns doc_id,
    n_words, n_removed and kept_text, the other words joined by one blank. Missing
    and empty texts have no words; rows that share an id, or lack one, never remove
    each other's words, and rows without an id come last.
    """
    def apply(raw: bytes, spans: np.ndarray | None) -> tuple[int, int, bytes]:
        words = raw.split()
        kept = words if spans is None else [w for w, g in zip(words, covered(spans, width, len(words)).tolist()) if not g]
        return len(words), len(words) - len(kept), b" ".join(kept)
    total = text_bytes(docs)
    texts = keyed_texts(docs, F.col("doc_id"), total)
    spans = repeated_spans(texts, total, cut_words(width), sort_windows(width))
    found = with_spans(texts, total, spans, apply, StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "binary"))
    return found.withColumnRenamed("row", "doc_id").withColumn("kept_text", F.col("kept_text").cast("string"))
