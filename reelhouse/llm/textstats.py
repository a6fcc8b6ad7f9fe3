"""Counts that describe a whole text: its words, symbols, repeats and character classes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
BLANKS = np.frombuffer(b" \t\n\v\f\r", np.uint8)
SENTENCE_MARKS = np.frombuffer(b".,;:!?", np.uint8)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_lines"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    twice = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= twice
    return int(covered.sum())


def describe(raw: bytes | None) -> tuple[int, ...]:
    """The values named in ``COUNTS``; words are runs without ASCII blanks, no text counts as empty."""
    raw = raw or b""
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    code_points = len(raw) - int(by_byte[0x80:0xC0].sum())
    return (len(words), code_points - int(by_byte[BLANKS].sum()), int(by_byte[SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated_words(words), len(set(words)),
            int(by_byte[ord("A"):ord("Z") + 1].sum()), int(by_byte[ord("0"):ord("9") + 1].sum()),
            int(by_byte[SENTENCE_MARKS].sum()), len(lines))


def text_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per input row: the ``keep`` columns and the counts of the whole text as longs."""
    source = docs.select(*[F.col(c) for c in keep], F.col(text_col).cast("binary").alias("_raw"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_raw"]
                       + [f"{c} long" for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([describe(x.as_py()) for x in batch.column("_raw")], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(rows[:, i]) for i in range(len(COUNTS))],
                names=[*keep, *COUNTS])
    return source.mapInArrow(run, schema)
