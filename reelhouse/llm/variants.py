"""Spelling variants: words that differ in one letter, grouped under the form that most texts use.

Letters are reduced to a few symbols, dealt out so that all symbols are about
equally frequent. Words within one edit of each other have reduced words within
one edit, so a word asks for every reduced word in the one-edit neighbourhood of
its own and is compared with the original words behind those that exist. Being
near is mutual: of two reduced words, the longer asks for the shorter, and of two
equally long ones the smaller asks for the larger.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 250_000


def _count(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile("[a-zÀ-ÿ]+")
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            known = [w for w in held if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array([held[w] for w in known], pa.int64())], names=["word", "n"])
        for batch in batches:
            for raw in batch.column("raw"):
                held.update(words.findall((raw.as_py() or b"").lower().decode(errors="replace")))  # bytes: only A-Z change
                if len(held) > HELD_WORDS:
                    yield flush()
                    held.clear()
        yield flush()
    return run


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for the Latin words of all whole texts that are long and frequent enough, A-Z in lower case."""
    found = docs.select(F.col("text").cast("binary").alias("raw")).mapInArrow(_count(min_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def reduced_alphabet(words: DataFrame, symbols: str) -> tuple[str, str]:
    """All letters of ``words`` (some ninety at most) and the symbol of each."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()
    load = dict.fromkeys(symbols, 0)
    chosen = []
    for row in letters:
        lightest = min(load, key=load.get)
        load[lightest] += row["count"]
        chosen.append(lightest)
    return "".join(row.letter for row in letters), "".join(chosen)


def neighbourhood(reduced: str, symbols: str) -> Column:
    """Reduced words to ask for: the word itself, those a letter shorter, and those with a letter replaced by a later symbol."""
    places = F.sequence(F.lit(1), F.length(reduced))

    def edited(i: Column, symbol: Column) -> Column:
        return F.concat(F.substring(reduced, 1, i - 1), symbol, F.substring(reduced, i + 1, F.length(reduced)))

    def replaced(symbol: str):
        return lambda i: F.when(F.substring(reduced, i, 1) < symbol, edited(i, F.lit(symbol)))
    shorter = F.transform(places, lambda i: edited(i, F.lit("")))
    return F.array_distinct(F.array_compact(F.concat(F.array(reduced), shorter, *[F.transform(places, replaced(s)) for s in symbols[1:]])))


def near_words(words: DataFrame, total: int) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, in both orders."""
    # About as many reduced words of eight symbols as there are words.
    symbols = "abcdefghijklmnopqrstuvwxyz"[:max(4, math.ceil(total ** (1 / 8)))]
    letters, chosen = reduced_alphabet(words, symbols)
    reduced = words.select("word", "n", F.translate("word", letters, chosen).alias("reduced"))
    asking = reduced.select(F.explode(neighbourhood("reduced", symbols)).alias("key"), "word", "n", "reduced")
    asking = asking.select("key", "word", "n", (F.col("key") == F.col("reduced")).alias("own"))
    there = reduced.select(F.col("reduced").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (asking.join(there, "key").filter(~F.col("own") | (F.col("word") < F.col("near")))
             .filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row for each word of the texts: word, n, n_near, form, form_n and root.

    Words are runs of Latin letters with at least ``min_length`` letters and
    ``min_count`` occurrences. ``n_near`` counts the words one edit away. The most
    frequent of them (of equals, the first in code-point order) is the word's form
    if it occurs at least ``ratio`` times as often, and ``root`` is where following
    the forms ends: the word itself if it has none. Missing and empty texts have no
    words, repeated rows count each time, texts of any length are read whole, other
    columns are ignored, and an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form has to be at least twice as frequent, or forms could lead in a circle")
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, min_length, min_count).checkpoint()
    total, highest = words.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(1))).first()
    best = (near_words(words, total).groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    has_form = -F.col("best.less") >= ratio * F.col("n")
    judged = best.select("word", "n_near", F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")).checkpoint()

    forms = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    # Every step is at least ``ratio`` times as frequent, and each round doubles the steps taken.
    for _ in range(math.ceil(math.log2(1 + math.log(highest, ratio)))):
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return (words.join(judged, "word", "left").join(forms, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
