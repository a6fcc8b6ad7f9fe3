"""Quality rules: documents whose statistics lie far from the bulk of their language and source.

Each language and source gets a minimum-covariance-determinant (MCD) estimate:
the mean and covariance of the half of its documents that lie closest together,
found by concentration steps from a robust start. Junk cannot drag such an
estimate towards itself unless it is the majority.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.gaussians import estimate, moments, squared_distance, whitener
from reelhouse.llm.rows import with_row_key
from reelhouse.llm.textstats import COUNTS, text_counts
from reelhouse.session import checkpoint_root

#: Transformed statistics (SQL over the counts) with the spread below which a difference means nothing.
FEATURES: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / greatest(n_words, 1) + 1e-9)", 0.02),
    "variety": ("ln(n_distinct_words + 1) / ln(n_words + 2)", 0.01),
    "capitals": ("ln(n_upper / greatest(word_chars, 1) + 0.005)", 0.1),
    "marks": ("ln(n_marks / greatest(n_words, 1) + 0.02)", 0.1),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.03),
}


def fit_cells(rows: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """(``_group``, ``_cell``): small groups share a cell with the small groups of their first key, then with all."""
    group, first = F.to_json(F.struct(*keys)), F.to_json(F.struct(keys[0]))
    sizes = rows.groupBy(group.alias("_group"), first.alias("_first")).agg(F.count(F.lit(1)).alias("_n"))
    pooled = F.sum(F.when(F.col("_n") < min_rows, F.col("_n")).otherwise(0)).over(Window.partitionBy("_first"))
    return sizes.select("_group", F.when(F.col("_n") >= min_rows, F.concat(F.lit("group "), "_group"))
                        .when(pooled >= min_rows, F.concat(F.lit("first "), "_first")).otherwise("all").alias("_cell"))


def concentrate(rows: DataFrame, features: list[str], floors: list[float], share: float, steps: int) -> DataFrame:
    """MCD estimate per ``_cell``: (``_cell``, ``_center``, ``_whiten``, ``_scale``).

    Every step keeps the ``share`` of rows nearest to the current estimate and
    estimates again from them, which never raises the determinant. Rows stay
    where they are; only moments and quantile sketches are gathered.
    """
    d = len(features)
    quantile = F.percentile_approx
    centers = rows.groupBy("_cell").agg(F.array(*[quantile(f, F.lit(.5), 1000) for f in features]).alias("_center")).checkpoint()
    # Medians of the absolute deviations, scaled to the standard deviation of a normal sample.
    spread = [F.lit(1.4826) * quantile(F.abs(F.col(f) - F.col("_center")[i]), F.lit(.5), 1000) + F.lit(floor) for i, (f, floor) in enumerate(zip(features, floors))]
    fits = rows.join(centers, "_cell").groupBy("_cell").agg(F.first("_center").alias("_center"), F.array(*spread).alias("_spread")).select("_cell", "_center", F.array(*[
        F.lit(1.0) / F.col("_spread")[i] if i == j else F.lit(0.0) for i in range(d) for j in range(d)]).alias("_whiten"))
    floor = np.diag(np.square(floors))

    def solve(parts):
        for part in parts:
            out = []
            for cell, n, sums, products in zip(part["_cell"], part["_n"], part["_s"], part["_p"]):
                mean, cov = estimate(n, sums, products)
                out.append((cell, mean, whitener(cov + floor).ravel()))
            yield pd.DataFrame(out, columns=["_cell", "_center", "_whiten"])

    def near(fits: DataFrame) -> DataFrame:
        return rows.join(fits, "_cell").withColumn("_d", squared_distance(features, F.col("_center"), F.col("_whiten")))
    for _ in range(steps):
        measured = near(fits.checkpoint()).select("_cell", "_d", *features)
        cut = measured.groupBy("_cell").agg(quantile("_d", F.lit(share), 1000).alias("_cut"))
        fits = (measured.join(cut, "_cell").filter(F.col("_d") <= F.col("_cut")).groupBy("_cell").agg(*moments(features))
                .mapInPandas(solve, "_cell string, _center array<double>, _whiten array<double>"))
    fits = fits.checkpoint()
    # Scaled so that the median distance is that of a normal sample.
    scale = near(fits).groupBy("_cell").agg(quantile("_d", F.lit(.5), 1000).alias("_m"))
    normal = d * (1 - 2 / (9 * d)) ** 3
    return fits.join(scale, "_cell").select("_cell", "_center", "_whiten", (F.lit(normal) / F.greatest("_m", F.lit(1e-6))).alias("_scale"))


def quality_rules(docs: DataFrame, max_distance: float = 12.0, min_rows: int = 200, share: float = 0.5, steps: int = 5,
                  min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text, lang, source) by plain limits, then by its distance from its group.

    Returns doc_id, the text's counts, base_failed (too few or too often
    repeated words), distance (null where base_failed) and kept, with the row
    key ``_id`` and ``_hash``. A missing text counts as empty and fails the base
    limits; missing languages and sources form groups of their own; repeated
    rows are judged alike; an empty table gives an empty result. Estimates use
    all rows that pass the base limits. ``max_distance`` is far above what a normal
    sample reaches (4.5 in one of 1000 rows), as sound texts spread wider than that.
    """
    checkpoint_root(docs.sparkSession)
    keyed = with_row_key(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counted = (text_counts(keyed, keep=("doc_id", "_id", "_hash", "lang", "source"))
               .withColumns({"base_failed": failed, "_group": F.to_json(F.struct("lang", "source"))} |
                            {name: F.expr(x) for name, (x, _) in FEATURES.items()}).checkpoint())
    features, floors = list(FEATURES), [floor for _, floor in FEATURES.values()]
    sound = counted.filter(~F.col("base_failed")).select("lang", "source", "_group", *features)
    cells = fit_cells(sound, ["lang", "source"], min_rows).checkpoint()
    fits = concentrate(sound.join(cells, "_group").select("_cell", *features), features, floors, share, steps)
    judged = counted.join(cells.join(fits, "_cell"), "_group", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(F.col("_scale") * squared_distance(features, F.col("_center"), F.col("_whiten"))))
    return (judged.withColumn("distance", distance)
            .withColumn("kept", F.coalesce(~F.col("base_failed") & (F.col("distance") <= max_distance), F.lit(False)))
            .select("doc_id", *COUNTS, "base_failed", "distance", "kept", "_id", "_hash"))
