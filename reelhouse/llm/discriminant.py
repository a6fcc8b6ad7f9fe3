"""Quality classifier: regularised quadratic discriminant analysis over transformed text statistics.

Each class gets a mean and a covariance shrunk towards the pooled one. A
document's score is the logistic of the difference of the two log-densities,
computed with Cholesky factors that are inverted once per class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.gaussians import estimate, moments, squared_distance, whitener
from reelhouse.llm.rows import with_row_key
from reelhouse.llm.textstats import text_counts
from reelhouse.session import checkpoint_root


#: Transformed statistics, as SQL over the counts.
FEATURES: dict[str, str] = {
    "length": "ln(n_words + 1)",
    "word_length": "ln(word_chars / greatest(n_words, 1) + 0.1)",
    "variety": "ln(n_distinct_words + 1) / ln(n_words + 2)",
    "repeats": "sqrt(n_repeat_words / greatest(n_words, 1))",
    "symbols": "sqrt(n_symbols / greatest(word_chars, 1))",
    "capitals": "ln(n_upper / greatest(word_chars, 1) + 0.005)",
    "marks": "ln(n_marks / greatest(n_words, 1) + 0.02)",
    "same_lines": "sqrt(n_dup_lines / greatest(n_lines, 1))",
    "digits": "sqrt(n_digits / greatest(word_chars, 1))",
}


@dataclass(frozen=True)
class Discriminant:
    """Class means, whiteners and log-density constants; index 1 is the class that scores high."""

    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    constants: list[float]

    def score(self) -> Column:
        if not self.means:
            return F.lit(0.5)
        density = [F.lit(c) - F.lit(0.5) * squared_distance(list(FEATURES), _array(m), _array(w))
                   for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), density[0] - density[1]))))


def _array(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(x)) for x in values.ravel()])


def fit(rows: DataFrame, label: str, shrink: float = 0.3) -> Discriminant:
    """Fit on all ``rows`` with a 0/1 ``label``; only two rows of moments reach the driver.

    Without rows of both classes nothing can be learned and every score is 0.5.
    """
    names = list(FEATURES)
    by_class = {r[label]: r for r in rows.filter(F.col(label).isin(0, 1)).groupBy(label).agg(*moments(names)).collect()}
    if len(by_class) < 2:
        return Discriminant([], [], [])
    sizes = [by_class[k]["_n"] for k in (0, 1)]
    fits = [estimate(by_class[k]["_n"], by_class[k]["_s"], by_class[k]["_p"]) for k in (0, 1)]
    pooled = sum(n * cov for n, (_, cov) in zip(sizes, fits)) / sum(sizes)
    pooled = pooled + np.diag(1e-6 + 1e-3 * np.diag(pooled))
    whiteners = [whitener((1 - shrink) * cov + shrink * pooled) for _, cov in fits]
    constants = [float(np.log(np.diag(w)).sum()) + math.log(n / sum(sizes)) for n, w in zip(sizes, whiteners)]
    return Discriminant([mean for mean, _ in fits], whiteners, constants)


def classify_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for quality as ``labels`` (doc_id, quality) marks it.

    Rows whose crc32 of the id, modulo ``folds``, is ``held_fold`` are held out
    of the fit. Returns doc_id, held_out, score (0 to 1), predicted, and the row
    key. A missing text is scored as an empty one; a row without an id is never
    learned from and counts as not held out; a document with conflicting labels
    counts as low quality.
    """
    checkpoint_root(docs.sparkSession)
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    rows = (text_counts(with_row_key(docs.select("doc_id", "text")), keep=("doc_id", "_id", "_hash"))
            .select("doc_id", "_id", "_hash", held.alias("held_out"), *[F.expr(x).alias(name) for name, x in FEATURES.items()]).checkpoint())
    marked = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    model = fit(rows.filter(~F.col("held_out")).join(marked, "doc_id"), "quality")
    return rows.select("doc_id", "held_out", model.score().alias("score"), "_id", "_hash").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
