"""Approximate vector search with an inverted file.

The catalog is divided into cells around centers that k-means finds, and laid out
by cell. A query is compared with the vectors of the few cells whose centers are
nearest to it. How many cells that takes is measured: a sample of the queries is
answered exactly, and the least number of cells that holds the wanted share of the
true answers is used for all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.vectors import unit
from reelhouse.operators.similarity import best_in_cells, top_k_similar
from reelhouse.session import checkpoint_root


@dataclass(frozen=True)
class Index:
    """``rows`` (id, dim, vec, cell) lie by cell in ``path``; ``centers`` has a unit vector for each cell."""
    path: str
    rows: DataFrame
    centers: np.ndarray


def _nearest_cells(centers: np.ndarray, count: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[i:i + 1000] for i in range(0, len(batch), 1000)):
                near = np.stack(part["vec"].to_numpy()) @ centers.T if len(centers) else np.zeros((len(part), 0))
                order = np.argsort(-near, axis=1, kind="stable")[:, :count]
                yield part.assign(cells=list(order.astype(np.int32)))
    return run


def with_cells(vectors: DataFrame, centers: np.ndarray, count: int) -> DataFrame:
    """Add ``cells``: the ``count`` cells nearest to each of ``vectors`` (id, dim, vec), nearest first."""
    return vectors.mapInPandas(_nearest_cells(centers, count), "id string, dim int, vec array<double>, cells array<int>")


def build_index(catalog: DataFrame, path: str, sample: int = 200_000, seed: int = 7) -> Index:
    """Train the cells of ``catalog`` (id, dim, vec; all of one length) and write it to ``path`` by cell.

    There are about twice as many cells as the square root of the catalog's size, so
    cells and centers grow alike. The centers are fitted on about ``sample`` vectors
    at most; every vector gets into its cell.
    """
    total = catalog.count()
    fitted = catalog if total <= sample else catalog.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * sample / total)
    centers = np.zeros((0, 0))
    if total:
        cells = max(1, min(round(2 * math.sqrt(total)), sample // 20, total))
        points = fitted.select(array_to_vector(unit(F.col("vec"))).alias("features")).persist()
        model = KMeans(k=max(2, cells), distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed).fit(points) if total > 1 else None
        centers = np.stack(model.clusterCenters() if model else [np.ones(len(catalog.first().vec))])
        centers = centers / np.linalg.norm(centers, axis=1)[:, None]
        points.unpersist()
    placed = with_cells(catalog, centers, 1).select("id", "dim", "vec", F.col("cells")[0].alias("cell"))
    placed.repartitionByRange("cell", "id").sortWithinPartitions("cell").write.parquet(path)
    return Index(path, catalog.sparkSession.read.schema("id string, dim int, vec array<double>, cell int").parquet(path), centers)


def cells_needed(index: Index, queries: DataFrame, k: int, recall: float, sample: int = 200) -> tuple[int, float]:
    """The least number of cells in which a sample of ``queries`` finds ``recall`` of its exact top ``k``, and the share found."""
    some = queries.orderBy(F.xxhash64("id"), "id").limit(sample)
    exact = top_k_similar(index.rows.select("id", "dim", "vec"), some.withColumn("id", F.concat(F.lit("query "), "id")), k)
    order = with_cells(some, index.centers, len(index.centers)).select(F.concat(F.lit("query "), "id").alias("query_id"), "cells")
    where = index.rows.select(F.col("id").alias("asset_id"), "cell")
    ranks = np.sort([r[0] for r in exact.join(where, "asset_id").join(order, "query_id").select(F.array_position("cells", F.col("cell"))).collect()])
    if not len(ranks):
        return 1, 1.0
    needed = int(ranks[math.ceil(recall * len(ranks)) - 1])
    return needed, float((ranks <= needed).mean())


def search(index: Index, queries: DataFrame, k: int = 10, recall: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """The top ``k`` of the catalog for each of ``queries`` (id, dim, vec), and a report.

    Results are query_id, rank, asset_id and cosine, which is exact. The report has
    one row: cells, cells_compared for each query, sample_recall (the share of exact
    answers found for the sample) and share_compared (the part of all pairs of a
    query and a catalog vector that was compared). Hot cells are split into blocks.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    probes, found = cells_needed(index, queries, k, recall)
    asked = with_cells(queries, index.centers, probes).select("id", "dim", "vec", F.explode("cells").alias("cell")).checkpoint()
    results, sizes = best_in_cells(index.rows, asked, k, others_only=False)
    pairs = index.rows.count() * queries.count()
    report = sizes.agg(F.lit(len(index.centers)).alias("cells"), F.lit(probes).alias("cells_compared"), F.lit(found).alias("sample_recall"),
                       (F.coalesce(F.sum(F.col("rows") * F.col("queries")), F.lit(0)) / max(pairs, 1)).alias("share_compared"))
    return results, report
