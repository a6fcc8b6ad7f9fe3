"""Titles that a user has not watched yet, from the taste that all users' past plays show.

Alternating least squares factorises the play counts as implicit feedback. Every
user then meets every title in blocks, and each block keeps the user's best few.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import utc_instant

USER_BLOCK, ITEM_BLOCK = 2_000, 20_000


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Distinct values of ``column`` with whole numbers from 0 without gaps; no task sees them all."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = rows.select(column).distinct().withColumn("_part", F.pmod(F.xxhash64(column), F.lit(parts)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    starts = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return values.withColumn("_place", place).join(starts, "_part").select(column, (F.col("_start") + F.col("_place")).cast("int").alias(number))


def watched_before(completed: DataFrame, cutoff: str) -> DataFrame:
    """(user_id, item_id, plays, user, item) with completed plays before ``cutoff``; ``user`` and ``item`` are dense numbers."""
    counts = completed.filter(F.col("received_at") < utc_instant(cutoff)).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("plays")).checkpoint()
    return counts.join(numbered(counts, "user_id", "user"), "user_id").join(numbered(counts, "item_id", "item"), "item_id").checkpoint()


def fit_taste(watched: DataFrame, rank: int = 2, regularisation: float = 0.1, weight: float = 1.0, seed: int = 3) -> ALSModel:
    """Factorise play counts; ``weight`` says how much a play counts against a title not watched."""
    return ALS(rank=rank, regParam=regularisation, alpha=weight, implicitPrefs=True, maxIter=8, seed=seed,
               userCol="user", itemCol="item", ratingCol="plays").fit(watched)


def recommend(model: ALSModel, watched: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score): the ``k`` titles of ``watched`` that each of its users lacks and is likeliest to play.

    Equal scores are ranked by item id. A user who lacks fewer titles gets all of them.
    """
    users = (watched.groupBy("user_id", "user").agg(F.collect_list("item").alias("seen"))
             .join(model.userFactors.withColumnRenamed("id", "user"), "user").select("user_id", "user", "seen", "features"))
    items = (watched.select("item_id", "item").distinct().join(model.itemFactors.withColumnRenamed("id", "item"), "item")
             .select("item_id", "item", "features"))
    user_blocks, item_blocks = (max(1, math.ceil(n / size)) for n, size in ((users.count(), USER_BLOCK), (items.count(), ITEM_BLOCK)))

    def deal(side: DataFrame, number: str, mine: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return side.withColumn(mine, F.col(number) % blocks).withColumn(other, every).groupBy("_u", "_i")

    def best(some: pd.DataFrame, titles: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(titles):
            return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
        titles = titles.sort_values("item_id")
        place = pd.Series(np.arange(len(titles)), titles["item"].to_numpy())
        factors, ids, out = np.stack(titles["features"].to_numpy()).astype(float), titles["item_id"].to_numpy(), []
        for user_id, seen, features in zip(some["user_id"], some["seen"], some["features"]):
            scores = factors @ np.asarray(features, float)
            scores[place.reindex(seen).dropna().astype(int)] = -np.inf
            top = np.argsort(-scores, kind="stable")[:k]
            top = top[scores[top] > -np.inf]
            out.append(pd.DataFrame({"user_id": user_id, "item_id": ids[top], "score": scores[top]}))
        return pd.concat(out, ignore_index=True)
    near = (deal(users, "user", "_u", user_blocks, "_i", item_blocks).cogroup(deal(items, "item", "_i", item_blocks, "_u", user_blocks))
            .applyInPandas(best, "user_id string, item_id string, score double"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return near.withColumn("rank", place).filter(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


def recommendation_quality(recommended: DataFrame, watched: DataFrame, completed: DataFrame, cutoff: str) -> DataFrame:
    """One row: among users who later complete any title they lacked, the mean share of such titles among those
    recommended (``hit_share``) and among all that they lacked (``base_share``)."""
    later = completed.filter(F.col("received_at") >= utc_instant(cutoff)).select("user_id", "item_id").distinct()
    items = watched.select("item_id").distinct()
    hits = later.join(items, "item_id", "left_semi").join(watched, ["user_id", "item_id"], "left_anti")
    lacked = (watched.groupBy("user_id").agg(F.count(F.lit(1)).alias("seen"))
              .join(hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits")), "user_id")
              .withColumn("base", F.col("hits") / (F.lit(items.count()) - F.col("seen"))))
    found = (recommended.join(hits.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left")
             .groupBy("user_id").agg(F.avg(F.coalesce("hit", F.lit(0))).alias("share")))
    return lacked.join(found, "user_id").agg(F.count(F.lit(1)).alias("users"), F.avg("share").alias("hit_share"), F.avg("base").alias("base_share"))
