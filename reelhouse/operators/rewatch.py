"""Will a user rewatch a title within 90 days of first finishing it?

The model is trained the way it is used. Scoring rows are first plays at or
after the cutoff, described by history strictly before the cutoff. Training
rows are first plays in the window that starts ``history_days`` before the
cutoff and whose 90-day label ends before it, described by history strictly
before that window. So no feature, and no training label, reads data at or
after the cutoff, and a row's own outcome never leaks into its features.
Features: the pair's earlier events (interest shown before finishing it), the
user's and the title's earlier first plays and rewatch rates, and the user's
recent activity. Rating, year and genre are left out: with the few rewatches that
a household has to learn from, they made held-out predictions worse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import utc_instant

HORIZON = "INTERVAL 90 DAYS"
FEATURES = ["pair_events", "pair_stops", "user_plays", "user_rewatch_rate", "user_recent", "title_plays",
            "title_rewatch_rate", "is_tracked"]


def first_plays(completed: DataFrame) -> DataFrame:
    """Earliest completed play per (user, title) and whether another follows within 90 days."""
    first, t = F.col("first_play"), F.col("received_at")
    known = completed.withColumn("first_play", F.min("received_at").over(Window.partitionBy("user_id", "item_id")))
    again = F.coalesce(F.max((t > first) & (t <= first + F.expr(HORIZON))), F.lit(False))
    return known.groupBy("user_id", "item_id", "first_play").agg(again.cast("double").alias("label"))


def history_features(completed: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Per-user and per-title features from plays strictly before ``as_of`` (a timestamp column)."""
    before = completed.filter(F.col("received_at") < as_of)
    past = first_plays(before)
    user = past.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_plays"),
                                       F.avg("label").alias("user_rewatch_rate"))
    recent = (before.filter(F.col("received_at") >= as_of - F.expr(HORIZON)).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("user_recent")))
    tracked = before.groupBy("user_id").agg(F.max(F.col("user_name") == "admin").cast("double").alias("is_tracked"))
    title = past.groupBy("item_id").agg(F.count(F.lit(1)).alias("title_plays"),
                                        F.avg("label").alias("title_rewatch_rate"))
    users = user.join(recent.hint("merge"), "user_id", "full").join(tracked.hint("merge"), "user_id", "full")
    return users, title


def pair_history(events: DataFrame, as_of) -> DataFrame:
    """Earlier interest in the pair: its events (starts, progress, stops) strictly before ``as_of``."""
    return (events.filter(F.col("received_at") < as_of).groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("pair_events"),
                 F.count_if(F.col("event") == "PlaybackStop").alias("pair_stops")))


def _describe(rows: DataFrame, completed: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Add the features; all sides grow with the history, so none of them passes through the driver."""
    users, title = history_features(completed, as_of)
    return (rows.join(pair_history(events, as_of).hint("merge"), ["user_id", "item_id"], "left")
            .join(users.hint("merge"), "user_id", "left").join(title.hint("merge"), "item_id", "left").fillna(0.0, FEATURES))


def rewatch_dataset(completed: DataFrame, events: DataFrame, cutoff: str,
                    history_days: int = 180, windows: int = 1) -> tuple[DataFrame, DataFrame]:
    """(training rows, rows to score), both with the feature columns and ``label``.

    Training stacks ``windows`` consecutive 90-day windows of first plays, the
    latest starting ``history_days`` before the cutoff; each window's rows are
    described as of that window's start, the way scoring rows are described as
    of the cutoff. Every label window ends before the cutoff. One window is the
    default: older windows see a shorter history than scoring rows do, so their
    feature values drift from those the model is applied to.
    """
    cut = utc_instant(cutoff)
    firsts = first_plays(completed)
    end = completed.agg(F.max("received_at").alias("_end"))
    train = None
    for k in range(windows):
        start = cut - F.expr(f"INTERVAL {int(history_days) + 90 * k} DAYS")
        rows = firsts.filter((F.col("first_play") >= start) & (F.col("first_play") < start + F.expr(HORIZON))
                             & (F.col("first_play") + F.expr(HORIZON) < cut))
        part = _describe(rows, completed, events, start)
        train = part if train is None else train.unionByName(part)
    score = (firsts.crossJoin(F.broadcast(end))
             .filter((F.col("first_play") >= cut) & (F.col("first_play") + F.expr(HORIZON) <= F.col("_end"))))
    return train, _describe(score, completed, events, cut)


def fit_rewatch_model(train: DataFrame) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1),
    ])
    return pipeline.fit(train)


def score_rewatch(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("user_id", "item_id", "first_play", p.alias("probability"),
                         (p >= 0.5).alias("predicted"))
