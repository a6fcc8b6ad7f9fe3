"""Search commands for the download manager, written once per movie to an outbox folder."""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMAND_SCHEMA = "name string, movieIds array<bigint>"


def commanded_ids(spark: SparkSession, outbox: str) -> DataFrame:
    """Movie ids already present in any command of the outbox."""
    try:
        cmds = spark.read.schema(COMMAND_SCHEMA).option("recursiveFileLookup", True).json(outbox)
    except AnalysisException:
        return spark.createDataFrame([], "movie_id bigint")
    return cmds.select(F.explode("movieIds").alias("movie_id")).distinct()


def write_commands(spark: SparkSession, movie_ids: DataFrame, outbox: str, batch_size: int = 50) -> int:
    """Append ``MoviesSearch`` commands for ids not yet commanded; returns the commands written.

    Ids are hashed into buckets of about ``batch_size`` and numbered within
    each bucket, so commands are formed without a global sort. Ids within a
    command ascend.
    """
    new = movie_ids.select("movie_id").distinct().join(commanded_ids(spark, outbox), "movie_id", "left_anti")
    new = new.cache()
    n = new.count()
    if n == 0:
        new.unpersist()
        return 0
    buckets = max(1, math.ceil(n / batch_size))
    keyed = new.withColumn("_b", F.pmod(F.xxhash64("movie_id"), F.lit(buckets)))
    w = Window.partitionBy("_b").orderBy("movie_id")
    keyed = keyed.withColumn("_c", F.floor((F.row_number().over(w) - 1) / batch_size))
    cmds = (keyed.groupBy("_b", "_c").agg(F.sort_array(F.collect_list("movie_id")).alias("movieIds"))
            .select(F.lit("MoviesSearch").alias("name"), "movieIds"))
    cmds = cmds.cache()
    written = cmds.count()
    cmds.select(F.to_json(F.struct("name", "movieIds")).alias("value")).write.mode("append").text(
        f"{outbox.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")
    cmds.unpersist()
    new.unpersist()
    return written
