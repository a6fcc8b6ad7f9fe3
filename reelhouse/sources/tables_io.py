"""Writing and merging keyed tables partitioned by day.

Writes use dynamic partition overwrite: only the days present in the new
data are replaced, so rerunning a day replaces that day and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from reelhouse.functions.time import utc_date
from reelhouse.session import make_folder


def write_by_day(df: DataFrame, path: str, ts_col: str, day_col: str = "day") -> None:
    """Write ``df`` partitioned by the UTC day of ``ts_col``, replacing only those days.

    Rows are rebalanced by day first, so a day becomes a few files of even size: a
    quiet day one, a busy day as many as its size needs.
    """
    (df.withColumn(day_col, utc_date(ts_col)).hint("rebalance", day_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))


def read_by_day(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table that ``write_by_day`` wrote from ``like``; it may hold no day yet."""
    return spark.read.schema(like.schema).parquet(make_folder(spark, path)).select(*like.columns)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str, ts_col: str,
                 day_col: str = "day") -> None:
    """Upsert ``batch`` into the day-partitioned table at ``path`` on ``key``.

    Only the days the batch touches are read and rewritten: the batch is
    de-duplicated on the key, combined with the rows of those days, each key
    keeps one row (the batch's, which equals any earlier load of the same id),
    and the days are overwritten together. Loading a batch twice, or batches
    in any order, gives the same table.
    """
    incoming = (batch.dropDuplicates([key]).withColumn(day_col, utc_date(ts_col))
                .withColumn("_prio", F.lit(0)))
    existing = read_if_exists(spark, path)
    if existing is not None:
        # At most one row per calendar day in the batch: a small, bounded side.
        days = incoming.select(day_col).distinct()
        current = (existing.join(F.broadcast(days), day_col)
                   .withColumn("_prio", F.lit(1)))
        combined = incoming.unionByName(current.select(*incoming.columns))
        w = Window.partitionBy(key).orderBy("_prio")
        combined = combined.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
        # Materialize before overwriting the days it was read from.
        combined = combined.checkpoint()
    else:
        combined = incoming
    (combined.drop("_prio").hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))
