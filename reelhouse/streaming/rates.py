"""Live trigger and rejection counts per time window.

A decision that changes takes its old outcome out of its old window and adds the
new one to the new window. Each batch writes the sum of these steps once for every
window, so adding up all batches gives the counts of the latest revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import MANY_FILES
from reelhouse.session import make_folder
from reelhouse.streaming.decisions import decided, decision_changes
from reelhouse.streaming.updates import read_changes, start_changes, write_batches

RATES = "window_start timestamp, window_end timestamp, triggered bigint, rejected bigint, total bigint"


def windowed_steps(counted: DataFrame, titles: DataFrame, size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """What one batch of changed plays adds to the counts of each window."""
    now = decided(counted, titles).withColumn("step", F.lit(1))
    was = decided(counted, titles, prefix="prev_").withColumn("step", F.lit(-1))
    known = now.unionByName(was).filter(F.col("download").isNotNull())
    return (known.groupBy(F.window("received_at", size, slide).alias("w"))
            .agg(F.sum(F.when(F.col("download"), F.col("step")).otherwise(0)).alias("triggered"),
                 F.sum(F.when(F.col("download"), 0).otherwise(F.col("step"))).alias("rejected"), F.sum("step").alias("total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "triggered", "rejected", "total"))


def run_rates(spark: SparkSession, source_dir: str, titles: DataFrame, out_dir: str, checkpoint_dir: str,
              size: str = "1 hour", slide: str | None = None, files_per_batch: int = MANY_FILES) -> DataFrame:
    """Count the decisions of all waiting deliveries; returns the windows that hold any."""
    start_changes(spark, source_dir, checkpoint_dir, files_per_batch).awaitTermination()
    write = write_batches(make_folder(spark, out_dir))

    def add(batch: DataFrame, batch_id: int) -> None:
        plays = changed(batch).persist()
        write(windowed_steps(plays, titles, size, slide), batch_id)
        plays.unpersist()
    stream, changed = decision_changes(read_changes(spark, checkpoint_dir, files_per_batch))
    query = stream.writeStream.outputMode("update").foreachBatch(add)
    query.option("checkpointLocation", f"{checkpoint_dir}/rates").trigger(availableNow=True).start().awaitTermination()
    steps = spark.read.schema(RATES).option("recursiveFileLookup", "true").parquet(out_dir)
    counts = [F.sum(c).cast("long").alias(c) for c in ("triggered", "rejected", "total")]
    return steps.groupBy("window_start", "window_end").agg(*counts).filter(F.col("total") > 0)
