"""Daily counts from the decision logs, kept current as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import MANY_FILES
from reelhouse.session import make_folder
from reelhouse.sources.logs import log_entries
from reelhouse.streaming.updates import latest_by_key, triggered, write_batches

COUNTS = "day date, kind string, value string, lines bigint"


def start_log_counts(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int = MANY_FILES, available_now: bool = True):
    """Start counting the lines of the logs in ``folder`` per day, kind and value.

    A log file is read when it appears, so a day's file has to be complete by then.
    The counts are the state, and each batch writes those that it changed.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", "*.log").text(make_folder(spark, folder))
    counts = log_entries(lines).groupBy("day", "kind", "value").agg(F.count(F.lit(1)).alias("lines"))
    return triggered(counts.writeStream.outputMode("update").foreachBatch(write_batches(out_dir))
                     .option("checkpointLocation", checkpoint_dir), available_now).start()


def log_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts as they stand: day, kind ('triggered', 'rejected' or 'watch_count'), value and lines."""
    return latest_by_key(spark, out_dir, ["day", "kind", "value"], COUNTS).drop("batch_id")


def run_log_counts(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = MANY_FILES) -> DataFrame:
    """Count the log files that arrived since the last run, then return all counts."""
    start_log_counts(spark, folder, out_dir, checkpoint_dir, files_per_batch).awaitTermination()
    return log_counts(spark, out_dir)
