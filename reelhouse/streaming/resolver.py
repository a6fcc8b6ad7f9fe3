"""Resolver log lines labelled as they arrive, with the batch rules applied per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.config import MANY_FILES
from reelhouse.operators import dns as N
from reelhouse.functions.time import utc_date

QUERY_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("client_ip", T.StringType()), T.StructField("qname", T.StringType()),
    T.StructField("qtype", T.StringType()),
])


def run_verdicts(spark: SparkSession, source_dir: str, blocklist: DataFrame, rewrites: DataFrame,
                 out_dir: str, checkpoint_dir: str, files_per_batch: int = MANY_FILES) -> DataFrame:
    """Append verdicts of each micro-batch to a day-partitioned table; return the table.

    Each micro-batch is a static DataFrame, so the batch operator runs on it
    unchanged (its distinct-name matching included). A batch is written under
    its id with overwrite, so a replay after a restart replaces itself.
    """
    bl, rw = blocklist.cache(), rewrites.cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        v = N.dns_verdicts(batch, bl, rw).select("query_id", "ts", "verdict", "answer")
        (v.withColumn("day", utc_date("ts")).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    stream = spark.readStream.schema(QUERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_dir).select("query_id", "verdict", "answer")
