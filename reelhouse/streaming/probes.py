"""Unhealthy-container alerts from the probe stream.

The state of a target is its open run of failed checks. Probes of a target
are applied in (ts, probe_id) order within each micro-batch, and the stream is
expected to deliver a target's probes in that order across batches (health
checks are emitted by one scheduler per target). Once a run reaches
``min_run`` failures it is emitted, and emitted again every time it grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelhouse.config import MANY_FILES
from reelhouse.streaming.updates import latest_by_key, write_batches

PROBE_SCHEMA = T.StructType([
    T.StructField("probe_id", T.LongType()), T.StructField("target", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("ok", T.BooleanType()),
    T.StructField("latency_ms", T.DoubleType()), T.StructField("cpu_pct", T.DoubleType()),
])
STATE = "start bigint, last bigint, n bigint"
OUT = "target string, run_start bigint, run_end bigint, failures bigint"


def _runs(min_run: int):
    def update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (target,) = key
        start, last, n = state.get if state.exists else (None, None, 0)
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["t", "probe_id"])
        out = []
        for t, ok in zip(rows["t"].tolist(), rows["ok"].tolist()):
            if ok:
                start, last, n = None, None, 0
                continue
            if n == 0:
                start = t
            last, n = t, n + 1
            if n >= min_run:
                out.append((target, start, last, n))
        state.update((start, last, n))
        if out:
            yield pd.DataFrame(out, columns=["target", "run_start", "run_end", "failures"])
    return update


def run_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
               min_run: int = 5, files_per_batch: int = MANY_FILES) -> DataFrame:
    stream = spark.readStream.schema(PROBE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    rows = stream.filter(F.col("ok").isNotNull()).select("target", "probe_id", "ok", F.unix_micros("ts").alias("t"))
    runs = rows.groupBy("target").applyInPandasWithState(_runs(min_run), OUT, STATE, "append",
                                                         GroupStateTimeout.NoTimeout)
    q = (runs.writeStream.outputMode("append").foreachBatch(write_batches(out_dir))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    final = latest_by_key(spark, out_dir, ["target", "run_start"], OUT)
    return final.select("target", F.timestamp_micros("run_start").alias("run_start"),
                        F.timestamp_micros("run_end").alias("run_end"), "failures")
