"""Runs in container health probes: consecutive failures and CPU bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.functions.time import utc_date


def flag_runs(probes: DataFrame, flag: Column, value: Column | None = None) -> DataFrame:
    """Maximal runs of consecutive probes per target (by ts, then probe_id) with ``flag`` true.

    Rows where ``flag`` is null are skipped. Runs are found within each day first, so
    one chatty target is not one task; runs that meet at midnight are then joined.
    The probes are read once.
    """
    rows = (probes.select("target", "ts", "probe_id", flag.alias("_flag"),
                          (value if value is not None else F.lit(None).cast("double")).alias("_value"))
            .filter(F.col("_flag").isNotNull()).withColumn("_day", utc_date("ts")))

    def number_runs(rows: DataFrame, order: WindowSpec) -> DataFrame:
        changed = F.coalesce(F.lag("_flag").over(order) != F.col("_flag"), F.lit(True))
        return rows.withColumn("_new", changed.cast("int")).withColumn("_run", F.sum("_new").over(order))
    daily = (number_runs(rows, Window.partitionBy("target", "_day").orderBy("ts", "probe_id")).groupBy("target", "_day", "_run")
             .agg(F.first("_flag").alias("_flag"), F.min("ts").alias("run_start"), F.max("ts").alias("run_end"),
                  F.count(F.lit(1)).alias("n"), F.max("_value").alias("peak")))
    joined = number_runs(daily.withColumnRenamed("_run", "_part"), Window.partitionBy("target").orderBy("_day", "_part"))
    return (joined.filter("_flag").groupBy("target", "_run")
            .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("n").alias("n"), F.max("peak").alias("peak")))


def probe_failure_streaks(probes: DataFrame, min_run: int = 5) -> DataFrame:
    runs = flag_runs(probes, ~F.col("ok"))
    return runs.filter(F.col("n") >= min_run).select(
        "target", "run_start", "run_end", F.col("n").alias("failures"))


def cpu_busy_streaks(probes: DataFrame, threshold: float = 10.0, min_run: int = 5) -> DataFrame:
    runs = flag_runs(probes, F.col("cpu_pct") > threshold, F.col("cpu_pct"))
    return runs.filter(F.col("n") >= min_run).select(
        "target", "run_start", "run_end", F.col("n").alias("samples"), F.col("peak").alias("peak_cpu_pct"))
