"""Health jobs over periodic container probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import probes as PR
from reelhouse.tables import read_table


def probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "health_probes", "probe_id", "target", "ts", "ok", "cpu_pct")


def probe_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return PR.probe_failure_streaks(probes(spark, root))


def cpu_busy_streaks(spark: SparkSession, root: str) -> DataFrame:
    return PR.cpu_busy_streaks(probes(spark, root))
