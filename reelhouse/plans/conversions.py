"""Conversion jobs: reliability reports over the converter's outcome log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import conversions as C
from reelhouse.tables import read_table


def conversions(spark: SparkSession, root: str) -> DataFrame:
    return C.distinct_conversions(read_table(spark, root, "conversion_events"))


def upsert_conversion_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the conversion log into the day-partitioned table keyed by conversion_id; return the table."""
    from reelhouse.session import scratch_path
    from reelhouse.sources.tables_io import merge_by_key
    path = target or scratch_path(spark, "conversions")
    merge_by_key(spark, read_table(spark, root, "conversion_events"), path, "conversion_id", "timestamp")
    return spark.read.parquet(path).drop("day")


def conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.conversion_summary(conversions(spark, root))


def success_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.success_summary(conversions(spark, root))


def hdr_reliability(spark: SparkSession, root: str) -> DataFrame:
    return C.hdr_reliability(conversions(spark, root))


def release_group_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.release_group_counts(conversions(spark, root))


def release_group_scores(spark: SparkSession, root: str) -> DataFrame:
    return C.release_group_scores(conversions(spark, root))


def recommend_release_groups(spark: SparkSession, root: str) -> DataFrame:
    return C.recommend_release_groups(C.release_group_scores(conversions(spark, root)))


def conversion_activity(spark: SparkSession, root: str) -> DataFrame:
    return C.conversion_activity(conversions(spark, root))


def recent_conversions(spark: SparkSession, root: str) -> DataFrame:
    return C.recent_conversions(conversions(spark, root))


def plan_conversions(spark: SparkSession, root: str) -> DataFrame:
    return C.plan_conversions(conversions(spark, root))


def verify_conversions(spark: SparkSession, root: str) -> DataFrame:
    return C.verify_conversions(conversions(spark, root))


def conversion_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return C.error_breakdown(conversions(spark, root))
