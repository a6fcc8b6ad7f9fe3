"""Reading the source tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Scan one table; listing columns makes the pruning explicit in the plan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df

