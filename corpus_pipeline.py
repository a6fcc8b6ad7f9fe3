"""Prepare a corpus for training: filter, drop near copies, cut repeated passages, and pack.

Each stage reads what the one before it wrote, so a lost executor or a failed
stage costs no more than that stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import discriminant, jaccard, outliers, packing, suffixes
from reelhouse.llm.queries import ranks_file
from reelhouse.llm.rows import keep_rows
from reelhouse.session import scratch_path
from reelhouse.tables import read_table


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return keep_rows(docs, outliers.quality_rules(docs).filter("kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on the labelled ones, accepts."""
    return keep_rows(docs, discriminant.classify_quality(docs, read_table(spark, sf_dir, "labels")).filter("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word 5-grams."""
    return keep_rows(docs, jaccard.similar_documents(docs).filter("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings of 50 bytes that an earlier document has."""
    return suffixes.deduplicate_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack_documents(docs, ranks_file())


STAGES = [
    ("quality rules", drop_outliers),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
