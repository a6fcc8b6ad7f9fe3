"""The corpus operators applied to whole tables with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, discriminant, jaccard, outliers, packing, passages, pitman_yor, sharding, urls, vectors
from reelhouse.tables import read_table


def ranks_file() -> str:
    """The BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict per document from robust estimates per language and source."""
    return outliers.quality_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded."""
    return bpe.round_trip(read_table(spark, root, "documents"), ranks_file())


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page's url."""
    return urls.judge_urls(read_table(spark, root, "pages"), read_table(spark, root, "labels"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.packed_pieces(read_table(spark, root, "documents"), ranks_file())


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return discriminant.classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select(
        "doc_id", "held_out", "score", "predicted")


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document after removing 13-word windows that an earlier document has."""
    kept = passages.remove_repeated_words(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def embedding_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal vectors within each label."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def ngram_jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word 5-grams."""
    return jaccard.similar_documents(read_table(spark, root, "documents")).select("doc_id", "class_id", "n_links", "kept")


def lm_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return pitman_yor.score_texts(read_table(spark, root, "documents"))


def vector_sharding(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document; shards have nearly equal bytes, and equal texts share one."""
    rows = sharding.assign_shards(read_table(spark, root, "documents"))
    return rows.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
