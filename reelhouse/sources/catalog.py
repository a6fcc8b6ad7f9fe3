"""The media server's item API responses, read with a fixed schema.

A response document is ``{"UserId": ..., "Items": [{"Id", "Name",
"ProductionYear", "CommunityRating", "Genres", "UserData": {"PlayCount",
"IsFavorite"}}, ...]}``; ``UserId`` is absent for the catalog itself. Files
may hold one document or an array of them, spread over many lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_SCHEMA = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("ProductionYear", T.IntegerType()),
    T.StructField("CommunityRating", T.DoubleType()),
    T.StructField("Genres", T.ArrayType(T.StringType())),
    T.StructField("UserData", T.StructType([
        T.StructField("PlayCount", T.IntegerType()),
        T.StructField("IsFavorite", T.BooleanType()),
    ])),
])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("UserId", T.StringType()),
    T.StructField("Items", T.ArrayType(ITEM_SCHEMA)),
])


def read_api_dump(spark: SparkSession, path: str) -> DataFrame:
    """One row per item of every response: user_id (null for the catalog) and the item fields."""
    docs = (spark.read.schema(RESPONSE_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True)
            .json(path))
    return docs.select(F.col("UserId").alias("user_id"), F.explode("Items").alias("i")).select(
        "user_id", F.col("i.Id").alias("item_id"), F.col("i.Name").alias("name"),
        F.col("i.ProductionYear").alias("production_year"), F.col("i.CommunityRating").alias("community_rating"),
        F.col("i.Genres").alias("genres"), F.col("i.UserData.PlayCount").alias("play_count"),
        F.col("i.UserData.IsFavorite").alias("is_favorite"))


def split_catalog(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(titles, per-user data) from the rows of ``read_api_dump``."""
    titles = (items.filter(F.col("user_id").isNull()).dropDuplicates(["item_id"])
              .select("item_id", "name", "production_year", "community_rating", "genres"))
    user_data = (items.filter(F.col("user_id").isNotNull()).dropDuplicates(["user_id", "item_id"])
                 .select("user_id", "item_id", "play_count", "is_favorite"))
    return titles, user_data


def load_api_dump(spark: SparkSession, path: str, user_data_path: str) -> DataFrame:
    """Read the dump, write the per-user table alongside, and return the title table."""
    titles, user_data = split_catalog(read_api_dump(spark, path))
    user_data.write.mode("overwrite").parquet(user_data_path)
    return titles


HISTORY_SCHEMA = T.StructType([
    T.StructField("UserId", T.StringType()),
    T.StructField("ItemId", T.StringType()),
    T.StructField("Items", T.ArrayType(T.StructType([
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("playDuration", T.LongType()),
        T.StructField("percentWatched", T.DoubleType()),
    ]))),
])
LIBRARY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("tmdbId", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("hasFile", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.IntegerType())),
])


def read_history_dump(spark: SparkSession, path: str) -> DataFrame:
    """Play-history responses (one per user and item) as (user_id, item_id, ts, play_duration_ms, pct_watched)."""
    docs = (spark.read.schema(HISTORY_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True)
            .json(path))
    return docs.select(F.col("UserId").alias("user_id"), F.col("ItemId").alias("item_id"),
                       F.explode("Items").alias("h")).select(
        "user_id", "item_id", F.col("h.timestamp").alias("ts"), F.col("h.playDuration").alias("play_duration_ms"),
        F.col("h.percentWatched").alias("pct_watched"))


def read_library_dump(spark: SparkSession, path: str) -> DataFrame:
    """The download manager's movie list (a JSON array per file) as a typed library table."""
    rows = (spark.read.schema(LIBRARY_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True)
            .json(path))
    return rows.select(F.col("id").alias("movie_id"), "title", "year", F.col("tmdbId").alias("tmdb_id"), "path",
                       F.col("hasFile").alias("has_file"), "tags")
