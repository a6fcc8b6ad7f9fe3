"""Index a mounted folder tree in place: path, size, modification time and checksum.

Spark's own file index skips names starting with '.' or '_', and hidden
files matter here (dotfiles often hold credentials), so the tree is listed
by tasks instead, one directory level at a time: the directories of a level
are spread over tasks, each task lists its directories, the files found are
kept and the subdirectories become the next level. A huge folder is thus
split across tasks at every level below it, and no directory name passes
through the driver. The found files are then spread again over tasks that
read them in chunks to hash them; no file is copied or held whole in memory.
"""

from __future__ import annotations

import fnmatch
import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import local_path

LISTING_SCHEMA = "path string, size_bytes bigint, mtime_s bigint"
LEVEL_SCHEMA = "kind string, path string, size_bytes bigint, mtime_s bigint"
CHUNK = 1 << 20


def _list_level(root: str, glob: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rel in batch["dir"]:
                base = os.path.join(root, rel) if rel else root
                with os.scandir(base) as it:
                    for entry in it:
                        child = f"{rel}/{entry.name}" if rel else entry.name
                        if entry.is_dir(follow_symlinks=False):
                            rows.append(("dir", child, None, None))
                        elif entry.is_file(follow_symlinks=False) and fnmatch.fnmatchcase(entry.name, glob):
                            st = entry.stat(follow_symlinks=False)
                            rows.append(("file", child, st.st_size, int(st.st_mtime)))
            yield pd.DataFrame(rows, columns=["kind", "path", "size_bytes", "mtime_s"])
    return run


def _hash(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests = []
            for rel in batch["path"]:
                h = hashlib.sha256()
                with open(os.path.join(root, rel), "rb") as fh:
                    for block in iter(lambda: fh.read(CHUNK), b""):
                        h.update(block)
                digests.append(h.hexdigest())
            yield batch.assign(sha256=digests)
    return run


def scan_files(spark: SparkSession, root: str, glob: str = "*", checksum: bool = True,
               partitions: int | None = None) -> DataFrame:
    """One row per regular file under ``root`` (hidden files included).

    ``root`` must be visible at the same path on every executor (a shared
    mount). ``glob`` is matched against file names. Each level's listing is
    checkpointed, which also cuts the lineage of the loop.
    """
    from reelhouse.session import checkpoint_root

    checkpoint_root(spark)
    base = local_path(root)
    n = partitions or spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([("",)], "dir string")
    levels = []
    while not frontier.isEmpty():
        listed = (frontier.repartition(n).mapInPandas(_list_level(base, glob), LEVEL_SCHEMA)).checkpoint()
        levels.append(listed.filter(F.col("kind") == "file").select("path", "size_bytes", "mtime_s"))
        frontier = listed.filter(F.col("kind") == "dir").select(F.col("path").alias("dir"))
    listing = levels[0]
    for level in levels[1:]:
        listing = listing.unionByName(level)
    if checksum:
        listing = listing.repartition(n, "path").mapInPandas(_hash(base), LISTING_SCHEMA + ", sha256 string")
    else:
        listing = listing.withColumn("sha256", F.lit(None).cast("string"))
    return listing.select("path", "size_bytes", F.timestamp_seconds("mtime_s").alias("mtime"), "sha256")
