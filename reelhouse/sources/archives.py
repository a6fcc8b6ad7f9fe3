"""Members of export zip archives, listed and read inside tasks.

Archives can be tens of gigabytes, so only their paths are listed by Spark. One
task reads an archive's central directory and hands on where each member lies.
Members are then dealt out by their place in the archive, so that many tasks read
different parts of it, each one member at a time.
"""

from __future__ import annotations

import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import local_path

MEMBER_SCHEMA = "archive string, member_path string, size_bytes bigint, is_sidecar boolean, body string"
DIRECTORY_SCHEMA = "path string, member_path string, size_bytes bigint, packed_bytes bigint, offset bigint, method int"
#: Rows handed on at once, and how much of an archive goes to one task together.
BLOCK, SPAN_BYTES = 5_000, 64 * 2**20


def _directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["path", "member_path", "size_bytes", "packed_bytes", "offset", "method"]
    for path in (p for batch in batches for p in batch["path"]):
        with zipfile.ZipFile(local_path(path)) as archive:
            members = [m for m in archive.infolist() if not m.is_dir()]
        for i in range(0, len(members), BLOCK):
            yield pd.DataFrame([(path, m.filename, m.file_size, m.compress_size, m.header_offset, m.compress_type) for m in members[i:i + BLOCK]], columns=names)


def read_member(archive: BinaryIO, name: str, offset: int, packed_bytes: int, method: int) -> bytes:
    """The content of the member whose header lies at ``offset``, without the archive's directory."""
    if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        with zipfile.ZipFile(archive) as whole:
            return whole.read(name)
    archive.seek(offset + 26)  # the lengths of the name and of the extra field end the header
    archive.seek(sum(struct.unpack("<HH", archive.read(4))), 1)
    packed = archive.read(packed_bytes)
    return packed if method == zipfile.ZIP_STORED else zlib.decompress(packed, -zlib.MAX_WBITS)


def _bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read the sidecars among the members; rows arrive sorted by archive and place."""
    for batch in batches:
        for path, members in batch.groupby("path", sort=False):
            with open(local_path(path), "rb") as archive:
                for part in (members.iloc[i:i + BLOCK] for i in range(0, len(members), BLOCK)):
                    sidecar = part["member_path"].str.endswith(".json")
                    bodies = [read_member(archive, m.member_path, m.offset, m.packed_bytes, m.method).decode("utf-8", errors="replace") if read else None
                              for m, read in zip(part.itertuples(index=False), sidecar)]
                    yield pd.DataFrame({"archive": path.rsplit("/", 1)[-1], "member_path": part["member_path"], "size_bytes": part["size_bytes"],
                                        "is_sidecar": sidecar, "body": pd.Series(bodies, index=part.index, dtype=object)})


def expand_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """One row per member of every archive under ``folder``, with the text of JSON sidecars."""
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(folder).select("path"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    members = paths.repartition(tasks).mapInPandas(_directories, DIRECTORY_SCHEMA)
    return (members.repartition(tasks, "path", F.floor(F.col("offset") / SPAN_BYTES)).sortWithinPartitions("path", "offset")
            .mapInPandas(_bodies, MEMBER_SCHEMA))
