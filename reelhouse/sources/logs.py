"""Decision logs: one text file per day, and the reader the log reports use.

Lines are ``YYYY-MM-DD HH:MM:SS <message>``. Each decision writes a
``Watch count for <item>: <n>`` line followed by ``DOWNLOAD TRIGGERED for
<item> - Reason: <reason>`` or ``No download needed for <item> - Reason: <reason>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import utc_date, utc_stamp

LINE = r"^(\d{4}-\d{2}-\d{2})?(?: \d{2}:\d{2}:\d{2})? ?(.*)$"


def write_decision_logs(decisions: DataFrame, folder: str) -> None:
    """Write one log file per UTC day, in time order; writing a day again replaces its file.

    Spark writes the days beside their final place, in whichever file system holds
    ``folder``; each finished file then takes its name.
    """
    spark = decisions.sparkSession
    stamp, item = utc_stamp("received_at"), F.col("item_id")
    verb = F.when(F.col("download"), "DOWNLOAD TRIGGERED for ").otherwise("No download needed for ")
    lines = F.concat(stamp, F.lit(" Watch count for "), item, F.lit(": "), F.col("watch_count").cast("string"), F.lit("\n"),
                     stamp, F.lit(" "), verb, item, F.lit(" - Reason: "), F.col("reason"))
    staged = f"{folder.rstrip('/')}/_staged-{uuid.uuid4().hex[:12]}"
    (decisions.select(utc_date("received_at").alias("day"), "received_at", "event_id", lines.alias("value"))
     .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "day").sortWithinPartitions("day", "received_at", "event_id")
     .select("day", "value").write.partitionBy("day").text(staged))

    hadoop = spark._jvm.org.apache.hadoop.fs
    place = hadoop.Path(staged)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    names = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    for found in files.globStatus(hadoop.Path(place, "day=*/part-*")):
        day = found.getPath().getParent().getName().removeprefix("day=").replace("-", "")
        goal = files.makeQualified(hadoop.Path(folder, f"decisions_{day}.log"))
        if not files.rename(found.getPath(), goal):  # some file systems refuse where the day has a file already
            names.rename(found.getPath(), goal, replace)
    files.delete(place, True)


def read_decision_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Decision lines as (day, item_id, kind, reason, watch_count); other lines are skipped.

    The day comes from the line, else from a ``YYYYMMDD`` in the file name.
    The watch count is taken from the line just before, found by ordering
    each file's lines by split offset and read position.
    """
    raw = spark.read.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("pos"))
    w = Window.partitionBy("file").orderBy("block", "pos")
    lines = raw.withColumn("prev", F.lag("value").over(w))
    msg = F.regexp_extract("value", LINE, 2)
    prev_msg = F.regexp_extract("prev", LINE, 2)
    item = F.regexp_extract(msg, r"^(?:DOWNLOAD TRIGGERED|No download needed) for (.*?) - Reason: ", 1)
    kind = (F.when(msg.startswith("DOWNLOAD TRIGGERED for "), "triggered")
            .when(msg.startswith("No download needed for "), "rejected"))
    day = F.coalesce(F.to_date(F.nullif(F.regexp_extract("value", LINE, 1), F.lit("")), "yyyy-MM-dd"),
                     F.to_date(F.nullif(F.regexp_extract("name", r"(\d{8})", 1), F.lit("")), "yyyyMMdd"))
    count = F.regexp_extract(prev_msg, r"^Watch count for (.*): (\d+)$", 2)
    return (lines.filter(kind.isNotNull() & msg.contains(" - Reason: "))
            .select(day.alias("day"), item.alias("item_id"), kind.alias("kind"),
                    F.substring_index(msg, " - Reason: ", -1).alias("reason"),
                    F.nullif(count, F.lit("")).cast("long").alias("watch_count")))


def log_entries(lines: DataFrame) -> DataFrame:
    """(day, kind, value) of every decision and watch-count line, from a table or a stream of ``value`` lines.

    The value is the reason's full text, or the watch count. Other lines, and lines
    without a date, are skipped. No line needs its neighbours.
    """
    stamp = r"^(\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2} "
    verdict = rf"{stamp}(DOWNLOAD TRIGGERED|No download needed) for .*? - Reason: (.*)$"
    count = rf"{stamp}Watch count for .*: (\d+)$"
    kind = (F.when(F.col("value").rlike(count), "watch_count")
            .when(F.regexp_extract("value", verdict, 2) == "DOWNLOAD TRIGGERED", "triggered")
            .when(F.regexp_extract("value", verdict, 2) == "No download needed", "rejected"))
    text = F.when(F.col("kind") == "watch_count", F.regexp_extract("value", count, 2)).otherwise(F.regexp_extract("value", verdict, 3))
    return (lines.select("value", kind.alias("kind")).filter("kind is not null")
            .select(F.try_to_date(F.substring("value", 1, 10), "yyyy-MM-dd").alias("day"), "kind", text.alias("value")).filter("day is not null"))
