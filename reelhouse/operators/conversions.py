"""Conversion reliability: outcomes of MKV-to-MP4 remuxes, summarized and ranked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.stats import pct, wilson_lower_bound
from reelhouse.functions.text import strip_ws
from reelhouse.operators.reports import local_day, ranked


def distinct_conversions(conversions: DataFrame) -> DataFrame:
    """One row per conversion_id; rows logged twice are exact copies."""
    return conversions.dropDuplicates(["conversion_id"])


def conversion_summary(conv: DataFrame) -> DataFrame:
    """Totals, success and failure percentages, mean input size and mean duration in minutes."""
    agg = conv.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.avg(F.col("input_bytes").cast("double")).alias("avg_input_bytes"),
        F.avg(F.col("duration_s").cast("double") / 60.0).alias("avg_duration_min"))
    return agg.select("total", "succeeded", "failed",
                      pct(F.col("succeeded"), F.col("total")).alias("succeeded_pct"),
                      pct(F.col("failed"), F.col("total")).alias("failed_pct"),
                      "avg_input_bytes", "avg_duration_min")


def success_summary(conv: DataFrame) -> DataFrame:
    """Successful conversions: count, bytes in and out, conversion minutes per hour of video."""
    ok = conv.filter(F.col("succeeded"))
    both = F.col("elapsed_s").isNotNull() & F.col("duration_s").isNotNull()
    agg = ok.agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum("input_bytes").cast("long").alias("input_bytes"),
        F.sum("output_bytes").cast("long").alias("output_bytes"),
        F.sum(F.when(both, F.col("elapsed_s"))).alias("_elapsed"),
        F.sum(F.when(both, F.col("duration_s"))).alias("_duration"))
    minutes = F.when(F.col("_duration") != 0, 60.0 * F.col("_elapsed").cast("double") / F.col("_duration"))
    return agg.select("conversions", "input_bytes", "output_bytes", minutes.alias("minutes_per_video_hour"))


def hdr_reliability(conv: DataFrame) -> DataFrame:
    """Failure rates overall, per HDR type and per HDR type and release group (one rollup)."""
    agg = (conv.rollup("hdr_type", "release_group")
           .agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("succeeded")).alias("failed"),
                F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 3, "all").when(F.col("_g") == 1, "hdr").otherwise("hdr_group")
    return agg.select(level.alias("level"), "hdr_type", "release_group", "files", "failed",
                      pct(F.col("failed"), F.col("files")).alias("failed_pct"))


def release_group_counts(conv: DataFrame) -> DataFrame:
    return conv.groupBy("release_group").agg(F.count(F.lit(1)).alias("total"))


def release_group_scores(conv: DataFrame, z: float = 1.96) -> DataFrame:
    """Score = 100 x the Wilson lower bound on the success rate, per non-null group."""
    agg = (conv.filter(F.col("release_group").isNotNull()).groupBy("release_group")
           .agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("succeeded")).alias("succeeded")))
    return agg.select("release_group", "files", "succeeded",
                      (100.0 * wilson_lower_bound(F.col("succeeded"), F.col("files"), z)).alias("score"),
                      (100.0 * (F.col("files") - F.col("succeeded")).cast("double") / F.col("files")).alias("failed_pct"))


def recommend_release_groups(scores: DataFrame, min_files: int = 5, prefer_max: float = 5.0,
                             avoid_min: float = 15.0) -> DataFrame:
    """Label groups prefer, neutral or avoid, and dense-rank them by score.

    There is one row per release group, a small table, so the global rank
    window runs over it directly.
    """
    enough = F.col("files") >= min_files
    label = (F.when(enough & (F.col("failed_pct") <= prefer_max), "prefer")
             .when(enough & (F.col("failed_pct") >= avoid_min), "avoid").otherwise("neutral"))
    w = Window.orderBy(F.col("score").desc())
    return scores.select("release_group", "files", "score", label.alias("label"),
                         F.dense_rank().over(w).alias("rank"))


def conversion_activity(conv: DataFrame, tz: str = "UTC") -> DataFrame:
    """Files, successes and failures per day, newest day first."""
    return (conv.groupBy(local_day(F.col("timestamp"), tz).alias("day"))
            .agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("succeeded")).alias("succeeded"),
                 F.count_if(~F.col("succeeded")).alias("failed"))
            .orderBy(F.col("day").desc()))


def recent_conversions(conv: DataFrame, n: int = 5) -> DataFrame:
    top = ranked(conv, [F.col("timestamp").desc(), F.col("conversion_id").asc()], n)
    return top.select("rank", "conversion_id", "timestamp", "file_path", "release_group", "succeeded")


def plan_conversions(conv: DataFrame) -> DataFrame:
    """remux for HEVC, H.264 or H.265; skip files already MP4; advise replacing AV1."""
    container = F.lower(strip_ws(F.col("container")))
    codec = F.lower(strip_ws(F.col("codec")))
    action = (F.when(container == "mp4", "skip")
              .when(codec == "av1", "replace")
              .when(codec.isin("hevc", "h264", "h265"), "remux")
              .otherwise("unsupported"))
    return conv.select("conversion_id", F.coalesce(action, F.lit("unsupported")).alias("action"))


def verify_conversions(conv: DataFrame, lo: int = 90, hi: int = 105) -> DataFrame:
    """May the original go? Only when all four checks pass; failed checks are listed in order."""
    inp = F.col("input_bytes").cast("decimal(22,0)")
    out = F.col("output_bytes").cast("decimal(22,0)") * 100
    checks = [
        ("succeeded", F.col("succeeded")),
        ("output_exists", F.col("output_exists")),
        ("integrity_ok", F.col("integrity_ok")),
        ("size_ratio", (F.col("input_bytes") > 0) & (inp * lo <= out) & (out <= inp * hi)),
    ]
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    return conv.select("conversion_id", (F.size(failed) == 0).alias("may_delete"),
                       failed.alias("failed_checks"))


def error_kind(message: Column) -> Column:
    """The kind of a converter error: the text before any captured ' | stderr' tail, numbers as '#'."""
    head = F.substring_index(message, " | ", 1)
    return strip_ws(F.regexp_replace(head, r"[0-9]+", "#"))


def error_breakdown(conv: DataFrame) -> DataFrame:
    """Failed conversions per kind of error: count, groups affected, share of failures, first and last seen.

    The long captured encoder output is cut off before grouping, so the
    shuffle carries short keys, and a failure without a message is its own kind.
    """
    failed = conv.filter(~F.col("succeeded")).select(
        F.coalesce(error_kind(F.col("error_message")), F.lit("(no message)")).alias("error_kind"),
        "release_group", "timestamp")
    per_kind = failed.groupBy("error_kind").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("release_group").alias("release_groups"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    total = F.sum("failures").over(Window.partitionBy())
    return per_kind.withColumn("share_pct", F.round(100.0 * F.col("failures") / total, 2)).select(
        "error_kind", "failures", "release_groups", "share_pct", "first_seen", "last_seen")
