"""Live keep-or-stream decisions with the play history of every user and title as state.

Each completed play is decided as soon as it arrives. A play that arrives late
raises the counts of later plays whose 90-day window it falls in, and a copy that
replaces another one moves or removes its play; the decisions concerned are then
written again with a higher revision. The highest revision of every event is the
decision that the batch job makes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT_POLICY, MANY_FILES, Policy
from reelhouse.operators import decisions as D
from reelhouse.operators import plays as P
from reelhouse.sources import playback as S
from reelhouse.streaming.updates import Event, follow, histories, latest_by_key, read_changes, read_deliveries, start_changes, triggered, versions, write_batches

MICROS_PER_DAY = 24 * 3600 * 1_000_000
DECISIONS = ("user_id string, item_id string, event_id string, received_at timestamp, is_tracked boolean, watch_count bigint, "
             "download boolean, reason_code string, reason string")
OUTPUT_COLUMNS = ["event_id", "received_at", "user_id", "item_id", "is_tracked", "watch_count", "download", "reason_code", "reason", "revision"]


def count_plays(span: int | None, plays: list[Event]) -> dict[str, tuple]:
    """Time, tracked flag and number of plays in the trailing ``span`` microseconds (of all, if none) for each play."""
    times = sorted(p[1] for p in plays)
    return {event_id: (t, tracked, bisect_right(times, t) - (0 if span is None else bisect_left(times, t - span)))
            for event_id, t, _, _, tracked in plays}


def recount(span: int | None, batch: DataFrame) -> DataFrame:
    """Plays of a batch of ``histories`` whose time, tracked flag or watch count changed, counted like ``count_plays``."""
    rows = versions(batch)
    for name, prefix in (("is", ""), ("was", "prev_")):
        trailing = Window.partitionBy("user_id", "item_id").orderBy(F.col(f"{name}.t")).rangeBetween(Window.unboundedPreceding if span is None else -span, 0)
        rows = rows.withColumns({f"{prefix}t": F.col(f"{name}.t"), f"{prefix}is_tracked": F.col(f"{name}.tracked"),
                                 f"{prefix}watch_count": F.when(F.col(name).isNotNull(), F.count(name).over(trailing))})
    values = ["t", "is_tracked", "watch_count"]
    same = F.struct(*values).eqNullSafe(F.struct(*[F.col(f"prev_{v}").alias(v) for v in values]))
    return rows.filter(~same).select("user_id", "item_id", "event_id", *values, *[f"prev_{v}" for v in values])


def decision_changes(changes: DataFrame, policy: Policy = DEFAULT_POLICY, retention_days: int | None = None) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """A stream over the event changes, and what turns each of its batches into the plays whose watch count, time or user changed."""
    span = None if policy.window_days is None else policy.window_days * MICROS_PER_DAY
    wanted, key = lambda copy: copy["done"], lambda copy: [copy["user_id"], copy["item_id"]]
    if span is None or retention_days is None:
        return histories(changes, wanted, key), partial(recount, span)
    settled = retention_days * MICROS_PER_DAY, retention_days * MICROS_PER_DAY + span
    return follow(changes, wanted, key, partial(count_plays, span), "event_id string", "t bigint, is_tracked boolean, watch_count bigint", settled=settled), lambda batch: batch


def decided(counted: DataFrame, titles: DataFrame, policy: Policy = DEFAULT_POLICY, prefix: str = "") -> DataFrame:
    """Decide the plays of one batch as they are now, or with ``prefix`` ``prev_`` as they were; plays that are gone get nulls."""
    there = F.col(f"{prefix}t").isNotNull()
    plays = counted.select("user_id", "item_id", "event_id", F.timestamp_micros(f"{prefix}t").alias("received_at"),
                           F.col(f"{prefix}is_tracked").alias("is_tracked"), F.col(f"{prefix}watch_count").alias("watch_count"), there.alias("there"))
    made = D.decide(P.enrich_plays(plays, D.title_features(titles, policy), D.FEATURE_COLUMNS), policy)
    return made.select("user_id", "item_id", "event_id", "received_at", "is_tracked", "watch_count",
                       *[F.when(F.col("there"), F.col(c)).alias(c) for c in ("download", "reason_code", "reason")])


def start_decisions(spark: SparkSession, source_dir: str, titles: DataFrame, out_dir: str,
                    checkpoint_dir: str, quarantine_dir: str | None = None, files_per_batch: int = MANY_FILES,
                    available_now: bool = True, policy: Policy = DEFAULT_POLICY,
                    retention_days: int | None = None) -> list:
    """Start the event, decision and quarantine queries and return their handles.

    With ``available_now``, the decisions start when all waiting deliveries are in.
    ``retention_days`` bounds the state: decisions that much older than the newest
    play of their user and title are final. Without it, the result is exact however
    late data arrives.
    """
    handles = []
    if quarantine_dir:
        bad = S.playback_quarantine(read_deliveries(spark, source_dir, files_per_batch))
        handles.append(triggered(bad.writeStream.format("parquet").option("path", quarantine_dir)
                                 .option("checkpointLocation", f"{checkpoint_dir}/quarantine"), available_now).start())
    handles.append(start_changes(spark, source_dir, checkpoint_dir, files_per_batch, available_now, policy))
    if available_now:
        handles[-1].awaitTermination()
    write = write_batches(out_dir)
    stream, changed = decision_changes(read_changes(spark, checkpoint_dir, files_per_batch), policy, retention_days)
    query = (stream.writeStream.outputMode("append" if retention_days is not None and policy.window_days is not None else "update")
             .foreachBatch(lambda batch, batch_id: write(decided(changed(batch), titles, policy), batch_id))
             .option("checkpointLocation", f"{checkpoint_dir}/decisions"))
    return [*handles, triggered(query, available_now).start()]


def latest_revisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decision table as it stands: the highest revision of each event."""
    rows = latest_by_key(spark, out_dir, ["user_id", "item_id", "event_id"], DECISIONS).filter(F.col("download").isNotNull())
    return rows.withColumn("revision", F.col("batch_id").cast("int")).select(*OUTPUT_COLUMNS)


def run_decisions(spark: SparkSession, source_dir: str, titles: DataFrame, out_dir: str,
                  checkpoint_dir: str, quarantine_dir: str | None = None, files_per_batch: int = MANY_FILES,
                  retention_days: int | None = None) -> DataFrame:
    """Process everything available, then return the final decision per event."""
    for h in start_decisions(spark, source_dir, titles, out_dir, checkpoint_dir, quarantine_dir,
                             files_per_batch, available_now=True, retention_days=retention_days):
        h.awaitTermination()
    return latest_revisions(spark, out_dir)
