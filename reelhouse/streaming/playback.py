"""Live webhook hygiene: redelivery removal, per-interval throttling and viewing sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import MANY_FILES
from reelhouse.session import make_folder
from reelhouse.streaming.updates import EVENT, NO_POSITION, Event, follow, histories, latest_by_key, read_changes, start_changes, versions, write_batches

KNOWN_EVENTS = ("PlaybackStart", "PlaybackProgress", "PlaybackStop")
MICROS = 1_000_000


def first_of_window(batch: DataFrame) -> DataFrame:
    """The first event of each window in a batch of ``histories``, and the number of events; null if none is left."""
    first = F.min(F.when(F.col("is").isNotNull(), F.struct("is.t", "event_id")))
    found = versions(batch).groupBy("user_id", "item_id", "window_start").agg(first.alias("first"), F.count("is").alias("events"))
    return found.select("user_id", "item_id", "window_start", "first.t", "first.event_id", F.expr("nullif(events, 0)").alias("events"))


def run_throttle(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 interval_minutes: int = 10, files_per_batch: int = MANY_FILES) -> DataFrame:
    """Pass one event per user, title and interval; returns the rows after everything available.

    Windows are aligned to the epoch. Each row has the first event of its window
    and the number of distinct events, which redelivered copies never raise.
    """
    width = interval_minutes * 60 * MICROS
    start_changes(spark, source_dir, checkpoint_dir, files_per_batch).awaitTermination()

    def key(copy):
        t = F.unix_micros(copy["received_at"])
        return [copy["user_id"], copy["item_id"], (t - F.pmod(t, F.lit(width))).alias("window_start")]
    write = write_batches(out_dir)
    windows = histories(read_changes(spark, checkpoint_dir, files_per_batch), lambda copy: copy["user_id"].isNotNull(), key)
    (windows.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write(first_of_window(batch), batch_id)).option("checkpointLocation", f"{checkpoint_dir}/throttle")
     .trigger(availableNow=True).start().awaitTermination())
    final = latest_by_key(spark, out_dir, ["user_id", "item_id", "window_start"], "user_id string, item_id string, window_start bigint, event_id string, events bigint")
    return final.filter(F.col("events").isNotNull()).select(
        "user_id", "item_id", F.timestamp_micros("window_start").alias("window_start"), "event_id", "events")


def sessions(events: DataFrame, gap: str = "30 minutes", min_pct: int = 90) -> DataFrame:
    """Viewing sessions per (user, title): session-window semantics, batch or stream.

    A session lasts while each event is less than ``gap`` after the previous
    one; it reports its first and last event, event count, furthest position
    and whether any stop in it completed the title.
    """
    pos = F.col("position_ticks").cast("decimal(20,0)") * 100
    done = ((F.col("event") == "PlaybackStop") & (F.col("run_time_ticks") > 0)
            & (pos > F.col("run_time_ticks").cast("decimal(20,0)") * min_pct))
    evs = (events.filter(F.col("event").isin("PlaybackStart", "PlaybackProgress", "PlaybackStop"))
           .withColumn("_done", F.coalesce(done, F.lit(False))))
    return fold(evs, ["user_id", "item_id"], gap)


def fold(events: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Sessions of each key from events with received_at, position_ticks and whether they completed the title (``_done``)."""
    # Windows that touch are merged, so a pause of exactly ``gap`` needs one that is shorter by the clock's unit.
    width = f"{gap} -1 microseconds"
    return (events.groupBy(*keys, F.session_window("received_at", width).alias("s"))
            .agg(F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
                 F.count(F.lit(1)).alias("events"), F.max("position_ticks").alias("max_position_ticks"),
                 F.max("_done").alias("completed"))
            .select(*keys, "session_start", "session_end", "events", "max_position_ticks", "completed"))


def changed_sessions(gap: str, batch: DataFrame) -> DataFrame:
    """Sessions that a batch of ``histories`` changed; those that are gone have nulls."""
    both = F.explode(F.array(F.struct(F.lit(True).alias("current"), F.col("is").alias("e")), F.struct(F.lit(False).alias("current"), F.col("was").alias("e"))))
    events = versions(batch).select("user_id", "item_id", both.alias("v")).filter("v.e is not null").select(
        "user_id", "item_id", "v.current", F.timestamp_micros("v.e.t").alias("received_at"), F.col("v.e.pos").alias("position_ticks"), F.col("v.e.done").alias("_done"))
    session = F.struct(F.unix_micros("session_end").alias("session_end"), "events", "max_position_ticks", "completed")
    found = fold(events, ["user_id", "item_id", "current"], gap).groupBy("user_id", "item_id", F.unix_micros("session_start").alias("session_start")).agg(
        F.max(F.when(F.col("current"), session)).alias("is"), F.max(F.when(~F.col("current"), session)).alias("was"))
    return found.filter(~F.col("is").eqNullSafe(F.col("was"))).select("user_id", "item_id", "session_start", "is.*")


def fold_sessions(gap: int, events: list[Event]) -> dict[int, tuple]:
    """Sessions of one user and title: start, and end, number of events, furthest position and whether the title was completed."""
    found: dict[int, tuple] = {}
    start = end = None
    for _, t, position, done, _ in sorted(events, key=lambda e: e[1]):
        if end is None or t - end >= gap:
            start, found[t] = t, (t, 0, NO_POSITION, False)
        end, (_, count, furthest, completed) = t, found[start]
        found[start] = (end, count + 1, max(furthest, position), completed or done)
    return {s: (e, n, None if p == NO_POSITION else p, c) for s, (e, n, p, c) in found.items()}


SESSIONS = "user_id string, item_id string, session_start bigint, session_end bigint, events bigint, max_position_ticks bigint, completed boolean"


def run_sessions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, late_dir: str, gap_minutes: int = 30,
                 lateness_hours: int = 48, files_per_batch: int = MANY_FILES, settled_days: int | None = None) -> DataFrame:
    """Sessions as a stream; returns them after everything available.

    An event that was ingested more than ``lateness_hours`` after it happened joins no
    session and goes to the table in ``late_dir`` (see ``late_events``). All others
    count in whatever order they arrive, and may extend or bridge sessions. With
    ``settled_days``, sessions that much older than the newest event of their user
    and title are final, and their events leave the state.
    """
    start_changes(spark, source_dir, checkpoint_dir, files_per_batch).awaitTermination()
    in_time = F.unix_micros("ingested_at") - F.unix_micros("counted.received_at") <= lateness_hours * 3600 * MICROS
    known = F.col("counted.event").isin(*KNOWN_EVENTS)
    # The last change of an event holds, in whatever order the changes are read.
    late = read_changes(spark, checkpoint_dir, files_per_batch).withColumn("late", known & ~in_time).withColumnRenamed("batch_id", "change").drop("seen")
    wanted, key = lambda copy: copy["event"].isin(*KNOWN_EVENTS), lambda copy: [copy["user_id"], copy["item_id"]]
    changes, day, write = read_changes(spark, checkpoint_dir, files_per_batch), 86_400 * MICROS, write_batches(out_dir)
    if settled_days is None:
        merged = histories(changes, wanted, key, in_time).writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: write(changed_sessions(f"{gap_minutes} minutes", batch), batch_id))
    else:
        merged = follow(changes, wanted, key, partial(fold_sessions, gap_minutes * 60 * MICROS), "session_start bigint",
                        "session_end bigint, events bigint, max_position_ticks bigint, completed boolean", in_time,
                        (settled_days * day, (settled_days + 7) * day)).writeStream.foreachBatch(write)
    queries = [rows.option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start()
               for rows, name in ((late.writeStream.foreachBatch(write_batches(late_dir)), "late"), (merged, "sessions"))]
    for query in queries:
        query.awaitTermination()
    final = latest_by_key(spark, out_dir, ["user_id", "item_id", "session_start"], SESSIONS).filter(F.col("events").isNotNull())
    return final.select("user_id", "item_id", F.timestamp_micros("session_start").alias("session_start"),
                        F.timestamp_micros("session_end").alias("session_end"), "events", "max_position_ticks", "completed")


def late_events(spark: SparkSession, late_dir: str) -> DataFrame:
    """Events that were too late for their session: event_id, received_at, ingested_at, user_id and item_id."""
    rows = latest_by_key(spark, late_dir, ["event_id"], f"change bigint, {EVENT}, late boolean", order="change")
    return rows.filter("late").select("event_id", "counted.received_at", "ingested_at", "counted.user_id", "counted.item_id")
