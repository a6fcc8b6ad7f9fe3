"""Streams whose results can be corrected: event changes, and views that follow them.

Copies of one event can differ, and the copy that counts may arrive last. So the
streams run in two steps. The first keeps the copy that counts for every event id
and writes each event anew when one of its copies arrives, with all places (user,
title and time) where a copy ever put it. The second keeps the events of a user and
title as state, and derives rows from them. It writes the rows that changed or
vanished, so the newest version of every row is what a batch job over all
deliveries gives, however they are cut into batches.

``histories`` keeps all events and leaves the rows to ordinary queries over each
batch; ``follow`` is for state that must stay bounded, and calls Python for every key.

Every batch writes a folder of its own. A batch that is repeated after a restart
replaces its folder, and events that are read twice change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from reelhouse.config import DEFAULT_POLICY, MANY_FILES, Policy
from reelhouse.operators import plays as P
from reelhouse.session import make_folder
from reelhouse.sources import playback as S

COPY = "struct<user_id:string,item_id:string,received_at:timestamp,event:string,position_ticks:bigint,done:boolean,tracked:boolean>"
EVENT = f"event_id string, ingested_at timestamp, counted {COPY}"
CHANGES = f"{EVENT}, seen array<{COPY}>, batch_id bigint"
NO_POSITION = -2**63

#: An event as a view sees it: id, time in microseconds, position, whether it completed the title, whether its user is tracked.
Event = tuple[str, int, int, bool, bool]
#: Derives rows from the events of a key: the row's own id and its values, a time first.
View = Callable[[list[Event]], dict[Any, tuple]]


def write_batches(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A sink that writes each batch to a folder of its own, replacing it if the batch is repeated."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def latest_by_key(spark: SparkSession, out_dir: str, keys: list[str], schema: str, order: str = "batch_id") -> DataFrame:
    """The newest version of every row, by ``order``, from a folder written by ``write_batches``; no batch yet means no rows."""
    make_folder(spark, out_dir)
    names = [c for c in StructType.fromDDL(schema).names if c not in keys]
    rows = spark.read.schema(f"{schema}, batch_id bigint").option("recursiveFileLookup", "true").parquet(out_dir)
    newest = rows.groupBy(*keys).agg(F.max(F.struct(F.col(order).alias("_order"), "batch_id", *names)).alias("_b"))
    return newest.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in names], F.col("_b.batch_id").alias("batch_id"))


def read_deliveries(spark: SparkSession, source_dir: str, files_per_batch: int = MANY_FILES) -> DataFrame:
    """Delivery files (event_id, received_at, ingested_at, payload) as a stream with the fixed schema."""
    return spark.readStream.schema(S.DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def triggered(query, available_now: bool):
    """Take what is there and stop, or keep running."""
    return query.trigger(availableNow=True) if available_now else query.trigger(processingTime="2 seconds")


def start_changes(spark: SparkSession, source_dir: str, folder: str, files_per_batch: int = MANY_FILES,
                  available_now: bool = True, policy: Policy = DEFAULT_POLICY):
    """Start the first step: valid events, one row for each batch that brings a copy, under ``folder``/changes.

    The copy that counts is the one ingested first, then received first, then the
    one with the smallest payload, as in the batch table.
    """
    valid = S.parse_deliveries(read_deliveries(spark, source_dir, files_per_batch)).filter(F.col("reason").isNull())
    copies = P.tag_tracked(valid, policy.tracked_users).select(
        "event_id", "ingested_at", "received_at", "payload",
        F.struct("user_id", "item_id", "received_at", "event", "position_ticks", P.is_completed(policy.min_pct, policy.inclusive).alias("done"),
                 F.col("is_tracked").alias("tracked")).alias("copy"))
    events = copies.groupBy("event_id").agg(F.min(F.struct("ingested_at", "received_at", "payload", "copy")).alias("first"), F.collect_set("copy").alias("seen"))
    rows = events.select("event_id", F.col("first.ingested_at").alias("ingested_at"), F.col("first.copy").alias("counted"), "seen")
    make_folder(spark, f"{folder}/changes")
    query = rows.writeStream.outputMode("update").foreachBatch(write_batches(f"{folder}/changes")).option("checkpointLocation", f"{folder}/ingest")
    return triggered(query, available_now).start()


def read_changes(spark: SparkSession, folder: str, files_per_batch: int = MANY_FILES) -> DataFrame:
    """The changes of ``start_changes`` as a stream, about as many batches at a time as that had files."""
    files = min(MANY_FILES, files_per_batch * int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (spark.readStream.schema(CHANGES).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files)
            .option("ignoreMissingFiles", "true").parquet(f"{folder}/changes"))


def histories(changes: DataFrame, wanted: Callable[[Column], Column], key: Callable[[Column], list[Column]], in_time: Column | None = None) -> DataFrame:
    """For every key that a batch touches, all its events in all their versions, to be read with ``versions``.

    ``wanted``, ``key`` and ``in_time`` are those of ``follow``. ``now`` is the time of the batch, which
    tells the versions that it brought from those known before.
    """
    def place(copy: Column) -> Column:
        return F.struct(*key(copy))
    current = F.col("counted")
    counts = wanted(current) if in_time is None else wanted(current) & in_time
    placed = (changes.withColumn("place", F.explode(F.array_distinct(F.transform(F.filter("seen", wanted), place))))
              .select("place.*", F.struct("event_id", "batch_id", F.current_timestamp().alias("arrived"), F.coalesce(counts & (F.col("place") == place(current)), F.lit(False)).alias("live"),
                                          F.unix_micros("counted.received_at").alias("t"), F.col("counted.position_ticks").alias("pos"), "counted.done", "counted.tracked").alias("version")))
    keys = [c for c in placed.columns if c != "version"]
    return placed.groupBy(*keys).agg(F.collect_set("version").alias("versions")).withColumn("now", F.current_timestamp())


def versions(batch: DataFrame) -> DataFrame:
    """One row per key and event of a batch of ``histories``: the event as it ``is`` and as it ``was`` before the batch, null where it does not count."""
    keys = [c for c in batch.columns if c not in ("versions", "now")]
    each = batch.select(*keys, "now", F.explode("versions").alias("v"))
    newest = F.struct("v.batch_id", "v.live", "v.t", "v.pos", "v.done", "v.tracked")
    events = each.groupBy(*keys, F.col("v.event_id").alias("event_id")).agg(
        F.max(newest).alias("is"), F.max(F.when(F.col("v.arrived") != F.col("now"), newest)).alias("was"))
    return events.select(*keys, "event_id", *[F.when(F.col(f"{c}.live"), F.col(c)).alias(c) for c in ("is", "was")])


def follow(changes: DataFrame, wanted: Callable[[Column], Column], key: Callable[[Column], list[Column]], view: View, row: str, values: str,
           in_time: Column | None = None, settled: tuple[int, int] | None = None) -> DataFrame:
    """Rows of ``view`` that changed, for every key that a batch touches.

    ``wanted`` and ``key`` say which copies of an event matter and where they
    belong. Returns the key columns, the ``row`` id, the view's ``values`` (all null
    if the row vanished) and the values before, prefixed with ``prev_``. Events count
    only where ``in_time`` holds. ``settled`` bounds the state: rows older than the first
    number of microseconds, counted back from the key's newest event, stay as they
    are, and events older than the second are forgotten.
    """
    def place(copy: Column) -> Column:
        return F.struct(*key(copy))
    now = F.col("counted")
    counts = wanted(now) if in_time is None else wanted(now) & in_time
    placed = (changes.withColumn("place", F.explode(F.array_distinct(F.transform(F.filter("seen", wanted), place))))
              .select("place.*", "event_id", "batch_id", (counts & (F.col("place") == place(now))).alias("live"), F.unix_micros("counted.received_at").alias("t"),
                      F.coalesce("counted.position_ticks", F.lit(NO_POSITION)).alias("pos"), "counted.done", "counted.tracked"))
    keys = placed.drop("event_id", "batch_id", "live", "t", "pos", "done", "tracked").schema.fields
    before = ", ".join(f"prev_{v.strip()}" for v in values.split(","))
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in keys), row, values, before])
    names, gone = StructType.fromDDL(schema).names, (None,) * len(values.split(","))

    def update(key_values: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held: dict[str, Event] = {e[0]: e for e in zip(*state.get)} if state.exists else {}
        old = view(list(held.values()))
        changed = pd.concat(list(batches)).sort_values("batch_id", kind="stable")
        for event in zip(*(changed[c].tolist() for c in ("event_id", "t", "pos", "done", "tracked", "live"))):
            held.pop(event[0], None)
            if event[-1]:
                held[event[0]] = event[:-1]
        new = view(list(held.values()))
        if settled is not None and held:
            newest = max(e[1] for e in held.values())
            new |= {i: values for i, values in old.items() if values[0] < newest - settled[0]}
            held = {i: e for i, e in held.items() if e[1] >= newest - settled[1]}
        state.update(tuple(map(list, zip(*held.values()))) if held else ([], [], [], [], []))
        out = [(*key_values, i, *new.get(i, gone), *old.get(i, gone)) for i in {**old, **new} if old.get(i) != new.get(i)]
        if out:
            yield pd.DataFrame(out, columns=names, dtype=object)
    return placed.groupBy(*[f.name for f in keys]).applyInPandasWithState(
        update, schema, "id array<string>, t array<bigint>, pos array<bigint>, done array<boolean>, tracked array<boolean>",
        "append", GroupStateTimeout.NoTimeout)
