"""Writers keep their promises: idempotent outbox, exact log round trip, order-free upserts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from reelhouse.plans import playback
from reelhouse.session import local_path, scratch_path
from reelhouse.sources.logs import read_decision_logs, write_decision_logs
from reelhouse.sources.outbox import write_commands
from reelhouse.sources.tables_io import merge_by_key
from reelhouse.tables import read_table


def test_outbox_commands_each_movie_once(spark):
    outbox = scratch_path(spark, "outbox-test")
    ids = spark.range(1, 121).select(F.col("id").alias("movie_id"))
    assert write_commands(spark, ids, outbox, batch_size=50) >= 3
    assert write_commands(spark, ids, outbox, batch_size=50) == 0
    grown = spark.range(1, 131).select(F.col("id").alias("movie_id"))
    write_commands(spark, grown, outbox, batch_size=50)
    cmds = [json.loads(r.value) for r in spark.read.option("recursiveFileLookup", True).text(outbox).collect()]
    seen = [m for c in cmds for m in c["movieIds"]]
    assert sorted(seen) == list(range(1, 131))
    assert all(c["name"] == "MoviesSearch" and len(c["movieIds"]) <= 50 and c["movieIds"] == sorted(c["movieIds"])
               for c in cmds)


def test_decision_logs_round_trip(spark, sf):
    decisions = playback.download_decisions_for(spark, sf)
    folder = scratch_path(spark, "logs-test")
    write_decision_logs(decisions, folder)
    write_decision_logs(decisions, folder)  # a second run replaces every day
    names = {n for n in os.listdir(local_path(folder)) if not n.startswith(".")}
    days = decisions.select(F.date_format("received_at", "yyyyMMdd").alias("day")).distinct().collect()
    assert names == {f"decisions_{r.day}.log" for r in days}
    back = read_decision_logs(spark, folder)
    want = decisions.select(F.to_date("received_at").alias("day"), "item_id",
                            F.when(F.col("download"), "triggered").otherwise("rejected").alias("kind"),
                            "reason", "watch_count")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_log_reader_day_from_file_name(spark):
    folder = local_path(scratch_path(spark, "logs-name"))
    os.makedirs(folder)
    with open(os.path.join(folder, "decisions_20250102.log"), "w") as fh:  # lines made up for the test
        fh.write("Watch count for t1: 3\nDOWNLOAD TRIGGERED for t1 - Reason: Rewatched 3 times\nnoise line\n")
    rows = read_decision_logs(spark, folder).collect()
    assert [(r.day, r.item_id, r.kind, r.reason, r.watch_count) for r in rows] == [
        (dt.date(2025, 1, 2), "t1", "triggered", "Rewatched 3 times", 3)]


def test_upsert_any_split_any_order(spark, sf):
    conv = read_table(spark, sf, "conversion_events")
    path = scratch_path(spark, "upsert-test")
    a = conv.filter(F.col("conversion_id") % 2 == 0)
    b = conv.filter(F.col("conversion_id") % 2 == 1)
    for batch in (b, a, b):
        merge_by_key(spark, batch, path, "conversion_id", "timestamp")
    got = spark.read.parquet(path).drop("day")
    want = conv.dropDuplicates(["conversion_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_event_and_decision_tables_rerun_without_duplicates(spark, sf):
    table, bad = scratch_path(spark, "events-test"), scratch_path(spark, "quarantine-test")
    playback.write_events(spark, sf, table, bad)
    playback.write_events(spark, sf, table, bad)
    events = spark.read.parquet(table)
    assert events.count() == events.select("event_id").distinct().count() == playback.events(spark, sf).count()
    assert spark.read.parquet(bad).count() == playback.playback_quarantine(spark, sf).count()
    decisions = playback.download_decisions_for(spark, sf)
    dtable, logs = scratch_path(spark, "decisions-test"), scratch_path(spark, "decision-logs-test")
    playback.write_decisions(decisions, dtable, logs)
    one_day = decisions.filter(F.to_date("received_at") == decisions.select(F.min(F.to_date("received_at"))).first()[0])
    playback.write_decisions(one_day, dtable, logs)
    assert spark.read.parquet(dtable).count() == decisions.count()


def test_queued_movies_are_commanded_once_across_runs(spark, sf):
    outbox = scratch_path(spark, "queue-test")
    first = playback.queue_download_commands(spark, sf, outbox).collect()
    again = playback.queue_download_commands(spark, sf, outbox).collect()
    want = playback.actionable_downloads(spark, sf).filter("status = 'queue'").select("movie_id").distinct().collect()
    assert sorted(first) == sorted(again) and {r.movie_id for r in first} == {r.movie_id for r in want}
    commands = spark.read.option("recursiveFileLookup", True).json(outbox)
    commanded = [r.m for r in commands.select(F.explode("movieIds").alias("m")).collect()]
    assert sorted(commanded) == sorted(r.movie_id for r in first)
