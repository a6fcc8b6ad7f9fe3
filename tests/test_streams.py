"""Streams give the batch result however deliveries are cut into batches, also when a copy corrects an event already counted."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT_POLICY
from reelhouse.functions.time import utc_date
from reelhouse.operators import decisions as D
from reelhouse.operators import plays as P
from reelhouse.session import scratch_path
from reelhouse.sources import playback as S
from reelhouse.sources.logs import log_entries, write_decision_logs
from reelhouse.streaming import decisions as SD
from reelhouse.streaming import logs as SL
from reelhouse.streaming import playback as SP
from reelhouse.streaming import rates as SR
from reelhouse.streaming.updates import COPY, write_batches

FILES = 5
TITLES = "item_id string, name string, item_type string, production_year int, community_rating double, votes long, language string, genres array<string>, seeders int, is_favorite boolean, size_bytes long"


def same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and b.count() > 0


@pytest.fixture(scope="module")
def arrivals(spark):
    """Made-up deliveries: copies of an event differ, and the one ingested first may arrive in the last file."""
    rng = random.Random(11)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    files = [[] for _ in range(FILES)]
    for i in range(160):
        for _ in range(rng.choice((1, 1, 2, 3))):
            at = start + timedelta(minutes=rng.randrange(0, 200 * 1440, 7) if i % 2 else rng.randrange(0, 600, 4))
            body = {"Event": rng.choice(("PlaybackStop", "PlaybackStop", "PlaybackProgress", "Other")), "UserId": rng.choice("ab"), "ItemId": rng.choice("xyz"),
                    "User": {"Name": rng.choice(("admin", "guest"))}, "Item": {"RunTimeTicks": 100}, "PlaybackInfo": {"PositionTicks": rng.choice((95, 99, 20, None))}}
            text = rng.choice((json.dumps(body),) * 9 + ("{broken", None))
            rng.choice(files).append((f"e{i}", at, at + timedelta(hours=rng.choice((0, 1, 48, 49))), text))
    return files


@pytest.fixture(scope="module")
def events(spark, arrivals):
    return S.ingest_playback(spark.createDataFrame([r for f in arrivals for r in f], S.DELIVERY_SCHEMA)).cache()


@pytest.fixture(scope="module")
def titles(spark):
    rows = [("x", "A film", "Movie", 2001, 6.0, 10, "en", ["Drama"], 50, False, 1), ("y", "Old", "Movie", 2001, 8.7, 10, "en", None, 50, False, 1)]
    return spark.createDataFrame(rows, TITLES)


@pytest.fixture(scope="module")
def decisions(events, titles):
    plays = P.rolling_watch_count(P.tag_tracked(P.completed_plays(events)))
    return D.decide(P.enrich_plays(plays, D.title_features(titles), D.FEATURE_COLUMNS)).select(*SD.OUTPUT_COLUMNS[:-1]).cache()


def in_two_runs(spark, arrivals, run):
    """Call ``run(source)`` when three files are there and again, as after a stop, when all are."""
    source = scratch_path(spark, "arrivals")
    for upto in (range(3), range(3, FILES)):
        for i in upto:
            spark.createDataFrame(arrivals[i], S.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        result = run(source)
    return result


def test_decisions_follow_corrected_events(spark, arrivals, titles, decisions):
    out, checkpoint, bad = (scratch_path(spark, n) for n in ("out", "checkpoint", "bad"))
    got = in_two_runs(spark, arrivals, lambda source: SD.run_decisions(spark, source, titles, out, checkpoint, bad, files_per_batch=1))
    assert same(got, decisions) and got.agg(F.max("revision")).first()[0] > 1
    assert spark.read.parquet(bad).count() == sum(r[3] in (None, "{broken") for f in arrivals for r in f)


def test_rates_count_each_decision_once(spark, arrivals, titles, decisions):
    out, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "checkpoint")
    got = in_two_runs(spark, arrivals, lambda source: SR.run_rates(spark, source, titles, out, checkpoint, files_per_batch=1))
    want = decisions.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count_if("download").alias("triggered"), F.count_if(~F.col("download")).alias("rejected"), F.count(F.lit(1)).alias("total"))
    assert same(got, want.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "triggered", "rejected", "total"))


def test_throttle_never_counts_a_copy(spark, arrivals, events):
    out, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "checkpoint")
    got = in_two_runs(spark, arrivals, lambda source: SP.run_throttle(spark, source, out, checkpoint, files_per_batch=1))
    want = events.groupBy("user_id", "item_id", F.window("received_at", "10 minutes").alias("w")).agg(
        F.min(F.struct("received_at", "event_id")).alias("first"), F.count(F.lit(1)).alias("events"))
    assert same(got, want.select("user_id", "item_id", F.col("w.start").alias("window_start"), "first.event_id", "events"))


def test_every_event_is_in_one_session_or_late(spark, arrivals, events):
    out, checkpoint, late = (scratch_path(spark, n) for n in ("out", "checkpoint", "late"))
    got = in_two_runs(spark, arrivals, lambda source: SP.run_sessions(spark, source, out, checkpoint, late, files_per_batch=1))
    in_time = F.unix_micros("first_ingested_at") - F.unix_micros("received_at") <= 48 * 3600 * 1_000_000
    assert same(got, SP.sessions(events.filter(in_time)))
    known = events.filter(F.col("event").isin(*SP.KNOWN_EVENTS))
    assert same(SP.late_events(spark, late).select("event_id"), known.filter(~in_time).select("event_id"))
    assert got.agg(F.sum("events")).first()[0] == known.filter(in_time).count()


def test_late_events_follow_the_last_change(spark):
    """Files are read by their time of modification, so an older change can come in a later batch."""
    folder = scratch_path(spark, "late")
    for batch, change, late in ((0, 2, True), (1, 1, False)):
        row = spark.range(1).selectExpr("'e' AS event_id", f"{change}L AS change", "timestamp'2026-03-01' AS ingested_at", f"CAST(NULL AS {COPY}) AS counted", f"{late} AS late")
        write_batches(folder)(row, batch)
    assert [r.event_id for r in SP.late_events(spark, folder).collect()] == ["e"]


def no_python_per_key(*_):
    raise AssertionError("calling Python for every key takes too long where keys are many")


def one_run(spark, arrivals):
    source = scratch_path(spark, "arrivals")
    spark.createDataFrame(arrivals[0], S.DELIVERY_SCHEMA).coalesce(1).write.parquet(source)
    return source


def test_windows_are_throttled_by_queries(spark, arrivals, monkeypatch):
    monkeypatch.setattr(SP, "follow", no_python_per_key)
    assert SP.run_throttle(spark, one_run(spark, arrivals), scratch_path(spark, "out"), scratch_path(spark, "checkpoint")).count() > 0


def test_sessions_are_folded_by_queries(spark, arrivals, monkeypatch):
    monkeypatch.setattr(SP, "follow", no_python_per_key)
    paths = [scratch_path(spark, n) for n in ("out", "checkpoint", "late")]
    assert SP.run_sessions(spark, one_run(spark, arrivals), *paths).count() > 0


def test_plays_are_decided_by_queries(spark, arrivals, titles, monkeypatch):
    monkeypatch.setattr(SD, "follow", no_python_per_key)
    assert SD.run_decisions(spark, one_run(spark, arrivals), titles, scratch_path(spark, "out"), scratch_path(spark, "checkpoint")).count() > 0


def test_rates_are_counted_by_queries(spark, arrivals, titles, monkeypatch):
    monkeypatch.setattr(SD, "follow", no_python_per_key)
    assert SR.run_rates(spark, one_run(spark, arrivals), titles, scratch_path(spark, "out"), scratch_path(spark, "checkpoint")).count() > 0


def test_other_log_lines_are_skipped(spark):
    lines = ["2026-03-01 10:00:00 Service started", "DOWNLOAD TRIGGERED for x - Reason: no date", "2026-13-01 10:00:00 Watch count for x: 2", "",
             "2026-03-01 10:00:00 No download needed for x - Reason: One-time watch"]
    got = log_entries(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    assert [(str(r.day), r.kind, r.value) for r in got] == [("2026-03-01", "rejected", "One-time watch")]


def test_plays_are_counted_within_the_window():
    plays = [(f"e{i}", i * SD.MICROS_PER_DAY, 0, True, True) for i in range(0, 300, 10)]
    counts = SD.count_plays(DEFAULT_POLICY.window_days * SD.MICROS_PER_DAY, plays)
    assert counts["e0"][2] == 1 and counts["e290"][2] == 10
    assert SD.count_plays(None, plays)["e290"][2] == 30


def test_log_counts_continue_after_a_stop(spark, decisions):
    folder, out, checkpoint = (scratch_path(spark, n) for n in ("logs", "out", "checkpoint"))
    early = utc_date("received_at") < F.lit("2026-05-01").cast("date")
    assert SL.run_log_counts(spark, folder, out, checkpoint).count() == 0
    for part in (early, ~early):
        write_decision_logs(decisions.filter(part), folder)
        got = SL.run_log_counts(spark, folder, out, checkpoint, files_per_batch=40)
    kind = F.when(F.col("download"), "triggered").otherwise("rejected")
    lines = decisions.select(utc_date("received_at").alias("day"), F.explode(F.array(
        F.struct(kind.alias("kind"), F.col("reason").alias("value")),
        F.struct(F.lit("watch_count").alias("kind"), F.col("watch_count").cast("string").alias("value")))).alias("line"))
    assert same(got, lines.groupBy("day", "line.kind", "line.value").agg(F.count(F.lit(1)).alias("lines")))


def test_no_deliveries(spark, titles):
    source = scratch_path(spark, "arrivals")
    spark.createDataFrame([], S.DELIVERY_SCHEMA).write.parquet(source)
    paths = [scratch_path(spark, n) for n in "abcdefgh"]
    assert SD.run_decisions(spark, source, titles, *paths[:2]).count() == 0
    assert SR.run_rates(spark, source, titles, *paths[2:4]).count() == 0
    assert SP.run_sessions(spark, source, *paths[4:7]).count() == 0
