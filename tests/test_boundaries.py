"""Boundary and worked-example cases on small rows built here (all values are made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from reelhouse.operators import decisions as D
from reelhouse.operators import dns as N
from reelhouse.operators import plays as P
from reelhouse.operators import probes as PR
from reelhouse.operators import conversions as C
from reelhouse.sources import filter_lists as FLS
from reelhouse.sources import playback as S

T0 = dt.datetime(2026, 3, 2, 8, 30)


def _delivery(eid, payload, received=T0, ingested=None):
    return (eid, received, ingested or received, payload if payload is None or isinstance(payload, str)
            else json.dumps(payload))


def _payload(event="PlaybackStop", user="admin", uid="u1", item="i1", pos=85234567890, rt=91234567890):
    return {"Event": event, "User": {"Name": user, "Id": uid}, "UserId": uid, "ItemId": item,
            "Item": {"Name": "Paper Harbour", "Type": "Movie", "ProductionYear": 2011, "RunTimeTicks": rt},
            "PlaybackInfo": {"PositionTicks": pos, "PlayMethod": "DirectPlay"},
            "Session": {"RemoteEndPoint": "192.168.1.5", "Client": "web", "DeviceName": "tv"}}


def test_ingest_quarantine_and_dedupe(spark):
    rows = [
        _delivery("e1", _payload()),
        _delivery("e1", _payload(), ingested=T0 + dt.timedelta(hours=1)),   # redelivered copy
        _delivery("e2", None),                                               # null body
        _delivery("e3", '{"Event":"PlaybackStop","UserId":"u1"'),            # truncated
        _delivery("e4", {"Event": "PlaybackStop", "UserId": "u1"}),          # no ItemId
        _delivery("e5", {"Event": 7, "UserId": "u1", "ItemId": "i1"}),       # Event not a string
        _delivery("e6", {"Event": "PlaybackStart", "UserId": "u1", "ItemId": "i1", "Extra": {"x": 1}}),
        _delivery("e7", "[1, 2]"),
        _delivery("f1", _payload() | {"Item": {"Name": "x", "ProductionYear": "2011", "RunTimeTicks": 100.5}}),
        _delivery("f2", _payload() | {"Item": "x", "Session": 3}),
        _delivery("f3", json.dumps(_payload()) + " more"),
        _delivery("f4", json.dumps(_payload()) + json.dumps(_payload())),
        _delivery("f5", json.dumps(_payload()) + "} more"),
        _delivery("f6", "{'Event': 'PlaybackStop', 'UserId': 'u1', 'ItemId': 'i1'}"),
    ]
    df = spark.createDataFrame(rows, S.DELIVERY_SCHEMA)
    events = {r.event_id: r for r in S.ingest_playback(df).collect()}
    assert set(events) == {"e1", "e6", "f1", "f2"}
    assert (events["f1"].item_name, events["f1"].production_year, events["f1"].run_time_ticks) == ("x", None, None)
    assert events["f2"].item_name is None and events["f2"].position_ticks == 85234567890
    assert events["e1"].first_ingested_at == T0
    assert events["e6"].item_name is None
    bad = {r.event_id: r.reason for r in S.playback_quarantine(df).collect()}
    assert bad == {"e2": "null_payload", "e3": "not_json", "e4": "missing_field", "e5": "missing_field",
                   "e7": "not_json", "f3": "not_json", "f4": "not_json", "f5": "not_json", "f6": "not_json"}


def test_completion_threshold(spark):
    rows = [("a", "PlaybackStop", 90, 100), ("b", "PlaybackStop", 91, 100), ("c", "PlaybackStop", 150, 100),
            ("d", "PlaybackStop", 50, 0), ("e", "PlaybackStop", 50, None), ("f", "PlaybackProgress", 95, 100),
            ("g", "PlaybackStop", 85234567890, 91234567890)]
    df = spark.createDataFrame(rows, "event_id string, event string, position_ticks long, run_time_ticks long")
    strict = {r.event_id: r.pct_watched for r in P.completed_plays(df).collect()}
    assert set(strict) == {"b", "c", "g"}
    assert round(strict["g"], 2) == 93.42
    assert {r.event_id for r in P.completed_plays(df, inclusive=True).collect()} == {"a", "b", "c", "g"}


def test_rolling_window_edges(spark):
    span = dt.timedelta(days=90)
    rows = [("p1", "u", "i", T0), ("p2", "u", "i", T0 + span), ("p3", "u", "i", T0 + span + dt.timedelta(microseconds=1)),
            ("p4", "u", "i", T0 + span + dt.timedelta(microseconds=1)), ("q1", "v", "i", T0 + span)]
    df = spark.createDataFrame(rows, "event_id string, user_id string, item_id string, received_at timestamp")
    got = {r.event_id: (r.watch_count, r.all_time_count) for r in P.rolling_watch_count(df).collect()}
    assert got == {"p1": (1, 1), "p2": (2, 2), "p3": (3, 4), "p4": (3, 4), "q1": (1, 1)}


def test_rolling_matches_brute_force_across_chunks(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"e{i}", f"u{rnd.randint(0, 2)}", "i", T0 + dt.timedelta(days=rnd.randint(0, 700), seconds=rnd.randint(0, 50)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "event_id string, user_id string, item_id string, received_at timestamp")
    got = {r.event_id: (r.watch_count, r.all_time_count) for r in P.rolling_watch_count(df).collect()}
    for eid, u, _, t in rows:
        same = [q for q in rows if q[1] == u]
        want = (sum(1 for q in same if t - dt.timedelta(days=90) <= q[3] <= t), sum(1 for q in same if q[3] <= t))
        assert got[eid] == want


def _titles(spark, rows):
    return spark.createDataFrame(rows, "item_id string, name string, item_type string, production_year int, "
                                       "community_rating double, votes long, language string, genres array<string>, "
                                       "seeders int, is_favorite boolean, size_bytes long")


def test_rare_flags(spark):
    t = _titles(spark, [
        ("a", "Uncut Gems", "Movie", 2019, 7.4, 300000, "en", ["Drama"], 50, False, 1),
        ("b", "Old Film", "Movie", 1989, 6.0, 1, "TA ", None, 50, False, 1),
        ("c", "Old Film", "Movie", 1990, 6.0, 1, "ta", [], 50, False, 1),
        ("d", "Gem", "Movie", 2000, 8.0, 49999, None, ["World Cinema"], 9, False, 1),
        ("e", "Gem", "Movie", 2000, 8.0, 50000, "En ", None, 10, False, 1),
        ("f", "The Director’s Cut", "Movie", 2000, None, None, None, None, None, None, None),
    ])
    got = {r.item_id: r for r in D.rare_flags(t).collect()}
    assert got["a"].kw_rare and got["a"].rare
    assert got["b"].old_foreign and not got["c"].old_foreign
    assert got["d"].hidden_gem and got["d"].genre_rare and got["d"].low_seeders
    assert not got["e"].rare and not got["e"].low_seeders
    assert got["f"].kw_rare and not got["f"].hidden_gem


def test_decision_rules_and_golden_rewatch(spark):
    t = _titles(spark, [("i1", "Paper Harbour", "Movie", 2011, 8.1, 700000, "en", ["Mystery"], 50, False, 15),
                        ("i2", "Classic", "Movie", 2000, 8.5, 900000, "en", ["Family"], 50, False, 15),
                        ("i3", "Near", "Movie", 2000, 8.45, 900000, "en", ["Drama"], 50, False, 15)])
    plays = spark.createDataFrame(
        [("h1", "u1", "admin", "i1", T0), ("h2", "u1", "admin", "i1", T0 + dt.timedelta(days=9, hours=3)),
         ("g1", "u2", "guest", "i2", T0), ("n1", "u1", "admin", "i3", T0)],
        "event_id string, user_id string, user_name string, item_id string, received_at timestamp")
    enriched = P.rolling_watch_count(P.tag_tracked(plays)).join(D.title_features(t), "item_id", "left")
    got = {r.event_id: (r.download, r.reason_code, r.reason) for r in D.decide(enriched).collect()}
    assert got["h2"] == (True, "rewatch", "Rewatched 2 times")
    assert got["h1"] == (False, "stream_only", "One-time watch")
    assert got["g1"] == (True, "classic", "IMDb ≥8.5 (classic)")
    assert got["n1"][1] == "stream_only"
    tiers = {r.event_id: (r.tier, r.tier_reason) for r in D.assign_tier(enriched).collect()}
    assert tiers["g1"] == (3, "guest") and tiers["h2"] == (2, "rewatch")


def test_storage_savings_golden(spark):
    from reelhouse.operators import reports as R
    dec = spark.createDataFrame([(f"t{i}", i < 30) for i in range(100)], "item_id string, download boolean")
    t = spark.createDataFrame([(f"t{i}", 15 * 10**9) for i in range(100)], "item_id string, size_bytes long")
    r = R.storage_savings(dec, t).collect()[0]
    assert (r.bytes_kept, r.bytes_all, round(r.saved_pct, 6)) == (450 * 10**9, 1500 * 10**9, 70.0)


def test_conversion_golden(spark):
    day = lambda d: dt.datetime(2026, 5, d, 6)
    rows = ([(i, day(3), "SDR", i > 0) for i in range(8)] + [(i, day(4), "HDR10+", True) for i in range(8, 15)]
            + [(i, day(9), "HLG", True) for i in range(15, 18)])
    df = spark.createDataFrame(rows, "conversion_id long, timestamp timestamp, hdr_type string, succeeded boolean") \
        .withColumn("release_group", F.lit("G")).withColumn("input_bytes", F.lit(4_000_000_000)) \
        .withColumn("duration_s", F.lit(88 * 60))
    s = C.conversion_summary(df).collect()[0]
    assert (s.total, s.succeeded_pct, s.failed_pct, s.avg_duration_min) == (18, 94.44, 5.56, 88.0)
    hdr = {r.hdr_type: r.failed_pct for r in C.hdr_reliability(df).filter("level = 'hdr'").collect()}
    assert hdr == {"SDR": 12.5, "HDR10+": 0.0, "HLG": 0.0}
    days = [(r.day.day, r.files) for r in C.conversion_activity(df).collect()]
    assert days == [(9, 3), (4, 7), (3, 8)]


def test_verify_size_ratio_edges(spark):
    rows = [(1, 100, 89), (2, 100, 90), (3, 100, 105), (4, 100, 106), (5, 0, 0), (6, 100, None)]
    df = spark.createDataFrame(rows, "conversion_id long, input_bytes long, output_bytes long") \
        .withColumn("succeeded", F.lit(True)).withColumn("output_exists", F.lit(True)) \
        .withColumn("integrity_ok", F.when(F.col("conversion_id") == 2, None).otherwise(True))
    got = {r.conversion_id: r.failed_checks for r in C.verify_conversions(df).collect()}
    assert got == {1: ["size_ratio"], 2: ["integrity_ok"], 3: [], 4: ["size_ratio"], 5: ["size_ratio"],
                   6: ["size_ratio"]}


def test_dns_rules_golden(spark):
    lines = spark.createDataFrame([
        ("ads-hosts", 1, "0.0.0.0 banners.shop.example  # comment"), ("ads-hosts", 2, "127.0.0.1\tlocalhost"),
        ("adblock-style", 1, "||Tracker.Example.^"), ("tracking-domains", 1, "  ads.example  "),
        ("rewrites", 1, "*.lan.test 192.0.2.10"), ("rewrites", 2, "# comment"), ("rewrites", 3, "solo"),
    ], "list_name string, line_no int, line string")
    bl, rw = FLS.blocked_domains(lines), FLS.rewrite_rules(lines)
    assert {r.domain for r in bl.collect()} == {"banners.shop.example", "tracker.example", "ads.example"}
    q = spark.createDataFrame([
        (1, T0, "192.168.1.5", "banners.shop.example"), (2, T0, "192.168.1.5", "shop.example"),
        (3, T0, "10.0.0.2", "nas.lan.test."), (4, T0, "10.0.0.2", "lan.test"), (5, T0, "10.0.0.2", "NOTADS.EXAMPLE"),
        (6, T0, "100.127.255.255", "x.ads.example"), (7, T0, "100.128.0.0", "shop.example"),
        (8, T0, "192.168.1.300", "shop.example"), (9, T0, "fe80::1", "shop.example"),
    ], "query_id long, ts timestamp, client_ip string, qname string")
    got = {r.query_id: (r.verdict, r.answer) for r in N.dns_verdicts(q, bl, rw).collect()}
    assert got == {1: ("blocked", "0.0.0.0"), 2: ("forwarded", None), 3: ("rewritten", "192.0.2.10"),
                   4: ("forwarded", None), 5: ("forwarded", None), 6: ("blocked", "0.0.0.0"),
                   7: ("refused", None), 8: ("refused", None), 9: ("refused", None)}


def test_probe_runs_across_days(spark):
    rows = [(i, "n/s", T0 + dt.timedelta(hours=6 * i), i % 10 >= 3) for i in range(20)]
    rows.append((99, "n/s", T0 + dt.timedelta(hours=1), None))
    df = spark.createDataFrame(rows, "probe_id long, target string, ts timestamp, ok boolean") \
        .withColumn("cpu_pct", F.lit(1.0))
    got = sorted((r.run_start, r.failures) for r in PR.probe_failure_streaks(df, min_run=3).collect())
    assert got == [(T0, 3), (T0 + dt.timedelta(hours=60), 3)]


def test_range_table_matches_literal_ranges(spark, sf):
    from reelhouse.tables import read_table
    queries = read_table(spark, sf, "dns_queries", "query_id", "client_ip")
    ranges = spark.createDataFrame([(r,) for r in N.ALLOWED_RANGES] + [("10.1.0.0/16",), ("bad",)], "cidr string")
    got = {r.query_id: r.range for r in N.match_range_table(queries, "query_id", "client_ip", ranges).collect()}
    want = {r.query_id: r.range for r in N.match_client_ranges(queries, N.ALLOWED_RANGES + ["10.1.0.0/16"]).collect()}
    assert got == want


def test_history_and_library_dumps(spark, tmp_path):
    from reelhouse.sources import catalog as CAT
    hist = tmp_path / "history"
    hist.mkdir()
    (hist / "h1.json").write_text(json.dumps({  # a made-up history response
        "UserId": "u1", "ItemId": "i1",
        "Items": [{"timestamp": "2026-02-01T07:00:00Z", "playDuration": 5400000, "percentWatched": 98.5},
                  {"timestamp": "2026-04-09T21:40:00Z", "playDuration": 1260000, "percentWatched": 23.0}]}, indent=2))
    rows = CAT.read_history_dump(spark, str(hist)).collect()
    assert [(r.user_id, r.play_duration_ms, r.pct_watched) for r in rows] == [("u1", 5400000, 98.5), ("u1", 1260000, 23.0)]
    lib = tmp_path / "library"
    lib.mkdir()
    (lib / "movies.json").write_text(json.dumps([  # a made-up library listing
        {"id": 4, "title": "Paper Harbour", "year": 2011, "tmdbId": 1, "path": "/data/symlinks/movies/x",
         "hasFile": True, "tags": [], "extra": "ignored"}], indent=2))
    m = CAT.read_library_dump(spark, str(lib)).collect()[0]
    assert (m.movie_id, m.has_file, m.tags) == (4, True, [])


def test_delivery_latency_against_exact(spark, sf):
    from reelhouse.plans import playback
    got = {r.day: r for r in playback.delivery_latency(spark, sf).collect()}
    ev = playback.events(spark, sf).select("received_at", "first_ingested_at").collect()
    per_day = {}
    for r in ev:
        per_day.setdefault(r.received_at.date(), []).append((r.first_ingested_at - r.received_at).total_seconds())
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        g, d = got[day], sorted(delays)
        assert g.events == len(d)
        assert g.within_target_pct == round(100.0 * sum(x <= 5.0 for x in d) / len(d), 2)
        assert abs(g.max_s - d[-1]) < 1e-6
        for q, v in ((0.5, g.p50_s), (0.95, g.p95_s)):
            rank = sum(x <= v for x in d) / len(d)
            assert v in [round(x, 6) for x in d] or any(abs(v - x) < 1e-6 for x in d)
            assert abs(rank - q) <= 1.0 / len(d) + 0.01 or len(d) < 3


def test_sessions_split_at_the_gap(spark):
    from reelhouse.streaming.playback import sessions
    gap, unit = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [T0, T0 + gap - unit, T0 + 2 * gap - unit]
    df = spark.createDataFrame([("u", "i", "PlaybackStart", t, 1, 100) for t in times],
                               "user_id string, item_id string, event string, received_at timestamp, position_ticks long, run_time_ticks long")
    assert sorted(r.events for r in sessions(df).collect()) == [1, 2]
