"""Recommendations on made-up viewers who share one of two tastes."""

import random
from datetime import datetime, timezone

from reelhouse.operators import recommend as RC

CUTOFF = "2026-07-01 00:00:00"


def test_users_get_unwatched_titles_of_their_taste(spark, monkeypatch):
    monkeypatch.setattr(RC, "USER_BLOCK", 12)
    monkeypatch.setattr(RC, "ITEM_BLOCK", 25)
    rng = random.Random(2)
    early, late = datetime(2026, 6, 30, 23, 59, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc)
    seen, rows = {}, []
    for u in range(40):
        liked = [f"t{i:02}" for i in range(60) if i % 2 == u % 2]
        seen[f"u{u}"] = set(rng.sample(liked, 18))
        rows += [(f"u{u}", i, early) for i in seen[f"u{u}"]] + [(f"u{u}", i, late) for i in rng.sample(liked, 10)]
    seen["all"] = {f"t{i:02}" for i in range(57)}
    rows += [("all", i, early) for i in seen["all"]] + [("new", "t01", late), ("u0", "unknown", late)]
    plays = spark.createDataFrame(rows, "user_id string, item_id string, received_at timestamp")
    watched = RC.watched_before(plays, CUTOFF)
    numbers = {r.item for r in watched.collect()}
    assert numbers == set(range(60)) and watched.count() == sum(map(len, seen.values()))
    found = RC.recommend(RC.fit_taste(watched), watched)
    by_user = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(seen)
    for user, got in by_user.items():
        assert [r["rank"] for r in got] == list(range(1, (3 if user == "all" else 10) + 1))
        assert not seen[user] & {r.item_id for r in got} and len({r.item_id for r in got}) == len(got)
        assert [(-r.score, r.item_id) for r in got] == sorted((-r.score, r.item_id) for r in got)
    right = [int(r.item_id[1:]) % 2 == int(u[1:]) % 2 for u, got in by_user.items() if u != "all" for r in got]
    assert sum(right) > .95 * len(right)
    quality = RC.recommendation_quality(found, watched, plays, CUTOFF).first()
    assert quality.users == 40 and quality.hit_share > 1.5 * quality.base_share > 0
