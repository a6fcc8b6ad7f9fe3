"""The rewatch model's tables are joined where they lie, and a first play knows whether another follows in time."""

from datetime import datetime, timedelta

from reelhouse.operators import rewatch as RW

START = datetime(2025, 8, 1)


def made_up_plays(spark):
    days = {("a", "x"): (0, 90), ("a", "y"): (3, 94), ("b", "x"): (5, 5), ("b", "y"): (160, 161, 300)}
    rows = [(user, "admin", item, "PlaybackStop", START + timedelta(days=d)) for (user, item), all_days in days.items() for d in all_days]
    return spark.createDataFrame(rows, "user_id string, user_name string, item_id string, event string, received_at timestamp")


def test_first_plays(spark):
    got = {(r.user_id, r.item_id): (r.first_play, r.label) for r in RW.first_plays(made_up_plays(spark)).collect()}
    day = lambda n: START + timedelta(days=n)
    assert got == {("a", "x"): (day(0), 1.0), ("a", "y"): (day(3), 0.0), ("b", "x"): (day(5), 0.0), ("b", "y"): (day(160), 1.0)}


def test_history_does_not_pass_through_the_driver(spark):
    plays = made_up_plays(spark)
    for rows in RW.rewatch_dataset(plays, plays, "2026-01-01 00:00:00"):
        assert "BroadcastHashJoin" not in rows._jdf.queryExecution().executedPlan().toString()
