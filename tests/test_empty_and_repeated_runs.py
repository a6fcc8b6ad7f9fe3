"""Jobs that write tables work on empty input, and again on the same paths; policy settings reach the tiers."""

from dataclasses import replace

import pytest

from reelhouse.config import DEFAULT_POLICY
from reelhouse.operators import decisions as D
from reelhouse.plans import network, playback
from reelhouse.tables import read_table


@pytest.fixture(scope="module")
def empty(spark, sf, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("playback_events", "titles", "dns_queries", "filter_lists", "movie_library"):
        read_table(spark, sf, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [playback.ingest_playback, playback.download_decisions, network.dns_verdicts, playback.rebuild_watch_history,
                                 playback.recommend_titles, playback.apply_keep_policy, network.top_blocked_domains])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_watch_history_replaces_its_table(spark, sf, tmp_path):
    first, second = (playback.rebuild_watch_history(spark, sf, str(tmp_path / "history")).count() for _ in range(2))
    assert first == second > 0


def test_tiers_obey_excluded_genres_and_the_rare_switch(spark):
    rows = [("drama", ["Drama"], True, 1), ("documentary", ["Documentary"], True, 1), ("plain", None, False, 1)]
    plays = spark.createDataFrame(rows, "item_id string, genres array<string>, rare boolean, watch_count long").selectExpr(
        "*", "true as is_tracked", "'Movie' as item_type", "7.5D as community_rating", "false as is_favorite", "false as is_family")

    def tiers(**settings):
        return {r.item_id: (r.tier, r.tier_reason) for r in D.assign_tier(plays, replace(DEFAULT_POLICY, **settings)).collect()}
    assert tiers() == {"drama": (1, "rare"), "documentary": (1, "rare"), "plain": (3, "one_time")}
    assert tiers(excluded_genres=("Documentary",))["documentary"] == (3, "excluded_genre")
    assert tiers(detect_rare=False)["drama"] == (3, "one_time")
