"""Playback jobs: from raw webhook deliveries to decisions and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT_POLICY, Policy
from reelhouse.operators import decisions as D
from reelhouse.operators import plays as P
from reelhouse.operators import recommend as RC
from reelhouse.operators import reports as R
from reelhouse.session import checkpoint_root, lasting_path, scratch_path
from reelhouse.sources import playback as S
from reelhouse.sources.logs import read_decision_logs, write_decision_logs
from reelhouse.sources.outbox import write_commands
from reelhouse.sources.tables_io import read_by_day, write_by_day
from reelhouse.tables import read_table

DECISION_COLUMNS = ["event_id", "received_at", "user_id", "item_id", "is_tracked", "watch_count",
                    "download", "reason_code", "reason"]


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playback_events", "event_id", "received_at", "ingested_at", "payload")


def events(spark: SparkSession, root: str) -> DataFrame:
    return S.ingest_playback(deliveries(spark, root))


def completed(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return P.completed_plays(events(spark, root), policy.min_pct, policy.inclusive)


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "titles")


def decision_inputs(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Completed plays with tracking, rolling watch count and title features."""
    plays = P.tag_tracked(completed(spark, root, policy), policy.tracked_users)
    plays = P.rolling_watch_count(plays, policy.window_days, all_time=policy.window_days is None)
    if policy.window_days is None:
        plays = plays.drop("all_time_count")
    return P.enrich_plays(plays, D.title_features(titles(spark, root), policy), D.FEATURE_COLUMNS)


def download_decisions_for(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return D.decide(decision_inputs(spark, root, policy), policy).select(*DECISION_COLUMNS)


# Jobs, one per report ------------------------------------------------------

def ingest_playback(spark: SparkSession, root: str, table_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Write events and quarantine by UTC day (to fresh tables unless named) and return the events table."""
    table_path = table_path or scratch_path(spark, "play-events")
    write_events(spark, root, table_path, quarantine_path or scratch_path(spark, "quarantine"))
    return read_by_day(spark, table_path, events(spark, root)).select(*S.EVENT_COLUMNS)


def playback_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return S.playback_quarantine(deliveries(spark, root))


def completed_plays(spark: SparkSession, root: str) -> DataFrame:
    return completed(spark, root).select("event_id", "received_at", "user_id", "user_name", "item_id",
                                         "pct_watched")


def tag_tracked_users(spark: SparkSession, root: str) -> DataFrame:
    return P.tag_tracked(events(spark, root)).select("event_id", "user_id", "user_name", "is_tracked")


def classify_client_network(spark: SparkSession, root: str) -> DataFrame:
    return P.classify_network(events(spark, root)).select("event_id", "remote_ip", "network")


def rare_title_flags(spark: SparkSession, root: str) -> DataFrame:
    return D.rare_flags(titles(spark, root)).select(
        "item_id", "kw_rare", "old_foreign", "hidden_gem", "genre_rare", "low_seeders", "rare")


def enrich_plays(spark: SparkSession, root: str) -> DataFrame:
    return P.enrich_plays(completed(spark, root), titles(spark, root)).select(
        "event_id", "user_id", "item_id", "received_at", *P.TITLE_COLUMNS)


def rolling_watch_count(spark: SparkSession, root: str) -> DataFrame:
    return P.rolling_watch_count(completed(spark, root)).select(
        "event_id", "user_id", "item_id", "received_at", "watch_count", "all_time_count")


def resolve_watch_counts(spark: SparkSession, root: str) -> DataFrame:
    user_data = read_table(spark, root, "user_item_data", "user_id", "item_id", "play_count")
    return P.resolve_watch_counts(events(spark, root), user_data)


def download_decisions(spark: SparkSession, root: str, table_path: str | None = None,
                       log_folder: str | None = None) -> DataFrame:
    """Decide every completed play, write table and daily logs (fresh ones unless named), return the table."""
    table_path = table_path or scratch_path(spark, "decisions")
    decisions = download_decisions_for(spark, root)
    write_decisions(decisions, table_path, log_folder or scratch_path(spark, "decision-logs"))
    return read_by_day(spark, table_path, decisions).select(*DECISION_COLUMNS)


def compare_policies(spark: SparkSession, root: str) -> DataFrame:
    return D.compare_policies(decision_inputs(spark, root))


def rebuild_watch_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Write every user's rebuilt records (to a fresh table, or in place of a named one) and return them."""
    table_path = table_path or scratch_path(spark, "watch-history")
    P.watch_history(events(spark, root)).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def film_overview(spark: SparkSession, root: str) -> DataFrame:
    return D.film_overview(library(spark, root), titles(spark, root),
                           read_table(spark, root, "storage_files", "upstream", "path", "link_target"),
                           read_table(spark, root, "conversion_events", "conversion_id", "timestamp", "file_path", "succeeded"),
                           completed(spark, root))


def retention_tiers(spark: SparkSession, root: str) -> DataFrame:
    return D.assign_tier(decision_inputs(spark, root)).select(
        "event_id", "user_id", "item_id", "tier", "tier_reason", "download")


def first_trigger(spark: SparkSession, root: str) -> DataFrame:
    return D.first_trigger(download_decisions_for(spark, root))


def library(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_library")


def actionable_downloads(spark: SparkSession, root: str) -> DataFrame:
    return D.actionable_downloads(first_trigger(spark, root), titles(spark, root), library(spark, root))


def never_rewatched(spark: SparkSession, root: str) -> DataFrame:
    return D.never_rewatched_from_decisions(download_decisions_for(spark, root))


def stale_titles(spark: SparkSession, root: str) -> DataFrame:
    return D.stale_titles(library(spark, root), titles(spark, root), completed(spark, root),
                          as_of="2027-01-01 00:00:00")


def apply_keep_policy(spark: SparkSession, root: str, policy: Policy = Policy(excluded_genres=("Documentary",))) -> DataFrame:
    """Which library films to keep, delete or fetch, so that the disk follows the tier policy."""
    checkpoint_root(spark)
    tiers = D.assign_tier(decision_inputs(spark, root, policy), policy).select("item_id", "received_at", "tier")
    return D.apply_keep_policy(library(spark, root), titles(spark, root), tiers, as_of="2027-01-01 00:00:00")


def missing_media(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "storage_files", "upstream", "path")
    return D.missing_media(library(spark, root), files)


def watch_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.watch_counts(completed(spark, root))


def daily_decisions(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_decisions(download_decisions_for(spark, root))


def watch_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return R.watch_count_histogram(download_decisions_for(spark, root))


def reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.reason_breakdown(download_decisions_for(spark, root))


def storage_savings(spark: SparkSession, root: str) -> DataFrame:
    return R.storage_savings(download_decisions_for(spark, root), titles(spark, root))


def user_watch_patterns(spark: SparkSession, root: str) -> DataFrame:
    return R.user_watch_patterns(completed(spark, root))


def weekly_download_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_download_summary(first_trigger(spark, root), titles(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return D.threshold_sweep(decision_inputs(spark, root))


def tune_watch_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return R.tune_watch_thresholds(P.rolling_watch_count(completed(spark, root), all_time=False), as_of="2027-01-01 00:00:00")


def top_rewatched(spark: SparkSession, root: str) -> DataFrame:
    return R.top_rewatched(completed(spark, root), titles(spark, root))


def recent_plays(spark: SparkSession, root: str, n: int = 5, user_id: str | None = None) -> DataFrame:
    plays = completed(spark, root)
    if user_id is not None:
        plays = plays.filter(F.col("user_id") == user_id)
    top = R.ranked(plays, [F.col("received_at").desc(), F.col("event_id").asc()], n)
    return top.select("rank", "event_id", "received_at", "user_id", "item_id", "pct_watched")


def playback_loops(spark: SparkSession, root: str) -> DataFrame:
    return P.playback_loops(events(spark, root))


def approx_title_reach(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_title_reach(completed(spark, root))


def playback_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Viewing sessions from the batch table (the stream gives the same final rows)."""
    from reelhouse.streaming.playback import sessions
    return sessions(events(spark, root))


def decision_log_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the decisions as daily logs under the checkpoint folder and read them back."""
    folder = scratch_path(spark, "decision-logs")
    write_decision_logs(download_decisions_for(spark, root), folder)
    return read_decision_logs(spark, folder)


def write_decisions(decisions: DataFrame, table_path: str, log_folder: str) -> None:
    """Persist decisions: the day-partitioned table and the daily logs; a rerun of a day replaces both."""
    checkpoint_root(decisions.sparkSession)
    decisions = decisions.checkpoint()
    write_by_day(decisions, table_path, "received_at")
    write_decision_logs(decisions, log_folder)


def queued_movies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct queued movie ids with the earliest trigger time over their titles."""
    act = D.actionable_downloads(first_trigger(spark, root), titles(spark, root), library(spark, root),
                                 carry=("received_at",))
    return act.filter(F.col("status") == "queue").groupBy("movie_id").agg(F.min("received_at").alias("first_at"))


def queue_download_commands(spark: SparkSession, root: str, outbox: str | None = None,
                            batch_size: int = 50) -> DataFrame:
    """Queue search commands for new movies in the outbox; returns the queued movies.

    Unless an outbox is named, all runs over one folder of tables share one, so no
    run commands a movie again.
    """
    checkpoint_root(spark)
    queued = queued_movies(spark, root).checkpoint()
    write_commands(spark, queued, outbox or lasting_path(spark, root, "outbox"), batch_size)
    return queued


def predict_rewatch(spark: SparkSession, root: str, cutoff: str = "2026-01-01 00:00:00",
                    model_path: str | None = None) -> DataFrame:
    """Fit the rewatch model on first plays before ``cutoff``, save it and score later first plays."""
    from reelhouse.operators import rewatch as RW
    checkpoint_root(spark)
    # Training and scoring read the events many times, so the parsed columns are stored once.
    rows = events(spark, root).select("user_id", "user_name", "item_id", "event", "received_at",
                                      P.is_completed().alias("done")).checkpoint()
    evs = rows.select("user_id", "item_id", "event", "received_at")
    plays = rows.filter("done").select("user_id", "user_name", "item_id", "received_at")
    train, score = RW.rewatch_dataset(plays, evs, cutoff)
    model = RW.fit_rewatch_model(train)
    model.write().overwrite().save(model_path or scratch_path(spark, "rewatch-model"))
    return RW.score_rewatch(model, score)


def recommend_titles(spark: SparkSession, root: str, cutoff: str = "2026-07-01 00:00:00", k: int = 10,
                     model_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Learn taste from the plays before ``cutoff`` and recommend titles not watched by then.

    The fitted model and the quality measured on later plays are saved (to fresh
    folders unless named).
    """
    checkpoint_root(spark)
    plays = completed(spark, root).select("user_id", "item_id", "received_at").checkpoint()
    watched = RC.watched_before(plays, cutoff)
    if watched.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, item_id string, score double")
    model = RC.fit_taste(watched)
    model.write().overwrite().save(model_path or scratch_path(spark, "taste-model"))
    found = RC.recommend(model, watched, k).checkpoint()
    RC.recommendation_quality(found, watched, plays, cutoff).write.mode("overwrite").parquet(report_path or scratch_path(spark, "taste-report"))
    return found


def write_events(spark: SparkSession, root: str, table_path: str, quarantine_path: str) -> None:
    """Materialize the play events once, partitioned by UTC day, with the quarantine beside them.

    Downstream jobs can then read this table instead of re-parsing the raw
    deliveries. Only the days present are overwritten, so a rerun or a
    restart never duplicates rows.
    """
    write_by_day(events(spark, root), table_path, "received_at")
    write_by_day(playback_quarantine(spark, root), quarantine_path, "ingested_at")


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per day: events, share landing within 5 s, and delay percentiles."""
    return R.delivery_latency(events(spark, root))
