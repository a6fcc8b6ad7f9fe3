"""Operators on flat play events (see ``sources.playback.ingest_playback``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.config import LOCAL_PREFIX, VPN_PREFIX
from reelhouse.functions.time import utc_date
from reelhouse.functions.scans import label_runs

MICROS_PER_DAY = 24 * 3600 * 1_000_000


def is_completed(min_pct: int = 90, inclusive: bool = False):
    """True for a stop event with more than ``min_pct`` percent watched (at least, when inclusive).

    The test is done in exact decimals, so a position far past the end still
    counts and nothing overflows; null inputs give false.
    """
    pos = F.col("position_ticks").cast("decimal(20,0)") * 100
    bound = F.col("run_time_ticks").cast("decimal(20,0)") * min_pct
    watched = (pos >= bound) if inclusive else (pos > bound)
    return F.coalesce((F.col("event") == "PlaybackStop") & (F.col("run_time_ticks") > 0) & watched, F.lit(False))


def completed_plays(events: DataFrame, min_pct: int = 90, inclusive: bool = False) -> DataFrame:
    """Stop events with more than ``min_pct`` percent watched (see ``is_completed``)."""
    return (events.filter(is_completed(min_pct, inclusive))
            .withColumn("pct_watched",
                        F.col("position_ticks").cast("double") * 100.0 / F.col("run_time_ticks").cast("double")))


def watch_history(events: DataFrame, min_pct: int = 90) -> DataFrame:
    """Each user's record of each title: completed plays, last event and where to resume.

    A title resumes at the position of its latest progress or stop event that has one,
    or at 0 when that position is past ``min_pct`` percent.
    """
    known = events.filter(F.col("event").isin("PlaybackStart", "PlaybackProgress", "PlaybackStop"))
    placed = F.col("event").isin("PlaybackProgress", "PlaybackStop") & F.col("position_ticks").isNotNull()
    latest = F.max(F.when(placed, F.struct("received_at", "event_id", "position_ticks", "run_time_ticks"))).alias("_r")
    records = known.groupBy("user_id", "item_id").agg(
        F.count_if(is_completed(min_pct)).alias("play_count"), F.max("received_at").alias("last_played_at"), latest)
    at, run = F.col("_r.position_ticks").cast("decimal(20,0)"), F.col("_r.run_time_ticks").cast("decimal(20,0)")
    over = (run > 0) & (at * 100 > run * min_pct)
    return records.select("user_id", "item_id", "play_count", "last_played_at",
                          F.when(over, 0).otherwise(F.coalesce("_r.position_ticks", F.lit(0))).cast("long").alias("resume_ticks"))


def tag_tracked(events: DataFrame, tracked: tuple[str, ...] = ("admin",)) -> DataFrame:
    """``is_tracked``: the user name is one of ``tracked`` exactly; false for guests and nulls."""
    return events.withColumn("is_tracked", F.coalesce(F.col("user_name").isin(list(tracked)), F.lit(False)))


def classify_network(events: DataFrame, local_prefix: str = LOCAL_PREFIX,
                     vpn_prefix: str = VPN_PREFIX) -> DataFrame:
    """``network``: local, vpn or remote by plain address prefix; null without an address."""
    ip = F.col("remote_ip")
    return events.withColumn(
        "network",
        F.when(ip.startswith(local_prefix), "local")
        .when(ip.startswith(vpn_prefix), "vpn")
        .when(ip.isNotNull(), "remote"))


def rolling_watch_count(plays: DataFrame, days: int | None = 90, all_time: bool = True) -> DataFrame:
    """Add ``watch_count`` (same user and title, trailing ``days``) and ``all_time_count``.

    Both ends of the window are inclusive to the microsecond, and plays at the
    same instant count for each other. Time is cut into chunks of the window
    length, keyed by (user, item, chunk); each play is copied once into the
    next chunk as context, so every window sees everything it needs while one
    heavy (user, title) pair is still spread over many tasks. All-time counts
    add the plays of earlier chunks, taken from a small per-chunk table; that
    second branch reads the plays again, so they are checkpointed first when
    ``all_time`` is requested (callers that need only the window pass False).
    """
    span = (days if days is not None else 90) * MICROS_PER_DAY
    t = F.unix_micros("received_at")
    keyed = plays.withColumn("_t", t).withColumn("_chunk", F.floor(F.col("_t") / F.lit(span)))
    if all_time:
        from reelhouse.session import checkpoint_root
        checkpoint_root(plays.sparkSession)
        keyed = keyed.checkpoint()
    keys = ["user_id", "item_id"]
    # One pass emits each play twice (as itself, and as context in the next
    # chunk), so the input plan is computed once rather than per branch.
    both = (keyed.withColumn("_ctx", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("_chunk", F.col("_chunk") + F.col("_ctx")))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_t")
    counted = both.withColumn("_in_window", F.count(F.lit(1)).over(w.rangeBetween(-span, 0)))
    counted = counted.withColumn(
        "_in_chunk", F.sum(1 - F.col("_ctx")).over(w.rangeBetween(Window.unboundedPreceding, 0)))
    counted = counted.filter(F.col("_ctx") == 0)
    if not all_time:
        return counted.withColumn("watch_count", F.col("_in_window").cast("long")).drop(
            "_t", "_chunk", "_ctx", "_in_window", "_in_chunk")

    per_chunk = keyed.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.withColumn("_before", F.coalesce(F.sum("_n").over(w_chunks), F.lit(0))).drop("_n")
    out = counted.join(before, [*keys, "_chunk"], "left")
    all_time = (F.col("_before") + F.col("_in_chunk")).cast("long")
    watch = all_time if days is None else F.col("_in_window").cast("long")
    return (out.withColumn("watch_count", watch).withColumn("all_time_count", all_time)
            .drop("_t", "_chunk", "_ctx", "_in_window", "_in_chunk", "_before"))


TITLE_COLUMNS = ["name", "item_type", "production_year", "community_rating", "votes", "language",
                 "genres", "is_favorite", "size_bytes"]


def enrich_plays(plays: DataFrame, titles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left-join title attributes on item_id; plays of unknown titles keep null attributes.

    Titles is a dimension: Spark broadcasts it while its size estimate stays
    under the broadcast threshold and falls back to a sort-merge join (with
    adaptive skew splitting for popular titles) beyond it.
    """
    cols = columns or TITLE_COLUMNS
    plays = plays.drop(*[c for c in cols if c in plays.columns])
    return plays.join(titles.select("item_id", *cols), "item_id", "left")


def watch_counts(completed: DataFrame, by: str = "user_item") -> DataFrame:
    """Completed plays, first and last play per (user, item), per user or per item."""
    keys = {"user_item": ["user_id", "item_id"], "user": ["user_id"], "item": ["item_id"]}[by]
    agg = completed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("received_at").alias("first_play"),
        F.max("received_at").alias("last_play"))
    for c in ("user_id", "item_id"):
        if c not in keys:
            agg = agg.withColumn(c, F.lit(None).cast("string"))
    return agg.select("user_id", "item_id", "plays", "first_play", "last_play")


def resolve_watch_counts(events: DataFrame, user_data: DataFrame, min_pct: int = 90) -> DataFrame:
    """Watch count per (user, title): play history, else the server's count, else 0.

    Events and the server's per-user records are stacked and grouped once, so
    the whole resolution is one pre-aggregated shuffle on (user, item).
    """
    from_events = events.select("user_id", "item_id", is_completed(min_pct).cast("int").alias("_done"),
                                F.lit(None).cast("int").alias("_server"))
    from_server = user_data.select("user_id", "item_id", F.lit(0).alias("_done"),
                                   F.col("play_count").cast("int").alias("_server"))
    grouped = (from_events.unionByName(from_server)
               .groupBy("user_id", "item_id")
               .agg(F.sum("_done").alias("_hist"), F.max("_server").alias("_server")))
    history = F.when(F.col("_hist") > 0, F.col("_hist").cast("long"))
    return grouped.select(
        "user_id", "item_id", history.alias("history_count"),
        F.coalesce(history, F.col("_server").cast("long"), F.lit(0).cast("long")).alias("watch_count"),
        F.when(history.isNotNull(), "history").when(F.col("_server").isNotNull(), "server")
        .otherwise("none").alias("source"),
        F.lit(False).alias("windowed"))


def playback_loops(events: DataFrame, max_gap_minutes: int = 30, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive stops of one title by one user.

    Consecutive stops continue a run while the title is the same and each is
    at most ``max_gap_minutes`` after the previous one. Users are split by day
    (see ``functions.scans``), so a very active user is not one task. The
    two-level scan reads its input in several branches, so the narrow stop
    rows are checkpointed once rather than re-derived from raw deliveries.
    """
    from reelhouse.session import checkpoint_root
    checkpoint_root(events.sparkSession)
    stops = (events.filter(F.col("event") == "PlaybackStop")
             .select("user_id", "item_id", "received_at", "event_id")
             .withColumn("_day", utc_date("received_at"))).checkpoint()
    gap = max_gap_minutes * 60 * 1_000_000

    def breaks(prev, cur):
        return ((prev["item_id"] != cur["item_id"])
                | ((F.unix_micros(cur["received_at"]) - F.unix_micros(prev["received_at"])) > gap))

    runs = label_runs(stops, ["user_id"], "_day", ["received_at", "event_id"], ["item_id"], breaks)
    return (runs.groupBy("user_id", "run")
            .agg(F.first("item_id").alias("item_id"),
                 F.min("received_at").alias("run_start"),
                 F.max("received_at").alias("run_end"),
                 F.count(F.lit(1)).alias("stops"))
            .filter(F.col("stops") >= min_len)
            .select("user_id", "item_id", "run_start", "run_end", "stops"))
