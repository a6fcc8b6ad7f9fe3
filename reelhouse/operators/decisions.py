"""The keep-or-stream decision and what follows from it: tiers, first triggers,
library matching, overrides and what-if sweeps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.config import (DEFAULT_POLICY, FAMILY_GENRES, LOCAL_MOVIES_ROOT, RARE_GENRES,
                              RARE_KEYWORDS, REASON_TEXT, REWATCH_FORMAT, Policy)
from reelhouse.functions.text import strip_ws, title_key
from reelhouse.functions.time import utc_instant


def _has_any(arr: Column, values: tuple[str, ...]) -> Column:
    return F.coalesce(F.exists(arr, lambda g: g.isin(list(values))), F.lit(False))


def rare_flags(titles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Five rare-content flags per title and ``rare``, their OR (seeders only if enabled)."""
    name = F.lower(F.regexp_replace("name", "’", "'"))
    kw = F.lit(False)
    for word in RARE_KEYWORDS:
        kw = kw | name.contains(word)
    lang = F.lower(strip_ws(F.col("language")))
    flags = {
        "kw_rare": kw,
        "old_foreign": (F.col("production_year") < policy.old_year) & (lang != "en"),
        "hidden_gem": (F.col("community_rating") >= policy.hidden_gem_rating)
        & (F.col("votes") < policy.hidden_gem_max_votes),
        "genre_rare": _has_any(F.col("genres"), RARE_GENRES),
        "low_seeders": F.col("seeders") < policy.min_seeders,
    }
    out = titles
    for k, v in flags.items():
        out = out.withColumn(k, F.coalesce(v, F.lit(False)))
    counted = ["kw_rare", "old_foreign", "hidden_gem", "genre_rare"]
    if policy.use_seeders:
        counted.append("low_seeders")
    rare = F.lit(False)
    for k in counted:
        rare = rare | F.col(k)
    return out.withColumn("rare", rare)


FEATURE_COLUMNS = ["name", "item_type", "production_year", "community_rating", "genres", "is_favorite",
                   "size_bytes", "rare", "is_family"]


def title_features(titles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-title inputs of the decision, computed once on the dimension, not per play."""
    flagged = rare_flags(titles, policy)
    return flagged.select(
        "item_id", "name", "item_type", "production_year", "community_rating", "genres", "is_favorite",
        "size_bytes", "rare", _has_any(F.col("genres"), FAMILY_GENRES).alias("is_family"))


def decision_expr(policy: Policy = DEFAULT_POLICY, watch_threshold: Column | None = None,
                  classic_rating: Column | float | None = None) -> tuple[Column, Column, Column]:
    """(download, reason_code, reason) as one ordered CASE; the first matching rule wins.

    Titles of an excluded genre are only streamed, whatever the other rules say.
    """
    threshold = watch_threshold if watch_threshold is not None else F.lit(policy.watch_threshold)
    classic = classic_rating if classic_rating is not None else policy.classic_rating
    rules = [
        (F.col("community_rating") >= classic, "classic"),
        (F.col("rare"), "rare"),
        (F.col("is_family"), "family"),
        (F.col("is_tracked") & (F.col("watch_count") >= threshold), "rewatch"),
    ]
    if not policy.detect_rare:
        rules = [r for r in rules if r[1] != "rare"]
    if policy.excluded_genres:
        rules.insert(0, (_has_any(F.col("genres"), policy.excluded_genres), "stream_only"))
    code = None
    for cond, name in rules:
        cond = F.coalesce(cond, F.lit(False))
        code = F.when(cond, name) if code is None else code.when(cond, name)
    code = code.otherwise("stream_only")
    reason = (F.when(code == "rewatch", F.format_string(REWATCH_FORMAT, F.col("watch_count")))
              .otherwise(F.element_at(F.create_map(*[F.lit(x) for kv in REASON_TEXT.items() for x in kv]), code)))
    return code != "stream_only", code, reason


def decide(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``download``, ``reason_code`` and ``reason`` to plays with title features."""
    download, code, reason = decision_expr(policy)
    return (enriched.withColumn("reason_code", code)
            .withColumn("download", F.col("reason_code") != "stream_only")
            .withColumn("reason", reason))


def assign_tier(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The stricter three-tier policy: vetoes first, then keep-now rules, then rewatch of a good title.

    Excluded genres are a veto too, and the rare rule only counts while the policy has it on.
    """
    rules = [
        (~F.col("is_tracked"), 3, "guest"),
        (~F.coalesce(F.col("item_type") == "Movie", F.lit(False)), 3, "not_movie"),
        (_has_any(F.col("genres"), policy.excluded_genres) if policy.excluded_genres else F.lit(False), 3, "excluded_genre"),
        (F.col("community_rating") >= policy.classic_rating, 1, "classic"),
        (F.col("rare") & policy.detect_rare, 1, "rare"),
        (F.col("is_favorite"), 1, "favorite"),
        (F.col("is_family"), 1, "family"),
        ((F.col("watch_count") >= policy.watch_threshold)
         & (F.col("community_rating") >= policy.good_rating), 2, "rewatch"),
    ]
    tier = reason = None
    for cond, t, r in rules:
        cond = F.coalesce(cond, F.lit(False))
        tier = F.when(cond, t) if tier is None else tier.when(cond, t)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    return (enriched.withColumn("tier", tier.otherwise(3))
            .withColumn("tier_reason", reason.otherwise("one_time"))
            .withColumn("download", F.col("tier") < 3))


def first_trigger(decisions: DataFrame) -> DataFrame:
    """The earliest positive decision per title (ties: smallest event_id).

    A grouped minimum over a struct, so each task pre-aggregates its share of
    a popular title before the shuffle instead of sorting all of its plays.
    """
    best = F.min(F.struct("received_at", "event_id", "user_id", "reason_code", "reason")).alias("_b")
    return (decisions.filter("download").groupBy("item_id").agg(best)
            .select("item_id", "_b.event_id", "_b.received_at", "_b.user_id", "_b.reason_code", "_b.reason"))


def title_keys(titles: DataFrame) -> DataFrame:
    """(item_id, key, year) with the normalized name; a null year never matches."""
    return titles.select("item_id", title_key(F.col("name")).alias("_key"),
                         F.col("production_year").alias("_year"))


def library_by_key(library: DataFrame) -> DataFrame:
    """One library row per normalized (title, year): the lowest movie_id."""
    return (library.filter(F.col("year").isNotNull() & F.col("title").isNotNull())
            .groupBy(title_key(F.col("title")).alias("_key"), F.col("year").alias("_year"))
            .agg(F.min(F.struct("movie_id", "has_file", "path")).alias("_m"))
            .select("_key", "_year", "_m.movie_id", "_m.has_file", "_m.path"))


def is_local(has_file: Column, path: Column) -> Column:
    return F.coalesce(has_file & path.startswith(LOCAL_MOVIES_ROOT), F.lit(False))


def actionable_downloads(triggers: DataFrame, titles: DataFrame, library: DataFrame,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Label each title to download: queue, not_in_library or already_local (``carry`` columns pass through)."""
    keyed = triggers.select("item_id", *carry).join(title_keys(titles), "item_id", "left")
    matched = keyed.join(library_by_key(library), ["_key", "_year"], "left")
    status = (F.when(F.col("movie_id").isNull(), "not_in_library")
              .when(is_local(F.col("has_file"), F.col("path")), "already_local")
              .otherwise("queue"))
    return matched.select("item_id", "movie_id", status.alias("status"), *carry)


def never_rewatched(triggers: DataFrame, completed: DataFrame) -> DataFrame:
    """Downloads with no completed play of the title, by anyone, strictly after the trigger.

    Plays are first reduced to the latest play per title, so the check is a
    join against one row per title however popular it is.
    """
    latest = completed.groupBy("item_id").agg(F.max("received_at").alias("_last"))
    joined = triggers.select("item_id", F.col("received_at").alias("downloaded_at")).join(latest, "item_id", "left")
    return (joined.filter(F.col("_last").isNull() | (F.col("_last") <= F.col("downloaded_at")))
            .select("item_id", "downloaded_at"))


def never_rewatched_from_decisions(decisions: DataFrame) -> DataFrame:
    """The same result from decisions alone, in one grouped pass.

    Every completed play has a decision, so the trigger (earliest positive
    decision) and the latest completed play of each title come out of one
    aggregate over the decisions, with no second read of the plays.
    """
    per_title = decisions.groupBy("item_id").agg(
        F.min(F.when(F.col("download"), F.col("received_at"))).alias("downloaded_at"),
        F.max("received_at").alias("_last"))
    return (per_title.filter(F.col("downloaded_at").isNotNull() & (F.col("_last") <= F.col("downloaded_at")))
            .select("item_id", "downloaded_at"))


def stale_titles(library: DataFrame, titles: DataFrame, completed: DataFrame, as_of: str,
                 days: int = 180, keep_rating: float = 8.5) -> DataFrame:
    """Local library films idle for ``days`` (by last completed play, else the add date).

    Any matched title rated ``keep_rating`` or more protects the film.
    """
    local = library.filter(is_local(F.col("has_file"), F.col("path")))
    local = local.select("movie_id", "added_at", title_key(F.col("title")).alias("_key"),
                         F.col("year").alias("_year"))
    last = completed.groupBy("item_id").agg(F.max("received_at").alias("_last"))
    per_title = (title_keys(titles).filter(F.col("_year").isNotNull())
                 .join(titles.select("item_id", "community_rating"), "item_id")
                 .join(last, "item_id", "left"))
    per_movie = (local.join(per_title, ["_key", "_year"], "left")
              .groupBy("movie_id", "added_at")
              .agg(F.max("_last").alias("last_play"),
                   F.max(F.coalesce(F.col("community_rating") >= keep_rating, F.lit(False))).alias("_keep")))
    as_of_ts = utc_instant(as_of)
    ref = F.coalesce("last_play", "added_at")
    idle_micros = F.unix_micros(as_of_ts) - F.unix_micros(ref)
    limit = days * 24 * 3600 * 1_000_000
    return (per_movie.filter((idle_micros >= limit) & ~F.col("_keep"))
            .select("movie_id", "last_play",
                    F.floor(idle_micros / F.lit(86_400_000_000)).cast("int").alias("idle_days")))


def apply_keep_policy(library: DataFrame, titles: DataFrame, tiers: DataFrame, as_of: str,
                      days: int = 180, keep_rating: float = 8.5) -> DataFrame:
    """What to do with each library film: keep or delete a local one, fetch one worth keeping, or nothing.

    ``tiers`` has the completed plays with the ``tier`` that the policy gives them. A
    film is fresh if it was played (or, unplayed, added) within ``days`` or a matched
    title is rated ``keep_rating`` or more. Of several rows of one film only that with
    the lowest id is fetched, and none if one of them is local, so a second run after
    carrying this out changes nothing.
    """
    films = library.select("movie_id", "added_at", title_key(F.col("title")).alias("_key"), F.col("year").alias("_year"),
                           is_local(F.col("has_file"), F.col("path")).alias("_local"))
    played = tiers.groupBy("item_id").agg(F.max("received_at").alias("_last"), F.max(F.col("tier") < 3).alias("_wanted"))
    matched = (title_keys(titles).filter(F.col("_year").isNotNull())
               .join(titles.select("item_id", "community_rating", "size_bytes"), "item_id").join(played, "item_id", "left")
               .groupBy("_key", "_year").agg(F.max("_last").alias("last_play"), F.max("size_bytes").alias("bytes"), F.max("_wanted").alias("_wanted"),
                                             F.max(F.col("community_rating") >= keep_rating).alias("_rated")))
    same_film = films.groupBy("_key", "_year").agg(F.max("_local").alias("_any_local"), F.min("movie_id").alias("_lowest"))
    known = films.join(matched, ["_key", "_year"], "left").join(same_film.filter("_key is not null and _year is not null"), ["_key", "_year"], "left")
    age = F.unix_micros(utc_instant(as_of)) - F.unix_micros(F.coalesce("last_play", "added_at"))
    fresh = (age < days * 24 * 3600 * 1_000_000) | F.coalesce("_rated", F.lit(False))
    action = (F.when(F.col("_local") & fresh, "keep").when(F.col("_local"), "delete")
              .when(fresh & F.col("_wanted") & ~F.col("_any_local") & (F.col("_lowest") == F.col("movie_id")), "fetch").otherwise("none"))
    return known.select("movie_id", action.alias("action"), "last_play", "bytes")


def missing_media(library: DataFrame, files: DataFrame,
                  upstreams: tuple[str, ...] = ("local", "cloud_a", "cloud_b")) -> DataFrame:
    """Library rows that claim no file, or whose folder holds no file in the listing.

    The listing is reduced to its distinct movie folder names, and library
    rows are matched against them with an exact equi-join.
    """
    folders = (files.filter(F.col("upstream").isin(list(upstreams)))
               .select(F.regexp_extract("path", r"^movies/([^/]*)/", 1).alias("_folder"),
                       F.col("path").rlike(r"^movies/[^/]*/").alias("_ok"))
               .filter("_ok").select("_folder").distinct().withColumn("_present", F.lit(True)))
    lib = library.select("movie_id", "has_file", "path",
                         F.regexp_extract("path", r"([^/]*)$", 1).alias("_folder"))
    joined = lib.join(folders, "_folder", "left")
    reason = (F.when(~F.coalesce(F.col("has_file"), F.lit(False)), "no_file")
              .when(F.col("path").isNull() | F.col("_present").isNull(), "not_in_inventory"))
    return joined.select("movie_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def apply_overrides(enriched: DataFrame, user_policy: DataFrame, title_overrides: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decisions with per-user watch thresholds and per-title forced outcomes.

    ``user_policy`` is (user_id, watch_threshold); ``title_overrides`` is
    (item_id, force) with force 'download' or 'stream_only'. A forced outcome
    wins over every rule.
    """
    users = user_policy.groupBy("user_id").agg(F.min("watch_threshold").alias("_threshold"))
    forced = title_overrides.groupBy("item_id").agg(F.min("force").alias("_force"))
    df = enriched.join(users, "user_id", "left").join(forced, "item_id", "left")
    threshold = F.coalesce(F.col("_threshold"), F.lit(policy.watch_threshold))
    download, code, reason = decision_expr(policy, watch_threshold=threshold)
    f = F.col("_force")
    return (df.withColumn("reason_code", F.when(f == "stream_only", "forced_stream")
                          .when(f == "download", "forced_download").otherwise(code))
            .withColumn("download", F.when(f == "stream_only", False).when(f == "download", True)
                        .otherwise(download))
            .withColumn("reason", F.when(f.isin("stream_only", "download"), "Override").otherwise(reason))
            .drop("_threshold", "_force"))


def replay_policies(enriched: DataFrame, cases: list[tuple[dict[str, object], Policy]]) -> DataFrame:
    """What each policy would have kept: one row per case, with its labels, plays, titles and bytes.

    Plays that every policy treats alike (same title, tracking and watch count) are
    counted together first, so no play is copied per policy. Each title counts its
    size once.
    """
    alike = enriched.groupBy("item_id", "is_tracked", "watch_count").agg(
        F.count(F.lit(1)).alias("_plays"),
        F.first(F.struct("community_rating", "rare", "is_family", "genres", "size_bytes")).alias("_t"))
    alike = alike.select("item_id", "is_tracked", "watch_count", "_plays", "_t.*")
    kept = [F.sum(F.when(decision_expr(policy)[0], F.col("_plays")).otherwise(0)).alias(f"_{i}")
            for i, (_, policy) in enumerate(cases)]
    per_title = alike.groupBy("item_id").agg(F.max(F.coalesce("size_bytes", F.lit(0))).alias("_bytes"), *kept)

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)
    totals = [F.struct(*[F.lit(v).alias(k) for k, v in labels.items()],
                       total(F.col(f"_{i}"), "plays_kept"),
                       total(F.when(F.col(f"_{i}") > 0, 1), "titles_kept"),
                       total(F.when(F.col(f"_{i}") > 0, F.col("_bytes")), "bytes_kept"))
              for i, (labels, _) in enumerate(cases)]
    return per_title.agg(F.array(*totals).alias("_cases")).select(F.inline("_cases"))


def threshold_sweep(enriched: DataFrame, watch_thresholds=(1, 2, 3), classic_ratings=(8.0, 8.5, 9.0),
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plays, titles and bytes kept at each (watch threshold, classic rating) grid point."""
    return replay_policies(enriched, [
        ({"watch_threshold": int(w), "classic_rating": float(c)}, replace(policy, watch_threshold=w, classic_rating=c))
        for w in watch_thresholds for c in classic_ratings])


def compare_policies(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What stricter policies would have kept, one remedy at a time and all together."""
    remedies = {
        "watch_3": {"watch_threshold": 3},
        "no_rare": {"detect_rare": False},
        "no_documentary": {"excluded_genres": ("Documentary",)},
        "rating_9": {"classic_rating": 9.0},
    }
    together = {k: v for changes in remedies.values() for k, v in changes.items()}
    cases = {"current": {}, **remedies, "all": together}
    found = replay_policies(enriched, [({"policy": name}, replace(policy, **changes)) for name, changes in cases.items()])
    # One row per policy, so a single group holds them all.
    current = F.max(F.when(F.col("policy") == "current", F.col("bytes_kept"))).over(Window.partitionBy(F.lit(1)))
    return found.withColumn("bytes_saved", current - F.col("bytes_kept"))


def film_overview(library: DataFrame, titles: DataFrame, files: DataFrame, conversions: DataFrame,
                  completed: DataFrame) -> DataFrame:
    """Per managed film: distinct files by place, outcome of the latest conversion, and last completed play.

    Listing and conversions are reduced to one row per movie folder, plays to one row
    per normalized title and year, before they meet the library.
    """
    folder = F.regexp_extract("path", r"^movies/([^/]*)/", 1)
    def place(name: str, *upstreams: str) -> Column:
        return F.max(F.col("upstream").isin(*upstreams).cast("int")).alias(name)
    paths = (files.filter(F.col("link_target").isNull() & F.col("path").rlike(r"^movies/[^/]*/"))
             .groupBy(folder.alias("_folder"), "path")
             .agg(place("local_files", "local"), place("cloud_files", "cloud_a", "cloud_b"), place("backup_files", "backup")))
    counts = ["local_files", "cloud_files", "backup_files"]
    stored = paths.groupBy("_folder").agg(*[F.sum(c).alias(c) for c in counts])
    media = r"^/data/media/movies/([^/]*)/"
    latest = (conversions.filter(F.col("file_path").rlike(media)).groupBy(F.regexp_extract("file_path", media, 1).alias("_folder"))
              .agg(F.max(F.struct("timestamp", "conversion_id", "succeeded")).alias("_c"))
              .select("_folder", F.col("_c.succeeded").alias("converted")))
    last = completed.groupBy("item_id").agg(F.max("received_at").alias("_last"))
    plays = title_keys(titles).join(last, "item_id").groupBy("_key", "_year").agg(F.max("_last").alias("last_play"))
    films = library.select("movie_id", F.substring_index("path", "/", -1).alias("_folder"),
                           title_key(F.col("title")).alias("_key"), F.col("year").alias("_year"))
    return (films.join(stored, "_folder", "left").join(latest, "_folder", "left").join(plays, ["_key", "_year"], "left")
            .select("movie_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "converted", "last_play"))
