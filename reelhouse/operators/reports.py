"""Reports over plays and decisions: daily counts, histograms, savings, patterns, top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import local_date, month_start, utc_instant, week_start


def local_day(ts: Column, tz: str = "UTC") -> Column:
    return local_date(ts, tz)


def daily_decisions(decisions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Triggered and rejected decisions per calendar day, with the trigger rate."""
    return (decisions.groupBy(local_day(F.col("received_at"), tz).alias("day"))
            .agg(F.count_if(F.col("download")).alias("triggered"),
                 F.count_if(~F.col("download")).alias("rejected"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("trigger_rate", F.col("triggered").cast("double") / F.col("total"))
            .select("day", "triggered", "rejected", "total", "trigger_rate"))


def watch_count_histogram(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("watch_count").agg(F.count(F.lit(1)).alias("decisions"))


def reason_breakdown(decisions: DataFrame) -> DataFrame:
    """Triggered decisions per full reason text ('Rewatched 2 times' and '... 3 times' differ)."""
    return decisions.filter("download").groupBy("reason").agg(F.count(F.lit(1)).alias("decisions"))


def storage_savings(decisions: DataFrame, titles: DataFrame) -> DataFrame:
    """Bytes kept by the decisions against keeping every watched title once."""
    per_title = (decisions.groupBy("item_id").agg(F.max(F.col("download").cast("int")).alias("_kept"))
                 .join(titles.select("item_id", "size_bytes"), "item_id")
                 .filter(F.col("size_bytes").isNotNull()))
    totals = per_title.agg(
        F.count(F.lit(1)).alias("titles_watched"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("titles_kept"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes_all"),
        F.coalesce(F.sum(F.when(F.col("_kept") == 1, F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes_kept"))
    saved = F.col("bytes_all") - F.col("bytes_kept")
    return totals.select(
        "titles_watched", "titles_kept", "bytes_all", "bytes_kept", saved.alias("saved_bytes"),
        F.when(F.col("bytes_all") != 0, saved.cast("double") * 100.0 / F.col("bytes_all")).alias("saved_pct"))


def user_watch_patterns(plays: DataFrame, tz: str = "UTC") -> DataFrame:
    """Plays, distinct titles and hours per user, and per user with weekday, client or method.

    One grouping-sets aggregate: a single shuffle feeds all four levels.
    """
    df = plays.select("user_id", "item_id", "client", "play_method", "position_ticks",
                      ((F.dayofweek(local_date("received_at", tz)) + 5) % 7 + 1).alias("weekday"))
    sets = [[F.col("user_id")], [F.col("user_id"), F.col("weekday")], [F.col("user_id"), F.col("client")],
            [F.col("user_id"), F.col("play_method")]]
    agg = df.groupingSets(sets, "user_id", "weekday", "client", "play_method").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("item_id").alias("titles"),
        (F.sum(F.col("position_ticks").cast("double")) / 36e9).alias("hours"),
        F.grouping("weekday").alias("_gw"), F.grouping("client").alias("_gc"), F.grouping("play_method").alias("_gm"))
    level = (F.when(F.col("_gw") == 0, "weekday").when(F.col("_gc") == 0, "client")
             .when(F.col("_gm") == 0, "method").otherwise("user"))
    return agg.select(level.alias("level"), "user_id", "weekday", "client", "play_method", "plays", "titles", "hours")


def weekly_download_summary(triggers: DataFrame, titles: DataFrame) -> DataFrame:
    """Downloads, bytes and cumulative bytes per Monday-started week.

    The running total is taken over the weekly rows, one per week, which is
    small however large the input.
    """
    weekly = (triggers.join(titles.select("item_id", "size_bytes"), "item_id", "left")
              .groupBy(week_start("received_at").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("downloads"),
                   F.coalesce(F.sum(F.coalesce("size_bytes", F.lit(0))), F.lit(0)).cast("long").alias("bytes")))
    w = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("cumulative_bytes", F.sum("bytes").over(w).cast("long"))


def top_rewatched(completed: DataFrame, titles: DataFrame, k: int = 20) -> DataFrame:
    """Titles with the most repeat completed plays (plays per user minus one, summed)."""
    per_pair = completed.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_title = (per_pair.groupBy("item_id")
                 .agg(F.sum(F.col("_n") - 1).alias("repeats"), F.count(F.lit(1)).alias("viewers"))
                 .filter(F.col("repeats") > 0))
    top = ranked(per_title, [F.col("repeats").desc(), F.col("item_id").asc()], k)
    return (top.join(titles.select("item_id", "name"), "item_id", "left")
            .select("rank", "item_id", "name", F.col("repeats").cast("long"), F.col("viewers").cast("long")))


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` becomes a top-k in each task and a merge of n rows
    per task; the numbering then runs on those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def approx_title_reach(completed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct viewers per title and UTC month (HyperLogLog++ sketches).

    Sketches merge in the partial aggregate, so the shuffle carries a
    fixed-size register set per (title, month) and task, not user ids. At
    rsd 0.02 a sketch has 4,096 registers (about 3 KB): a standard error near
    1.6%, so about 95% of estimates fall within 3.2% of the exact count.
    """
    return (completed.groupBy("item_id", month_start("received_at").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("viewers")))


def delivery_latency(events: DataFrame, target_s: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """How fast play events land, per UTC day of the event: the part of the decision delay
    spent before the event reaches the table.

    ``events`` are distinct valid events with ``received_at`` and ``first_ingested_at``.
    Percentiles come from bounded sketches (``percentile_approx`` with ``accuracy``), so a
    busy day is summarized without gathering its delays in one place.
    """
    delay = ((F.unix_micros("first_ingested_at") - F.unix_micros("received_at")) / 1e6).alias("_delay")
    rows = events.select(local_date("received_at").alias("day"), delay)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.round(100.0 * F.count_if(F.col("_delay") <= target_s) / F.count(F.lit(1)), 2).alias("within_target_pct"),
        F.percentile_approx("_delay", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("_delay", 0.95, accuracy).alias("p95_s"),
        F.max("_delay").alias("max_s"))


def tune_watch_thresholds(counted: DataFrame, as_of: str, thresholds: tuple[int, ...] = (1, 2, 3, 4, 5), days: int = 90,
                          min_share: float = 0.5) -> DataFrame:
    """How each user's downloads would have paid off, had the given number of watches triggered them.

    ``counted`` has completed plays with their ``watch_count``. A title is downloaded at
    the first play that reaches the threshold, and pays off if the user completes it
    again within ``days``. Downloads too recent to tell are left out. ``chosen`` marks the
    lowest threshold at which at least ``min_share`` of a user's downloads paid off.
    """
    span, t = days * 24 * 3600 * 1_000_000, F.unix_micros("received_at")
    latest = F.unix_micros(utc_instant(as_of)) - span
    pair = ["user_id", "item_id"]
    first = counted.groupBy(*pair).agg(*[F.min(F.when(F.col("watch_count") >= k, t)).alias(f"_d{k}") for k in thresholds])
    again = [F.max((t > F.col(f"_d{k}")) & (t <= F.col(f"_d{k}") + span)).alias(f"_a{k}") for k in thresholds]
    known = counted.select(*pair, "received_at").join(first, pair).groupBy(*pair).agg(*[F.first(f"_d{k}").alias(f"_d{k}") for k in thresholds], *again)
    totals = known.groupBy("user_id").agg(*[c for k in thresholds for c in (
        F.count_if(F.col(f"_d{k}") <= latest).alias(f"_n{k}"), F.count_if((F.col(f"_d{k}") <= latest) & F.col(f"_a{k}")).alias(f"_w{k}"))])
    good = F.coalesce(*[F.when((F.col(f"_n{k}") > 0) & (F.col(f"_w{k}") >= min_share * F.col(f"_n{k}")), k) for k in thresholds], F.lit(0))
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("threshold"), F.col(f"_n{k}").alias("downloads"), F.col(f"_w{k}").alias("watched_again"),
                                        (good == k).alias("chosen")) for k in thresholds]))
    return totals.filter(F.col(f"_n{thresholds[0]}") > 0).select("user_id", rows.alias("_r")).select("user_id", "_r.*")
