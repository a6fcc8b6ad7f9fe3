"""Photo catalog: sidecar metadata, de-duplicated imports, search, timeline and albums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import month_start, utc_instant


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """One row per sidecar path: the parsed body with the smallest photoTakenTime.

    Bodies that do not parse as a JSON object are dropped; repeated equal rows
    collapse in the grouped minimum.
    """
    v = F.try_parse_json("body")
    parsed = sidecars.select(
        "sidecar_path",
        F.schema_of_variant(v).startswith("OBJECT").alias("_ok"),
        F.try_variant_get(v, "$.photoTakenTime.timestamp", "string").alias("_ts_text"),
        F.try_variant_get(v, "$.geoData.latitude", "double").alias("geo_lat"),
        F.try_variant_get(v, "$.geoData.longitude", "double").alias("geo_lon"))
    parsed = parsed.filter(F.coalesce("_ok", F.lit(False))).withColumn(
        "_ts", F.col("_ts_text").try_cast("long"))
    best = F.min(F.struct(F.col("_ts").isNull().alias("_no_ts"), "_ts", "geo_lat", "geo_lon")).alias("_b")
    return parsed.groupBy("sidecar_path").agg(best).select(
        "sidecar_path", F.timestamp_seconds(F.col("_b._ts")).alias("sidecar_time"),
        F.col("_b.geo_lat").alias("geo_lat"), F.col("_b.geo_lon").alias("geo_lon"))


def attach_sidecars(assets: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Fill capture time and place from the sidecar at ``path + '.json'`` when the asset lacks them."""
    side = parse_sidecars(sidecars)
    joined = (assets.withColumn("sidecar_path", F.concat(F.col("path"), F.lit(".json")))
              .join(side, "sidecar_path", "left"))
    has_geo = ~((F.col("geo_lat") == 0.0) & (F.col("geo_lon") == 0.0))
    geo_ok = F.coalesce(has_geo, F.lit(True))
    return joined.select(
        "asset_id",
        F.coalesce("taken_at", "sidecar_time").alias("taken_at"),
        F.coalesce(F.col("lat"), F.when(geo_ok, F.col("geo_lat"))).alias("lat"),
        F.coalesce(F.col("lon"), F.when(geo_ok, F.col("geo_lon"))).alias("lon"),
        F.when(F.col("taken_at").isNotNull(), "asset")
        .when(F.col("sidecar_time").isNotNull(), "sidecar").alias("source_time"))


def merge_imports(exports: DataFrame, existing: DataFrame) -> DataFrame:
    """skip_existing, import or skip_duplicate per exported asset, by checksum.

    Among exports sharing a checksum the smallest (account, path, asset_id)
    is imported. Winners come from a grouped minimum (pre-aggregated per
    task), so a file exported by every account is not gathered in one place.
    """
    known = existing.select("checksum").distinct().withColumn("_known", F.lit(True))
    winners = (exports.groupBy("checksum")
               .agg(F.min(F.struct("account", "path", "asset_id")).alias("_w"))
               .select("checksum", F.col("_w.asset_id").alias("_winner")))
    df = exports.join(known, "checksum", "left").join(winners, "checksum", "left")
    action = (F.when(F.col("_known"), "skip_existing")
              .when(F.col("asset_id") == F.col("_winner"), "import").otherwise("skip_duplicate"))
    return df.withColumn("action", action).drop("_known", "_winner")


def import_catalog(assets: DataFrame, sidecars: DataFrame, existing: DataFrame) -> DataFrame:
    """The new catalog rows: imported assets with sidecar-resolved time and place."""
    merged = merge_imports(assets, existing).filter(F.col("action") == "import")
    resolved = attach_sidecars(assets.select("asset_id", "path", "taken_at", "lat", "lon"), sidecars)
    return (merged.select("asset_id", "checksum", "account").join(resolved, "asset_id", "left")
            .select("asset_id", "checksum", "account", "taken_at", "lat", "lon"))


def search_assets(assets: DataFrame, labels: list[str], start_day: str, end_day: str,
                  lat_range: tuple[float, float], lon_range: tuple[float, float]) -> DataFrame:
    """Assets with any of ``labels``, taken within the days (inclusive) and inside the box."""
    matched = F.filter(F.array(*[F.lit(x) for x in labels]), lambda x: F.array_contains(F.col("labels"), x))
    start = utc_instant(start_day)
    end = utc_instant(end_day) + F.expr("INTERVAL 1 DAY")
    cond = ((F.col("taken_at") >= start) & (F.col("taken_at") < end)
            & F.col("lat").between(*lat_range) & F.col("lon").between(*lon_range))
    return (assets.filter(cond).select("asset_id", "taken_at", matched.alias("matched"))
            .filter(F.size("matched") > 0))


def asset_timeline(assets: DataFrame, cell: float = 1.0) -> DataFrame:
    """Asset counts per month ('time') and per map cell ('map'), from one grouped pass."""
    month = month_start("taken_at")
    time_key = F.when(F.col("taken_at").isNotNull(),
                      F.struct(F.lit("time").alias("level"), month.alias("month"),
                               F.lit(None).cast("double").alias("cell_lat"), F.lit(None).cast("double").alias("cell_lon")))
    map_key = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                     F.struct(F.lit("map").alias("level"), F.lit(None).cast("date").alias("month"),
                              (F.floor(F.col("lat") / cell) * cell).cast("double").alias("cell_lat"),
                              (F.floor(F.col("lon") / cell) * cell).cast("double").alias("cell_lon")))
    keys = assets.select(F.explode(F.array_compact(F.array(time_key, map_key))).alias("_k"))
    return keys.groupBy("_k.level", "_k.month", "_k.cell_lat", "_k.cell_lon").agg(
        F.count(F.lit(1)).alias("assets"))


def build_albums(assets: DataFrame) -> DataFrame:
    """Albums per (account, folder) and per label, with size, cover and date span."""
    folder = F.array(F.struct(F.lit("folder").alias("kind"), F.col("account").alias("account"),
                              F.col("folder").alias("name")))
    labels = F.transform(F.array_distinct(F.coalesce(F.col("labels"), F.array())),
                         lambda x: F.struct(F.lit("label").alias("kind"), F.lit(None).cast("string").alias("account"),
                                            x.alias("name")))
    keyed = assets.select("asset_id", "taken_at", F.explode(F.concat(folder, labels)).alias("_a"))
    cover = F.min(F.struct(F.col("taken_at").isNull().alias("_n"), "taken_at", "asset_id")).alias("_c")
    return (keyed.groupBy("_a.kind", "_a.account", "_a.name")
            .agg(F.count(F.lit(1)).alias("assets"), cover,
                 F.min("taken_at").alias("first_taken"), F.max("taken_at").alias("last_taken"))
            .select("kind", "account", "name", "assets", F.col("_c.asset_id").alias("cover"),
                    "first_taken", "last_taken"))
