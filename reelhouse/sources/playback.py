"""Webhook deliveries of the media server, parsed with a fixed schema.

A delivery row is ``(event_id, received_at, ingested_at, payload)`` where the
payload is the raw JSON body. All fields are read as variants: an event needs
text in the three that identify it, and any other field of the wrong type is
null without costing the event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The payload is read inside an object of our own: text after it, or a second
# object, then breaks the JSON or hides the closing mark.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("p", T.StructType([T.StructField(name, T.VariantType()) for name in (
        "Event", "User", "UserId", "ItemId", "Item", "PlaybackInfo", "Session")])),
    T.StructField("~end", T.IntegerType()),
    # Set when the body is not well-formed JSON; partial results of a truncated
    # body must never pass as a valid event.
    T.StructField("_corrupt", T.StringType()),
])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

DELIVERY_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Flat play-event columns, in output order.
EVENT_COLUMNS = [
    "event_id", "received_at", "first_ingested_at", "user_id", "user_name", "item_id", "event",
    "item_name", "item_type", "production_year", "run_time_ticks", "position_ticks",
    "play_method", "client", "device_name", "remote_ip",
]


def _text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _field(block: str, name: str) -> Column:
    return F.try_variant_get(F.col(f"_j.p.{block}"), f"$.{name}", "string")


def _whole(block: str, name: str, kind: str) -> Column:
    """A whole number; text and fractions are null."""
    v = F.try_variant_get(F.col(f"_j.p.{block}"), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", kind))


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery with the flat typed fields and ``reason`` (null when valid)."""
    j = F.from_json(F.concat(F.lit('{"p":'), "payload", F.lit(',"~end":1}')), PAYLOAD_SCHEMA, JSON_OPTIONS)
    # The parse is produced by a generator (a one-element explode): filters on
    # its fields cannot be pushed below it, so the optimizer never copies the
    # parse into a predicate and each payload is parsed exactly once.
    parsed = deliveries.select("event_id", "received_at", "ingested_at", "payload",
                               F.explode(F.array(j)).alias("_j"))
    flat = parsed.select(
        "event_id", "received_at", "ingested_at", "payload",
        _text(F.col("_j.p.UserId")).alias("user_id"),
        _field("User", "Name").alias("user_name"),
        _text(F.col("_j.p.ItemId")).alias("item_id"),
        _text(F.col("_j.p.Event")).alias("event"),
        _field("Item", "Name").alias("item_name"),
        _field("Item", "Type").alias("item_type"),
        _whole("Item", "ProductionYear", "int").alias("production_year"),
        _whole("Item", "RunTimeTicks", "bigint").alias("run_time_ticks"),
        _whole("PlaybackInfo", "PositionTicks", "bigint").alias("position_ticks"),
        _field("PlaybackInfo", "PlayMethod").alias("play_method"),
        _field("Session", "Client").alias("client"),
        _field("Session", "DeviceName").alias("device_name"),
        _field("Session", "RemoteEndPoint").alias("remote_ip"),
        (F.col("_j._corrupt").isNotNull() | F.col("_j.`~end`").isNull()).alias("_corrupt"),
    )
    valid = (~F.col("_corrupt") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
             & F.col("event").isNotNull())
    # The second parse only runs for the rare invalid rows (CASE evaluates lazily).
    is_object = ~F.col("_corrupt") & F.coalesce(
        F.schema_of_variant(F.try_parse_json("payload")).startswith("OBJECT"), F.lit(False))
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(F.col("payload").isNull(), "null_payload")
              .when(is_object, "missing_field")
              .otherwise("not_json"))
    return flat.withColumn("reason", reason).drop("_corrupt")


def dedupe_events(parsed_valid: DataFrame) -> DataFrame:
    """One row per event_id; a redelivered copy adds nothing.

    Copies may differ: the valid copy ingested first is kept, then the one received
    first, then the smallest payload, so reruns give the same rows.
    The grouping pre-aggregates before the shuffle.
    """
    fields = [c for c in EVENT_COLUMNS if c not in ("event_id", "first_ingested_at", "received_at")]
    keep = F.min(F.struct("ingested_at", "received_at", "payload", *fields)).alias("_k")
    grouped = parsed_valid.groupBy("event_id").agg(keep)
    return grouped.select(
        "event_id",
        F.col("_k.received_at").alias("received_at"),
        F.col("_k.ingested_at").alias("first_ingested_at"),
        *[F.col(f"_k.{c}").alias(c) for c in fields],
    ).select(*EVENT_COLUMNS)


def ingest_playback(deliveries: DataFrame) -> DataFrame:
    """Valid, distinct, flat play events: one row per webhook event."""
    parsed = parse_deliveries(deliveries)
    return dedupe_events(parsed.filter(F.col("reason").isNull()))


def playback_quarantine(deliveries: DataFrame) -> DataFrame:
    """Every delivery row that cannot be used, with the reason it was set aside."""
    parsed = parse_deliveries(deliveries)
    return parsed.filter(F.col("reason").isNotNull()).select("event_id", "ingested_at", "reason", "payload")
