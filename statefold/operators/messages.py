"""Decode and validate landed topic messages.

Each counted message is classified by the first failing check, in this order:

- ``bad_avro`` (typed topic): value NULL or shorter than 5 bytes, first byte not 0,
  schema id not registered for the typed topic's subject, or the rest not exactly one
  record of string ``eventName``, int ``groupId``, int ``userId``;
- ``bad_json`` (JSON topic): value NULL, not UTF-8, not JSON, not an object, or an
  object anywhere in it with a repeated key;
- ``bad_seq``: no ``seq``, so the message cannot be ordered;
- ``bad_id``: ``userId`` or ``groupId`` missing or not convertible to a 32-bit int;
- ``bad_name``: ``eventName`` missing or not a string;
- ``bad_details``: ``details`` missing, null or not an object.

``unknown_user`` depends on the state and is decided by the fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold import config
from statefold.functions import avro, json_fields, timefmt
from statefold.operators import barrier, copies


@dataclass
class Messages:
    """Decoded messages of both topics, split into what applies and what is rejected.

    ``resets``: seq, user_id, group_id, name, clock (typed topic).
    ``updates``: seq, user_id, group_id, name, clock, details (JSON topic), with the
    landing columns (topic, partition, offset, timestamp, raw) kept for quarantine.
    ``rejects``: topic, partition, offset, seq, reason, raw, timestamp.
    """

    resets: DataFrame
    updates: DataFrame
    rejects: DataFrame


def registered_ids(registry: DataFrame, subject: str = config.TYPED_SUBJECT) -> DataFrame:
    """Schema ids registered under a subject."""
    return registry.where(F.col("subject") == subject).select(F.col("schema_id").cast("bigint").alias("_registered_id")).distinct()


def decode_typed(topic_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Typed-topic rows with decoded fields and ``reason`` (NULL when the message applies)."""
    decoded = avro.decode_frames(topic_rows)
    joined = decoded.join(registered_ids(registry), F.col("schema_id") == F.col("_registered_id"), "left")
    reason = (
        F.when(~F.col("avro_framed") | F.col("_registered_id").isNull(), F.lit("bad_avro"))
        .when(F.col("seq").isNull(), F.lit("bad_seq"))
    )
    return joined.withColumn("reason", reason).drop("_registered_id")


def classify_json(df: DataFrame, text_col: str = "_text") -> DataFrame:
    """Add parsed fields and ``reason`` to rows carrying event JSON in ``text_col``."""
    text = F.col(text_col)
    parsed = barrier.materialize(df, _array=json_fields.in_array(text))
    parsed = barrier.materialize(parsed, _obj=json_fields.object_or_null(json_fields.only_value(F.col("_array"), text))).drop("_array")
    obj = F.col("_obj")
    parsed = (
        parsed.withColumn("user_id", json_fields.coerce_int(obj, "userId"))
        .withColumn("group_id", json_fields.coerce_int(obj, "groupId"))
        .withColumn("name", json_fields.string_member(obj, "eventName"))
        .withColumn("_details_ok", json_fields.is_object_member(obj, "details"))
    )
    reason = (
        F.when(obj.isNull(), F.lit("bad_json"))
        .when(F.col("seq").isNull(), F.lit("bad_seq"))
        .when(F.col("user_id").isNull() | F.col("group_id").isNull(), F.lit("bad_id"))
        .when(F.col("name").isNull(), F.lit("bad_name"))
        .when(~F.col("_details_ok"), F.lit("bad_details"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("details", F.when(F.col("reason").isNull(), json_fields.details_map(text)))
        .drop("_obj", "_details_ok")
    )


def decode_json(topic_rows: DataFrame) -> DataFrame:
    """JSON-topic rows with parsed fields and ``reason`` (NULL when the message applies)."""
    return classify_json(topic_rows.withColumn("_text", json_fields.utf8_text(F.col("value")))).drop("_text")


def _reject_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "seq", "reason", F.col("value").alias("raw"), "timestamp"
    )


def from_topics(json_topic: DataFrame, typed_topic: DataFrame, registry: DataFrame) -> Messages:
    """Count, decode and validate both landed topics."""
    typed = decode_typed(copies.first_landings(typed_topic), registry)
    jsonm = decode_json(copies.first_landings(json_topic))
    resets = typed.where(F.col("reason").isNull()).select(
        "seq", "user_id", "group_id", F.col("event_name").alias("name"), F.col("timestamp").alias("clock")
    )
    updates = jsonm.where(F.col("reason").isNull()).select(
        "seq",
        "user_id",
        "group_id",
        "name",
        F.col("timestamp").alias("clock"),
        "details",
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").alias("raw"),
    )
    rejects = _reject_rows(typed).unionByName(_reject_rows(jsonm))
    return Messages(resets=resets, updates=updates, rejects=rejects)


def typed_rows(typed_topic: DataFrame, registry: DataFrame) -> DataFrame:
    """Counted typed-topic messages that are framed records with a registered id."""
    typed = decode_typed(copies.first_landings(typed_topic), registry)
    return typed.where(F.col("reason").isNull() | (F.col("reason") == "bad_seq"))


def creation_rows(resets: DataFrame) -> DataFrame:
    """Fresh state rows of resets: ``created_at`` detail, time truncated to ms, with seq."""
    return resets.select(
        "user_id",
        "group_id",
        timefmt.initial_details(F.col("clock")).alias("details"),
        timefmt.to_millis(F.col("clock")).alias("event_timestamp"),
        "name",
        "seq",
    )


def enrichment_rows(updates: DataFrame) -> DataFrame:
    """State-shaped rows of updates carrying their own details, with seq."""
    return updates.select(
        "user_id",
        "group_id",
        "details",
        timefmt.to_millis(F.col("clock")).alias("event_timestamp"),
        "name",
        "seq",
    )
