"""Producer side: web requests to topic messages.

A request is an event request when its method is exactly ``POST`` and its whole path is
``/user/<digits>/event/<name>``. ``add`` and ``delete`` become framed Avro records on
the typed topic; every other name becomes JSON on the JSON topic: the envelope
``{userId, eventName, groupId}`` overlaid by the body's top-level members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold import config
from statefold.functions import avro, json_fields
from statefold.operators import barrier
from statefold.operators.offsets import with_offsets

EVENT_PATH = r"^/user/([0-9]+)/event/([^/]+)$"
INT_MAX = 2**31 - 1


def distinct_requests(web_requests: DataFrame) -> DataFrame:
    """Rows equal in ``request_seq`` are copies; keep one."""
    return web_requests.dropDuplicates(["request_seq"])


def parse_event_requests(web_requests: DataFrame, *also: str) -> DataFrame:
    """``request_seq, ts, user_id, name, body`` of every event POST, and the columns ``also``."""
    reqs = distinct_requests(web_requests.where((F.col("method") == "POST") & F.col("path").rlike(EVENT_PATH)))
    return (
        reqs.select(
            "request_seq",
            F.col("received_at").alias("ts"),
            F.regexp_extract("path", EVENT_PATH, 1).try_cast("bigint").alias("user_id"),
            F.regexp_extract("path", EVENT_PATH, 2).alias("name"),
            "body",
            "finished_at",
            *also,
        )
        .where(F.col("user_id").isNotNull())
    )


def is_typed(name: Column) -> Column:
    return name.isin(*config.TYPED_EVENT_NAMES)


def group_of(user_id: Column) -> Column:
    """The group a producer assigns: the user id modulo the group count."""
    return F.pmod(user_id, F.lit(config.GROUP_COUNT))


def _envelope(keys: Column) -> Column:
    """The envelope members the body does not set, as compact JSON text."""
    return F.to_json(
        F.struct(
            F.when(~F.array_contains(keys, "userId"), F.col("user_id")).alias("userId"),
            F.when(~F.array_contains(keys, "eventName"), F.col("name")).alias("eventName"),
            F.when(~F.array_contains(keys, "groupId"), group_of(F.col("user_id"))).alias("groupId"),
        )
    )


def _overlay_text(envelope: Column, body: Column) -> Column:
    """JSON text of the envelope overlaid by a body object: the body's members win."""
    inner = F.regexp_extract(body, r"(?s)^[ \t\n\r]*\{(.*)\}[ \t\n\r]*$", 1)
    inner_empty = F.regexp_replace(inner, r"[ \t\n\r]", "") == ""
    head = F.expr("substr(_envelope, 1, length(_envelope) - 1)")
    return (
        F.when(envelope == "{}", body)
        .when(inner_empty, envelope)
        .otherwise(F.concat(head, F.lit(","), inner, F.lit("}")))
    )


def route(parsed_requests: DataFrame, *also: str) -> DataFrame:
    """Every event request with its ``topic``, ``key``, ``value`` and ``reason``, and the columns ``also``.

    ``value`` is NULL and ``reason`` says why when the request yields no message:
    ``id_too_large`` (typed name, id beyond 32 bits), ``no_body``, ``bad_json`` (body
    not JSON or holding a repeated key) or ``not_object``.
    """
    typed = is_typed(F.col("name"))
    staged = barrier.materialize(parsed_requests, _array=F.when(~typed, json_fields.in_array(F.col("body"))))
    staged = barrier.materialize(staged, _parsed=json_fields.only_value(F.col("_array"), F.col("body"))).drop("_array")
    is_object = F.call_function("schema_of_variant", F.col("_parsed")).startswith("OBJECT<")
    reason = (
        F.when(typed & (F.col("user_id") > INT_MAX), F.lit("id_too_large"))
        .when(typed, F.lit(None).cast("string"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("_parsed").isNull(), F.lit("bad_json"))
        .when(~is_object, F.lit("not_object"))
    )
    staged = staged.withColumn("reason", reason).withColumn(
        "_body_keys",
        F.when(~typed & F.col("reason").isNull(), F.json_object_keys("body")),
    )
    staged = staged.withColumn("_envelope", _envelope(F.col("_body_keys")))
    text = _overlay_text(F.col("_envelope"), F.col("body"))
    value = (
        F.when(F.col("reason").isNotNull(), F.lit(None).cast("binary"))
        .when(typed, avro.encode_frame(F.col("name"), group_of(F.col("user_id")), F.col("user_id"), config.PRODUCER_SCHEMA_ID))
        .otherwise(F.encode(text, "UTF-8"))
    )
    return staged.select(
        F.col("request_seq").alias("seq"),
        F.when(typed, F.lit(config.TYPED_TOPIC)).otherwise(F.lit(config.JSON_TOPIC)).alias("topic"),
        F.when(typed | F.col("reason").isNotNull(), F.lit(None).cast("binary"))
        .otherwise(F.encode(F.col("user_id").cast("string"), "UTF-8"))
        .alias("key"),
        value.alias("value"),
        "reason",
        "user_id",
        "name",
        "ts",
        "finished_at",
        *also,
        F.when(~typed & F.col("reason").isNull(), text).alias("json_text"),
    )


def to_topic_records(messages: DataFrame, partitions: int = 6, last: DataFrame | None = None) -> DataFrame:
    """Broker-shaped records of routed messages.

    Keyed messages go to the partition given by the CRC-32 of their key, so a user's messages share
    one; unkeyed ones spread by seq. The timestamp is the request time. Offsets follow those of ``last``,
    see ``with_offsets``.
    """
    place = F.coalesce(F.crc32("key"), F.col("seq"))
    records = messages.where(F.col("value").isNotNull()).select(
        "seq",
        "key",
        "value",
        "topic",
        F.pmod(place, F.lit(partitions)).cast("int").alias("partition"),
        F.col("ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    return with_offsets(records, last)
