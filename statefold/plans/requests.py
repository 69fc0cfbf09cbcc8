"""Batch plans over the web front end's requests: parsing, routing, delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold import config, session
from statefold.operators import copies, delivery, fold, messages, requests, sessions
from statefold.plans import state as state_plans
from statefold.sources import tables


def _parsed(spark: SparkSession, base: str, *also: str) -> DataFrame:
    session.prepare(spark)
    return requests.parse_event_requests(tables.read_web_requests(spark, base), *also)


def parse_event_requests(spark: SparkSession, base: str) -> DataFrame:
    """Event POSTs among the web requests, with the user id and event name."""
    return _parsed(spark, base).select("request_seq", "ts", "user_id", "name", "body")


def routed(spark: SparkSession, base: str) -> DataFrame:
    return requests.route(_parsed(spark, base))


def requests_to_topics(spark: SparkSession, base: str) -> DataFrame:
    """The message each event request publishes: topic, key and encoded value."""
    return routed(spark, base).where(F.col("value").isNotNull()).select("seq", "topic", "key", "value")


def unsent_requests(spark: SparkSession, base: str) -> DataFrame:
    """Event requests that yield no message, with the reason."""
    return routed(spark, base).where(F.col("reason").isNotNull()).select(
        F.col("seq").alias("request_seq"), "user_id", "name", "reason"
    )


def validate_typed_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed-route requests checked against the record schema (ids within 32 bits)."""
    return (
        _parsed(spark, base)
        .where(requests.is_typed(F.col("name")))
        .select("request_seq", "user_id", "name", (F.col("user_id") <= requests.INT_MAX).alias("valid"))
    )


def event_code(spark: SparkSession, base: str) -> DataFrame:
    """The numeric code of each event request's name; NULL for names without one."""
    codes = F.create_map(*[x for name, code in config.EVENT_CODES.items() for x in (F.lit(name), F.lit(code))])
    return _parsed(spark, base).select("request_seq", "name", F.try_element_at(codes, F.col("name")).cast("int").alias("code"))


def state_from_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests turned into messages that each land once, folded into the prior state."""
    msgs = routed(spark, base).where(F.col("value").isNotNull())
    resets = msgs.where(F.col("topic") == config.TYPED_TOPIC).select(
        "seq",
        F.col("user_id").cast("int").alias("user_id"),
        requests.group_of(F.col("user_id")).cast("int").alias("group_id"),
        "name",
        F.col("ts").alias("clock"),
    )
    json_msgs = msgs.where(F.col("topic") == config.JSON_TOPIC).select(
        "seq", F.col("ts").alias("clock"), F.col("json_text").alias("_text"), "value", F.lit(config.JSON_TOPIC).alias("topic")
    )
    classified = messages.classify_json(json_msgs)
    updates = classified.where(F.col("reason").isNull()).select(
        "seq",
        "user_id",
        "group_id",
        "name",
        "clock",
        "details",
        "topic",
        F.lit(None).cast("int").alias("partition"),
        F.col("seq").alias("offset"),
        F.col("clock").alias("timestamp"),
        F.col("value").alias("raw"),
    )
    # the path names a message's user, unless the body names another; reading it alone is cheap
    traffic = _parsed(spark, base).where(~requests.is_typed(F.col("name"))).select(F.col("user_id").try_cast("int").alias("user_id"))
    return fold.fold(tables.scan_state(spark, base), resets, updates, traffic=traffic.where("user_id is not null")).state


def _sent(spark: SparkSession, base: str) -> DataFrame:
    return routed(spark, base).where(F.col("value").isNotNull()).select("seq", "topic", "ts", "finished_at")


def _delivery(spark: SparkSession, base: str) -> DataFrame:
    return delivery.delivery_report(
        _sent(spark, base),
        tables.read_json_topic(spark, base),
        tables.read_typed_topic(spark, base),
        config.JSON_TOPIC,
        config.TYPED_TOPIC,
    )


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Each sent message as delivered (first landing's partition and time) or failed."""
    return _delivery(spark, base).select("seq", "topic", "status", "partition", "landed_at")


def resend_records(spark: SparkSession, base: str) -> DataFrame:
    """The routed messages that never landed in their topic; whatever landed is not sent again."""
    landed = [
        topic_rows.where(F.col("seq").isNotNull()).select(F.lit(topic).alias("topic"), "seq")
        for topic, topic_rows in (
            (config.JSON_TOPIC, tables.read_json_topic(spark, base)),
            (config.TYPED_TOPIC, tables.read_typed_topic(spark, base)),
        )
    ]
    sent = routed(spark, base).where(F.col("value").isNotNull())
    return sent.join(landed[0].unionByName(landed[1]), ["topic", "seq"], "left_anti")


def resend_failed_messages(spark: SparkSession, base: str) -> DataFrame:
    """The messages to publish again because the service accepted them but they never landed."""
    return resend_records(spark, base).select("seq", "topic", "key", "value")


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every event request's end: unsent, undelivered, rejected (with the reason) or applied."""
    requested = requests.route(_parsed(spark, base, "status"), "status").select("seq", "topic", "reason", "user_id", "name", "status", F.col("value").isNotNull().alias("_sent"))
    landed = tables.read_both_topics(spark, base).where(F.col("seq").isNotNull()).select("topic", "seq").distinct()
    rejects = state_plans.topic_rejects(spark, base).where(F.col("seq").isNotNull()).select("topic", "seq", F.col("reason").alias("_rejected"))
    ends = landed.join(rejects, ["topic", "seq"], "left").withColumn("_landed", F.lit(True))
    outcome = (
        F.when(~F.col("_sent"), "unsent")
        .when(F.col("_landed").isNull(), "undelivered")
        .when(F.col("_rejected").isNotNull(), "rejected")
        .otherwise("applied")
    )
    return requested.join(ends, ["topic", "seq"], "left").select(
        F.col("seq").alias("request_seq"),
        "user_id",
        "name",
        "status",
        F.when(F.col("_sent"), F.col("topic")).alias("topic"),
        outcome.alias("outcome"),
        F.when(F.col("_sent"), F.col("_rejected")).otherwise(F.col("reason")).alias("reason"),
    )


def user_sessions(spark: SparkSession, base: str, gap_seconds: float = 1800.0) -> DataFrame:
    """Each user's event requests grouped into sessions without a pause longer than the gap."""
    return sessions.sessions(_parsed(spark, base), gap_seconds)


def delivery_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily sent, delivered, failed and redelivered messages per topic."""
    report = _delivery(spark, base)
    delivered = F.col("status") == "delivered"
    return report.groupBy("topic", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sent"),
        F.sum(delivered.cast("long")).alias("delivered"),
        F.sum((~delivered).cast("long")).alias("failed"),
        F.sum((delivered & (F.col("landings") > 1)).cast("long")).alias("redelivered"),
    )


def delivery_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate latency percentiles from request completion to landing, per topic and day."""
    report = _delivery(spark, base).where(F.col("status") == "delivered")
    latency = (F.unix_micros("landed_at") - F.unix_micros("finished_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], 10000)
    return (
        report.groupBy("topic", F.to_date("finished_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("topic", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def dedupe_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """Both topics without redelivered and re-read copies: first landing of each message."""
    session.prepare(spark)
    return copies.first_landings(tables.read_both_topics(spark, base))


def late_messages(spark: SparkSession, base: str, lag_seconds: float = 3600.0) -> DataFrame:
    """Messages that landed more than ``lag_seconds`` after their request finished."""
    msgs = dedupe_topic_messages(spark, base)
    reqs = requests.distinct_requests(tables.read_web_requests(spark, base)).select(
        F.col("request_seq").alias("seq"), "finished_at"
    )
    lag_us = F.unix_micros("timestamp") - F.unix_micros("finished_at")
    limit_us = F.lit(int(round(lag_seconds * 1_000_000)))
    return (
        msgs.join(reqs, "seq")
        .where(lag_us > limit_us)
        .select("topic", "seq", "partition", "offset", (lag_us / F.lit(1_000_000.0)).alias("lag_seconds"))
    )


def out_of_order_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Messages that landed after one with a larger seq in the same topic."""
    return delivery.out_of_order(dedupe_topic_messages(spark, base))


def topic_partition_profile(spark: SparkSession, base: str) -> DataFrame:
    """Volume, copies, junk and key skew per topic partition."""
    session.prepare(spark)
    return delivery.partition_profile(tables.read_both_topics(spark, base))


def next_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition, the offset a caught-up consumer resumes from."""
    session.prepare(spark)
    return (
        tables.read_both_topics(spark, base)
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("next_offset"), F.count_distinct("offset").alias("messages"))
    )


# SQL stating what these queries return (DuckDB, tables registered as views under their names), used by the tests.

PARSE_EVENT_REQUESTS_SQL = """
SELECT request_seq, received_at AS ts,
       CAST(regexp_extract(path, '^/user/([0-9]+)/event/([^/]+)$', 1) AS BIGINT) AS user_id,
       regexp_extract(path, '^/user/([0-9]+)/event/([^/]+)$', 2) AS name,
       body
FROM (SELECT DISTINCT ON (request_seq) * FROM web_requests)
WHERE method = 'POST'
  AND regexp_matches(path, '^/user/([0-9]+)/event/([^/]+)$')
  AND TRY_CAST(regexp_extract(path, '^/user/([0-9]+)/event/([^/]+)$', 1) AS BIGINT) IS NOT NULL
"""

VALIDATE_TYPED_EVENTS_SQL = f"""
SELECT request_seq, user_id, name, user_id <= 2147483647 AS valid
FROM ({PARSE_EVENT_REQUESTS_SQL})
WHERE name IN ('add', 'delete')
"""

EVENT_CODE_SQL = f"""
SELECT request_seq, name,
       CAST(CASE name WHEN 'add' THEN 1 WHEN 'delete' THEN 2 WHEN 'update' THEN 3 END AS INTEGER) AS code
FROM ({PARSE_EVENT_REQUESTS_SQL})
"""

NEXT_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS messages
FROM (SELECT * FROM event_topic UNION ALL SELECT * FROM event_schema_topic)
GROUP BY topic, "partition"
"""

DEDUPE_TOPIC_MESSAGES_SQL = """
WITH landed AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM (SELECT * FROM event_topic UNION ALL SELECT * FROM event_schema_topic)
), firsts AS (
  SELECT * FROM landed WHERE seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, seq ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT seq, key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM firsts
UNION ALL
SELECT seq, key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM landed WHERE seq IS NULL
"""

LATE_MESSAGES_SQL = f"""
SELECT m.topic, m.seq, m."partition", m."offset",
       (epoch_us(m."timestamp") - epoch_us(r.finished_at)) / 1000000.0 AS lag_seconds
FROM ({DEDUPE_TOPIC_MESSAGES_SQL}) m
JOIN (SELECT DISTINCT ON (request_seq) request_seq, finished_at FROM web_requests) r ON m.seq = r.request_seq
WHERE epoch_us(m."timestamp") - epoch_us(r.finished_at) > 3600000000
"""

OUT_OF_ORDER_ARRIVALS_SQL = f"""
SELECT topic, seq, max_seq_before
FROM (
  SELECT topic, seq,
         max(seq) OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seq_before
  FROM ({DEDUPE_TOPIC_MESSAGES_SQL}) WHERE seq IS NOT NULL
)
WHERE max_seq_before > seq
"""

TOPIC_PARTITION_PROFILE_SQL = """
WITH landed AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM (SELECT * FROM event_topic UNION ALL SELECT * FROM event_schema_topic)
), ranked AS (
  SELECT *, CASE WHEN seq IS NOT NULL THEN row_number() OVER (
           PARTITION BY topic, seq ORDER BY "timestamp", "partition", "offset") END AS landing
  FROM landed
), keys AS (
  SELECT topic, "partition", max(n) AS top FROM (
    SELECT topic, "partition", key, count(*) AS n FROM landed WHERE key IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
)
SELECT r.topic, r."partition", count(*) AS messages,
       count(*) FILTER (WHERE landing > 1) AS copies,
       count(*) FILTER (WHERE seq IS NULL) AS no_seq,
       count(DISTINCT key) AS distinct_keys,
       coalesce(max(k.top), 0) / count(*) AS top_key_share
FROM ranked r LEFT JOIN keys k ON r.topic = k.topic AND r."partition" = k."partition"
GROUP BY r.topic, r."partition"
"""
