"""Batch plans over the landed topics: readers, row builders, single-batch enrichment,
and monitoring of what the fold applied and rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from statefold import config, session
from statefold.functions import json_fields
from statefold.operators import copies, fold, messages
from statefold.plans import state as state_plans
from statefold.sources import tables

STATE_COLUMNS = config.STATE_COLUMNS


def source_json_topic(spark: SparkSession, base: str) -> DataFrame:
    """Each landed JSON-topic record's key and value as UTF-8 text (NULL if not UTF-8)."""
    session.prepare(spark)
    rows = copies.distinct_landed(tables.read_json_topic(spark, base))
    return rows.select(
        "partition",
        "offset",
        "seq",
        "timestamp",
        json_fields.utf8_text(F.col("key")).alias("key_text"),
        json_fields.utf8_text(F.col("value")).alias("value_text"),
    )


def _typed(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return messages.typed_rows(tables.read_typed_topic(spark, base), tables.read_registry(spark, base))


def source_typed_topic(spark: SparkSession, base: str) -> DataFrame:
    """Counted Avro messages decoded by their registered schema id."""
    return _typed(spark, base).select(
        "topic",
        "partition",
        "offset",
        "seq",
        "timestamp",
        F.col("schema_id").cast("int").alias("schema_id"),
        "event_name",
        "group_id",
        "user_id",
    )


CONFIGURED_COLUMNS = ["topic", "partition", "offset", "seq", "value", "event_name", "group_id", "user_id"]


def _catalog_entry(spark: SparkSession, base: str, topic: str) -> Row:
    """The catalog's settings of a topic, which are configuration and so looked up on the driver."""
    found = tables.read_catalog(spark, base).where(F.col("topic") == topic).limit(2).collect()
    if len(found) != 1:
        raise ValueError(f"topic {topic!r} is not in the topic catalog")
    if found[0]["type"] not in ("simple", "avro"):
        raise ValueError(f"topic {topic!r} has unsupported type {found[0]['type']!r}")
    return found[0]


def topic_type(spark: SparkSession, base: str, topic: str) -> str:
    """``simple`` or ``avro``, as the catalog says; other types and unknown topics fail."""
    return _catalog_entry(spark, base, topic)["type"]


def source_configured_topic(spark: SparkSession, base: str, topic: str = config.TYPED_TOPIC) -> DataFrame:
    """Read a topic as the catalog says: ``simple`` raw, ``avro`` decoded; other types fail."""
    session.prepare(spark)
    entry = _catalog_entry(spark, base, topic)
    empty = spark.createDataFrame(
        [], "topic string, partition int, offset bigint, seq bigint, value binary, event_name string, group_id int, user_id int"
    )
    table = tables.topic_table_name(topic)
    if table is None or entry["auto_offset_reset"] not in (None, "earliest"):
        return empty
    if entry["type"] == "simple":
        rows = copies.distinct_landed(tables.read_table(spark, base, table))
        return rows.select(
            "topic",
            "partition",
            "offset",
            "seq",
            "value",
            F.lit(None).cast("string").alias("event_name"),
            F.lit(None).cast("int").alias("group_id"),
            F.lit(None).cast("int").alias("user_id"),
        )
    decoded = messages.typed_rows(tables.read_table(spark, base, table), tables.read_registry(spark, base))
    return decoded.select(*CONFIGURED_COLUMNS)


def creation_rows(spark: SparkSession, base: str) -> DataFrame:
    """A fresh state row per decoded Avro message with a seq."""
    typed = _typed(spark, base).where(F.col("seq").isNotNull())
    return messages.creation_rows(
        typed.select("seq", "user_id", "group_id", F.col("event_name").alias("name"), F.col("timestamp").alias("clock"))
    )


def _json_updates(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    decoded = messages.decode_json(copies.first_landings(tables.read_json_topic(spark, base)))
    return decoded.where(F.col("reason").isNull()).select(
        "seq", "user_id", "group_id", "name", F.col("timestamp").alias("clock"), "details"
    )


def enrichment_rows(spark: SparkSession, base: str) -> DataFrame:
    """A state-shaped row per valid JSON message, carrying its own details."""
    return messages.enrichment_rows(_json_updates(spark, base))


def conform_to_state(spark: SparkSession, base: str) -> DataFrame:
    """Creation and enrichment rows together in the state table's layout."""
    rows = creation_rows(spark, base).unionByName(enrichment_rows(spark, base))
    return tables.conform_state(rows)


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The last creation row (largest seq) per state key."""
    rows = creation_rows(spark, base)
    latest = rows.groupBy("user_id", "group_id").agg(F.max_by(F.struct(*rows.columns), "seq").alias("_r"))
    return latest.select("_r.*")


def distinct_batch_users(spark: SparkSession, base: str) -> DataFrame:
    """The distinct users a batch of JSON updates touches."""
    return enrichment_rows(spark, base).select("user_id").distinct()


def state_for_batch(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows of the batch's users (a merged semi-join, so the id list stays on executors)."""
    state = tables.scan_state(spark, base)
    return state.join(distinct_batch_users(spark, base).hint("merge"), "user_id", "left_semi").select(*STATE_COLUMNS)


def _joined(spark: SparkSession, base: str) -> DataFrame:
    events = enrichment_rows(spark, base)
    stored = state_for_batch(spark, base).select(
        "user_id",
        F.col("group_id").alias("stored_group_id"),
        F.col("details").alias("stored_details"),
        F.col("name").alias("stored_name"),
    )
    return events.join(stored.hint("merge"), "user_id", "left")


def join_events_to_state(spark: SparkSession, base: str) -> DataFrame:
    """Each JSON update left-joined to every stored row of its user."""
    return _joined(spark, base).select(
        "seq",
        "user_id",
        F.col("group_id").alias("event_group_id"),
        F.col("details").alias("event_details"),
        "stored_group_id",
        "stored_details",
        "stored_name",
    )


def project_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Single-batch enrichment: each joined row merged with its stored row only."""
    j = _joined(spark, base)
    merged = F.when(
        F.col("details").isNotNull() & F.col("stored_details").isNotNull(),
        fold.merge_details(F.col("stored_details"), F.col("details"), "stored"),
    )
    return j.select(
        "user_id",
        F.col("stored_group_id").alias("group_id"),
        merged.alias("details"),
        "event_timestamp",
        "name",
        "seq",
    )


def sink_upsert_state(spark: SparkSession, base: str) -> DataFrame:
    """The state after upserting the single-batch enrichment output by key."""
    batch = project_enriched(spark, base).where(F.col("group_id").isNotNull())
    latest = batch.groupBy("user_id", "group_id").agg(F.max_by(F.struct(*STATE_COLUMNS), "seq").alias("_r")).select("_r.*")
    return upsert(tables.scan_state(spark, base), latest)


def upsert(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows replace stored rows of the same key whole; other stored rows stay."""
    kept = stored.join(rows.select("user_id", "group_id"), ["user_id", "group_id"], "left_anti")
    return tables.conform_state(kept.select(*STATE_COLUMNS).unionByName(rows.select(*STATE_COLUMNS)))


def scan_state(spark: SparkSession, base: str) -> DataFrame:
    """The stored state table as is."""
    session.prepare(spark)
    return tables.scan_state(spark, base)


def cluster_state(spark: SparkSession, base: str) -> DataFrame:
    """The state table with a user's rows together, in (user_id, group_id) order."""
    return scan_state(spark, base).orderBy("user_id", "group_id")


def state_table_audit(spark: SparkSession, base: str) -> DataFrame:
    """One row per (state row, failed invariant)."""
    st = scan_state(spark, base)
    created = F.try_element_at("details", F.lit("created_at"))
    checks = [
        ("group_not_parity", F.col("group_id") != F.pmod("user_id", F.lit(config.GROUP_COUNT))),
        ("null_details", F.col("details").isNull()),
        ("no_created_at", ~F.map_contains_key("details", F.lit("created_at"))),
        ("bad_created_at", ~created.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\z")),
        ("null_name", F.col("name").isNull()),
        ("null_event_timestamp", F.col("event_timestamp").isNull()),
        ("sub_millisecond", F.pmod(F.unix_micros("event_timestamp"), F.lit(1000)) != 0),
    ]
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda c: c.isNotNull(),
    )
    return st.select("user_id", "group_id", F.explode(failed).alias("check"))


def state_changes_since_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per key: created, changed or unchanged since the prior snapshot, with key counts."""
    prior = tables.scan_state(spark, base).alias("o")
    current = state_plans.current_user_state(spark, base).alias("n")
    j = current.join(prior, ["user_id", "group_id"], "left")
    old_d, new_d = F.col("o.details"), F.col("n.details")

    def entries(m):
        return F.array_sort(F.map_entries(m))

    same_details = (old_d.isNull() & new_d.isNull()) | F.coalesce(entries(old_d) == entries(new_d), F.lit(False))
    same = (
        same_details
        & F.col("o.name").eqNullSafe(F.col("n.name"))
        & F.col("o.event_timestamp").eqNullSafe(F.col("n.event_timestamp"))
    )
    created = F.col("o.user_id").isNull()
    change = F.when(created, F.lit("created")).when(same, F.lit("unchanged")).otherwise(F.lit("changed"))
    old_or_empty = F.coalesce(old_d, F.create_map().cast("map<string,string>"))
    new_keys = F.coalesce(F.map_keys(new_d), F.array().cast("array<string>"))
    added = F.size(F.filter(new_keys, lambda k: ~F.map_contains_key(old_or_empty, k)))
    changed = F.size(
        F.filter(new_keys, lambda k: F.map_contains_key(old_or_empty, k) & (F.element_at(old_or_empty, k) != F.element_at(new_d, k)))
    )
    is_changed = change == "changed"
    return j.select(
        "user_id",
        "group_id",
        change.alias("change"),
        F.when(is_changed, added).otherwise(F.lit(0)).cast("int").alias("added_keys"),
        F.when(is_changed, changed).otherwise(F.lit(0)).cast("int").alias("changed_keys"),
    )


def _applied_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every applied message: ``seq, topic, user_id, timestamp``."""
    msgs, result = state_plans.fold_topics(spark, base)
    resets = msgs.resets.select("seq", F.lit(config.TYPED_TOPIC).alias("topic"), "user_id", F.col("clock").alias("timestamp"))
    updates = result.known.select("seq", F.lit(config.JSON_TOPIC).alias("topic"), "user_id", F.col("clock").alias("timestamp"))
    return resets.unionByName(updates)


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users per day whose messages were applied, overall and per route."""
    per_user = _applied_messages(spark, base).groupBy(F.to_date("timestamp").alias("day"), "user_id").agg(
        F.bool_or(F.col("topic") == config.TYPED_TOPIC).alias("_reset"), F.bool_or(F.col("topic") == config.JSON_TOPIC).alias("_update")
    )
    return per_user.groupBy("day").agg(
        F.count("user_id").alias("users"), F.count_if("_reset").alias("reset_users"), F.count_if("_update").alias("update_users")
    )


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Daily active users from HyperLogLog++ sketches (1% standard error)."""
    applied = _applied_messages(spark, base)
    rsd = 0.01
    return applied.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct(F.when(F.col("topic") == config.TYPED_TOPIC, F.col("user_id")), rsd).alias("reset_users"),
        F.approx_count_distinct(F.when(F.col("topic") == config.JSON_TOPIC, F.col("user_id")), rsd).alias("update_users"),
    )


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per cohort of users first active in a week, how many are active in each later week."""
    active = _applied_messages(spark, base).select("user_id", F.to_date(F.date_trunc("week", "timestamp")).alias("_week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("_week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = cohorts.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("users") / size)


def top_event_users(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most applied messages and their share of all of them."""
    per_user = _applied_messages(spark, base).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    total = per_user.select(F.sum("messages")).scalar()
    top = per_user.orderBy(F.col("messages").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.select(
        "user_id",
        "messages",
        # A window over the k rows already selected, not over the users.
        F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("user_id").asc())).alias("rank"),
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def detail_key_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per details key in the current state: rows holding it and its distinct values."""
    st = state_plans.current_user_state(spark, base)
    entries = st.select(F.explode("details").alias("detail_key", "value"))
    return entries.groupBy("detail_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("value").alias("distinct_values"),
    )


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily quarantined messages per topic and reason."""
    msgs, result = state_plans.fold_topics(spark, base)
    rejects = state_plans.rejects_with_time(msgs, result)
    return rejects.groupBy(F.to_date("timestamp").alias("day"), "topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def unknown_user_recoverable(spark: SparkSession, base: str) -> DataFrame:
    """``unknown_user`` rejects whose user is created by a later reset."""
    found = state_plans.recoverable(*state_plans.fold_topics(spark, base))
    return found.select("seq", "user_id", "created_seq", (F.col("created_seq") - F.col("seq")).alias("gap"))


# SQL stating what these queries return (DuckDB, tables registered as views under their names), used by the tests.

SCAN_STATE_SQL = "SELECT user_id, group_id, details, event_timestamp, name FROM user_event_state"

SOURCE_JSON_TOPIC_SQL = """
SELECT "partition", "offset", seq, "timestamp",
       CASE WHEN key IS NOT NULL THEN TRY(decode(key)) END AS key_text,
       CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS value_text
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM event_topic)
"""
