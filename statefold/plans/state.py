"""Batch plans over the landed topics: the state table and its quarantine.

Each function takes a session and the folder holding the tables, and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold import config, session
from statefold.operators import change_log, fold, messages
from statefold.sources import tables

REJECT_COLUMNS = ["topic", "partition", "offset", "seq", "reason", "raw"]


def landed_messages(spark: SparkSession, base: str) -> messages.Messages:
    session.prepare(spark)
    return messages.from_topics(
        tables.read_json_topic(spark, base),
        tables.read_typed_topic(spark, base),
        tables.read_registry(spark, base),
    )


def fold_topics(spark: SparkSession, base: str, prefer: str = "stored", with_prior: bool = True) -> tuple[messages.Messages, fold.FoldResult]:
    msgs = landed_messages(spark, base)
    if with_prior:
        prior = tables.scan_state(spark, base)
    else:
        prior = spark.createDataFrame([], config.STATE_SCHEMA)
    # a message's key is its user, unless the body names another; reading it alone is cheap
    traffic = tables.read_json_topic(spark, base).select(F.expr("try_cast(cast(key as string) as int)").alias("user_id"))
    return msgs, fold.fold(prior, msgs.resets, msgs.updates, prefer=prefer, traffic=traffic.where("user_id is not null"))


def current_user_state(spark: SparkSession, base: str) -> DataFrame:
    """The state table after applying every landed message, in seq order, to the prior
    snapshot; stored details values win over an update's."""
    return fold_topics(spark, base)[1].state


def current_user_state_incoming(spark: SparkSession, base: str) -> DataFrame:
    """As ``current_user_state`` but an update's details values replace stored ones."""
    return fold_topics(spark, base, prefer="incoming")[1].state


def rebuild_state_from_topics(spark: SparkSession, base: str) -> DataFrame:
    """The state rebuilt from an empty table by replaying both topics from the start."""
    return fold_topics(spark, base, with_prior=False)[1].state


def rejects_with_time(msgs: messages.Messages, result: fold.FoldResult) -> DataFrame:
    """Every quarantined message with its reason and landing timestamp."""
    return msgs.rejects.unionByName(fold.unknown_rejects(result.unknown))


def topic_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every counted message that cannot be applied, with its first failing reason."""
    msgs, result = fold_topics(spark, base)
    return rejects_with_time(msgs, result).select(*REJECT_COLUMNS)


def recoverable(msgs: messages.Messages, result: fold.FoldResult) -> DataFrame:
    """The updates rejected as ``unknown_user`` whose user a later reset created, with ``created_seq``.

    Such a user had no reset before, so the reset that created them is simply their first.
    """
    return result.unknown.join(msgs.resets.groupBy("user_id").agg(F.min("seq").alias("created_seq")), "user_id")


def replay_unknown_users(spark: SparkSession, base: str) -> DataFrame:
    """The state after the recoverable updates are applied, in seq order, after all other messages.

    These updates are stored once, since the second fold reads them several times.
    """
    msgs, result = fold_topics(spark, base)
    no_resets = spark.createDataFrame([], msgs.resets.schema)
    again = recoverable(msgs, result).withColumn("group_id", F.lit(None).cast("int"))
    path = session.scratch_dir(spark, "replayed-updates")
    again.write.parquet(path)
    return fold.fold(result.state, no_resets, spark.read.schema(again.schema).parquet(path)).state


def compacted(batches: DataFrame, commits: DataFrame) -> DataFrame:
    """Each key's whole row of the newest finished batch that wrote it, with that ``batch_id``."""
    finished = batches.join(commits.select("batch_id").distinct(), "batch_id", "left_semi")
    row = F.struct(*config.STATE_COLUMNS, "batch_id")
    return finished.groupBy(*config.STATE_KEY).agg(F.max_by(row, "batch_id").alias("_r")).select("_r.*")


def state_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The state table's batches folded into one snapshot; unfinished batches are left out."""
    session.prepare(spark)
    return compacted(tables.read_table(spark, base, "state_batches"), tables.read_table(spark, base, "state_commits"))


def state_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Audit trail of the fold: each state row as it stood right after each message that wrote it.

    What the messages write is stored once, since the log reads it several times.
    """
    msgs, prior = landed_messages(spark, base), tables.scan_state(spark, base)
    written = change_log.writes(prior, msgs.resets, msgs.updates)
    path = session.scratch_dir(spark, "state-writes")
    written.write.parquet(path)
    return change_log.change_log(prior, spark.read.schema(written.schema).parquet(path))


def user_state_flat(spark: SparkSession, base: str) -> DataFrame:
    """The current state with details as sorted ``key=value;...`` text and ms times."""
    state = current_user_state(spark, base)
    entries = F.array_sort(F.map_entries(F.coalesce("details", F.create_map().cast("map<string,string>"))))
    return state.select(
        "user_id",
        "group_id",
        F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ";").alias("details_text"),
        F.unix_millis("event_timestamp").alias("event_ms"),
        "name",
    )
