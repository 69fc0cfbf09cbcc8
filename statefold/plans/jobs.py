"""Complete batch jobs: compute a result and write it where it belongs.

Each job takes the folder of input tables and an output folder.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold import config
from statefold.operators import logs as log_ops
from statefold.operators import requests as request_ops
from statefold.plans import logs as log_plans
from statefold.plans import requests as request_plans
from statefold.plans import state as state_plans
from statefold.plans import topics as topic_plans
from statefold.sources import sinks, tables


def fold_topics_job(spark: SparkSession, tables_dir: str, out_dir: str, prefer: str = "stored", with_prior: bool = True) -> str:
    """Fold the landed topics into the state table; publish it and the quarantine.

    With ``with_prior=False`` the state is rebuilt from the topics alone and replaces the
    published table as one new version.
    """
    msgs, result = state_plans.fold_topics(spark, tables_dir, prefer=prefer, with_prior=with_prior)
    rejects = state_plans.rejects_with_time(msgs, result).select(*state_plans.REJECT_COLUMNS)
    sinks.publish(spark, rejects, f"{out_dir}/rejects")
    return sinks.publish_state(spark, result.state, f"{out_dir}/user_event_state")


def cluster_state_job(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Rewrite the state table with a user's rows together, ordered by group."""
    return sinks.publish_state(spark, topic_plans.scan_state(spark, tables_dir), f"{out_dir}/user_event_state")


def bucket_state_job(spark: SparkSession, tables_dir: str, out_dir: str, table: str, buckets: int = 200) -> str:
    """Save the state as a catalog table bucketed by user, which joins on ``user_id`` read without a shuffle."""
    state = topic_plans.scan_state(spark, tables_dir)
    return sinks.publish_bucketed(spark, state, f"{out_dir}/{table}", table, list(config.STATE_KEY), buckets)


def upsert_enriched_job(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Upsert the single-batch enrichment output; running it twice gives the same table."""
    return sinks.publish_state(spark, topic_plans.sink_upsert_state(spark, tables_dir), f"{out_dir}/user_event_state")


def publish_topics_job(spark: SparkSession, tables_dir: str, out_dir: str, partitions: int = 6) -> None:
    """Write each event request's message as topic records, and set aside the rest."""
    routed = request_plans.routed(spark, tables_dir)
    records = request_ops.to_topic_records(routed, partitions)
    sinks.write_partitioned(records, f"{out_dir}/topics", ["topic"])
    unsent = routed.where(F.col("reason").isNotNull()).select(F.col("seq").alias("request_seq"), "user_id", "name", "reason")
    sinks.publish(spark, unsent, f"{out_dir}/unsent_requests")


def resend_failed_job(spark: SparkSession, tables_dir: str, partitions: int = 6) -> None:
    """Append the messages that never landed to their topics' tables; a second run finds none.

    They take offsets after their partition's last, as those of a landed record would make them its copy.
    """
    for topic in (config.JSON_TOPIC, config.TYPED_TOPIC):
        path = tables.table_path(tables_dir, tables.topic_table_name(topic))
        landed = spark.read.schema(config.TOPIC_RECORD_SCHEMA).parquet(path)
        last = landed.groupBy(F.lit(topic).alias("topic"), "partition").agg(F.max("offset").alias("offset"))
        missing = request_plans.resend_records(spark, tables_dir).where(F.col("topic") == topic)
        records = request_ops.to_topic_records(missing, partitions, last).withColumn("timestamp", F.current_timestamp())
        records.select(*config.TOPIC_RECORD_SCHEMA.names).write.mode("append").parquet(path)


def replay_unknown_users_job(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Publish the state with the recoverable updates applied, and the quarantine without them."""
    msgs, result = state_plans.fold_topics(spark, tables_dir)
    replayed = state_plans.recoverable(msgs, result).select("seq", F.lit("unknown_user").alias("reason"))
    rejects = state_plans.rejects_with_time(msgs, result).join(replayed, ["seq", "reason"], "left_anti")
    sinks.publish(spark, rejects.select(*state_plans.REJECT_COLUMNS), f"{out_dir}/rejects")
    return sinks.publish_state(spark, state_plans.replay_unknown_users(spark, tables_dir), f"{out_dir}/user_event_state")


def compact_state_job(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Publish the finished batches as one snapshot; readers keep the last one until it is complete."""
    return sinks.publish_state(spark, state_plans.state_compaction(spark, tables_dir), f"{out_dir}/state_snapshot")


def read_compacted_state(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The state table from the last snapshot and the batches after it alone."""
    snapshot = sinks.read_published(spark, f"{out_dir}/state_snapshot")
    upto = snapshot.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    newer, commits = (tables.read_table(spark, tables_dir, t).where(F.col("batch_id") > upto) for t in ("state_batches", "state_commits"))
    rows = snapshot.unionByName(newer.select(*snapshot.columns))
    return state_plans.compacted(rows, commits.select("batch_id").union(snapshot.select("batch_id").distinct()))


def access_log_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write access lines to the info sink, one folder per UTC day of completion."""
    lines = log_plans.access_records(spark, tables_dir).select("line", F.to_date("finished_at").alias("day"))
    sinks.write_partitioned(lines, f"{out_dir}/info", ["day"])


def log_sinks_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write application records per sink and day, and publish which days count: the newest 32 of each sink.

    Older days vanish for ``read_log_sinks`` as soon as the new list is published; their files stay until an
    operator removes them.
    """
    sinks.write_partitioned(log_plans.daily_log_sinks(spark, tables_dir), f"{out_dir}/records", ["sink", "day"])
    days = spark.read.parquet(f"{out_dir}/records").select("sink", "day")
    sinks.publish(spark, log_ops.newest_days(days).coalesce(1), f"{out_dir}/days")


def read_log_sinks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records of the days that count. There are at most 32 a sink, so the scan is given them as partitions."""
    days = sinks.read_published(spark, f"{out_dir}/days").collect()
    counts = [(F.col("sink") == r["sink"]) & (F.col("day") == r["day"]) for r in days]
    return spark.read.parquet(f"{out_dir}/records").where(reduce(or_, counts, F.lit(False)))
