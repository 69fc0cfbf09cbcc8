"""Delivery reconciliation and topic health: what was sent, what landed, and when.

Every aggregate here is keyed by message (``topic, seq``) or by topic partition, never
by user, so the hot account does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statefold.operators import copies


def landing_stats(topic_rows: DataFrame) -> DataFrame:
    """Per ``seq`` of one topic table: first landing (partition, timestamp) and the
    number of distinct ``(partition, offset)`` it landed under."""
    landed = copies.distinct_landed(topic_rows).where(F.col("seq").isNotNull())
    return landed.groupBy("seq").agg(
        F.min_by(F.struct("partition", "timestamp"), F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("landings"),
    ).select(
        "seq",
        F.col("_first.partition").alias("partition"),
        F.col("_first.timestamp").alias("landed_at"),
        "landings",
    )


def delivery_report(sent: DataFrame, json_rows: DataFrame, typed_rows: DataFrame, json_topic: str, typed_topic: str) -> DataFrame:
    """Each sent message (``seq, topic`` plus request columns) as delivered or failed.

    Both sides grow with the messages, so they are merged: a broadcast one would have to fit into every task.
    """
    stats = landing_stats(json_rows).withColumn("topic", F.lit(json_topic)).unionByName(
        landing_stats(typed_rows).withColumn("topic", F.lit(typed_topic))
    )
    joined = sent.join(stats.hint("merge"), ["topic", "seq"], "left")
    return joined.withColumn(
        "status", F.when(F.col("landed_at").isNotNull(), F.lit("delivered")).otherwise(F.lit("failed"))
    )


def running_max_before(df: DataFrame, group: str, order: list[str], value: str, bucket: str) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among rows of the same ``group`` that
    come strictly earlier in ``order``.

    A single window over a whole topic would run in one task, so the order is cut into
    ``bucket`` ranges (``bucket`` must grow with ``order``). Each bucket's own maximum
    is carried forward over the small table of buckets, and rows are ranked only within
    their bucket.
    """
    per_bucket = df.groupBy(group, bucket).agg(F.max(value).alias("_bucket_max"))
    carried = per_bucket.withColumn(
        "_carried",
        F.max("_bucket_max").over(
            Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(group, bucket, "_carried")
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = df.withColumn("_within", F.max(value).over(within))
    return (
        ranked.join(carried, [group, bucket], "left")
        .withColumn("max_before", F.greatest("_within", "_carried"))
        .drop("_within", "_carried")
    )


def out_of_order(messages: DataFrame) -> DataFrame:
    """Messages that landed after a message with a larger seq in the same topic."""
    with_seq = messages.where(F.col("seq").isNotNull()).withColumn(
        "_second", F.date_trunc("second", F.col("timestamp"))
    )
    ranked = running_max_before(with_seq, "topic", list(copies.ARRIVAL_ORDER), "seq", "_second")
    return ranked.where(F.col("max_before") > F.col("seq")).select(
        "topic", "seq", F.col("max_before").alias("max_seq_before")
    )


def partition_profile(topic_rows: DataFrame) -> DataFrame:
    """Per topic partition: messages, copies, rows without seq, distinct keys and the
    share of the most frequent key."""
    landed = copies.distinct_landed(topic_rows)
    base = landed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("seq").alias("_with_seq"),
        F.sum(F.col("seq").isNull().cast("long")).alias("no_seq"),
        F.count_distinct("key").alias("distinct_keys"),
    )
    firsts = (
        copies.first_landings(topic_rows.where(F.col("seq").isNotNull()))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    base = base.join(firsts, ["topic", "partition"], "left").withColumn(
        "copies", F.col("_with_seq") - F.coalesce(F.col("_firsts"), F.lit(0))
    )
    top_key = (
        landed.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .count()
        .groupBy("topic", "partition")
        .agg(F.max("count").alias("_top"))
    )
    return base.join(top_key, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "messages",
        "copies",
        "no_seq",
        "distinct_keys",
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("messages")).alias("top_key_share"),
    )
