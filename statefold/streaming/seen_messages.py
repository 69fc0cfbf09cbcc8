"""An index of the messages that have landed, so that redeliveries are told from new messages.

Each micro-batch writes the messages it brought to the parts of their ranges of ``seq``. It compares them with
what earlier batches wrote for the same ranges and reads no other. A message is written again
only if a landing turns up late that counts before the one on record; readers take the first landing.
``BatchTables`` keeps the folders few and makes retries and restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold import config, session
from statefold.operators.copies import ARRIVAL_ORDER
from statefold.sources import tables
from statefold.sources.batch_tables import BatchTables, Table
from statefold.streaming.jobs import DEFAULT_TRIGGER, topic_stream

#: Width of a range of seqs. A batch lists its ranges on the driver, so a wide one keeps that list short.
RANGE_WIDTH = 1_000_000

MESSAGE = ["topic", "seq"]
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("seq_range", T.LongType()),
    ]
)


def open_index(spark: SparkSession, index: str, batch: int | None = None) -> BatchTables:
    return BatchTables(spark, index, {"seen": Table(INDEX_SCHEMA, part="seq_range")}, batch)


def first_landing(rows: DataFrame) -> DataFrame:
    """One row per topic and seq: its earliest landing."""
    first = F.min(F.struct(*ARRIVAL_ORDER, "seq_range")).alias("_first")
    return rows.groupBy(*MESSAGE).agg(first).select(*MESSAGE, "_first.*").select(*INDEX_SCHEMA.names)


def index_batch(spark: SparkSession, index: str, batch: DataFrame, batch_id: int, width: int) -> None:
    """Write a batch's messages that are new, or landed before the landing on record."""
    landed = batch.where("seq is not null").withColumn("seq_range", F.floor(F.col("seq") / width))
    rows = first_landing(landed).persist()
    try:
        ranges = [r["seq_range"] for r in rows.select("seq_range").distinct().collect()]
        if not ranges:
            return
        kept, order = open_index(spark, index, batch_id), F.struct(*ARRIVAL_ORDER)
        known = kept.read("seen", ranges).groupBy(*MESSAGE).agg(F.min(order).alias("_known"))
        new = rows.join(known, MESSAGE, "left").where(F.col("_known").isNull() | (order < F.col("_known")))
        kept.write("seen", new.repartition("seq_range", F.pmod(F.hash("seq"), F.lit(8))))
        kept.finish()
    finally:
        rows.unpersist()


def start_message_index(
    spark: SparkSession,
    json_topic: tuple[str, str],
    typed_topic: tuple[str, str],
    index: str,
    checkpoint: str,
    width: int = RANGE_WIDTH,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
):
    """Keep the index of both topics, each given as ``(folder, file glob)``; returns the running query.

    An index keeps the ``width`` it was started with.
    """
    session.prepare(spark)
    source = topic_stream(spark, *json_topic, config.JSON_TOPIC).unionByName(topic_stream(spark, *typed_topic, config.TYPED_TOPIC))
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: index_batch(spark, index, batch, batch_id, width)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The first landing of every message seen so far."""
    return first_landing(open_index(spark, index).read("seen"))


def seen_message_index(spark: SparkSession, base: str) -> DataFrame:
    """Both topics streamed to their end; the index of their messages."""
    out = session.scratch_dir(spark, "seen-messages")
    topics = [tables.stream_source(spark, base, name) for name in ("event_topic", "event_schema_topic")]
    start_message_index(spark, *topics, f"{out}/index", f"{out}/_checkpoint", available_now=True).awaitTermination()
    return read_index(spark, f"{out}/index")
