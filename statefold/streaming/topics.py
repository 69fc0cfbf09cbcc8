"""Streaming jobs at both ends of the topics: requests published as messages, and messages handed to a function.

Both record each finished batch with ``BatchTables``. A batch that Spark repeats although it was finished,
because the stop came just before Spark noted it, is recognised and left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold import config, session
from statefold.operators import copies, messages, requests
from statefold.operators.offsets import PARTITION
from statefold.plans import topics as topic_plans
from statefold.sources import tables
from statefold.sources.batch_tables import BatchTables, Table, newest
from statefold.streaming.jobs import DEFAULT_TRIGGER, PART_WIDTH, schema_of, topic_stream

SEEN_SCHEMA = schema_of(request_seq=T.LongType(), part=T.LongType())
OFFSET_SCHEMA = schema_of(topic=T.StringType(), partition=T.IntegerType(), offset=T.LongType())
UNSENT_SCHEMA = schema_of(request_seq=T.LongType(), user_id=T.LongType(), name=T.StringType(), reason=T.StringType())
HANDLED_SCHEMA = schema_of(
    topic=T.StringType(), partition=T.IntegerType(), offset=T.LongType(), seq=T.LongType(), value=T.BinaryType(), part=T.LongType()
)


def in_batches(stream: DataFrame, checkpoint: str, open_tables: Callable[[int | None], BatchTables], handle, available_now: bool, trigger: str):
    """Run ``handle(batch, tables)`` for every batch that has rows and is not finished; returns the running query."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if open_tables(None).last == batch_id or batch.isEmpty():
            return
        kept, batch = open_tables(batch_id), batch.persist()
        try:
            handle(batch, kept)
            kept.finish()
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def unseen(rows: DataFrame, kept: BatchTables, name: str, key: list[str], number: str) -> DataFrame:
    """The rows whose key no earlier batch wrote to a table, with the ``part`` of their ``number``; reads only their parts."""
    rows = rows.withColumn("part", F.floor(F.col(number) / PART_WIDTH))
    parts = [r["part"] for r in rows.select("part").distinct().collect()]
    return rows.join(kept.read(name, parts).select(*key), key, "left_anti")


def open_published(spark: SparkSession, output: str, batch: int | None = None) -> BatchTables:
    kept = {
        "seen": Table(SEEN_SCHEMA, part="part"),
        "offsets": Table(OFFSET_SCHEMA, key=tuple(PARTITION)),
        "unsent": Table(UNSENT_SCHEMA),
    }
    return BatchTables(spark, output, kept, batch)


def topic_folder(output: str, topic: str) -> str:
    return f"{output}/topics/{topic}"


def start_publishing(
    spark: SparkSession, folder: str, glob: str, output: str, checkpoint: str, partitions: int = 6, available_now: bool = False, trigger: str = DEFAULT_TRIGGER
):
    """Publish the event requests among streamed web requests as topic records; returns the running query.

    Every batch adds a folder to ``topic_folder`` of both topics, whose offsets follow those before without gaps.
    Requests that yield no message go to the table ``unsent``. A request counts once, in whatever batch it comes again.
    """
    session.prepare(spark)

    def publish(batch: DataFrame, kept: BatchTables) -> None:
        new = unseen(batch, kept, "seen", ["request_seq"], "request_seq")
        found = requests.route(requests.parse_event_requests(new.drop("part")))
        last = newest(kept.read("offsets"), PARTITION)
        records = requests.to_topic_records(found, partitions, last).withColumn("timestamp", F.current_timestamp())
        for topic in (config.JSON_TOPIC, config.TYPED_TOPIC):
            path = f"{topic_folder(output, topic)}/batch={kept.batch}"
            records.where(F.col("topic") == topic).select(*config.TOPIC_RECORD_SCHEMA.names).write.mode("overwrite").parquet(path)
        paths = [f"{topic_folder(output, t)}/batch={kept.batch}" for t in (config.JSON_TOPIC, config.TYPED_TOPIC)]
        written = spark.read.schema(config.TOPIC_RECORD_SCHEMA).parquet(*paths)
        kept.write("offsets", written.groupBy(*PARTITION).agg(F.max("offset").alias("offset")))
        kept.write("unsent", found.where("reason is not null").withColumnRenamed("seq", "request_seq"))
        kept.write("seen", new.select("request_seq", "part").distinct())

    stream = spark.readStream.schema(config.WEB_REQUEST_SCHEMA).option("pathGlobFilter", glob).parquet(folder)
    return in_batches(stream, checkpoint, lambda batch: open_published(spark, output, batch), publish, available_now, trigger)


def read_published_topics(spark: SparkSession, output: str) -> DataFrame:
    """The records of both topics so far."""
    folders = [topic_folder(output, t) for t in (config.JSON_TOPIC, config.TYPED_TOPIC)]
    return spark.read.schema(config.TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", True).parquet(*folders)


def stream_requests_to_topics(spark: SparkSession, base: str, partitions: int = 6) -> DataFrame:
    """All web requests streamed into two new topics; the records published."""
    out = session.scratch_dir(spark, "published")
    source = tables.stream_source(spark, base, "web_requests")
    start_publishing(spark, *source, out, f"{out}/_checkpoint", partitions, available_now=True).awaitTermination()
    return read_published_topics(spark, out).select("seq", "key", "value", "topic", "partition", "offset", "timestamp")


def open_handled(spark: SparkSession, output: str, batch: int | None = None) -> BatchTables:
    return BatchTables(spark, output, {"handled": Table(HANDLED_SCHEMA, part="part")}, batch)


def start_message_handler(
    spark: SparkSession,
    topic: tuple[str, str],
    handler: Callable[[object], None],
    output: str,
    checkpoint: str,
    registry: DataFrame | None = None,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
):
    """Call ``handler`` with every new message of a topic, given as ``(folder, file glob)``; returns the running query.

    It gets the stored bytes (or None), or with a schema ``registry`` a row of ``event_name, group_id, user_id`` for each
    record that decodes. It runs on the executors, for each topic partition in the order of offsets. If it fails, the
    query stops, and a restart hands over that whole batch again, but none before. A record that is read again is
    not handed over again; a redelivery under another offset is a message of its own.
    """
    session.prepare(spark)

    def call(rows: Iterable[Row]) -> None:
        for row in rows:
            handler(row["value"] if registry is None else row["record"])

    def handle(batch: DataFrame, kept: BatchTables) -> None:
        new = unseen(copies.distinct_landed(batch), kept, "handled", PARTITION + ["offset"], "offset")
        if registry is not None:
            decoded = messages.decode_typed(new, registry).where("reason is null or reason = 'bad_seq'")
            new = decoded.withColumn("record", F.struct("event_name", "group_id", "user_id"))
        new = new.repartition("partition").sortWithinPartitions("partition", "offset").persist()
        try:
            new.foreachPartition(call)
            kept.write("handled", new)
        finally:
            new.unpersist()

    stream = topic_stream(spark, *topic, "").drop("_source")
    return in_batches(stream, checkpoint, lambda batch: open_handled(spark, output, batch), handle, available_now, trigger)


def leave_alone(value: object) -> None:
    """Handler that only lets the messages be recorded."""


def stream_message_handler(spark: SparkSession, base: str, topic: str = config.JSON_TOPIC, handler: Callable[[object], None] = leave_alone) -> DataFrame:
    """Run ``handler`` over a topic of the catalog, streamed to its end; the messages handled."""
    kind = topic_plans.topic_type(spark, base, topic)
    out, table = session.scratch_dir(spark, "handled"), tables.topic_table_name(topic)
    if table:
        registry = tables.read_registry(spark, base) if kind == "avro" else None
        source = tables.stream_source(spark, base, table)
        start_message_handler(spark, source, handler, out, f"{out}/_checkpoint", registry, available_now=True).awaitTermination()
    return open_handled(spark, out).read("handled").select("topic", "partition", "offset", "seq", "value")
