"""Structured Streaming jobs: the state writer over both topics, its one-topic
variants, the hourly ingestion monitor, the access-log job and batch accounting.

The state writer reads the topic tables as file streams and handles each micro-batch in
``foreachBatch``: skip it when empty, drop repeated deliveries, decode and validate, keep the decoded
messages, and merge them into the running rows of their users. Late updates merge like timely ones. For a reset,
the user's updates since its ``seq`` are read again, which for a timely one are few or none.

A message counts by its first landing. If a landing turns up later that comes before the one counted so far,
it replaces that one: the users of both are folded again from the first snapshot, and an old reject no longer stands.

What a batch reads depends on its messages: the rows of its users, and messages of the ``seq`` ranges that it touches.
Only a replaced landing makes it look for a user's messages in all ranges. ``BatchTables`` makes retries and
restarts safe; the checkpoint makes a restarted query resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold import config, session
from statefold.functions import json_fields
from statefold.operators import copies, logs, messages, running_fold
from statefold.plans import topics as topic_plans
from statefold.sources import tables
from statefold.sources.batch_tables import BatchTables, Table, newest

DEFAULT_TRIGGER = "1 second"

#: Messages are kept in parts of so many seqs, and a batch reads those that its own messages fall in.
PART_WIDTH = 1 << 18


def schema_of(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


#: What tells a message from others: its seq, or its place in a partition if it has none.
MESSAGE_KEY = ("topic", "lane", "number")
LANDING = ("seq", "timestamp", "partition", "offset")

_IDENTITY = {
    "topic": T.StringType(), "lane": T.IntegerType(), "number": T.LongType(),
    "seq": T.LongType(), "timestamp": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType(),
}
#: ``replaced`` is the landing that counted before this one, NULL for most.
MESSAGE_SCHEMA = schema_of(
    part=T.LongType(), **_IDENTITY, reason=T.StringType(), reset=T.BooleanType(), user_id=T.IntegerType(), group_id=T.IntegerType(),
    name=T.StringType(), details=T.MapType(T.StringType(), T.StringType()), raw=T.BinaryType(),
    replaced=schema_of(
        timestamp=T.TimestampType(), partition=T.IntegerType(), offset=T.LongType(), user_id=T.IntegerType(), rejected=T.BooleanType()
    ),
)
REJECT_SCHEMA = schema_of(**_IDENTITY, reason=T.StringType(), raw=T.BinaryType(), user_id=T.IntegerType())
VOLUME_SCHEMA = schema_of(window_start=T.TimestampType(), topic=T.StringType(), landed=T.LongType(), rejected=T.LongType())


@dataclass
class StreamPaths:
    """Where a state stream reads and writes. ``json_topic`` / ``typed_topic`` are
    ``(folder, file glob)`` of the landed topic tables; either may be None, and ``registry``
    with the second. The state table and the checkpoint lie in ``output`` unless named."""

    json_topic: tuple[str, str] | None
    typed_topic: tuple[str, str] | None
    registry: str | None
    prior_state: str | None
    output: str
    state_location: str | None = None
    checkpoint_location: str | None = None

    @property
    def state(self) -> str:
        return self.state_location or f"{self.output}/state"

    @property
    def checkpoint(self) -> str:
        return self.checkpoint_location or f"{self.output}/_checkpoint"


def open_tables(spark: SparkSession, paths: StreamPaths, batch: int | None = None) -> BatchTables:
    """The writer's tables. ``prior`` is the first snapshot; ``state`` has the rows written since."""
    kept = {
        "prior": Table(running_fold.RUNNING_SCHEMA, key=running_fold.KEY),
        "state": Table(running_fold.RUNNING_SCHEMA, key=running_fold.KEY, location=paths.state),
        "messages": Table(MESSAGE_SCHEMA, part="part"),
        "rejects": Table(REJECT_SCHEMA, key=MESSAGE_KEY),
        "volume": Table(VOLUME_SCHEMA),
    }
    return BatchTables(spark, paths.output, kept, batch)


def topic_stream(spark: SparkSession, folder: str, glob: str, source: str) -> DataFrame:
    return (
        spark.readStream.schema(config.TOPIC_RECORD_SCHEMA)
        .option("pathGlobFilter", glob)
        .parquet(folder)
        .withColumn("_source", F.lit(source))
    )


def numbered(rows: DataFrame, width: int = PART_WIDTH) -> DataFrame:
    """Add the message key and the ``part`` that keeps the message."""
    rows = rows.withColumn("lane", F.when(F.col("seq").isNull(), F.col("partition")).otherwise(-1))
    rows = rows.withColumn("number", F.coalesce("seq", "offset"))
    return rows.withColumn("part", F.floor(F.col("number") / width))


def _counted(batch: DataFrame, kept: BatchTables) -> DataFrame:
    """The batch's landings that count, with the landing that each replaces."""
    rows = numbered(copies.first_landings(batch)).persist()
    parts = [r["part"] for r in rows.select("part").distinct().collect()]
    landing = [*copies.ARRIVAL_ORDER, "user_id", F.col("reason").isNotNull().alias("rejected")]
    known = kept.read("messages", parts).groupBy(*MESSAGE_KEY).agg(F.min(F.struct(*landing)).alias("replaced"))
    first = F.struct(*copies.ARRIVAL_ORDER) < F.struct(*[f"replaced.{c}" for c in copies.ARRIVAL_ORDER])
    return rows.join(known, list(MESSAGE_KEY), "left").where(F.col("replaced").isNull() | first)


def _decoded(spark: SparkSession, paths: StreamPaths, rows: DataFrame) -> DataFrame:
    """All rows as messages: what they say, or the reason why they can't apply."""
    found = []

    def add(decoded: DataFrame, name: str, reset: bool) -> None:
        said = {"user_id": "user_id", "group_id": "group_id", "name": name} | ({} if reset else {"details": "details"})
        columns = {f.name: F.col(f.name) for f in MESSAGE_SCHEMA if f.name in rows.columns or f.name == "reason"}
        columns |= {c: F.when(F.col("reason").isNull(), F.col(source)) for c, source in said.items()}
        columns |= {"reset": F.lit(reset), "raw": F.col("value")}
        found.append(decoded.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA]))

    if paths.typed_topic:
        typed = rows.where(F.col("_source") == config.TYPED_TOPIC)
        add(messages.decode_typed(typed, spark.read.parquet(paths.registry)), "event_name", True)
    if paths.json_topic:
        add(messages.decode_json(rows.where(F.col("_source") == config.JSON_TOPIC)), "name", False)
    return reduce(DataFrame.unionByName, found)


def _standing(rows: DataFrame, newer: DataFrame) -> DataFrame:
    """The applicable messages whose landing has not been replaced, by ``rows`` themselves or by ``newer`` ones."""
    replacing = rows.unionByName(newer).where("replaced is not null").select(*MESSAGE_KEY, F.col("batch").alias("_later"))
    same = [rows[c] == replacing[c] for c in MESSAGE_KEY]
    return rows.where("reason is null").join(replacing, [*same, F.col("batch") < F.col("_later")], "left_anti")


def _merge_messages(kept: BatchTables, new: DataFrame) -> None:
    """Bring the state rows of the new messages' users up to date, and write the rejects."""
    valid, replaced_user = new.where("reason is null"), F.col("replaced.user_id")
    since, n_replaced = new.agg(F.min(F.when(F.col("reset") & F.col("reason").isNull(), F.col("seq"))), F.count(replaced_user)).first()
    again = new.where(replaced_user.isNotNull()).select(replaced_user.alias("user_id")).distinct()
    users = valid.select("user_id").union(again).distinct() if n_replaced else valid.select("user_id").distinct()

    of_users = lambda name: kept.read(name).join(users, "user_id", "left_semi")
    stored = newest(of_users("prior").unionByName(of_users("state")), running_fold.KEY).where("born is not null").drop("batch")
    known, gone = [valid], None
    if since is not None:
        resets = valid.where("reset").groupBy("user_id").agg(F.min("seq").alias("_since"))
        past = _standing(kept.read("messages", since=since // PART_WIDTH), new).where("not reset")
        known.append(past.join(resets, "user_id").where(F.col("seq") > F.col("_since")).drop("_since"))
    if n_replaced:
        known = [k.join(again, "user_id", "left_anti") for k in known]
        known += [df.join(again, "user_id", "left_semi") for df in (valid, _standing(kept.read("messages"), new))]
        before = stored.join(again, "user_id", "left_semi")
        stored = stored.join(again, "user_id", "left_anti").unionByName(kept.read("prior").drop("batch").join(again, "user_id", "left_semi"))

    applied = reduce(DataFrame.unionByName, known).withColumn("clock", F.col("timestamp"))
    rows, unknown = running_fold.merge(stored, applied.where("reset"), applied.where("not reset"))
    changed = rows.where("touched")
    if n_replaced:
        whole = rows.join(again, "user_id", "left_semi")
        gone = before.join(whole, list(running_fold.KEY), "left_anti").withColumn("born", F.lit(None).cast("long"))
        changed = changed.join(again, "user_id", "left_anti").unionByName(whole).drop("touched").unionByName(gone)
    kept.write("state", changed.sortWithinPartitions(*running_fold.KEY))

    # a replaced landing may have been a reject: a row without a reason takes its place
    rejects = new.where("reason is not null or replaced is not null").select(*REJECT_SCHEMA.names)
    rejects = rejects.unionByName(unknown.withColumn("reason", F.lit("unknown_user")).select(*REJECT_SCHEMA.names))
    others = [c for c in REJECT_SCHEMA.names if c not in MESSAGE_KEY and c != "reason"]
    kept.write("rejects", rejects.groupBy(*MESSAGE_KEY).agg(F.max(F.struct("reason", *others)).alias("_r")).select(*MESSAGE_KEY, "_r.*"))


def _volume(new: DataFrame) -> DataFrame:
    """How the batch changes the messages and the rejects of their own accord in each hour."""
    hour = lambda c: F.date_trunc("hour", F.col(c)).alias("window_start")
    one = lambda condition, sign: F.when(condition, sign).otherwise(0)
    came = new.select(hour("timestamp"), "topic", F.lit(1).alias("landed"), one(F.col("reason").isNotNull(), 1).alias("rejected"))
    went = new.where("replaced is not null").select(hour("replaced.timestamp"), "topic", F.lit(-1), one(F.col("replaced.rejected"), -1))
    return came.union(went).groupBy("window_start", "topic").agg(F.sum("landed").alias("landed"), F.sum("rejected").alias("rejected"))


def _process_batch(spark: SparkSession, paths: StreamPaths, batch: DataFrame, batch_id: int) -> None:
    if batch.isEmpty():
        return
    kept, batch = open_tables(spark, paths, batch_id), batch.persist()
    try:
        rows = _decoded(spark, paths, _counted(batch, kept))
        new = kept.write("messages", rows.repartition("part", F.pmod(F.hash("user_id"), F.lit(8))).sortWithinPartitions("part", "user_id"))
    finally:
        batch.unpersist()
    _merge_messages(kept, new)
    kept.write("volume", _volume(new))
    kept.finish()


def start_state_stream(spark: SparkSession, paths: StreamPaths, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False):
    """Start the state writer; returns the running ``StreamingQuery``."""
    session.prepare(spark)
    first = open_tables(spark, paths, batch=-1)
    if open_tables(spark, paths).last is None:
        snapshot = spark.read.parquet(paths.prior_state) if paths.prior_state else spark.createDataFrame([], config.STATE_SCHEMA)
        first.write("prior", running_fold.from_prior(tables.conform_state(snapshot)))
        first.finish()
    streams = []
    if paths.json_topic:
        streams.append(topic_stream(spark, *paths.json_topic, config.JSON_TOPIC))
    if paths.typed_topic:
        streams.append(topic_stream(spark, *paths.typed_topic, config.TYPED_TOPIC))
    writer = reduce(DataFrame.unionByName, streams).writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, batch_id: _process_batch(spark, paths, df, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _running_rows(kept: BatchTables) -> DataFrame:
    return newest(kept.read("prior").unionByName(kept.read("state")), running_fold.KEY).where("born is not null")


def final_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The state table as of the last finished batch."""
    return tables.conform_state(_running_rows(open_tables(spark, paths)))


def standing_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The rejects as of the last finished batch. An ``unknown_user`` one stands until its user turns out to have existed."""
    kept = open_tables(spark, paths)
    born = _running_rows(kept).groupBy("user_id").agg(F.min("born").alias("_born"))
    rows = newest(kept.read("rejects"), MESSAGE_KEY).where("reason is not null").join(born, "user_id", "left")
    return rows.where((F.col("reason") != "unknown_user") | F.col("_born").isNull() | (F.col("_born") >= F.col("seq"))).drop("_born")


def final_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return standing_rejects(spark, paths).select("topic", "partition", "offset", "seq", "reason", "raw")


def message_volume(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Applied and rejected messages per topic and landing hour so far, from the changes that each batch wrote."""
    unknown = standing_rejects(spark, paths).where("reason = 'unknown_user'")
    unknown = unknown.select(F.date_trunc("hour", "timestamp").alias("window_start"), "topic", F.lit(0).alias("landed"), F.lit(1).alias("rejected"))
    changes = open_tables(spark, paths).read("volume").drop("batch").unionByName(unknown)
    counts = changes.groupBy("window_start", "topic").agg(F.sum("landed").alias("landed"), F.sum("rejected").alias("rejected"))
    return counts.where("landed > 0").select("window_start", "topic", (F.col("landed") - F.col("rejected")).alias("applied"), "rejected")


def _run_to_end(spark: SparkSession, base: str, label: str, json_topic: bool, typed_topic: bool) -> StreamPaths:
    paths = StreamPaths(
        json_topic=tables.stream_source(spark, base, "event_topic") if json_topic else None,
        typed_topic=tables.stream_source(spark, base, "event_schema_topic") if typed_topic else None,
        registry=tables.table_path(base, "schema_registry") if typed_topic else None,
        prior_state=tables.table_path(base, "user_event_state"),
        output=session.scratch_dir(spark, label),
    )
    query = start_state_stream(spark, paths, available_now=True)
    query.awaitTermination()
    return paths


def stream_user_state(spark: SparkSession, base: str) -> DataFrame:
    """Both topics streamed into the state table; the final table."""
    return final_state(spark, _run_to_end(spark, base, "user-state", True, True))


def typed_topic_to_state(spark: SparkSession, base: str) -> DataFrame:
    """Only the Avro topic streamed into the state table (creation job)."""
    return final_state(spark, _run_to_end(spark, base, "typed-to-state", False, True))


def json_topic_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Only the JSON topic streamed into the state table (enrichment job)."""
    return final_state(spark, _run_to_end(spark, base, "json-enrichment", True, False))


def hourly_event_volume(spark: SparkSession, base: str) -> DataFrame:
    """Applied and rejected messages per topic and landing hour, from the state stream."""
    return message_volume(spark, _run_to_end(spark, base, "hourly-volume", True, True))


ACCESS_STREAM_COLUMNS = ["request_seq", "method", "path", "status", "ip", "host", "params", "duration", "request_id", "line", "day"]


def start_access_log_stream(spark: SparkSession, folder: str, glob: str, output: str, checkpoint: str, available_now: bool = False, trigger: str = DEFAULT_TRIGGER):
    """Stream web requests into access records appended per UTC day of completion.

    Repeated ``request_seq`` are dropped across batches by Spark's keyed state.
    """
    session.prepare(spark)
    reqs = spark.readStream.schema(config.WEB_REQUEST_SCHEMA).option("pathGlobFilter", glob).parquet(folder)
    records = logs.access_records(reqs.dropDuplicates(["request_seq"])).withColumn("day", F.to_date("finished_at"))
    writer = (
        records.select(*ACCESS_STREAM_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .partitionBy("day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def stream_access_log(spark: SparkSession, base: str) -> DataFrame:
    """The access-log job run as a stream to the end of the table; the written records."""
    out = session.scratch_dir(spark, "access-log")
    query = start_access_log_stream(spark, *tables.stream_source(spark, base, "web_requests"), f"{out}/records", f"{out}/_checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/records").select(*ACCESS_STREAM_COLUMNS)


def nonempty_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per micro-batch of both topics, the message count per topic; empty batches write nothing."""
    session.prepare(spark)
    out = session.scratch_dir(spark, "batch-counts")
    schema = schema_of(batch_id=T.LongType(), topic=T.StringType(), messages=T.LongType())
    kept = lambda batch: BatchTables(spark, out, {"counts": Table(schema)}, batch)
    source = topic_stream(spark, *tables.stream_source(spark, base, "event_topic"), config.JSON_TOPIC).unionByName(
        topic_stream(spark, *tables.stream_source(spark, base, "event_schema_topic"), config.TYPED_TOPIC)
    )

    def record(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        counts = df.groupBy(F.col("_source").alias("topic")).agg(F.count(F.lit(1)).alias("messages"))
        written = kept(batch_id)
        written.write("counts", counts.withColumn("batch_id", F.lit(batch_id).cast("long")))
        written.finish()

    query = (
        source.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(record).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return kept(None).read("counts").select(*schema.names)


def message_text(good: DataFrame) -> DataFrame:
    """Default handler: each message's value as UTF-8 text, with decoded fields if any."""
    return good.select(
        "topic", "partition", "offset", "seq", json_fields.utf8_text(F.col("value")).alias("value_text"), "event_name", "group_id", "user_id"
    )


def apply_message_handler(
    spark: SparkSession,
    base: str,
    topic: str = config.JSON_TOPIC,
    handler: Callable[[DataFrame], DataFrame] = message_text,
) -> DataFrame:
    """Run ``handler`` (a DataFrame transformation) over every good message of a
    configured topic: landed records with a value, decoded when the topic is Avro."""
    good = topic_plans.source_configured_topic(spark, base, topic).where(F.col("value").isNotNull())
    return good.transform(handler)
