"""Readers for the service's tables: topics as landed, web requests, state, logs.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder. Readers
only declare scans; column pruning and filter pushdown happen in the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold import config
from statefold.sources.sinks import file_system


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def stream_source(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    """The folder and the file glob by which a stream finds a table's files: the table is one file or a folder of them."""
    path, fs = file_system(spark, table_path(base, name))
    return (table_path(base, name), "*") if fs.getFileStatus(path).isDirectory() else (base.rstrip("/"), f"{name}.parquet")


def read_json_topic(spark: SparkSession, base: str) -> DataFrame:
    """The JSON topic ``event`` as landed: one row per broker record."""
    return read_table(spark, base, "event_topic")


def read_typed_topic(spark: SparkSession, base: str) -> DataFrame:
    """The Avro topic ``event_schema`` as landed."""
    return read_table(spark, base, "event_schema_topic")


def read_both_topics(spark: SparkSession, base: str) -> DataFrame:
    """Both topic tables in one relation; the ``topic`` column tells them apart."""
    return read_json_topic(spark, base).unionByName(read_typed_topic(spark, base))


def read_web_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_requests")


def read_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "schema_registry")


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_catalog")


def read_app_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_log")


def scan_state(spark: SparkSession, base: str) -> DataFrame:
    """The keyed state table with the declared column order and types."""
    return conform_state(read_table(spark, base, "user_event_state"))


def conform_state(df: DataFrame) -> DataFrame:
    """Give rows the state table's column order and types, dropping other columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in config.STATE_SCHEMA.fields])


def topic_table_name(topic: str) -> str | None:
    """The landed table that holds a topic's records."""
    return {config.JSON_TOPIC: "event_topic", config.TYPED_TOPIC: "event_schema_topic"}.get(topic)
