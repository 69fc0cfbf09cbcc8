"""Writers for the jobs' outputs.

A published table is a set of immutable version folders plus a ``_LATEST`` pointer file:
a new result is written completely into a new folder and only then does the pointer
move, so readers see the old table or the new one, never a half-written one. Writers
never delete existing files: old versions and old log days stay until an operator
expires them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from statefold import config

POINTER = "_LATEST"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = file_system(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = file_system(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def new_version() -> str:
    return f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, df: DataFrame, root: str, cluster_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and point readers at it.

    With ``cluster_by``, rows that agree in its first column share a file, in the order of all.
    """
    version, out = new_version(), df
    if cluster_by:
        out = out.repartitionByRange(cluster_by[0]).sortWithinPartitions(*cluster_by)
    out.write.parquet(f"{root.rstrip('/')}/{version}")
    write_text(spark, f"{root.rstrip('/')}/{POINTER}", version)
    return version


def read_published(spark: SparkSession, root: str) -> DataFrame:
    version = read_text(spark, f"{root.rstrip('/')}/{POINTER}")
    if version is None:
        raise FileNotFoundError(f"no published table at {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{version}")


def publish_bucketed(spark: SparkSession, df: DataFrame, root: str, table: str, cluster_by: list[str], buckets: int) -> str:
    """Publish a new version as the catalog's ``table``, with one file for each bucket of the first column, in the order of all.

    Joins and aggregates on that column need no shuffle of the table. The old version's files stay.
    """
    version = new_version()
    writer = df.repartition(buckets, cluster_by[0]).write.format("parquet").mode("overwrite").option("path", f"{root.rstrip('/')}/{version}")
    writer.bucketBy(buckets, cluster_by[0]).sortBy(*cluster_by).saveAsTable(table)
    write_text(spark, f"{root.rstrip('/')}/{POINTER}", version)
    return version


def publish_state(spark: SparkSession, state: DataFrame, root: str) -> str:
    """The keyed state table, a user's rows together and ordered by group."""
    return publish(spark, state, root, cluster_by=list(config.STATE_KEY))


def write_partitioned(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by the given columns, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )
