"""Batch plans over the front end's access records and the application log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold import session
from statefold.operators import logs, requests
from statefold.sources import tables

ACCESS_COLUMNS = ["request_seq", "method", "path", "status", "ip", "host", "params", "duration", "request_id", "line"]


def access_records(spark: SparkSession, base: str) -> DataFrame:
    """Access records with their request times, before the output projection."""
    session.prepare(spark)
    return logs.access_records(requests.distinct_requests(tables.read_web_requests(spark, base)))


def access_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """One structured access record and formatted line per logged request."""
    return access_records(spark, base).select(*ACCESS_COLUMNS)


def access_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily request counts and durations per host and status."""
    return (
        access_records(spark, base)
        .groupBy(F.to_date("received_at").alias("day"), "host", "status")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("duration").alias("mean_duration"),
            F.max("duration").alias("max_duration"),
        )
    )


def request_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate duration percentiles per day and status (rank error under 0.01%)."""
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], 10000)
    return (
        access_records(spark, base)
        .groupBy(F.to_date("received_at").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("duration").alias("max"))
        .select("day", "status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max")
    )


def format_log_line(spark: SparkSession, base: str) -> DataFrame:
    """Each application log record in the three configured layouts."""
    session.prepare(spark)
    return logs.format_layouts(tables.read_app_log(spark, base))


def daily_log_sinks(spark: SparkSession, base: str) -> DataFrame:
    """Application log records routed to the info and error sinks by level and day."""
    session.prepare(spark)
    return logs.route_to_sinks(tables.read_app_log(spark, base))
