"""Sessions of continuous activity per user.

Requests are joined to runs within each day first, in a window per user and day, and the few
runs left are then joined over midnight, so no window holds a busy account's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_runs(runs: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """Join runs (``first``, ``last``, ``events``) of the same keys that lie at most the gap apart.

    ``first`` and ``last`` are structs that begin with the time ``ts``. Runs must not overlap.
    """
    order = Window.partitionBy(*keys).orderBy("first")
    pause = F.unix_micros("first.ts") - F.unix_micros(F.lag("last").over(order)["ts"])
    begins = F.coalesce(pause > F.lit(int(gap_seconds * 1_000_000)), F.lit(True))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumn("_begin", F.when(begins, F.col("first.ts")))
        .withColumn("_run", F.max("_begin").over(upto))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
        .drop("_run")
    )


def sessions(events: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """One row per session of ``user_id``'s events (``ts, request_seq, name``).

    An event more than the gap after the one before it begins a new session.
    """
    event = F.struct("ts", "request_seq", "name")
    single = events.select(
        "user_id", F.to_date("ts").alias("_day"), event.alias("first"), event.alias("last"), F.lit(1).cast("long").alias("events")
    )
    runs = join_runs(join_runs(single, ["user_id", "_day"], gap_seconds), ["user_id"], gap_seconds)
    return runs.select(
        "user_id",
        F.col("first.ts").alias("session_start"),
        F.col("last.ts").alias("session_end"),
        "events",
        F.col("first.name").alias("first_name"),
        F.col("last.name").alias("last_name"),
    )
