"""Offsets for records that are appended to partitioned topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]

#: Records are numbered within ranges of so many seqs, so that no task sorts a whole partition.
SEQ_RANGE = 65_536


def with_offsets(records: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Add ``offset``: gapless in each topic partition, in the order of ``seq``.

    ``last`` has the highest ``offset`` taken so far per ``topic`` and ``partition``; others start at 0.
    """
    records = records.withColumn("_range", F.floor(F.col("seq") / SEQ_RANGE))
    before = Window.partitionBy(*PARTITION).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = records.groupBy(*PARTITION, "_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if last is not None:
        starts = starts.join(last.select(*PARTITION, F.col("offset").alias("_last")), PARTITION, "left")
        starts = starts.withColumn("_start", F.col("_start") + F.coalesce(F.col("_last") + 1, F.lit(0))).drop("_last")
    nth = F.row_number().over(Window.partitionBy(*PARTITION, "_range").orderBy("seq"))
    numbered = records.withColumn("_nth", nth).join(starts, [*PARTITION, "_range"])
    return numbered.withColumn("offset", F.col("_start") + F.col("_nth") - 1).drop("_start", "_nth", "_range")
