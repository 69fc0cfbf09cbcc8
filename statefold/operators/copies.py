"""At-least-once delivery: which landed topic rows count as messages.

Two kinds of copies exist. A stretch read twice gives rows equal in
``(topic, partition, offset)``; a redelivery gives the same ``seq`` under a new offset.
A message counts once: among rows sharing ``topic`` and ``seq``, the first landing
(earliest timestamp, then lowest partition, then lowest offset) is kept. Rows without a
``seq`` cannot be matched to a request and are each kept once.

The rows with a ``seq`` are ranked in a window partitioned by ``(topic, seq)``: a
message and its copies are a handful of rows, so no window partition is large however
skewed the users are. Rows without a ``seq`` would all share one window partition, so
they are de-duplicated by a hash aggregate on ``(topic, partition, offset)`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def distinct_landed(df: DataFrame) -> DataFrame:
    """One row per landed record: rows equal in topic, partition and offset count once."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def first_landings(df: DataFrame) -> DataFrame:
    """The counted messages: first landing per ``(topic, seq)``; every distinct row
    without a ``seq``. Columns are returned unchanged."""
    cols = df.columns
    by_message = Window.partitionBy("topic", "seq").orderBy(*[F.col(c).asc() for c in ARRIVAL_ORDER])
    with_seq = (
        df.where(F.col("seq").isNotNull())
        .withColumn("_landing", F.row_number().over(by_message))
        .where(F.col("_landing") == 1)
        .select(*cols)
    )
    without_seq = distinct_landed(df.where(F.col("seq").isNull()))
    return with_seq.unionByName(without_seq)
