"""Every state row as it stood right after each applied message.

Details are only ever added between two resets of a key, so they need no replay: per reset, each
detail key has one entry with the ``seq`` that brought it, and a message's details are the entries that
were there by its own ``seq``. Those entries are as many as the details of one row. The reset that a
message follows is found in parts of the ``seq`` range, so that no task sorts a busy account's history.
Both sides of the joins grow with the messages, so they are merged and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statefold import config
from statefold.functions import timefmt
from statefold.operators import fold
from statefold.sources.tables import conform_state

KEY = fold.KEY

#: Width of the seq ranges in which a key's messages are ordered.
SEQ_PART = 65_536

#: Parts over which the messages after one reset are spread when they meet its details.
SALTS = 8

#: Stands for the reset of rows that come from the prior state.
PRIOR = -(2**63)


def writes(prior: DataFrame, resets: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per applied message and state row that it writes; ``details`` are those it brings."""
    routed = fold.route_updates(updates, fold.births(fold.key_history(conform_state(prior), resets))).where(F.col("key_born") < F.col("seq"))
    created = timefmt.initial_details(F.col("clock"))
    columns = [*KEY, "seq", "topic", "name", "clock"]
    typed = resets.withColumn("topic", F.lit(config.TYPED_TOPIC))
    return typed.select(*columns, F.lit(True).alias("reset"), created.alias("details")).unionByName(
        routed.select(*columns, F.lit(False).alias("reset"), "details")
    )


def with_last_reset(written: DataFrame) -> DataFrame:
    """Add ``since``: the seq of the key's last reset up to each row, or ``PRIOR``."""
    rows = written.withColumn("part", F.floor(F.col("seq") / SEQ_PART))
    reset_seq = F.when(F.col("reset"), F.col("seq"))
    earlier = Window.partitionBy(*KEY).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*KEY, "part").agg(F.max(reset_seq).alias("_last")).select(*KEY, "part", F.max("_last").over(earlier).alias("_before"))
    inside = Window.partitionBy(*KEY, "part").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = F.coalesce("_inside", "_before", F.lit(PRIOR))
    return rows.withColumn("_inside", F.max(reset_seq).over(inside)).join(parts.hint("merge"), [*KEY, "part"]).select(*written.columns, since.alias("since"))


def change_log(prior: DataFrame, written: DataFrame) -> DataFrame:
    """The state rows after each message, for the rows of ``writes``; stored details win over later ones."""
    rows = with_last_reset(written)
    entries = rows.select(*KEY, "since", "seq", F.explode("details").alias("k", "v")).unionByName(
        conform_state(prior).select(*KEY, F.lit(PRIOR).alias("since"), F.lit(PRIOR).alias("seq"), F.explode("details").alias("k", "v"))
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    added = (
        entries.groupBy(*KEY, "since", "k")
        .agg(F.min(F.struct("seq", "v")).alias("first"))
        .groupBy(*KEY, "since")
        .agg(F.collect_list(F.struct("first.seq", "k", "first.v")).alias("added"))
        .withColumn("_salt", salts)
    )
    there = F.filter(F.coalesce("added", F.array().cast(added.schema["added"].dataType)), lambda e: e["seq"] <= F.col("seq"))
    return (
        rows.withColumn("_salt", F.pmod(F.hash("seq"), F.lit(SALTS)))
        .join(added.hint("merge"), [*KEY, "since", "_salt"], "left")
        .select(
            *[F.col(c).cast("int").alias(c) for c in KEY],
            F.map_from_entries(F.transform(there, lambda e: F.struct(e["k"], e["v"]))).alias("details"),
            timefmt.to_millis(F.col("clock")).alias("event_timestamp"),
            "name", "seq", "topic",
        )
    )
