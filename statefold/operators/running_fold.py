"""Fold new messages into rows that remember when each value came.

The rows of the state table alone don't tell whether a late message comes before or after what they hold.
A running row therefore keeps, beside its details, the ``seq`` that brought each of them, that of its last
event and its last reset, and that after which it exists. Late updates then merge like timely ones: the
earliest value of a detail wins, the latest event gives name and time. Merging the same update again changes
nothing. Only a reset that comes late can't be merged into a row alone, since the row does not hold the values
that lost against older ones; it needs the user's updates since that reset, which the caller adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold import config
from statefold.functions import timefmt
from statefold.operators.fold import EARLIEST, KEY, route_updates

#: ``seqs``: by detail the seq that brought it, without those of the prior state. ``born`` is NULL for a row that is gone.
RUNNING_SCHEMA = T.StructType(
    [
        *config.STATE_SCHEMA.fields,
        T.StructField("seqs", T.MapType(T.StringType(), T.LongType())),
        T.StructField("born", T.LongType()),
        T.StructField("last_reset", T.LongType()),
        T.StructField("last_event", T.LongType()),
    ]
)


def from_prior(state: DataFrame) -> DataFrame:
    """Running rows of a state table that no message has touched yet."""
    known = {"born": F.lit(EARLIEST)}
    return state.select(*[known.get(f.name, F.col(f.name) if f.name in config.STATE_COLUMNS else F.lit(None)).cast(f.dataType).alias(f.name) for f in RUNNING_SCHEMA])


def merge(stored: DataFrame, resets: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The running rows after the messages, with whether they are ``touched``, and the updates without a row.

    ``stored`` holds all rows of the messages' users. If a reset is later in ``seq`` than its row's last
    reset, ``updates`` must hold all of the user's updates since.
    """
    first_last = resets.groupBy(*KEY).agg(
        F.min("seq").alias("_first"), F.max_by(F.struct("seq", "name", timefmt.to_millis(F.col("clock")).alias("at"), "clock"), "seq").alias("_reset")
    )
    keys = stored.join(first_last, KEY, "full").withColumns(
        {
            "born": F.least("born", "_first"),
            # resets that come before the row's last one change nothing but its birth
            "_reset": F.when(F.col("_reset.seq") > F.coalesce("last_reset", F.lit(EARLIEST)), F.col("_reset")),
        }
    ).withColumn("last_reset", F.coalesce("_reset.seq", "last_reset"))
    routed = route_updates(updates, keys.select(*KEY, F.col("born").alias("key_born"), F.col("last_reset").alias("last_reset_seq")))
    is_known = F.coalesce(F.col("user_born") < F.col("seq"), F.lit(False))
    unknown = routed.where(F.coalesce("user_lead", F.lit(True)) & ~is_known).select(*[c for c in updates.columns if c != "group_id"])

    applied = routed.where((F.col("key_born") < F.col("seq")) & (F.col("seq") > F.coalesce("last_reset_seq", F.lit(EARLIEST))))
    event = F.struct("seq", "name", timefmt.to_millis(F.col("clock")).alias("at"))
    entry = F.when(F.col("_k").isNotNull(), F.struct("_k", "_first"))
    brought = (
        applied.select(*KEY, "seq", event.alias("_event"), F.explode_outer("details").alias("_k", "_v"))
        .groupBy(*KEY, "_k")
        .agg(F.min_by(F.struct("seq", "_v"), "seq").alias("_first"), F.max("_event").alias("_event"))
        .groupBy(*KEY)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("_new"), F.max("_event").alias("_event"))
    )

    is_reset = F.col("_reset").isNotNull()
    old = F.transform_values(F.coalesce("details", F.create_map().cast("map<string,string>")), lambda k, v: F.struct(F.coalesce(F.try_element_at("seqs", k), F.lit(EARLIEST)).alias("seq"), v.alias("_v")))
    fresh = F.transform_values(timefmt.initial_details(F.col("_reset.clock")), lambda k, v: F.struct(F.col("_reset.seq").alias("seq"), v.alias("_v")))
    kind = "map<string,struct<seq:bigint,_v:string>>"
    base = F.when(is_reset, fresh.cast(kind)).otherwise(old.cast(kind))
    new = F.coalesce(F.col("_new").cast(kind), F.create_map().cast(kind))
    earlier = lambda k, a, b: F.when(b.isNull() | (a["seq"] <= b["seq"]), a).otherwise(b)
    events = [
        F.when(is_reset, F.struct("_reset.seq", "_reset.name", "_reset.at")),
        F.when(~is_reset & F.col("last_event").isNotNull(), F.struct("last_event", "name", "event_timestamp")),
        F.col("_event"),
    ]
    last = F.greatest(*[e.cast("struct<seq:bigint,name:string,at:timestamp>") for e in events])
    merged = keys.join(brought, KEY, "left").select(
        *KEY, "details", "event_timestamp", "name", "seqs", "born", "last_reset", "last_event",
        F.map_zip_with(base, new, earlier).alias("_all"), last.alias("_last"),
        (is_reset | F.col("_event").isNotNull()).alias("_written"), F.col("_first").isNotNull().alias("_born_again"),
    )
    keep = lambda value, column: F.when(F.col("_written"), value).otherwise(F.col(column)).alias(column)
    rows = merged.select(
        *[F.col(c).cast("int").alias(c) for c in KEY],
        keep(F.transform_values("_all", lambda k, v: v["_v"]), "details"),
        keep(F.col("_last.at"), "event_timestamp"),
        keep(F.col("_last.name"), "name"),
        keep(F.map_filter(F.transform_values("_all", lambda k, v: v["seq"]), lambda k, v: v > EARLIEST), "seqs"),
        "born",
        "last_reset",
        keep(F.col("_last.seq"), "last_event"),
        (F.col("_written") | F.col("_born_again")).alias("touched"),
    )
    return rows, unknown
