"""Sharding: rendezvous hashing of stable record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.llm.groups import running_total, saved


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, on which the key has its best draw.

    Every (key, shard) pair has a fixed draw ``-ln(u) / weight`` with ``u`` uniform from their
    hash; the smallest wins. A shard with twice the weight takes twice the keys. Another shard
    added at the end takes keys only into itself. A shard of weight 0 takes none. A null key is
    a key like any other.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Place every row: ``<key>, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes (none if null) plus 8. Rows with equal keys share a
    shard; ``slot`` numbers a shard's rows from 0 without gaps. ``grown_shard`` is the place
    with the weights ``grown`` (default: one more shard of the last weight). Other columns are
    ignored; an empty table gives no rows.
    """
    grown = list(grown) if grown is not None else [*weights, weights[-1]]
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = df.select(
        F.col(key).alias("_key"),
        (F.octet_length(data) + F.lit(8)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard"),
    )
    rows = rows.withColumn("_order", F.xxhash64("_key", "text_crc32", "size")).withColumn("_one", F.lit(1).cast("long"))
    placed = running_total(saved(rows, "shards"), "shard", "_order", "_one", "slot")
    return placed.select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")
