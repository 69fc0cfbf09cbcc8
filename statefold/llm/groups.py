"""Distributed helpers shared by the operators: saved tables, totals, bounded groups, components.

Everything here works on narrow rows and keeps no whole group in one task: totals are cut
into buckets, large groups into pairs of blocks, and components are found by contraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.session import scratch_dir

#: Buckets into which each group's rows are cut by hash before they are ranked.
BUCKET_BITS = 10


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to a new folder under the shared checkpoint folder and read them back.

    The written rows no longer depend on the plan that made them, so a lost executor can't
    change ids or orders that later steps rely on.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come before each row.

    ``order`` is a column of 64-bit hashes; equal hashes are ordered by value. Rows are summed
    per bucket of the hash first, so no task sorts a whole group.
    """
    bucket = F.shiftrightunsigned(F.col(order), 64 - BUCKET_BITS)
    df = df.withColumn("_bucket", bucket)
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(F.col(group).alias("_group"), F.col("_bucket"))
        .agg(F.sum(value).alias("_sum"))
        .select("_group", F.col("_bucket").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(order, value).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = local.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_group", "_at", "_offset", "_local", "_bucket")


def bounded_groups(items: DataFrame, keys: Sequence[str], item: Column, cap: int) -> DataFrame:
    """Deal rows into groups of at most about ``2 * cap`` rows in which all pairs of a key meet.

    Keys with one row are left out. A key with more than ``cap`` rows is cut into blocks, and
    each pair of blocks is a group of its own. Adds ``blocks``, ``block`` (the row's own) and the pair
    ``low``, ``high``; two rows of different blocks meet once, where low and high are theirs.
    The sizes are written first, so that the join to them can split the rows of a frequent key.
    """
    sizes = saved(items.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "group-sizes")
    blocks = F.ceil(F.col("_n") / cap).cast("int")
    dealt = (
        items.join(sizes, list(keys))
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_n", "_other")
        .withColumnRenamed("_blocks", "blocks")
    )
    return dealt.repartition(*keys, "low", "high")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges ``a``, ``b``: rows ``node``, ``component``.

    ``component`` is the smallest node reachable. In each round every node joins the
    neighbour (or itself) with the smallest random priority and the edges are contracted,
    which leaves a fraction of the nodes; the rounds grow with the logarithm of the input.
    """
    live = saved(edges.select("a", "b").where("a != b").distinct(), "edges")
    labels = saved(live.select(F.col("a").alias("node")).union(live.select("b")).distinct().withColumn("label", F.col("node")), "labels")
    turn = 0
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("n"))
        parents = both.groupBy("a").agg(F.min(rank("b")).alias("m")).select(
            F.col("a").alias("_old"), F.least(F.col("m"), rank("a"))["n"].alias("_new")
        )
        parents = saved(parents.where("_old != _new"), "parents")
        left, right = parents.toDF("a", "_a"), parents.toDF("b", "_b")
        live = saved(
            live.join(left, "a", "left").join(right, "b", "left")
            .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"))
            .where("a != b").distinct(),
            "edges",
        )
        labels = saved(
            labels.join(parents.toDF("label", "_l"), "label", "left").select("node", F.coalesce("_l", "label").alias("label")),
            "labels",
        )
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def keep_rows(df: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``df`` that stay, for decisions of ``doc_id, text_key`` with one row per row kept.

    ``text_key`` is the hash of the text as it came. Of rows that agree in both, as many stay as
    ``kept`` has.
    """
    stays = kept.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    rows = df.withColumn("_text_key", F.xxhash64("text"))
    rows = rows.join(stays, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
    nth = F.row_number().over(Window.partitionBy("_id", "_key").orderBy(F.lit(0)))
    return rows.withColumn("_nth", nth).where("_nth <= _n").select(*df.columns)
