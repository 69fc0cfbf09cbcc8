"""How filters interact: what each removes in every order, and how much of it others remove as well.

Whether a text repeats an earlier one is the only filter that needs other documents. A counting Bloom
filter clears most texts first: every text adds one to two counters, each task adds up its own, and the
shuffle merges them. A text with a counter of its own has no copy. Only the rest are shuffled to find the
smallest id of each text. The failures of a document are a string of filter letters; documents are counted
by that string, and all orders of the filters are read off the counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.llm.groups import saved

#: Counters for each text. More of them clear more texts; the result is the same.
COUNTERS_PER_TEXT = 16

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = re.compile(rb"[#$%&*|]")


def failures(text: bytes, n_chars: int) -> str:
    """The letters of the filters that a text fails by itself.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of the characters are capitals.
    D: has a character of ``#$%&*|``. Words are divided by ASCII white space.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 2 * n_chars,
        "D": MARKUP.search(text) is not None,
    }
    return "".join(letter for letter, fails in failed.items() if fails)


def judged(documents: DataFrame) -> DataFrame:
    """``doc_id, part, fails, digest`` of every document; the only step that reads the texts."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text, n_chars in zip(batch["text"], batch["n_chars"].to_pylist(), strict=True):
                fails.append(failures(text.as_py(), n_chars))
                digests.append(hashlib.sha256(text.as_buffer()).digest())
            columns = [batch["doc_id"], batch["part"], pa.array(fails, pa.string()), pa.array(digests, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "part", "fails", "digest"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.cast("binary").alias("text"), F.char_length(text).alias("n_chars")
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {kind}, part string, fails string, digest binary")


def possible_repeats(rows: DataFrame, counters: int) -> DataFrame:
    """The rows whose ``digest`` may occur again: all that do, and a few whose counters others share."""
    counter = lambda k: F.pmod(F.xxhash64(F.lit(k), "digest"), F.lit(counters))
    counts = rows.select(F.explode(F.array(counter(0), counter(1))).alias("counter")).groupBy("counter").count()
    shared = saved(counts.where("count > 1").select("counter"), "shared-counters")
    for k in (0, 1):
        rows = rows.withColumn("counter", counter(k)).join(shared, "counter", "left_semi").drop("counter")
    return rows


def repeats(rows: DataFrame) -> DataFrame:
    """The rows whose text also has a smaller doc_id; rows without an id repeat nothing."""
    possible = saved(possible_repeats(rows, COUNTERS_PER_TEXT * max(1, rows.count())), "possible-repeats")
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = saved(first.where("first < last").drop("last"), "first-copies")
    return possible.join(first, "digest").where("doc_id > first").drop("first")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and the filters they fail (``fails``): ``docs``, ``good`` and ``toxic`` ones.

    A repeat is counted once without filter E, once with it, and taken off the first count again.
    """
    label = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("long").alias({"quality": "good"}.get(c, c))
    labels = saved(labels.where("doc_id is not null").groupBy("doc_id").agg(label("quality"), label("toxic")), "labels")
    rows = saved(judged(documents).join(labels, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")
    again = saved(repeats(rows), "repeats")
    signed = lambda df, fails, sign: df.select("part", fails.alias("fails"), F.lit(sign).alias("docs"), (sign * F.col("good")).alias("good"), (sign * F.col("toxic")).alias("toxic"))
    changes = signed(again, F.col("fails"), -1).union(signed(again, F.concat("fails", F.lit("E")), 1))
    counts = signed(rows, F.col("fails"), 1).union(changes)
    return counts.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of all orders, for each source.

    The filters are those of ``failures`` and E: the text is that of a smaller doc_id, in whatever source
    and removed or not. One row for each ``part`` (the source; null is empty), ``filter_order`` and ``step``:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but went before),
    ``unique_fails`` (fail only its filter), ``good_lost`` and ``toxic_lost`` (removed here with that label), and
    ``shapley``: what the filter removes in all orders together. Null texts count as empty. Repeated rows count
    each and don't make each other repeats. Other columns are ignored; an empty table gives no rows.
    """
    orders = ["".join(order) for order in permutations("ABCDE")]
    steps = failure_counts(documents, labels).withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len("ABCDE")))))
    without = lambda letters: F.call_function("translate", F.col("fails"), letters, F.lit(""))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    went = without(F.substring("filter_order", F.lit(1), F.col("step") - 1)) != F.col("fails")
    fails = F.contains("fails", own)
    total = lambda condition, column="docs": F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
    rows = steps.groupBy("part", "filter_order", "step").agg(
        F.first(own).alias("_filter"),
        total(~went & ~fails).alias("kept"),
        total(~went & fails).alias("removed"),
        total(went & fails).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"),
        total(~went & fails, "good").alias("good_lost"),
        total(~went & fails, "toxic").alias("toxic_lost"),
    )
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "_filter"))).drop("_filter")
