"""Removal of long byte strings that occur more than once, with suffix arrays over shards.

A suffix array of all texts does not fit one machine, so equal strings are brought together first.
Every string of the wanted length holds an anchor: the place of the smallest hash of a few bytes in
it. Equal strings have the same anchor. The strings of a text that share an anchor form a segment, a
few hundred bytes long. Segments that are equal as a whole repeat throughout and are settled by
counting. Only where an anchor has several different segments, as at the edges of a repeated passage,
are their bytes dealt to shards by anchor, and each shard builds its suffix array by induced sorting
and compares the common prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.groups import bounded_groups, saved
from statefold.llm.suffix_arrays import repeated_starts

ANCHOR_BYTES = 48

#: Segments of one anchor that a suffix array takes at once; more are cut into pairs of blocks.
SEGMENTS_CAP = 2048

#: Bytes of segments in one suffix array.
SHARD_BYTES = 1 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on, from hashes of powers of two."""
    power, width = (text.astype(np.uint64) + np.uint64(1)) * MIX, 1
    found, at = None, 0
    while length:
        if length & 1:
            part = power[at:]
            found = part if found is None else (found[: len(part)] * np.uint64(3) ^ (found[: len(part)] >> np.uint64(29))) * MIX + part
            at += width
        length >>= 1
        if length:
            left = power[:-width]
            power = (left ^ (left >> np.uint64(31))) * MIX + power[width:]
            width *= 2
    return found


def first_smallest(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of hashes the position of its smallest one, the first of equals."""
    best, width = np.arange(len(hashes)), 1
    while width < window:
        step = min(width, window - width)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        width += step
    return best


def segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text: their hash, the hash of the segment, and its first and last string's start."""
    none = np.empty(0, dtype=np.int64)
    if len(text) < length:
        return none, none, none, none
    data = np.frombuffer(text, dtype=np.uint8)
    hashes = window_hashes(data, ANCHOR_BYTES)
    anchors = first_smallest(hashes, length - ANCHOR_BYTES + 1)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(anchors)) - 1
    whole = [hashlib.blake2b(text[a : b + length], digest_size=8).digest() for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return hashes[anchors[first]].view(np.int64), np.frombuffer(b"".join(whole), dtype=np.int64), first, last


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def without(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[int, int, str]:
    """Bytes removed, runs removed and the hash of the rest, when all strings that start in the ranges go."""
    depth = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, last + length, -1)
    gone = np.cumsum(depth[:-1]) > 0
    rest = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
    return int(gone.sum()), len(runs(gone)[0]), hashlib.sha256(rest).hexdigest()


def remove_repeated(df: DataFrame, length: int = 200) -> DataFrame:
    """What stays of every text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in the same text or
    another; strings are judged on the texts as they came. ``n_spans`` counts the runs removed, and
    ``kept_sha256`` hashes what is left. Null texts count as empty; texts shorter than ``length`` stay.
    Other columns are ignored; an empty table gives no rows. ``length`` is at least 64.
    """
    kind = df.schema["doc_id"].dataType.simpleString()
    key = ["x", "y"]
    texts = df.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).select(
        "doc_id", "text", F.xxhash64("text", F.lit(0)).alias("x"), F.xxhash64(F.lit(1), "text").alias("y")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = [segments(t.as_py(), length) for t in part["text"]]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.record_batch(
                    [part["x"].take(row), part["y"].take(row), *map(pa.array, columns[:2]), *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                    ["x", "y", "anchor", "segment", "first", "last"],
                )

    every = saved(
        texts.select("text", *key).mapInArrow(cut, "x long, y long, anchor long, segment long, first int, last int"), "segments"
    )
    # counts are written before they are joined: a join of two shuffled tables can split a frequent anchor
    several_rows = lambda df: df.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = saved(several_rows(every), "shared-anchors")
    found = saved(every.join(shared, "anchor", "left_semi"), "shared-segments")
    distinct = saved(
        found.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct(*key, "first", "last")).alias("at")),
        "distinct-segments",
    )
    several = saved(several_rows(distinct), "varied-anchors")
    copies = texts.select("doc_id", *key).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("owner"))
    copied = saved(copies.where("copies > 1"), "copied-texts")

    # whole segments that occur again
    again = distinct.where("uses > 1").select("anchor", "segment")
    whole = found.join(again, ["anchor", "segment"]).select(*key, "first", "last")

    # segments that may share a part with others of their anchor
    wanted = distinct.join(several, "anchor").select("anchor", "uses", "at.*")
    by_text = wanted.groupBy(*key).agg(F.collect_list(F.struct("anchor", "uses", "first", "last")).alias("wanted"))
    owners = texts.join(copied.select(*key, "owner"), key, "left").where("owner is null or owner = doc_id")

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, text, parts in zip(batch["x"], batch["y"], batch["text"], batch["wanted"], strict=True):
                text, get = text.as_py(), parts.values.field
                first = get("first")
                ends = (get("last").to_numpy() + length).tolist()
                pieces = [text[a:b] for a, b in zip(first.to_pylist(), ends, strict=True)]
                same = lambda value, n=len(pieces): pa.array(np.full(n, value.as_py(), dtype=np.int64))
                yield pa.record_batch(
                    [same(x), same(y), get("anchor"), get("uses"), first, pa.array(pieces, pa.binary())],
                    ["x", "y", "anchor", "uses", "first", "bytes"],
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(members: list[pa.StructArray]) -> pa.RecordBatch:
            whole = pa.concat_arrays(members)
            get = lambda name: whole.field(name)
            rows = [runs(r) for r in repeated_starts(get("bytes").to_pylist(), length)]
            sizes = np.where(get("uses").to_numpy() == 1, [len(r[0]) for r in rows], 0)
            row = np.repeat(np.arange(len(rows)), sizes)
            ranges = [np.concatenate([np.empty(0, np.int64), *(r[k] for r, n in zip(rows, sizes, strict=True) if n)]) for k in (0, 1)]
            start = get("first").to_numpy()[row]
            return pa.record_batch(
                [get("x").take(pa.array(row)), get("y").take(pa.array(row)), *(pa.array((start + r).astype(np.int32)) for r in ranges)],
                ["x", "y", "first", "last"],
            )

        waiting, size = [], 0
        for batch in batches:
            for members, alone in zip(batch["members"], batch["alone"].to_pylist(), strict=True):
                if alone:  # its segments are in other groups too
                    yield shard([members.values])
                    continue
                waiting.append(members.values)
                size += pc.sum(pc.binary_length(members.values.field("bytes"))).as_py()
                if size >= SHARD_BYTES:
                    yield shard(waiting)
                    waiting, size = [], 0
        if waiting:
            yield shard(waiting)

    pieces = owners.join(by_text, key).select(*key, "text", "wanted").mapInArrow(
        sliced, "x long, y long, anchor long, uses long, first int, bytes binary"
    )
    item = F.xxhash64(*key, "first")
    groups = (
        bounded_groups(saved(pieces, "pieces"), ["anchor"], item, SEGMENTS_CAP)
        .groupBy("anchor", "low", "high")
        .agg(F.collect_list(F.struct(*key, "uses", "first", "bytes")).alias("members"), F.max("blocks").alias("blocks"))
        .select("members", (F.col("blocks") > 1).alias("alone"))
    )
    partly = groups.mapInArrow(compared, "x long, y long, first int, last int")

    ranges = (
        whole.union(partly).join(copied.select(*key), key, "left_anti")
        .groupBy(*key).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
        .withColumn("copied", F.lit(False))
    )
    everything = copied.select(*key, F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"), F.lit(True).alias("copied"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts, copied in zip(batch["text"], batch["ranges"], batch["copied"].to_pylist(), strict=True):
                text = text.as_py()
                if copied and len(text) >= length:
                    first, last = np.array([0]), np.array([len(text) - length])
                elif parts.is_valid:
                    first, last = parts.values.field("first").to_numpy(), parts.values.field("last").to_numpy()
                else:
                    first = last = np.empty(0, dtype=np.int64)
                rows.append((len(text), *without(text, first, last, length)))
            n_bytes, n_removed, n_spans, digests = zip(*rows, strict=True) if rows else ([], [], [], [])
            counts = [pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)]
            yield pa.record_batch(
                [batch["doc_id"], *counts, pa.array(digests, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    return (
        texts.join(ranges.unionByName(everything), key, "left")
        .select("doc_id", "text", "ranges", "copied")
        .mapInArrow(removed, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    )
