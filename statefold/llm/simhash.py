"""SimHash near-copies by an inverted index on the positions and values of fingerprint bytes.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of their 8 bytes in place.
Single bytes are poor index terms, since each occurs in 1 of 256 fingerprints. The postings are
therefore kept for sets of 4 byte positions: the 14 planes of the cube whose corners are the 8
positions. Any 3 corners lie in one plane and the opposite plane holds none of them, so fingerprints
with 3 unequal bytes meet under a set of 4 equal ones. In each posting list the equal bytes of a
pair are counted, pairs below the guaranteed number go, and the bits of the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.groups import bounded_groups, components, saved

MAX_BITS = 3
SHINGLE_WORDS = 3

#: The sets of 4 byte positions whose numbers cancel under exclusive or.
PLANES = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]

#: Fingerprints compared at once; larger posting lists are cut into pairs of blocks.
LIST_CAP = 4096


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as an unsigned integer.

    Words are split at ASCII white space and A-Z lower-cased. Each shingle, repeats included, votes
    with the bits of its XXH64 (seed 42); a bit is set if over half of them have it. A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def linked_in_list(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in one posting list, at most one per fingerprint.

    A search from each fingerprint not yet reached: the frontier is compared with all that remain.
    """
    same_bytes = 8 - max_bits
    left, links = np.unique(prints), []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.full(len(left), -1)
            for i in range(len(frontier)):
                unlike = left ^ frontier[i]
                tally = (unlike.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                enough = np.flatnonzero((tally >= same_bytes) & (near < 0))
                near[enough[np.bitwise_count(unlike[enough]) <= max_bits]] = i
            hit = near >= 0
            links += zip(left[hit].astype(np.int64).tolist(), frontier[near[hit]].astype(np.int64).tolist(), strict=True)
            frontier, left = left[hit], left[~hit]
    return links


def near_copies(df: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For every row its fingerprint and group: ``doc_id, text_key, group, fingerprint, component_id``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` (3 at most) bits;
    ``group`` is the same for all rows of a group; ``component_id`` is the smallest doc_id reachable
    over links. Null texts count as empty, and texts
    without words have fingerprint 0, linked like any other. Rows with null ids are grouped like
    others but name a group only if it has no other id. Other columns are ignored; an empty table
    gives no rows.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds all pairs within 3 bits only")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))], ["doc_id", "text_key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = (x.values.to_numpy().view(np.uint64) for x in batch["prints"])
            links = np.array([x for prints in lists for x in linked_in_list(prints, max_bits)], dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    keyed = df.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = df.schema["doc_id"].dataType.simpleString()
    rows = saved(keyed.mapInArrow(hashed, f"doc_id {kind}, text_key long, print long"), "fingerprints")
    distinct = rows.select("print").distinct()
    byte = lambda i: F.shiftrightunsigned(F.col("print"), 8 * i).bitwiseAND(F.lit(255))
    postings = [
        F.struct(F.lit(n).alias("plane"), sum(byte(i) * (1 << 8 * k) for k, i in enumerate(plane)).alias("bytes"))
        for n, plane in enumerate(PLANES)
    ]
    indexed = distinct.select("print", F.inline(F.array(*postings)))
    lists = (
        bounded_groups(indexed, ["plane", "bytes"], F.col("print"), LIST_CAP)
        .groupBy("plane", "bytes", "low", "high")
        .agg(F.collect_list("print").alias("prints"))
        .select("prints")
    )
    groups = components(lists.mapInArrow(linked, "a long, b long"))
    joined = saved(
        rows.join(groups, rows["print"] == groups["node"], "left").select(
            "doc_id", "text_key", "print", F.coalesce("component", "print").alias("group")
        ),
        "groups",
    )
    smallest = joined.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "group").select(
        "doc_id", "text_key", "group", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
