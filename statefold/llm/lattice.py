"""Near-duplicate vectors by hashing to the E8 lattice.

Each table projects the unit vectors at random to two points in 8 dimensions and decodes each to the
nearest point of the E8 lattice; the two lattice points are the vector's cell. A vector is also
looked up in the neighbouring cells that it lies nearest to. Vectors that meet in a cell are compared
by cosine. Links inside a cell are cut down to those that connect what is connected, components are
found over all tables, and then every pair inside a component is compared once to count the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.groups import bounded_groups, components, saved

#: Vectors compared at once; larger groups are cut into pairs of blocks.
GROUP_CAP = 4096


def nearest_integers(x: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates and an even sum (the lattice D8)."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def decode(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: D8, or D8 moved by a half in every coordinate."""
    whole, half = nearest_integers(x), nearest_integers(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1, 1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    halves = [np.array(s) / 2 for s in product((-1, 1), repeat=8) if np.prod(s) > 0]
    return np.array(steps + halves)


def cells(vectors: np.ndarray, table: int, scale: float, probes: int) -> np.ndarray:
    """The 64-bit cells of each unit vector in one table: its own, then the nearest neighbouring ones."""
    rng, steps = np.random.default_rng([table, vectors.shape[1]]), shortest_vectors()
    x = vectors @ rng.standard_normal((vectors.shape[1], 16)) * scale + rng.uniform(0, 2, 16)
    mix = rng.integers(1, 2**62, 16, dtype=np.int64) * 2 + 1
    points = [decode(x[:, :8]), decode(x[:, 8:])]
    hashed = [(2 * p).astype(np.int64) @ m for p, m in zip(points, (mix[:8], mix[8:]), strict=True)]
    own = hashed[0] + hashed[1]
    # how much nearer a vector lies to each neighbour of either point, and what the step adds to the hash
    gains = np.hstack([(x[:, 8 * k : 8 * k + 8] - points[k]) @ steps.T for k in (0, 1)])
    moves = np.concatenate([(2 * steps).astype(np.int64) @ mix[:8], (2 * steps).astype(np.int64) @ mix[8:]])
    best = np.argpartition(-gains, probes, axis=1)[:, :probes] if probes else np.empty((len(x), 0), dtype=int)
    return np.column_stack([own, own[:, None] + moves[best]])


def unit_rows(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 in double precision."""
    x = np.stack([np.asarray(v, dtype=np.float64) for v in lists.to_numpy(zero_copy_only=False)])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_in_cell(ids: np.ndarray, x: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links of cosine ``least`` or more that connect what is connected, at most one per vector.

    A search from each vector not yet reached: those just reached are compared with all that remain.
    """
    left, reached, links = np.arange(len(ids)), np.empty(0, dtype=np.int64), []
    while len(left):
        if not len(reached):
            reached, left = left[:1], left[1:]
        now, reached = reached[:256], reached[256:]
        near = x[left] @ x[now].T
        hit = near.max(axis=1, initial=-1.0) >= least
        links += zip(ids[left[hit]].tolist(), ids[now[near[hit].argmax(axis=1)]].tolist(), strict=True)
        reached, left = np.append(reached, left[hit]), left[~hit]
    return links


def links_of(x: np.ndarray, block: np.ndarray, copies: np.ndarray, across: bool, least: float) -> np.ndarray:
    """How many vectors each is linked to, copies counted; ``across``: only those of another block."""
    counts = np.zeros(len(x), dtype=np.int64)
    for at in range(0, len(x), 256):
        linked = x[at : at + 256] @ x.T >= least
        if across:
            linked &= block[at : at + 256, None] != block
        else:
            linked[np.arange(len(linked)), np.arange(at, at + len(linked))] = False
        counts[at : at + 256] = linked @ copies
    return counts


def near_vectors(
    df: DataFrame, least: float = 0.93, tables: int = 8, scale: float = 0.55, probes: int = 4
) -> DataFrame:
    """For every vector its links: ``vec_id, n_links, component_id, kept``.

    Vectors with the same ``label`` are linked from a cosine of ``least`` on, in double precision.
    ``component_id`` is the smallest vec_id reachable over links, itself included, and ``kept`` marks
    it. Vectors that are null, zero or hold a null or non-finite component are linked with nothing,
    and neither are those with a null label or of different lengths. Repeated rows are vectors of
    their own. Other columns are ignored; an empty table gives no rows.

    A larger ``scale`` makes finer cells, for more vectors per label, and needs more ``tables``.
    """
    rows = saved(
        df.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", F.col("embedding").cast("array<double>")),
        "vectors",
    )
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    usable = rows.where(finite & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull())
    same = ["label", "embedding"]
    copies = usable.groupBy(*same).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(copies.withColumn("dims", F.size("embedding")), "distinct-vectors")

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in batch["dims"].unique():
                part = pa.Table.from_batches([batch]).filter(pa.compute.equal(batch["dims"], dims))
                x, first = unit_rows(part["embedding"].combine_chunks()), part["first"].to_numpy()
                label = part["label"].combine_chunks()
                for table in range(tables):
                    found = cells(x, table, scale, probes)
                    at = np.repeat(np.arange(len(x)), found.shape[1])
                    columns = [pa.array(first[at]), label.take(pa.array(at)), pa.array(np.full(len(at), dims.as_py(), np.int32))]
                    columns += [pa.array(np.full(len(at), table, np.int32)), pa.array(found.ravel())]
                    yield pa.record_batch(columns, ["first", "label", "dims", "table", "cell"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch["members"]:
                links += linked_in_cell(members.values.field("first").to_numpy(), unit_rows(members.values.field("embedding")), least)
            pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, across in zip(batch["members"], batch["across"].to_pylist(), strict=True):
                get = members.values.field
                n = links_of(unit_rows(get("embedding")), get("block").to_numpy(), get("copies").to_numpy(), across, least)
                yield pa.record_batch([get("first"), pa.array(n)], ["first", "links"])

    label = df.schema["label"].dataType.simpleString()
    postings = distinct.select("first", "label", "embedding", "dims").mapInArrow(
        posted, f"first long, label {label}, dims int, table int, cell long"
    )
    where = ["label", "dims", "table", "cell"]
    met = bounded_groups(postings, where, F.col("first"), GROUP_CAP).join(distinct.select("first", "embedding"), "first")
    lists = met.groupBy(*where, "low", "high").agg(F.collect_list(F.struct("first", "embedding")).alias("members"))
    groups = components(lists.select("members").mapInArrow(linked, "a long, b long"))
    grouped = saved(
        distinct.join(groups, distinct["first"] == groups["node"], "left").select(
            "label", "embedding", "first", "copies", F.coalesce("component", "first").alias("component")
        ),
        "vector-groups",
    )
    compared = (
        bounded_groups(grouped, ["component"], F.col("first"), GROUP_CAP)
        .groupBy("component", "low", "high")
        .agg(F.collect_list(F.struct("first", "embedding", "block", "copies")).alias("members"))
        .select("members", (F.col("low") != F.col("high")).alias("across"))
    )
    links = compared.mapInArrow(counted, "first long, links long").groupBy("first").agg(F.sum("links").alias("links"))
    per_vector = grouped.join(links, "first", "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    # the usable rows find their distinct vector again; the others stay alone
    key = F.when(finite & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull(), F.col("embedding"))
    keyed = rows.select("row", "vec_id", "label", key.alias("embedding"))
    found = saved(
        keyed.join(per_vector, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left").select(
            "row", "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", -1 - F.col("row")).alias("component")
        ),
        "vector-links",
    )
    smallest = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return found.join(smallest, "component").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )
