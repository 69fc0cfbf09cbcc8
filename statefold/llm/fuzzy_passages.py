"""Passages that repeat across documents with small changes, by collinear chaining.

Texts are read as words, and half of their three-word seeds, chosen by the words alone, are brought together.
Texts that share a rare seed are all paired. The holders of a frequent one are divided by the stretches of words
around it, in every combination, until those that agree are few and can all be paired. Where many agree, one
text stands for them and is paired with each, so that two texts with a frequent passage meet in a third.
The pairs thus grow with the texts.
In each pair of texts the shared seeds that lie in the same order in both are chained:
a chain gains the words it matches and pays for the gaps, and the best predecessor is found with a
Fenwick tree. Chains are then aligned word by word, and long passages that are similar enough are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.groups import saved
from statefold.llm.repeated_bytes import first_smallest, window_hashes

SEED_WORDS = 3

#: Shared seeds at most so many words apart, at the same distance in both texts, are one block.
BLOCK_GAP = 12

#: Seeds and pairs travel in buckets of their hash, one for so many bytes of text, so that a bucket stays as large as it is.
BUCKET_BYTES = 1 << 23

#: Small tables have so many buckets, to keep all tasks busy.
LEAST_BUCKETS = 256

#: So many texts are split into words together.
TEXTS_AT_ONCE = 4096

#: A task gathers so many seeds before it sends them, so that each bucket gets many at once.
SEEDS_AT_ONCE = 1 << 19

#: All texts with a seed, or with a seed and the same stretches around it, are paired if there are no more than this.
RARE = 12

#: Words in each of the stretches around a seed by which the holders of a frequent one are divided.
STRETCH = 12

#: Texts that agree in so many stretches around a seed share about a passage, and are not divided further.
WHOLE = 4

#: What a chain pays for each word it skips in either text.
GAP_COST = 0.25


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's words, which are split at ASCII white space, with A-Z lower-cased."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.values.dictionary_encode()
    different = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) if w else 0 for w in different), np.uint64, len(different))
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    words = hashes[coded.indices.to_numpy()] if len(coded) else hashes
    return [w[w != 0] for w in np.split(words, offsets[1:-1])]


def seeds(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes and places of half of a text's seeds, and for each the stretches of words after it and before it.

    A stretch is a byte, taken from the smallest seed in it, and the nearest one is the highest byte. It is 0 where the text has ended.
    """
    if len(words) < SEED_WORDS:
        return np.empty(0, dtype=np.int64), *[np.empty(0, dtype=np.int32)] * 2, np.empty(0, dtype=np.int16)
    hashes = window_hashes(words, SEED_WORDS)
    smallest = np.maximum(hashes[first_smallest(hashes, min(STRETCH, len(hashes)))] & np.uint64(255), np.uint64(1))
    none = np.zeros(5 * STRETCH, dtype=np.int64)
    stretches = np.concatenate([none, smallest.astype(np.int64), none])
    half = np.flatnonzero(hashes >> np.uint64(20) & np.uint64(1))
    at = np.sort(half[np.unique(hashes[half], return_index=True)[1]])  # a text counts once for a seed
    inside = at + len(none)
    after = sum(stretches[inside + SEED_WORDS + k * STRETCH] << 24 - 8 * k for k in range(4))
    before = sum(stretches[inside - (k + 1) * STRETCH] << 8 - 8 * k for k in range(2))
    return hashes[at].view(np.int64), at.astype(np.int32), after.astype(np.uint32).view(np.int32), before.astype(np.uint16).view(np.int16)


def partners(seed: np.ndarray, key: np.ndarray, place: np.ndarray, after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of texts that share a seed: the smaller key, the larger one, and the seed's place in each.

    Groups that are too large to pair all their texts are divided by one more stretch, each in turn. The text with the
    smallest key stands for those that agree in a stretch, so it is mostly the same one for all seeds of a passage.
    """
    order = np.lexsort((place, key, seed))
    new = np.append(True, (np.diff(seed[order]) != 0) | (np.diff(key[order]) != 0))[: len(order)]
    rows = order[new]
    stretches = [(side >> shift & 255).astype(np.uint8) for side, shifts in ((before, (0, 8)), (after, (24, 16, 8, 0))) for shift in shifts]
    found, waiting = [], [(rows, seed[rows], 0, 0)]

    def pair(one: np.ndarray, two: np.ndarray) -> None:
        found.append(np.minimum(one, two) * len(key) + np.maximum(one, two))

    while waiting:
        rows, group, following, agreed = waiting.pop()
        first = np.flatnonzero(np.append(True, np.diff(group) != 0)[: len(group)])
        size = np.diff(np.append(first, len(group)))
        group = np.repeat(np.arange(len(size)), size)
        few, many = (np.repeat(s, size) for s in ((size > 1) & (size <= RARE), size > RARE))
        some, their = rows[few], group[few]
        for step in range(1, RARE):
            same = their[:-step] == their[step:]
            pair(some[:-step][same], some[step:][same])
        if agreed:
            pair(rows[first[group[many]]], rows[many])
        rows, group = rows[many], group[many]
        for i in range(following, len(stretches) if len(rows) and agreed < WHOLE else 0):
            stretch = stretches[i][rows]
            inside = np.flatnonzero(stretch)
            narrower = group[inside] << 8 | stretch[inside]
            by = np.argsort(narrower, kind="stable")  # the smallest key stays the first of its group
            waiting.append((rows[inside][by], narrower[by], i + 1, agreed + 1))
    # several stretches can bring the same two texts together, and the one that stands for others is among them
    one, two = np.divmod(np.unique(np.concatenate(found)), max(1, len(key)))
    one, two = one[one != two], two[one != two]
    turn = key[one] > key[two]
    one, two = np.where(turn, two, one), np.where(turn, one, two)
    return key[one], key[two], place[one], place[two]


def pair_hashes(key: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of keys, which are hashes themselves."""
    return key * 3 + (other ^ other >> 29) * 5


def halves(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The low and the high 16 bits of places; the high ones are nearly all zero, so that they hardly take room."""
    return places.astype(np.uint16).view(np.int16), (places >> 16).astype(np.int16)


def joined(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The places of which these are the halves."""
    return high.astype(np.int64) << 16 | low.view(np.uint16)


def bucketed(hashes: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The columns' values as one row of lists for each ``bucket`` of the hashes' upper halves."""
    bucket = (hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    names, first = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns.values()]
    return pa.record_batch([pa.array(names.astype(np.int32)), *lists], ["bucket", *columns])


def flat(part: pa.Table, *columns: str) -> list[np.ndarray]:
    """All values of columns that hold lists."""
    return [pc.list_flatten(part[c]).to_numpy() for c in columns]


def likely(pair: np.ndarray, place: np.ndarray, there: np.ndarray, words: int) -> np.ndarray:
    """The pairs with shared seeds far enough apart, but within a passage and at about the same distance in both texts."""
    order = np.lexsort((place, pair))
    pair, shift = pair[order], (there - place)[order]
    at = (pair << 32) + place[order]
    apart = words * 2 // 5 - SEED_WORDS + 1
    one, other, found = np.arange(len(at)), np.searchsorted(at, at + apart), []
    while len(one):
        near = other < len(at)
        near[near] = at[other[near]] - at[one[near]] <= words
        one, other = one[near], other[near]
        fits = np.abs(shift[other] - shift[one]) <= words // 4
        found.append(pair[one[fits]])
        one, other = one[~fits], other[~fits] + 1
    return np.unique(np.concatenate([pair[:0], *found]))


def shared_seeds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all seeds of a text that another has too, with the first and the last place there."""
    one, two = window_hashes(a, SEED_WORDS), window_hashes(b, SEED_WORDS)
    order = np.argsort(two, kind="stable")
    two = two[order]
    low, high = np.searchsorted(two, one), np.searchsorted(two, one, side="right")
    at = np.flatnonzero(high > low)
    more = at[high[at] > low[at] + 1]
    return np.append(at, more), np.append(order[low[at]], order[high[more] - 1])


def blocks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared seeds joined where they follow each other at the same distance in both texts: rows a, b, words."""
    order = np.lexsort((a, a - b))
    a, b = a[order], b[order]
    new = np.append(True, (np.diff(a - b) != 0) | (np.diff(a) > BLOCK_GAP))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(a)) - 1
    return np.column_stack([a[first], b[first], a[last] - a[first] + SEED_WORDS])


def chains(parts: np.ndarray, least: float) -> list[list[tuple[int, int, int]]]:
    """Chains of blocks that rise in both texts, best first, each block in one chain.

    The gap cost is linear, so the best predecessor is the one with the highest score plus the cost of
    its end, among those that end before the block in both texts: a prefix maximum in a Fenwick tree.
    """
    parts = parts[np.lexsort((parts[:, 1], parts[:, 0]))].tolist()
    ends = sorted({b + n for _, b, n in parts})
    rank = {end: i + 1 for i, end in enumerate(ends)}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ends) + 1)
    score, before = [0.0] * len(parts), [-1] * len(parts)
    waiting = sorted(range(len(parts)), key=lambda i: parts[i][0] + parts[i][2])
    done = 0
    starts = np.searchsorted(ends, [b for _, b, _ in parts], side="right").tolist()
    for i, (a, b, n) in enumerate(parts):
        while parts[waiting[done]][0] + parts[waiting[done]][2] <= a:
            j = waiting[done]
            a_end, b_end = parts[j][0] + parts[j][2], parts[j][1] + parts[j][2]
            entry, at = (score[j] + GAP_COST * (a_end + b_end), j), rank[b_end]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
            done += 1
        best, at = (float("-inf"), -1), starts[i]
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + b)
        score[i], before[i] = (n + gain, best[1]) if gain > 0 else (float(n), -1)
    found, used = [], set()
    for i in sorted(range(len(parts)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(tuple(parts[i]))
            i = before[i]
        if chain and sum(n for _, _, n in chain) >= least:
            found.append(chain[::-1])
    return found


def common_places(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """The places in both runs of words of a longest common subsequence.

    A row of the usual table is one integer: a bit is 0 where the length grows at that word of ``b``.
    """
    where: dict[int, int] = {}
    for j, word in enumerate(b.tolist()):
        where[word] = where.get(word, 0) | 1 << j
    every = row = (1 << len(b)) - 1
    rows = [row]
    for word in a.tolist():
        same = row & where.get(word, 0)
        row = (row + same | row - same) & every
        rows.append(row)
    i, j, left, right = len(a), len(b), [], []
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if rows[i] >> j - 1 & 1:
            j -= 1
            left.append(i)
            right.append(j)
    return left[::-1], right[::-1]


def aligned(chain: list[tuple[int, int, int]], a: np.ndarray, b: np.ndarray, margin: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the words that both texts share along a chain, in its gaps, and up to ``margin`` words around it."""
    a0, b0 = chain[0][:2]
    while a0 and b0 and a[a0 - 1] == b[b0 - 1]:
        a0, b0 = a0 - 1, b0 - 1
    a1, b1 = chain[-1][0] + chain[-1][2], chain[-1][1] + chain[-1][2]
    while a1 < len(a) and b1 < len(b) and a[a1] == b[b1]:
        a1, b1 = a1 + 1, b1 + 1
    first, last = chain[0][:2], (chain[-1][0] + chain[-1][2], chain[-1][1] + chain[-1][2])
    solid = [(a0, b0, first[0] - a0), *chain, (*last, a1 - last[0])]
    at, bt = max(0, a0 - margin), max(0, b0 - margin)
    left, right = [], []
    for x, y, n in [*solid, (min(len(a), a1 + margin), min(len(b), b1 + margin), 0)]:
        if x > at and y > bt:
            i, j = common_places(a[at:x], b[bt:y])
            left.append(np.array(i, dtype=np.int64) + at)
            right.append(np.array(j, dtype=np.int64) + bt)
        same = np.flatnonzero(a[x : x + n] == b[y : y + n])
        left.append(same + x)
        right.append(same + y)
        at, bt = x + n, y + n
    return np.concatenate(left), np.concatenate(right)


def similar_parts(left: np.ndarray, right: np.ndarray, words: int, least: float) -> list[tuple[int, int, int, float]]:
    """The passages in an alignment: first word, number of words, first word in the other text, similarity.

    A passage starts and ends with a shared word. One that is as long as it can be starts and ends with a whole run of
    shared words, so only runs are tried. From each the farthest end is taken at which the passage is still similar enough
    in both texts; of these, as few are kept as hold every word that any of them holds.
    """
    if len(left) < words * least:
        return []
    cut = np.flatnonzero((np.diff(left) != 1) | (np.diff(right) != 1))
    first, last = np.append(0, cut + 1), np.append(cut, len(left) - 1)
    ends = [last + 1 - least * (side[last] + 1) + 1e-6 for side in (left, right)]
    starts = [first - least * side[first] for side in (left, right)]
    reach = np.full(len(first), -1)
    for i in range(len(first)):
        fits = np.flatnonzero((ends[0][i:] >= starts[0][i]) & (ends[1][i:] >= starts[1][i]))
        if len(fits) and left[last[i + fits[-1]]] - left[first[i]] + 1 >= words:
            reach[i] = i + fits[-1]
        if i == 0 and reach[0] == len(first) - 1:
            break
    size = last - first + 1
    gap = np.maximum(left[first[1:]] - left[last[:-1]], right[first[1:]] - right[last[:-1]]) - 1
    found, i = {}, 0
    while i < len(reach):
        if reach[i] < 0:
            i += 1
            continue
        low, high = i, int(reach[i])
        # shared words that stand far from the passage are there by chance
        while low < high and size[low] < gap[low] and left[last[high]] - left[first[low + 1]] + 1 >= words:
            low += 1
        while low < high and size[high] < gap[high - 1] and left[last[high - 1]] - left[first[low]] + 1 >= words:
            high -= 1
        s, e = first[low], last[high]
        n = int(left[e] - left[s] + 1)
        found[int(left[s]), n, int(right[s])] = float((e - s + 1) / max(n, right[e] - right[s] + 1))
        later = reach[i + 1 : reach[i] + 2]
        i = i + 1 + int(later.argmax()) if len(later) and later.max() > reach[i] else int(reach[i]) + 1
    return [(*place, similarity) for place, similarity in found.items()]


def repeated_passages(df: DataFrame, words: int = 50, least: float = 0.8) -> DataFrame:
    """Passages that another text has too: ``doc_id, first_word, n_words, other_id, other_first_word, similarity``.

    A passage has at least ``words`` words, starts and ends with a word that it shares with the other text, and shares at
    least ``least`` of its words, in order. A document without such a passage has no row. If many texts have a passage, each
    is reported with one that stands for them, and with some of the others. Documents with equal
    texts are reported with each other as a whole, and the one with the smallest id also stands for the
    text in other rows. Null texts count as empty. Other columns are ignored; an empty table gives no rows.
    """
    texts = df.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    owners = saved(
        texts.groupBy("key").agg(
            F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"), F.count(F.lit(1)).alias("copies"),
            F.max(F.octet_length("text")).alias("size"),
        ),
        "owners",
    )
    buckets = max(LEAST_BUCKETS, (owners.agg(F.sum(F.col("size").cast("long"))).first()[0] or 0) // BUCKET_BYTES)

    def sent(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        seed, key, place, after, before = (np.concatenate(c) for c in zip(*found, strict=True))
        low, high = halves(place)
        # the bucket and these 32 bits tell seeds apart well enough to propose pairs
        columns = {"seed": seed.astype(np.int32), "key": key, "low": low, "high": high, "after": after, "before": before}
        return bucketed(seed, buckets, columns)

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found, size = set(), [], 0
        for batch in batches:
            # of equal texts, a task reads one
            new = [i for i, key in enumerate(batch["key"].to_pylist()) if not (key in seen or seen.add(key))]
            for at in range(0, len(new), TEXTS_AT_ONCE):
                part = batch.take(pa.array(new[at : at + TEXTS_AT_ONCE]))
                for key, words in zip(part["key"].to_pylist(), word_hashes(part["text"]), strict=True):
                    seed, *rest = seeds(words)
                    found.append((seed, np.full(len(seed), key), *rest))
                    size += len(seed)
                if size >= SEEDS_AT_ONCE:
                    yield sent(found)
                    found, size = [], 0
        if found:
            yield sent(found)

    def paired(part: pa.Table) -> pa.Table:
        seed, key, low, high, after, before = flat(part, "seed", "key", "low", "high", "after", "before")
        key, other, place, there = partners(seed, key, joined(low, high), after, before)
        (low, high), (low_there, high_there) = halves(place), halves(there)
        columns = {"key": key, "other": other, "low": low, "high": high, "low_there": low_there, "high_there": high_there}
        return pa.Table.from_batches([bucketed(pair_hashes(key, other), buckets, columns)])

    def chosen(part: pa.Table) -> pa.Table:
        key, other, low, high, low_there, high_there = flat(part, "key", "other", "low", "high", "low_there", "high_there")
        _, first, pair, shared = np.unique(pair_hashes(key, other), return_index=True, return_inverse=True, return_counts=True)
        more = shared[pair] > 1
        found = first[likely(pair[more], joined(low, high)[more], joined(low_there, high_there)[more], words)]
        return pa.table({"key": key[found], "other": other[found]})

    lists = "bucket int, seed array<int>, key array<long>, low array<short>, high array<short>, after array<int>, before array<short>"
    found = texts.select("key", "text").mapInArrow(seeded, lists).groupBy("bucket")
    lists = "bucket int, key array<long>, other array<long>, " + ", ".join(f"{c} array<short>" for c in ("low", "high", "low_there", "high_there"))
    pairs = found.applyInArrow(paired, lists).groupBy("bucket").applyInArrow(chosen, "key long, other long")
    kept = saved(pairs, "pairs")
    involved = kept.select("key").union(kept.select("other")).distinct()
    owned = texts.join(owners.select("key", "owner"), "key").where("doc_id <=> owner").join(involved, "key", "left_semi")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # 32 bits tell apart the words of two texts: two different words in a passage agree once in millions of passages
            found = [w.astype(np.uint32).view(np.int32) for w in word_hashes(batch["text"])]
            yield pa.record_batch([batch["key"], batch["doc_id"], pa.array(found, pa.list_(pa.int32()))], ["key", "id", "words"])

    kind = df.schema["doc_id"].dataType.simpleString()
    read = saved(
        owned.select("key", "doc_id", "text").mapInArrow(hashed, f"key long, id {kind}, words array<int>").dropDuplicates(["key"]),
        "words",
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rows = [], []
            for i in range(len(batch)):
                a, b = (batch[c][i].values.to_numpy() for c in ("words", "other_words"))
                for chain in chains(blocks(*shared_seeds(a.view(np.uint32), b.view(np.uint32))), words * least / 4):
                    left, right = aligned(chain, a, b, words)
                    for turned, sides in enumerate(((left, right), (right, left))):
                        for part in similar_parts(*sides, words, least):
                            row.append(i + turned * len(batch))
                            rows.append(part)
            at, columns = pa.array(row, pa.int64()), list(zip(*rows, strict=True)) or [[]] * 4
            numbers = [pa.array(c, pa.int64()) for c in columns[:3]]
            ids, others = (pa.concat_arrays([batch[c], batch[d]]) for c, d in (("id", "other_id"), ("other_id", "id")))
            yield pa.record_batch(
                [ids.take(at), *numbers[:2], others.take(at), numbers[2], pa.array(columns[3], pa.float64())],
                ["doc_id", "first_word", "n_words", "other_id", "other_first_word", "similarity"],
            )

    both = kept.join(read, "key").join(read.toDF("other", "other_id", "other_words"), "other")
    passages = both.select("id", "other_id", "words", "other_words").mapInArrow(
        compared, f"doc_id {kind}, first_word long, n_words long, other_id {kind}, other_first_word long, similarity double"
    )
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    whole = texts.join(owners.where("copies > 1"), "key").select(
        "doc_id", F.lit(0).cast("long").alias("first_word"), size.alias("n_words"),
        F.when(F.col("doc_id") == F.col("owner"), F.col("other")).otherwise(F.col("owner")).alias("other_id"),
        F.lit(0).cast("long").alias("other_first_word"), F.lit(1.0).alias("similarity"),
    )
    return passages.union(whole.where(F.col("n_words") >= words)).distinct()
