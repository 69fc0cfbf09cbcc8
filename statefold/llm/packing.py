"""Packing documents into training sequences by fitted patterns.

Only the histogram of piece lengths reaches the driver; it has at most as many entries as a
sequence has tokens. Patterns of a few lengths that fill a sequence are enumerated, their repeat
counts are fitted to the histogram by non-negative least squares and rounded down, and the lengths
left over are packed best-fit, longest first, again as patterns with counts. The pieces then take
the places of their length in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statefold.llm.byte_pairs import PairMerges
from statefold.llm.groups import running_total, saved

#: Texts whose words are encoded together.
TEXTS_AT_ONCE = 4096

#: A word that is a single pre-token, in lower case and composed form, and perhaps a mark after it.
PLAIN = "^[a-zß-öø-ÿ]+[.,;:!?]?$"


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, PairMerges]:
    return Tokenizer.from_file(path), PairMerges(path)


def ragged_take(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows end to end, and where each ends."""
    starts = np.append(0, ends)[rows]
    sizes = ends[rows] - starts
    out = np.cumsum(sizes)
    return values[np.repeat(starts - (out - sizes), sizes) + np.arange(out[-1] if len(out) else 0)], out


def token_ids(texts: pa.StringArray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, end to end, and where each text's end, for a lower-case tokenizer that drops white space.

    No token of such a tokenizer spans white space, so each distinct word is encoded once: plain words are
    merged together, the library takes the others. A-Z are lower-cased first, unless the text may hold
    special tokens, whose case counts.
    """
    tokenizer, merges = _tokenizer(path)
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    split = pc.split_pattern_regex(texts, "[ \\t\\n\\x0b\\f\\r]+")
    coded = split.values.dictionary_encode()
    words, rows = coded.dictionary, coded.indices.to_numpy()
    plain = pc.match_substring_regex(words, PLAIN)
    ids, ends = merges.merge_words(words.filter(plain))
    others = tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
    more = [e.ids for e in others]
    ids = np.concatenate([ids, *[np.array(x, dtype=np.int64) for x in more]])
    ends = np.append(ends, (ends[-1] if len(ends) else 0) + np.cumsum([len(x) for x in more], dtype=np.int64))
    place = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
    slot = np.empty(len(place), dtype=np.int64)
    slot[place] = np.arange(len(place))
    found, word_ends = ragged_take(ids, ends, slot[rows])
    return found, np.append(0, word_ends)[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]


def tokenized_pieces(df: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and the end id, cut where longer than ``capacity``: one row per piece."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = pc.fill_null(batch["text"], ""), []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids, ends = token_ids(texts[at : at + TEXTS_AT_ONCE], tokenizer)
                found, ends = ids.astype("<u4").tobytes(), (4 * ends).tolist()
                for doc, (first, last) in enumerate(zip([0, *ends], ends, strict=False), at):
                    data = found[first:last] + end
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[start : start + 4 * capacity]
                        rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            doc_ids = batch["doc_id"].take(pa.array(columns[0]))
            yield pa.record_batch(
                [doc_ids, pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def full_patterns(present: np.ndarray, capacity: int, most: int = 4, seconds: int = 12) -> np.ndarray:
    """Patterns of 1 to ``most`` present lengths that fill a sequence within 1 part in 256.

    Each length is joined by several second lengths, and the rest is filled with the longest length that fits.
    Rows hold positions in ``present``, which is ascending; -1 is no document.
    """
    first = np.repeat(np.arange(len(present)), seconds + 1)
    fits = np.searchsorted(present, capacity - present[first], side="right")
    step = np.tile(np.arange(seconds + 1), len(present))
    second = np.where(step == 0, fits - 1, fits * step // (seconds + 1) - 1)
    rows, rest = [first, np.maximum(second, -1)], capacity - present[first]
    rest = rest - np.where(rows[1] >= 0, present[rows[1]], 0)
    for _ in range(most - 2):
        rows.append(np.searchsorted(present, rest, side="right") - 1)
        rest = rest - np.where(rows[-1] >= 0, present[rows[-1]], 0)
    found = np.sort(np.stack(rows, axis=1)[rest <= capacity // 256], axis=1)
    return np.unique(found, axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 that minimise the squared error of patterns * x against the histogram.

    Accelerated projected gradient; the step comes from bounds on the rows and columns.
    """
    slots = np.where(patterns >= 0, patterns, len(counts))

    def histogram(x: np.ndarray) -> np.ndarray:
        return np.bincount(slots.ravel(), np.repeat(x, slots.shape[1]), len(counts) + 1)

    use = histogram(np.ones(len(patterns)))[:-1]
    rate = 1.0 / max(1.0, use.max() * slots.shape[1])
    x = last = np.zeros(len(patterns))
    for step in range(steps):
        ahead = x + step / (step + 3) * (x - last)
        error = np.append(histogram(ahead)[:-1] - counts, 0.0)
        last, x = x, np.maximum(0.0, ahead - rate * error[slots].sum(axis=1))
    return x


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Pack a histogram best-fit, longest first; sequences with equal contents are one entry with a count."""
    room: dict[int, list[tuple[list[int], int]]] = {}
    free = np.zeros(capacity + 1, dtype=bool)

    def put(contents: list[int], n: int, left: int) -> None:
        room.setdefault(left, []).append((contents, n))
        free[left] = True

    for length, count in sorted(zip(lengths.tolist(), counts.tolist(), strict=True), reverse=True):
        while count:
            left = length + int(np.argmax(free[length:]))
            if free[left]:
                contents, n = room[left].pop()
                free[left] = bool(room[left])
                each = min(left // length, max(1, count // n))
                taken = min(n, count // each)
                if taken < n:
                    put(contents, n - taken, left)
                put([*contents, *[length] * each], taken, left - each * length)
                count -= taken * each
            else:
                each = min(capacity // length, count)
                put([length] * each, count // each, capacity - each * length)
                count -= count // each * each
    return [entry for entries in room.values() for entry in entries]


def packing_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Sequences, as lists of lengths with a count, that hold the histogram exactly."""
    if not len(lengths):
        return []
    order = np.argsort(lengths)
    present, rest = lengths[order], counts[order].copy()
    patterns, plan = full_patterns(present, capacity), []
    fitted = fit_repeats(patterns, rest.astype(float))
    for at in np.argsort(-fitted, kind="stable"):
        if fitted[at] < 1:
            break
        used, times = np.unique(patterns[at][patterns[at] >= 0], return_counts=True)
        n = int(min(fitted[at], (rest[used] // times).min()))
        if n:
            rest[used] -= n * times
            plan.append((present[np.repeat(used, times)].tolist(), n))
    return plan + best_fit(present[rest > 0], rest[rest > 0], capacity)


def pack_documents(df: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place all documents in sequences: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its ids (without special tokens) and ``end_id``. Only longer ones than ``capacity``
    are cut, into pieces of that length and a rest. The pieces of a sequence follow each other
    from offset 0 without gaps. Null and empty texts are the end id alone. Repeated rows are packed
    each. Other columns are ignored; an empty table gives no rows.
    ``tokenizer`` is a file that every executor can read.
    """
    pieces = saved(tokenized_pieces(df, tokenizer, capacity, end_id), "pieces")
    histogram = pieces.groupBy("length").count().toPandas()
    plan = packing_plan(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), capacity)
    following = dict.fromkeys(histogram["length"].tolist(), 0)
    places, sequence = [], 0
    for contents, n in plan:
        offset = 0
        for length in contents:
            places.append((length << 40 | following[length], sequence, offset))
            following[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 3)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["length"].to_numpy() << 40 | batch["rank"].to_numpy()
            at = np.searchsorted(table[:, 0], key, side="right") - 1
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(table[at, 1] + key - table[at, 0]), pa.array(table[at, 2])]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    keyed = pieces.withColumns({"_order": F.xxhash64("doc_id", "piece", "ids_crc32"), "_one": F.lit(1).cast("long")})
    ranked = running_total(keyed, "length", "_order", "_one", "rank").drop("_order", "_one")
    kind = df.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(
        placed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
