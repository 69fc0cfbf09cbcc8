"""Byte-level encoding that replays the merges of a vocabulary over many words at once.

The distinct pre-tokens of many texts lie end to end. An inverted index leads from each mergeable pair,
named by the rank of the bytes it covers, to all places where it stands. The ranks are taken in order,
each in all its places, and only the two neighbours of a merged pair get a new entry in the index.
Every text then takes its ids from those of its words.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.packing import ragged_take
from statefold.llm.token_counts import PRE_TOKEN

#: Texts whose new words go through the merges together.
TEXTS_AT_ONCE = 1024

#: A worker forgets its words when it has met so many, which bounds its memory.
MOST_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a line for each: base64 and rank); a token's rank is its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class MergeReplay:
    """Encodes texts with one rank file, each distinct word once."""

    def __init__(self, path: str) -> None:
        self.ranks = read_ranks(path)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.of_pair = np.full(1 << 16, -1)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.of_pair[token[0] << 8 | token[1]] = rank
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, dtype="<u4"), np.empty(0, dtype=np.int64)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and where those of each word end. No word may be empty."""
        data, ends = b"".join(words), np.cumsum([len(w) for w in words])
        symbols = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
        first = np.zeros(len(data) + 1, dtype=np.uint8)
        first[0] = 1
        first[ends] = 1
        pairs = np.append(self.of_pair[symbols[:-1] << 8 | symbols[1:]], -1)
        pairs[ends - 1] = -1
        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0) :]
        found, starts = np.unique(pairs[order], return_index=True)
        index = {r: part.tolist() for r, part in zip(found.tolist(), np.split(order, starts[1:]), strict=True)} if len(found) else {}

        # by the place where a token starts: its id, the rank of the pair that it starts, and where it ends;
        # by the place where a token ends: where it starts
        ints = lambda values: array("i", values.astype(np.int32).tobytes())
        ids, pair, end = ints(self.of_byte[symbols]), ints(pairs), ints(np.arange(1, len(data) + 1))
        start, first, ranks = ints(np.arange(-1, len(data))), first.tobytes(), self.ranks.get
        waiting = list(index)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            places = sorted(index.pop(rank))
            for n, at in enumerate(places, 1):
                if pair[at] != rank:  # a neighbour was merged before
                    continue
                right = end[at]
                stop = end[right]
                ids[at], ids[right], pair[at], pair[right] = rank, -1, -1, -1
                end[at], start[stop] = stop, at
                touched = []
                if not first[stop]:
                    touched.append((at, ranks(data[at : end[stop]], -1)))
                if not first[at]:
                    left = start[at]
                    touched.append((left, ranks(data[left:stop], -1)))
                for place, new in touched:
                    pair[place] = new
                    if new in index:
                        index[new].append(place)
                    elif new >= 0:
                        index[new] = [place]
                        heappush(waiting, new)
                if waiting and waiting[0] < rank:  # a lower rank came up: it goes before the other places
                    index[rank] = places[n:]
                    heappush(waiting, rank)
                    break
        left_over = np.array(ids, dtype=np.int64)
        upto = np.append(0, np.cumsum(left_over >= 0))
        return left_over[left_over >= 0].astype("<u4"), upto[ends]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where those of each text end."""
        if len(self.words) > MOST_WORDS:
            self.forget()
        words, known = self.words, len(self.words)
        rows = [np.array([words.setdefault(w, len(words)) for w in PRE_TOKEN.findall(t)], dtype=np.int64) for t in texts]
        new = [w.encode("utf-8") for w in list(words)[known:]]
        if new:
            whole = [self.ranks.get(w) for w in new]  # a word that is a token needs no merges
            ids, ends = self.replay([w for w, token in zip(new, whole, strict=True) if token is None])
            is_token = np.array([token is not None for token in whole])
            sizes = np.ones(len(new), dtype=np.int64)
            sizes[~is_token] = np.diff(ends, prepend=0)
            all_ids = np.empty(sizes.sum(), dtype="<u4")
            from_word = np.repeat(is_token, sizes)
            all_ids[from_word], all_ids[~from_word] = [token for token in whole if token is not None], ids
            self.ends = np.append(self.ends, len(self.ids) + np.cumsum(sizes))
            self.ids = np.append(self.ids, all_ids)
        flat = np.concatenate([np.empty(0, dtype=np.int64), *rows])
        found, word_ends = ragged_take(self.ids, self.ends, flat)
        return found, np.append(0, word_ends)[np.cumsum([len(r) for r in rows], dtype=np.int64)]


@lru_cache(maxsize=2)
def _replay(path: str) -> MergeReplay:
    return MergeReplay(path)


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An array of byte strings that lie end to end."""
    offsets = np.append(0, ends).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return parts.cast(pa.binary())


def encode_texts(df: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every text: ``doc_id, n_tokens, ids``.

    ``vocabulary`` is a rank file that every executor can read. ``ids`` holds 4 bytes a token, the
    lowest first. Strings that look like special tokens are ordinary text. Null texts count as empty and
    have no tokens. Repeated rows are encoded each; other columns are ignored; an empty table gives
    no rows. A text is held in memory as a whole, with about 60 bytes for each of its words.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids, ends = _replay(vocabulary).encode(pc.fill_null(part["text"], "").to_pylist())
                counts = pa.array(np.diff(ends, prepend=0))
                yield pa.record_batch([part["doc_id"], counts, _binary(ids, 4 * ends)], ["doc_id", "n_tokens", "ids"])

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, n_tokens long, ids binary")


def decode_ids(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens of ``ids`` stand for; null ids stay null."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(vocabulary).__getitem__
        for batch in batches:
            ids = (None if x is None else memoryview(x).cast("I") for x in batch["ids"].to_pylist())
            texts = pa.array([None if x is None else b"".join(map(token, x)) for x in ids], pa.binary())
            yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(decoded, f"{kinds}, decoded binary")


def encoding_digests(df: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode its ids, and hash both: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    rows = decode_ids(encode_texts(df, vocabulary), vocabulary)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
