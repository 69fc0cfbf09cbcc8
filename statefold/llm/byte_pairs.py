"""Rank-synchronous merging of byte pairs, for many short texts in one array.

The texts lie end to end in an array of symbols. In each round every text's pair of lowest rank is
merged, in all its places at once, until no text has a pair to merge. A merged symbol exists only
after its own pair was ranked, so no merge can bring up a pair of lower rank, and the result is the
same as that of one merge after the other.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Marks that are a pre-token of their own after a word.
MARKS = b".,;:!?"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairMerges:
    """The merge table of a byte-level vocabulary file (JSON)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        ending = spec["model"].get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.none = len(pairs)
        self.bytes = np.array([vocabulary[c] for c in byte_letters()], dtype=np.int64)
        self.last_bytes = np.array([vocabulary[c + ending] for c in byte_letters()], dtype=np.int64)
        self.added = [t["content"] for t in spec["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], self.none)

    def merge(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where those of each text end.

        ``data`` holds the bytes of the texts and ``ends`` where each ends. No text may be empty.
        """
        if not len(data):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        symbols = self.bytes[data]
        symbols[ends - 1] = self.last_bytes[data[ends - 1]]
        ids, place = np.full(len(data), -1), np.arange(len(data))
        last = np.zeros(len(data), dtype=bool)
        last[ends - 1] = True
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), self.none)
        ranks[last] = self.none
        while len(symbols):
            starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = np.repeat(lowest == self.none, lengths)
            if done.any():
                ids[place[done]] = symbols[done]
                live = ~done
                symbols, place, last, ranks = symbols[live], place[live], last[live], ranks[live]
                lengths, lowest = lengths[lowest < self.none], lowest[lowest < self.none]
            pick = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # of overlapping picks (as in aaa) every other one counts, from the left
            order = np.arange(len(pick))
            begins = np.append(True, np.diff(pick) != 1)[: len(pick)]
            pick = pick[(order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0]
            symbols[pick] = self.merged[ranks[pick]]
            last[pick] = last[pick + 1]
            stays = np.ones(len(symbols), dtype=bool)
            stays[pick + 1] = False
            symbols, place, last, ranks = symbols[stays], place[stays], last[stays], ranks[stays]
            changed = pick - np.arange(len(pick))
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            ranks[changed] = np.where(
                last[changed], self.none, self.rank(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            )
        kept = np.append(0, np.cumsum(ids >= 0))
        return ids[ids >= 0], kept[ends]

    def merge_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that are one pre-token, or one and a mark of MARKS, which is another."""
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        data = np.frombuffer("".join(words.to_pylist()).encode("utf-8"), dtype=np.uint8)
        marked = np.isin(data[ends - 1], np.frombuffer(MARKS, dtype=np.uint8)) if len(data) else ends < 0
        parts = np.sort(np.append(ends, ends[marked] - 1))
        ids, part_ends = self.merge(data, parts)
        return ids, part_ends[np.searchsorted(parts, ends)]
