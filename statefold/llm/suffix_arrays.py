"""Suffix arrays by induced sorting, in array operations.

Suffixes are classified as smaller or larger than their successor. The leftmost smaller ones (LMS) are
sorted first, by inducing the order of their substrings, naming them and sorting the names; from them
the order of all others is induced in one pass up and one pass down over the buckets of first symbols.
"""

from __future__ import annotations

import numpy as np


def smaller_suffixes(s: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last symbol is the unique smallest."""
    differs = np.flatnonzero(s[:-1] != s[1:])
    following = differs[np.searchsorted(differs, np.arange(len(s) - 1))]
    return np.append(s[following] < s[following + 1], True)


def place(order: np.ndarray, found: np.ndarray, symbols: np.ndarray, at: np.ndarray, step: int) -> None:
    """Put suffixes into their buckets in the order found, from ``at`` on upwards (1) or downwards (-1)."""
    by_symbol = np.argsort(symbols, kind="stable")
    keys = symbols[by_symbol]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    within = np.arange(len(keys)) - np.repeat(starts, sizes)
    order[at[keys] + step * within] = found[by_symbol]
    at[keys[starts]] += step * sizes


def induce(s: np.ndarray, smaller: np.ndarray, lms: np.ndarray, size: int) -> np.ndarray:
    """The order of all suffixes that follows from the order of the LMS suffixes."""
    ends = np.cumsum(np.bincount(s, minlength=size))
    starts = np.append(0, ends[:-1])
    order = np.full(len(s), -1)
    tails = ends - 1
    place(order, lms[::-1], s[lms[::-1]], tails, -1)
    lms_from = tails + 1
    heads = starts.copy()
    for c in range(size):
        begin = starts[c]
        while begin < heads[c]:  # runs of one symbol induce their own bucket
            part, begin = order[begin : heads[c]], heads[c]
            part = part[part > 0] - 1
            part = part[~smaller[part] & (s[part] == c)]
            order[begin : begin + len(part)] = part
            heads[c] += len(part)
        part = np.concatenate([order[starts[c] : heads[c]], order[lms_from[c] : ends[c]]])
        part = part[part > 0] - 1
        part = part[~smaller[part] & (s[part] > c)]
        if len(part):
            place(order, part, s[part], heads, 1)
    tails = ends - 1
    for c in range(size - 1, -1, -1):
        begin = ends[c] - 1
        while begin > tails[c]:
            part, begin = order[tails[c] + 1 : begin + 1][::-1], tails[c]
            part = part[part > 0] - 1
            part = part[smaller[part] & (s[part] == c)]
            order[begin - len(part) + 1 : begin + 1] = part[::-1]
            tails[c] -= len(part)
        part = np.concatenate([order[tails[c] + 1 : ends[c]][::-1], order[starts[c] : heads[c]][::-1]])
        part = part[part > 0] - 1
        part = part[smaller[part] & (s[part] < c)]
        if len(part):
            place(order, part, s[part], tails, -1)
    order[0] = len(s) - 1
    return order


def name_substrings(s: np.ndarray, positions: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Rising names for the sorted LMS substrings at ``positions``; equal ones share a name."""
    following = np.append(lms, len(s) - 1)[np.searchsorted(lms, positions) + 1]
    length = following - positions + 1
    differs = length[1:] != length[:-1]
    open_pairs, at = np.flatnonzero(~differs), 0
    while len(open_pairs):
        unlike = s[positions[open_pairs] + at] != s[positions[open_pairs + 1] + at]
        differs[open_pairs[unlike]] = True
        at += 1
        open_pairs = open_pairs[~unlike & (length[open_pairs] > at)]
    return np.append(0, np.cumsum(differs))


def order_of_names(names: np.ndarray) -> np.ndarray:
    """The suffix order of a string of names, by names of twice the length in each round."""
    width, order = 1, np.argsort(names, kind="stable")
    while width < len(names) and names.max(initial=0) + 1 < len(names):
        pair = names * (len(names) + 1) + np.append(names[width:] + 1, np.zeros(width, dtype=np.int64))
        order = np.argsort(pair, kind="stable")
        ranks = np.append(0, np.cumsum(pair[order][1:] != pair[order][:-1]))
        names = np.empty_like(ranks)
        names[order] = ranks
        width *= 2
    return order


def suffix_array(s: np.ndarray, size: int) -> np.ndarray:
    """The starts of all suffixes in order. Symbols are below ``size``; the last is 0 and the only 0."""
    if len(s) < 3:
        return np.arange(len(s))[::-1]
    smaller = smaller_suffixes(s)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        order = induce(s, smaller, lms, size)
        is_lms = np.zeros(len(s), dtype=bool)
        is_lms[lms] = True
        by_substring = order[is_lms[order]]
        names = np.empty(len(s), dtype=np.int64)
        names[by_substring] = name_substrings(s, by_substring, lms)
        lms = lms[order_of_names(names[lms])]
    return induce(s, smaller, lms, size)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Per piece, whether the string of ``length`` bytes at each start occurs elsewhere in the pieces.

    Common prefixes are compared with the suffix before in order and kept by position in the text.
    """
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    text = np.frombuffer(b"\0".join([*pieces, b"\0" * 8]), dtype=np.uint8)
    ends = np.cumsum(sizes + 1)
    s = text[: ends[-1] + 1].astype(np.int64) + 2
    s[ends - 1], s[ends[-1]] = 1, 0
    order = suffix_array(s, 258)
    room = np.repeat(ends, sizes + 1) - 1 - np.arange(ends[-1])
    inside = np.append(room >= length, False)
    # a string that fits its piece is equal to a neighbour among those that fit, if to any
    order = order[inside[order]]
    words = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        words[: len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(8 * i)
    same = np.arange(len(order) - 1) if len(order) else np.empty(0, dtype=np.int64)
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    repeated = np.zeros(len(s), dtype=bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return [repeated[e - n - 1 : e - 1] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
