"""Fill-in-the-middle examples: a text is cut in three and its middle moves to the end.

Cuts fall between units: runs of ASCII letters, and single other characters. The bytes of a whole batch
are viewed as 64-bit words. Arithmetic on a word marks which of its eight bytes end a unit, the marks
are counted for every word, and a cut after the k-th unit is found by a search in the running counts
and then inside one word. No text is looped over in Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

EACH = np.uint64(0x0101010101010101)
TOP = EACH << np.uint64(7)


def letters_in(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is an ASCII letter."""
    lower = (words | EACH * np.uint64(0x20)) & ~TOP
    from_a, after_z = (lower + EACH * np.uint64(0x80 - c) for c in (ord("a"), ord("z") + 1))
    return from_a & ~after_z & ~words & TOP


def next_bytes(marks: np.ndarray) -> np.ndarray:
    """The marks of the bytes that follow, in the places of those before them."""
    return marks >> np.uint64(8) | np.append(marks[1:], np.uint64(0)) << np.uint64(56)


class Marks:
    """Marked bytes, to be counted up to a place and found by number."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks, self.upto = marks, np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many bytes are marked before each place."""
        below = (np.uint64(1) << (places % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self.upto[places // 8] + np.bitwise_count(self.marks[places // 8] & below)

    def after(self, numbers: np.ndarray) -> np.ndarray:
        """The place after the mark of each number, from 1."""
        word = np.searchsorted(self.upto, numbers) - 1
        marks, nth = self.marks[word], numbers - self.upto[word]
        for turn in range(1, 8):  # clear the marks before it
            marks = np.where(turn < nth, marks & (marks - np.uint64(1)), marks)
        return 8 * word + np.bitwise_count((marks & -marks) - np.uint64(1)) // 8 + 1


def marked(data: np.ndarray, ends: np.ndarray) -> tuple[Marks, Marks]:
    """The last bytes of units and the first bytes of characters, for UTF-8 texts that end at ``ends``."""
    words = np.zeros(len(data) // 8 + 1, dtype="<u8")
    words.view(np.uint8)[: len(data)] = data
    inside, letters = words & ~(words << np.uint64(1)) & TOP, letters_in(words)
    units = TOP & ~next_bytes(inside) & ~(letters & next_bytes(letters))
    last = ends[ends > 0] - 1
    np.bitwise_or.at(units, last // 8, np.uint64(0x80) << (last % 8 * 8).astype(np.uint64))
    return Marks(units), Marks(TOP & ~inside)


def rearranged(batch: pa.RecordBatch, markers: Sequence[str]) -> list[pa.Array]:
    """``n, prefix_chars, middle_chars, output`` for rows of ``text, form, one, two``."""
    texts = batch["text"].cast(pa.large_string())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    starts, ends = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    units, characters = marked(data, ends)
    before = units.before(starts)
    n = units.before(ends) - before
    cuts = np.sort([batch[c].to_numpy() % (n + 1) for c in ("one", "two")], axis=0)
    first, second = (np.where(k, units.after(before + np.maximum(k, 1 * (n > 0))), starts) for k in cuts)
    pieces = pa.Array.from_buffers(
        pa.large_string(), 3 * len(n), [None, pa.py_buffer(np.append(np.stack([starts, first, second], axis=1), len(data)).astype(np.int64)), pa.py_buffer(data)]
    )
    prefix, middle, suffix = (pieces.take(pa.array(np.arange(k, 3 * len(n), 3))) for k in range(3))
    to_prefix, to_suffix, to_middle = markers
    join = lambda *parts: pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts], pa.scalar("", pa.large_string()))
    psm = join(to_prefix, prefix, to_suffix, suffix, to_middle, middle)
    spm = join(to_suffix, suffix, to_prefix, prefix, to_middle, middle)
    plain = pc.equal(batch["form"], "plain")
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(batch["form"], "psm"), psm, spm))
    a, b, c = (characters.before(p) for p in (starts, first, second))
    hidden = plain.to_numpy(zero_copy_only=False)
    return [pa.array(n), pa.array(b - a, mask=hidden), pa.array(c - b, mask=hidden), output.cast(pa.string())]


def fill_in_middle(
    df: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1, markers: Sequence[str] = MARKERS
) -> DataFrame:
    """Rearrange every text: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units. ``psm`` puts prefix, suffix and middle in this order, ``spm`` the suffix first, each
    after its marker. ``plain`` texts stay as they are: empty ones, those that hold a marker, and a share of
    the others; their character counts are null. All choices hang on the seed and doc_id alone, so repeated
    ids are cut alike as far as their texts agree; a null id counts as an empty one. Null texts count as
    empty. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    one, two, three, four = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    stays = (text == "") | text.rlike("|".join(map(re.escape, markers))) | (three % 100 >= 100 - plain_percent)
    form = F.when(stays, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = df.select("doc_id", text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two"))
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, *others = rearranged(batch, markers)
            yield pa.record_batch([batch["doc_id"], n, batch["form"], *others], names)

    kind = df.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(moved, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that an output was made from; only texts without markers were rearranged."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    part = lambda *order: F.concat(*[F.get(parts, F.lit(k)) for k in order])
    return F.when(form == "psm", part(1, 3, 2)).when(form == "spm", part(2, 3, 1)).otherwise(output)
