"""Token counts by rank-synchronous merging of byte pairs in arrays.

The distinct pre-tokens of a batch lie end to end in one array of symbols. In each round every
pre-token's pair of lowest rank is merged, in all places at once, until none has a pair to merge; the
symbols that are left are its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.byte_pairs import PairMerges

#: White space as the tokenizers' patterns know it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The split into pre-tokens that byte-level vocabularies of this kind are made with.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: A word after a single space that is one pre-token, and perhaps a mark after it.
PLAIN = "^ [a-zA-Zß-öø-ÿ]+[.,;:!?]?$"

#: Texts in which a space does not always start a pre-token with the word after it.
UNEVEN = r" [\s\pZ\x{85}\x0b]| $|^$"

TEXTS_AT_ONCE = 4096


class TokenCounter:
    """Counts tokens with one byte-level vocabulary."""

    def __init__(self, path: str) -> None:
        self.merges = PairMerges(path)
        added = map(re.escape, sorted(self.merges.added, key=len, reverse=True))
        self.added = re.compile("|".join(added) or r"(?!)")

    def count_each(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; added tokens inside a text count as one each."""
        pieces = [self.added.split(t) for t in texts]
        tokens = [[t.encode("utf-8") for part in p for t in PRE_TOKEN.findall(part)] for p in pieces]
        flat = [t for part in tokens for t in part]
        ends = np.cumsum([len(t) for t in flat], dtype=np.int64)
        _, left = self.merges.merge(np.frombuffer(b"".join(flat), dtype=np.uint8), ends)
        upto = np.append(0, left)[np.cumsum([0, *map(len, tokens)])]
        return np.diff(upto) + np.array([len(p) - 1 for p in pieces], dtype=np.int64)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """The same for many texts, counting each distinct word once.

        A pre-token starts at every space before a word, so even texts are cut there.
        """
        counts = np.zeros(len(texts), dtype=np.int64)
        special = pc.match_substring_regex(texts, self.added.pattern) if self.merges.added else pa.array([False] * len(texts))
        even = pc.invert(pc.or_(pc.match_substring_regex(texts, UNEVEN), special)).to_numpy(zero_copy_only=False)
        counts[~even] = self.count_each(texts.filter(pa.array(~even)).to_pylist())
        split = pc.split_pattern(texts.filter(pa.array(even)), " ")
        firsts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        if len(split):
            coded = split.values.dictionary_encode()
            rows = coded.indices.to_numpy()
            words = pc.binary_join_element_wise(" ", coded.dictionary, "")
            plain = pc.match_substring_regex(words, PLAIN)
            sizes, is_plain = np.zeros(len(words), dtype=np.int64), plain.to_numpy(zero_copy_only=False)
            sizes[is_plain] = np.diff(self.merges.merge_words(words.filter(plain))[1], prepend=0)
            sizes[~is_plain] = self.count_each(words.filter(pc.invert(plain)).to_pylist())
            found = sizes[rows]
            found[firsts] = self.count_each(split.values.take(pa.array(firsts)).to_pylist())
            counts[even] = np.add.reduceat(found, firsts)
        return counts


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(df: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Count each text's tokens: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is a byte-level BPE file (JSON) that every executor can read. Null texts count as
    empty and have no tokens. Other columns are ignored; an empty table gives no rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counter = pc.fill_null(batch["text"], ""), _counter(vocabulary)
            parts = [counter.count(texts[at : at + TEXTS_AT_ONCE]) for at in range(0, len(texts), TEXTS_AT_ONCE)]
            counts = np.concatenate([np.empty(0, dtype=np.int64), *parts])
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    kind = df.schema["doc_id"].dataType.simpleString()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = df.select("doc_id", "text", size.alias("n_bytes"))
    counts = rows.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
