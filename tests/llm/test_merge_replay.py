"""Encoding against the library that the rank files are made for, and back to the same bytes."""

import base64
import os
import random

import numpy as np
import tiktoken

from statefold.llm.merge_replay import MergeReplay, decode_ids, encode_texts, encoding_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_texts_and_back(spark):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken"
    rng, known = random.Random(4), library(path)
    joined = b"".join(known.decode_single_token_bytes(rng.randrange(50256)) for _ in range(9000)).decode("utf-8", "ignore")
    texts = [None, "", " ", "aaaaaaa", "a" * 3000, "We'll see　it, don't we? 12½\n\n\t x", "<|endoftext|>", "ğüzel 東京 🙂‍↔️ é", joined, joined, "x y " * 30000]
    rows = [(i if i != 6 else None, t, b"?") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3)
    got = {r.doc_id: r for r in decode_ids(encode_texts(df, path), path).collect()}
    assert len(got) == len(texts)
    for i, text, _ in rows:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert (got[i].n_tokens, bytes(got[i].decoded)) == (len(got[i].ids) // 4, (text or "").encode())
    assert encoding_digests(df.limit(0), path).count() == 0


def test_a_lower_rank_that_comes_up_goes_first(scratch):
    """A made-up vocabulary in which joining b and c gives a pair that ranks before it."""
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"xa", b"bc", b"bcd"]
    path = f"{scratch}/ranks"
    with open(path, "w") as file:
        file.writelines(f"{base64.b64encode(t).decode()} {rank}\n" for rank, t in enumerate(tokens))
    mine, known = MergeReplay(path), library(path)
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdx") for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    ids, ends = mine.encode(texts)
    assert [p.tolist() for p in np.split(ids, ends[:-1])] == [known.encode_ordinary(t) for t in texts]
