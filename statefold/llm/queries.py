"""One query per operator, each over a whole table in a folder, with the parameters of production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.llm.exact_copies import exact_copies
from statefold.llm.fill_in_middle import fill_in_middle, restored
from statefold.llm.filter_audit import audit_filters
from statefold.llm.fuzzy_passages import repeated_passages
from statefold.llm.groups import saved
from statefold.llm.lattice import near_vectors
from statefold.llm.merge_replay import encoding_digests
from statefold.llm.packing import pack_documents
from statefold.llm.repeated_bytes import remove_repeated
from statefold.llm.sharding import shard_records
from statefold.llm.simhash import near_copies
from statefold.llm.token_counts import count_tokens
from statefold.llm.toxicity import Grammar, fit_toxicity, labelled_texts, toxicity
from statefold.sources.tables import read_table

SEQUENCE_TOKENS = 4096
TOXIC_FROM = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 24


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding the number of others of its label at a cosine of 0.93 or more, and its group."""
    return near_vectors(read_table(spark, folder, "embeddings"), 0.93)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a third of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_grammar(spark: SparkSession, folder: str) -> Grammar:
    """The grammar learned from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out())
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return fit_toxicity(saved(labelled_texts(documents, labels), "labelled"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out of training."""
    grammar = toxicity_grammar(spark, folder)
    rows = read_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it is over 1024."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024)


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the first one whose text is the same but for white space."""
    return exact_copies(read_table(spark, folder, "documents")).drop("text_key")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that occur more than once."""
    return remove_repeated(read_table(spark, folder, "documents"), 200)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return near_copies(read_table(spark, folder, "documents")).drop("text_key", "group")


def fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others, but for a fifth of the words."""
    return repeated_passages(read_table(spark, folder, "documents"), 50, 0.8)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were 25."""
    placed = shard_records(read_table(spark, folder, "documents"), "doc_id", [1.0] * SHARDS)
    return placed.withColumn("law", F.lit("key"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document and the bytes they decode to, as hashes."""
    return encoding_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every source, in all orders."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def middles_filled_in(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text rebuilt from it, as hashes."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    rows = fill_in_middle(read_table(spark, folder, "documents"))
    return rows.withColumns(
        {"output_sha256": digest(F.col("output")), "restored_sha256": digest(restored(F.col("output"), F.col("form")))}
    ).drop("output")
