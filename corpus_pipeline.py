"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then exact copies, then all but one of each group of near copies. The rest is
mixed by source and packed. Every stage is written as Parquet and read again, so that a failed stage
can start anew from the one before. Stages ignore columns that documents don't have, and take null
texts as empty ones; an empty table passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.llm.exact_copies import exact_copies
from statefold.llm.groups import keep_rows, saved
from statefold.llm.mixing import mix_sources, mixed_documents
from statefold.llm.packing import pack_documents
from statefold.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS, TOXIC_FROM, tokenizer_file, toxicity_grammar
from statefold.llm.simhash import near_copies
from statefold.llm.toxicity import toxicity
from statefold.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity is below the threshold; labels come from the folder."""
    docs = docs.select(*COLUMNS)
    return docs.where(toxicity(F.col("text"), toxicity_grammar(spark, sf_dir)) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest id."""
    docs = docs.select(*COLUMNS)
    return keep_rows(docs, exact_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    docs = docs.select(*COLUMNS)
    first = near_copies(docs).groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    return keep_rows(docs, first.select("first.doc_id", "first.text_key"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, in training order."""
    docs = docs.select(*COLUMNS)
    return mixed_documents(docs, mix_sources(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs.select(*COLUMNS), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
