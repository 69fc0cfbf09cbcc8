"""Exact copies by deterministic block naming.

A text is cut into blocks of a fixed size. The distinct blocks are sorted and numbered, so each
block is named by one integer; then adjacent pairs of names are sorted and numbered in the same
way, and again, until each document has a single name. Two documents with as many blocks have the
same name exactly when their texts are equal. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.llm.groups import saved

BLOCK_CHARS = 2048

#: Names are dealt to 2^16 cells by hash; a name is its number in the cell and the cell.
CELL_BITS = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def blocks_of(text: Column, size: int) -> Column:
    """The text cut into blocks of ``size`` characters; an empty text is one empty block."""
    last = F.greatest(F.lit(0), F.floor((F.char_length(text) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substr(text, i * size + 1, F.lit(size)))


def fingerprint(block: Column, turn: int) -> Column:
    """128 bits by which a block travels while it has no name."""
    return F.struct(F.xxhash64(block, F.lit(2 * turn)).alias("x"), F.xxhash64(F.lit(2 * turn + 1), block).alias("y"))


def shared_fingerprint(texts: DataFrame, size: int, turn: int) -> bool:
    """Whether two different blocks have the same fingerprint; compares the blocks themselves."""
    blocks = texts.select(F.explode(blocks_of(F.col("text"), size)).alias("block"))
    spans = blocks.groupBy(fingerprint(F.col("block"), turn).alias("f")).agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    return not spans.where("first != last").isEmpty()


def named(items: DataFrame, *keys: str) -> DataFrame:
    """Sort the distinct keys and number them: the keys with an integer ``name`` each.

    Keys are sorted within cells chosen by their hash, so no task sorts them all; the name depends
    only on the set of keys.
    """
    distinct = items.select(*keys).distinct().withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(1 << CELL_BITS)))
    number = F.row_number().over(Window.partitionBy("_cell").orderBy(*keys)).cast("long")
    return distinct.withColumn("name", F.shiftleft(number, CELL_BITS) + F.col("_cell")).drop("_cell")


def name_documents(df: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``df``: ``doc_id, text_key, text_sha256, n_blocks, name``.

    Texts are equal after white space is normalised exactly when ``n_blocks`` and ``name`` are.
    """
    texts = df.select("doc_id", F.xxhash64("text").alias("text_key"), normalised(F.col("text")).alias("text"))
    turn = 0
    while shared_fingerprint(texts, block_chars, turn):
        turn += 1
    rows = saved(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_key",
            F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.transform(blocks_of(F.col("text"), block_chars), lambda b: fingerprint(b, turn)).alias("blocks"),
        ).withColumn("n_blocks", F.size("blocks")),
        "blocks",
    )
    prints = rows.select("row", "n_blocks", F.posexplode("blocks").alias("at", "f")).select("row", "n_blocks", "at", "f.x", "f.y")
    names = saved(prints.join(named(prints, "x", "y"), ["x", "y"]).select("row", "n_blocks", "at", "name"), "names")
    whole = names.where("n_blocks = 1").select("row", "name")
    open_names, length = names.where("n_blocks > 1"), F.col("n_blocks")
    while not open_names.isEmpty():
        length = F.ceil(length / 2)
        left = F.max(F.when(F.col("at") % 2 == 0, F.col("name")))
        right = F.max(F.when(F.col("at") % 2 == 1, F.col("name")))
        pairs = open_names.groupBy("row", "n_blocks", F.floor(F.col("at") / 2).cast("int").alias("pair")).agg(
            left.alias("x"), F.coalesce(right, F.lit(0)).alias("y")
        )
        names = saved(
            pairs.join(named(pairs, "x", "y"), ["x", "y"]).select("row", "n_blocks", F.col("pair").alias("at"), "name"),
            "names",
        )
        whole = whole.union(names.where(length == 1).select("row", "name"))
        open_names = names.where(length > 1)
    return rows.drop("blocks").join(whole, "row")


def exact_copies(df: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For every row the copy that stays: ``doc_id, text_key, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest doc_id stays (null ids last); of repeated rows with
    that id, one. Null texts count as empty, and empty texts are equal. ``text_key`` hashes the text
    as it came. Other columns are ignored; an empty table gives no rows.
    """
    rows = saved(name_documents(df, block_chars), "identities")
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    groups = rows.groupBy("n_blocks", "name").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, ["n_blocks", "name"]).select(
        "doc_id",
        "text_key",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
