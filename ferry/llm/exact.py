"""Exact deduplication by chunk recipes.

A text is cut into chunks at places that depend on its content alone, and each chunk gets a short identifier. The
ordered list of identifiers, the recipe, stands for the text: two texts are equal when their recipes are. Chunks are
deduplicated and their identifiers verified over the whole corpus first. Long texts stay where they are; only
identifiers cross the network.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import keep_rows, store

#: A chunk ends at the first sentence or line end after 512 characters, or after 8,192 characters without one.
CHUNK = r"(?s).{512,8192}?[\n.!?;]|.{1,8192}"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL counts as empty."""
    return F.coalesce(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``row_id``, ``doc_id``, ``text_hash``, ``text_sha256`` and ``recipe``, the text's ordered chunk identifiers.

    Identifiers are 64-bit hashes as long as no two different chunks share one, which a second, independent hash of
    every distinct chunk shows. Should two share one, recipes keep both hashes of each chunk.
    """
    chunks = F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0))
    texts = docs.select("doc_id", "text", normalised(F.col("text")).alias("norm"))
    read = store(texts.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.sha2("norm", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("short"), F.xxhash64(F.lit(1), c).alias("check"))
                    ).alias("chunks")), "recipes")
    distinct = read.select(F.explode("chunks").alias("c")).groupBy("c.short").agg(
        F.min("c.check").alias("least"), F.max("c.check").alias("most"))
    verified = distinct.filter("least <> most").isEmpty()
    return read.withColumn("recipe", F.col("chunks.short") if verified else F.col("chunks")).drop("chunks")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest ``doc_id`` stays (NULL is smallest; of rows that share it, the one read
    last). Empty and NULL texts are equal. Equal recipes are checked once more by the SHA-256 of the whole text.
    """
    recipes = chunk_recipes(docs)
    groups = recipes.groupBy("recipe", "text_sha256").agg(
        F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size"))
    # Stored, so that the join below only shuffles, and Spark can split the rows of a large group over several tasks.
    groups = store(groups.select(F.col("recipe").alias("_recipe"), F.col("text_sha256").alias("_sha256"), "keep", "group_size"),
                   "groups")
    return recipes.join(groups, (F.col("text_sha256") == F.col("_sha256")) & (F.col("recipe") == F.col("_recipe"))).select(
        "doc_id", "text_hash", "text_sha256", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all its columns unchanged."""
    return keep_rows(docs, mark_duplicates(docs).filter("kept"))
