"""Helpers shared by the operators: storing narrow intermediate tables and picking rows back out of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.session import new_run_dir

#: Runs of these characters separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later uses neither repeat the work nor depend on an executor, and generated ids stay fixed.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``text_hash`` (``xxhash64`` of the text) are in ``chosen``.

    Rows alike in both are one document: one of them is returned. The texts cross the network once.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    wanted = chosen.select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash"))
    met = rows.join(wanted, (F.col("text_hash") == F.col("wanted_hash")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")),
                    "left_semi")
    return met.dropDuplicates(["text_hash", "doc_id"]).select("row.*")
