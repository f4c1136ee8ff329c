"""Dropping lines that many documents share, such as menus, notices and signatures.

Every line is reduced to a key and hashed, and the documents that hold each key are counted. Lines whose key is common
go, in every document, and the others are put together again in their order. Only hashes and positions cross the
network until then; each text moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.exact import normalised
from ferry.llm.storage import store

#: Characters that do not count at either end of a line.
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The key of each line: blanks stripped at both ends, A-Z in lower case. A NULL or empty text is one empty line."""
    return F.transform(F.split(normalised(text), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _hashes(key: str) -> list[Column]:
    """Two independent hashes; a pair of different keys would have to share both."""
    return [F.xxhash64(key).alias("short"), F.xxhash64(F.lit(1), key).alias("check")]


def common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``short`` and ``check``, the hashes of each key of at least ``min_chars`` characters that ``min_documents`` rows
    hold, and ``documents``, their number."""
    keys = docs.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key")).filter(F.length("key") >= min_chars)
    return keys.groupBy(*_hashes("key")).agg(F.count("*").alias("documents")).filter(F.col("documents") >= min_documents)


def mark_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """One row per document: ``row``, all columns of ``docs`` with the text cleaned, ``n_lines`` before and ``n_dropped``.

    A NULL text counts as one empty line and comes back empty. A document that loses all its lines stays, with an empty
    text. Repeated rows are documents of their own when lines are counted. An empty table gives no rows.
    """
    # Stored, so that Spark knows its size: a short list is broadcast, a long one is joined by shuffling hashes.
    common = store(common_lines(docs, min_documents, min_chars), "common-lines")
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), line_keys(F.col("text")).alias("keys"))
    lines = keys.select("doc_id", "text_hash", F.posexplode("keys").alias("at", "key")).select(
        "doc_id", "text_hash", "at", *_hashes("key"))
    # Rows alike in id and text lose the same lines, so each position counts once.
    dropped = lines.join(common, ["short", "check"]).groupBy(
        F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    met = rows.join(dropped, (F.col("text_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of_id")), "left")
    parts = _without(F.coalesce("row.text", F.lit("")), F.coalesce("dropped", F.array().cast("array<int>")))
    return met.select("row", parts.alias("parts")).select(
        F.col("row").withField("text", F.col("parts.text")).alias("row"), "parts.n_lines", "parts.n_dropped")


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the sorted positions ``dropped``, ``n_lines`` and ``n_dropped``.

    The lines between two dropped ones are copied as a slice, so the work grows with the text alone.
    """
    def join(lines: Column) -> Column:
        ends = F.array_append(dropped, F.size(lines))
        kept = F.flatten(F.transform(ends, lambda end, i: _between(lines, F.get(dropped, i - 1), end)))
        return F.struct(F.array_join(kept, "\n").alias("text"), F.size(lines).cast("long").alias("n_lines"),
                        F.size(dropped).cast("long").alias("n_dropped"))
    # As the element of an array, the split text is computed once and not once for every slice.
    return F.transform(F.array(F.split(text, "\n")), join)[0]


def _between(lines: Column, last: Column, end: Column) -> Column:
    """The lines after position ``last`` (NULL: from the first on) and before ``end``."""
    start = F.coalesce(last + 1, F.lit(0))
    return F.slice(lines, start + 1, end - start)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with all its columns and rows, and without the lines that ``min_documents`` of them share."""
    return mark_common_lines(docs, min_documents, min_chars).select("row.*")
