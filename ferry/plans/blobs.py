"""Payload jobs over the document table: classification, fingerprints, file export, text export,
single-value fetch and user queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.blobs import audit_blobs, blob_manifest, lookup_first, reconcile_blobs
from ferry.plans.catalog import read_source
from ferry.session import new_run_dir, work_dir
from ferry.sources.blobs import append_text_values, export_blobs, run_query
from ferry.sources.target import TargetDatabase

PNG_QUERY = ("SELECT documentnode, document FROM techdoc "
             "WHERE fileextension = '.png' AND document IS NOT NULL")


def audit_document_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Each document payload classed as NULL, empty, a known image format or unknown, with its size."""
    return audit_blobs(read_source(spark, root, "techdoc"), "documentnode", "document")


def document_blob_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Size and SHA-256 of every document payload, written as a table, so copies in two systems can
    be compared without moving the bytes."""
    manifest = blob_manifest(read_source(spark, root, "techdoc"), "documentnode", "document")
    return TargetDatabase.fresh(spark, "document_blob_manifest").write("document_manifest", manifest)


def export_document_blobs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every file document's payload saved as its own file named by its lower-case rowguid, then read
    back and compared."""
    docs = read_source(spark, root, "techdoc").where(~F.col("folderflag"))
    out = folder or new_run_dir(spark, "document_blobs")
    return export_blobs(docs, "documentnode", "rowguid", "document", out)


def export_summaries_text(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append every document summary to a text folder, each value followed by a line feed."""
    docs = read_source(spark, root, "techdoc")
    out = folder or os.path.join(work_dir(spark), "document_summaries")
    append_text_values(docs, "documentsummary", out)
    return docs.where(F.col("documentsummary").isNotNull()).select(
        "documentnode", F.col("documentsummary").alias("value"))


def fetch_first_value(spark: SparkSession, root: str) -> DataFrame:
    """The payload of the newest ``.png`` document (ties by node); fails when there is none."""
    docs = read_source(spark, root, "techdoc")
    first = lookup_first(docs, F.col("fileextension") == ".png", ["documentnode", "document"],
                         [F.desc("modifieddate"), F.asc("documentnode")])
    return first.withColumnRenamed("document", "value")


def run_source_query(spark: SparkSession, root: str, sql: str = PNG_QUERY) -> DataFrame:
    """A user's query against the source tables, all of its rows (not just the first)."""
    return run_query(spark, {"techdoc": read_source(spark, root, "techdoc")}, sql)


# Class and size of every payload.
AUDIT_DOCUMENT_BLOBS_SQL = """
SELECT documentnode,
       CASE WHEN document IS NULL THEN 'null'
            WHEN octet_length(document) = 0 THEN 'empty'
            WHEN starts_with(hex(document), '47494638') THEN 'gif'
            WHEN starts_with(hex(document), '89504E470D0A1A0A') THEN 'png'
            WHEN starts_with(hex(document), 'FFD8FF') THEN 'jpeg'
            WHEN starts_with(hex(document), '424D') THEN 'bmp'
            ELSE 'unknown' END AS blob_class,
       CAST(octet_length(document) AS BIGINT) AS byte_length
FROM techdoc
"""

# Size and digest of every payload.
DOCUMENT_BLOB_MANIFEST_SQL = """
SELECT documentnode, CAST(octet_length(document) AS BIGINT) AS byte_length, sha256(document) AS sha256
FROM techdoc
"""

# Files written for file documents.
EXPORT_DOCUMENT_BLOBS_SQL = """
SELECT documentnode, lower(rowguid) || '.bin' AS file_name, CAST(octet_length(document) AS BIGINT) AS byte_length
FROM techdoc WHERE NOT folderflag
"""

# Appended summaries.
EXPORT_SUMMARIES_TEXT_SQL = "SELECT documentnode, documentsummary AS value FROM techdoc WHERE documentsummary IS NOT NULL"

# Newest .png document.
FETCH_FIRST_VALUE_SQL = """
SELECT documentnode, document AS value FROM techdoc WHERE fileextension = '.png'
ORDER BY modifieddate DESC, documentnode LIMIT 1
"""

# All .png documents with a payload.
RUN_SOURCE_QUERY_SQL = PNG_QUERY


def reconcile_document_blobs(source: DataFrame, target: DataFrame) -> DataFrame:
    """Whether each document payload arrived intact: source and target compared node by node."""
    return reconcile_blobs(source, target, "documentnode", "document")
