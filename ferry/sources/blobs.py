"""Blob and text sinks: one file per binary value, and appended text values.

Files are written by executors straight to a shared folder through ``pyarrow.fs`` (local disks,
HDFS, S3 and GCS alike). Values are first written to a staging folder of the run, under names unique
to the task attempt, and read back. Only when all are intact are they renamed to their final names, and
the staging folder goes with whatever killed attempts left there. A run that fails changes no file.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import materialize


class BlobExportError(RuntimeError):
    """Payloads could not be exported or did not read back intact."""


def safe_file_stem(column: str) -> F.Column:
    """Lower-case text with every character other than a-z, 0-9, ``-`` and ``_`` replaced by ``_``."""
    return F.regexp_replace(F.lower(F.col(column)), r"[^a-z0-9_-]", "_")


def open_folder(folder: str):
    """The file system of ``folder`` and its path there. Hadoop's names for S3 are understood."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def _stager(staging: str):
    def write(batches):
        import hashlib

        import pandas as pd

        filesystem, base = open_folder(staging)
        attempt = uuid.uuid4().hex
        for pdf in batches:
            staged, verified = [], []
            for name, payload in zip(pdf["file_name"], pdf["payload"]):
                data = bytes(payload)
                staged.append(f"{attempt}-{name}")
                with filesystem.open_output_stream(f"{base}/{staged[-1]}") as out:
                    out.write(data)
                with filesystem.open_input_stream(f"{base}/{staged[-1]}") as back:
                    verified.append(hashlib.sha256(back.read()).digest() == hashlib.sha256(data).digest())
            yield pd.DataFrame({"file_name": pdf["file_name"], "staged": staged, "verified": verified})
    return write


def _committer(staging: str, folder: str):
    def move(batches):
        from pyarrow import fs

        (filesystem, source), (_, target) = open_folder(staging), open_folder(folder)
        for pdf in batches:
            for name, staged in zip(pdf["file_name"], pdf["staged"]):
                # An earlier attempt of this task may have moved the file already.
                if filesystem.get_file_info(f"{source}/{staged}").type == fs.FileType.File:
                    filesystem.move(f"{source}/{staged}", f"{target}/{name}")
            there = filesystem.get_file_info([f"{target}/{name}" for name in pdf["file_name"]])
            yield pdf[["file_name"]].assign(moved=[info.type == fs.FileType.File for info in there])
    return move


def export_blobs(df: DataFrame, key: str, name_column: str, column: str, folder: str,
                 suffix: str = ".bin") -> DataFrame:
    """Write each payload as its own file in ``folder``, named from ``name_column`` plus ``suffix``,
    replacing any file of that name. Each task reads its files back and compares them with their
    payloads.

    A NULL payload or two rows sharing a file name fail the job before anything is written; a file
    that does not read back intact fails it before any file in ``folder`` changes. Returns
    ``key, file_name, byte_length``.
    """
    rows = df.select(key, F.concat(safe_file_stem(name_column), F.lit(suffix)).alias("file_name"),
                     F.col(column).alias("payload"))
    check = rows.agg(F.count_if(F.col("payload").isNull()).alias("nulls"), F.count("*").alias("n"),
                     F.countDistinct("file_name").alias("names")).first()
    if check["nulls"]:
        raise BlobExportError(f"{check['nulls']} payload(s) are NULL")
    if check["names"] != check["n"]:
        raise BlobExportError(f"{check['n'] - check['names']} rows share a file name with another row")
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    filesystem, base = open_folder(staging)
    filesystem.create_dir(base, recursive=True)
    try:
        written = materialize(rows.select("file_name", "payload").mapInPandas(
            _stager(staging), "file_name string, staged string, verified boolean"))
        outcome = written.agg(F.count("*").alias("files"), F.count_if(~F.col("verified")).alias("bad")).first()
        if outcome["bad"] or outcome["files"] != check["n"]:
            raise BlobExportError(f"{outcome['bad']} file(s) did not read back intact")
        moved = written.select("file_name", "staged").mapInPandas(
            _committer(staging, folder), "file_name string, moved boolean").where("moved").count()
        if moved != check["n"]:
            raise BlobExportError(f"{check['n'] - moved} file(s) could not be moved to {folder}")
    finally:
        filesystem.delete_dir(base)
    return rows.select(key, "file_name", F.octet_length("payload").cast("bigint").alias("byte_length"))


def append_text_values(df: DataFrame, column: str, folder: str, line_sep: str = "\n") -> None:
    """Append each non-NULL value as UTF-8 text followed by ``line_sep``; earlier output is kept."""
    (df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
     .write.mode("append").option("lineSep", line_sep).text(folder))


def run_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run a user's SQL over the given tables (registered as temporary views) and return every row."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
