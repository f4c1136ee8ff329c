"""Continuous versions of the export, load and bill-of-materials audit jobs."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.encode import encode_record
from ferry.operators.constraints import rule_counts, violates
from ferry.sources.interchange import MAX_FILE_BYTES, parse_files, split_records
from ferry.sources.textfiles import fill_files
from ferry.spec import TableSpec

BOM_RULES = ("bom_enddate", "bom_perassemblyqty", "bom_productassemblyid", "bom_bomlevel")


def _run(query_writer, checkpoint: str, one_batch: bool = False) -> None:
    """Start the query and stop it when what has arrived is drained, or after exactly one
    micro-batch (as when a job is stopped part-way).

    Progress lives in ``checkpoint``, so the next run resumes with the first unprocessed file.
    """
    writer = query_writer.option("checkpointLocation", checkpoint)
    if not one_batch:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        # The first micro-batch starts at once; the next would wait an hour, so stopping after the
        # first progress report leaves exactly one batch committed.
        query = writer.trigger(processingTime="1 hour").start()
        while query.isActive and query.lastProgress is None:
            time.sleep(0.1)
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, folder: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """A table arriving as Parquet files in ``folder``, read with its declared schema."""
    reader = spark.readStream.schema(spec.struct).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def stream_export(spark: SparkSession, source: str, spec: TableSpec, out: str, checkpoint: str,
                  files_per_batch: int | None = None, line_sep: str = "\n", one_batch: bool = False) -> None:
    """Encode rows as interchange records as their files arrive and write headerless text files.

    The text sink commits files through its own log, so each record lands once even after restarts. Files are bounded
    as those of a batch export are.
    """
    records = file_stream(spark, source, spec, files_per_batch).select(encode_record(spec).alias("value"))
    files = fill_files(records, line_sep, MAX_FILE_BYTES)
    _run(files.writeStream.format("text").option("path", out).option("lineSep", line_sep).option("maxRecordsPerFile", 1),
         checkpoint, one_batch)


def exported_records(spark: SparkSession, out: str, key: str) -> DataFrame:
    """``key, record`` of an exported folder; the key is the record's first (bare) field."""
    files = spark.read.text(out, wholetext=True).select(F.col("_metadata.file_path").alias("_file"), "value")
    records = split_records(files)
    return records.select(F.regexp_extract("record", r"\A([^~]*)~", 1).alias(key), "record")


def stream_load(spark: SparkSession, watch: str, spec: TableSpec, target: str, quarantine: str,
                checkpoint: str, files_per_batch: int | None = None, one_batch: bool = False) -> None:
    """Load interchange files as they land in ``watch`` into a typed table at ``target``.

    A file holding any malformed record contributes no rows; it is kept whole under ``quarantine``.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(watch).select(F.col("_metadata.file_path").alias("_file"), "value")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parse_files(batch, spec).persist()
        bad = parsed.where(~F.col("_valid")).select("_file").distinct()
        good = parsed.join(bad, "_file", "left_anti").select(*spec.column_names)
        good.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))
        (batch.join(bad, "_file", "left_semi").write.mode("overwrite")
         .parquet(os.path.join(quarantine, f"batch_id={batch_id}")))
        parsed.unpersist()
        batch.unpersist()

    _run(files.writeStream.foreachBatch(load_batch), checkpoint, one_batch)


def loaded_rows(spark: SparkSession, target: str, spec: TableSpec) -> DataFrame:
    return spark.read.parquet(target).select(*spec.column_names)


def stream_audit(spark: SparkSession, source: str, spec: TableSpec, out: str, checkpoint: str,
                 rules: list[str] | None = None, files_per_batch: int | None = None, one_batch: bool = False) -> None:
    """Audit any table's rows as their files arrive: the named CHECK rules (all of the spec's by
    default) and its primary key.

    Each micro-batch stores its count per rule and its rows per key value; running totals are sums
    over the stored batches (``audit_totals``), so they equal a batch audit of everything read so far,
    and a replayed batch overwrites its own output.
    """
    chosen = [(r.name, r.column()) for r in spec.checks if rules is None or r.name in rules]
    keys = list(spec.primary_key)
    stream = file_stream(spark, source, spec, files_per_batch)

    def audit_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if chosen:
            counts = rule_counts(batch, [((name,), violates(rule)) for name, rule in chosen])
            counts.write.mode("overwrite").parquet(os.path.join(out, "rules", f"batch_id={batch_id}"))
        if keys:
            (batch.groupBy(*keys).agg(F.count("*").alias("n")).write.mode("overwrite")
             .parquet(os.path.join(out, "keys", f"batch_id={batch_id}")))
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(audit_batch), checkpoint, one_batch)


def audit_totals(spark: SparkSession, out: str, spec: TableSpec, key_rule: str) -> DataFrame:
    """``rule_name, violations``: running totals over every audited batch, with ``key_rule`` counting
    the rows beyond the first per primary-key value across all batches."""
    keys = list(spec.primary_key)
    rules = (spark.read.parquet(os.path.join(out, "rules")).groupBy("rule_name")
             .agg(F.sum("violations").cast("bigint").alias("violations")))
    per_key = spark.read.parquet(os.path.join(out, "keys")).groupBy(*keys).agg(F.sum("n").alias("n"))
    excess = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0))
                         .cast("bigint").alias("violations")).select(F.lit(key_rule).alias("rule_name"), "violations")
    return rules.unionByName(excess)


def stream_bom_audit(spark: SparkSession, source: str, spec: TableSpec, out: str, checkpoint: str,
                     files_per_batch: int | None = None, one_batch: bool = False) -> None:
    """Audit bill-of-materials rows as their files arrive: the four row rules and the key."""
    stream_audit(spark, source, spec, out, checkpoint, list(BOM_RULES), files_per_batch, one_batch)


def bom_audit_totals(spark: SparkSession, out: str) -> DataFrame:
    """``rule_name, violations`` of the bill-of-materials stream audit, ``bom_primary_key`` included."""
    from ferry.plans.catalog import TABLES

    return audit_totals(spark, out, TABLES["billofmaterials"], "bom_primary_key")
