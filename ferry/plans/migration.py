"""Whole-database migration: every source table through the interchange format into typed target
tables, with a status per table, resumable after a stop; and a variant that conforms and audits on
the way."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferry.operators.conform import conform_names as rename_columns
from ferry.operators.conform import conform_types
from ferry.operators.enforce import ACCEPTED, KEY, RULE, UNIQUE, mark_broken_rules, refuse_rows
from ferry.plans.audits import AUDIT_SUMMARY_SQL, audit_counts, row_rules
from ferry.plans.catalog import TABLE_NAMES, TABLES, read_source, read_sources
from ferry.session import new_run_dir
from ferry.operators.counts import count_differences, locate_changes, reconcile_contents
from ferry.sources.discovery import FoundTable
from ferry.sources.interchange import export_table, load_table
from ferry.sources.target import TargetDatabase
from ferry.spec import TableSpec

REPORT_SCHEMA = "table_name string, source_rows bigint, target_rows bigint, status string"
LOG_TABLE = "migration_log"
log = logging.getLogger(__name__)
# Tables moved at the same time; each is already a distributed job, this fills the gaps between them.
PARALLEL_TABLES = 8


def jdbc_reader(spark: SparkSession, url: str, properties: dict | None = None,
                partition_columns: dict[str, str] | None = None, num_partitions: int = 8):
    """A table reader for ``migrate_tables`` that scans a database over JDBC, in parallel ranges of the
    given partition column per table, casting columns to the declared schema."""
    from ferry.sources.jdbc import scan_table

    def read(table: str) -> DataFrame:
        spec = TABLES[table]
        df = scan_table(spark, url, table, properties, (partition_columns or {}).get(table), num_partitions)
        by_name = {c.lower(): c for c in df.columns}
        return df.select(*[F.col(by_name[c.name.lower()]).cast(c.dtype).alias(c.name) for c in spec.columns])
    return read


def migrate_table(spark: SparkSession, root: str, table: str, target: TargetDatabase, folder: str,
                  read=None, specs: Mapping[str, TableSpec] = TABLES) -> tuple:
    """Export one table, load it into ``target`` and compare counts. Both counts are taken while the
    rows are written, so no extra pass is made. Returns a report row; a failure is reported and its
    reason logged, not raised, so other tables carry on. A missing table is a failure."""
    try:
        path = os.path.join(folder, table)
        source = read(table) if read else read_source(spark, root, table)
        source_rows = export_table(source, specs[table], path)
        result = load_table(spark, path, specs[table], target, table, raise_on_error=False)
        if result.status != "loaded":
            log.error("%s: %d malformed records, first in %s", table, result.bad_records, result.failed_file)
            return (table, source_rows, None, "failed")
        target_rows = result.rows_loaded
        return (table, source_rows, target_rows, "ok" if target_rows == source_rows else "failed")
    except Exception:
        log.exception("%s was not migrated", table)
        return (table, None, None, "failed")


def completed_tables(target: TargetDatabase) -> dict[str, tuple]:
    """Tables an earlier run finished: logged as ok and present in the target."""
    if not target.exists(LOG_TABLE):
        return {}
    done = {}
    for row in target.read(LOG_TABLE).collect():
        if row["status"] == "ok" and target.exists(row["table_name"]):
            done[row["table_name"]] = tuple(row)
    return done


def migrate_tables(spark: SparkSession, root: str | None, target: TargetDatabase, names: list[str] | None = None,
                   parallel: int = PARALLEL_TABLES, read=None, specs: Mapping[str, TableSpec] = TABLES) -> DataFrame:
    """Move every base table of the catalog, or those in ``names``, and return the report, also written as the table
    ``migration_report``.

    Finished tables are logged one by one, so a stopped run can be resumed by calling this again on
    the same target: logged tables are left untouched, a partly written table is replaced as a whole
    and the remaining tables are moved. ``read`` (a function of the table name, such as
    ``jdbc_reader``) replaces the Parquet source under ``root``, and ``specs`` the declared columns.
    """
    tables = list(names or TABLE_NAMES)
    done = completed_tables(target)
    folder = new_run_dir(spark, "interchange")
    rows = dict(done)
    todo = [t for t in tables if t not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {pool.submit(migrate_table, spark, root, t, target, folder, read, specs): t for t in todo}
        for future in as_completed(futures):
            row = future.result()
            rows[row[0]] = row
            target.write(LOG_TABLE, spark.createDataFrame([row], REPORT_SCHEMA), mode="append")
    report = spark.createDataFrame([rows[t] for t in tables], REPORT_SCHEMA)
    return target.write("migration_report", report)


def migrate_database(spark: SparkSession, root: str) -> DataFrame:
    """Move every source table through the interchange format into typed target tables and report
    rows and status per table."""
    return migrate_tables(spark, root, TargetDatabase.fresh(spark, "migrate_database"))


def migrate_between_databases(found: list[FoundTable], targets: Callable[[str], TargetDatabase], report: TargetDatabase,
                              parallel: int = PARALLEL_TABLES) -> DataFrame:
    """Move every table found in a source into the target database of its schema, conformed to target names and types.

    ``targets`` gives that database for a schema's name. A failed table keeps the reason and doesn't stop the others. The
    report has a row for each table and is also written as the table ``migration_report`` of ``report``.
    """
    databases = {schema: targets(schema) for schema in {t.schema for t in found}}

    def move(table: FoundTable) -> tuple:
        place = table.schema.lower(), table.name.lower()
        source_rows = target_rows = None
        try:
            seen = Observation(f"move_{uuid.uuid4().hex[:12]}")
            conformed = rename_columns(conform_types(table.read(), table.spec)).observe(seen, F.count(F.lit(1)).alias("rows"))
            written = databases[table.schema].write(table.name, conformed)
            source_rows, target_rows = int(seen.get["rows"]), written.count()
            reason = None if source_rows == target_rows else f"{target_rows} of {source_rows} rows arrived"
        except Exception as error:
            log.exception("%s.%s was not migrated", *place)
            reason = str(error).strip().splitlines()[0] if str(error).strip() else type(error).__name__
        return *place, source_rows, target_rows, "failed" if reason else "ok", reason

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(move, found))
    return report.write("migration_report", report.spark.createDataFrame(
        rows, "schema_name string, table_name string, source_rows bigint, target_rows bigint, status string, reason string"))


def migrate_found_tables(spark: SparkSession, found: list[FoundTable], target: TargetDatabase) -> DataFrame:
    """Move every table found in a source through the interchange format into ``target``; see ``migrate_tables``.

    All tables go to one database, so two schemas must not hold tables of the same name.
    """
    tables = {t.name.lower(): t for t in found}
    if len(tables) < len(found):
        raise ValueError("two schemas hold a table of the same name; use a target database for each schema")
    return migrate_tables(spark, None, target, list(tables), read=lambda name: tables[name].read(),
                          specs={name: t.spec for name, t in tables.items()})


def migrate_conform_audit(spark: SparkSession, root: str) -> DataFrame:
    """Migrate every table with conforming and auditing on the way, then reconcile counts.

    Names and types are conformed, every audit runs over the source tables, each conformed table is
    written (violations are reported, not fixed), and the report gives both counts, the violations
    per table and a status.
    """
    target = TargetDatabase.fresh(spark, "migrate_conform_audit")
    sources = read_sources(spark, root)
    audits = target.write("audit_summary", audit_counts(sources).coalesce(1))
    violations = {r["table_name"]: r["v"] for r in
                  audits.groupBy("table_name").agg(F.sum("violations").alias("v")).collect()}

    def move(table: str) -> tuple:
        found = int(violations.get(table, 0))
        try:
            return (table, *write_conformed(table), found, "ok")
        except Exception:
            log.exception("%s was not migrated", table)
            return (table, None, None, found, "failed")

    def write_conformed(table: str) -> tuple[int, int]:
        seen = Observation(f"conform_{table}_{uuid.uuid4().hex[:8]}")
        conformed = rename_columns(conform_types(sources[table], TABLES[table]))
        written = target.write(table, conformed.observe(seen, F.count(F.lit(1)).alias("rows")))
        source_rows, target_rows = int(seen.get["rows"]), written.count()
        if source_rows != target_rows:
            raise RuntimeError(f"{table}: {target_rows} of {source_rows} rows arrived")
        return source_rows, target_rows

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        rows = list(pool.map(move, TABLE_NAMES))
    report = spark.createDataFrame(
        rows, "table_name string, source_rows bigint, target_rows bigint, violations bigint, status string")
    return target.write("migration_report", report)


def migrate_enforcing_rules(spark: SparkSession, root: str) -> DataFrame:
    """Load each table as a target that enforces its rules would accept it, and report how many rows were refused where.

    Accepted rows go to the table itself, refused ones to ``<table>_refused`` with the names of the rules they break in
    ``broken_rules``. Foreign keys are not enforced.
    """
    target = TargetDatabase.fresh(spark, "migrate_enforcing_rules")

    def load(table: str) -> tuple:
        spec = TABLES[table]
        rules = [(f"{audit}: {rule}", broken) for (audit, rule), broken in row_rules(table)]
        staged = target.write(f"{table}__marked", mark_broken_rules(read_source(spark, root, table), rules))
        judged = refuse_rows(staged, spec.primary_key, spec.uniques)
        target.write(table, judged.where(F.col("_stage") == ACCEPTED).select(*spec.column_names))
        refused = target.write(f"{table}_refused", judged.where(F.col("_stage") != ACCEPTED).select(
            *spec.column_names, F.col("_stage").alias("refused_at"), F.col("_broken").alias("broken_rules")))
        at = {r["refused_at"]: r["count"] for r in refused.groupBy("refused_at").count().collect()}
        report = (table, staged.count(), target.read(table).count(), *(at.get(stage, 0) for stage in (RULE, KEY, UNIQUE)))
        target.drop(f"{table}__marked")
        return report

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        rows = list(pool.map(load, TABLE_NAMES))
    return target.write("refusal_report", spark.createDataFrame(
        rows, "table_name string, source_rows bigint, loaded_rows bigint, rule_refused bigint, key_refused bigint, "
              "unique_refused bigint"))


def sync_tables(target: TargetDatabase, sources: dict[str, DataFrame]) -> DataFrame:
    """Bring the tables of ``target`` level with ``sources``, deletions included, and report what changed.

    A table without differences isn't touched. Another is replaced as a whole once the new rows are complete, so a
    second run finds nothing to do. The report is also written as the table ``sync_report``.
    """
    def sync(table: str) -> tuple:
        source = sources[table]
        current = target.read(table) if target.exists(table) else source.limit(0)
        found = count_differences(source, current).first()

        def complete(stored: DataFrame) -> None:
            if (rows := stored.count()) != found["source_rows"]:
                raise RuntimeError(f"{table}: {rows} of {found['source_rows']} rows arrived")

        if found["added_rows"] or found["removed_rows"] or not target.exists(table):
            target.replace(table, source, complete)
        return table, found["added_rows"], found["removed_rows"], found["source_rows"]

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        rows = list(pool.map(sync, sources))
    return target.write("sync_report", target.spark.createDataFrame(
        rows, "table_name string, added_rows bigint, removed_rows bigint, target_rows bigint"))


def locate_changed_values(sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame], report: TargetDatabase) -> DataFrame:
    """Every row and column that differs between source and target tables, matched by their first columns, so that a
    migration found faulty can be repaired. Also written as the table ``changed_values``."""
    parts = [locate_changes(source, targets[name], source.columns[0]).select(F.lit(name).alias("table_name"), "*")
             for name, source in sources.items()]
    return report.write("changed_values", reduce(DataFrame.unionByName, parts))


# Every table moves with all its rows.
MIGRATE_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS target_rows, 'ok' AS status FROM {t}"
    for t in TABLE_NAMES)

# Conform-and-audit report: counts per table and the audit violations that belong to it.
MIGRATE_CONFORM_AUDIT_SQL = """
WITH v AS (SELECT table_name, sum(violations) AS violations FROM ({summary}) GROUP BY table_name)
SELECT c.table_name, c.n AS source_rows, c.n AS target_rows, coalesce(v.violations, 0) AS violations, 'ok' AS status
FROM ({counts}) c LEFT JOIN v ON v.table_name = c.table_name
""".format(summary=AUDIT_SUMMARY_SQL,
           counts=" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in TABLE_NAMES))


def reconcile_table_contents(spark: SparkSession, root: str) -> DataFrame:
    """Migrate every table, then compare each target table with its source by row count and an
    order-insensitive content fingerprint, catching changed values that row counts miss."""
    target = TargetDatabase.fresh(spark, "reconcile_table_contents")
    migrate_tables(spark, root, target)
    sources = read_sources(spark, root)
    targets = {t: target.read(t) for t in TABLE_NAMES if target.exists(t)}
    return reconcile_contents(sources, targets)


# Every table arrives unchanged.
RECONCILE_TABLE_CONTENTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS target_rows, 'match' AS status FROM {t}"
    for t in TABLE_NAMES)
