"""Export and load jobs for the sample tables in the tilde-separated interchange format."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.counts import reconcile_contents
from ferry.plans.catalog import TABLES, read_source
from ferry.session import new_run_dir
from ferry.sources.interchange import encode_table, export_table, load_table
from ferry.sources.target import TargetDatabase
from ferry.spec import TableSpec

log = logging.getLogger(__name__)

KEYS = {
    "techdoc": "documentnode", "person": "businessentityid", "product": "productid",
    "billofmaterials": "billofmaterialsid", "employee": "businessentityid", "address": "addressid",
}


class RoundTripError(RuntimeError):
    """Two loads of the same table gave different rows."""


def export_folder(spark: SparkSession, root: str, table: str, out_dir: str | None = None,
                  line_sep: str = "\n") -> str:
    """Export one source table, read with its declared schema, to ``<out_dir>/<table>``."""
    out = os.path.join(out_dir or new_run_dir(spark, "interchange"), table)
    export_table(read_source(spark, root, table), TABLES[table], out, line_sep)
    return out


def _export(spark: SparkSession, root: str, table: str) -> DataFrame:
    export_folder(spark, root, table)
    return encode_table(read_source(spark, root, table), TABLES[table], (KEYS[table],))


def export_document(spark: SparkSession, root: str) -> DataFrame:
    """Write techdoc as an interchange folder; returns each row's key and encoded record."""
    return _export(spark, root, "techdoc")


def export_person(spark: SparkSession, root: str) -> DataFrame:
    """Write person as an interchange folder; returns each row's key and encoded record."""
    return _export(spark, root, "person")


def export_product(spark: SparkSession, root: str) -> DataFrame:
    """Write product as an interchange folder; returns each row's key and encoded record."""
    return _export(spark, root, "product")


def export_billofmaterials(spark: SparkSession, root: str) -> DataFrame:
    """Write billofmaterials as an interchange folder; returns each row's key and encoded record."""
    return _export(spark, root, "billofmaterials")


def export_employee(spark: SparkSession, root: str) -> DataFrame:
    """Write employee as an interchange folder; returns each row's key and encoded record."""
    return _export(spark, root, "employee")


def export_address(spark: SparkSession, root: str) -> DataFrame:
    """Write address as an interchange folder; returns each row's key and encoded record."""
    return _export(spark, root, "address")


def round_trip(spark: SparkSession, root: str, table: str, line_seps=("\n",)) -> DataFrame:
    """Export a table, load the folder back into a typed target table, and return the stored rows.

    With several record terminators, each folder is loaded and the results must hold the same rows
    (equal counts and content fingerprints).
    """
    target = TargetDatabase.fresh(spark, f"load_{table}")
    out_dir = new_run_dir(spark, "interchange")
    loaded = None
    for i, sep in enumerate(line_seps):
        folder = export_folder(spark, root, table, os.path.join(out_dir, f"variant{i}"), sep)
        name = table if i == 0 else f"{table}_variant{i}"
        load_table(spark, folder, TABLES[table], target, name)
        current = target.read(name)
        if loaded is not None:
            check = reconcile_contents({table: loaded}, {table: current}).first()
            if check["status"] != "match":
                raise RoundTripError(f"{table}: loads with different record terminators differ")
        loaded = loaded if loaded is not None else current
    return loaded


def load_document(spark: SparkSession, root: str) -> DataFrame:
    """Load the techdoc interchange folder, written once with LF and once with CRLF record ends, into
    a typed table; both loads must agree."""
    return round_trip(spark, root, "techdoc", ("\n", "\r\n"))


def load_person(spark: SparkSession, root: str) -> DataFrame:
    """Load the person interchange folder back into a typed table."""
    return round_trip(spark, root, "person")


def load_billofmaterials(spark: SparkSession, root: str) -> DataFrame:
    """Load the billofmaterials interchange folder back into a typed table."""
    return round_trip(spark, root, "billofmaterials")


def load_export_files(spark: SparkSession, folder: str, specs: Mapping[str, TableSpec], target: TargetDatabase,
                      parallel: int = 8) -> DataFrame:
    """Load an export that holds one file for each table, ``<schema>.<table>.csv``, whatever its size.

    Each file is read by many tasks. A malformed record refuses its table, and no target table is left for it; the others
    go on. Reports per file how many rows arrived, the NULLs in them, the characters of their text and the bytes of their
    binary values, also as the table ``load_report``. NULL binary values may be empty fields.
    """
    paths = [r[0] for r in spark.read.format("binaryFile").load(folder).select("path").collect()]
    files = {m[1].lower(): path for path in paths if (m := re.search(r"[^/.]+\.([^/.]+)\.csv$", path))}

    def load(table: str) -> tuple:
        try:
            load_table(spark, files[table], specs[table], target, table, max_whole_bytes=0, empty_binary_is_null=True)
            return table, "ok", *map(int, target.read(table).agg(*_contents(specs[table])).first())
        except Exception:
            log.exception("%s was not loaded", table)
            return table, "failed", None, None, None, None

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(load, files))
    return target.write("load_report", spark.createDataFrame(
        rows, "table_name string, status string, loaded_rows bigint, null_values bigint, text_characters bigint, binary_bytes bigint"))


def _contents(spec: TableSpec) -> list[Column]:
    """Rows, NULLs, characters of text and bytes of binary values of a table, 0 where it has none."""
    def total(measure: Callable[[str], Column], names: list[str]) -> Column:
        return F.coalesce(F.sum(sum((F.coalesce(measure(n), F.lit(0)) for n in names), F.lit(0))), F.lit(0))
    of_type = {kind: [c.name for c in spec.columns if c.dtype == kind] for kind in ("string", "binary")}
    return [F.count("*"), total(lambda n: F.col(n).isNull().cast("int"), spec.column_names),
            total(F.length, of_type["string"]), total(F.octet_length, of_type["binary"])]


def _records_sql(table: str) -> str:
    cols = []
    for c in TABLES[table].columns:
        n = f'"{c.name}"'
        d = c.dtype
        if c.is_quoted_text:
            v = f"""'"' || replace({n}, '"', '""') || '"'"""
        elif d == "string":
            v = n
        elif d.startswith("timestamp"):
            v = f"strftime({n}, '%Y-%m-%d %H:%M:%S.%g')"
        elif d == "date":
            v = f"strftime({n}, '%Y-%m-%d')"
        elif d == "boolean":
            v = f"CASE WHEN {n} THEN '1' ELSE '0' END"
        elif d == "binary":
            v = f"'\\x' || lower(hex({n}))"
        else:
            v = f"CAST({n} AS VARCHAR)"
        cols.append(f"CASE WHEN {n} IS NULL THEN 'null' ELSE {v} END")
    return f"SELECT {KEYS[table]}, " + " || '~' || ".join(cols) + f" AS record FROM {table}"


# Encoded records of each exported table.
EXPORT_DOCUMENT_SQL = _records_sql("techdoc")
EXPORT_PERSON_SQL = _records_sql("person")
EXPORT_PRODUCT_SQL = _records_sql("product")
EXPORT_BILLOFMATERIALS_SQL = _records_sql("billofmaterials")
EXPORT_EMPLOYEE_SQL = _records_sql("employee")
EXPORT_ADDRESS_SQL = _records_sql("address")

# A load returns the source table unchanged.
LOAD_DOCUMENT_SQL = "SELECT * FROM techdoc"
LOAD_PERSON_SQL = "SELECT * FROM person"
LOAD_BILLOFMATERIALS_SQL = "SELECT * FROM billofmaterials"


def load_folders(spark: SparkSession, table: str, folders: dict[str, str]) -> DataFrame:
    """Load each interchange folder into its own fresh target and report ``case, status, rows_loaded``.

    Every record is validated before anything reaches a target; a damaged folder is refused whole,
    loads nothing and names its failing file in ``failed_file``.
    """
    rows = []
    for case, folder in folders.items():
        target = TargetDatabase.fresh(spark, f"load_{case}")
        result = load_table(spark, folder, TABLES[table], target, table, raise_on_error=False)
        rows.append((case, result.status, result.rows_loaded, result.failed_file))
    return spark.createDataFrame(rows, "case string, status string, rows_loaded bigint, failed_file string")
