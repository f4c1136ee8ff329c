"""Conforming jobs over the sample database: target column names and target types per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators.conform import apply_defaults, conform_types, name_map
from ferry.plans.catalog import TABLE_NAMES, TABLES, read_source, table_path


def column_name_map(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, ordinal, source_column, target_column`` for every column of the given tables.

    Built from the tables' schemas on the driver (a handful of rows per table); colliding target
    names fail the job.
    """
    rows = []
    for table, df in tables.items():
        for i, (s, t) in enumerate(name_map(df.columns).items(), start=1):
            rows.append((table, i, s, t))
    return spark.createDataFrame(rows, "table_name string, ordinal int, source_column string, target_column string")


def conform_names(spark: SparkSession, root: str) -> DataFrame:
    """Target name of every column the stored tables have: fixed renames, then lower case."""
    return column_name_map(spark, {t: spark.read.parquet(table_path(root, t)) for t in TABLE_NAMES})


def _conform(spark: SparkSession, root: str, table: str) -> DataFrame:
    return conform_types(read_source(spark, root, table), TABLES[table])


def conform_document(spark: SparkSession, root: str) -> DataFrame:
    """techdoc in target types: instants, lower-case GUIDs, revision padded to 5."""
    return _conform(spark, root, "techdoc")


def conform_employee(spark: SparkSession, root: str) -> DataFrame:
    """employee in target types: instants, lower-case GUIDs, one-character codes padded."""
    return _conform(spark, root, "employee")


def conform_product(spark: SparkSession, root: str) -> DataFrame:
    """product in target types: two-decimal money rounded half away from zero, padded codes."""
    return _conform(spark, root, "product")


def conform_person(spark: SparkSession, root: str) -> DataFrame:
    """person in target types; names and XML exactly as given."""
    return _conform(spark, root, "person")


def fill_omitted_defaults(employee_without_flags: DataFrame) -> DataFrame:
    """Employee rows from a source lacking some columns, the missing ones filled from their defaults."""
    full = apply_defaults(employee_without_flags, TABLES["employee"])
    return full.select("businessentityid", "vacationhours", "salariedflag", "currentflag")


# Column map of all twelve tables; refcode's Group is the only renamed column.
CONFORM_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS source_column, "
    f"CASE WHEN column_name = 'Group' THEN 'grouping' ELSE lower(column_name) END AS target_column "
    f"FROM information_schema.columns WHERE table_name = '{t}'"
    for t in TABLE_NAMES
)


def _conform_sql(table: str) -> str:
    cols = []
    for c in TABLES[table].columns:
        n = f'"{c.name}"'
        base = c.base_type
        if base == "datetime":
            cols.append(f"CAST({n} AS TIMESTAMPTZ) AS {n}")
        elif base == "uniqueidentifier":
            cols.append(f"lower({n}) AS {n}")
        elif c.is_fixed_width:
            cols.append(f"CASE WHEN length({n}) < {c.length} THEN rpad({n}, {c.length}, ' ') ELSE {n} END AS {n}")
        elif base == "money":
            cols.append(f"CAST(round({n}, 2) AS DECIMAL(18,2)) AS {n}")
        elif base in ("tinyint", "smallint"):
            cols.append(f"CAST({n} AS SMALLINT) AS {n}")
        else:
            cols.append(n)
    return f"SELECT {', '.join(cols)} FROM {table}"


# Target types of each conformed table (DuckDB's TIMESTAMPTZ of a UTC wall time is the same instant).
CONFORM_DOCUMENT_SQL = _conform_sql("techdoc")
CONFORM_EMPLOYEE_SQL = _conform_sql("employee")
CONFORM_PRODUCT_SQL = _conform_sql("product")
CONFORM_PERSON_SQL = _conform_sql("person")
