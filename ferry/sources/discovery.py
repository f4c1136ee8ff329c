"""Finding the base tables of a source database, with their declared types, from its own catalog.

Two kinds of source: databases of Spark's catalog, and databases behind JDBC with an ``information_schema``. Views,
system schemas and helper tables are left out. A table that is added to the source moves with the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sources.jdbc import scan_query
from ferry.spec import KNOWN_TYPES, ColumnSpec, TableSpec

#: Tables that tools leave in a database and that are not part of its data.
HELPER_TABLES = ("tempqueries", "sysdiagrams")
SYSTEM_SCHEMAS = ("information_schema", "sys", "pg_catalog")

#: Source types whose values Spark reads as they are, and the Spark type of each.
_SPARK_TYPES = {
    "bit": "boolean", "tinyint": "smallint", "smallint": "smallint", "int": "int", "bigint": "bigint", "float": "double", "real": "float",
    "date": "date", "datetime": "timestamp_ntz", "datetime2": "timestamp_ntz", "smalldatetime": "timestamp_ntz",
    "money": "decimal(19,4)", "smallmoney": "decimal(10,4)", "binary": "binary", "varbinary": "binary", "image": "binary", "geography": "binary",
}
#: Types that a driver cannot send, and how the source converts them.
_CONVERSIONS = {"geography": "{}.STAsBinary()", "hierarchyid": "{}.ToString()", "xml": "CAST({} AS nvarchar(max))"}


@dataclass(frozen=True)
class FoundTable:
    spec: TableSpec
    read: Callable[[], DataFrame]

    @property
    def schema(self) -> str:
        return self.spec.schema

    @property
    def name(self) -> str:
        return self.spec.name


def catalog_tables(spark: SparkSession, database: str, helpers: Iterable[str] = HELPER_TABLES) -> list[FoundTable]:
    """Base tables of a source database in Spark's catalog, which keeps each of its schemas as ``<database>__<schema>``.

    A column's comment may give the type it was declared with; otherwise it follows from the stored type.
    """
    found = []
    for stored in sorted(d.name for d in spark.catalog.listDatabases() if d.name.startswith(f"{database}__")):
        schema = stored.removeprefix(f"{database}__")
        for table in spark.catalog.listTables(stored):
            if table.isTemporary or table.tableType == "VIEW" or table.name.lower() in helpers or schema in SYSTEM_SCHEMAS:
                continue
            path = f"`{stored}`.`{table.name}`"
            columns = tuple(_stored_column(field) for field in spark.table(path).schema)
            found.append(FoundTable(TableSpec(schema, table.name, columns), lambda path=path: spark.table(path)))
    return sorted(found, key=lambda t: (t.schema, t.name))


def _stored_column(field: T.StructField) -> ColumnSpec:
    dtype = field.dataType.simpleString()
    column = ColumnSpec(field.name, dtype, (field.metadata or {}).get("comment", ""), field.nullable)
    if column.base_type in KNOWN_TYPES:
        return column
    plain = {"string": "nvarchar(max)", "boolean": "bit", "binary": "varbinary(max)", "timestamp_ntz": "datetime2",
             "timestamp": "datetimeoffset", "double": "float", "float": "real"}
    return ColumnSpec(field.name, dtype, plain.get(dtype, dtype), field.nullable)


def jdbc_tables(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                helpers: Iterable[str] = HELPER_TABLES) -> list[FoundTable]:
    """Base tables of a database behind JDBC, as its ``information_schema`` lists them."""
    rows = scan_query(spark, url, """
        SELECT c.table_schema, c.table_name, c.ordinal_position, c.column_name, c.data_type, c.character_maximum_length,
               c.numeric_precision, c.numeric_scale, c.is_nullable
        FROM information_schema.columns c JOIN information_schema.tables t
          ON t.table_schema = c.table_schema AND t.table_name = c.table_name
        WHERE t.table_type = 'BASE TABLE'""", properties).collect()
    specs = table_specs([tuple(r) for r in rows], helpers)
    return [FoundTable(s, lambda s=s: _typed(scan_query(spark, url, source_query(s), properties), s)) for s in specs]


def _typed(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def table_specs(rows: Iterable[tuple], helpers: Iterable[str] = HELPER_TABLES) -> list[TableSpec]:
    """Table metadata from the column list of an ``information_schema``; see ``jdbc_tables`` for the order of its fields."""
    columns: dict[tuple[str, str], list[ColumnSpec]] = {}
    for schema, table, _, name, kind, length, precision, scale, nullable in sorted(rows, key=lambda r: r[:3]):
        if schema.lower() in SYSTEM_SCHEMAS or table.lower() in helpers:
            continue
        base = kind.lower()
        if base in ("decimal", "numeric"):
            declared = dtype = f"decimal({precision},{scale})"
        else:
            size = "max" if length == -1 else length
            declared = f"{base}({size})" if length is not None and base not in _CONVERSIONS else base
            dtype = _SPARK_TYPES.get(base, "string")
        columns.setdefault((schema, table), []).append(ColumnSpec(name, dtype, declared, nullable == "YES"))
    return [TableSpec(schema, table, tuple(found)) for (schema, table), found in columns.items()]


def source_query(spec: TableSpec) -> str:
    """The query that reads a table; the source itself converts types that a driver cannot send."""
    columns = []
    for c in spec.columns:
        name = f'"{c.name}"'
        converted = _CONVERSIONS.get(c.base_type)
        columns.append(f"{converted.format(name)} AS {name}" if converted else name)
    return f'SELECT {", ".join(columns)} FROM "{spec.schema}"."{spec.name}"'
