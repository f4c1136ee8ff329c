"""Table metadata that Spark schemas do not carry: source types, lengths, defaults, keys and rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIZED = re.compile(r"^(\w+)\s*\(\s*(max|-?\d+)\s*(?:,\s*(\d+))?\s*\)$", re.IGNORECASE)

TEXT_TYPES = {"char", "nchar", "varchar", "nvarchar", "text", "ntext"}
FIXED_TYPES = {"char", "nchar"}
BINARY_TYPES = {"binary", "varbinary", "image", "geography"}
INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
# Every source type that has a target type.
KNOWN_TYPES = TEXT_TYPES | BINARY_TYPES | INTEGER_TYPES | {
    "bit", "date", "datetime", "datetime2", "datetimeoffset", "smalldatetime", "decimal", "numeric", "money", "smallmoney", "float", "real",
    "uniqueidentifier", "hierarchyid", "xml"}


@dataclass(frozen=True)
class ColumnSpec:
    """One column: its stored Spark type and the type it was declared with in the source database.

    ``source_type`` is written the way the source catalog shows it, for example ``nvarchar(50)``,
    ``nchar(5)``, ``money``, ``datetime``, ``uniqueidentifier`` or ``hierarchyid``.
    ``default`` is a Spark SQL expression used when a load omits the column.
    """

    name: str
    dtype: str
    source_type: str
    nullable: bool = True
    default: str | None = None

    @property
    def base_type(self) -> str:
        m = _SIZED.match(self.source_type)
        return (m.group(1) if m else self.source_type).lower()

    @property
    def length(self) -> int | None:
        """Declared character length, or None for unbounded text and non-text types."""
        m = _SIZED.match(self.source_type)
        if not m or self.base_type not in TEXT_TYPES:
            return None
        size = m.group(2).lower()
        if size in ("max", "-1"):
            return None
        return int(size)

    @property
    def is_fixed_width(self) -> bool:
        return self.base_type in FIXED_TYPES and self.length is not None

    @property
    def is_quoted_text(self) -> bool:
        """Text that the interchange format wraps in quotes (character types and XML)."""
        return self.base_type in TEXT_TYPES or self.base_type == "xml"

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.dtype)


@dataclass(frozen=True)
class CheckRule:
    """A named CHECK rule written as a SQL boolean expression over one row.

    A row breaks the rule only when the expression is false; a NULL result passes.
    """

    name: str
    sql: str

    def column(self) -> Column:
        return F.expr(self.sql)


@dataclass(frozen=True)
class UniqueRule:
    """A unique index, optionally filtered by a SQL condition: rows passing ``where`` must not share
    ``columns``."""

    name: str
    columns: tuple[str, ...]
    where: str | None = None

    def filter(self) -> Column | None:
        return None if self.where is None else F.expr(self.where)


@dataclass(frozen=True)
class TableSpec:
    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    uniques: tuple[UniqueRule, ...] = ()
    checks: tuple[CheckRule, ...] = ()

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)

    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]
