"""Conforming source tables to the target: column names, types, fixed widths and omitted defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.spec import BINARY_TYPES, KNOWN_TYPES, TableSpec

# Source column names the target cannot use as they are, and their replacements.
DEFAULT_RENAMES = {"Database Version": "database_version", "Group": "grouping", "Primary": "IsPrimary"}


def target_name(name: str, renames: Mapping[str, str] = DEFAULT_RENAMES) -> str:
    """Apply the fixed renames first, then fold to lower case as an unquoted target name does."""
    return renames.get(name, name).lower()


def name_map(columns: Sequence[str], renames: Mapping[str, str] = DEFAULT_RENAMES) -> dict[str, str]:
    """Source to target name for each column; two columns that would share a target name raise."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for c in columns:
        t = target_name(c, renames)
        if t in seen:
            raise ValueError(f"columns {seen[t]!r} and {c!r} would both become {t!r}")
        seen[t] = c
        mapping[c] = t
    return mapping


def conform_names(df: DataFrame, renames: Mapping[str, str] = DEFAULT_RENAMES) -> DataFrame:
    """Rename every column to its target name, rejecting collisions."""
    mapping = name_map(df.columns, renames)
    return df.withColumnsRenamed({s: t for s, t in mapping.items() if s != t})


def to_instant(column: Column, source_tz: str = "UTC") -> Column:
    """A zoneless timestamp read as wall time in ``source_tz``, as an instant (TIMESTAMP).

    Independent of the session time zone; microseconds are kept.
    """
    return F.make_timestamp(F.year(column), F.month(column), F.dayofmonth(column), F.hour(column),
                            F.minute(column), F.extract(F.lit("SECOND"), column), F.lit(source_tz))


def pad_fixed(column: Column, width: int) -> Column:
    """Pad values shorter than ``width`` with trailing spaces; longer values are left as they are."""
    return F.when(F.length(column) < width, F.rpad(column, width, " ")).otherwise(column)


def round_money(column: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round to ``scale`` decimals, halves away from zero."""
    return F.round(column, scale).cast(f"decimal({precision},{scale})")


def conform_column(spec_col, source_tz: str = "UTC", money_scale: int = 2) -> Column:
    """The target value of one column, following the source-to-target type mapping. Unknown types raise."""
    c = F.col(spec_col.name)
    base = spec_col.base_type
    if base not in KNOWN_TYPES:
        raise ValueError(f"column {spec_col.name} has type {spec_col.source_type!r}, which has no target type")
    if base in ("datetime", "datetime2", "smalldatetime"):
        out = to_instant(c, source_tz)
    elif base == "uniqueidentifier":
        out = F.lower(c)
    elif spec_col.is_fixed_width:
        out = pad_fixed(c, spec_col.length)
    elif base in ("money", "smallmoney"):
        out = round_money(c, money_scale)
    elif base in ("tinyint", "smallint"):
        out = c.cast("smallint")
    elif base == "bit":
        out = c.cast("boolean")
    elif base in BINARY_TYPES:
        out = c.cast("binary")
    elif base == "date":
        out = c.cast("date")
    elif base == "float":
        out = c.cast("double")
    elif base == "real":
        out = c.cast("float")
    else:
        out = c
    return out.alias(spec_col.name)


def conform_types(df: DataFrame, spec: TableSpec, source_tz: str = "UTC", money_scale: int = 2) -> DataFrame:
    """Cast every column to its target type in one projection: instants, lower-case GUIDs, padded
    fixed-width text, two-decimal money, small integers. Other values pass unchanged."""
    return df.select(*[conform_column(c, source_tz, money_scale) for c in spec.columns])


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each declared column the input omits, filled from its default; present columns, NULLs
    included, are kept. Columns come out in declared order. An omitted column that is required and has no
    default raises."""
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name))
        elif c.default is not None:
            cols.append(F.expr(c.default).cast(c.dtype).alias(c.name))
        elif c.nullable:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
        else:
            raise ValueError(f"{spec.name}.{c.name} is required, has no default and is not in the input")
    return df.select(*cols)
