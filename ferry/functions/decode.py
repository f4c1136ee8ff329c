"""Decoding of interchange fields back into typed values, with a validity flag per field.

Every decoder returns ``(value, valid)``. Fields are expected as the interchange splitter yields them:
either a run without quotes and separators, or one complete quoted value. ``valid`` is false for text the declared type cannot
hold (an unquoted text field, odd-length or non-hex binary, a malformed number or date), so a loader
can refuse a whole table instead of loading NULLs in its place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.functions.encode import NULL_TOKEN
from ferry.spec import BINARY_TYPES, ColumnSpec

_INT = r"\A-?[0-9]+\z"
_DEC = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
_HEX = r"\A\\x([0-9a-fA-F]{2})*\z"


def decode_field(field: Column, spec: ColumnSpec, empty_binary_is_null: bool = False) -> tuple[Column, Column]:
    """The field's value and whether it is well formed. Some tools write a NULL binary value as an empty field."""
    is_null = field == F.lit(NULL_TOKEN)
    if empty_binary_is_null and (spec.dtype.lower() == "binary" or spec.base_type in BINARY_TYPES):
        is_null |= field == F.lit("")
    dtype = spec.dtype.lower()
    base = spec.base_type
    if spec.is_quoted_text:
        # Fields come from a splitter that only yields quote-free runs or complete quoted values
        # (inner quotes doubled), so a leading quote is enough to know the value is well quoted.
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        value = F.replace(inner, F.lit('""'), F.lit('"'))
        ok = field.startswith('"') & (F.length(field) >= 2)
    elif dtype == "string":
        value, ok = field, F.lit(True)
    elif dtype == "boolean":
        value = field == F.lit("1")
        ok = field.isin("0", "1")
    elif dtype == "binary" or base in BINARY_TYPES:
        value = F.unhex(F.substring(field, 3, 1 << 30))
        ok = field.rlike(_HEX)
    elif dtype == "date":
        value = field.try_cast("date")
        ok = field.rlike(_DATE) & value.isNotNull()
    elif dtype.startswith("timestamp"):
        value = field.try_cast(dtype)
        ok = field.rlike(_TS) & value.isNotNull()
    elif dtype.startswith("decimal"):
        value = field.try_cast(dtype)
        ok = field.rlike(_DEC) & value.isNotNull()
    elif dtype in ("tinyint", "smallint", "int", "integer", "bigint"):
        value = field.try_cast(dtype)
        ok = field.rlike(_INT) & value.isNotNull()
    else:
        value = field.try_cast(dtype)
        ok = value.isNotNull()
    value = F.when(is_null, F.lit(None)).otherwise(value).cast(spec.dtype)
    valid = is_null | F.coalesce(ok, F.lit(False))
    return value, valid
