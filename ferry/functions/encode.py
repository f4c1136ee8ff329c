"""Encoding of typed values as interchange text, one expression per column type.

Format: fields joined by ``~``; NULL of any type is bare ``null``; text and XML are wrapped in ``"``
with inner quotes doubled (so ``""`` is the empty string and ``"null"`` the text null); GUIDs and tree
paths are bare text; timestamps ``yyyy-MM-dd HH:mm:ss.SSS``; dates ``yyyy-MM-dd``; booleans ``1``/``0``;
numbers in plain notation with all declared scale digits; binary ``\\x`` and lower-case hex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.spec import BINARY_TYPES, ColumnSpec, TableSpec

FIELD_SEPARATOR = "~"
NULL_TOKEN = "null"
DATE_FORMAT = "yyyy-MM-dd"


def quote_text(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def encode_value(spec: ColumnSpec) -> Column:
    """The interchange text of one column; never NULL, so fields cannot shift when joined."""
    c = F.col(spec.name)
    base = spec.base_type
    dtype = spec.dtype.lower()
    if spec.is_quoted_text:
        text = quote_text(c)
    elif dtype == "string":
        text = c
    elif dtype.startswith("timestamp"):
        # Cast, not formatted: formatting would read a zoneless time in the session's zone.
        whole = c.cast("string")
        fraction = F.rpad(F.substring(whole, 21, 6), 6, "0")
        text = F.concat(F.substring(whole, 1, 19), F.lit("."), F.left(fraction, F.lit(6 if base == "datetime2" else 3)))
    elif dtype == "date":
        text = F.date_format(c, DATE_FORMAT)
    elif dtype == "boolean":
        text = F.when(c, F.lit("1")).otherwise(F.lit("0"))
    elif dtype == "binary" or base in BINARY_TYPES:
        text = F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit(NULL_TOKEN)).otherwise(text)


def encode_record(spec: TableSpec) -> Column:
    """The whole row as one interchange record, without its line terminator."""
    return F.concat_ws(FIELD_SEPARATOR, *[encode_value(c) for c in spec.columns])


def _encode_class(df, spec: TableSpec, wanted) -> "DataFrame":
    cols = []
    for c in df.columns:
        cs = spec.column(c)
        cols.append(encode_value(cs).alias(c) if wanted(cs) else F.col(c))
    return df.select(*cols)


def encode_text_columns(df, spec: TableSpec):
    """Quote every text and XML column (NULL becomes bare ``null``); other columns are unchanged."""
    return _encode_class(df, spec, lambda c: c.is_quoted_text)


def encode_timestamp_columns(df, spec: TableSpec):
    """Write every timestamp column as ``yyyy-MM-dd HH:mm:ss.SSS`` text or ``null``."""
    return _encode_class(df, spec, lambda c: c.dtype.lower().startswith("timestamp"))


def encode_binary_columns(df, spec: TableSpec):
    """Write every binary and geography column as ``\\x`` plus lower-case hex, or ``null``."""
    return _encode_class(df, spec, lambda c: c.dtype.lower() == "binary" or c.base_type in BINARY_TYPES)


def encode_scalar_columns(df, spec: TableSpec):
    """Write numbers, booleans, dates, GUIDs and tree paths as bare text, or ``null``."""
    return _encode_class(df, spec, lambda c: not c.is_quoted_text and c.dtype.lower() != "binary"
                         and not c.dtype.lower().startswith("timestamp"))
