"""Binary payloads: classification by magic bytes, digests, key-by-key reconciliation, single-value
lookup. Digests are computed where the bytes live, before any shuffle, so reconciling two copies
moves 32-byte hashes instead of payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading bytes (hex) of the image formats recognised, checked in this order.
IMAGE_SIGNATURES = [
    ("gif", "47494638"),
    ("png", "89504E470D0A1A0A"),
    ("jpeg", "FFD8FF"),
    ("bmp", "424D"),
]


class MissingValueError(RuntimeError):
    """A lookup found no row, or the value in its first row is NULL."""


def blob_class(column: str) -> Column:
    """``null``, ``empty``, an image format by its leading bytes, or ``unknown``. A match does not
    prove the image decodes."""
    c = F.col(column)
    head = F.hex(F.substring(c, 1, 8))
    out = F.when(c.isNull(), F.lit("null")).when(F.octet_length(c) == 0, F.lit("empty"))
    for name, magic in IMAGE_SIGNATURES:
        out = out.when(head.startswith(magic), F.lit(name))
    return out.otherwise(F.lit("unknown"))


def audit_blobs(df: DataFrame, key: str, column: str) -> DataFrame:
    """``key, blob_class, byte_length`` per row; the column must be binary."""
    if dict(df.dtypes)[column] != "binary":
        raise TypeError(f"{column} is not a binary column")
    return df.select(key, blob_class(column).alias("blob_class"),
                     F.octet_length(column).cast("bigint").alias("byte_length"))


def blob_manifest(df: DataFrame, key: str, column: str) -> DataFrame:
    """``key, byte_length, sha256``: the size and SHA-256 digest (64 lower-case hex digits) of each
    payload; both NULL for a NULL payload."""
    return df.select(key, F.octet_length(column).cast("bigint").alias("byte_length"),
                     F.sha2(F.col(column), 256).alias("sha256"))


def reconcile_blobs(source: DataFrame, target: DataFrame, key: str, column: str) -> DataFrame:
    """``key, status`` for each key on either side: ``same`` (equal payloads, two NULLs equal),
    ``changed``, ``missing_in_target`` or ``missing_in_source``."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(key, F.sha2(F.col(column), 256).alias(f"{tag}_hash"),
                         F.octet_length(column).alias(f"{tag}_len"), F.lit(True).alias(f"{tag}_present"))

    joined = side(source, "s").join(side(target, "t"), key, "full_outer")
    status = (F.when(F.col("t_present").isNull(), "missing_in_target")
              .when(F.col("s_present").isNull(), "missing_in_source")
              .when(F.col("s_hash").eqNullSafe(F.col("t_hash")) & F.col("s_len").eqNullSafe(F.col("t_len")), "same")
              .otherwise("changed"))
    return joined.select(key, status.alias("status"))


def lookup_first(df: DataFrame, predicate: Column | None, columns: Sequence[str],
                 order_by: Sequence[Column]) -> DataFrame:
    """The first row matching ``predicate`` in ``order_by`` order, projected to ``columns``.

    Planned as a distributed top-1. No matching row, or a NULL in the last requested column of the
    first row, raises ``MissingValueError``.
    """
    rows = df if predicate is None else df.where(predicate)
    first = rows.orderBy(*order_by).limit(1).select(*columns)
    probe = first.select(F.col(columns[-1]).isNull().alias("is_null")).collect()
    if not probe:
        raise MissingValueError("the query returned no row")
    if probe[0]["is_null"]:
        raise MissingValueError("the first row holds NULL")
    return first
