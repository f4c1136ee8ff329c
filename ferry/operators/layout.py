"""Physical layouts that stand in for secondary indexes: sorted, range-partitioned projections.

Parquet has no indexes, but files written in key order cover disjoint key ranges, and their min/max
statistics let a range or prefix filter skip every file and row group outside the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_order(keys: Sequence[str]) -> list[Column]:
    """Sort columns for keys such as ``"lastname"`` or ``"startdate desc"``; NULLs come last either way."""
    return [F.desc_nulls_last(k.split()[0]) if k.endswith(" desc") else F.asc_nulls_last(k) for k in keys]


def sorted_projection(df: DataFrame, keys: Sequence[str], include: Sequence[str] | None = None,
                      where: Column | None = None, partitions: int | None = None) -> DataFrame:
    """The content of a covering or filtered index: ``keys`` (see ``key_order``), then the ``include``
    columns (None: all others), of the rows that pass ``where``, range-partitioned and sorted by key."""
    rows = df if where is None else df.where(where)
    names = [k.split()[0] for k in keys]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = key_order(keys)
    columns = dict.fromkeys([*names, *(df.columns if include is None else include)])
    return rows.select(*columns).repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_sorted_projection(df: DataFrame, keys: Sequence[str], target, table: str,
                            include: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Write ``sorted_projection`` as a table of ``target`` and return the stored rows."""
    return target.write(table, sorted_projection(df, keys, include, where))
