"""Exact row numbers without sending a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(rows: DataFrame, groups: Sequence[str], bucket: Column, order: Sequence[Column | str],
              name: str) -> DataFrame:
    """Add ``name``: each row's position, from 0, in its group by ``bucket`` and then ``order``.

    ``bucket`` must rise with the wanted order. Only rows of one bucket are sorted together; counts per bucket
    give the offsets, so a group of any size is spread over as many tasks as it has buckets.
    """
    rows = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*groups, "_bucket").agg(F.count("*").alias("_rows"))
    offsets = counts.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_bucket").alias("_of_bucket"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_bucket") == F.col("_of_bucket")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return rows.join(offsets, same).select(
        *[c for c in rows.columns if c != "_bucket"],
        (F.col("_offset") + F.row_number().over(inside) - 1).alias(name))
