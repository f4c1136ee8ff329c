"""Dense surrogate keys without a global window.

An unpartitioned ``row_number()`` sends every row to one task. Instead rows are range-partitioned
(when an order is asked for), each row takes its position inside its partition, and a tiny table of
per-partition counts (one row per partition) supplies the offsets. The keyed rows are stored once, so
every later use sees the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import materialize


def assign_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str | Column] | None = None,
                         start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: distinct keys ``start .. start + N - 1``, dense, in ``order_by`` order when given.

    Rows equal in every ``order_by`` column get consecutive keys in an arbitrary order. A tie-breaker
    column lets the range partitioner split a value held by very many rows across tasks.
    """
    cols = df.columns
    if order_by:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed = df.withColumn("_tie", F.monotonically_increasing_id())
        ordered = keyed.repartitionByRange(n, *order_by, "_tie").sortWithinPartitions(*order_by, "_tie")
    else:
        ordered = df
    tagged = materialize(ordered.select(*cols, F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().alias("_pos")))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: the window below runs over the partition list, not over the data.
    offsets = sizes.select("_part", "_first", (F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(start)).cast("bigint").alias(name), *cols)
    return materialize(keyed)
