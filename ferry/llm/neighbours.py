"""Rows beside their neighbours in a global order, with one shuffle of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys looked at per range to choose where ranges begin. This only balances the work.
KEYS_PER_RANGE = 20


def deal_in_order(rows: DataFrame, key: str, wrap: bool = False) -> DataFrame:
    """``rows`` in ranges of ``key``, one or more whole ranges to a partition, each sorted by all columns after ``key``.

    Adds ``_range`` and ``_role``: 0 for a range's own rows. A range also gets a copy of the row before its first
    (role -1) and of the row after its last (role 1), so that every row meets both neighbours. With ``wrap`` the first
    row of all follows the last. Equal keys share a range. ``key`` must have no NULL.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(key)
    sample = sorted(r[0] for r in keys.orderBy(F.xxhash64(key)).limit(KEYS_PER_RANGE * parts).collect())
    cuts = sorted(set(sample[KEYS_PER_RANGE::KEYS_PER_RANGE]))
    number = _count_up_to(F.col(key), cuts, rows.schema[key].dataType.simpleString())
    # One row per range, with its first and last key.
    ends = sorted(tuple(r) for r in keys.groupBy(number.alias("n")).agg(F.min(key), F.max(key)).collect())
    copies = [F.struct(F.col("_own").alias("to"), F.lit(0).alias("role"))]
    if ends:
        last = len(ends) - 1
        before = {n: ends[i - 1][0] for i, (n, _, _) in enumerate(ends) if i or wrap}
        after = {n: ends[i + 1][0] for i, (n, _, _) in enumerate(ends) if i < last}
        for role, neighbour, at in ((1, before, 1), (-1, after, 2)):
            if neighbour:
                edge = F.create_map(*[F.lit(x) for n, *_ in ends for x in (n, dict((e[0], e[at]) for e in ends)[n])])
                to = F.create_map(*[F.lit(x) for pair in neighbour.items() for x in pair])
                copies.append(F.when((F.col(key) == F.element_at(edge, F.col("_own"))) & F.element_at(to, F.col("_own")).isNotNull(),
                                     F.struct(F.element_at(to, F.col("_own")).alias("to"), F.lit(role).alias("role"))))
    dealt = rows.withColumn("_own", number).withColumn("_copy", F.explode(F.array_compact(F.array(*copies)))).select(
        *rows.columns, F.col("_copy.to").alias("_range"), F.col("_copy.role").alias("_role"))
    return dealt.repartitionById(parts, F.col("_range") % parts).sortWithinPartitions("_range", "_role", key, *[
        c for c in rows.columns if c != key])


def _count_up_to(key: Column, cuts: list, kind: str) -> Column:
    """How many of the sorted ``cuts`` are at most ``key``, by binary search."""
    if not cuts:
        return F.lit(0)
    table = F.array(*[F.lit(c) for c in cuts]).cast(f"array<{kind}>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.get(table, low + step - 1) <= key, low + step).otherwise(low))
