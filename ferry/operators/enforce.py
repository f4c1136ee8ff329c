"""Splitting a table into the rows that a target with enforced rules would accept, and the others with their reasons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.session import new_run_dir
from ferry.spec import UniqueRule

#: What refused a row, in the order in which the checks run. 0 is an accepted row.
ACCEPTED, RULE, KEY, UNIQUE = range(4)


def mark_broken_rules(rows: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``_row``, an identifier, and ``_broken``, the names of the rules whose condition holds for the row.

    The identifiers are only fixed once the result is stored.
    """
    broken = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in rules])) if rules else F.array().cast("array<string>")
    return rows.select("*", F.monotonically_increasing_id().alias("_row"), broken.alias("_broken"))


def refuse_rows(marked: DataFrame, primary_key: Sequence[str], uniques: Sequence[UniqueRule]) -> DataFrame:
    """Stored, marked rows with ``_stage``, what refused them, and every broken rule of that stage in ``_broken``.

    A key keeps one of its rows. Of rows that break a unique rule none stays. Both look only at rows that the checks
    before left. Only keys and identifiers are shuffled until the verdicts are joined to the rows, by identifier, so
    a key that very many rows share burdens no task. Only refused rows have a verdict. Verdicts are stored, so that their
    true size is known: while they are few, the rows themselves are not shuffled at all.
    """
    left = marked.where(F.size("_broken") == 0)
    verdicts = []
    if primary_key:
        keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(primary_key)]
        rows = left.select("_row", *keys)
        names = rows.columns[1:]
        shared = rows.groupBy(*names).agg(F.min("_row").alias("_first"), F.count("*").alias("n")).where("n > 1").drop("n")
        shared = shared.toDF(*[f"{name}_shared" for name in names], "_first")
        same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"{name}_shared")) for name in names])
        later = _store(rows.join(shared, same).where("_row > _first").select("_row"), "key_verdicts")
        verdicts.append(later.select("_row", F.lit(KEY).alias("_late"), F.lit("primary_key").alias("rule")))
        left = left.join(later, "_row", "left_anti")
    for rule in uniques:
        rows = left if rule.where is None else left.where(rule.filter())
        rows = rows.select("_row", *rule.columns).dropna(subset=list(rule.columns))  # NULLs never collide
        groups = rows.groupBy(*rule.columns).agg(F.count("*").alias("n")).where("n > 1").drop("n")
        verdicts.append(rows.join(groups, list(rule.columns), "left_semi")
                        .select("_row", F.lit(UNIQUE).alias("_late"), F.lit(rule.name).alias("rule")))
    if not verdicts:
        return marked.withColumn("_stage", F.when(F.size("_broken") > 0, RULE).otherwise(ACCEPTED))
    late = _store(reduce(DataFrame.unionByName, verdicts).groupBy("_row").agg(
        F.min("_late").alias("_late"), F.array_sort(F.collect_set("rule")).alias("_rules")), "verdicts")
    return marked.join(late, "_row", "left").select(
        *[c for c in marked.columns if c != "_broken"], F.coalesce("_rules", "_broken").alias("_broken"),
        F.when(F.size("_broken") > 0, RULE).otherwise(F.coalesce("_late", F.lit(ACCEPTED))).alias("_stage"))


def _store(verdicts: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(verdicts.sparkSession, name)
    verdicts.write.parquet(path)
    return verdicts.sparkSession.read.schema(verdicts.schema).parquet(path)
