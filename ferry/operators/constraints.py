"""Constraint audits. Parquet cannot enforce keys or CHECK rules, so each rule becomes a job that finds
or counts the rows breaking it before a target is written.

Row rules of one table are evaluated together in one aggregate (``rule_counts``), so a table is
scanned once however many rules it has. Key rules group by the key with map-side partial counts, so
a hot key costs one partial row per task rather than a shuffle of all its rows. ``count_violations``
does both for many tables at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.operators.counts import row_digest


def violates(rule: Column) -> Column:
    """True only where a CHECK rule is false; a NULL result passes, as in SQL."""
    return rule.eqNullSafe(F.lit(False))


def rule_counts(df: DataFrame, rules: Sequence[tuple[tuple[str, ...], Column]],
                labels: Sequence[str] = ("rule_name",), count_name: str = "violations") -> DataFrame:
    """Count the rows where each violation condition is true, all conditions in one pass.

    ``rules`` pairs label values with a boolean Column that is true for a breaking row. Returns one
    row per rule, zero counts included.
    """
    if not rules:
        raise ValueError("no rules to count")
    counts = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    entries = [
        F.struct(*[F.lit(v).alias(n) for n, v in zip(labels, values)],
                 F.col(f"_r{i}").cast("bigint").alias(count_name))
        for i, (values, _) in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


@dataclass(frozen=True)
class KeyRule:
    """Rows that pass ``where`` and have no NULL in ``columns`` must not share their values.

    A broken rule counts every row that shares its values with another, or with ``keep_first`` all but one of them.
    """

    labels: tuple[str, ...]
    columns: tuple[str, ...]
    where: Column | None = None
    keep_first: bool = False


#: Row rules whose results fit one number.
RULES_PER_MASK = 62


def count_violations(tables: Mapping[str, tuple[DataFrame, Sequence[tuple[tuple[str, ...], Column]], Sequence[KeyRule]]],
                     labels: Sequence[str]) -> DataFrame:
    """``table_name``, ``labels`` and ``violations`` for the row rules and key rules of many tables, zero counts included.

    Every table is read once. A row becomes one small row for each key, holding a digest of the key, and one for the set
    of row rules that it breaks, if any. All of them are counted by a single grouping, with partial counts in each task.
    Rules with the same labels are added up.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    stacked, names = [], []
    for table, (rows, row_rules, key_rules) in tables.items():
        entries = []
        for at in range(0, len(row_rules), RULES_PER_MASK):
            some = row_rules[at:at + RULES_PER_MASK]
            broken = sum((F.when(condition, 1 << bit).otherwise(0) for bit, (_, condition) in enumerate(some)), F.lit(0)).cast("long")
            names += [(table, len(entries), bit, False, *values) for bit, (values, _) in enumerate(some)]
            entries.append((broken != 0, broken, F.lit(0).cast("long")))
        for rule in key_rules:
            complete = reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in rule.columns])
            names.append((table, len(entries), None, rule.keep_first, *rule.labels))
            entries.append((complete if rule.where is None else complete & rule.where, *row_digest(rows.select(*rule.columns))))
        each = F.array(*[F.when(counts, F.struct(F.lit(i).alias("entry"), one.alias("one"), two.alias("two")))
                         for i, (counts, one, two) in enumerate(entries)])
        stacked.append(rows.select(F.lit(table).alias("table_name"), F.inline(each)).where(F.col("entry").isNotNull()))
    groups = reduce(DataFrame.unionByName, stacked).groupBy("table_name", "entry", "one", "two").agg(F.count("*").alias("n"))
    rules = spark.createDataFrame(names, ", ".join(["table_name string", "entry int", "bit int", "keep_first boolean",
                                                    *[f"{name} string" for name in labels]]))
    # Sets of broken rules stay apart, as few as they are; digests of keys are added up before the rules get their names.
    masks = rules.where("bit IS NOT NULL").select("table_name", "entry").distinct().withColumn("is_mask", F.lit(True))
    sums = groups.join(F.broadcast(masks), ["table_name", "entry"], "left").groupBy(
        "table_name", "entry", F.when(F.col("is_mask"), F.col("one")).alias("mask")).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("beyond_first"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("sharing"))
    met = rules.join(sums, ["table_name", "entry"], "left")
    violations = F.when(F.col("bit").isNotNull(), F.when(F.expr("(mask & shiftleft(1L, bit)) <> 0"), F.col("rows"))).when(
        F.col("keep_first"), F.col("beyond_first")).otherwise(F.col("sharing"))
    return met.groupBy("table_name", *labels).agg(F.coalesce(F.sum(violations), F.lit(0)).cast("bigint").alias("violations"))


def null_rules(columns: Sequence[str]) -> list[tuple[tuple[str, ...], Column]]:
    return [((c,), F.col(c).isNull()) for c in columns]


def too_long(column: str, length: int) -> Column:
    """Text longer than ``length`` code points once trailing spaces are removed. NULL fits."""
    return F.length(F.rtrim(F.col(column))) > length


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, null_rows`` for each required column."""
    return rule_counts(df, null_rules(columns), ("column_name",), "null_rows")


def check_type_fit(df: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """``column_name, declared_length, violations``: values the declared length would reject."""
    counts = rule_counts(df, [((c,), too_long(c, n)) for c, n in lengths.items()], ("column_name",))
    sizes = F.create_map(*[x for c, n in lengths.items() for x in (F.lit(c), F.lit(n))])
    return counts.select("column_name", sizes[F.col("column_name")].cast("int").alias("declared_length"),
                         "violations")


def fits_type(value: Column, target_type: str) -> Column:
    """Whether a value can be stored as ``target_type``: an integer, decimal or date type, or ``uuid``.

    The value's text counts without outer spaces. Digits are 0-9; further decimals are rounded, not refused.
    """
    text = F.btrim(value.cast("string"))
    if target_type == "uuid":
        return text.rlike(r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z")
    pattern = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z" if target_type == "date" else
               r"^[+-]?[0-9]+(\.[0-9]+)?\z" if target_type.startswith("decimal") else r"^[+-]?[0-9]+\z")
    return text.rlike(pattern) & text.try_cast(target_type).isNotNull()


def check_cast_fit(df: DataFrame, target_types: dict[str, str]) -> DataFrame:
    """``column_name, target_type, violations``: values that the target type cannot hold (see ``fits_type``).
    NULL fits every type."""
    rules = [((c, t), F.col(c).isNotNull() & ~fits_type(F.col(c), t)) for c, t in target_types.items()]
    return rule_counts(df, rules, ("column_name", "target_type"))


def check_predicates(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """``rule_name, violations`` for named CHECK rules; only a false result breaks a rule."""
    return rule_counts(df, [((name,), violates(rule)) for name, rule in rules])


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``duplicate_keys`` (non-NULL key values held by two or more rows), ``excess_rows``
    (rows beyond the first for those values) and ``null_key_rows`` (rows with any key column NULL)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    groups = df.groupBy(*keys).agg(F.count("*").alias("n")).withColumn("_null", any_null)
    return groups.agg(
        F.count_if(~F.col("_null") & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("n") > 1), F.col("n") - 1)), F.lit(0))
        .cast("bigint").alias("excess_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    )


def check_unique(df: DataFrame, columns: Sequence[str], where: Column | None = None,
                 nulls_distinct: bool = True) -> DataFrame:
    """One row: ``duplicate_groups`` and ``rows_in_groups`` among rows passing ``where``.

    With ``nulls_distinct`` (the target's behaviour) a row with a NULL in the key never collides.
    """
    rows = df if where is None else df.where(where)
    if nulls_distinct:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    groups = rows.groupBy(*columns).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return groups.agg(
        F.count("*").cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_in_groups"),
    )


def anchored(pattern: str) -> str:
    """A regular expression that must match the whole value; ``\\z`` also rejects a trailing newline."""
    return rf"\A(?:{pattern})\z"


def pattern_violation(column: str, pattern: str) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).rlike(anchored(pattern))


def check_pattern(df: DataFrame, key: str, columns: Sequence[str], pattern: str) -> DataFrame:
    """``key, column_name, value`` for each row and column whose value is not a whole match of ``pattern``."""
    per_column = [
        df.where(pattern_violation(c, pattern)).select(key, F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in columns
    ]
    return reduce(DataFrame.unionByName, per_column)


def date_rule(column: str, low, high) -> Column:
    """The date lies within [low, high]; a NULL date passes."""
    return F.col(column).between(F.lit(low), F.lit(high))


def check_relative_dates(df: DataFrame, key: str, rules: Sequence[tuple[str, str, object, object]]) -> DataFrame:
    """``key, rule_name, value`` for each row and broken date rule ``(name, column, low, high)``."""
    per_rule = [
        df.where(violates(date_rule(column, low, high)))
        .select(key, F.lit(name).alias("rule_name"), F.col(column).alias("value"))
        for name, column, low, high in rules
    ]
    return reduce(DataFrame.unionByName, per_rule)


def count_orphans_by_parent(children: Sequence[tuple[str, DataFrame, str, str | None]], parent_keys: DataFrame,
                           key: str, group: str | None = None) -> DataFrame:
    """``relation, orphan_rows`` for several relations that share one parent table.

    ``children`` holds ``(relation, child, column, group_value)``. The children's references are
    stacked and reduced to one row per distinct reference with its row count, and one anti join against
    the parent's keys (on ``key``, and on ``group`` when the parent holds several key sets, such as the
    code sets of a code table) finds the orphans of all of them. The parent is read and shuffled once,
    however many relations point at it, and a reference held by very many rows crosses the join once.
    """
    return (orphan_references_by_parent(children, parent_keys, key, group)
            .groupBy("relation").agg(F.sum("rows").cast("bigint").alias("orphan_rows")))


def orphan_references_by_parent(children: Sequence[tuple[str, DataFrame, str, str | None]], parent_keys: DataFrame,
                                key: str, group: str | None = None) -> DataFrame:
    """``relation, reference, rows``: each distinct reference that finds no parent, with the number of
    child rows holding it (see ``count_orphans_by_parent``)."""
    parts = [child.where(F.col(column).isNotNull()).select(
        F.lit(relation).alias("relation"), F.lit(group_value).cast("string").alias("_group"), F.col(column).alias("_ref"))
        for relation, child, column, group_value in children]
    # One grouping for all children of the parent; partial counts on the map side absorb hot references.
    stacked = (reduce(DataFrame.unionByName, parts).groupBy("relation", "_group", "_ref")
               .agg(F.count("*").alias("n")))
    keys = parent_keys.select(F.col(group).alias("_group") if group else F.lit(None).cast("string").alias("_group"),
                              F.col(key).alias("_ref"))
    on = ["_group", "_ref"] if group else ["_ref"]
    if not group:
        stacked = stacked.drop("_group")
        keys = keys.drop("_group")
    # Not an anti join, which Spark would move below the grouping and repeat for every child.
    orphans = stacked.join(keys.withColumn("_held", F.lit(True)), on, "left").where(F.col("_held").isNull())
    return orphans.select("relation", F.col("_ref").cast("string").alias("reference"),
                          F.col("n").cast("bigint").alias("rows"))


def guard_deletes(current: DataFrame, proposed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``current`` that ``proposed`` lacks: the rows a write of ``proposed`` would delete."""
    return current.select(*keys).join(proposed.select(*keys), list(keys), "left_anti")
