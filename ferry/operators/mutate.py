"""Table changes expressed as transformations: conditional updates, column swaps, matched merges,
upserts and soft deletes. Parquet tables cannot be updated in place, so each returns the new rows,
which a sink writes as a new table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateMatchError(RuntimeError):
    """A merge found two source rows for one key."""


def update_where(df: DataFrame, predicate: Column | None, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` holds (everywhere when it is None); other rows keep their values."""
    changes = {}
    for name, value in assignments.items():
        target_type = dict(df.dtypes).get(name)
        new = value.cast(target_type) if target_type else value
        changes[name] = new if predicate is None else F.when(predicate, new).otherwise(F.col(name))
    return df.withColumns(changes)


def swap_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Drop ``old`` and give its name, and its position, to ``new``."""
    cols = [F.col(new).alias(old) if c == old else F.col(c) for c in df.columns if c != new]
    return df.select(*cols)


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateMatchError(f"{what} holds key {tuple(dup[0])[:-1]} more than once")


def merge_update(target: DataFrame, source: DataFrame, on: Sequence[str], assignments: Mapping[str, str],
                 check_duplicates: bool = True) -> DataFrame:
    """``MERGE ... WHEN MATCHED THEN UPDATE``: matched target rows take values from ``source``
    (``assignments`` maps target column to source column); unmatched rows stay. Two source rows for
    one key fail."""
    if check_duplicates:
        assert_unique_keys(source, on)
    src = source.select(*on, *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, list(on), "left")
    out = [F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).cast(t).alias(c)
           if c in assignments else F.col(c) for c, t in target.dtypes]
    return joined.select(*out)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], check_duplicates: bool = True) -> DataFrame:
    """Matched keys take the change row, new keys are inserted, other target rows stay."""
    if check_duplicates:
        assert_unique_keys(changes, keys, "changes")
    changes = changes.select(*target.columns)
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes)


def soft_delete(df: DataFrame, predicate: Column, flag: str = "currentflag") -> DataFrame:
    """Carry out requested deletions by marking rows as not current; no row is removed."""
    return update_where(df, predicate, {flag: F.lit(False)})
