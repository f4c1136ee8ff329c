"""Row counts and content comparisons for migration checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for every table, largest first, then by name.

    All counts run as one job; on Parquet a count reads row-group metadata, not column data.
    """
    parts = [df.select(F.lit(name).alias("table_name")).groupBy("table_name")
             .agg(F.count("*").cast("bigint").alias("row_count")) for name, df in tables.items()]
    names = _names(next(iter(tables.values())).sparkSession, tables)
    counts = names.join(reduce(DataFrame.unionByName, parts), "table_name", "left")
    return (counts.select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy(F.desc("row_count"), F.asc("table_name")))


def _names(spark: SparkSession, tables) -> DataFrame:
    return spark.createDataFrame([(n,) for n in tables], "table_name string")


def partition_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, files, row_count`` from per-file row counts of the stored data.

    Each table is grouped by its source file, the per-file counts are summed per table, and tables
    whose files hold no rows come out as zero.
    """
    per_file = [
        df.select(F.lit(name).alias("table_name"), F.col("_metadata.file_path").alias("file"))
        .groupBy("table_name", "file").agg(F.count("*").alias("rows"))
        for name, df in tables.items()
    ]
    totals = reduce(DataFrame.unionByName, per_file).groupBy("table_name").agg(
        F.count("*").cast("bigint").alias("files"), F.sum("rows").cast("bigint").alias("row_count"))
    names = _names(next(iter(tables.values())).sparkSession, tables)
    return names.join(totals, "table_name", "left").select(
        "table_name", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def reconcile_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare ``table_name, row_count`` lists of two systems; names match ignoring case.

    One row per name on either side: ``table_name`` (lower case), both counts (NULL where absent),
    ``difference`` = target - source, and ``status``: match, mismatch, missing_in_target or
    missing_in_source.
    """
    s = source.select(F.lower("table_name").alias("table_name"), F.col("row_count").alias("source_rows"))
    t = target.select(F.lower("table_name").alias("table_name"), F.col("row_count").alias("target_rows"))
    joined = s.join(t, "table_name", "full_outer")
    status = (F.when(F.col("target_rows").isNull(), "missing_in_target")
              .when(F.col("source_rows").isNull(), "missing_in_source")
              .when(F.col("source_rows") == F.col("target_rows"), "match")
              .otherwise("mismatch"))
    return joined.select("table_name", F.col("source_rows").cast("bigint"), F.col("target_rows").cast("bigint"),
                         (F.col("target_rows") - F.col("source_rows")).cast("bigint").alias("difference"),
                         status.alias("status"))


def row_digest(df: DataFrame) -> tuple[Column, Column]:
    """Two 64-bit hashes that tell whole rows apart.

    A hash skips NULLs, so each column goes in with a flag; else a value could move to an empty neighbour unseen.
    """
    values = [x for c in df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)


def count_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``added_rows`` that ``source`` holds beyond ``target``, ``removed_rows`` the other way round, and
    ``source_rows``.

    Whole rows are compared, NULLs being equal, and repeated rows count each time. Only digests are shuffled, after
    a count per task.
    """
    sides = []
    for df, sign in ((source, 1), (target.select(*source.columns), -1)):
        h1, h2 = row_digest(df)
        sides.append(df.select(h1.alias("h1"), h2.alias("h2"), F.lit(sign).alias("side")))
    rows = sides[0].unionByName(sides[1]).groupBy("h1", "h2").agg(
        F.sum("side").alias("beyond"), F.count_if(F.col("side") == 1).alias("n"))
    zero = F.lit(0).cast("bigint")
    return rows.agg(F.coalesce(F.sum(F.greatest("beyond", zero)), zero).alias("added_rows"),
                    F.coalesce(F.sum(F.greatest(-F.col("beyond"), zero)), zero).alias("removed_rows"),
                    F.coalesce(F.sum("n"), zero).alias("source_rows"))


#: Buckets of keys whose digests are compared before any row is.
BUCKETS = 1 << 16


def locate_changes(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``row_key``, ``column_name`` and ``status`` for every value that differs between two versions of a table.

    Rows are matched by ``key``. A row on one side only gives ``missing_in_target`` or ``missing_in_source`` with an
    empty ``column_name``, one on both sides ``changed`` for each column with another value. NULLs are equal, text and
    bytes compare exactly and numbers by value. Rows that share a key are matched in the order of their digests.

    Both sides first add up the digests of their rows in buckets of keys. Only rows of buckets that differ are shuffled
    and compared, so equal tables shuffle nothing but digests.
    """
    columns = source.columns
    sides = [df.select(*columns, F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("_bucket"), row_digest(df.select(*columns))[0].alias("_digest"))
             for df in (source, target)]
    sums = [side.groupBy(F.col("_bucket").alias("_in")).agg(F.count("*").alias("n"), F.sum(F.col("_digest").cast("decimal(20,0)")).alias("sum"))
            for side in sides]
    # At most one row for each bucket, so this is small whatever the tables' size.
    differing = sums[0].unionByName(sums[1]).groupBy("_in", "n", "sum").agg(F.count("*").alias("sides")).where(
        "sides = 1").select("_in").distinct()
    in_order = Window.partitionBy(key).orderBy("_digest")
    left, right = (side.join(F.broadcast(differing), F.col("_bucket") == F.col("_in"), "left_semi").select(
        F.struct(*columns).alias(name), F.col(key).alias(f"{name}_key"), F.row_number().over(in_order).alias(f"{name}_turn"))
        for side, name in zip(sides, ("old", "new")))
    met = left.join(right, F.col("old_key").eqNullSafe(F.col("new_key")) & (F.col("old_turn") == F.col("new_turn")), "full_outer")

    def found(column: str, status: str) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(status).alias("status"))
    changed = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), found(c, "changed")) for c in columns]))
    differences = (F.when(F.col("new_turn").isNull(), F.array(found("", "missing_in_target")))
                   .when(F.col("old_turn").isNull(), F.array(found("", "missing_in_source"))).otherwise(changed))
    return met.select(F.coalesce("old_key", "new_key").cast("string").alias("row_key"), F.inline(differences))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and two sums of 64-bit row hashes over all columns.

    The sums do not depend on row order or partitioning and count repeated rows each time, so two
    tables with equal fingerprints hold the same multiset of rows except with negligible probability.
    Sums are taken as decimals, which cannot overflow.
    """
    h1, h2 = (F.coalesce(F.sum(h.cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)") for h in row_digest(df))
    return df.agg(F.count("*").cast("bigint").alias("rows"), h1.alias("h1"), h2.alias("h2"))


def reconcile_contents(source: Mapping[str, DataFrame], target: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, source_rows, target_rows, status`` per table on either side (names compared in
    lower case): ``match`` when counts and fingerprints agree, ``changed`` otherwise, or
    ``missing_in_target`` / ``missing_in_source``."""
    spark = next(iter([*source.values(), *target.values()])).sparkSession

    def prints(tables: Mapping[str, DataFrame], tag: str) -> DataFrame:
        parts = [table_fingerprint(df).select(F.lit(name.lower()).alias("table_name"), "*")
                 for name, df in tables.items()]
        if not parts:
            parts = [spark.createDataFrame([], "table_name string, rows bigint, h1 decimal(38,0), h2 decimal(38,0)")]
        return reduce(DataFrame.unionByName, parts).select(
            "table_name", *[F.col(c).alias(f"{tag}_{c}") for c in ("rows", "h1", "h2")])

    joined = prints(source, "s").join(prints(target, "t"), "table_name", "full_outer")
    same = ((F.col("s_rows") == F.col("t_rows")) & (F.col("s_h1") == F.col("t_h1")) & (F.col("s_h2") == F.col("t_h2")))
    status = (F.when(F.col("t_rows").isNull(), "missing_in_target")
              .when(F.col("s_rows").isNull(), "missing_in_source")
              .when(same, "match").otherwise("changed"))
    return joined.select("table_name", F.col("s_rows").alias("source_rows"), F.col("t_rows").alias("target_rows"),
                         status.alias("status"))


def column_profile(df: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """``column_name, null_rows, approx_distinct, max_length`` for every column, in one pass.

    Distinct counts are HyperLogLog estimates (``relative_error`` is the target standard error), so
    the pass needs no shuffle of values; ``max_length`` is the longest text without trailing spaces
    (NULL for non-text columns).
    """
    aggs, entries = [], []
    for i, (name, dtype) in enumerate(df.dtypes):
        c = F.col(f"`{name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.approx_count_distinct(c, relative_error).alias(f"d{i}"),
                 (F.max(F.length(F.rtrim(c))) if dtype == "string" else F.lit(None).cast("int")).alias(f"l{i}")]
        entries.append(F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_rows"),
                                F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
                                F.col(f"l{i}").cast("int").alias("max_length")))
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
