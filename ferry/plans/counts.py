"""Row-count jobs over the twelve source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import counts
from ferry.plans.catalog import TABLE_NAMES, read_sources


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count of every table, largest first: the migration's first check."""
    return counts.table_row_counts(read_sources(spark, root))


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Table totals from per-file row counts, empty tables kept as zero."""
    return counts.partition_row_counts(read_sources(spark, root))


def estimate_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fast row count of every table, to size a migration before it runs.

    On Parquet, Spark counts from the row groups' metadata and reads no column, so the estimate is exact.
    """
    return counts.table_row_counts(read_sources(spark, root)).select(
        "table_name", F.col("row_count").cast("double").alias("estimated_rows"))


# Exact counts, largest first.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in (
        "techdoc", "productdocument", "employee", "product", "billofmaterials", "person", "address",
        "businessentityaddress", "emailaddress", "personphone", "salescustomer", "refcode")
) + " ORDER BY row_count DESC, table_name"


def reconcile_table_counts(source: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Row counts of two sets of tables compared name by name (ignoring case), every difference
    flagged."""
    return counts.reconcile_row_counts(counts.table_row_counts(source), counts.table_row_counts(target))


# The estimates equal the exact counts for Parquet.
ESTIMATE_TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS DOUBLE) AS estimated_rows FROM {t}" for t in (
        "techdoc", "productdocument", "employee", "product", "billofmaterials", "person", "address",
        "businessentityaddress", "emailaddress", "personphone", "salescustomer", "refcode"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: NULL count, approximate distinct count and longest text, to check
    declared types and keys before a migration. One pass per table."""
    from functools import reduce

    parts = [counts.column_profile(df).select(F.lit(name).alias("table_name"), "*")
             for name, df in read_sources(spark, root).items()]
    return reduce(DataFrame.unionByName, parts)
