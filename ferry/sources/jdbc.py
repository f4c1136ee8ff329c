"""Relational sources and targets over JDBC: parallel table scans, user queries, pushed-down counts.

A table is read in ``num_partitions`` ranges of a numeric, date or timestamp column, each range by its
own task and connection. When no bounds are given, the minimum and maximum are asked of the database
first (one small query), so the ranges cover the real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _options(url: str, properties: dict | None, fetchsize: int) -> dict[str, str]:
    opts = {"url": url, "fetchsize": str(fetchsize)}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    return opts


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote a plain column name the way Spark's JDBC reader refers to it; expressions pass unchanged."""
    return f"{quote}{name}{quote}" if name.replace("_", "").isalnum() else name


def _bounds(spark: SparkSession, url: str, source: str, column: str, properties: dict | None):
    col = quote_identifier(column)
    row = (spark.read.format("jdbc").options(**_options(url, properties, 10))
           .option("query", f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {source}").load().first())
    return row[0], row[1]


def _read(spark: SparkSession, url: str, dbtable: str, properties: dict | None, partition_column: str | None,
          num_partitions: int, lower, upper, fetchsize: int) -> DataFrame:
    reader = spark.read.format("jdbc").options(**_options(url, properties, fetchsize)).option("dbtable", dbtable)
    if partition_column:
        if lower is None or upper is None:
            lo, hi = _bounds(spark, url, dbtable, partition_column, properties)
            lower = lo if lower is None else lower
            upper = hi if upper is None else upper
        if lower is None:
            return reader.load()
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()


def scan_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, num_partitions: int = 8, lower=None, upper=None,
               fetchsize: int = 10_000) -> DataFrame:
    """All rows of a table, columns in the table's order, read in parallel ranges of ``partition_column``.

    Rows outside the bounds are still read (by the first and last range), so bounds only shape the
    split, never the result.
    """
    return _read(spark, url, table, properties, partition_column, num_partitions, lower, upper, fetchsize)


def scan_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
               partition_column: str | None = None, num_partitions: int = 8, lower=None, upper=None,
               fetchsize: int = 10_000) -> DataFrame:
    """Every row of a user's query, read as a derived table so it can be split like a table."""
    return _read(spark, url, f"({sql}) q", properties, partition_column, num_partitions, lower, upper, fetchsize)


def count_rows(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> int:
    """Exact row count computed by the database; no rows travel."""
    row = (spark.read.format("jdbc").options(**_options(url, properties, 10))
           .option("query", f"SELECT COUNT(*) AS n FROM {table}").load().first())
    return int(row[0])


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
                batchsize: int = 10_000, num_partitions: int | None = None) -> None:
    """Write rows to a database table with batched inserts, one connection per task (at most
    ``num_partitions`` at a time)."""
    writer = df.write.format("jdbc").options(**_options(url, properties, 10)).option("dbtable", table) \
        .option("batchsize", str(batchsize)).mode(mode)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()
