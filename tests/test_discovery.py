"""Finding tables and moving them between databases, on small tables made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from ferry.operators.conform import apply_defaults
from ferry.plans.migration import migrate_between_databases, migrate_found_tables
from ferry.session import new_run_dir
from ferry.sources.discovery import catalog_tables, source_query, table_specs
from ferry.sources.target import TargetDatabase
from ferry.spec import ColumnSpec, TableSpec


@pytest.fixture
def database(spark):
    name = f"src_{uuid.uuid4().hex[:8]}"
    for schema in ("sales", "dbo"):
        spark.sql(f"CREATE DATABASE {name}__{schema} LOCATION '{new_run_dir(spark, schema)}'")
    spark.sql(f"CREATE TABLE {name}__sales.item (id int, `Group` string, guid string COMMENT 'uniqueidentifier', price decimal(19,4) COMMENT 'money') USING parquet")
    spark.sql(f"INSERT INTO {name}__sales.item VALUES (1, 'a', 'AB-C', 1.2350), (1, 'a', 'AB-C', 1.2350), (2, NULL, NULL, -0.2150)")
    spark.sql(f"CREATE VIEW {name}__dbo.item AS SELECT 1 AS one")
    spark.sql(f"CREATE TABLE {name}__dbo.sysdiagrams (id int) USING parquet")
    return name


def moved(spark, database):
    target = f"dst_{uuid.uuid4().hex[:8]}"
    report = migrate_between_databases(
        catalog_tables(spark, database), lambda schema: TargetDatabase(spark, f"{target}__{schema}", new_run_dir(spark, schema)),
        TargetDatabase.fresh(spark, target))
    return target, sorted(tuple(r) for r in report.collect())


def test_base_tables_are_found_and_conformed(spark, database):
    target, report = moved(spark, database)
    assert report == [("sales", "item", 3, 3, "ok", None)]
    rows = spark.table(f"{target}__sales.item")
    assert rows.columns == ["id", "grouping", "guid", "price"]
    assert sorted((r.id, r.guid, str(r.price)) for r in rows.collect()) == [(1, "ab-c", "1.24"), (1, "ab-c", "1.24"), (2, None, "-0.22")]


def test_a_new_table_moves_and_a_failing_one_keeps_its_reason(spark, database):
    spark.sql(f"CREATE TABLE {database}__dbo.later (x double) USING parquet")
    spark.sql(f"CREATE TABLE {database}__dbo.odd (x interval day) USING parquet")
    _, report = moved(spark, database)
    assert [r[:5] for r in report] == [("dbo", "later", 0, 0, "ok"), ("dbo", "odd", None, None, "failed"), ("sales", "item", 3, 3, "ok")]
    assert "has no target type" in report[1][5]


def test_found_tables_move_through_files(spark, database):
    target = TargetDatabase.fresh(spark, "through_files")
    assert [tuple(r) for r in migrate_found_tables(spark, catalog_tables(spark, database), target).collect()] == [("item", 3, 3, "ok")]
    source = spark.table(f"{database}__sales.item")
    assert source.exceptAll(target.read("item")).count() == 0


def test_types_come_from_the_information_schema():
    rows = [("dbo", "t", 2, "node", "hierarchyid", 892, None, None, "YES"), ("dbo", "t", 1, "id", "int", None, 10, 0, "NO"),
            ("dbo", "t", 3, "place", "geography", -1, None, None, "YES"), ("dbo", "t", 4, "name", "nvarchar", 50, None, None, "YES"),
            ("dbo", "t", 5, "qty", "decimal", None, 8, 2, "NO"), ("dbo", "sysdiagrams", 1, "id", "int", None, 10, 0, "NO")]
    [spec] = table_specs(rows)
    assert [(c.name, c.dtype, c.source_type, c.nullable) for c in spec.columns] == [
        ("id", "int", "int", False), ("node", "string", "hierarchyid", True), ("place", "binary", "geography", True),
        ("name", "string", "nvarchar(50)", True), ("qty", "decimal(8,2)", "decimal(8,2)", False)]
    assert source_query(spec) == ('SELECT "id", "node".ToString() AS "node", "place".STAsBinary() AS "place", "name", "qty" FROM "dbo"."t"')


def test_an_omitted_required_column_without_default_raises(spark):
    spec = TableSpec("s", "t", (ColumnSpec("a", "int", "int", False), ColumnSpec("b", "int", "int"), ColumnSpec("c", "int", "int", False, "7")))
    assert apply_defaults(spark.range(1).select(F.lit(1).alias("a")), spec).first() == (1, None, 7)
    with pytest.raises(ValueError, match="t.a is required"):
        apply_defaults(spark.range(1).select(F.lit(1).alias("b")), spec)
