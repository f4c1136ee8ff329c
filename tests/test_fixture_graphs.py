"""Operators on larger derived graphs: a base-12 tree over the part table, a ragged copy with missing
rows and NULL nodes, links from line items, and a date-effective bill of materials with shared
components. Expected figures were worked out independently for the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from ferry.operators.graph import bom_path_edges, explode_bom, summarize_bom
from ferry.operators.hierarchy import ancestor_pairs, rekey_paths, remap_foreign_key

VIEWS = """
CREATE OR REPLACE TEMPORARY VIEW fx_tree AS
SELECT k AS id, p_name AS title,
       '/' || CASE WHEN k >= 1728 THEN CAST(CAST(floor(k / 1728) AS INT) AS STRING) || '/' ELSE '' END
           || CASE WHEN k >= 144 THEN CAST(CAST(floor(k / 144) AS INT) % 12 AS STRING) || '/' ELSE '' END
           || CASE WHEN k >= 12 THEN CAST(CAST(floor(k / 12) AS INT) % 12 AS STRING) || '/' ELSE '' END
           || CASE WHEN k >= 1 THEN CAST(k % 12 AS STRING) || '/' ELSE '' END AS node,
       CASE WHEN k >= 1728 THEN 4 WHEN k >= 144 THEN 3 WHEN k >= 12 THEN 2 WHEN k >= 1 THEN 1 ELSE 0 END AS lvl
FROM (SELECT p_partkey AS k, p_name FROM part) p;
CREATE OR REPLACE TEMPORARY VIEW fx_ragged_tree AS
SELECT id, title, CASE WHEN id % 97 = 50 THEN NULL ELSE node END AS node, lvl
FROM fx_tree WHERE id % 31 <> 13;
CREATE OR REPLACE TEMPORARY VIEW fx_link AS
SELECT DISTINCT l_suppkey AS productid, node
FROM lineitem JOIN fx_tree ON id = l_partkey WHERE l_quantity = 1;
CREATE OR REPLACE TEMPORARY VIEW fx_product AS
SELECT p_partkey AS productid, p_name AS name,
       CAST(p_size AS DECIMAL(18,2)) AS standardcost, CAST(p_retailprice AS DECIMAL(18,2)) AS listprice
FROM part WHERE p_partkey % 101 <> 30;
CREATE OR REPLACE TEMPORARY VIEW fx_bom AS
SELECT parent AS productassemblyid, k AS componentid,
       CAST(k % 3 + 1 AS DECIMAL(8,2)) AS perassemblyqty,
       CAST(length(CAST(k AS STRING)) AS SMALLINT) AS bomlevel,
       CAST(CASE WHEN k % 23 = 0 THEN DATE '2021-01-01' WHEN k % 7 = 0 THEN DATE '2020-06-01'
            ELSE DATE '2019-01-01' END AS TIMESTAMP_NTZ) AS startdate,
       CAST(CASE WHEN k % 29 = 0 THEN DATE '2020-05-31' WHEN k % 11 = 0 THEN DATE '2020-06-01' END AS TIMESTAMP_NTZ)
         AS enddate
FROM (SELECT CAST(floor((p_partkey - 1) / 4) AS BIGINT) AS parent, p_partkey AS k FROM part WHERE p_partkey > 0
      UNION ALL
      SELECT CAST(floor((p_partkey - 1) / 4) AS BIGINT) + 1, p_partkey FROM part WHERE p_partkey > 5 AND p_partkey % 5 = 0) e
"""


@pytest.fixture(scope="module")
def fx(spark, root):
    for name in ("part", "lineitem"):
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).createOrReplaceTempView(name)
    for statement in VIEWS.split(";"):
        if statement.strip():
            spark.sql(statement)
    return spark


def test_fixture_sizes(fx):
    assert [fx.table(t).count() for t in ("fx_tree", "fx_ragged_tree", "fx_link", "fx_product", "fx_bom")] == [
        2000, 1935, 1144, 1980, 2397]


def test_ragged_tree_pairs_paths_and_orphans(fx):
    ragged = fx.table("fx_ragged_tree")
    assert ancestor_pairs(ragged, "id", "node", "lvl").count() == 7566
    paths = {r.id: r.new_path for r in rekey_paths(ragged, "id", "node", "lvl").where(
        F.col("id").isin(0, 50, 157, 1999)).collect()}
    assert paths == {0: "0", 50: "50", 157: "0.1.157", 1999: "0.1.166.1999"}
    _, orphans = remap_foreign_key(fx.table("fx_link"), ragged.where(F.col("node").isNotNull()), "node", "id")
    assert orphans.count() == 45


def test_bill_of_materials_from_product_zero(fx):
    starts = fx.createDataFrame([(0,)], "start bigint")
    product = fx.table("fx_product")
    reached = explode_bom(fx.table("fx_bom"), product, starts, "2020-06-01 00:00:00")
    paths = bom_path_edges(reached)
    assert paths.count() == 2788
    assert sorted(r[0] for r in paths.select("recursionlevel").distinct().collect()) == [0, 1, 2, 3, 4, 5]
    totals = summarize_bom(reached, product)
    assert totals.count() == 1802
    assert str(totals.agg(F.sum("totalquantity")).first()[0]) == "5564.00"
