"""Bill-of-materials jobs over the sample database: explosion, path listing, validity and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.graph import (
    bom_path_edges, explode_bom, nodes_on_cycles, shortest_levels_up, summarize_bom, valid_at, valid_edges)
from ferry.plans.catalog import read_source

CHECK_DATE = "2020-06-01 00:00:00"
START_PRODUCT = 2


def _starts(spark: SparkSession, product_id: int) -> DataFrame:
    return spark.createDataFrame([(int(product_id),)], "start bigint")


def bill_of_materials(spark: SparkSession, root: str, start_product: int = START_PRODUCT,
                      check_date: str = CHECK_DATE) -> DataFrame:
    """Every component of one product at every depth as of a date, with summed quantity, cost and price.

    Sorted by bomlevel, productassemblyid, componentid. A leaf or unknown start gives no rows; a
    reachable cycle fails the job.
    """
    bom = read_source(spark, root, "billofmaterials")
    product = read_source(spark, root, "product")
    reached = explode_bom(bom, product, _starts(spark, start_product), check_date)
    return (summarize_bom(reached, product).drop("start_productid")
            .orderBy("bomlevel", "productassemblyid", "componentid"))


def bom_paths(spark: SparkSession, root: str, start_product: int = START_PRODUCT,
              check_date: str = CHECK_DATE) -> DataFrame:
    """Every path edge of one product's bill of materials as of a date, one row per path."""
    bom = read_source(spark, root, "billofmaterials")
    product = read_source(spark, root, "product")
    reached = explode_bom(bom, product, _starts(spark, start_product), check_date)
    return bom_path_edges(reached).drop("start")


def bom_valid_edges(spark: SparkSession, root: str, check_date: str = CHECK_DATE) -> DataFrame:
    """The bill-of-materials rows in force on a date, all columns, repeats kept."""
    return valid_at(read_source(spark, root, "billofmaterials"), check_date)


def bom_all_finished_goods(spark: SparkSession, root: str, check_date: str = CHECK_DATE) -> DataFrame:
    """The explosion of every finished good at once, for material planning.

    Finished goods are the components of top rows (no assembly) in force at the date that exist in
    product. All of them travel through one shared frontier, so the work is one join per depth.
    """
    bom = read_source(spark, root, "billofmaterials")
    product = read_source(spark, root, "product")
    starts = (
        valid_at(bom, check_date).where(F.col("productassemblyid").isNull())
        .select(F.col("componentid").alias("start"))
        .join(product.select(F.col("productid").alias("start")), "start", "left_semi")
        .distinct()
    )
    reached = explode_bom(bom, product, starts, check_date)
    return summarize_bom(reached, product)


def bom_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Products that contain themselves through the bill of materials, whatever the dates."""
    bom = read_source(spark, root, "billofmaterials")
    return nodes_on_cycles(bom, "productassemblyid", "componentid").select(F.col("node").alias("productid"))


def bom_where_used(spark: SparkSession, root: str, component: int = 1, check_date: str = CHECK_DATE) -> DataFrame:
    """Every assembly that holds a component at any depth as of a date, with the fewest levels between them.

    Answers which products a recall or a changed part affects. An assembly is listed once, however many ways lead to
    the component; cycles don't fail the job.
    """
    product = read_source(spark, root, "product")
    edges = valid_edges(read_source(spark, root, "billofmaterials"), product, check_date)
    found = shortest_levels_up(edges, component, "productassemblyid", "componentid").withColumnRenamed("node", "assemblyid")
    names = product.select(F.col("productid").alias("assemblyid"), "name", "finishedgoodsflag").dropDuplicates(["assemblyid"])
    return found.join(names, "assemblyid", "left").select("assemblyid", "name", "finishedgoodsflag", "levels")


_VALID = ("startdate <= TIMESTAMP '2020-06-01 00:00:00' "
          "AND (enddate IS NULL OR enddate >= TIMESTAMP '2020-06-01 00:00:00')")

# Naive recursive formulation of the explosion of product 2, one recursion row per path.
BILL_OF_MATERIALS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT productassemblyid, componentid, perassemblyqty, bomlevel FROM billofmaterials
  WHERE {_VALID} AND componentid IN (SELECT productid FROM product)
), paths AS (
  SELECT productassemblyid, componentid, perassemblyqty, bomlevel, 0 AS recursionlevel
  FROM edges WHERE productassemblyid = 2
  UNION ALL
  SELECT e.productassemblyid, e.componentid, e.perassemblyqty, e.bomlevel, p.recursionlevel + 1
  FROM paths p JOIN edges e ON e.productassemblyid = p.componentid WHERE p.recursionlevel < 100
)
SELECT p.productassemblyid, p.componentid, pr.name AS componentdesc,
       CAST(SUM(p.perassemblyqty) AS DECIMAL(18,2)) AS totalquantity,
       CAST(ROUND(pr.standardcost, 2) AS DECIMAL(18,2)) AS standardcost,
       CAST(ROUND(pr.listprice, 2) AS DECIMAL(18,2)) AS listprice,
       p.bomlevel, CAST(p.recursionlevel AS INTEGER) AS recursionlevel
FROM paths p JOIN product pr ON pr.productid = p.componentid
GROUP BY p.productassemblyid, p.componentid, pr.name, pr.standardcost, pr.listprice, p.bomlevel, p.recursionlevel
ORDER BY bomlevel, productassemblyid, componentid
"""

# Path edges of product 2, one row per path.
BOM_PATHS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT productassemblyid, componentid, perassemblyqty, bomlevel FROM billofmaterials
  WHERE {_VALID} AND componentid IN (SELECT productid FROM product)
), paths AS (
  SELECT productassemblyid, componentid, perassemblyqty, bomlevel, 0 AS recursionlevel
  FROM edges WHERE productassemblyid = 2
  UNION ALL
  SELECT e.productassemblyid, e.componentid, e.perassemblyqty, e.bomlevel, p.recursionlevel + 1
  FROM paths p JOIN edges e ON e.productassemblyid = p.componentid WHERE p.recursionlevel < 100
)
SELECT productassemblyid, componentid, perassemblyqty, bomlevel, CAST(recursionlevel AS INTEGER) AS recursionlevel
FROM paths
"""

# Rows in force on 2020-06-01.
BOM_VALID_EDGES_SQL = f"SELECT * FROM billofmaterials WHERE {_VALID}"

# Explosion of every finished good.
BOM_ALL_FINISHED_GOODS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT productassemblyid, componentid, perassemblyqty, bomlevel FROM billofmaterials
  WHERE {_VALID} AND componentid IN (SELECT productid FROM product)
), starts AS (
  SELECT DISTINCT componentid AS start FROM billofmaterials
  WHERE productassemblyid IS NULL AND {_VALID} AND componentid IN (SELECT productid FROM product)
), paths AS (
  SELECT s.start, e.productassemblyid, e.componentid, e.perassemblyqty, e.bomlevel, 0 AS recursionlevel
  FROM starts s JOIN edges e ON e.productassemblyid = s.start
  UNION ALL
  SELECT p.start, e.productassemblyid, e.componentid, e.perassemblyqty, e.bomlevel, p.recursionlevel + 1
  FROM paths p JOIN edges e ON e.productassemblyid = p.componentid WHERE p.recursionlevel < 100
)
SELECT p.start AS start_productid, p.productassemblyid, p.componentid, pr.name AS componentdesc,
       CAST(SUM(p.perassemblyqty) AS DECIMAL(18,2)) AS totalquantity,
       CAST(ROUND(pr.standardcost, 2) AS DECIMAL(18,2)) AS standardcost,
       CAST(ROUND(pr.listprice, 2) AS DECIMAL(18,2)) AS listprice,
       p.bomlevel, CAST(p.recursionlevel AS INTEGER) AS recursionlevel
FROM paths p JOIN product pr ON pr.productid = p.componentid
GROUP BY p.start, p.productassemblyid, p.componentid, pr.name, pr.standardcost, pr.listprice, p.bomlevel,
         p.recursionlevel
"""

# Products on a cycle: those that reach themselves.
BOM_CYCLES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT productassemblyid AS s, componentid AS d FROM billofmaterials
  WHERE productassemblyid IS NOT NULL
), reach(origin, node) AS (
  SELECT s, d FROM e
  UNION
  SELECT r.origin, e.d FROM reach r JOIN e ON e.s = r.node
)
SELECT DISTINCT origin AS productid FROM reach WHERE origin = node
"""

# Assemblies that hold component 1, found by walking upwards level by level.
BOM_WHERE_USED_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT productassemblyid AS above, componentid AS below FROM billofmaterials
  WHERE {_VALID} AND productassemblyid IS NOT NULL AND componentid IN (SELECT productid FROM product)
), ways AS (
  SELECT above, 1 AS levels FROM edges WHERE below = 1
  UNION
  SELECT e.above, w.levels + 1 FROM ways w JOIN edges e ON e.below = w.above WHERE w.levels < 50
)
SELECT w.above AS assemblyid, any_value(p.name) AS name, any_value(p.finishedgoodsflag) AS finishedgoodsflag,
       CAST(min(w.levels) AS INTEGER) AS levels
FROM ways w LEFT JOIN product p ON p.productid = w.above GROUP BY w.above
"""
