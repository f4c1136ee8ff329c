"""Tree jobs over the sample database: re-keying documents and employees, re-pointing links,
ancestor pairs, subtrees and duplicate nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.hierarchy import ancestor_pairs, duplicate_nodes, rekey_paths, subtree
from ferry.operators.keys import assign_surrogate_key
from ferry.operators.layout import write_sorted_projection
from ferry.operators.mutate import assert_unique_keys, swap_column, update_where
from ferry.plans.catalog import read_source
from ferry.session import materialize
from ferry.sources.target import TargetDatabase

DOCUMENT_ROOT = "/1/"
MANAGER_NODE = "/1/"


class TreeCheckError(RuntimeError):
    """A re-keyed tree failed its checks and was not swapped in."""


def document_keys(techdoc: DataFrame) -> DataFrame:
    """``documentid``, ``sourcenode`` (the old node), ``documentnode`` (the new dotted path) and ``documentlevel``
    (labels in it) of each document. Stored once.

    Keys follow the source node order, so a rerun over the same table gives the same keys.
    """
    keyed = assign_surrogate_key(techdoc.select("documentnode", "documentlevel"), "documentid", ["documentnode"])
    paths = rekey_paths(keyed, "documentid", "documentnode", "documentlevel")
    return materialize(paths.select(
        "documentid", F.col("documentnode").alias("sourcenode"), F.col("new_path").alias("documentnode"),
        F.col("new_level").alias("documentlevel")))


def rekeyed_documents(techdoc: DataFrame, keys: DataFrame) -> DataFrame:
    """techdoc with its ``document_keys`` in place of node and level. The payloads move once, in this join."""
    check_paths(keys, "documentnode")
    rest = [c for c in techdoc.columns if c not in ("documentnode", "documentlevel")]
    old = techdoc.select(F.col("documentnode").alias("_node"), *rest)
    return old.join(keys, F.col("_node").eqNullSafe(F.col("sourcenode"))).select(
        "documentid", "documentnode", "documentlevel", *rest)


def check_paths(df: DataFrame, path: str, unique: bool = True) -> None:
    stats = df.agg(F.count("*").alias("n"), F.count(path).alias("filled"),
                   F.countDistinct(path).alias("distinct")).first()
    if stats["filled"] != stats["n"]:
        raise TreeCheckError(f"{stats['n'] - stats['filled']} rows have no {path}")
    if unique and stats["distinct"] != stats["n"]:
        raise TreeCheckError(f"{stats['n'] - stats['distinct']} rows repeat a {path}")


def check_links(links: DataFrame) -> None:
    """Each link has a document key and appears once."""
    check_paths(links, "documentid", unique=False)
    assert_unique_keys(links, ["productid", "documentid"], "productdocument")


def rekey_document_tree(spark: SparkSession, root: str) -> DataFrame:
    """Give each document an integer key and replace its node by the dotted path of ancestor keys.

    Writes the re-keyed table (the old node column dropped, the path under its name) after checking
    that paths are present and unique, and returns ``documentid, sourcenode, documentnode,
    documentlevel``.
    """
    techdoc = read_source(spark, root, "techdoc")
    keys = document_keys(techdoc)
    target = TargetDatabase.fresh(spark, "rekey_document_tree")
    target.replace("techdoc", rekeyed_documents(techdoc, keys), lambda t: check_paths(t, "documentnode"))
    return keys


def repaired_employees(employee: DataFrame) -> DataFrame:
    """Employee 1, the chief executive, becomes the root: node ``/`` at level 0."""
    return update_where(employee, F.col("businessentityid") == 1,
                        {"organizationnode": F.lit("/"), "organizationlevel": F.lit(0)})


def rekeyed_employees(employee: DataFrame) -> DataFrame:
    """Employees with ``sourcenode`` (after the root repair), the new key path in organizationnode and
    its label count in organizationlevel. Keys are kept."""
    fixed = repaired_employees(employee)
    paths = rekey_paths(fixed, "businessentityid", "organizationnode", "organizationlevel")
    rest = [c for c in employee.columns if c not in ("organizationnode", "organizationlevel")]
    out = paths.select(F.col("organizationnode").alias("sourcenode"), "new_path", "new_level", *rest)
    out = swap_column(out.withColumnRenamed("new_level", "organizationlevel")
                      .withColumn("organizationnode", F.lit(None).cast("string")), "organizationnode", "new_path")
    return out.select("businessentityid", "sourcenode", "organizationnode", "organizationlevel",
                      *[c for c in rest if c != "businessentityid"])


def rekey_employee_tree(spark: SparkSession, root: str) -> DataFrame:
    """Repair the root, then replace positional nodes with dotted paths of ancestor keys.

    Writes the re-keyed employee table and returns ``businessentityid, sourcenode, organizationnode,
    organizationlevel``.
    """
    emps = materialize(rekeyed_employees(read_source(spark, root, "employee")))
    target = TargetDatabase.fresh(spark, "rekey_employee_tree")
    target.replace("employee", emps.drop("sourcenode"), lambda t: check_paths(t, "organizationnode", unique=False))
    return emps.select("businessentityid", "sourcenode", "organizationnode", "organizationlevel")


def remapped_links(productdocument: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct (productid, documentnode) links whose node is a document's source node, with that
    document's new key and the latest modifieddate among the link's rows.

    Links are reduced to one row each before the join, so repeated rows never cross the shuffle twice.
    """
    links = (productdocument.where(F.col("documentnode").isNotNull())
             .groupBy("productid", "documentnode").agg(F.max("modifieddate").alias("modifieddate")))
    keys = documents.select(F.col("sourcenode").alias("documentnode"), "documentid")
    return links.join(keys, "documentnode").select("productid", "documentnode", "documentid", "modifieddate")


def link_orphans(productdocument: DataFrame, techdoc: DataFrame) -> DataFrame:
    """Link rows, repeats kept, whose node is NULL or matches no document exactly."""
    return productdocument.join(techdoc.select("documentnode"), "documentnode", "left_anti").select(
        "productid", "documentnode", "modifieddate")


def remap_productdocument(spark: SparkSession, root: str) -> DataFrame:
    """Re-point product-document links from document paths to the new document keys.

    Writes the link table keyed by (productid, documentid) without the node column and returns
    ``productid, documentnode, documentid, modifieddate``.
    """
    docs = document_keys(read_source(spark, root, "techdoc"))
    links = materialize(remapped_links(read_source(spark, root, "productdocument"), docs))
    target = TargetDatabase.fresh(spark, "remap_productdocument")
    target.write("productdocument", links.drop("documentnode"))
    return links


def productdocument_orphans(spark: SparkSession, root: str) -> DataFrame:
    """The link rows that re-pointing drops because no document has their path."""
    return link_orphans(read_source(spark, root, "productdocument"), read_source(spark, root, "techdoc"))


def document_ancestor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each document paired with every document above it, itself included."""
    docs = read_source(spark, root, "techdoc")
    return ancestor_pairs(docs, "documentnode", "documentnode", "documentlevel").select(
        F.col("documentnode").alias("node"), F.col("anc_node").alias("ancestor_node"),
        F.col("anc_level").cast("smallint").alias("ancestor_level"))


def employee_ancestor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each employee paired with every employee above them, themselves included, after the root repair."""
    emps = repaired_employees(read_source(spark, root, "employee"))
    return ancestor_pairs(emps, "businessentityid", "organizationnode", "organizationlevel").select(
        "businessentityid", F.col("anc_key").alias("ancestorid"),
        F.col("anc_level").cast("smallint").alias("ancestor_level"))


def document_subtree(spark: SparkSession, root: str, node: str = DOCUMENT_ROOT) -> DataFrame:
    """A folder and everything below it, read from an index of titles stored sorted by path.

    The index's files cover disjoint path ranges, so the prefix filter skips unrelated files and
    row groups.
    """
    target = TargetDatabase.fresh(spark, "document_subtree")
    stored = write_sorted_projection(read_source(spark, root, "techdoc"), ["documentnode"],
                                     target, "techdoc_by_path", include=["title"])
    return subtree(stored, "documentnode", node).select("documentnode", "title", "levels_below")


def employee_subtree(spark: SparkSession, root: str, node: str = MANAGER_NODE) -> DataFrame:
    """Everyone in a manager's part of the organisation, at any depth."""
    emps = read_source(spark, root, "employee")
    return subtree(emps, "organizationnode", node).select("businessentityid", "organizationnode", "levels_below")


def duplicate_tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Tree positions held by more than one row, which would merge their re-keyed paths."""
    emp = duplicate_nodes(read_source(spark, root, "employee"), "organizationnode")
    doc = duplicate_nodes(read_source(spark, root, "techdoc"), "documentnode")
    return (emp.select(F.lit("employee").alias("table_name"), "node", "row_count")
            .unionByName(doc.select(F.lit("techdoc").alias("table_name"), "node", "row_count")))


def rebuild_document_table(spark: SparkSession, root: str) -> DataFrame:
    """Copy documents into a new table shape with a generated key and a path defaulting to it, then
    swap it in for the old table once row count, key and path uniqueness are checked."""
    techdoc = read_source(spark, root, "techdoc")
    target = TargetDatabase.fresh(spark, "rebuild_document_table")
    old = target.write("techdoc", techdoc)
    expected = old.count()
    keyed = assign_surrogate_key(techdoc, "documentid", ["documentnode"])
    rebuilt = keyed.select("documentid", F.col("documentid").cast("string").alias("documentpath"), *techdoc.columns)

    def check(stored: DataFrame) -> None:
        stats = stored.agg(F.count("*").alias("n"), F.countDistinct("documentid").alias("ids"),
                           F.countDistinct("documentpath").alias("paths"), F.min("documentid").alias("lo"),
                           F.max("documentid").alias("hi")).first()
        if stats["n"] != expected or stats["ids"] != expected or stats["paths"] != expected:
            raise TreeCheckError(f"rebuilt table has {stats['n']} rows, {stats['ids']} keys, "
                                 f"{stats['paths']} paths; expected {expected}")
        if expected and (stats["lo"] != 1 or stats["hi"] != expected):
            raise TreeCheckError("generated keys are not 1..N")

    return target.replace("techdoc", rebuilt, check)


def rekey_and_verify(spark: SparkSession, root: str) -> DataFrame:
    """The whole tree conversion for documents, their product links and employees, with a report of
    rows in, rows out, orphaned links and path uniqueness per table. Each table is swapped in only
    after its checks pass; the report is written as a table too."""
    techdoc = read_source(spark, root, "techdoc")
    productdocument = read_source(spark, root, "productdocument")
    employee = read_source(spark, root, "employee")
    target = TargetDatabase.fresh(spark, "rekey_and_verify")
    for name, old in (("techdoc", techdoc), ("productdocument", productdocument), ("employee", employee)):
        target.write(name, old)

    keys = document_keys(techdoc)
    doc_out = target.replace("techdoc", rekeyed_documents(techdoc, keys), lambda t: check_paths(t, "documentnode"))
    links = remapped_links(productdocument, keys)
    link_out = target.replace("productdocument", links.drop("documentnode"), check_links)
    emps = rekeyed_employees(employee)
    emp_out = target.replace("employee", emps.drop("sourcenode"),
                             lambda t: check_paths(t, "organizationnode", unique=False))

    def stats(name, source, written, path, orphans=None):
        row = written.agg(F.count("*").alias("n"),
                          (F.countDistinct(path) if path else F.lit(0)).alias("d")).first()
        unique = None if path is None else row["d"] == row["n"]
        return (name, source.count(), row["n"], orphans or 0, unique)

    orphan_rows = link_orphans(productdocument, techdoc).count()
    report = [
        stats("techdoc", techdoc, doc_out, "documentnode"),
        stats("productdocument", productdocument, link_out, None, orphan_rows),
        stats("employee", employee, emp_out, "organizationnode"),
    ]
    df = spark.createDataFrame(report, "table_name string, rows_in bigint, rows_out bigint, orphans bigint, "
                                       "paths_unique boolean")
    return target.write("rekey_report", df)


def assign_personphone_keys(spark: SparkSession, root: str) -> DataFrame:
    """A dense phone key 1..N over all phone rows, repeats included, in key-column order."""
    phones = read_source(spark, root, "personphone")
    return assign_surrogate_key(phones, "phoneid",
                                ["businessentityid", "phonenumber", "phonenumbertypeid", "modifieddate"])


_LABELS = "len(list_filter(string_split({0}, '/'), lambda s: s <> ''))"
_EMPLOYEES = """SELECT businessentityid,
       CASE WHEN businessentityid = 1 THEN '/' ELSE organizationnode END AS node,
       CASE WHEN businessentityid = 1 THEN 0 ELSE organizationlevel END AS lvl
FROM employee"""

# Naive prefix self-join of documents.
DOCUMENT_ANCESTOR_PAIRS_SQL = """
SELECT d.documentnode AS node, a.documentnode AS ancestor_node, a.documentlevel AS ancestor_level
FROM techdoc d JOIN techdoc a ON starts_with(d.documentnode, a.documentnode)
"""

# Naive prefix self-join of employees after the root repair.
EMPLOYEE_ANCESTOR_PAIRS_SQL = f"""
WITH e AS ({_EMPLOYEES})
SELECT a.businessentityid, b.businessentityid AS ancestorid, CAST(b.lvl AS SMALLINT) AS ancestor_level
FROM e a JOIN e b ON starts_with(a.node, b.node)
"""

# Employee key paths by a naive prefix self-join.
REKEY_EMPLOYEE_TREE_SQL = f"""
WITH e AS ({_EMPLOYEES}),
p AS (
  SELECT a.businessentityid, string_agg(CAST(b.businessentityid AS VARCHAR), '.' ORDER BY b.lvl, b.businessentityid) AS path,
         count(*) AS n
  FROM e a JOIN e b ON starts_with(a.node, b.node) GROUP BY a.businessentityid
)
SELECT e.businessentityid, e.node AS sourcenode, coalesce(p.path, CAST(e.businessentityid AS VARCHAR)) AS organizationnode,
       CAST(coalesce(p.n, 1) AS SMALLINT) AS organizationlevel
FROM e LEFT JOIN p ON p.businessentityid = e.businessentityid
"""

# Link rows without a document.
PRODUCTDOCUMENT_ORPHANS_SQL = """
SELECT productid, documentnode, modifieddate FROM productdocument pd
WHERE documentnode IS NULL OR NOT EXISTS (SELECT 1 FROM techdoc t WHERE t.documentnode = pd.documentnode)
"""

# Documents at or below /1/.
DOCUMENT_SUBTREE_SQL = f"""
SELECT documentnode, title, CAST({_LABELS.format('documentnode')} - 1 AS INTEGER) AS levels_below
FROM techdoc WHERE documentnode = '/1/' OR starts_with(documentnode, '/1/')
"""

# Employees at or below /1/.
EMPLOYEE_SUBTREE_SQL = f"""
SELECT businessentityid, organizationnode, CAST({_LABELS.format('organizationnode')} - 1 AS INTEGER) AS levels_below
FROM employee WHERE organizationnode = '/1/' OR starts_with(organizationnode, '/1/')
"""

# Nodes held by more than one row.
DUPLICATE_TREE_NODES_SQL = """
SELECT 'employee' AS table_name, organizationnode AS node, count(*) AS row_count FROM employee
WHERE organizationnode IS NOT NULL GROUP BY organizationnode HAVING count(*) > 1
UNION ALL
SELECT 'techdoc', documentnode, count(*) FROM techdoc GROUP BY documentnode HAVING count(*) > 1
"""

# Report of the whole tree conversion.
REKEY_AND_VERIFY_SQL = f"""
WITH e AS ({_EMPLOYEES})
SELECT 'techdoc' AS table_name, count(*) AS rows_in, count(*) AS rows_out, 0 AS orphans,
       count(DISTINCT documentnode) = count(*) AS paths_unique FROM techdoc
UNION ALL
SELECT 'productdocument', (SELECT count(*) FROM productdocument),
       (SELECT count(*) FROM (SELECT DISTINCT productid, documentnode FROM productdocument pd
                              WHERE EXISTS (SELECT 1 FROM techdoc t WHERE t.documentnode = pd.documentnode))),
       (SELECT count(*) FROM ({PRODUCTDOCUMENT_ORPHANS_SQL})), NULL
UNION ALL
SELECT 'employee', count(*), count(*), 0,
       NOT EXISTS (SELECT 1 FROM e WHERE node IS NOT NULL GROUP BY node HAVING count(*) > 1) FROM employee
"""

# Dense phone keys in key-column order.
ASSIGN_PERSONPHONE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY businessentityid, phonenumber, phonenumbertypeid, modifieddate) AS phoneid,
       businessentityid, phonenumber, phonenumbertypeid, modifieddate
FROM personphone
"""

_DOCUMENT_KEYS = "SELECT row_number() OVER (ORDER BY documentnode) AS documentid, * FROM techdoc"

# Document key paths by a naive prefix self-join, keys in node order.
REKEY_DOCUMENT_TREE_SQL = f"""
WITH d AS ({_DOCUMENT_KEYS}),
p AS (
  SELECT a.documentid,
         string_agg(CAST(b.documentid AS VARCHAR), '.' ORDER BY b.documentlevel, b.documentid) AS path, count(*) AS n
  FROM d a JOIN d b ON starts_with(a.documentnode, b.documentnode) GROUP BY a.documentid
)
SELECT d.documentid, d.documentnode AS sourcenode, p.path AS documentnode, CAST(p.n AS SMALLINT) AS documentlevel
FROM d JOIN p ON p.documentid = d.documentid
"""

# Links re-pointed to the node-ordered document keys.
REMAP_PRODUCTDOCUMENT_SQL = f"""
WITH d AS ({_DOCUMENT_KEYS})
SELECT pd.productid, pd.documentnode, d.documentid, max(pd.modifieddate) AS modifieddate
FROM productdocument pd JOIN d ON d.documentnode = pd.documentnode
GROUP BY pd.productid, pd.documentnode, d.documentid
"""

# The rebuilt document table.
REBUILD_DOCUMENT_TABLE_SQL = f"""
SELECT documentid, CAST(documentid AS VARCHAR) AS documentpath, * EXCLUDE (documentid) FROM ({_DOCUMENT_KEYS})
"""
