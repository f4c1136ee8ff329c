import pytest
from pyspark.sql import functions as F

from ferry.functions.paths import label_count, path_prefixes
from ferry.operators.hierarchy import ancestor_pairs, rekey_hierarchy, rekey_paths, remap_foreign_key
from ferry.operators.keys import assign_surrogate_key
from ferry.plans import trees
from tests.conftest import same_rows

TREE = [(1, "/", 0), (2, "/1/", 1), (3, "/1/1/", 2), (4, "/10/", 1), (5, "/2/1/", 2), (6, None, None),
        (7, "/1.1/", 1)]
EXPECTED = {1: ("1", 1), 2: ("1.2", 2), 3: ("1.2.3", 3), 4: ("1.4", 2), 5: ("1.5", 2), 6: ("6", 1), 7: ("1.7", 2)}


def test_key_paths_of_a_ragged_tree(spark):
    df = spark.createDataFrame(TREE, "k bigint, node string, lvl smallint")
    got = {r.k: (r.new_path, r.new_level) for r in rekey_paths(df, "k", "node", "lvl").collect()}
    assert got == EXPECTED


def test_shared_nodes_share_paths(spark):
    df = spark.createDataFrame([(1, "/", 0), (2, "/1/", 1), (3, "/1/", 1), (4, "/1/2/", 2)],
                               "k bigint, node string, lvl smallint")
    got = {r.k: r.new_path for r in rekey_paths(df, "k", "node", "lvl").collect()}
    assert got == {1: "1", 2: "1.2.3", 3: "1.2.3", 4: "1.2.3.4"}


def test_prefixes_and_labels(spark):
    row = spark.createDataFrame([("/1/3.1/",)], "n string").select(
        path_prefixes("n").alias("p"), label_count("n").alias("c")).first()
    assert row.p == ["/", "/1/", "/1/3.1/"] and row.c == 2


def test_ancestor_join_is_an_equi_join(spark):
    df = spark.createDataFrame(TREE, "k bigint, node string, lvl smallint")
    pairs = ancestor_pairs(df, "k", "node", "lvl")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    got = {(r.k, r.anc_key) for r in pairs.collect()}
    assert (3, 2) in got and (4, 2) not in got and (7, 2) not in got and (6, 6) not in got
    assert all((k, k) in got for k, node, _ in TREE if node)


def test_surrogate_keys_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 7, f"v{i % 3}") for i in range(200)], "a int, b string").repartition(5)
    keyed = assign_surrogate_key(df, "id", ["a", "b"], partitions=4)
    rows = keyed.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 201))
    assert [(r.a, r.b) for r in rows] == sorted((r.a, r.b) for r in rows)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["document_ancestor_pairs", "employee_ancestor_pairs", "rekey_employee_tree",
                                  "rekey_document_tree", "remap_productdocument", "rebuild_document_table",
                                  "productdocument_orphans", "document_subtree", "employee_subtree",
                                  "duplicate_tree_nodes", "rekey_and_verify", "assign_personphone_keys"])
def test_tree_jobs_match_naive_sql(spark, root, duck, name):
    same_rows(getattr(trees, name)(spark, root), duck, getattr(trees, name.upper() + "_SQL"))


def test_document_rekey_laws(spark, root):
    df = trees.rekey_document_tree(spark, root).collect()
    n = len(df)
    assert sorted(r.documentid for r in df) == list(range(1, n + 1))
    paths = {r.documentnode for r in df}
    assert len(paths) == n
    by_path = {r.documentnode: r for r in df}
    for r in df:
        labels = r.documentnode.split(".")
        assert labels[-1] == str(r.documentid) and r.documentlevel == len(labels)
        if len(labels) > 1:
            assert ".".join(labels[:-1]) in by_path


def test_rebuild_and_remap(spark, root, duck):
    rebuilt = trees.rebuild_document_table(spark, root)
    stats = rebuilt.agg(F.count("*").alias("n"), F.min("documentid").alias("lo"), F.max("documentid").alias("hi"),
                        F.countDistinct("documentpath").alias("p")).first()
    assert stats.lo == 1 and stats.hi == stats.n == stats.p == duck.execute("SELECT count(*) FROM techdoc").fetchone()[0]
    links = trees.remap_productdocument(spark, root)
    expected = duck.execute("""SELECT count(*) FROM (SELECT DISTINCT productid, documentnode FROM productdocument pd
                               WHERE documentnode IN (SELECT documentnode FROM techdoc))""").fetchone()[0]
    assert links.count() == expected


def test_rekey_hierarchy_with_generated_keys_and_root_repair(spark):
    df = spark.createDataFrame([("a", None, None), ("b", "/1/", 1), ("c", "/1/1/", 2)], "name string, node string, lvl smallint")
    out = rekey_hierarchy(df, "node", "lvl", root=F.col("name") == "a").orderBy("id").collect()
    assert [(r.name, r.node, r.lvl, r.source_node) for r in out] == [
        ("a", "1", 1, "/"), ("b", "1.2", 2, "/1/"), ("c", "1.2.3", 3, "/1/1/")]


def test_remap_foreign_key_reports_orphans(spark):
    child = spark.createDataFrame([(1, "/1/"), (2, "/9/"), (3, None), (4, "/1/")], "pid int, node string")
    parent = spark.createDataFrame([("/1/", 10)], "node string, docid int")
    remapped, orphans = remap_foreign_key(child, parent, "node", "docid")
    assert sorted(r.pid for r in remapped.collect()) == [1, 4]
    assert sorted(r.pid for r in orphans.collect()) == [2, 3]


def test_recompute_levels_counts_labels(spark):
    from ferry.operators.hierarchy import recompute_levels
    df = spark.createDataFrame([("1",), ("1.2.7",)], "path string").withColumn("lvl", F.lit(0))
    assert [r.lvl for r in recompute_levels(df, "path", "lvl").collect()] == [1, 3]
