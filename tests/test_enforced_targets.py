"""Refusing rows that break rules, and bringing tables level."""

from pyspark.sql import functions as F

from ferry.operators.enforce import mark_broken_rules, refuse_rows
from ferry.plans import migration
from ferry.session import materialize
from ferry.sources.target import TargetDatabase
from ferry.spec import UniqueRule


def test_each_stage_sees_what_the_one_before_left(spark):
    rows = spark.createDataFrame([
        (1, "a", 5), (1, "b", -1),           # the second breaks a rule, so the key isn't shared
        (2, "c", 5), (2, "c", 5),            # one of them stays
        (3, "d", 5), (4, "d", 5),            # both break the unique rule
        (5, None, 5), (6, None, 5),          # NULLs never collide
        (7, "e", 0), (8, "e", 5),            # outside the rule's filter
        (9, None, None),
    ], "id long, code string, size int")
    marked = materialize(mark_broken_rules(rows, [("size", F.col("size") < 0), ("code", F.col("code") == "zz")]))
    judged = refuse_rows(marked, ["id"], [UniqueRule("code", ("code",), "size > 0")])
    got = sorted((r["id"], r["_stage"], tuple(r["_broken"])) for r in judged.collect())
    assert got == [(1, 0, ()), (1, 1, ("size",)), (2, 0, ()), (2, 2, ("primary_key",)), (3, 3, ("code",)), (4, 3, ("code",)),
                   (5, 0, ()), (6, 0, ()), (7, 0, ()), (8, 0, ()), (9, 0, ())]


def test_rows_are_not_shuffled_for_few_verdicts(spark):
    target = TargetDatabase.fresh(spark, "few_verdicts")
    rows = spark.range(20_000).select(F.when(F.col("id") > 2, F.col("id")).alias("id"), F.sha2(F.col("id").cast("string"), 512).alias("code"))
    marked = target.write("marked", mark_broken_rules(rows, []))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")  # far below the size of the rows
    try:
        judged = refuse_rows(marked, ["id"], [])
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(tuple, judged.groupBy("_stage").count().collect())) == [(0, 19_998), (2, 2)]  # NULL keys are equal
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_every_row_is_loaded_or_refused(spark, root, duck):
    for r in migration.migrate_enforcing_rules(spark, root).collect():
        assert r["source_rows"] == duck.execute(f"SELECT count(*) FROM {r['table_name']}").fetchone()[0]
        assert r["source_rows"] == r["loaded_rows"] + r["rule_refused"] + r["key_refused"] + r["unique_refused"]


def test_sync_counts_repeated_rows_and_leaves_equal_tables(spark):
    schema = "k long, v string"
    same = spark.createDataFrame([(1, None), (1, None)], schema)
    source = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "new"), (3, None)], schema)
    old = spark.createDataFrame([(1, "a"), (2, "old"), (3, None), (4, "gone")], schema)
    target = TargetDatabase.fresh(spark, "sync_test")
    target.write("same", same)
    target.write("changed", old)
    files = target.read("same").inputFiles()
    sources = {"same": same, "changed": source, "missing": same, "empty": same.limit(0)}
    report = lambda: {r[0]: tuple(r)[1:] for r in migration.sync_tables(target, sources).collect()}
    assert report() == {"same": (0, 0, 2), "changed": (3, 2, 5), "missing": (2, 0, 2), "empty": (0, 0, 0)}
    assert target.read("same").inputFiles() == files
    assert sorted(target.read("changed").collect(), key=repr) == sorted(source.collect(), key=repr)
    assert report() == {"same": (0, 0, 2), "changed": (0, 0, 5), "missing": (0, 0, 2), "empty": (0, 0, 0)}
