from ferry.operators import counts
from ferry.plans import counts as count_jobs
from tests.conftest import same_rows


def test_row_counts_match_sql_and_order(spark, root, duck):
    df = count_jobs.table_row_counts(spark, root)
    same_rows(df, duck, count_jobs.TABLE_ROW_COUNTS_SQL)
    rows = df.collect()
    assert [(-r.row_count, r.table_name) for r in rows] == sorted((-r.row_count, r.table_name) for r in rows)


def test_partition_counts_keep_empty_tables(spark, tmp_path):
    full = str(tmp_path / "full")
    empty = str(tmp_path / "empty")
    spark.range(100).repartition(4).write.parquet(full)
    spark.range(0).write.parquet(empty)
    tables = {"full": spark.read.parquet(full), "empty": spark.read.parquet(empty)}
    got = {r.table_name: (r.files, r.row_count) for r in counts.partition_row_counts(tables).collect()}
    assert got == {"full": (4, 100), "empty": (0, 0)}


def test_reconcile_statuses(spark):
    src = spark.createDataFrame([("A", 5), ("b", 3), ("c", 1)], "table_name string, row_count bigint")
    tgt = spark.createDataFrame([("a", 5), ("B", 2), ("d", 4)], "table_name string, row_count bigint")
    got = {r.table_name: (r.difference, r.status) for r in counts.reconcile_row_counts(src, tgt).collect()}
    assert got == {"a": (0, "match"), "b": (-1, "mismatch"), "c": (None, "missing_in_target"),
                   "d": (None, "missing_in_source")}


def test_content_fingerprints_catch_changed_values(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k int, v string")
    same_rows_other_order = spark.createDataFrame([(2, "y"), (1, "x"), (2, "y")], "k int, v string").repartition(3)
    changed = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "k int, v string")
    got = {r.table_name: r.status for r in counts.reconcile_contents(
        {"A": a, "b": a, "c": a}, {"a": same_rows_other_order, "b": changed, "d": a}).collect()}
    assert got == {"a": "match", "b": "changed", "c": "missing_in_target", "d": "missing_in_source"}


def test_table_profile_is_close_to_exact(spark, root, duck):
    from ferry.plans import counts as jobs
    got = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, root).collect()}
    for table, column in [("person", "lastname"), ("billofmaterials", "componentid"), ("address", "addressline2")]:
        nulls, distinct, longest = duck.execute(
            f'SELECT count(*) FILTER (WHERE "{column}" IS NULL), count(DISTINCT "{column}"), '
            f'max(length(rtrim(CAST("{column}" AS VARCHAR)))) FROM {table}').fetchone()
        row = got[(table, column)]
        assert row.null_rows == nulls
        assert abs(row.approx_distinct - distinct) <= max(2, 0.15 * distinct)
        if row.max_length is not None:
            assert row.max_length == longest


def test_value_moved_to_an_empty_neighbour_is_a_change(spark):
    one = spark.createDataFrame([(1, "x", None)], "k int, a string, b string")
    other = spark.createDataFrame([(1, None, "x")], "k int, a string, b string")
    assert counts.reconcile_contents({"t": one}, {"t": other}).first()["status"] == "changed"


def test_changed_values_are_located(spark):
    from ferry.operators.counts import locate_changes
    ddl = "id int, a string, b binary, c double"
    same = [(i, "x", b"y", 1.0) for i in range(50, 90)]
    old = spark.createDataFrame([*same, (1, "a", None, 1.0), (2, "b", b"", 2.0), (3, "c", b"c", 3.0), (None, "n", None, None), (4, "t", None, 1.0), (4, "t", None, 1.0)], ddl)
    new = spark.createDataFrame([*same, (1, "a ", b"", 1.0), (2, "b", b"", None), (5, "e", b"c", 3.0), (None, "n", None, None), (4, "t", None, 1.0)], ddl)
    forth, back = ({tuple(r) for r in locate_changes(*pair, "id").collect()} for pair in ((old, new), (new, old)))
    assert forth == {("1", "a", "changed"), ("1", "b", "changed"), ("2", "c", "changed"), ("3", "", "missing_in_target"),
                     ("5", "", "missing_in_source"), ("4", "", "missing_in_target")}
    swap = {"missing_in_target": "missing_in_source", "missing_in_source": "missing_in_target"}
    assert back == {(key, column, swap.get(status, status)) for key, column, status in forth}
    assert locate_changes(old, old, "id").count() == 0
