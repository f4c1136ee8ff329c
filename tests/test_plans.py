"""Plan shapes that matter at scale: pushed filters, pruned columns, no Python in hot paths, sorted
range files."""

import os

import pyarrow.parquet as pq

from ferry.operators.graph import valid_at
from ferry.operators.hierarchy import subtree
from ferry.plans.catalog import TABLES, read_source
from ferry.session import new_run_dir
from ferry.sources.interchange import encode_table, export_table, parse_interchange
from tests.conftest import same_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filter_reaches_the_scan_and_columns_are_pruned(spark, root):
    bom = read_source(spark, root, "billofmaterials")
    plan = plan_of(valid_at(bom, "2020-06-01 00:00:00").select("productassemblyid", "componentid"))
    assert "PushedFilters: [IsNotNull(startdate), LessThanOrEqual(startdate" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "modifieddate" not in read_schema and "unitmeasurecode" not in read_schema


def test_subtree_prefix_filter_is_pushed(spark, root):
    plan = plan_of(subtree(read_source(spark, root, "techdoc"), "documentnode", "/1/"))
    assert "StringStartsWith(documentnode,/1/)" in plan


def test_encoding_and_decoding_stay_in_the_jvm(spark, root):
    spec = TABLES["techdoc"]
    docs = read_source(spark, root, "techdoc")
    path = new_run_dir(spark, "plan")
    export_table(docs, spec, path)
    for df in (encode_table(docs, spec), parse_interchange(spark, path, spec)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_name_index_files_cover_disjoint_sorted_ranges(spark, root):
    people = read_source(spark, root, "person").select("lastname", "firstname", "middlename", "businessentityid")
    from ferry.operators.layout import sorted_projection
    folder = new_run_dir(spark, "index")
    sorted_projection(people, ["lastname", "firstname", "middlename", "businessentityid"],
                      partitions=4).write.parquet(folder)
    ranges = []
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            stats = pq.ParquetFile(os.path.join(folder, f)).metadata.row_group(0).column(0).statistics
            ranges.append((stats.min, stats.max))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_index_keeps_descending_keys_and_included_columns(spark):
    from ferry.operators.layout import sorted_projection
    df = spark.createDataFrame([(1, 5, "a", 0), (1, 9, "b", 0), (0, None, "c", 0), (0, 3, "d", 0), (2, 2, "e", 1)],
                               "k int, at int, v string, gone int")
    index = sorted_projection(df, ["k", "at desc"], include=["v"], where=df.gone == 0, partitions=1)
    assert index.columns == ["k", "at", "v"]
    assert [r.v for r in index.collect()] == ["d", "c", "b", "a"]


def test_missing_table_is_reported_and_others_move(spark, root, tmp_path):
    from ferry.plans.migration import migrate_tables
    from ferry.sources.target import TargetDatabase
    (tmp_path / "refcode.parquet").symlink_to(os.path.join(root, "refcode.parquet"))
    report = migrate_tables(spark, str(tmp_path), TargetDatabase.fresh(spark, "partial"), ["refcode", "person"])
    assert {r.table_name: r.status for r in report.collect()} == {"refcode": "ok", "person": "failed"}


def test_new_audit_and_index_match_sql(spark, root, duck):
    from ferry.plans import audits, mutations
    for name in ("pricestaging", "salesperson", "store", "businessentitycontact"):
        duck.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    same_rows(audits.audit_cast_fit(spark, root), duck, audits.AUDIT_CAST_FIT_SQL)
    same_rows(mutations.current_component_index(spark, root), duck, mutations.CURRENT_COMPONENT_INDEX_SQL)
