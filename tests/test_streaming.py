import os
import shutil

from pyspark.sql import functions as F

from ferry.plans.catalog import TABLES, read_source
from ferry.session import new_run_dir
from ferry.sources.interchange import encode_table, export_table
from ferry.streaming import jobs


def _files(spark, root, table, n=4):
    folder = new_run_dir(spark, f"{table}-in")
    read_source(spark, root, table).repartition(n).write.parquet(folder)
    return folder


def test_stream_audit_equals_batch_after_restart(spark, root):
    spec = TABLES["billofmaterials"]
    source = _files(spark, root, "billofmaterials")
    work = new_run_dir(spark, "audit")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    jobs.stream_bom_audit(spark, source, spec, out, ck, files_per_batch=1, one_batch=True)
    first = {r.rule_name: r.violations for r in jobs.bom_audit_totals(spark, out).collect()}
    jobs.stream_bom_audit(spark, source, spec, out, ck, files_per_batch=1)
    jobs.stream_bom_audit(spark, source, spec, out, ck, files_per_batch=1)
    assert len(os.listdir(os.path.join(out, "rules"))) == 4 and sum(first.values()) >= 0
    got = {r.rule_name: r.violations for r in jobs.bom_audit_totals(spark, out).collect()}
    bom = read_source(spark, root, "billofmaterials")
    expected_keys = bom.groupBy("billofmaterialsid").count().where("count > 1").agg(F.sum(F.col("count") - 1)).first()[0]
    assert got["bom_primary_key"] == (expected_keys or 0)
    batch = {r.name: bom.where(r.column() == F.lit(False)).count() for r in spec.checks}
    assert all(got[name] == batch[name] for name in jobs.BOM_RULES)


def test_stream_export_has_each_record_once(spark, root):
    spec = TABLES["techdoc"]
    source = _files(spark, root, "techdoc")
    work = new_run_dir(spark, "export")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    jobs.stream_export(spark, source, spec, out, ck, files_per_batch=1, one_batch=True)
    partial = jobs.exported_records(spark, out, "documentnode").count()
    assert 0 < partial < read_source(spark, root, "techdoc").count()
    jobs.stream_export(spark, source, spec, out, ck, files_per_batch=1)
    jobs.stream_export(spark, source, spec, out, ck, files_per_batch=1)
    got = jobs.exported_records(spark, out, "documentnode")
    expected = encode_table(read_source(spark, root, "techdoc"), spec, ("documentnode",))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_load_quarantines_bad_files(spark, root):
    spec = TABLES["techdoc"]
    work = new_run_dir(spark, "load")
    staged, watch = os.path.join(work, "staged"), os.path.join(work, "watch")
    export_table(read_source(spark, root, "techdoc").repartition(3), spec, staged)
    os.makedirs(watch)
    target, quarantine, ck = (os.path.join(work, d) for d in ("target", "quarantine", "ck"))
    for name in sorted(f for f in os.listdir(staged) if f.startswith("part-")):
        shutil.copy(os.path.join(staged, name), os.path.join(watch, name))
        jobs.stream_load(spark, watch, spec, target, quarantine, ck)
    # A made-up damaged file: one record with an extra field.
    with open(os.path.join(watch, "damaged.txt"), "w", encoding="utf-8") as f:
        f.write("/x/~null\n")
    jobs.stream_load(spark, watch, spec, target, quarantine, ck)
    loaded = jobs.loaded_rows(spark, target, spec)
    source = read_source(spark, root, "techdoc")
    assert loaded.exceptAll(source).count() == 0 and source.exceptAll(loaded).count() == 0
    assert spark.read.parquet(quarantine).count() == 1


def test_stream_audit_of_any_table(spark, root):
    spec = TABLES["person"]
    source = _files(spark, root, "person")
    work = new_run_dir(spark, "person-audit")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    jobs.stream_audit(spark, source, spec, out, ck, files_per_batch=2)
    got = {r.rule_name: r.violations for r in jobs.audit_totals(spark, out, spec, "person_primary_key").collect()}
    person = read_source(spark, root, "person")
    for rule in spec.checks:
        assert got[rule.name] == person.where(rule.column() == F.lit(False)).count()
    assert got["person_primary_key"] == person.count() - person.select("businessentityid").distinct().count()
