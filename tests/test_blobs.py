import os

import pytest

from ferry.operators.blobs import MissingValueError, audit_blobs, lookup_first, reconcile_blobs
from ferry.plans import blobs
from ferry.session import new_run_dir
from ferry.sources import blobs as sinks
from ferry.sources.blobs import BlobExportError, export_blobs
from pyspark.sql import functions as F
from tests.conftest import same_rows

PAYLOADS = [("a", None), ("b", b""), ("c", b"GIF89a.."), ("d", bytes.fromhex("89504E470D0A1A0A00")),
            ("e", bytes.fromhex("FFD8FFE0")), ("f", b"BM.."), ("g", b"PK\x03\x04"), ("h", b"%PDF")]


def test_classes(spark):
    df = spark.createDataFrame(PAYLOADS, "k string, v binary")
    got = {r.k: r.blob_class for r in audit_blobs(df, "k", "v").collect()}
    assert got == {"a": "null", "b": "empty", "c": "gif", "d": "png", "e": "jpeg", "f": "bmp", "g": "unknown",
                   "h": "unknown"}
    with pytest.raises(TypeError):
        audit_blobs(df.withColumn("v", F.lit("x")), "k", "v")


def test_reconcile_statuses(spark):
    src = spark.createDataFrame([("a", None), ("b", b"1"), ("c", b"2"), ("d", b"")], "k string, v binary")
    tgt = spark.createDataFrame([("a", None), ("b", b"1"), ("c", b"3"), ("e", b"")], "k string, v binary")
    got = {r.k: r.status for r in reconcile_blobs(src, tgt, "k", "v").collect()}
    assert got == {"a": "same", "b": "same", "c": "changed", "d": "missing_in_target", "e": "missing_in_source"}


def test_export_blobs_writes_exact_files(spark):
    rows = [("1", "AB-1", b"\x00\x01"), ("2", "ab-2", b""), ("3", "../x", b"zz")]
    df = spark.createDataFrame(rows, "k string, name string, v binary")
    folder = new_run_dir(spark, "blobs")
    out = {r.k: r.file_name for r in export_blobs(df, "k", "name", "v", folder).collect()}
    assert out == {"1": "ab-1.bin", "2": "ab-2.bin", "3": "___x.bin"}
    for k, _, payload in rows:
        with open(os.path.join(folder, out[k]), "rb") as f:
            assert f.read() == payload
    export_blobs(df, "k", "name", "v", folder)
    assert sorted(os.listdir(folder)) == sorted(out.values())


def test_killed_attempts_and_failed_runs_leave_no_files(spark, monkeypatch):
    def killed_once(staging):
        stage = stager(staging)

        def write(batches):
            from pyspark import TaskContext

            def first() -> bool:  # several tasks may ask at once
                os.makedirs(marks, exist_ok=True)
                try:
                    os.mkdir(f"{marks}/again")
                except FileExistsError:
                    return False
                return True

            for batch in stage(batches):
                if TaskContext.get().attemptNumber() == 0 and first():
                    with open(f"{staging}/left-behind", "wb") as f:
                        f.write(b"half")
                yield batch.assign(verified=intact)
        return write

    stager, marks = sinks._stager, new_run_dir(spark, "marks")
    monkeypatch.setattr(sinks, "_stager", killed_once)
    df = spark.createDataFrame([(str(i), f"n{i}", b"x" * i) for i in range(20)], "k string, name string, v binary")
    folder, intact = new_run_dir(spark, "blobs"), True
    export_blobs(df, "k", "name", "v", folder)
    assert os.path.exists(f"{marks}/again")
    assert sorted(os.listdir(folder)) == sorted(f"n{i}.bin" for i in range(20))
    intact = False
    with pytest.raises(BlobExportError):
        export_blobs(df.withColumn("v", F.lit(b"changed")), "k", "name", "v", folder)
    assert [os.path.getsize(f"{folder}/n{i}.bin") for i in range(20)] == list(range(20))
    assert len(os.listdir(folder)) == 20


def test_export_blobs_refuses_null_and_clashing_names(spark):
    folder = new_run_dir(spark, "blobs")
    with pytest.raises(BlobExportError):
        export_blobs(spark.createDataFrame([("1", "a", None)], "k string, name string, v binary"), "k", "name", "v", folder)
    with pytest.raises(BlobExportError):
        export_blobs(spark.createDataFrame([("1", "a", b"1"), ("2", "A", b"2")], "k string, name string, v binary"),
                     "k", "name", "v", folder)
    assert not os.path.exists(folder)


def test_lookup_first_failures(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, b"x")], "k string, o int, v binary")
    with pytest.raises(MissingValueError):
        lookup_first(df, F.col("k") == "z", ["k", "v"], [F.asc("o")])
    with pytest.raises(MissingValueError):
        lookup_first(df, None, ["k", "v"], [F.asc("o")])
    assert lookup_first(df, None, ["k", "v"], [F.desc("o")]).first().v == b"x"


@pytest.mark.parametrize("name", ["audit_document_blobs", "document_blob_manifest", "export_document_blobs",
                                  "export_summaries_text", "fetch_first_value", "run_source_query"])
def test_jobs_match_sql(spark, root, duck, name):
    same_rows(getattr(blobs, name)(spark, root), duck, getattr(blobs, name.upper() + "_SQL"))


def test_summaries_append(spark, root):
    folder = new_run_dir(spark, "summaries")
    blobs.export_summaries_text(spark, root, folder)
    blobs.export_summaries_text(spark, root, folder)
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    text = "".join(open(os.path.join(folder, f), encoding="utf-8", newline="").read() for f in files)
    values = [r.value for r in blobs.export_summaries_text(spark, root, new_run_dir(spark, "s2")).collect()]
    assert len(text) == 2 * sum(len(v) + 1 for v in values)
