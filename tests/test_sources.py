import os
import uuid

import pytest
from pyspark.sql import functions as F

from ferry.plans.catalog import read_source
from ferry.sources import jdbc
from ferry.sources.target import TargetDatabase


def derby_url():
    # An in-memory embedded database private to this process: no server and no port.
    return f"jdbc:derby:memory:ferry{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_partitioned_scan_reads_every_row(spark, root):
    url = derby_url()
    person = read_source(spark, root, "person").select("businessentityid", "lastname", "emailpromotion")
    jdbc.write_table(person, url, "PERSON", mode="overwrite")
    back = jdbc.scan_table(spark, url, "PERSON", partition_column="businessentityid", num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert jdbc.count_rows(spark, url, "PERSON") == person.count()
    assert back.toDF(*person.columns).exceptAll(person).count() == 0
    # Narrow bounds shape the split only; rows outside them are still read.
    narrow = jdbc.scan_table(spark, url, "PERSON", partition_column="businessentityid", num_partitions=3,
                             lower=10, upper=20)
    assert narrow.count() == person.count()


def test_jdbc_query_returns_all_rows(spark, root):
    url = derby_url()
    person = read_source(spark, root, "person").select("businessentityid", "emailpromotion")
    jdbc.write_table(person, url, "P2", mode="overwrite")
    got = jdbc.scan_query(spark, url, 'SELECT "businessentityid" FROM P2 WHERE "emailpromotion" = 1',
                          partition_column="businessentityid", num_partitions=2)
    assert got.count() == person.where(F.col("emailpromotion") == 1).count()


def test_target_replace_keeps_old_table_when_check_fails(spark):
    target = TargetDatabase.fresh(spark, "target_test")
    target.write("t", spark.range(3))
    try:
        target.replace("t", spark.range(5), lambda df: (_ for _ in ()).throw(ValueError("bad")))
    except ValueError:
        pass
    assert target.read("t").count() == 3
    assert not target.exists("t__new")
    target.replace("t", spark.range(7))
    assert target.read("t").count() == 7
    assert sorted(target.tables()) == ["t"]


def test_target_never_drops_foreign_tables(spark):
    first = TargetDatabase.fresh(spark, "target_owner")
    first.write("kept", spark.range(2))
    second = TargetDatabase(spark, first.name, first.location)
    try:
        second.drop("kept")
        raise AssertionError("drop of a table from another run must be refused")
    except PermissionError:
        pass
    assert os.path.isdir(os.path.join(first.location, "kept"))


def test_migration_from_a_database(spark, root):
    from ferry.plans.migration import jdbc_reader, migrate_tables

    url = derby_url()
    for name in ("employee", "refcode"):
        jdbc.write_table(read_source(spark, root, name), url, name.upper(), mode="overwrite")
    read = jdbc_reader(spark, url, partition_columns={"employee": "businessentityid"}, num_partitions=3)
    target = TargetDatabase.fresh(spark, "from_db")
    report = {r.table_name: (r.source_rows, r.target_rows, r.status) for r in
              migrate_tables(spark, None, target, ["employee", "refcode"], read=read).collect()}
    for name in ("employee", "refcode"):
        n = read_source(spark, root, name).count()
        assert report[name] == (n, n, "ok")
        source = read_source(spark, root, name)
        assert target.read(name).exceptAll(source).count() == 0 and source.exceptAll(target.read(name)).count() == 0


@pytest.mark.parametrize("stopped_at", [0, 1, 2])
def test_a_stopped_replacement_leaves_a_complete_table(spark, monkeypatch, stopped_at):
    earlier = TargetDatabase.fresh(spark, "stopped")
    earlier.write("t", spark.range(3))
    target = TargetDatabase(spark, earlier.name, earlier.location)
    renames, rename = [], TargetDatabase.rename

    def stop(self, old, new):
        if len(renames) == stopped_at:
            raise KeyboardInterrupt  # as when the process ends: nothing is cleaned up
        renames.append(new)
        rename(self, old, new)

    monkeypatch.setattr(TargetDatabase, "rename", stop)
    if stopped_at < 2:
        with pytest.raises(KeyboardInterrupt):
            target.replace("t", spark.range(7))
    else:
        target.replace("t", spark.range(7))
    monkeypatch.undo()
    opened = TargetDatabase(spark, earlier.name, earlier.location)
    assert opened.read("t").count() == (3 if stopped_at < 2 else 7)
    assert [opened.read(t).count() for t in opened.replaced_tables()] == ([] if stopped_at < 2 else [3])
    opened.replace("t", spark.range(9))
    assert opened.read("t").count() == 9 and "t" in opened.tables()
