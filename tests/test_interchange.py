import datetime as dt
import os
import random
import uuid
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from ferry.functions.encode import encode_record
from ferry.plans import interchange
from ferry.session import new_run_dir
from ferry.sources.interchange import LoadError, export_table, load_table
from ferry.sources.target import TargetDatabase
from ferry.spec import ColumnSpec, TableSpec
from tests.conftest import same_rows

SPEC = TableSpec("test", "sample", (
    ColumnSpec("id", "bigint", "int"),
    ColumnSpec("txt", "string", "nvarchar(max)"),
    ColumnSpec("code", "string", "nchar(3)"),
    ColumnSpec("guid", "string", "uniqueidentifier"),
    ColumnSpec("flag", "boolean", "bit"),
    ColumnSpec("amount", "decimal(19,4)", "money"),
    ColumnSpec("at", "timestamp_ntz", "datetime"),
    ColumnSpec("day", "date", "date"),
    ColumnSpec("blob", "binary", "varbinary(max)"),
))

# Made-up hostile values: separators, quotes, the text null, line breaks of both kinds, Cyrillic.
HOSTILE = ["", "null", "NULL", "a~b", 'a"b', '""', "line\nbreak", "crlf\r\nbreak", " outer ", "ends\\",
           "Привет", "~", '"', "\r", "x\n"]


def sample_rows():
    rows = []
    for i, text in enumerate(HOSTILE + [None]):
        rows.append((i, text, "EA " if i % 2 else None, "ABCDEF01-2345-6789-ABCD-EF0123456789",
                     bool(i % 2) if i % 3 else None, Decimal("-0.2150") if i % 2 else Decimal("12.5000"),
                     dt.datetime(2024, 2, 29, 12, 0, 0, 123000) if i % 4 else None, dt.date(2024, 2, 29),
                     bytes([0, 255, i]) if i % 5 else (b"" if i % 2 else None)))
    return rows


def frame(spark):
    return spark.createDataFrame(sample_rows(), SPEC.ddl)


def test_field_encoding(spark):
    df = spark.createDataFrame([(1, None, "", "null", True, Decimal("1"), dt.datetime(2024, 2, 29, 12), None, b"\x00\xff")],
                               SPEC.ddl)
    record = df.select(encode_record(SPEC)).first()[0]
    assert record == '1~null~""~null~1~1.0000~2024-02-29 12:00:00.000~null~\\x00ff'
    empty = spark.createDataFrame([(2, '"null"', "a~b", "G", False, None, None, None, b"")], SPEC.ddl)
    assert empty.select(encode_record(SPEC)).first()[0] == '2~"""null"""~"a~b"~G~0~null~null~null~\\x'


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
@pytest.mark.parametrize("whole", [0, 1 << 30])
def test_hostile_values_round_trip(spark, line_sep, whole):
    df = frame(spark)
    path = new_run_dir(spark, "rt")
    export_table(df, SPEC, path, line_sep=line_sep, max_file_bytes=500)
    target = TargetDatabase.fresh(spark, "rt")
    result = load_table(spark, path, SPEC, target, max_whole_bytes=whole)
    back = target.read("sample")
    assert result.rows_loaded == df.count()
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def _write(spark, text):
    path = new_run_dir(spark, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


GOOD = '1~"a"~"EA "~G~1~1.0000~2024-02-29 12:00:00.000~2024-02-29~\\x00ff\n'


@pytest.mark.parametrize("text", [
    '1~"a~"EA "~G~1~1.0000~2024-02-29 12:00:00.000~2024-02-29~\\x00ff\n',      # unclosed quote
    GOOD.replace("\n", "~null\n"),                                             # extra field
    '1~"a"~"EA "~G~1~1.0000~2024-02-29 12:00:00.000~2024-02-29\n',             # missing field
    GOOD.replace("\\x00ff", "\\x0"),                                           # odd hex
    GOOD.replace("\\x00ff", "\\x0g"),                                          # bad digit
    GOOD.replace('"a"', "a"),                                                  # unquoted text
    GOOD.replace("~1~1.0000", "~2~1.0000"),                                    # bad boolean
    GOOD.replace("2024-02-29~", "2024-02-30~"),                                # impossible date
    GOOD + '2~"b"',                                                            # no terminator
    GOOD + "\n",                                                               # empty record
])
def test_malformed_folder_fails_whole(spark, text):
    path = _write(spark, GOOD + text)
    target = TargetDatabase.fresh(spark, "bad")
    with pytest.raises(LoadError) as err:
        load_table(spark, path, SPEC, target)
    assert "part-0.txt" in str(err.value)
    assert target.tables() == []


def test_clean_handwritten_folder_loads(spark):
    target = TargetDatabase.fresh(spark, "good")
    result = load_table(spark, _write(spark, GOOD + GOOD.replace("1~", "2~", 1)), SPEC, target)
    assert result.status == "loaded" and result.rows_loaded == 2


@pytest.mark.parametrize("name", ["export_document", "export_person", "export_product", "export_billofmaterials",
                                  "export_employee", "export_address", "load_document", "load_person",
                                  "load_billofmaterials"])
def test_jobs_match_sql(spark, root, duck, name):
    same_rows(getattr(interchange, name)(spark, root), duck, getattr(interchange, name.upper() + "_SQL"))


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab~"\n\r \\йn')), max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, st.one_of(st.none(), st.binary(max_size=6))), min_size=1, max_size=8),
       st.sampled_from(["\n", "\r\n"]))
def test_round_trip_property(spark, values, line_sep):
    spec = TableSpec("test", "prop", (ColumnSpec("id", "bigint", "int"), ColumnSpec("t", "string", "nvarchar(max)"),
                                     ColumnSpec("b", "binary", "varbinary(max)")))
    df = spark.createDataFrame([(i, t, b) for i, (t, b) in enumerate(values)], spec.ddl)
    path = new_run_dir(spark, f"prop-{uuid.uuid4().hex[:6]}")
    export_table(df, spec, path, line_sep=line_sep)
    target = TargetDatabase.fresh(spark, "prop")
    load_table(spark, path, spec, target)
    back = target.read("prop")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_type_class_encoders(spark):
    from ferry.functions.encode import (encode_binary_columns, encode_scalar_columns, encode_text_columns,
                                        encode_timestamp_columns)
    df = frame(spark).where("id = 1")
    assert encode_text_columns(df, SPEC).first().txt == '"null"'
    assert encode_timestamp_columns(df, SPEC).first().at == "2024-02-29 12:00:00.123"
    assert encode_binary_columns(df, SPEC).first().blob == "\\x00ff01"
    row = encode_scalar_columns(df, SPEC).first()
    assert (row.id, row.flag, row.amount, row.day) == ("1", "1", "-0.2150", "2024-02-29")


def test_no_file_exceeds_its_bound_but_for_one_large_record(spark):
    from ferry.sources.interchange import write_records
    sizes = [10, 900, 80, 1200, 5, 5, 5, 990, 1, 400, 400, 400]
    path = new_run_dir(spark, "bounded")
    write_records(spark.createDataFrame([("é" * (n // 2) + "x" * (n % 2),) for n in sizes], "record string").coalesce(1), path, "\r\n", 1000)
    files = spark.read.text(path, wholetext=True).select(F.octet_length("value"), F.regexp_count("value", F.lit("\r\n"))).collect()
    assert sum(n for n, _ in files) == sum(sizes) + 2 * len(sizes) and sum(r for _, r in files) == len(sizes)
    assert all(n <= 1000 or r == 1 for n, r in files) and len(files) == 6


def test_filling_holds_a_file_only_once():
    import tracemalloc

    import pyarrow as pa

    from ferry.sources.textfiles import _fill
    size, text = 8 << 20, "e" * 1000
    batches = (pa.RecordBatch.from_arrays([pa.array([text] * 1000)], ["record"]) for _ in range(30))
    tracemalloc.start()
    try:
        file = next(_fill("\n", size)(batches))
        assert tracemalloc.get_traced_memory()[1] < 1.5 * size
    finally:
        tracemalloc.stop()
    assert file.column(0).to_pylist() == ["\n".join([text] * (size // 1001))]


def test_a_written_file_is_let_go_before_the_next_is_filled():
    import tracemalloc

    import pyarrow as pa

    from ferry.sources.textfiles import _fill
    size, text = 8 << 20, "e" * 1000
    batches = (pa.RecordBatch.from_arrays([pa.array([text] * 1000)], ["record"]) for _ in range(60))
    written = 0
    tracemalloc.start()
    try:
        for file in _fill("\n", size)(batches):  # holds each batch until the next one comes
            written += file.num_rows
        assert tracemalloc.get_traced_memory()[1] < 1.5 * size
    finally:
        tracemalloc.stop()
    assert written == 8


def test_large_records_are_not_held_beside_their_file():
    import pyarrow as pa

    from ferry.sources.textfiles import _fill
    texts = [letter * (1 << 20) for letter in "abcdefghijklmnopqrstuvwx"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["record"])
    usual = pa.default_memory_pool()
    counted = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(counted)
    try:
        files = list(_fill("\r\n", 64 << 20)(iter([batch])))
        assert counted.max_memory() < 4 << 20
    finally:
        pa.set_memory_pool(usual)
    assert [file.column(0).to_pylist() for file in files] == [["\r\n".join(texts)]]


def test_one_file_is_split_over_many_tasks(spark):
    from ferry.sources.textfiles import split_large_files
    draw = random.Random(4)
    pieces = ["a", "~", '""', "\n", "\r\n", "é", "text "]
    records = [f'{i}~"{"".join(draw.choices(pieces, k=draw.choice([1, 5, 400])))}"~x' for i in range(3000)]
    good, cut, open_quote = "\r\n".join(records) + "\r\n", "\r\n".join(records[:50]), '1~"a"~x\n2~"b~x\n3~"c"~x\n'
    path = new_run_dir(spark, "split")
    os.makedirs(path)
    for name, text in (("good", good), ("cut", cut), ("open", open_quote)):
        with open(os.path.join(path, f"{name}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(path, lineSep="\n").rdd.getNumPartitions() > 20
        rows = split_large_files(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert sorted(r.record for r in rows if r._file_ok) == sorted(records)
    assert sorted(os.path.basename(r._file) for r in rows if not r._file_ok) == ["cut.txt", "open.txt"]


def test_splitting_a_file_does_not_shuffle_its_lines(spark):
    from ferry.sources.textfiles import split_large_files
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with files too large to broadcast
    try:
        rows = split_large_files(spark, _write(spark, GOOD * 3))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r.record for r in rows.collect()] == [GOOD[:-1]] * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_file_cut_inside_its_first_record_fails(spark):
    from ferry.sources.interchange import parse_interchange
    path = _write(spark, GOOD[:10])
    assert [r["_valid"] for r in parse_interchange(spark, path, SPEC).collect()] == [False]


def test_zoneless_times_ignore_the_session_zone(spark):
    from ferry.functions.encode import encode_timestamp_columns
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = frame(spark).withColumn("at", F.lit("2024-03-10 02:30:00.12").cast("timestamp_ntz"))
        assert {r["at"] for r in encode_timestamp_columns(df, SPEC).collect()} == {"2024-03-10 02:30:00.120"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
def test_native_reader_matches_except_for_quoted_null(spark, line_sep):
    from ferry.sources.interchange import read_interchange_native
    df = frame(spark)
    path = new_run_dir(spark, "native")
    export_table(df, SPEC, path, line_sep=line_sep)
    back = read_interchange_native(spark, path, SPEC, line_sep)
    # Quoted "null" is read as NULL by the CSV reader; everything else comes back exactly.
    expected = df.withColumn("txt", F.when(F.col("txt") == "null", F.lit(None)).otherwise(F.col("txt")))
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_native_reader_refuses_mistyped_fields(spark):
    from ferry.sources.interchange import read_interchange_native
    path = _write(spark, GOOD.replace("~1~1.0000", "~2~1.0000"))
    with pytest.raises(Exception, match="declared type"):
        read_interchange_native(spark, path, SPEC, "\n").collect()
