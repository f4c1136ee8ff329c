"""The tilde-separated interchange format: one folder of headerless UTF-8 text files per table.

Export builds each record with column expressions (``ferry.functions.encode``) and writes it with the
text writer, so NULL and the text ``null`` stay distinct and binary comes out as hex; the native CSV
writer cannot do either. The size of each file is bounded, so that a loader can read it whole.

Load splits a file with two regular expressions, or reads a large one in many tasks (``textfiles``): records are runs of quoted
values (which may hold line breaks) or unquoted characters up to ``\\n`` or ``\\r\\n``; fields are
quoted values with doubled quotes, or runs without ``~`` and ``"``. Quotes survive the split, so bare
``null`` (NULL) and quoted ``"null"`` (text) stay distinct. Every record is checked: the record
matches must consume the whole file, the fields the whole record, the field count must equal the
declared column count, and each field must decode under its declared type.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferry.functions.decode import decode_field
from ferry.functions.encode import FIELD_SEPARATOR, encode_record
from ferry.sources.textfiles import fill_files, largest_file, split_large_files
from ferry.spec import TableSpec

RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)*+\r?\n'
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^~"\r\n]*+)~'


class LoadError(RuntimeError):
    """A folder held a malformed record; nothing from it was loaded."""

    def __init__(self, table: str, bad_records: int, file: str | None):
        super().__init__(f"{table}: {bad_records} malformed record(s), first in {file}")
        self.table = table
        self.bad_records = bad_records
        self.file = file


# No interchange file is larger, unless a single record is, so one task can hold a whole file in memory.
MAX_FILE_BYTES = 64 * 1024 * 1024


def encode_table(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``record``, the row encoded as one interchange line."""
    return df.select(*keep, encode_record(spec).alias("record"))


def export_table(df: DataFrame, spec: TableSpec, path: str, line_sep: str = "\n",
                 max_file_bytes: int = MAX_FILE_BYTES) -> int:
    """Write ``df`` as an interchange folder at ``path``: one record per row, each ending with
    ``line_sep``. Column order follows the spec. Returns the number of records written, counted
    while writing. No file exceeds ``max_file_bytes``, except one with a single larger record."""
    seen = Observation(f"export_{spec.name}_{uuid.uuid4().hex[:8]}")
    encoded = encode_table(df, spec).observe(seen, F.count(F.lit(1)).alias("rows"))
    write_records(encoded, path, line_sep, max_file_bytes)
    return int(seen.get["rows"])


def write_records(records: DataFrame, path: str, line_sep: str = "\n", max_file_bytes: int = MAX_FILE_BYTES,
                  mode: str = "overwrite") -> None:
    """Write encoded records (the only column) as text files of bounded size."""
    (fill_files(records, line_sep, max_file_bytes).write.mode(mode).option("lineSep", line_sep)
     .option("maxRecordsPerFile", 1).text(path))


def _record_body(match: Column) -> Column:
    """A record match without its terminator (``\\n`` or ``\\r\\n``)."""
    n = F.length(match)
    cut = F.when(F.substring(match, -2, 2) == F.lit("\r\n"), 2).otherwise(1)
    return F.substring(match, F.lit(1), n - cut)


def _total_length(matches: Column) -> Column:
    return F.aggregate(matches, F.lit(0).cast("bigint"), lambda acc, m: acc + F.length(m))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``_file, value``: each file of a folder as one whole text value."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("_file"), F.col("value"))


def parse_interchange(spark: SparkSession, path: str, spec: TableSpec, max_whole_bytes: int = 2 * MAX_FILE_BYTES,
                      empty_binary_is_null: bool = False) -> DataFrame:
    """Typed rows of an interchange folder or file, bound by position to the spec, plus ``_file`` and
    ``_valid`` (false for a malformed record, or for every record of a file that does not parse to
    its end). Files up to ``max_whole_bytes`` are read whole; larger ones are split over many tasks."""
    if largest_file(spark, path) > max_whole_bytes:
        return parse_records(split_large_files(spark, path), spec, empty_binary_is_null)
    return parse_records(split_records(read_files(spark, path)), spec, empty_binary_is_null)


def split_records(files: DataFrame) -> DataFrame:
    """``_file, _file_ok, record``: the records of whole-file texts, terminators removed."""
    matched = files.select(
        "_file", F.regexp_extract_all("value", F.lit(RECORD_PATTERN), 0).alias("_records"),
        F.length("value").alias("_size"))
    checked = matched.select(
        "_file", "_records", (_total_length(F.col("_records")) == F.col("_size")).alias("_file_ok"))
    # Only the file name and its check travel with each exploded record, never the file's record list.
    # A file cut off inside its first record has none, but must not pass for an empty one.
    records = (checked.select("_file", "_file_ok", F.explode_outer("_records").alias("_match"))
               .where(F.col("_match").isNotNull() | ~F.col("_file_ok")))
    return records.select("_file", "_file_ok", _record_body(F.col("_match")).alias("record"))


def parse_files(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of whole-file texts (columns ``_file, value``); see ``parse_interchange``."""
    return parse_records(split_records(files), spec)


def parse_records(records: DataFrame, spec: TableSpec, empty_binary_is_null: bool = False) -> DataFrame:
    """Typed rows of separated records (``_file, _file_ok, record``); see ``parse_interchange``."""
    n = len(spec.columns)
    fields = records.select(
        "_file", "_file_ok", F.concat(F.col("record"), F.lit(FIELD_SEPARATOR)).alias("_line"),
    ).select(
        "_file", "_file_ok", F.length("_line").alias("_line_size"),
        F.regexp_extract_all("_line", F.lit(FIELD_PATTERN), 1).alias("_fields"),
    )
    decoded, checks = [], []
    for i, c in enumerate(spec.columns):
        value, valid = decode_field(F.get(F.col("_fields"), i), c, empty_binary_is_null)
        decoded.append(value.alias(c.name))
        checks.append(valid)
    # Each field was matched with its separator, so the fields consume their lengths plus one each.
    consumed = _total_length(F.col("_fields")) + F.size("_fields")
    shape_ok = (F.size("_fields") == n) & (consumed == F.col("_line_size"))
    valid = F.col("_file_ok") & shape_ok
    for check in checks:
        valid = valid & check
    guarded = fields.select("_file", F.coalesce(valid, F.lit(False)).alias("_valid"), "_fields")
    return guarded.select(
        *[F.when(F.col("_valid"), d).alias(c.name) for d, c in zip(decoded, spec.columns)],
        "_file", "_valid")


@dataclass
class LoadResult:
    table: str
    status: str
    rows_loaded: int
    bad_records: int
    failed_file: str | None


def load_table(spark: SparkSession, path: str, spec: TableSpec, target, table: str | None = None,
               raise_on_error: bool = True, max_whole_bytes: int = 2 * MAX_FILE_BYTES,
               empty_binary_is_null: bool = False) -> LoadResult:
    """Load an interchange folder or file into ``target`` (a ``TargetDatabase``) as one table.

    Rows are decoded and written to a staging table in a single pass while the malformed records are
    counted; only when there are none is the staging table renamed into place. A damaged folder leaves
    the target untouched and reports its first bad file.
    """
    name = table or spec.name
    parsed = parse_interchange(spark, path, spec, max_whole_bytes, empty_binary_is_null)
    seen = Observation(f"load_{name}_{uuid.uuid4().hex[:8]}")
    observed = parsed.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_valid")).alias("bad"),
                              F.min(F.when(~F.col("_valid"), F.col("_file"))).alias("bad_file"))
    staged = f"{name}__load"
    target.write(staged, observed.select(*spec.column_names))
    stats = seen.get
    if stats["bad"]:
        target.drop(staged)
        if raise_on_error:
            raise LoadError(name, stats["bad"], stats["bad_file"])
        return LoadResult(name, "failed", 0, stats["bad"], stats["bad_file"])
    target.commit(staged, name)
    return LoadResult(name, "loaded", stats["rows"], 0, None)


def read_interchange_native(spark: SparkSession, path: str, spec: TableSpec, line_sep: str | None = None) -> DataFrame:
    """Read interchange files with Spark's CSV reader, for single files too large to hold in memory.

    The CSV parser streams through each file, so memory stays bounded whatever the file size. It
    cannot tell the quoted text ``"null"`` from NULL: both come back as NULL, which is the one
    difference from ``load_table``. Give ``line_sep`` (the files' record terminator): without it the
    reader accepts either terminator but turns a CRLF inside a value into LF. Malformed records fail
    the read. Non-text fields are decoded and checked as ``load_table`` does.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = (reader.schema(", ".join(f"`{c.name}` string" for c in spec.columns))
           .option("sep", FIELD_SEPARATOR).option("quote", '"').option("escape", '"')
           .option("nullValue", "null").option("emptyValue", "").option("multiLine", True)
           .option("mode", "FAILFAST").option("header", False).csv(path))
    cols = []
    for c in spec.columns:
        if c.is_quoted_text:
            cols.append(F.col(c.name).alias(c.name))
            continue
        token = F.coalesce(F.col(c.name), F.lit("null"))
        value, valid = decode_field(token, c)
        failure = F.raise_error(F.lit(f"{spec.name}.{c.name}: a field does not match its declared type"))
        cols.append(F.when(valid, value).otherwise(failure.cast(c.dtype)).alias(c.name))
    return raw.select(*cols)
