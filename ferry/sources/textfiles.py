"""Text files of bounded size, and single large text files read by many tasks.

Records may hold line breaks inside quotes, so neither a file's size nor its records follow from counting lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.session import new_run_dir

#: Bytes of records that are joined at a time: large records must not be held a second time beside their file.
_JOINED = 1 << 20
_NOTHING = pa.RecordBatch.from_arrays([pa.array([], pa.string())], ["value"])


def fill_files(records: DataFrame, line_sep: str, max_bytes: int) -> DataFrame:
    """One row for each file to write: ``value``, its records joined by ``line_sep``.

    A file ends before the record that would take it over ``max_bytes`` of UTF-8, terminators included. Only a file with
    a single larger record exceeds the bound. Write the rows with ``maxRecordsPerFile`` set to 1.
    """
    return records.select(records.columns[0]).mapInArrow(_fill(line_sep, max_bytes), "value string")


def _fill(line_sep: str, max_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = line_sep.encode()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One growing buffer of UTF-8, handed on as it is: a file is held once, and no record becomes a Python object.
        held = bytearray()
        for batch in batches:
            records = batch.column(0)
            ends = np.cumsum(pc.binary_length(records).to_numpy() + len(end))
            start = 0
            while start < len(records):
                stop = _reach(ends, start, max_bytes - len(held))
                if stop <= start:
                    if held:
                        file, held = _file(held, end), bytearray()
                        yield file
                        # Whoever takes the batches keeps the last one until the next comes: let go of the file before filling another.
                        del file
                        yield _NOTHING
                        continue
                    stop = start + 1  # a single larger record
                while start < stop:
                    upto = min(max(_reach(ends, start, _JOINED), start + 1), stop)
                    _append(held, records[start:upto], end)
                    start = upto
        if held:
            yield _file(held, end)
    return fill


def _reach(ends: np.ndarray, start: int, size: int) -> int:
    """The first record that no longer fits when those from ``start`` on fill ``size`` bytes."""
    return int(np.searchsorted(ends, (int(ends[start - 1]) if start else 0) + size, side="right"))


def _append(held: bytearray, records: pa.Array, end: bytes) -> None:
    """Add records, each with its terminator."""
    rows = pa.ListArray.from_arrays(pa.array([0, len(records)], pa.int32()), records.cast(pa.binary()))
    held += pc.binary_join(rows, end)[0].as_buffer()
    held += end


def _file(held: bytearray, end: bytes) -> pa.RecordBatch:
    """The file as one value, without the last terminator, which the writer adds."""
    places = pa.py_buffer(np.array([0, len(held) - len(end)], np.int32))
    return pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(1, places, pa.py_buffer(held))], ["value"])


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file under ``path``, from the listing alone; 0 without files."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def split_large_files(spark: SparkSession, path: str) -> DataFrame:
    """``_file``, ``_file_ok`` and ``record`` of quoted text files of any size, each read by many tasks.

    Tasks read blocks of lines and number the line breaks by the quotes before them in their block. Once the quotes of
    all blocks are counted, their running parity tells which line breaks end records and which belong to values. Only
    records with line breaks inside, or across two blocks, are put together by a shuffle. A file that ends inside a
    quote or without a line break is damaged: it gives one row, with a NULL record.
    """
    source = spark.read.text(path, lineSep="\n")
    located = source.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                            F.col("_metadata.file_size").alias("_size"), "value")
    # Written once: how a file is cut into blocks may differ from one read to the next.
    lines = located.mapInArrow(_number_lines, "_file string, _block long, _size long, _at long, _turns long, _turn boolean, value string")
    folder = new_run_dir(spark, "lines")
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    whole = Window.partitionBy("_file")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row a block, so these windows run over few rows.
    blocks = lines.groupBy("_file", "_block").agg(
        F.count_if("_turn").alias("turns"), F.sum(F.octet_length("value") + 1).alias("bytes"), F.first("_size").alias("size")).select(
        "_file", "_block", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("_before"),
        ((F.sum("turns").over(whole) % 2 == 0) & (F.sum("bytes").over(whole) == F.col("size"))).alias("_file_ok"))
    # Spark can't tell how few blocks there are, and would shuffle every line to join them.
    placed = lines.join(F.broadcast(blocks), ["_file", "_block"]).withColumn("_turns", F.col("_turns") + F.col("_before"))
    sound, inside = placed.filter("_file_ok"), (F.col("_turns") % 2 == 1) | F.col("_turn")
    # The line that opens a quote and those up to its end have seen 2n and 2n + 1 such lines before them.
    parts = sound.filter(inside).groupBy("_file", F.floor(F.col("_turns") / 2)).agg(
        F.array_sort(F.collect_list(F.struct("_block", "_at", "value"))).alias("parts"))
    records = sound.filter(~inside).select("_file", "value").unionByName(
        parts.select("_file", F.array_join(F.col("parts.value"), "\n").alias("value")))
    body = F.when(F.col("value").endswith("\r"), F.substring("value", F.lit(1), F.length("value") - 1)).otherwise(F.col("value"))
    damaged = blocks.filter(~F.col("_file_ok")).select("_file").distinct()
    return records.select("_file", F.lit(True).alias("_file_ok"), body.alias("record")).unionByName(
        damaged.select("_file", F.lit(False).alias("_file_ok"), F.lit(None).cast("string").alias("record")))


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's place in its block, how many lines before it there have an odd number of quotes, and if it has one."""
    of, lines, turns = None, 0, 0
    for batch in batches:
        odd = pc.count_substring(batch["value"], '"').to_numpy() % 2 == 1
        files, blocks = batch["_file"].dictionary_encode().indices.to_numpy(), batch["_block"].to_numpy()
        starts = np.flatnonzero((np.diff(files, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0))
        at, before = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            block = batch["_file"][start].as_py(), int(blocks[start])
            if block != of:
                of, lines, turns = block, 0, 0
            at[start:end] = np.arange(lines, lines + end - start)
            before[start:end] = turns + np.cumsum(odd[start:end]) - odd[start:end]
            lines, turns = lines + end - start, turns + int(odd[start:end].sum())
        columns = [batch["_file"], batch["_block"], batch["_size"], *map(pa.array, (at, before, odd)), batch["value"]]
        yield pa.RecordBatch.from_arrays(columns, ["_file", "_block", "_size", "_at", "_turns", "_turn", "value"])
