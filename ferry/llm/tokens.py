"""Token ids of whole texts with a given tokenizer file, and a file format for them.

Ids are stored as Parquet lists, delta-encoded, in row groups and pages of a set size. Parquet keeps an index of the
pages, so a reader of a few documents, or of lengths only, skips the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import new_run_dir

#: A worker remembers the ids of this many words, and as many of the words before them.
REMEMBERED = 1 << 18
#: The same for writing token files, which leaves more memory free.
REMEMBERED_FOR_FILES = 1 << 20
#: A space right after other white space. Elsewhere a text can be split before each space without changing its tokens.
_RUN = re.compile(r"\s ")

FILE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10), "parquet.enable.dictionary": "false",
}


#: Byte-level vocabularies write bytes as characters: printable ones of Latin-1 as themselves, others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_CHARS[32])
#: Letters, or what is between them.
_RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")
#: Characters that may join runs of letters, or whose token or lower case depends on what follows.
_UNSPLIT = re.compile(r"['\dİΣ]|\s\s")


class _Words(dict):
    """Ids by word. A word that is not there is encoded; the words used longest ago are forgotten."""

    def __init__(self, tokenizer, space_joins_word: bool, most: int):
        super().__init__()
        self.most = most
        self.older: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.before = " " if space_joins_word else ""

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of ``word``. Runs of letters and of marks between them are separate tokens, so each goes in alone.

        Words with digits, apostrophes or successive white space are left to the tokenizer, as are texts that it would
        compose first.
        """
        if word.isalpha():
            return self.encode_letters(self.before, word)
        runs = _RUNS.findall(word)
        if _UNSPLIT.search(word) or not runs or not runs[0].isalpha() or not word.isascii() and not is_normalized("NFC", word):
            return self.encode(self.before + word)
        # Only the first run follows a space. Those after it are remembered apart.
        return self[runs[0]] + b"".join([self.inner.get(run) or self.encode_inner(run) for run in runs[1:]])

    def encode_inner(self, run: str) -> bytes:
        ids = self.encode_letters("", run) if run.isalpha() else self.encode(run)
        if len(self.inner) >= self.most // 8:
            self.inner.clear()
        self.inner[run] = ids
        return ids

    def encode_letters(self, before: str, letters: str) -> bytes:
        """Letters alone are a single piece, which can go to the model at once."""
        plain = letters
        if self.before:
            if not letters.isascii():
                plain = letters.encode().decode("latin-1").translate(_BYTE_CHARS)
            plain = _SPACE + plain if before else plain
        else:
            plain = letters.lower() if letters.isascii() or "Σ" not in letters and is_normalized("NFC", letters) else ""
            if not plain.isalpha():
                return self.encode(letters)
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [t.id for t in self.model.tokenize(plain)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.encode_word(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def text_encoder(memory: dict, space_joins_word: bool) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers.

    ``memory`` holds the tokenizer's JSON under ``"file"`` and may hold the number of words to remember under ``"most"``. The loaded tokenizer and the ids of words are kept there
    too: as the value of a broadcast it lives as long as the Python worker, so later tasks find them. Encoding word by
    word is exact, because both kinds of tokenizer end a token before a space. ``space_joins_word`` tells that a space
    belongs to the word after it; without it, white space must leave no tokens. Special tokens' names in a text are
    ordinary text.
    """
    if "words" not in memory:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(memory["file"])
        tokenizer.encode_special_tokens = True
        memory["words"] = _Words(tokenizer, space_joins_word, memory.get("most", REMEMBERED))
    words = memory["words"]

    def joined(text: str) -> bytes:
        return b"".join(map(words.__getitem__, text.split(" ")))

    def first_apart(text: str) -> bytes:
        if _RUN.search(text):
            return words.encode(text)
        first, space, rest = text.partition(" ")
        return words.encode(first) + (joined(rest) if space else b"")

    return first_apart if space_joins_word else joined


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Write ``doc_id``, ``part``, ``n_tokens`` and ``tokens``, each text's ids and ``end_id``, in ascending ``doc_id``.

    Every file holds one range of ids, in order, and ``part`` numbers the ranges. NULL counts as an empty text, and
    NULL ids come first. Rows that share an id are ordered by text.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast({"file": read_text(tokenizer_file), "most": REMEMBERED_FOR_FILES})
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer.value, space_joins_word=True)
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                ids = [encode(t.as_py()) + end for t in some["text"]]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                values = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(ids))])
                offsets = pa.array(np.concatenate([[0], sizes.cumsum()]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["part"], pa.array(sizes),
                                                  pa.ListArray.from_arrays(offsets, values)],
                                                 ["doc_id", "part", "n_tokens", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.withColumn("part", F.spark_partition_id())
     .mapInArrow(encoded, "doc_id long, part int, n_tokens long, tokens array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def token_index(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids_crc32``, read from the files' rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = [zlib.crc32(t.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)) for t in batch["tokens"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "part", "place", "n_tokens")),
                                              pa.array(crcs, pa.int64())],
                                             ["doc_id", "part", "place", "n_tokens", "ids_crc32"])

    placed = files.select("doc_id", "part", F.monotonically_increasing_id().alias("place"), "n_tokens", "tokens")
    rows = placed.mapInArrow(summed, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    totals = files.groupBy(F.col("part").alias("of")).agg(F.sum("n_tokens").alias("tokens"))
    # One row per file range.
    offsets = totals.select("of", F.coalesce(F.sum("tokens").over(
        Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(offsets), F.col("part") == F.col("of")).select(
        "doc_id", (F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the ids of ``docs`` to a new folder of the shared storage and return the files' rows."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_file, path, end_id)
    return docs.sparkSession.read.parquet(path)
