"""Grouping spelling variants: rare words one edit away from a much commoner one.

Two words are one edit apart when their common beginning and common end together cover the longer word but for one
character. Such a pair shares its first or its last half, so words are gathered by their halves. Within a half, words
stand in matrices of code points, one row each, and tiles of rows are compared with each other, column by column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.exact import normalised
from ferry.llm.grouped import whole_groups
from ferry.llm.storage import store

#: Letters of Western European words.
LETTERS = "A-Za-zÀ-ÿ"
#: Rows of a matrix that are compared at once, and the most characters in it.
TILE_ROWS, TILE_CHARS = 256, 1 << 24
#: A half that more words share is dealt to several tasks.
WORDS_PER_TASK = 8192


def read_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_length`` letters in the texts, A-Z in lower case."""
    runs = F.regexp_extract_all(normalised(F.col("text")), F.lit(f"[{LETTERS}]{{{min_length},}}+"), F.lit(0))
    return docs.select("doc_id", runs.alias("runs")).select("doc_id", F.explode("runs").alias("word"))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words of at least ``min_length`` characters and ``min_count`` occurrences."""
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per counted ``word``: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row for each occurrence of a ``word``. ``n_near`` counts the words one inserted, deleted or replaced
    character away. The commonest of them (of equals, the first in code-point order) is the word's form if it occurs at
    least ``ratio`` times as often (``ratio`` must be above 1), else ``form`` and ``form_n`` are NULL. ``root`` is where
    following forms ends, the word itself if it has none. NULL words are ignored; an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead back to where they began")
    counted = store(count_words(words, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), best.alias("best"))
    much = -F.col("best.rank") >= ratio * F.col("n")
    forms = store(counted.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(much, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(much, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _follow(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots.withColumnRenamed("word", "of"), F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(steps: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Every round doubles the length of the steps.

    Counts grow by the ratio at each step, so chains are short and a few rounds reach their ends.
    """
    steps = store(steps, "roots")
    while True:
        onward = steps.select(F.col("word").alias("at"), F.col("root").alias("next"))
        longer = store(steps.join(onward, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if longer.filter("moved").isEmpty():
            return steps
        steps = longer.drop("moved")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``words`` (distinct ``word``, ``n``) one edit apart, both ways."""
    rows = store(_halves(words), "halves")
    shared = rows.groupBy(F.col("half").alias("of")).agg(F.count("*").alias("size")).filter(F.col("size") > WORDS_PER_TASK)
    parts = F.coalesce(F.ceil(F.col("size") / WORDS_PER_TASK), F.lit(1)).cast("int")
    dealt = rows.join(store(shared, "large-halves"), F.col("half") == F.col("of"), "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64(F.lit(1), "word"), F.col("parts")).cast("int"))
    # A part of a large half meets every part, itself included, in a task of their own.
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.xxhash64("half", F.least("part", "with"), F.greatest("part", "with"))
    return (met.select("longer", tile.alias("tile"), "leading", (F.col("part") == F.col("with")).alias("alone"), "part", "word", "n")
            .repartition("tile").sortWithinPartitions("longer", "tile")
            .mapInArrow(_compare, "word string, near string, near_n long"))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its first and last half, once as the longer word of a pair and once as the one that lacks a character.

    ``longer`` is the length of the pair's longer word, ``leading`` tells first halves from last ones.
    """
    size = F.length("word")
    roles = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    sides = roles.withColumn("leading", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.floor(F.col("longer") / 2).cast("int")
    text = F.when(F.col("leading"), F.substring("word", F.lit(1), half)).otherwise(F.right("word", F.col("longer") - half))
    return sides.select("word", "n", "longer", "leading", F.xxhash64("longer", "leading", text).alias("half"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart among rows sorted by ``longer`` and ``tile``; only rows of one tile meet."""
    for rows in whole_groups(batches, ["tile"]):
        yield from _compare_tiles(rows)


def _compare_tiles(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare matrices of some rows each, a strip, with themselves and with those after them that go on with their last tile."""
    tile, longer, part, n = (rows[c].to_numpy() for c in ("tile", "longer", "part", "n"))
    leading, alone = (rows[c].to_numpy(zero_copy_only=False) for c in ("leading", "alone"))
    words = rows["word"].to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    cuts = [0]
    while cuts[-1] < len(words):
        width = int(longer[min(cuts[-1] + TILE_ROWS, len(words)) - 1])
        cuts.append(min(len(words), cuts[-1] + max(1, min(TILE_ROWS, TILE_CHARS // width))))
    strips = [(slice(a, b), _matrices(words[a:b], int(longer[b - 1]))) for a, b in zip(cuts, cuts[1:])]
    for at, (a, left) in enumerate(strips):
        found = []
        for b, right in strips[at:]:
            if b != a and tile[b.start] != tile[a.stop - 1]:
                break
            first, last = (_shared(x, y) for x, y in zip(left, right))
            most = longer[a, None]
            pair = (tile[a, None] == tile[b]) & (alone[a, None] | (part[a, None] != part[b]))
            pair &= (np.maximum(sizes[a, None], sizes[b]) == most) & (first + last >= most - 1)
            # A pair that shares both halves is left to the first one.
            pair &= (first >= most // 2) == leading[a, None]
            i, j = np.nonzero(np.triu(pair, 1) if b == a else pair)
            found.append((i + a.start, j + b.start))
        one, other = (np.concatenate(side) for side in zip(*found))
        if len(one):
            these, near = np.concatenate([one, other]), np.concatenate([other, one])
            yield pa.RecordBatch.from_arrays([pa.array(words[these], pa.string()), pa.array(words[near], pa.string()),
                                              pa.array(n[near])], ["word", "near", "near_n"])


def _matrices(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points from the first on, and from the last on: a word to a column, filled up with zeros."""
    sides = []
    for texts in (words, [w[::-1] for w in words]):
        points = np.frombuffer("".join([w.ljust(width, "\0") for w in texts]).encode("utf-32-le"), "<u4")
        points = points.astype(np.uint8) if points.max() < 256 else points
        sides.append(np.ascontiguousarray(points.reshape(len(words), width).T))
    return sides[0], sides[1]


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many characters each word of one matrix has in common with each of the other before they first differ."""
    alive = np.ones((left.shape[1], right.shape[1]), bool)
    shared = np.zeros(alive.shape, np.uint8 if len(left) < 256 else np.int32)
    for x, y in zip(left, right):
        alive &= x[:, None] == y
        if not alive.any():
            break
        shared += alive
    return shared.astype(np.int64)
