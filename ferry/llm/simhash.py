"""Near-duplicate detection by SimHash fingerprints and an index of their bytes.

Fingerprints that differ in at most two bits differ in at most two of their eight bytes, so at least six bytes match
at the same positions. A posting list for one byte would hold a 256th of the corpus and its pairs could not be
tallied. The index therefore posts each distinct fingerprint under every choice of six positions with their bytes:
meeting in a list is the tally of six matches. A list has two free bytes, so it never holds more than 65,536
fingerprints, however large the corpus or a group of copies is. Inside a list the bit distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.storage import keep_rows, store

#: Words hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set where over half of the shingles' hashes have it.

    A-Z count as a-z. Words are separated by ASCII white space. Repeated shingles count each time. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        stop = min(start + BLOCK, n)
        spread = [words[start + k:stop + k] for k in range(min(words_per_shingle, len(words)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in zip(*spread)), "<u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``print``, the fingerprint as a signed long. NULL counts as an empty text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"", words_per_shingle) for t in batch["text"]), "u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(prints.view("i8"))],
                                             ["doc_id", "text_hash", "print"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, text_hash long, print long")


def links_in_list(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Edges that connect exactly those members that steps of at most ``max_bits`` differing bits connect."""
    rest = members
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits  # signed, it would count the absolute value
            if near.any():
                found, rest = rest[near], rest[~near]
                frontier.extend(found)
                yield from ((int(at), int(x)) for x in found)


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_bits`` (at most 2) of each other."""
    if not 0 <= max_bits <= 2:
        raise ValueError("lists of six matching bytes find up to 2 differing bits")
    masks = [sum(0xFF << (8 * p) for p in kept) for kept in combinations(range(8), 8 - 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    postings = prints.select("print").distinct().select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("positions"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(signed)])).alias("key"))
    lists = postings.groupBy("key.positions", "key.bytes").agg(F.collect_list("print").alias("members"))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [e for m in batch["members"]
                     for e in links_in_list(np.sort(m.values.to_numpy(zero_copy_only=False)), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return lists.filter(F.size("members") > 1).select("members").mapInArrow(verified, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``print`` and ``component_id``, the smallest ``doc_id`` that links can reach.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; equal fingerprints always do, those of
    texts without words included. ``component_id`` is NULL only where no document of the group has an id.
    """
    prints = store(fingerprints(docs, words_per_shingle), "fingerprints")
    roots = connected_components(near_links(prints, max_bits))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    rooted = first.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, F.col("root") == F.col("of")).select(F.col("print").alias("of_print"), "component_id",
                                                                       F.col("root").alias("group"))
    return prints.join(groups, F.col("print") == F.col("of_print")).drop("of_print")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``."""
    groups = near_duplicates(docs, words_per_shingle, max_bits)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("keep"))
    return keep_rows(docs, first.select("keep.doc_id", "keep.text_hash"))
