"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed. Of each ``WINDOW`` successive hashes the smallest is kept, the rightmost of
equals, with its position. Two texts that share any run of ``GRAM + WINDOW - 1`` characters therefore share a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.neighbours import deal_in_order

GRAM, WINDOW = 16, 16
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Characters hashed at a time; also the span over which positions can be told apart, so it is a power of two.
BLOCK = 1 << 22


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes and their positions, in order. A text shorter than a gram is one gram; an empty one has none."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(points):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(points) < GRAM:
        points = np.concatenate([points, np.zeros(GRAM - len(points), np.uint32)])
    hashes, places, count = [], [], len(points) - GRAM + 1
    for start in range(0, count, BLOCK // 2):
        end = min(start + BLOCK // 2 + WINDOW - 1, count)
        kept_hashes, kept_places = _winnow_block(points[start:end + GRAM - 1])
        hashes.append(kept_hashes)
        places.append(kept_places + start)
        if end == count:
            break
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    first = np.concatenate([[True], places[1:] != places[:-1]])
    return hashes[first], places[first]


def _winnow_block(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rolled, width, base = points.astype(np.uint64) + np.uint64(1), 1, _BASE
    while width < GRAM:  # a gram's hash is joined from those of its halves
        rolled = rolled[:-width] * np.uint64(base) + rolled[width:]
        width, base = 2 * width, base * base % 2**64
    rolled = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(_MIX)
    # The low bits hold the position counted from the end, so the rightmost of equal hashes is the smallest.
    low = np.uint64(BLOCK - 1)
    ranked = (rolled & ~low) | (low - np.arange(len(rolled), dtype=np.uint64))
    span, least = 1, ranked
    while span < WINDOW and len(least) > span:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < WINDOW:
        least = ranked.min(keepdims=True)
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return least & ~low, (low - (least & low)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes as a fraction of all; 1 for two empty fingerprints."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def digest(hashes: np.ndarray, places: np.ndarray) -> str:
    """A fingerprint of fixed length that equal winnowings share."""
    return hashlib.blake2b(hashes.tobytes() + places.astype("<i8").tobytes(), digest_size=16).hexdigest()


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text with its second half overwritten by the start of the next, and compare.

    The next document is the one after in ascending ``doc_id`` (NULL ids first, equal ids by text); the first follows
    the last. NULL counts as an empty text. A lone document is its own successor.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []

        def row(held, text, marks):
            doc_id, own, own_marks = held
            half = len(own) // 2
            edited = own[:len(own) - half] + text[:half]
            edited_marks = winnow(edited)
            return (doc_id, len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), digest(*own_marks),
                    digest(*edited_marks), likeness(own_marks[0], edited_marks[0]), likeness(own_marks[0], marks[0]))

        for batch in batches:
            for doc_id, text, role in zip(batch["doc_id"].to_pylist(), batch["text"], batch["_role"].to_pylist()):
                if role > 0 and held is None:
                    continue
                text = text.as_py()
                marks = winnow(text)
                if held is not None:
                    rows.append(row(held, text, marks))
                held = None if role > 0 else (doc_id, text, marks)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    dealt = deal_in_order(texts, "key", wrap=True).filter("_role >= 0")
    return dealt.select("doc_id", "text", "_role").mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
