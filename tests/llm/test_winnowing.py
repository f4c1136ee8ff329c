"""Winnowing against its definition, and comparison with the next document against plain Python."""

import hashlib
import random

from ferry.llm import winnowing
from ferry.llm.winnowing import GRAM, WINDOW, compare_with_next, winnow


def test_keeps_the_rightmost_smallest_hash_of_each_window(monkeypatch):
    draw = random.Random(2)
    for length in (1, 15, 16, 17, 31, 40, 3000):
        text = "".join(draw.choice("ab") for _ in range(length)) if length != 40 else "x" * 40
        hashes, places = winnow(text)
        by_place = dict(zip(places.tolist(), hashes.tolist()))
        grams = [text[i:i + GRAM] for i in range(max(1, length - GRAM + 1))]
        value = {g: int(winnow(g)[0][0]) for g in set(grams)}
        expected = set()
        for i in range(max(1, len(grams) - WINDOW + 1)):
            window = [value[g] for g in grams[i:i + WINDOW]]
            expected.add(i + len(window) - 1 - window[::-1].index(min(window)))
        assert set(by_place) == expected
        assert all(by_place[p] == value[grams[p]] for p in expected)
    text = "".join(draw.choice("abcdefgh ") for _ in range(5000))
    whole = winnow(text)
    monkeypatch.setattr(winnowing, "BLOCK", 1 << 22)
    assert [x.tolist() for x in winnow(text)] == [x.tolist() for x in whole]


def test_next_document_follows_in_order_and_wraps(spark):
    rows = [(i * 13 % 97 * 5, f"text number {i} " * (i % 7), i) for i in range(97)] + [(None, None, 0), (10_000, "last é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long")
    got = {r.doc_id: r for r in compare_with_next(docs).collect()}
    ordered = sorted((i if i is not None else -1, t or "") for i, t, _ in rows)
    assert len(got) == len(ordered)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[None if doc_id == -1 else doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1) >= (text == following)
    assert compare_with_next(docs.limit(0)).count() == 0
    assert compare_with_next(docs.filter("doc_id = 10000")).first().near_next == 1
