"""Exact copies, source mixing and sharding against plain Python, on small rows made up for the tests."""

import hashlib
import string
from collections import Counter

import pytest

from ferry.llm import exact, mixing, sharding

LONG = "One sentence of a long text. " * 2000


def lowered(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG, "a", "x"), (2, LONG.upper(), "a", "y"), (3, LONG + "!", None, "z"), (4, None, None, "n"), (5, "", "b", None),
            (6, "É", "b", "k"), (7, "é", "b", "l"), (8, "tie", "c", "m"), (8, "tie", "c", "m"), (None, "TIE", "c", "o")]
    rows += [(i, f"words of document {i} " * (i % 7 + 1), "abc"[i % 3], "p") for i in range(10, 160)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string")


def test_duplicates_match_plain_grouping(docs):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lowered(r.text), []).append(r.doc_id)
    expected = Counter((r.doc_id, max((i for i in groups[lowered(r.text)] if i is not None), default=None), len(groups[lowered(r.text)]),
                        hashlib.sha256(lowered(r.text).encode()).hexdigest()) for r in rows)
    marked = exact.mark_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in marked) == expected
    assert sum(r.kept for r in marked) == len(groups)


def test_one_row_of_each_text_stays_unchanged(docs):
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns
    rows, all_rows = kept.collect(), set(docs.collect())
    assert len({lowered(r.text) for r in rows}) == len(rows) and set(rows) <= all_rows
    assert {lowered(r.text) for r in rows} == {lowered(r.text) for r in all_rows}
    assert exact.drop_duplicates(docs.limit(0)).count() == 0


def fill(sizes, weights, most=3.0):
    """Targets by sharing out again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = {}
    while True:
        open_names = [s for s in names if s not in capped]
        rest = sum(sizes.values()) - sum(capped.values())
        shares = {s: rest * weight[s] / sum(weight[o] for o in open_names) for s in open_names}
        over = [s for s in open_names if shares[s] > most * sizes[s]]
        if not over:
            return capped | shares
        capped |= {s: most * sizes[s] for s in over}


def test_targets_and_taken_words(docs):
    sizes = mixing.measure(docs)
    by_source = Counter()
    for r in docs.collect():
        by_source[r.source] += len((r.text or "").split())
    plan = {r.source: r for r in mixing.mixture_plan(sizes).collect()}
    expected = fill(by_source, [1, 2, 3])
    assert {s: r.target for s, r in plan.items()} == pytest.approx(expected)
    taken = Counter()
    largest = Counter()
    for r in mixing.take(sizes, mixing.mixture_plan(sizes)).collect():
        taken[r.source] += r.size * r.times
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.times <= 3
    # Rows alike in id and text go together, so a source may miss its target by one such group.
    assert all(abs(taken[s] - expected[s]) <= 2 * largest[s] for s in expected)


def test_mixed_rows_are_whole_rows_and_reruns_agree(docs):
    first, again = mixing.mix_sources(docs), mixing.mix_sources(docs.repartition(5))
    assert first.columns == docs.columns
    assert Counter(first.collect()) == Counter(again.collect())
    assert set(first.collect()) <= set(docs.collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_hold_the_mixture(docs):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == docs.count()
    per_shard = Counter(r.shard for r in rows)
    assert max(per_shard.values()) - min(per_shard.values()) <= 1
    for shard, n in per_shard.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source, n in Counter(r.source for r in rows).items():
        held = [sum(r.source == source and r.shard == s for r in rows) for s in range(4)]
        assert all(abs(x - n / 4) <= 2 for x in held)
    assert sharding.assign_shards(docs.limit(0)).count() == 0
