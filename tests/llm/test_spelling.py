"""Grouping spelling variants against plain Python, on small words made up for the tests."""

import random
from collections import Counter

import pytest

from ferry.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(words, length, count, ratio):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= length and c >= count}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o.encode()), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def words(spark):
    draw = random.Random(2)
    base = ["".join(draw.choices("aab", k=7 + i % 3)) for i in range(60)] + ["lettéré", "лесничий", "z" * 400]
    found = []
    for word in base:
        found += [word] * draw.choice([1, 3, 40, 500])
        for _ in range(6):
            at = draw.randrange(len(word))
            found += [word[:at] + draw.choice(["", "a", "ü", word[at] * 2]) + word[at + 1:]] * draw.choice([1, 2, 5, 30])
    found += ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 20 + ["aaaaaaaaa"] * 200 + ["aaaaaaaaaa"] * 2000  # a chain of forms
    return spark.createDataFrame([(w, "extra") for w in [*found, None, "", "short"]], "word string, n string")


@pytest.mark.parametrize("length,count,ratio,per_task,rows", [(7, 2, 10, 8192, 256), (7, 1, 2, 10, 4), (8, 2, 10, 3, 5)])
def test_matches_plain_version(words, length, count, ratio, per_task, rows, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_PER_TASK", per_task)
    monkeypatch.setattr(spelling, "TILE_ROWS", rows)
    got = spelling.group_variants(words, length, count, ratio).collect()
    assert {tuple(r) for r in got} == plain_groups([r.word for r in words.collect()], length, count, ratio)
    assert len(got) == len(set(got))


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "Straßenbahn, ÉTATS-unis; short 1234567 abcdefg7abcdefgh"), (2, None), (None, ""), (3, "x" * 100_000 + " naïveté_Ünder")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in spelling.read_words(docs).collect())
    assert got == Counter([(1, "straßenbahn"), (1, "abcdefg"), (1, "abcdefgh"), (3, "x" * 100_000), (3, "naïveté")])
    assert spelling.group_variants(spelling.read_words(docs.limit(0))).count() == 0


def test_ratio_must_lead_upwards(words):
    with pytest.raises(ValueError):
        spelling.group_variants(words, ratio=1)
