"""The audit of sources against plain Python, on small rows made up for the tests."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ferry.llm import divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    terms = ["The", "the", "a", "É", "é", "straße", "zoo", "Zoo", "x", "слово", *(f"term{c}" for c in string.ascii_lowercase)]
    rows = [(i, " ".join(draw.choices(terms, range(len(terms), 0, -1), k=draw.randrange(40))) + " 12-3", draw.choice(["en", "de"]),
             draw.choice("abc"), 7) for i in range(60)]
    rows += [(100, None, "en", "empty", 7), (101, "12 34", "xx", "a", 7), (102, "", "xx", "b", 7), (103, "seldom word", None, None, 7),
             (104, "zoo " * 5000, "en", "a", 7), (None, "the the", "de", None, 7), (5, "é", "de", "b", 7), (5, "é", "de", "b", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


def plain_audit(rows, least, top):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        found = re.findall(TERM, (r.text or "").translate(LOWER))
        groups[lang].add(source)
        counts[lang, source].update(found)
        held[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (size + len(kept)) for t in kept}
        shares, all_q = {s: share(counts[lang, s]) for s in sources}, share(whole)
        for s in sources:
            p = shares[s]
            pairs = [(o, sum((p[t] - shares[o][t]) ** 2 // shares[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[t] - all_q[t]) ** 2 // all_q[t]) for t in kept if counts[lang, s][t] and p[t] > all_q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("least,top", [(3, 200), (1, 4), (50, 3)])
def test_matches_plain_version(docs, least, top, monkeypatch):
    monkeypatch.setattr(divergence, "COUNTS_PER_TASK", 40)
    monkeypatch.setattr(divergence, "TERMS_HELD", 20)
    rows = divergence.audit_sources(docs, least, top).collect()
    assert {tuple(r) for r in rows} == plain_audit(docs.collect(), least, top)
    assert len(rows) == len(set(rows))


def test_no_documents_no_rows(docs):
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_skyband_keeps_exactly_what_few_dominate(monkeypatch):
    monkeypatch.setattr(divergence, "ROWS_AT_ONCE", 50)
    draw = np.random.default_rng(3)
    rows = []
    for source in "ab":
        n = draw.geometric(0.2, 700)
        rows += [("en", source, f"{i:04}", int(x), int(x + y)) for i, (x, y) in enumerate(zip(n, draw.geometric(0.1, 700)))]
    rows.sort(key=lambda r: r[2])
    names = ["lang", "source", "term", "n", "total"]
    table = pa.table(dict(zip(names, map(list, zip(*rows)))))
    kept = pa.Table.from_batches(divergence._skyband(9)(iter(table.to_batches(max_chunksize=333)))).to_pylist()
    wanted = [r for r in rows if sum(o[1] == r[1] and o[2] < r[2] and o[3] >= r[3] and o[4] <= r[4] for o in rows) < 9]
    assert [tuple(r[c] for c in names) for r in kept] == wanted
    assert len(wanted) < len(rows) / 2
