"""SimHash fingerprints and groups against brute force, on small rows made up for the tests."""

import numpy as np
import xxhash

from ferry.llm.components import connected_components
from ferry.llm.simhash import drop_near_duplicates, fingerprint, links_in_list, near_duplicates, near_links


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprint_matches_definition():
    for text in ["", "  \n", "One", "one two", "a b c d e a b c", "Été \x85 x\x0by z" * 5, "w " * 70_000]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(5)
    centres = [int(x) for x in rng.integers(0, 2**64, 12, dtype=np.uint64)]
    flipped = {c ^ (1 << int(i)) ^ (1 << int(j)) for c in centres for i, j in rng.integers(0, 64, (9, 2))}
    top = {1 << 63, (1 << 63) + 1, 0b111 << 61, 0xFF << 56}  # the sign bit with others
    prints = sorted(p - 2**64 if p >> 63 else p for p in flipped | top | {0, 1, 7})
    expected = smallest_reachable(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    edges = near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert {p: roots.get(p, p) for p in prints} == expected


def test_every_pair_of_differing_bits_links():
    for i in range(64):
        for j in range(64):
            pair = np.array([0, 1 << i | 1 << j], np.uint64).view(np.int64)
            assert len(list(links_in_list(pair, 2))) == 1
    for bits in (0b111 << 61, 0xFF << 56):
        assert not list(links_in_list(np.array([0, bits], np.uint64).view(np.int64), 2))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 301)}, 901: 900}


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base, "x"), (4, base + " more", "y"), (5, "something else entirely here", None), (7, None, "n"),
            (8, "", "e"), (None, base.upper(), "z"), (9, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    groups = {(r.doc_id, r.print): r.component_id for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows if i is not None}
    expected = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: g for (i, _), g in groups.items() if i is not None} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates(docs.limit(0)).count() == 0
