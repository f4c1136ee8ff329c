"""Cycles, path copies and where-used on small graphs."""

import random

import pytest

from ferry.operators import graph
from ferry.operators.graph import (
    COPIES, CycleError, bom_path_edges, nodes_on_cycles, shortest_levels_up, traverse_edges)
from ferry.plans import bom
from tests.conftest import same_rows


def ring_with_parts(spark):
    """Products 1 and 2 contain each other and 300 further parts each; 10 contains 11."""
    parts = [(a, c) for a in (1, 2) for c in range(100, 400)]
    return spark.createDataFrame([(1, 2), (2, 1), (10, 11), *parts], "src long, dst long")


def start(spark, node):
    return spark.createDataFrame([(node, node)], "start long, node long")


def test_reachable_ring_fails_and_unreachable_one_does_not(spark):
    edges = ring_with_parts(spark)
    with pytest.raises(CycleError):
        traverse_edges(edges, start(spark, 1), "src", "dst")
    assert [tuple(r) for r in traverse_edges(edges, start(spark, 10), "src", "dst").collect()] == [(10, 0, 1, 10, 11)]


def test_long_chain_beside_a_ring_is_walked_to_its_end(spark):
    chain = [(i, i + 1) for i in range(20, 30)]
    edges = ring_with_parts(spark).union(spark.createDataFrame(chain, "src long, dst long"))
    assert traverse_edges(edges, start(spark, 20), "src", "dst").count() == len(chain)


def test_copies_beyond_one_chunk(spark):
    reached = spark.createDataFrame(
        [(1, 1, 2, 1.0, 1, 0, 2 * COPIES + 5), (1, 1, 3, 1.0, 1, 0, COPIES), (1, 1, 4, 1.0, 1, 0, 1)],
        "start long, productassemblyid long, componentid long, perassemblyqty double, bomlevel int, depth int, n_paths long")
    got = {r["componentid"]: r["count"] for r in bom_path_edges(reached).groupBy("componentid").count().collect()}
    assert got == {2: 2 * COPIES + 5, 3: COPIES, 4: 1}


def test_levels_up_are_shortest_and_cycles_end(spark):
    edges = spark.createDataFrame([(3, 2), (2, 1), (3, 1), (4, 3), (4, 3), (5, 6), (1, 4)], "src long, dst long")
    got = {r["node"]: r["levels"] for r in shortest_levels_up(edges, 1, "src", "dst").collect()}
    assert got == {2: 1, 3: 1, 4: 2, 1: 3}
    assert shortest_levels_up(edges, 99, "src", "dst").count() == 0


def test_where_used_matches_sql(spark, root, duck):
    same_rows(bom.bom_where_used(spark, root), duck, bom.BOM_WHERE_USED_SQL)


def reach_themselves(edges):
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    found = set()
    for start in after:
        seen, todo = set(), [start]
        while todo:
            for node in after.get(todo.pop(), ()):
                if node not in seen:
                    seen.add(node)
                    todo.append(node)
        if start in seen:
            found.add(start)
    return found


def test_nodes_on_cycles_match_a_search_from_every_node(spark, monkeypatch):
    monkeypatch.setattr(graph, "LAYERS_BEFORE_SHORTENING", 0)
    draw = random.Random(5)
    edges, base = [], 0
    for nodes, n in ((12, 12), (15, 16), (20, 22), (9, 14), (30, 30), (4, 6)):  # separate graphs in one table
        edges += [(base + draw.randrange(nodes), base + draw.randrange(nodes)) for _ in range(n)]
        base += 100
    got = [r.node for r in nodes_on_cycles(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()]
    assert sorted(got) == sorted(reach_themselves(edges))


def test_long_chains_and_rings_take_few_rounds(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(2_000)]
    ring = [(20_000 + i, 20_000 + (i + 1) % 400) for i in range(400)]
    peeled, peel = [], graph._peel
    monkeypatch.setattr(graph, "_peel", lambda e: peeled.append(1) or peel(e))
    found = nodes_on_cycles(spark.createDataFrame([*chain, *ring], "a long, b long"), "a", "b")
    assert sorted(r.node for r in found.collect()) == [a for a, _ in ring]
    assert len(peeled) < 50
