"""Connected components of a graph given as a table of edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``edges`` (``a``, ``b``) but the roots.

    Each round hangs all neighbours of a node on the smallest of them, first the larger neighbours and then the
    smaller ones. The number of rounds grows with the logarithm of the graph, and no node's neighbours are gathered
    in one place. Rounds are checkpointed, so a lost executor costs one round.
    """
    stars = materialize(_downward(edges))
    seen = _checksum(stars)
    while True:
        stars = materialize(_hang(_hang(stars, both_ways=True), both_ways=False))
        now = _checksum(stars)
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(edges: DataFrame, both_ways: bool) -> DataFrame:
    seen = edges.union(edges.select("b", "a")) if both_ways else edges
    least = seen.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("nearest"))
    least = least.select("hub", F.least("hub", "nearest").alias("least"))
    met = seen.join(least, F.col("a") == F.col("hub"))
    if both_ways:
        moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("hub", "least"))
    return _downward(moved)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
