"""Date-effective graphs: validity filters, level-by-level traversal, bill-of-materials explosion, cycles.

Traversal keeps a distributed frontier of ``(start, node, n_paths)``: how many distinct paths reach a
node at the current depth. One level is one join of the frontier with the edge table, so a
sub-assembly shared by many assemblies is expanded once per depth instead of once per path. Each level
is checkpointed to the shared folder, which keeps plans short and survives executor loss.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ferry.session import materialize

# Depth after which an explosion is taken to be a cycle and fails.
DEFAULT_MAX_DEPTH = 100
# Levels walked before the graph is searched for cycles. Most walks end sooner. Once a path has entered a cycle it stays
# in reach of it, so every later frontier still shows the cycle.
LEVELS_BEFORE_SEARCH = 6
# Layers peeled off a graph before its chains are shortened too. Most hierarchies are gone by then.
LAYERS_BEFORE_SHORTENING = 4


class CycleError(RuntimeError):
    """A traversal found a path that returns to one of its own nodes."""


def _as_literal(value, like: str = "timestamp_ntz") -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast(like)


def valid_at(df: DataFrame, at, start: str = "startdate", end: str = "enddate",
             at_type: str = "timestamp_ntz") -> DataFrame:
    """Rows in force at ``at``: ``start <= at`` and ``end`` NULL or ``>= at``. Both ends are inclusive.

    A NULL start never matches. Written without ``coalesce`` so both comparisons reach the Parquet scan
    as pushed filters.
    """
    at_col = _as_literal(at, at_type)
    return df.where((F.col(start) <= at_col) & (F.col(end).isNull() | (F.col(end) >= at_col)))


def traverse_edges(edges: DataFrame, starts: DataFrame, src: str, dst: str,
                   max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Walk ``edges`` level by level from the nodes in ``starts`` (columns ``start``, ``node``).

    Returns one row per (start, depth, edge row) reached, with ``depth`` (0 for edges leaving the start)
    and ``n_paths``, the number of distinct paths from the start that arrive at that edge row at that
    depth. Repeated edge rows are separate paths. Raises ``CycleError`` when a start reaches a cycle or the
    depth passes ``max_depth``; cycles out of reach don't matter.
    """
    edge_cols = edges.columns
    frontier = materialize(starts.select("start", "node", F.lit(1).cast("bigint").alias("n_paths")))
    levels: list[DataFrame] = []
    on_cycles = None
    depth = 0
    while True:
        level = (
            frontier.alias("f").join(edges.alias("e"), F.col("f.node") == F.col(f"e.{src}"))
            .select("f.start", F.lit(depth).alias("depth"), "f.n_paths", *[F.col(f"e.{c}") for c in edge_cols])
        )
        seen = Observation(f"level_{depth}_{uuid.uuid4().hex[:8]}")
        level = materialize(level.observe(seen, F.count(F.lit(1)).alias("rows")))
        if seen.get["rows"] == 0:
            break
        if depth > max_depth:
            raise CycleError(f"traversal passed {max_depth} levels; the graph has a reachable cycle")
        levels.append(level)
        frontier = level.groupBy("start", F.col(dst).alias("node")).agg(F.sum("n_paths").alias("n_paths"))
        depth += 1
        if depth == LEVELS_BEFORE_SEARCH:
            on_cycles = materialize(nodes_on_cycles(edges, src, dst))
        if on_cycles is not None and not frontier.join(on_cycles, "node", "left_semi").isEmpty():
            raise CycleError("a reachable cycle makes the traversal endless")
    if not levels:
        return level
    return reduce(DataFrame.unionByName, levels)


def shortest_levels_up(edges: DataFrame, node, src: str, dst: str) -> DataFrame:
    """``node, levels``: every node from which edges lead to the given node, with the edges of the shortest way.

    Each node is expanded once, at its first level, so cycles end too. The given node itself appears only if it lies
    on a cycle.
    """
    steps = materialize(edges.select(F.col(src).alias("node"), F.col(dst).alias("below")).distinct())
    frontier = steps.where(F.col("below") == F.lit(node)).select("node", F.lit(1).alias("levels"))
    found, size = _stored(frontier.distinct())
    frontier, level = found, 1
    while size:
        level += 1
        above = steps.join(frontier.select(F.col("node").alias("below")), "below").select("node").distinct()
        frontier, size = _stored(above.join(found, "node", "left_anti").select("node", F.lit(level).alias("levels")))
        found = found.unionByName(frontier)
    return found


def valid_edges(bom: DataFrame, product: DataFrame, check_date) -> DataFrame:
    """Bill-of-materials rows with an assembly, in force at ``check_date``, whose component exists in ``product``."""
    return (
        valid_at(bom, check_date)
        .where(F.col("productassemblyid").isNotNull())
        .select("productassemblyid", "componentid", "perassemblyqty", "bomlevel")
        .join(product.select(F.col("productid").alias("componentid")), "componentid", "left_semi")
    )


def explode_bom(bom: DataFrame, product: DataFrame, starts: DataFrame, check_date,
                max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Edges of the bill of materials reached from each start product, one row per (start, edge row, depth).

    ``starts`` has one column ``start``. Only rows in force at ``check_date`` whose component exists in
    ``product`` are edges; the others end their paths. Output columns: start, depth, n_paths and the
    edge columns productassemblyid, componentid, perassemblyqty, bomlevel.
    """
    edges = materialize(valid_edges(bom, product, check_date))
    starts = starts.select(F.col("start"), F.col("start").alias("node"))
    return traverse_edges(edges, starts, "productassemblyid", "componentid", max_depth)


def summarize_bom(reached: DataFrame, product: DataFrame) -> DataFrame:
    """Sum each reached edge's quantity over its paths and attach the component's name, cost and price.

    Quantities are not multiplied down the tree: an edge's total is its own quantity times the number
    of paths that reach it at that depth. Money is rounded half away from zero to cents.
    """
    totals = (
        reached.groupBy("start", "productassemblyid", "componentid", "bomlevel", "depth")
        .agg(F.sum(F.col("perassemblyqty") * F.col("n_paths")).alias("totalquantity"))
    )
    prices = product.select(
        F.col("productid").alias("componentid"),
        F.col("name").alias("componentdesc"),
        F.round("standardcost", 2).cast("decimal(18,2)").alias("standardcost"),
        F.round("listprice", 2).cast("decimal(18,2)").alias("listprice"),
    )
    return totals.join(prices, "componentid").select(
        F.col("start").alias("start_productid"),
        "productassemblyid", "componentid", "componentdesc",
        F.col("totalquantity").cast("decimal(18,2)").alias("totalquantity"),
        "standardcost", "listprice",
        F.col("bomlevel").cast("smallint").alias("bomlevel"),
        F.col("depth").cast("int").alias("recursionlevel"),
    )


#: Copies of a row made from one array.
COPIES = 1 << 16


def bom_path_edges(reached: DataFrame) -> DataFrame:
    """One row per path edge: an edge row reached by k paths at a depth gives k rows.

    Copies are made in chunks, so no row ever holds an array of all its paths.
    """
    chunks = reached.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(n_paths - 1) div {COPIES}"))))
    copies = F.least(F.lit(COPIES), F.col("n_paths") - F.col("_chunk") * COPIES).cast("int")
    return chunks.select(
        "start", "productassemblyid", "componentid", "perassemblyqty",
        F.col("bomlevel").cast("smallint").alias("bomlevel"),
        F.col("depth").cast("int").alias("recursionlevel"),
        F.explode(F.sequence(F.lit(1), copies)).alias("_copy"),
    ).drop("_copy")


def _stored(df: DataFrame, total_of: str | None = None):
    """Checkpoint ``df`` and return it with its row count (and the sum of ``total_of``), both
    gathered while it is written, so no extra job reads it back."""
    seen = Observation(f"stored_{id(df)}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if total_of:
        metrics.append(F.sum(total_of).alias("total"))
    stored = materialize(df.observe(seen, *metrics))
    got = seen.get
    return (stored, got["rows"], got["total"]) if total_of else (stored, got["rows"])


def _peel(edges: DataFrame) -> tuple[DataFrame, int]:
    """``edges`` without those from a node that none enters or to a node that none leaves, and their number."""
    return _stored(edges.join(edges.select(F.col("d").alias("s")).distinct(), "s", "left_semi")
                   .join(edges.select(F.col("s").alias("d")).distinct(), "d", "left_semi").select("s", "d"))


def _shorten_chains(e: DataFrame) -> tuple[DataFrame, int]:
    """Nodes to take out of chains as ``node``, ``before`` and ``after``, and their number.

    These are nodes with one edge in and one out that come before both neighbours in a random order: about a third of
    a chain, and never two in a row.
    """
    entered = e.groupBy(F.col("d").alias("node")).agg(F.min("s").alias("before"), F.count("*").alias("n_in"))
    left = e.groupBy(F.col("s").alias("node")).agg(F.min("d").alias("after"), F.count("*").alias("n_out"))
    seed = F.lit(uuid.uuid4().int % 2**31)
    place = {c: F.struct(F.xxhash64(seed, c), F.col(c)) for c in ("node", "before", "after")}
    return _stored(entered.join(left, "node").where(
        (F.col("n_in") == 1) & (F.col("n_out") == 1) & (place["node"] < place["before"]) & (place["node"] < place["after"])
    ).select("node", "before", "after"))


def _link_past(e: DataFrame, taken: DataFrame) -> tuple[DataFrame, int]:
    """``e`` with an edge from ``before`` to ``after`` in place of each node taken out, and its size."""
    gone = taken.select("node")
    kept = (e.join(gone.withColumnRenamed("node", "s"), "s", "left_anti")
            .join(gone.withColumnRenamed("node", "d"), "d", "left_anti").select("s", "d"))
    return _stored(kept.union(taken.select("before", "after")).distinct())


def _components(e: DataFrame, size: int) -> DataFrame:
    """``node`` and ``label`` of the nodes on cycles; those that reach each other share a label.

    Forward min-label propagation, then a backward sweep from each component's smallest node.
    """
    self_loops = e.where(F.col("s") == F.col("d")).select(F.col("s").alias("node"))
    found: list[DataFrame] = []
    nodes, _ = _stored(e.select(F.col("s").alias("node")).union(e.select(F.col("d").alias("node"))).distinct())
    while size:
        labels, _, total = _stored(nodes.select("node", F.col("node").alias("label")), "label")
        while True:
            pushed = e.join(labels.withColumnRenamed("node", "s"), "s").select(F.col("d").alias("node"), "label")
            labels, _, new_total = _stored(
                labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label")), "label")
            if new_total == total:
                break
            total = new_total
        same, _ = _stored(e.join(labels.withColumnRenamed("node", "s"), "s")
                          .join(labels.select(F.col("node").alias("d"), F.col("label").alias("dlabel")), "d")
                          .where(F.col("label") == F.col("dlabel")).select("s", "d", "label"))
        member, members = _stored(labels.where(F.col("node") == F.col("label")))
        while True:
            back = (same.join(member.select(F.col("node").alias("d"), "label"), ["d", "label"])
                    .select(F.col("s").alias("node"), "label"))
            grown, grown_size = _stored(member.unionByName(back).distinct())
            if grown_size == members:
                break
            member, members = grown, grown_size
        sizes = member.groupBy("label").agg(F.count("*").alias("n"))
        large = sizes.where(F.col("n") >= 2).select("label")
        found.append(member.join(large.union(self_loops).distinct(), "label", "left_semi").select("node", "label"))
        done = member.select("node")
        nodes, _ = _stored(nodes.join(done, "node", "left_anti"))
        e, size = _stored(same.join(done.withColumnRenamed("node", "s"), "s", "left_anti")
                          .join(done.withColumnRenamed("node", "d"), "d", "left_anti").select("s", "d"))
    return reduce(DataFrame.unionByName, found) if found else nodes.select("node", F.col("node").alias("label"))


def nodes_on_cycles(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Nodes that reach themselves through one or more edges (column ``node``).

    First peels nodes without incoming or outgoing edges, which cannot lie on a cycle, and shortens chains, until
    nothing changes: a chain or ring of any length is gone after a number of rounds that grows with the logarithm of
    its length. What is left is split into strongly connected components. A node taken out of a chain is on a cycle
    when its two neighbours were in the same component.
    """
    e, size = _stored(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
                      .select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct())
    chains: list[DataFrame] = []
    for layer in count():
        e, left = _peel(e)
        taken_out = 0
        if left and (left == size or layer >= LAYERS_BEFORE_SHORTENING):
            taken, taken_out = _shorten_chains(e)
        if taken_out:
            chains.append(taken)
            e, left = _link_past(e, taken)
        elif left == size or not left:
            break
        size = left
    cyclic, found = _stored(_components(e, left))
    if found:
        for taken in reversed(chains):  # the last taken out had neighbours that stayed longest
            ends = cyclic.select(F.col("node").alias("after"), F.col("label").alias("_label"))
            between = (taken.join(cyclic.withColumnRenamed("node", "before"), "before").join(ends, "after")
                       .where(F.col("label") == F.col("_label")).select("node", "label"))
            cyclic, _ = _stored(cyclic.unionByName(between))
    return cyclic.select("node")
