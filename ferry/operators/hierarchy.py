"""Trees stored as positional paths: ancestor pairs, key paths, levels, subtrees and re-keying.

The ancestor test "A's path is a text prefix of N's path" is turned into an equality join: each node
is exploded into its at most depth + 1 prefixes (``path_prefixes``) and joined to the nodes on
equality. Work is N x depth instead of N x N, and the join is a normal shuffle or broadcast join; the
root prefix, shared by every row, is a hot key that adaptive skew handling splits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.paths import dotted_path, is_under, label_count, path_prefixes


def ancestor_pairs(df: DataFrame, key: str, node: str, level: str, ancestors: DataFrame | None = None) -> DataFrame:
    """Pair each row with every row whose node is a prefix of its node, itself included.

    Returns ``key, node, anc_key, anc_node, anc_level``. Rows sharing a node pair with each other;
    rows with a NULL node have no pairs.
    """
    anc = (ancestors if ancestors is not None else df).where(F.col(node).isNotNull()).select(
        F.col(key).alias("anc_key"), F.col(node).alias("anc_node"), F.col(level).alias("anc_level"))
    exploded = df.where(F.col(node).isNotNull()).select(
        key, node, F.explode(path_prefixes(node)).alias("anc_node"))
    return exploded.join(anc, "anc_node").select(key, node, "anc_key", "anc_node", "anc_level")


def build_key_paths(df: DataFrame, key: str, node: str, level: str) -> DataFrame:
    """``node, key_path``: for each distinct non-NULL node, the keys of all rows whose node is a prefix
    of it, ordered by their level (NULL levels last) and then key. Absent ancestors are simply not
    found."""
    nodes = df.where(F.col(node).isNotNull()).select(node).distinct()
    anc = df.where(F.col(node).isNotNull()).select(
        F.col(node).alias("anc_node"), F.col(level).alias("anc_level"), F.col(key).alias("anc_key"))
    chains = (nodes.select(node, F.explode(path_prefixes(node)).alias("anc_node"))
              .join(anc, "anc_node")
              .groupBy(node).agg(F.array_sort(F.collect_list(
                  F.struct(F.col("anc_level").isNull().alias("no_level"), "anc_level", "anc_key"))).alias("chain")))
    return chains.select(node, F.transform("chain", lambda s: s["anc_key"]).alias("key_path"))


def rekey_paths(df: DataFrame, key: str, node: str, level: str) -> DataFrame:
    """Replace positional nodes by dotted paths of ancestor keys.

    Adds ``new_path`` (keys joined with ``.``; a NULL node keeps the default path, its own key) and
    ``new_level`` (labels in the new path). Rows sharing a node get the same path.
    """
    paths = build_key_paths(df, key, node, level)
    joined = df.join(paths, node, "left")
    return joined.select(
        *df.columns,
        F.coalesce(dotted_path("key_path"), F.col(key).cast("string")).alias("new_path"),
        F.coalesce(F.size("key_path"), F.lit(1)).cast("smallint").alias("new_level"),
    )


def recompute_levels(df: DataFrame, path: str, level: str, sep: str = ".") -> DataFrame:
    """Set ``level`` to the number of labels in a dotted ``path``; the root has 1."""
    return df.withColumn(level, F.size(F.split(F.col(path), re.escape(sep), -1)).cast("smallint"))


def subtree(df: DataFrame, node: str, root: str) -> DataFrame:
    """Rows at ``root`` or below it, with ``levels_below`` (labels in the node minus those in root)."""
    root_labels = len([p for p in root.split("/") if p])
    return df.where(is_under(node, root)).withColumn("levels_below", (label_count(node) - root_labels).cast("int"))


def duplicate_nodes(df: DataFrame, node: str) -> DataFrame:
    """``node, row_count`` for non-NULL nodes held by two or more rows."""
    return (df.where(F.col(node).isNotNull()).groupBy(F.col(node).alias("node"))
            .agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1))


def remap_foreign_key(child: DataFrame, parent: DataFrame, natural_key: str, new_key: str,
                      parent_natural_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Swap a child's natural reference (for example a document path) for the parent's surrogate key.

    Returns ``(remapped, orphans)``: the inner join, and the child rows whose reference is NULL or
    matches no parent, which the inner join drops.
    """
    pkey = parent_natural_key or natural_key
    keys = parent.select(F.col(pkey).alias(natural_key), F.col(new_key))
    remapped = child.join(keys, natural_key)
    orphans = child.join(keys.select(natural_key), natural_key, "left_anti")
    return remapped, orphans


def rekey_hierarchy(df: DataFrame, node: str, level: str, key: str | None = None, path: str | None = None,
                    root: Column | None = None, root_node: str = "/") -> DataFrame:
    """The whole tree conversion: optional surrogate keys, root repair, key paths, new levels.

    ``key`` names an existing key column; when it is None a dense key ``id`` is generated. ``root``
    selects the row to repair as the root (node ``root_node``, level 0) before paths are built. The
    result keeps every column, replaces ``node`` by the dotted key path (the old value moves to
    ``source_<node>``) and ``level`` by the number of labels in it.
    """
    from ferry.operators.keys import assign_surrogate_key
    from ferry.operators.mutate import update_where

    if key is None:
        df = assign_surrogate_key(df, "id")
        key = "id"
    if root is not None:
        df = update_where(df, root, {node: F.lit(root_node), level: F.lit(0)})
    paths = rekey_paths(df, key, node, level)
    out = paths.withColumn(f"source_{node}", F.col(node)).withColumn(node, F.col("new_path")) \
        .withColumn(level, F.col("new_level"))
    return out.drop("new_path", "new_level") if path is None else out.withColumnRenamed("new_path", path)
