"""Expressions over positional tree paths such as ``/``, ``/3/`` and ``/3/1.1/``.

A node's ancestors are the nodes that are a text prefix of it ending at a slash, so ``/1/`` is above
``/1/3/`` but not above ``/10/`` or ``/1.1/``. Dotted labels are plain text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_labels(node) -> Column:
    """The non-empty parts between slashes: ``/1/3.1/`` gives ``[1, 3.1]``, ``/`` gives ``[]``."""
    return F.filter(F.split(_col(node), "/"), lambda x: x != "")


def label_count(node) -> Column:
    return F.size(path_labels(node))


def path_prefixes(node) -> Column:
    """Every text prefix of the node that ends at a slash, and the node itself.

    ``/1/3/`` gives ``/``, ``/1/``, ``/1/3/``. These are exactly the node values that can be its
    ancestors, so ancestor lookups become equality joins instead of ``LIKE`` scans.
    """
    n = _col(node)
    cuts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(n), F.lit(1))),
                    lambda i: F.substring(n, i, 1) == "/")
    return F.array_distinct(F.concat(F.transform(cuts, lambda i: F.substring(n, 1, i)), F.array(n)))


def is_under(node, root: str) -> Column:
    """The node equals ``root`` or lies below it (text prefix). Pushes down to Parquet as a prefix filter."""
    n = _col(node)
    return (n == F.lit(root)) | n.startswith(root)


def dotted_path(keys) -> Column:
    """Keys joined with dots, as the target's label path (``1.2.7``)."""
    return F.array_join(F.transform(_col(keys), lambda k: k.cast("string")), ".")
