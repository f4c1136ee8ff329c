"""Auditing how the sources of each language differ in their words.

For every language and source, two reports: how far the source's word frequencies lie from those of each other source,
and which terms it uses most beyond the language as a whole. Frequencies are exact integers, in billionths with one
added to each count, so any engine gets the same ranks.

The terms of the second report come from a skyband. A term's value rises with its count in the source and falls with
its count in the language, whatever the totals are. A term that ``top`` earlier ones match or beat in both counts can
never be reported, so each partition drops it before anything is shuffled; the rest are merged and ranked exactly.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.grouped import whole_groups
from ferry.llm.storage import store

#: For each byte of UTF-8: letters A-Z become lower case, a-z and what lies beyond ASCII stay, all else separates terms.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: A task hands on its counts of terms when it holds this many.
TERMS_HELD = 500_000
_COUNTS = "lang string, source string, term string, n long, total long"
#: Rows that a task compares at once.
ROWS_AT_ONCE = 1024
#: Counts of one language that a task turns into a dense table, on average.
COUNTS_PER_TASK = 500_000


def kept_terms(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """Terms in at least ``min_documents`` of a language's documents: ``lang``, ``source``, ``term``, its count ``n`` there
    and ``total`` in the language, and ``leads``, true for one row of each language and term."""
    texts = docs.select(_named("lang"), _named("source"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    # A number sorts much faster than text. Terms that happen to share it are told apart when they are added up.
    keyed = counted.withColumn("key", F.xxhash64("lang", "term"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_sum_terms(min_documents), f"{_COUNTS}, leads boolean")


def _sum_terms(min_documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the tasks' counts and keep the terms that enough documents of the language hold."""
    names = ["term", "lang", "source"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["key"]):
            codes = [rows[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in names]
            order = np.lexsort(codes[::-1])
            changes = [np.diff(c[order], prepend=-1) != 0 for c in codes]
            terms, sources = np.flatnonzero(changes[0] | changes[1]), np.flatnonzero(changes[0] | changes[1] | changes[2])
            n, documents = (rows[c].to_numpy()[order] for c in ("n", "documents"))
            term = np.searchsorted(terms, sources, "right") - 1
            kept = np.add.reduceat(documents, terms)[term] >= min_documents
            chosen = rows.select(["lang", "source", "term"]).take(pa.array(order[sources[kept]]))
            counts = [np.add.reduceat(n, sources)[kept], np.add.reduceat(n, terms)[term][kept], np.isin(sources, terms)[kept]]
            yield from pa.Table.from_arrays([*chosen.columns, *map(pa.array, counts)],
                                            ["lang", "source", "term", "n", "total", "leads"]).to_batches()
    return add


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the terms in a task's texts, handed on whenever there are ``TERMS_HELD`` of them."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            n, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_LETTERS).split()
            n.update(terms)
            documents.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) >= TERMS_HELD:
            yield from _term_rows(counts)
            counts.clear()
    yield from _term_rows(counts)


def _term_rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, documents) in counts.items():
        terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
        columns = [pa.array([name] * len(n), pa.string()) for name in (lang, source)]
        yield pa.RecordBatch.from_arrays([*columns, terms, pa.array(n.values(), pa.int64()), pa.array([documents[t] for t in n], pa.int64())],
                                         ["lang", "source", "term", "n", "documents"])


def _named(column: str) -> Column:
    return F.coalesce(column, F.lit("")).alias(column)


def _share(count: Column, size: Column, terms: Column) -> Column:
    """A count's share in billionths, rounded down, plus one. Decimals keep the product exact for any count."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (size + terms).cast("decimal(20,0)"))


def audit_sources(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 in each source and part.

    Part ``pair`` has a row for each other source of the language; part ``term`` the first ``top`` terms that the source
    uses more than the language does. With shares p of the source and q of the other side, a term is worth (p - q)^2 / q,
    rounded down, and a pair the sum over all kept terms. NULL text, language or source counts as empty. A source
    without kept terms is still compared, and a language without any has pairs of value 0. An empty table gives no rows.
    """
    counts = store(kept_terms(docs, min_documents), "terms")
    langs = counts.groupBy("lang").agg(F.count_if("leads").alias("terms"), F.sum("n").alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    named = docs.select(_named("lang"), _named("source")).distinct()
    groups = store(named.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0), "sources")
    in_order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = _pair_values(counts, groups).withColumn("rank", F.row_number().over(in_order))
    terms = _term_values(counts, groups, top).withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(
        terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def _term_values(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` of every term that may be among the first ``top`` of its source."""
    band = counts.drop("leads").sortWithinPartitions("term").mapInArrow(_skyband(top), _COUNTS)
    merged = band.repartition("lang", "source").sortWithinPartitions("term").mapInArrow(_skyband(top), _COUNTS)
    p, q = _share(F.col("n"), F.col("size"), F.col("terms")), _share(F.col("total"), F.col("lang_size"), F.col("terms"))
    shares = merged.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    return shares.filter("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def _skyband(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the terms that fewer than ``k`` others of their source dominate.

    A term dominates another if its count in the source is no lower, its count in the language no higher and it comes
    first in UTF-8 order. Rows arrive in that order, so each is judged against those of its source before it, and only
    the counts of the kept ones are remembered. Those are enough: a term with ``k`` dominators has ``k`` among the kept.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple[int, int], _Band] = {}
        names: dict[str, int] = {}
        for batch in batches:
            n, total = (batch[c].to_numpy() for c in ("n", "total"))
            groups = np.array([[names.setdefault(x, len(names)) for x in batch[c].to_pylist()] for c in ("lang", "source")])
            order = np.lexsort(groups)
            starts = np.flatnonzero((np.diff(groups[:, order], prepend=-1) != 0).any(axis=0))
            chosen = []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                group = tuple(groups[:, order[start]].tolist())
                band = bands.setdefault(group, _Band(k))
                for at in range(start, end, ROWS_AT_ONCE):
                    rows = order[at:min(end, at + ROWS_AT_ONCE)]
                    chosen.append(rows[band.admit(n[rows], total[rows])])
            yield batch.take(pa.array(np.sort(np.concatenate(chosen or [[]])).astype(np.int64)))
    return keep


class _Band:
    """The counts of one source's terms that fewer than ``k`` others dominate."""

    def __init__(self, k: int):
        self.k, self.n, self.total = k, np.empty(0, np.int64), np.empty(0, np.int64)
        self.limit_n, self.limits = self.n, self.total

    def admit(self, n: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Positions of the new terms that belong to the band, which takes them in."""
        # Members whose count is no lower, as of when the limits were set; older limits only let more terms through.
        as_high = np.searchsorted(-self.limit_n, -n, "right")
        rows = np.flatnonzero(total < np.append(self.limits, np.iinfo(np.int64).max)[as_high - 1])
        rows = rows[self._dominators(n[rows], total[rows]) < self.k]
        self.n, self.total = np.append(self.n, n[rows]), np.append(self.total, total[rows])
        if len(self.n) > 1.2 * len(self.limits) + self.k:
            self._set_limits()
        return rows

    def _dominators(self, n: np.ndarray, total: np.ndarray) -> np.ndarray:
        """How many members and earlier new terms dominate each new term."""
        found = ((self.n >= n[:, None]) & (self.total <= total[:, None])).sum(axis=1)
        return found + np.tril((n >= n[:, None]) & (total <= total[:, None]), -1).sum(axis=1)

    def _set_limits(self) -> None:
        """For each member, the k-th lowest total among those whose count is no lower. Terms that reach it are out."""
        order = np.argsort(-self.n, kind="stable")
        lowest: list[int] = []  # negated, so that the highest of the k lowest comes first
        limits = np.full(len(order), np.iinfo(np.int64).max)
        for i, total in enumerate(self.total[order].tolist()):
            if len(lowest) < self.k:
                heapq.heappush(lowest, -total)
            else:
                heapq.heappushpop(lowest, -total)
            if len(lowest) == self.k:
                limits[i] = -lowest[0]
        self.limit_n, self.limits = self.n[order], limits


def _pair_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, summed over all kept terms.

    Terms are dealt to tasks. Each gets the language's sources too, as a source's share of a term that it lacks counts.
    """
    buckets = counts.count() // COUNTS_PER_TASK + 1
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"), "term", "source",
        _share(F.col("n"), F.col("size"), F.col("terms")).alias("p"))
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("size"), F.col("terms"))).otherwise(1)
    places = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"), "source",
                           lacking.alias("p"))
    sums = shares.groupBy("lang", "bucket").cogroup(places.groupBy("lang", "bucket")).applyInPandas(
        _sum_pairs, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _sum_pairs(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The value of each pair of sources over some terms of one language."""
    names = pd.Index(sources["source"])
    absent = sources["p"].to_numpy(np.int64)
    sums = np.zeros((len(names), len(names)), np.int64)
    at, terms = pd.factorize(shares["term"])
    source, p = names.get_indexer(shares["source"]), shares["p"].to_numpy(np.int64)
    order = np.argsort(at, kind="stable")
    at, source, p = at[order], source[order], p[order]
    step = max(1, (1 << 20) // max(1, len(names)))
    for low in range(0, len(terms), step):
        table = np.tile(absent, (min(step, len(terms) - low), 1))
        here = slice(*np.searchsorted(at, [low, low + step]))
        table[at[here] - low, source[here]] = p[here]
        for i in range(len(names)):
            gap = table[:, i, None] - table
            sums[i] += (gap * gap // table).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = sources["lang"].iloc[0] if len(sources) else None
    return pd.DataFrame({"lang": lang, "source": names[one], "item": names[other], "value": sums[one, other]})
