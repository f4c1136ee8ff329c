"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source that needs part of its words takes the documents whose hash lies below a
threshold, so a larger budget always contains a smaller one and reruns agree. The threshold comes from histograms:
words are summed by source and leading hash digit, the digit where the budget runs out is found, and only documents
in that one bucket are counted again by their next digit. Nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.storage import store, word_count

#: A hash has this many digits of this many bits.
DIGITS, DIGIT_BITS = 3, 12


def _place(seed: int) -> Column:
    """A document's fixed hash, from 0 to 2^36 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DIGITS * DIGIT_BITS).alias("place")


def measure(docs: DataFrame, seed: int = 42) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``place``, the document's fixed hash."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _place(seed))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` in words.

    The words of the whole corpus are shared out by weight. ``weights`` are dealt to the sources in code-point order
    (NULL last) and repeat. A target stops at ``max_repeats`` times its source; what is over is shared out again by
    weight among the rest. The windows run over the list of sources, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", (F.col("source_size") * float(max_repeats)).alias("most"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
    # Sources fill up in the order of most / weight. The water level is the first at which the next one isn't full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.select("*", ((F.sum("source_size").over(everything) - full_before) / open_weight).alias("level"),
                            F.row_number().over(filling).alias("turn"))
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct("turn", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mixture_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """The targets with ``passes``, how often each document of the source is taken, and ``threshold``: documents whose
    ``place`` lies below it are taken once more."""
    share = F.col("target") / F.col("source_size")
    passes = F.when(F.col("source_size") > 0, F.floor(share)).otherwise(0)
    plan = source_targets(sizes, weights, max_repeats).select(
        "source", "source_size", "target", passes.alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("wanted"), F.lit(0).cast("long").alias("threshold"))
    for digit in reversed(range(DIGITS)):
        plan = store(_refine(sizes, plan, digit * DIGIT_BITS), "mixture")
    return plan.drop("wanted")


def _refine(sizes: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Fix one more digit of each threshold; ``wanted`` becomes what the boundary bucket still has to give."""
    inside = sizes.join(
        plan.select(F.col("source").alias("of"), F.col("threshold").alias("prefix")),
        F.col("source").eqNullSafe(F.col("of"))
        & (F.shiftright("place", shift + DIGIT_BITS) == F.shiftright("prefix", shift + DIGIT_BITS)))
    histogram = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    sums = histogram.select(F.col("source").alias("of"), "bucket", "words", upto.alias("upto"))
    crossing = (plan.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("upto") > F.col("wanted")), "left")
                .groupBy("source", "source_size", "target", "passes", "wanted", "threshold")
                .agg(F.min(F.struct("bucket", "words", "upto")).alias("edge")))
    left = F.col("wanted") - (F.col("edge.upto") - F.col("edge.words"))
    # The last bucket holds one document as a rule; it is taken if that brings the source nearer to its target.
    last = F.when(2 * left >= F.col("edge.words"), 1).otherwise(0) if shift == 0 else F.lit(0)
    return crossing.select(
        "source", "source_size", "target", "passes", F.coalesce(left, F.lit(0.0)).alias("wanted"),
        F.coalesce(F.shiftleft(F.col("edge.bucket"), shift) + last, F.col("threshold")).alias("threshold"))


def take(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's ``source_size`` and ``target`` and ``times``, how often the mix takes the document."""
    of = plan.withColumnRenamed("source", "of")
    return measured.join(of, F.col("source").eqNullSafe(F.col("of"))).select(
        *measured.columns, "source_size", "target",
        (F.col("passes") + (F.col("place") < F.col("threshold")).cast("int")).alias("times"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3,
                seed: int = 42) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out so that each source has its target in words.

    Documents are taken whole, so a source misses its target by at most half a document, and never more than
    ``max_repeats`` times. Texts that are NULL or have no words weigh nothing and follow their source. Rows alike in
    id and text share a hash and go together. An empty table stays empty.
    """
    plan = mixture_plan(store(measure(docs, seed), "sizes"), weights, max_repeats)
    taken = take(docs.select(F.struct(*docs.columns).alias("row"), "source", _place(seed)), plan)
    return taken.select(F.explode(F.array_repeat("row", F.col("times").cast("int"))).alias("row")).select("row.*")
