"""Sharding by proportional stratified interleaving.

Within each source, documents are shuffled by a seeded hash and ranked. A document's rank as a fraction of its source
says how far through the corpus it belongs. Sorted by that fraction, every stretch of the corpus holds the sources in
the same proportions, so equal cuts give shards that all match the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.ranking import rank_rows
from ferry.llm.storage import store

#: Rows that are sorted together in one task, on average.
ROWS_PER_BUCKET = 10_000


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, the place there, from 0.

    Shards differ by one row at most. ``size`` is the text's UTF-8 bytes plus one; NULL counts as an empty text. A
    NULL source is a source. Rows alike in id and text may swap places. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")),
                 "shard-rows")
    total = rows.count()
    buckets = total // ROWS_PER_BUCKET + 1
    # The leading bits of the draw, as a bucket number that rises with it.
    by_draw = F.floor((F.shiftright("draw", 32) + 2**31) * buckets / 2**32)
    ranked = rank_rows(rows, ["source"], by_draw, ["draw", "doc_id"], "rank")
    sources = rows.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("source_rows"))
    placed = ranked.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "fraction", (F.col("rank") + 0.5) / F.col("source_rows"))
    by_fraction = F.floor(F.col("fraction") * buckets)
    dealt = rank_rows(placed, [], by_fraction, ["fraction", "source", "draw", "doc_id"], "position")
    cut = dealt.withColumn("shard", F.expr(f"int(position * {shards} div {max(total, 1)})"))
    return cut.select("doc_id", "source", "size", "text_crc32", "shard",
                      F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))
