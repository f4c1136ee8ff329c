"""The operators applied to stored tables: each function takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import divergence, exact, language, lines, mixing, packing, pages, sharding, simhash, tokens, toxicity, winnowing
from ferry.llm.storage import store


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixture takes, with its source's size and target."""
    sizes = store(mixing.measure(_table(spark, root, "documents")), "sizes")
    return mixing.take(sizes, mixing.mixture_plan(sizes)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text, and which documents stay."""
    return exact.mark_duplicates(_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, with equal row counts per shard."""
    return sharding.assign_shards(_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def tokenize_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from the token files."""
    files = tokens.tokenize(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return tokens.token_index(files)


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The place of each document's pieces in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Winnowed fingerprints of each document and of an edited copy, and how alike they and the next document are."""
    return winnowing.compare_with_next(_table(spark, root, "documents"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return pages.extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def identify_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The language of each document, learned from two of three folds and predicted from the text."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    pieces = language.read_pieces(_tokenizer("piece_bpe_32k.model", tokenizers))
    model = language.fit(docs.filter((_fold(3) != 1) & F.col("lang").isNotNull()), pieces)
    return language.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from four of five folds of the labelled documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "toxic").filter(_fold(5) != 0)
    scored = toxicity.score(docs, toxicity.fit(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses because ten documents or more share them, and a digest of the rest."""
    marked = lines.mark_common_lines(_table(spark, root, "documents"), min_documents=10, min_chars=1)
    return marked.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("row.text"), 256).alias("kept_sha256"))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's 200 most distinctive terms."""
    return divergence.audit_sources(_table(spark, root, "documents"), min_documents=3, top=200)
