"""The whole corpus pipeline, stage by stage, on small rows made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ferry.llm.storage import store


@pytest.fixture(scope="module")
def docs(spark, root):
    stored = spark.read.parquet(f"{root}/documents.parquet")
    odd = [(None, None, None, None, None), (-1, "", "en", "web", 0), (-2, "123 !", None, None, 5), (-3, "the same text", "en", None, 13),
           (-3, "the same text", "en", None, 13), (-4, "THE same text", None, "web", 13)]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    return store(stored.filter("doc_id < 300").select(*columns).union(
        spark.createDataFrame(odd, stored.select(*columns).schema)), "pipeline-test")


def test_stages_keep_columns_and_take_effect(spark, root, docs):
    kept, ids = docs, [set(r.doc_id for r in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, store(stage(spark, kept, root), "pipeline-test")
        ids.append(set(r.doc_id for r in kept.select("doc_id").collect()))
        assert ids[-1] <= ids[-2]
        if name != "packing":
            assert kept.columns == before.columns
    assert not ids[1] & {None, -1, -2} and {-3, -4} <= ids[1]
    assert len(ids[2] & {-3, -4}) == 1
    assert kept.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 4096").isEmpty()


def test_documents_without_any_label_stay(spark, root, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, root)
    assert kept.columns == docs.columns
    with_letters = [r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(with_letters) != []


def test_empty_tables_pass_through(spark, root, docs):
    kept = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        kept = store(stage(spark, kept, root), "pipeline-test")
        assert kept.count() == 0
