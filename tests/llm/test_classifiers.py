"""Language identification and toxicity scores: small made-up texts, and held-out accuracy on the stored tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ferry.llm import language, queries, toxicity


def all_segmentations(word, table):
    if not word:
        return 1.0
    return sum(table.get(word[:n], 0.0) * all_segmentations(word[n:], table) for n in range(1, len(word) + 1))


def test_word_score_sums_all_segmentations():
    pieces = sorted(["▁a", "a", "b", "ab", "ba", "▁ab", "▁", "aba"])
    model = language.learn([("x", "aba", 3), ("x", "ab", 1), ("y", "bab", 2)], pieces)
    for word in ("a", "ab", "aba", "babab"):
        for column, score in enumerate(language.word_scores([word], model)[0]):
            table = {p: model["table"][i, column] for p, i in model["index"].items()}
            assert score == pytest.approx(math.log(all_segmentations("▁" + word, table)))


def test_words_of_any_length_are_scored_whole(monkeypatch):
    pieces = sorted(["▁a", "a", "b", "ab", "ba", "▁ab", "▁", "aba"])
    model = language.learn([("x", "aba", 3), ("x", "ab", 1), ("y", "bab", 2)], pieces)
    words = ["a", "babab", "abcab" * 6]
    together = language.word_scores(words, model)
    monkeypatch.setattr(language, "LONGEST", 0)
    assert language.word_scores(words, model) == pytest.approx(together)
    # Without vanishing sums, each further repetition adds the same.
    a, b, c = (language.long_word_score("abcab" * n, model) for n in (1000, 2000, 3000))
    assert c - b == pytest.approx(b - a)


def test_numerals_are_no_letters():
    assert language.words_of("x² + ½ Ⅷ ٣ = Größe_ñ") == ["x", "größe", "ñ"]


def test_odd_texts_have_a_defined_language(spark):
    model = language.learn([("x", "aba", 3), ("y", "cdc", 2)], ["a", "b", "c", "d", "▁"])
    docs = spark.createDataFrame([(1, None, "p"), (2, "", "q"), (3, "12 !?", "r"), (4, "Aba", None), (5, "cdc " * 100_000, "s"),
                                  (5, "cdc", "s")], "doc_id long, text string, guess string")
    got = language.predict(docs, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "x", "y", "y"]
    assert all(0 <= r.score <= 1 for r in got)
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 5]
    assert language.predict(docs.limit(0), model).count() == 0


def test_a_rare_language_keeps_its_words(spark):
    rows = [("x", "aba bab abab baba " * 50)] * 3 + [("y", "cdc dcd")]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"), ["a", "b", "c", "d", "▁"], words=2)
    assert model["languages"] == ["x", "y"]


def test_clauses_tell_readings_apart():
    # Insults made up for the test.
    insults = {"blorb": 2.0}

    def readings(text):
        return [r for r, x in zip(toxicity.READINGS, toxicity.clause_features(text, insults, {})) if x]

    assert readings("What a blorb") == ["plain"]
    assert readings("You are a blorb") == ["aimed"]
    assert readings("you are not a blorb") == ["denied"]
    assert readings("She said you are a blorb") == ["reported"]
    assert readings("A fine day, you see. They beat eggs") == ["aimed"]
    assert readings("beat eggs") == readings("") == []


def test_held_out_languages(spark, root):
    got = queries.identify_languages(spark, root, os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{root}/documents.parquet").filter("lang is not null").select("doc_id", "lang")
    held = got.filter("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_held_out_toxicity(spark, root):
    got = queries.score_toxicity(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").filter("toxic is not null").select("doc_id", "toxic")
    held = got.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted"), F.count("*")).collect()
    share = {r[0]: r[1] for r in held}
    assert share[1] > 0.6 and share[0] < 0.05
