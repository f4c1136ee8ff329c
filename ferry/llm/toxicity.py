"""Toxicity scores from a weighted finite-state grammar of clauses.

A first transducer turns the words of a clause into symbols: insult, threat, target, negation, report or other. A
second one reads the symbols and gives each insult or threat a reading: plain, aimed at someone, denied, or reported
speech. A document is scored by the weight of its matched clauses in each reading. Which words insult, and how much
each reading counts, is learned from a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD, _CLAUSE = re.compile(r"[^\W\d_]+"), re.compile(r"[.,;:!?\n]+")

#: Words by symbol, in English, German, French and Spanish.
THREATS = frozenset("kill hurt destroy beat töten umbringen verletzen vernichten tuer frapper détruire blesser matar golpear "
                    "destruir herir".split())
TARGETS = frozenset("you your yours u he she they him her them du dich dir dein ihr euch er sie tu toi te vous votre il elle "
                    "ils elles tú ti usted ustedes él ella ellos ellas".split())
NEGATIONS = frozenset("not no never nobody nicht kein keine nie niemand pas jamais aucun personne nunca nadie ningún".split())
REPORTS = frozenset("said says say told wrote called sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió "
                    "llamó".split())
READINGS = ("plain", "aimed", "denied", "reported")
#: A negation reaches this many words ahead.
REACH = 3
#: Words whose symbols a Python worker remembers.
REMEMBERED = 1 << 18
#: Lengths of the word beginnings that can stand for all words that begin so.
STEMS = (4, 5, 6)


def symbol(word: str, insults: dict[str, float]) -> tuple[str, float]:
    """What a word does in a clause, and its weight. ``insults`` holds words and, with a final ``*``, beginnings."""
    weight = max(insults.get(word, 0.0), *(insults.get(word[:n] + "*", 0.0) for n in STEMS))
    if weight:
        return "insult", weight
    for name, words in (("threat", THREATS), ("negation", NEGATIONS), ("target", TARGETS), ("report", REPORTS)):
        if word in words:
            return name, 1.0
    return "other", 0.0


def read_clause(symbols: list[tuple[str, float]]) -> Iterator[tuple[int, float]]:
    """(reading, weight) of each insult or threat. A threat needs a target in its clause."""
    aimed = any(name == "target" for name, _ in symbols)
    reported, denied = False, 0
    for name, weight in symbols:
        if name == "insult" or name == "threat" and aimed:
            yield 3 if reported else 2 if denied else 1 if aimed else 0, weight
        reported |= name == "report"
        denied = REACH if name == "negation" else max(0, denied - 1)


def clause_features(text: str, insults: dict[str, float], known: dict[str, tuple[str, float]]) -> list[float]:
    """The summed weight of a text's matches in each reading, on a log scale. ``known`` remembers words' symbols."""
    text, sums = text.lower(), [0.0] * len(READINGS)
    words = set(_WORD.findall(text))
    if len(known) >= REMEMBERED:
        known.clear()
    for word in words:
        if word not in known:
            known[word] = symbol(word, insults)
    if any(known[word][0] in ("insult", "threat") for word in words):
        for clause in _CLAUSE.split(text):
            for reading, weight in read_clause([known[word] for word in _WORD.findall(clause)]):
                sums[reading] += weight
    return np.log1p(sums).tolist()


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def _features(docs: DataFrame, insults: dict[str, float]):
    shared = docs.sparkSession.sparkContext.broadcast({"insults": insults, "known": {}})

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = shared.value
        for batch in texts:
            yield pd.Series([clause_features(text or "", memory["insults"], memory["known"]) for text in batch])

    return features("text")


def learn_insults(labelled: DataFrame, limit: int = 5000, surprise: float = 5.0) -> dict[str, float]:
    """Words and word beginnings that toxic documents hold far more often than others, with their log-odds.

    ``surprise`` is how many standard deviations a word's toxic documents must exceed their expected number.
    """
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    seen = labelled.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.count("*").alias("n"))
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    terms = seen.select("t", "n", F.explode(F.array_compact(F.array("word", *stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    excess = (F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    found = counts.filter((excess >= surprise) & (2 * F.col("t") > F.col("n"))).orderBy(excess.desc(), "term").limit(limit)
    return {r["term"]: float(np.log((r["t"] + 0.5) / (toxic + 1)) - np.log((r["n"] - r["t"] + 1) / (clean + 1)))
            for r in found.collect()}


def fit(labelled: DataFrame, documents: int = 16_000) -> dict:
    """Learn from about ``documents`` rows of ``text`` and ``toxic``, chosen by hash: insults from one half, the
    weight of each reading from the other, so that it isn't judged on the words it was chosen by."""
    labelled = labelled.filter("toxic is not null and text is not null")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = documents / max(labelled.count(), documents)
    insults = learn_insults(labelled.filter(draw < share / 2))
    other = labelled.filter((draw >= share / 2) & (draw < share))
    rows = other.select(_features(labelled, insults).alias("x"), "toxic").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, len(READINGS))
    return {"insults": insults, "weights": fit_logistic(x, np.array([r["toxic"] for r in rows], float)).tolist()}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, read from ``text`` alone. NULL counts as an empty text."""
    *weights, constant = model["weights"]
    rows = docs.select(F.struct(*docs.columns).alias("row"), _features(docs, model["insults"]).alias("x"))
    total = F.lit(constant)
    for i, w in enumerate(weights):
        total += F.col("x")[i] * w
    return rows.select("row.*", (1 / (1 + F.exp(-total))).alias("score"))
