"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word's probability is the sum over all
ways to cut it into pieces, by the forward algorithm; a text's is the product over its words. The probabilities are
learned by expectation-maximisation from the words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers that are neither letters nor digits, such as fractions and superscripts.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
#: A word, which may hold such numerals: a quick search.
_WORDS = re.compile(r"[^\W\d_]+")
#: A word: letters only.
_LETTERS = re.compile(rf"[^\W\d_{_NUMERALS}]+")
#: Words up to this length are scored many at a time, longer ones one by one.
LONGEST = 32
#: Words whose scores a Python worker remembers, and words or texts handled at a time.
REMEMBERED, BLOCK = 1 << 18, 1 << 9
#: Probability of a letter that no piece covers, and how often each piece counts before anything is seen.
UNKNOWN, PRIOR = 1e-7, 0.01


def read_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary, in lower case; a leading U+2581 marks the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in pieces if _LETTERS.fullmatch(p.lstrip("▁")))


def words_of(text: str) -> list[str]:
    text = text.lower()
    words = _WORDS.findall(text)
    return words if not words or "".join(words).isalpha() else _LETTERS.findall(text)


def long_word_score(word: str, model: dict) -> np.ndarray:
    """The same as ``word_scores`` for one word of any length. Sums are scaled up on the way, as they would vanish."""
    index, longest, table = model["index"], model["longest"], model["table"]
    word, scale = "▁" + word, np.zeros(table.shape[1])
    sums = np.zeros((longest, table.shape[1]))  # for the last places, the latest at the end
    sums[-1] = 1
    for j in range(1, len(word) + 1):
        spans = [(-k, index.get(word[j - k:j], -1 if k == 1 else -2)) for k in range(1, min(longest, j) + 1)]
        places, found = zip(*(s for s in spans if s[1] != -2))
        new = (sums[list(places)] * table[list(found)]).sum(axis=0)
        sums[:-1] = sums[1:]
        sums[-1] = new
        if new.min() < 1e-100:
            top = sums.max(axis=0)
            sums /= top
            scale += np.log(top)
    return scale + np.log(np.maximum(sums[-1], 1e-300))


def word_scores(words: list[str], model: dict) -> np.ndarray:
    """The log-probability of each word in each language, summed over all segmentations, for many words at once."""
    index, longest = model["index"], model["longest"]
    table = model["table"]  # the last row is for an unknown letter, the one before for what isn't a piece
    scores = np.empty((len(words), table.shape[1]))
    by_length: dict[int, list[int]] = {}
    for at, word in enumerate(words):
        by_length.setdefault(len(word), []).append(at)
    for length, places in by_length.items():
        if length > LONGEST:
            for at in places:
                scores[at] = long_word_score(words[at], model)
            continue
        spans = [(i, j) for j in range(1, length + 2) for i in range(max(0, j - longest), j)]
        for start in range(0, len(places), BLOCK):
            some = places[start:start + BLOCK]
            found = np.array([[index.get(word[i:j], -1 if j == i + 1 else -2) for i, j in spans]
                              for word in ("▁" + words[at] for at in some)])
            sums = np.zeros((length + 2, len(some), table.shape[1]))
            sums[0] = 1
            for k, (i, j) in enumerate(spans):
                sums[j] += sums[i] * table[found[:, k]]
            scores[some] = np.log(np.maximum(sums[-1], 1e-300))
    return scores


def learn(counts: Iterable[tuple[str, str, int]], pieces: list[str], steps: int = 2) -> dict:
    """A model from (language, word, count) rows: ``languages`` and the ``table`` of each piece's probability in them."""
    counts = list(counts)
    languages = sorted({language for language, _, _ in counts})
    longest = max(map(len, pieces))
    tables = []
    for language in languages:
        words = [("▁" + w, n) for own, w, n in counts if own == language]
        table = {p: 1 / len(pieces) for p in pieces}
        for _ in range(steps):
            seen = dict.fromkeys(pieces, PRIOR)
            for word, n in words:
                size = len(word)
                spans = [(i, j, p) for i in range(size) for j in range(i + 1, min(size, i + longest) + 1)
                         if (p := table.get(word[i:j]) or (UNKNOWN if j == i + 1 else 0))]
                ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
                for i, j, p in spans:
                    ahead[j] += ahead[i] * p
                for i, j, p in reversed(spans):
                    behind[i] += behind[j] * p
                if ahead[size]:
                    for i, j, p in spans:
                        if word[i:j] in seen:
                            seen[word[i:j]] += n * ahead[i] * p * behind[j] / ahead[size]
            total = sum(seen.values())
            table = {p: x / total for p, x in seen.items()}
        tables.append(table)
    rows = [[t[p] for t in tables] for p in pieces] + [[0.0] * len(tables), [UNKNOWN] * len(tables)]
    return {"languages": languages, "index": {p: i for i, p in enumerate(pieces)}, "table": np.array(rows), "longest": longest}


def fit(labelled: DataFrame, pieces: list[str], documents: int = 1000, words: int = 5000) -> dict:
    """Learn from about ``documents`` documents per language, chosen by hash, and the ``words`` commonest words of each."""
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return {"languages": []}
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, documents / n)]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST}}}"), F.lit(0)))
    counted = labelled.filter(draw < share).select("lang", word.alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    common = counted.withColumn("rank", rank).filter(F.col("rank") <= words).orderBy("lang", "rank").collect()
    return learn(((r["lang"], r["word"], r["count"]) for r in common), pieces)


def guess_block(texts: pd.Series, model: dict) -> pd.DataFrame:
    """``lang`` and ``score`` of each text."""
    found = [words_of(text or "") if model["languages"] else [] for text in texts]
    words = set().union(*found)
    places = model.setdefault("places", {})
    new = [w for w in words if w not in places]
    if len(places) + len(new) > REMEMBERED:
        places.clear()
        new = list(words)
    if new:
        before = model["scores"][:len(places)] if places else np.zeros((0, len(model["languages"])))
        model["scores"] = np.concatenate([before, word_scores(new, model)])
        places.update(zip(new, range(len(places), len(places) + len(new))))
    guesses = []
    for words in found:
        if words:
            total = model["scores"][[*map(places.__getitem__, words)]].sum(axis=0)
            odds = np.exp((total - total.max()) / len(words))
            guesses.append((model["languages"][int(total.argmax())], float(odds.max() / odds.sum())))
        else:
            guesses.append(("und", 0.0))
    return pd.DataFrame(guesses, columns=["lang", "score"])


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from ``text`` alone.

    ``score`` is the language's share of the probability per word, from 0 to 1. A text that is NULL or has no letter
    is ``und`` with score 0, and so is every text where nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def guess(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value  # what is remembered here lives as long as the Python worker
        for batch in texts:
            yield pd.concat([guess_block(batch.iloc[at:at + BLOCK], model) for at in range(0, max(1, len(batch)), BLOCK)])

    rows = docs.select(F.struct(*docs.columns).alias("row"), guess("text").alias("guess"))
    return rows.select("row.*", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def keep_identified(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs`` whose text is in some language; those that are NULL or have no letter go.

    This holds as well where nothing was learned and no language can be named.
    """
    if not model["languages"]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return predict(rows, model).filter("lang_pred <> 'und'").select("row.*")
