"""Token files against the tokenizer applied to whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferry.llm import tokens
from ferry.llm.tokens import read_text, text_encoder, token_index, tokenize

ODD = ["", " ", "a  b", "a \n b", " lead", "trail ", "it's 12,5% <|endoftext|> x", "Á b ́c", "x\x85y\x1cz \xa0w",
       "tab\tx \ty", "日本 語 \U0001f600 ok", "\n\n  x\r\n y", "ÉTÉ Straße ΣΑΣ ΣΑΣ"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,joins", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_remembered_words_give_the_ids_of_whole_texts(name, joins, monkeypatch):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice(["ab", " ", "  ", "\n", "'s", "9", "é", ".", "　", "Zz", "\u212b", "İ", "한", "\u1112\u1161", "x,", "ß."]) for _ in range(40))
                   for _ in range(300)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    monkeypatch.setattr(tokens, "REMEMBERED", 7)
    assert list(map(text_encoder({"file": read_text(tokenizer_file(name))}, joins), texts)) == expected


def test_files_round_trip_in_document_order(spark):
    rows = [(i * 7 % 101, f"text {i} " * (i % 9), "x") for i in range(101)] + [(200, None, "n"), (3, "again", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = {(r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_index(tokenize(docs, tokenizer_file("byte_bpe_50k.json"))).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start, expected = 0, set()
    for doc_id, text in sorted((i, t or "") for i, t, _ in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.add((start, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    assert token_index(tokenize(docs.limit(0), tokenizer_file("byte_bpe_50k.json"))).count() == 0
