"""Dropping common lines against plain Python, on small rows made up for the tests."""

import string
from collections import Counter

import pytest

from ferry.llm import lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, "menu\nnull id", "x", "r"), (1, None, "x", "r"), (2, "", "x", None), (3, "\n\n", "x", "r"), (4, "MENU \n\tmenu\r\n menu", "y", "r"),
            (5, "Menu\nÉtat\nétat\n\n end ", "y", "r"), (6, "\n".join(["menu", "own"] * 5000), "y", "r"), (7, "menu", "z", "r"),
            (8, "twice\nmenu\nlast", "z", "r"), (8, "twice\nmenu\nlast", "z", "r"), (9, "a \nno-break space stays", "z", "r")]
    rows += [(20 + i, f"État\nline {i}\nfooter", "w", "r") for i in range(4)]
    return spark.createDataFrame(rows, "doc_id long, text string, short string, row string")


def expected(rows, least, chars):
    keys = [[line.strip(lines.BLANKS).translate(LOWER) for line in (r.text or "").split("\n")] for r in rows]
    held = Counter(k for doc in keys for k in set(doc))
    out = []
    for r, doc in zip(rows, keys):
        kept = [line for line, k in zip((r.text or "").split("\n"), doc) if len(k) < chars or held[k] < least]
        out.append((r.doc_id, "\n".join(kept), len(doc), len(doc) - len(kept)))
    return Counter(out)


@pytest.mark.parametrize("least,chars", [(4, 1), (2, 1), (4, 5), (100, 1)])
def test_matches_plain_version(docs, least, chars):
    marked = lines.mark_common_lines(docs, least, chars)
    got = Counter((r.row.doc_id, r.row.text, r.n_lines, r.n_dropped) for r in marked.collect())
    assert got == expected(docs.collect(), least, chars)


def test_all_rows_and_columns_stay(docs):
    cleaned = lines.drop_common_lines(docs, 4)
    assert cleaned.columns == docs.columns
    assert Counter((r.doc_id, r.short, r.row) for r in cleaned.collect()) == Counter((r.doc_id, r.short, r.row) for r in docs.collect())
    assert lines.drop_common_lines(docs.limit(0)).count() == 0
