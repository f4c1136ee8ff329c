"""Main text of small pages made up for the tests."""

import random

from ferry.llm.pages import PageLines, extract_main_text, shared_lines


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(4)
    for _ in range(400):
        a, b = ([draw.choice("abcde") for _ in range(draw.randint(0, 9))] for _ in range(2))
        kept = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in kept)
        assert len(kept) == longest(a, b)


def test_markup_decides_where_it_speaks():
    html = ("<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body class='nav-open'><nav><a>m</a></nav>"
            "<!-- x --><div class=ad>buy</div><article><header><h1>A &amp; B</h1></header><p><b>one\n  two<br><p>thr<i>ee</i></p>"
            "<div id='comments'>me too</div><form>mail</form></article><footer>&copy; x")
    assert PageLines(html).lines == [("A & B", True), ("one two", True), ("three", True)]


def test_wrappers_of_the_article_stay():
    for wrapper in ("<div class='content has-sidebar'>", "<div id=no-comments>", "<div class=widget><div id=content>", "<form>"):
        html = f"<nav>menu</nav>{wrapper}<div class='big ad'>buy</div><article><p>story</p></article></div></form>"
        assert PageLines(html).lines == [("story", True)]
    both = "<article>story</article><div class='related'><article>other</article></div><aside><article>more</article></aside>"
    assert PageLines(both).lines == [("story", True)]


def test_template_lines_go_where_markup_is_silent(spark):
    def page(body):
        return f"<div>Site name</div><div>{body}</div><div>All rights reserved</div>"

    rows = [(i, f"http://h{i % 3}.example/a/{i:03}", page(f"story {i}"), "k") for i in range(60)]
    rows += [(100, None, None, "n"), (101, "http://lone.example/", "<p>only page", "n"), (5, rows[5][1], rows[5][2], "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert got == sorted([(i, f"story {i}") for i in range(60) if i != 5] + [(100, ""), (101, "only page")] + [(5, "story 5")] * 2)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_story_outside_marked_teasers_stays(spark):
    teasers = "<article><h2>Read this</h2></article><article><h2>And that</h2></article>"
    quote = "<p>A line that both articles quote</p>"
    rows = [(i, f"http://teasers.example/{i}", f"{teasers}<div><p>The story of page {i}, told at length</p></div>") for i in range(4)]
    rows += [(10 + i, f"http://quotes.example/{i}", f"<div>Site</div><article>{quote}<p>story {i}</p></article>") for i in range(4)]
    rows += [(20 + i, f"http://same.example/{i}", f"<div>{i} views</div><article>{quote}</article>") for i in range(2)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"The story of page {i}, told at length" for i in range(4)},
                   **{10 + i: f"A line that both articles quote story {i}" for i in range(4)},
                   **{20 + i: f"{i} views A line that both articles quote" for i in range(2)}}


def test_all_copies_of_a_page_get_the_same_text(spark):
    def page(body):
        return f"<div>Site name</div><div>{body}</div>"

    rows = [(i, "http://copies.example/a", page("crawled often")) for i in range(30)]
    rows += [(40, "http://copies.example/b", page("other")), (41, "http://copies.example/z", page("crawled often"))]
    rows += [(50 + i, "http://only.example/a", page("copies only")) for i in range(3)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys([*range(30), 41], "crawled often"), 40: "other",
                   **dict.fromkeys(range(50, 53), "Site name copies only")}
