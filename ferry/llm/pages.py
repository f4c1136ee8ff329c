"""Main text of web pages, by markup and by comparison with the nearest page of the same host.

Pages are read as lists of text lines. Each distinct list of a host is taken once and ordered by URL path, so its
nearest relative stands beside it and all copies of a page get the same text. Only hashes of the lines are ordered and
compared; the pages themselves stay in place and are read again when it is known which of their lines go. Lines that a
page and its relative share, by longest common subsequence, are the site's template and go; all others stay.
Markup corrects this twice. Elements that declare themselves as menus, footers, adverts and the like go in any case,
because their words may change from page to page. A marked article with a line of its own stays whole, because articles
may quote each other; one that is shared throughout goes only if the page has more text elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.neighbours import deal_in_order
from ferry.llm.storage import store

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
DROPPED = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template "
                    "textarea title".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Classes and ids that name what is not main text.
NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "disqus footer header masthead menu nav navbar navigation newsletter notice notices popup promo related "
                  "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Host and path of a URL.
URL = r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)"


class PageLines(HTMLParser):
    """``lines``: (text, number of the innermost marked article, or 0) for each block that isn't dropped.

    A form, or an element dropped for its class or id, stays if the page's only marked article is inside it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.wrappers: set[int] = set()  # such elements, by their number in the page
        self._read(html, frozenset())
        if self.wrappers and not self.marked:
            self._read(html, frozenset(self.wrappers))

    def _read(self, html: str, spared: frozenset[int]) -> None:
        self.reset()
        self.spared, self.count, self.marked = spared, 0, 0
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, dropped, article
        self.around: list[tuple[int, ...] | None] = [()]  # wrappers that drop what is here; None: something else does
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.open[-1][2]))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()
            self.around.pop()
        (_, dropped, article), around = self.open[-1], self.around[-1]
        found = dict(attrs)
        names = f"{found.get('class') or ''} {found.get('id') or ''}".lower().split()
        self.count += 1
        if (tag in DROPPED and tag != "form" or tag == "header" and not article or "hidden" in found
                or found.get("role") in ROLES):
            dropped, around = True, None
        elif (tag == "form" or tag not in ("html", "body", "article", "main") and not NAMES.isdisjoint(names)
              ) and self.count not in self.spared:
            dropped, around = True, None if around is None else (*around, self.count)
        if tag in ("article", "main"):
            if not dropped:
                article = self.marked = self.marked + 1
            elif around:
                self.wrappers.update(around)
        self.open.append((tag, dropped, article))
        self.around.append(around)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:], self.around[at:]
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    One bit per line of ``b`` makes a row of the usual table a single integer.
    """
    there = set(b)
    rows = [i for i, line in enumerate(a) if line in there]
    here = {a[i] for i in rows}
    b = [line for line in b if line in here]
    at: dict[str, int] = {}
    for j, line in enumerate(b):
        at[line] = at.get(line, 0) | 1 << j
    full, state = (1 << len(b)) - 1, (1 << len(b)) - 1
    states = [state]
    for i in rows:  # a zero bit marks a column where the common length grows
        match = state & at[a[i]]
        state = ((state + match) | (state - match)) & full
        states.append(state)
    found, j = set(), len(b)
    length = lambda state, j: j - (state & ((1 << j) - 1)).bit_count()
    for k in range(len(rows), 0, -1):
        if j and length(states[k], j) > length(states[k - 1], j):
            found.add(rows[k - 1])
            want = length(states[k], j)
            while j and length(states[k], j - 1) == want:
                j -= 1
            j -= 1
    return found


def template_lines(lines: list, articles: list[int], sizes: list[int], relative: list) -> set[int]:
    """Positions of the lines that belong to the template, judged by those of ``relative``, the nearest page.

    ``articles`` and ``sizes`` hold the number of each line's article and its length.
    """
    shared = shared_lines(lines, relative)
    own = [i for i in range(len(lines)) if i not in shared]
    own_size, whole = sum(sizes[i] for i in own), {articles[i] for i in own}
    article_size: dict[int, int] = {}
    for article, size in zip(articles, sizes):
        article_size[article] = article_size.get(article, 0) + size
    return {i for i in shared if not articles[i] or articles[i] not in whole and article_size[articles[i]] < own_size}


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def outline_pages(pages: DataFrame) -> DataFrame:
    """``host``, ``key``, ``page_hash`` and, of the page's lines, ``hashes``, ``articles``, ``sizes`` and ``list_hash``."""
    names = ["host", "key", "page_hash", "list_hash", "hashes", "articles", "sizes"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch["html"]:
                lines = PageLines(html.as_py()).lines
                hashes = np.array([xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) for text, _ in lines], "<u8")
                articles = np.array([article for _, article in lines], "<i4")
                whole = np.array([xxhash.xxh64_intdigest(hashes.tobytes() + articles.tobytes())], "<u8").view("<i8")[0]
                rows.append((whole, hashes.view("<i8"), articles, [len(text) for text, _ in lines]))
            columns = [*(batch[c] for c in names[:3]), *(pa.array([row[i] for row in rows], types[3 + i]) for i in range(4))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return pages.select("host", "key", "page_hash", "html").mapInArrow(
        outlined, "host string, key string, page_hash long, list_hash long, hashes array<long>, articles array<int>, sizes array<int>")


def find_templates(lists: DataFrame) -> DataFrame:
    """``host``, ``list_hash`` and ``template``, the positions of the lines that go, where there are any.

    ``lists`` has each distinct list of a host once, under its first ``key``.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None

        def template(before, page, after):
            near = [p for p in (before, after) if p and (p["_range"], p["host"]) == (page["_range"], page["host"])]
            relative = max(near, key=lambda p: _common(p["key"], page["key"]), default=None)
            gone = relative and template_lines(page["hashes"], page["articles"], page["sizes"], relative["hashes"])
            return [(page["host"], page["list_hash"], sorted(gone))] if gone else []

        def batch_of(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.list_(pa.int32())))],
                ["host", "list_hash", "template"])

        for batch in batches:
            rows = []
            for after in batch.to_pylist():
                if page and page["place"] == 0:
                    rows += template(before, page, after)
                before, page = page, after
            yield batch_of(rows)
        if page and page["place"] == 0:
            yield batch_of(template(before, page, None))

    dealt = deal_in_order(lists, "key").withColumnRenamed("_role", "place")
    return dealt.mapInArrow(found, "host string, list_hash long, template array<int>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page. NULL html counts as empty and gives an empty text.

    White space inside a block becomes one space and blocks are joined by one. Pages without a URL share one host.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch["html"], batch["template"].to_pylist()):
                gone = set(template or ())
                texts.append(" ".join(text for i, (text, _) in enumerate(PageLines(html.as_py()).lines) if i not in gone))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    host, path = (F.coalesce(F.regexp_extract("url", URL, part), F.lit("")) for part in (1, 2))
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.lower(host).alias("host"), F.xxhash64(html).alias("page_hash"), html.alias("html"),
                         F.concat_ws("\0", F.lower(host), path, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("key"),
                         F.col("page_id").cast("long").alias("page_id"), "url")
    outlines = store(outline_pages(keyed), "page-outlines")
    first = F.min(F.struct("key", "hashes", "articles", "sizes")).alias("first")
    lists = store(outlines.groupBy("host", "list_hash").agg(first).select("first.*", "host", "list_hash"), "page-lists")
    templates = outlines.select("host", "page_hash", "list_hash").distinct().join(find_templates(lists), ["host", "list_hash"])
    return keyed.join(templates.drop("list_hash"), ["host", "page_hash"], "left").select(
        "page_id", "url", "html", "template").mapInArrow(extracted, "page_id long, url string, text string")
