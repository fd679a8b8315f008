"""Main text of web pages, without what a site repeats around it.

A page is cut into blocks, one for each innermost block element, in one pass over its tags.  Parts whose
name or class says that they are no article text (menus, adverts, forms, ...)
go, unless they contain the article.  The subtrees of all other blocks are
hashed and counted per host in Spark, and those that recur beside different
texts are the site's template and are deleted.  A recurring subtree's parts
recur at least as often as it does, so deleting the innermost recurring blocks
deletes every larger one too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import FEW_IDS, written
from blotter.llm.url_filter import url_parts

OPENS = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
#: A quoted value may hold any character; a quote elsewhere in a tag means nothing.
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[\"'=])*+)>")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>")
NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose text is never shown as text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
#: Elements that have no content.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold no article text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Words in class, id and role that mark a part as no article text.
MARKS = {
    "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "complementary",
    "header", "masthead", "footer", "contentinfo", "cookie", "cookies", "consent", "notice", "newsletter", "subscribe",
    "comment", "comments", "related", "share", "social", "popup", "modal", "login", "search",
}
#: Elements that stay within the block around them.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = {"p", "blockquote", "pre", *HEADINGS}
#: Starting one of these ends an open one of the same name, unless one of ``HOLDERS`` was opened in it.
SINGLE = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
HOLDERS = ("table", "ul", "ol", "dl", "div")


def _aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else ""
    # Prose is often named for how it looks, as in "entry-header", so only a whole name counts there.
    return bool(named) and not MARKS.isdisjoint(named.split() if tag in PROSE else re.split(r"[^a-z]+", named))


def _tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """All tags as (start, end, closes, name, attributes); comments and declarations have no name.

    No part of the page is looked at more than a few times, whatever is left open in it.
    """
    at, last, tag = 0, html.rfind(">"), TAG
    while found := OPENS.search(html, at):
        start = found.start()
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, False, "", ""
        elif start > last:
            return
        elif html[start + 1] in "!?":
            at = html.index(">", start) + 1
            yield start, at, False, "", ""
        else:
            parts = tag.match(html, start)
            if not parts:
                # Quotes are out of step from here to the end of the page, so they are no longer heeded.
                tag = PLAIN_TAG
                parts = tag.match(html, start)
            name, at = parts[2].lower(), parts.end()
            if name in RAW and not parts[1]:
                stop = re.compile(rf"</{name}\s*+>", re.I).search(html, at)
                at = stop.end() if stop else len(html)
                yield start, at, False, "", ""
            else:
                yield start, at, bool(parts[1]), name, parts[3]


class _Page:
    """The elements of a page in the order of their start, each with its parent's number, and the text blocks in them."""

    def __init__(self, html: str) -> None:
        self.names, self.parents, self.marked, self.kinds = [""], [0], [False], [""]
        #: (the element that the block ends in, its text)
        self.blocks: list[tuple[int, str]] = []
        self._text: list[str] = []
        self._stack = [0]
        #: For each name, how deep its open elements are.
        self._depths: dict[str, list[int]] = {}
        at = 0
        for start, end, closes, name, attributes in _tags(html):
            self._text.append(html[at:start])
            at = end
            if name == "br":
                self._text.append(" ")
            elif name == "hr":
                self._end_block()
            elif name and name not in EMPTY:
                self._close(name) if closes else self._open(name, attributes)
        self._text.append(html[at:])
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text.clear()
        if text:
            self.blocks.append((self._stack[-1], text))

    def _cut(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self.names[self._stack.pop()]].pop()

    def _close(self, name: str) -> None:
        depths = self._depths.get(name)
        if name not in INLINE or (depths and self.marked[self._stack[depths[-1]]]):
            self._end_block()
        if depths:
            self._cut(depths[-1])

    def _open(self, name: str, attributes: str) -> None:
        marked = _aside(name, attributes)
        if name not in INLINE or marked:
            self._end_block()
        depths = self._depths.setdefault(name, [])
        if name in SINGLE and depths and not any(self._depths.get(h, [])[-1:] > depths[-1:] for h in HOLDERS):
            self._cut(depths[-1])
        depths.append(len(self._stack))
        parent = self._stack[-1]
        self._stack.append(len(self.names))
        self.names.append(name)
        self.parents.append(parent)
        self.marked.append(marked)
        self.kinds.append(self.kinds[parent] if name in INLINE else name)

    def _sums(self, blocks: list[tuple[int, str]]) -> list[int]:
        """For each element, how much text of ``blocks`` is in it."""
        sums = [0] * len(self.names)
        for i, text in blocks:
            sums[i] += len(text)
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums

    def _in_articles(self, articles: list[int]) -> list[tuple[int, str]]:
        """The blocks of all articles without marked parts, but for those around the longest one."""
        sums = self._sums(self.blocks)
        i = max(articles, key=lambda i: (sums[i], -i))
        around = set()
        while i:
            around.add(i)
            i = self.parents[i]
        inside, hidden, titles = [False], [False], [False]
        starts = set(articles)
        for i in range(1, len(self.names)):
            p = self.parents[i]
            marked = self.marked[i] and i not in around
            # An article's own header holds its title.
            own = marked and self.names[i] == "header" and inside[p]
            inside.append(inside[p] or i in starts)
            hidden.append(hidden[p] or (marked and (not own or titles[p])))
            titles.append(titles[p] or own)
        return [(i, t) for i, t in self.blocks if inside[i] and not hidden[i] and (not titles[i] or self.kinds[i] in HEADINGS)]

    def _outside_marks(self) -> list[tuple[int, str]]:
        """The blocks in no marked part; if no prose is among them, marked parts with much prose count as wrappers until some is."""
        never = len(self.names)
        fixed = [False]
        for i in range(1, never):
            fixed.append(fixed[self.parents[i]] or (self.names[i] in ASIDE and self.names[i] != "form"))
        sums = self._sums([(i, t) for i, t in self.blocks if self.kinds[i] in PROSE and not fixed[i]])
        wrappers = sorted((i for i in range(1, never) if self.marked[i] and sums[i]), key=lambda i: (-sums[i], i))
        turn = {i: k for k, i in enumerate(wrappers, 1) if not fixed[i]}
        # How many wrappers have to be opened until an element is in no marked part.
        needs = [0]
        for i in range(1, never):
            needs.append(max(needs[self.parents[i]], turn.get(i, never) if self.marked[i] else 0))
        opened = min((needs[i] for i, _ in self.blocks if self.kinds[i] in PROSE), default=0)
        opened = opened if opened < never else 0
        return [(i, t) for i, t in self.blocks if needs[i] <= opened]

    def article(self) -> tuple[bool, list[tuple[str, str]]]:
        """Whether the page names its article, and the article's blocks as (element name, text)."""
        articles = [i for i, name in enumerate(self.names) if name in ("article", "main")]
        shown = self._in_articles(articles) if articles else self._outside_marks()
        return bool(articles), [(self.kinds[i], t) for i, t in shown]


def blocks(html: str | None) -> list[tuple[str, tuple[int, int, bool]]]:
    """The text blocks of the page's article in order, each with its subtree's hash, that of the text in it and whether it is prose in a marked article.

    In a marked article, what follows a heading is part of its subtree, so "Ingredients" above different lists doesn't recur.
    """
    named, shown = _Page(html or "").article()
    out: list[tuple[str, tuple[int, int, bool]]] = []
    below = body = 0
    for kind, text in reversed(shown):
        heads = named and kind in HEADINGS
        below = xxhash.xxh64_intdigest(f"{kind}\0{text}\0{below}" if heads else f"{kind}\0{text}") - (1 << 63)
        body = body if heads else below
        out.append((text, (below, body, named and kind in (*PROSE, "article", "main"))))
    return out[::-1]


def _beside(page: list[tuple[str, tuple[int, int, bool]]]) -> list[int]:
    """For each block the hash of the longest one outside its subtree, which tells different pages from near copies of one page."""
    longest = sorted({h: len(t) for t, (h, _, _) in page}.items(), key=lambda x: (-x[1], x[0]))[:3]
    return [next((other for other, _ in longest if other not in (h, body)), 0) for _, (h, body, _) in page]


def _without(parsed: DataFrame, template: DataFrame, few: int) -> DataFrame:
    """The texts of the blocks whose subtree is in no ``template`` of the page's host: (page_id, url, texts)."""
    if template.count() <= few:
        # Few enough subtrees are copied to the pages, so that no text moves.
        gone = F.broadcast(template.groupBy("host").agg(F.collect_set("subtree").alias("gone")))
        marked = parsed.join(gone, "host", "left")
    else:
        # Blocks, not hosts, are joined, so a host with many pages doesn't meet in one task.
        found = parsed.select("row", "host", F.explode("blocks.subtree").alias("subtree")).join(template, ["host", "subtree"])
        marked = parsed.join(found.groupBy("row").agg(F.collect_set("subtree").alias("gone")), "row", "left")
    left = F.filter("blocks", lambda b: F.col("gone").isNull() | ~F.array_contains("gone", b["subtree"]))
    return marked.select("page_id", "url", left["text"].alias("texts"))


def main_text(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_pages: int = 5,
    min_share: float = 0.1,
    prose_share: float = 0.5,
    few: int = FEW_IDS,
) -> DataFrame:
    """The main text of every page: (page_id, url, text).

    A block goes when its subtree is on at least ``min_pages`` different pages
    of the host that are ``min_share`` of the host's different pages or more.
    Headings and paragraphs in an <article> or <main> must be on ``prose_share``
    of them, as articles may well have a sentence in common; a heading there
    only recurs together with what follows it.
    Copies of a page count once: pages with the same longest text beside a
    block are one page to it.  Outside articles, a block on ``prose_share`` of
    all pages that differ in anything goes as well, even if it always stands
    beside the same longer one.  Character references are decoded, white space
    within a block becomes one space, and blocks are joined by a line break.

    A NULL page, or one without text, has an empty text.  A NULL url has the
    empty host; repeated rows each keep their own row.  An empty table gives an
    empty result, and other columns are ignored, whatever their names.
    Up to ``few`` recurring subtrees are copied to all tasks; more are joined.
    """
    kinds = {c: pages.select(c).schema[0].dataType.simpleString() for c in (page_id, url)}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("subtree", pa.int64()), ("prose", pa.bool_()), ("beside", pa.int64())]))
        for batch in batches:
            cut = [blocks(x) for x in batch.column(3).to_pylist()]
            parsed = [[{"text": t, "subtree": h, "prose": p, "beside": o} for (t, (h, _, p)), o in zip(page, _beside(page), strict=True)] for page in cut]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(parsed, kind)], ["page_id", "url", "host", "blocks"])

    host, _ = url_parts(F.col(url))
    parsed = written(
        pages.select(page_id, url, host.alias("host"), html)
        .mapInArrow(parse, f"page_id {kinds[page_id]}, url {kinds[url]}, host string, blocks array<struct<text: string, subtree: long, prose: boolean, beside: long>>")
        .withColumn("row", F.monotonically_increasing_id()),
        "page-blocks",
    )
    content = F.xxhash64("blocks.subtree").alias("content")
    sizes = parsed.groupBy("host").agg(F.count_distinct(content).alias("pages"))
    block = F.col("b")
    beside = F.struct(F.lit(0).alias("way"), F.when(block["prose"], prose_share).otherwise(min_share).alias("share"), block["beside"].alias("page"))
    differing = F.struct(F.lit(1).alias("way"), F.lit(prose_share).alias("share"), F.col("content").alias("page"))
    # Each share has its own way to tell pages apart, so one distinct count serves both.
    ways = F.when(block["prose"], F.array(beside)).otherwise(F.array(beside, differing))
    template = (
        parsed.select("host", content, F.explode("blocks").alias("b"))
        .select("host", block["subtree"].alias("subtree"), F.inline(ways))
        .groupBy("host", "subtree", "way", "share")
        .agg(F.count_distinct("page").alias("n"))
        .where(F.col("n") >= min_pages)
        .join(sizes, "host")
        .where(F.col("n") >= F.col("share") * F.col("pages"))
    )
    template = written(template.select("host", "subtree").distinct(), "templates")
    cleaned = _without(parsed, template, few)
    return cleaned.select(F.col("page_id").alias(page_id), F.col("url").alias(url), F.array_join("texts", "\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages``, and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
