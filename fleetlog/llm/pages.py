"""Main text of web pages.

A page is read as lines of text, one per block element, each marked by the elements around it: article
text, page furniture (menus, footers, adverts, forms, comments ...) or neither.  Every page is compared with
the page of the nearest URL path on its host that is not a copy of it: their lines are aligned by longest
common subsequence, and what they share belongs to the site's template and is deleted.

The marks decide what comparing can't: menus and adverts that differ from page to page are deleted too, and
lines that articles of one host have in common stay, unless a whole article is repeated beside another one,
as teasers are.  Where a page marks an article, unmarked lines outside it are not part of the main text.
"""
from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

ARTICLE = {"article", "main"}
#: Elements whose content is not shown as text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg"}
#: Elements that never hold article text.
FURNITURE = {*HIDDEN, "nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
#: Words in a class, id or role that mark furniture.
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation",
                   "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored",
                   "subscribe", "toolbar", "widget"}
#: Elements within a line; all others start a new one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Lines(NamedTuple):
    article: list[str]
    other: list[str]


class Context(NamedTuple):
    tag: str
    article: int  # number of the outermost marked article around, 0 outside
    furniture: bool
    hidden: bool


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Context] = []
        self.articles = 0
        self.lines: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.furniture: list[str] = []
        self.article = 0

    def end_line(self) -> None:
        for text, kind in ((self.text, self.article), (self.furniture, -1)):
            line = " ".join("".join(text).split())
            text.clear()
            if line:
                self.lines.append((line, kind))

    def context(self) -> Context:
        return self.open[-1] if self.open else Context("", 0, False, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":  # a head left open ends here
            self.end_line()
            self.open.clear()
        elif tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        _, article, furniture, hidden = self.context()
        names = {name for key, value in attrs if key in ("class", "id", "role") and value
                 for name in re.split(r"[^a-z]+", value.lower())}
        furniture = furniture or tag in FURNITURE or tag == "header" and not article
        furniture = furniture or tag not in ("html", "body", *ARTICLE) and not names.isdisjoint(FURNITURE_NAMES)
        if tag in ARTICLE and not article:
            self.articles += 1
            article = self.articles
        self.open.append(Context(tag, article, furniture, hidden or tag in HIDDEN))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        _, article, furniture, hidden = self.context()
        if not furniture:
            self.article = article
            self.text.append(data)
        elif not hidden:
            self.furniture.append(data)


def marked_lines(html: str | None) -> list[tuple[str, int]]:
    """All lines of the page, each with the number of its marked article, 0 outside of one or -1 for furniture."""
    reader = _LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    return reader.lines


def read_lines(html: str | None, template: Collection[int] = ()) -> Lines:
    """Lines of the page's marked articles and its other lines, without furniture and the lines at the places ``template``."""
    kept = [x for k, x in enumerate(marked_lines(html)) if k not in template]
    return Lines([line for line, kind in kept if kind > 0], [line for line, kind in kept if kind == 0])


def template_places(kinds: list[int], shared: list[int]) -> list[int]:
    """Places of the lines outside furniture that belong to the site's template, given those shared with the nearest page.

    Without a marked article these are all shared lines.  With some, they are the articles shared from end to end,
    as long as another one is left.
    """
    if max(kinds, default=0) <= 0:
        return [k for k in shared if kinds[k] == 0]
    repeated = set(shared)
    own = {kind for k, kind in enumerate(kinds) if kind > 0 and k not in repeated}
    return [k for k in shared if kinds[k] > 0 and kinds[k] not in own] if own else []


def shared_lines(own: list[int], near: list[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``near``."""
    start = next((k for k, (x, y) in enumerate(zip(own, near, strict=False)) if x != y), min(len(own), len(near)))
    if start:
        return [*range(start), *(start + k for k in shared_lines(own[start:], near[start:]))]
    places: dict[int, list[int]] = {}
    for k in range(len(near) - 1, -1, -1):
        places.setdefault(near[k], []).append(k)  # descending, so that one line matches once
    ends: list[int] = []  # lowest last place in `near` of a common subsequence, by its length
    links: list[tuple] = []
    for i, line in enumerate(own):
        for k in places.get(line, ()):
            at = bisect_left(ends, k)
            link = (i, links[at - 1] if at else None)
            ends[at : at + 1], links[at : at + 1] = [k], [link]
    out, link = [], links[-1] if links else None
    while link:
        out.append(link[0])
        link = link[1]
    return out[::-1]


def _nearest_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each outline with the ones before and after it, and keeps what it shares with the nearer path.

    ``near`` is how much of the path is common with the nearest one so far, -1 if there is none.  Only the first and the
    last outline keep their ``lines``, as they may have nearer neighbours elsewhere.
    """
    schema = pa.schema([("text", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("lines", pa.list_(pa.int64())),
                        ("near", pa.int64()), ("shared", pa.list_(pa.int64()))])

    def compare(page: dict, other: dict) -> None:
        if page["host"] == other["host"]:
            near = len(commonprefix((page["path"], other["path"])))
            if near > page["near"]:
                page.update(near=near, shared=shared_lines(page["lines"], other["lines"]))

    page, first = None, True
    for batch in batches:
        rows = []
        for after in batch.to_pylist():
            if page:
                compare(after, page)
                compare(page, after)
                rows.append(page if first else {**page, "lines": None})
                first = False
            page = after
        yield pa.RecordBatch.from_pylist(rows, schema)
    if page:
        yield pa.RecordBatch.from_pylist([page], schema)


def template_lines(outlines: DataFrame) -> DataFrame:
    """For each page's outline, the places of the lines it shares with the nearest path on its host.

    Pages of one host with equal lines are copies, which tell nothing of the template: they count as one page at the first
    of their paths.  Pages are sorted by host and path across the cluster and compared with their neighbours; the first and
    last pages of all partitions are then compared with each other.  The only page of a host shares nothing.
    """
    schema = "text long, host string, path string, lines array<long>, near long, shared array<long>"
    outlines = outlines.withColumn("text", F.xxhash64("host", "lines"))
    texts = outlines.groupBy("text").agg(F.first("host").alias("host"), F.min("path").alias("path"), F.first("lines").alias("lines"))
    order = ["host", "path", "text"]
    compared = materialize(
        texts.withColumns({"near": F.lit(-1).cast("long"), "shared": F.array().cast("array<long>")})
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_nearest_shared, schema), "compared-pages")
    edges = compared.where("lines IS NOT NULL").repartition(1).sortWithinPartitions(*order).mapInArrow(_nearest_shared, schema)
    shared = compared.where("lines IS NULL").unionAll(edges).select("text", "shared")
    return outlines.select("page", "text").join(shared, "text").select("page", "shared")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col`` and ``text``, its lines joined by one space.

    Null and empty pages give an empty text.  A page whose URL is null counts to a host of its own kind.
    Pages are told apart by URL and content, so ids may repeat; other columns are ignored.
    """
    url, html = F.col(url_col), F.col(html_col)
    pages = pages.select(F.col(id_col).cast("long").alias("id"), url.alias("url"), html.alias("html"),
                         F.xxhash64(url, F.lit(0), html).alias("page"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = marked_lines(html)
                _, _, rest = (url or "").partition("://")
                host, _, path = rest.partition("/")
                rows.append({"page": page, "host": host.lower(), "path": re.split("[?#]", path)[0],
                             "lines": [crc32(line.encode()) for line, _ in lines], "kinds": [kind for _, kind in lines]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("lines", pa.list_(pa.int64())),
                ("kinds", pa.list_(pa.int32()))]))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(page, template_places(kinds, shared)) for page, kinds, shared in
                     zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_pylist([{"page": page, "template": template} for page, template in found if template],
                                             pa.schema([("page", pa.int64()), ("template", pa.list_(pa.int64()))]))

    outlines = materialize(pages.select("page", "url", "html").mapInArrow(
        outline, "page long, host string, path string, lines array<long>, kinds array<int>"), "page-outlines")
    once = outlines.dropDuplicates(["page"])
    # Only pages that lose lines beyond their furniture are kept, often few enough to send to all tasks.
    template = materialize(once.select("page", "kinds").join(template_lines(once.drop("kinds")), "page").select("page", "kinds", "shared")
                           .mapInArrow(places, "page long, template array<long>"), "page-templates")

    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                lines = read_lines(html, set(places or ()))
                texts.append(" ".join(lines.article or lines.other))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             [id_col, url_col, "text"])

    return (pages.join(template, "page", "left").select("id", "url", "html", "template")
            .mapInArrow(text, f"{id_col} long, {url_col} string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
