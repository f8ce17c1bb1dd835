"""Main text of web pages by tag-path ratios.

Article paragraphs share a path of tags from the root and carry long,
punctuated text of their own; menus and notices share paths of short text or of
links. For every path of a page the text length, the punctuation and the share
of links of all its blocks are summed and set against their number. The ratios
are smoothed over the page and cut at a threshold. The blocks above it show
which element is the article; their neighbours inside it, such as headings and
short lists, are kept with them, and what lies outside is not.

Names of classes and the like are one more signal: the paths below an element
named as a menu or an advert count for less, unless it holds most of the page.
Only what is never text, such as scripts and form controls, is left out before.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u "
                   "var".split())
#: Elements whose content is never text of the page; they do not end the block around them.
SILENT = frozenset("button datalist head iframe label legend math meter noscript object option output progress script select style svg "
                   "template textarea title".split())
#: Elements that are never the article, and those that may wrap it.
ASIDE = frozenset("aside dialog footer menu nav".split())
DOUBTFUL = frozenset("form header".split())
#: Parts of class, id and role names that mark an element as something else than the article, and parts that say nothing.
MARKS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                  "footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
                  "subscribe toolbar widget".split())
PLAIN = frozenset("area bar block bottom box buttons container left links list right section site top wrapper".split())
#: Elements that end an open element of the same kind when they start.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
BOUNDARIES = frozenset("article aside body div dl main nav ol section select table td ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that may hold anything, so that a short text in them need not belong to the article.
GENERIC = frozenset("body div form html section".split()) | {""}
PUNCTUATION = re.compile(r"[.,;:!?…、。，]")
THRESHOLD = 0.5
MARKED = 0.1


def is_mark(name: str) -> bool:
    """True for names like ``sidebar``, ``ad-banner`` or ``site-footer``, not for ``has-sidebar``."""
    parts = set(re.split(r"[-_]+", name)) - {""}
    return bool(parts & MARKS) and parts <= MARKS | PLAIN


class Page(HTMLParser):
    """Elements (parent, tag, path, marked) in page order, and blocks (element, text, length of its links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[int, str, int, bool]] = [(0, "", 0, False)]
        self.blocks: list[tuple[int, str, int]] = []
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[int, str]] = []
        self.silent = 0
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][0] if self.open else 0, text, min(self.linked, len(text))))
        self.parts, self.linked, self.in_link = [], 0, False

    def close_from(self, k: int) -> None:
        self.silent -= sum(tag in SILENT for _, tag in self.open[k:])
        del self.open[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag in INLINE:
            self.in_link |= tag == "a"
            return
        if tag not in SILENT:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][1] in SELF_CLOSING.get(tag, ()):
                self.close_from(k)
                break
            if self.open[k][1] in BOUNDARIES:
                break
        values = dict(attrs)
        names = " ".join(values.get(a) or "" for a in ("class", "id", "role")).lower().split()
        marked = (tag in DOUBTFUL or any(map(is_mark, names)) or "hidden" in values or values.get("aria-hidden") == "true")
        parent = self.open[-1][0] if self.open else 0
        path = self.paths.setdefault((self.elements[parent][2], tag), len(self.paths) + 1)
        self.open.append((len(self.elements), tag))
        self.elements.append((parent, tag, path, marked))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][1] == tag:
                if tag not in SILENT:
                    self.end_block()
                self.close_from(k)
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def below(elements: list[tuple], amounts: dict[int, int]) -> list[int]:
    """The amount of every element with all that it holds."""
    total = [amounts.get(k, 0) for k in range(len(elements))]
    for k in range(len(elements) - 1, 0, -1):
        total[elements[k][0]] += total[k]
    return total


def per_element(rows: Iterator[tuple[int, int]]) -> dict[int, int]:
    out: dict[int, int] = defaultdict(int)
    for element, amount in rows:
        out[element] += amount
    return out


def set_aside(page: Page) -> list[bool]:
    """Per element: whether it or one around it is named as something else than the article.

    A name counts for nothing where the element holds most of the page's text,
    unless an article stands outside it; a header inside an article is part of it.
    """
    size = below(page.elements, per_element((e, len(text)) for e, text, _ in page.blocks))
    inside = [False] * len(size)
    for k, (parent, tag, _, _) in enumerate(page.elements):
        inside[k] = inside[parent] or tag in ("article", "main")
    own = per_element((e, len(text) * inside[e]) for e, text, _ in page.blocks)
    articles = below(page.elements, own)
    out = [False] * len(size)
    for k, (parent, tag, _, marked) in enumerate(page.elements[1:], 1):
        small = 2 * size[k] <= size[0] or not inside[k] and articles[0] > articles[k]
        out[k] = (out[parent] or tag in ASIDE or marked and small and tag not in ("html", "body", "article", "main")
                  and not (tag == "header" and inside[k]))
    return out


def path_ratios(page: Page, aside: list[bool]) -> tuple[list[float], list[float]]:
    """Per block: the smoothed ratio of its path, and the path's share of links."""
    paths = [(page.elements[e][2], aside[e]) for e, _, _ in page.blocks]
    length, linked, marks, nodes = (defaultdict(int) for _ in range(4))
    for path, (_, text, links) in zip(paths, page.blocks):
        length[path] += len(text)
        linked[path] += links
        marks[path] += len(PUNCTUATION.findall(text))
        nodes[path] += 1
    share = [linked[p] / length[p] for p in paths]
    ratio = [log1p(length[p] / nodes[p]) * (1 + log1p(marks[p] / nodes[p])) * (1 - s) for p, s in zip(paths, share)]
    around = [ratio[0], *ratio, ratio[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(around, ratio, around[2:])]
    return [value * (MARKED if side else 1) for value, (_, side) in zip(smooth, paths)], share


def main_text(html: str) -> str:
    """The article of a page: white space in a block is one space, blocks are joined by a line break."""
    page = Page()
    page.feed(html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    elements, aside = page.elements, set_aside(page)
    ratios, links = path_ratios(page, aside)
    least = THRESHOLD * max(ratios)
    content = [value >= least and value > 0 and not aside[e] for value, (e, _, _) in zip(ratios, page.blocks)]
    if not any(content):
        return ""

    # The article is the lowest element around all content, or the article element around that.
    held = below(elements, per_element((e, int(c)) for c, (e, _, _) in zip(content, page.blocks)))
    article = next(k for k in range(len(elements) - 1, -1, -1) if held[k] == held[0])
    while article and elements[article][1] not in GENERIC | {"article", "main"}:
        article = elements[article][0]
    up = article
    while up and elements[up][1] not in ("article", "main"):
        up = elements[up][0]
    article = up or article
    # Headings may stand in a container of their own beside it.
    others = below(elements, per_element((e, int(not aside[e] and elements[e][1] not in HEADINGS)) for e, _, _ in page.blocks))
    while article and elements[article][1] not in ("article", "main") and others[elements[article][0]] == others[article]:
        article = elements[article][0]

    inside = [k == article for k in range(len(elements))]
    for k in range(1, len(elements)):
        inside[k] |= inside[elements[k][0]]
    titles = {e for e, _, _ in page.blocks if elements[e][1] == "h1" and not aside[e]}
    if len(titles) == 1:  # the page's one title belongs to the article wherever it stands
        inside[titles.pop()] = True
    certain = elements[article][1] in ("article", "main")
    return "\n".join(text for (e, text, _), good, linked in zip(page.blocks, content, links)
                     if inside[e] and not aside[e] and (good or linked < 0.5 and (certain or elements[e][1] not in GENERIC)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars``, its code points.

    A page without html, or with nothing but menus and the like, has an empty
    text. Repeated rows are extracted each. Other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["page", "url", "text", "n_chars"])

    chosen = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return chosen.mapInArrow(extract, "page bigint, url string, text string, n_chars bigint").withColumnsRenamed({"page": id_col, "url": url_col})


def extract_main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
