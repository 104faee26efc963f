"""Main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, fewer with each step up. An element's points are
discounted by the share of its text that lies in links. The best element holds
the article, or a section of it: then everything around it belongs to it too, up
to what also holds a menu, header or footer of the page, or many links. Siblings
that read like the result are kept with it.

Menus, page headers, footers, sidebars, notices, adverts, forms, reader
comments, hidden parts, scripts and styles never take part. A form or an article
that holds most of the page's text does, whatever it is called. Within what is kept
nothing is dropped: every block's text appears in page order, one per line.

Null, empty and textless pages give an empty text. Unclosed, stray and cut-off
tags are read the way browsers do. Each page is worked on alone, so repeated
rows and hosts with many pages need nothing special.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.sources.tables import read_table

# Elements whose content is not text of the page. Only the foreign ones close themselves with "/>".
_RAW = "script|style|noscript|template|title|textarea|svg|math|iframe|object|canvas|select"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])[^>]*/>|<(?P<raw>{_RAW})(?=[\s/>]|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|aria-hidden)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|(?<![\w-])(hidden)(?![\w-])""", re.I)

# Elements that start a new line of their own.
_BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption"
    " table caption thead tbody tfoot tr td th header footer nav aside form fieldset address details summary center"
    " menu dialog hr button label".split()
)
_EMPTY = frozenset(("hr",))
# An element here ends an open one of the same group, up to the nearest list or table.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_SCOPES = frozenset("ul ol dl table".split())

_NEVER = frozenset("head nav footer aside form menu dialog button label fieldset".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
_FOREIGN = frozenset(
    "ad ads advert advertisement adsense banner sponsor sponsored promo promotion comment comments commentlist disqus"
    " respond replies cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription signup login"
    " share sharing social related recommended recommendations breadcrumb breadcrumbs pagination pager notice".split()
)
_LAYOUT = frozenset("header footer sidebar nav navbar navigation menu masthead topbar toolbar widget widgets".split())
_ARTICLE = frozenset("article content main body post entry story text".split())
# What an element that belongs to readers or to the page itself is called, whatever text it holds.
_READERS = frozenset("comment comments commentlist disqus respond replies cookie cookies consent gdpr".split())
# Only what spans the whole page holds these.
_PAGE_PARTS = frozenset("header footer sidebar nav navbar navigation masthead topbar contentinfo".split())
_WORD = re.compile(r"[a-z]+")


class _Element:
    __slots__ = ("tag", "parent", "foreign", "may_hold_all", "in_article", "points", "deep", "chars", "linked", "page_wide", "kept")

    def __init__(self, tag: str, parent: _Element | None):
        self.tag, self.parent = tag, parent
        # The nearest element around this one, itself included, that is no part of an article.
        self.foreign: _Element | None = parent.foreign if parent else None
        self.may_hold_all = False
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        self.points = self.deep = 0.0
        self.chars = self.linked = 0
        self.page_wide = tag in ("", "html", "body")
        self.kept = False

    def up(self) -> Iterator[_Element]:
        at: _Element | None = self
        while at is not None:
            yield at
            at = at.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _is_foreign(tag: str, attrs: str, parent: _Element) -> tuple[bool, bool]:
    """Whether an element is no part of an article, by its name and attributes, and
    whether it may hold the article all the same."""
    names: set[str] = set()
    foreign = tag in _NEVER or (tag == "header" and not parent.in_article)
    if attrs.strip() and tag not in ("html", "body"):
        for name, value, hidden in _ATTRIBUTE.findall(attrs):
            value, name = value.strip("\"'").lower(), name.lower()
            if hidden or (name == "aria-hidden" and value == "true"):
                return True, False
            if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True, False
            if name == "role" and value in _ROLES:
                return True, False
            if name in ("class", "id"):
                names.update(_WORD.findall(value))
    foreign = foreign or bool(names & _FOREIGN) or (bool(names & _LAYOUT) and not names & _ARTICLE)
    return foreign, tag in ("form", "article", "main") and not names & _READERS


def _blocks(html: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """The page's elements, outer ones first, and its lines of text in order:
    element, text, characters in links."""
    root = at = _Element("", None)
    elements = [root]
    blocks: list[tuple[_Element, str, int]] = []
    parts: list[tuple[str, bool]] = []
    still_open: Counter[str] = Counter()
    link = False

    def flush() -> None:
        if parts:
            text = " ".join("".join(t for t, _ in parts).split())
            if text:
                blocks.append((at, text, min(len(text), sum(len(t) for t, in_link in parts if in_link))))
            parts.clear()

    def close(tags: tuple[str, ...], within: frozenset[str]) -> None:
        nonlocal at
        if not any(still_open[t] for t in tags):
            return
        for e in at.up():
            if e.tag in tags:
                flush()
                while at is not e.parent:
                    still_open[at.tag] -= 1
                    at = at.parent or root
                return
            if e.tag in within:
                return

    end = 0
    for m in _TAG.finditer(html):
        if m.start() > end:
            parts.append((unescape(html[end : m.start()]), link))
        end = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            link = not m["end"]
        elif tag == "br":
            parts.append((" ", link))
        elif tag in _BLOCKS:
            flush()
            if m["end"]:
                link = False
                close((tag,), frozenset())
                continue
            if tag not in ("td", "th", "tr"):
                close(("p",), _SCOPES)
            if tag in _ENDS:
                for _ in _ENDS[tag]:
                    close(_ENDS[tag], _SCOPES)
            if tag not in _EMPTY:
                element = _Element(tag, at)
                foreign, element.may_hold_all = _is_foreign(tag, m["attrs"], at)
                if foreign and not at.foreign and not _PAGE_PARTS.isdisjoint((tag, *_WORD.findall(m["attrs"].lower()))):
                    for up in at.up():
                        if up.page_wide and up.tag not in ("", "html", "body"):
                            break  # and so is all around it
                        up.page_wide = True
                if foreign:
                    element.foreign = element
                at = element
                still_open[tag] += 1
                elements.append(at)
    parts.append((unescape(html[end:]), link))
    flush()
    return elements, blocks


def _page_text(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside foreign elements. One of these that holds more text than
    all of them together is the page, not a part of it: some servers put a whole page
    in a form, some authors name an article like a list of related ones."""
    while True:
        outside = [b for b in blocks if not b[0].foreign]
        held: dict[int, int] = {}
        for e, text, linked in blocks:
            around = e.foreign
            if around and around.may_hold_all and not (around.parent and around.parent.foreign):
                held[id(around)] = held.get(id(around), 0) + len(text) - linked
        most = max(held, key=held.__getitem__, default=0)
        if not most or held[most] <= sum(len(text) - linked for _, text, linked in outside):
            return outside
        for e in elements:
            if e.foreign and id(e.foreign) == most:
                e.foreign = None


def main_text(html: str | None) -> str:
    """The article of one page."""
    elements, blocks = _blocks(html or "")
    blocks = _page_text(elements, blocks)
    if not blocks:
        return ""
    for e, text, linked in blocks:
        points = min(len(text) / 25, 1.0) + text.count(",") + min(len(text) // 100, 3)
        holder = e.parent if e.tag in ("p", "pre", "blockquote", "li", "td") and e.parent else e
        # From the fifth element on, all get the same share; it is handed up below.
        holder.deep += points / 12
        for up, share in zip(holder.up(), (1, 1 / 2, 1 / 6, 1 / 9)):
            up.points += points * (share - 1 / 12)
        e.chars += len(text)
        e.linked += linked
    for e in reversed(elements):
        e.points += e.deep
        if e.parent:
            e.parent.deep += e.deep
            e.parent.chars += e.chars
            e.parent.linked += e.linked
    best = max((e for e in elements if e.chars), key=_Element.score)
    marked = next((e for e in best.up() if e.tag in ("article", "main")), None)
    while not marked and best.parent and not best.parent.page_wide and best.parent.linked < best.parent.chars / 4:
        best = best.parent
    best = marked or best
    need = max(best.score() * 0.2, 5.0)
    for e in elements:
        if e is best or (e.parent and e.parent.kept):
            e.kept = True
        elif e.parent and e.parent is best.parent:
            reads = e.tag == "p" and e.chars > 80 and e.linked < e.chars / 4
            e.kept = reads or (best.tag != "main" and e.score() >= need)
    return "\n".join(text for e, text, _ in blocks if e.kept)


def extracted(html: Column | str) -> Column:
    """The main text of a column of pages."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(html)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its code points; earlier
    columns of these names are replaced."""
    return pages.withColumn("text", extracted(F.col(f"`{html}`"))).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` of every page."""
    return extract_pages(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
