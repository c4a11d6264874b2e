"""Extract the main text of web pages.

A page becomes a flat list of text blocks. A decision tree tells content from
page furniture by each block's words and link density, those of its neighbours,
and how much of the page's text lies in articles and in parts named like page
furniture. The tree is trained on the small table of labelled blocks beside
this module.
"""
from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.sources.tables import read_table

#: Elements without text for readers, those around page furniture, and those within a line of text.
UNSEEN = {"script", "style", "noscript", "template", "svg", "title", "select", "option", "textarea", "button", "iframe", "object", "annotation",
          "annotation-xml"}
FURNITURE = {"nav", "header", "footer", "aside", "dialog", "menu"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "button", "iframe", "noscript", "object", "script", "select", "option", "style", "svg", "template", "textarea",
          "math", "annotation", "annotation-xml", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover",
          "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr",
          "munder", "munderover", "semantics"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end an open <p> where they start.
ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "listing", "main", "menu", "nav", "ol",
          "p", "plaintext", "pre", "search", "section", "summary", "table", "ul", "xmp"}
#: Elements that keep a <p> outside of them open.
P_SCOPES = {"applet", "button", "caption", "html", "marquee", "object", "svg", "table", "td", "template", "th"}
#: Words for discussions, adverts and consent, for menus, and for other page furniture, in an element's class, id or role.
FOREIGN_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertisements", "comment", "comments", "consent", "cookie", "cookies",
                 "disqus", "gdpr", "replies", "sponsor", "sponsored", "sponsors"}
MENU_WORDS = {"breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation"}
NAMED_WORDS = {"alert", "banner", "complementary", "contentinfo", "footer", "header", "modal", "newsletter", "notice", "popup", "promo", "related",
               "search", "share", "sharing", "sidebar", "signup", "social", "subscribe", "widget", "widgets"}
#: Words that may go with those above. Any other word gives a name another meaning: entry-header, related-work, has-sidebar.
PLACE_WORDS = {"area", "articles", "bar", "block", "bottom", "box", "column", "container", "footer", "global", "google", "group", "inner", "item",
               "left", "links", "list", "main", "mobile", "outer", "page", "panel", "post", "posts", "primary", "right", "section", "secondary",
               "site", "slot", "thread", "top", "unit", "wrap", "wrapper"}
PAGE_ELEMENTS = {"html", "body", "main", "article"}


class Of:
    """What an open element is part of, as bits of a number."""
    UNSEEN = 1
    FOREIGN = 2
    FURNITURE = 4
    FORM = 8
    NAMED = 16
    ARTICLE = 32
    LINK = 64


HIDDEN = Of.UNSEEN | Of.FOREIGN | Of.FURNITURE | Of.FORM


@dataclass
class Block:
    text: str
    words: int
    links: int  # per cent of the words
    article: bool
    named: bool


@lru_cache(maxsize=4096)
def named_as(names: str) -> int:
    """What the words of a class, id or role say an element is."""
    found = 0
    for name in names.split():
        words = {word.lower() for word in re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)}
        for marks, kind in ((FOREIGN_WORDS, Of.FOREIGN), (MENU_WORDS, Of.FURNITURE), (NAMED_WORDS, Of.NAMED)):
            if words & marks and words <= FOREIGN_WORDS | MENU_WORDS | NAMED_WORDS | PLACE_WORDS:
                found |= kind
    return found


@dataclass(slots=True)
class _Open:
    """An open element, and where the nearest elements are that a new one may end (-1 if none)."""
    tag: str
    of: int
    p: int = -1
    item: int = -1
    cell: int = -1
    row: int = -1
    rows: int = -1


#: What an element ends where it starts: the open item, or the outermost open cell, row or group of rows of its table.
ENDS = {"li": "item", "dt": "item", "dd": "item", "td": "cell", "th": "cell", "tr": "row", "thead": "rows", "tbody": "rows", "tfoot": "rows"}
CELLS, ROW_PARTS = {"td", "th", "caption"}, {"tr", "td", "th", "caption"}
TABLE_PARTS = ROW_PARTS | {"thead", "tbody", "tfoot"}


class _Blocks(HTMLParser):
    """Collects blocks of text; every step takes the same time, however many elements are open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Open("", 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where the open elements of a name are
        self.parts: list[str] = []
        self.linked = 0
        self.of = 0

    def _finish(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append(Block(" ".join(words), len(words), min(100, 100 * self.linked // len(words)),
                                     bool(self.of & Of.ARTICLE), bool(self.of & Of.NAMED)))
        self.parts, self.linked = [], 0

    def _kind(self, tag: str, attrs: dict[str, str | None]) -> int:
        outer = self.open[-1].of
        style = attrs.get("style")
        if tag in UNSEEN or "hidden" in attrs or style and "display:none" in re.sub(r"\s", "", style).lower():
            return Of.UNSEEN
        if tag in PAGE_ELEMENTS:
            return Of.ARTICLE if tag in ("article", "main") else 0
        kind = named_as(" ".join(attrs.get(a) or "" for a in ("class", "id", "role"))) if attrs else 0
        if tag in FURNITURE:
            kind |= Of.FURNITURE
        if outer & Of.ARTICLE and (tag == "header" or kind == Of.NAMED and "header" in (attrs.get("class") or "").lower()):
            return 0  # an article's own header holds its heading
        return kind | (Of.FORM if tag == "form" else Of.LINK if tag == "a" and "href" in attrs else 0)

    def _no_longer(self, kinds: int) -> None:
        """What holds the main part of a page is none of ``kinds``, whatever its name."""
        for element in reversed(self.open):
            if not element.of & kinds:
                break
            element.of &= ~kinds

    def _close(self, at: int) -> None:
        """End the open element at this place and all inside it."""
        for element in self.open[at:]:
            self.places[element.tag].pop()
        del self.open[at:]

    def _push(self, tag: str, kind: int) -> None:
        outer, at = self.open[-1], len(self.open)
        new = _Open(tag, outer.of | kind, outer.p, outer.item, outer.cell, outer.row, outer.rows)
        if tag == "p" or tag in P_SCOPES:
            new.p = at if tag == "p" else -1
        if tag in ("li", "dt", "dd"):
            new.item = at
        elif tag not in INLINE and tag not in ("address", "div", "p"):
            new.item = -1
        if tag == "table":
            new.cell = new.row = new.rows = -1
        elif tag in TABLE_PARTS:
            new.cell = at if new.cell < 0 and tag in CELLS else new.cell
            new.row = at if new.row < 0 and tag in ROW_PARTS else new.row
            new.rows = at if new.rows < 0 else new.rows
        self.open.append(new)
        self.places[tag].append(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._finish()
            # End what is open but ends where this element starts, as HTML defines for left out end tags.
            if tag in ENDS and (at := getattr(self.open[-1], ENDS[tag])) > 0:
                self._close(at)
            if tag in ENDS_P and (at := self.open[-1].p) > 0:
                self._close(at)
        if tag == "br":
            self.parts.append(" ")
        if tag in ("main", "article", "h1"):
            self._no_longer({"main": Of.FURNITURE | Of.FORM | Of.NAMED, "article": Of.FORM | Of.NAMED, "h1": Of.FORM}[tag])
        if tag not in VOID:
            self._push(tag, self._kind(tag, dict(attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._finish()
        if self.places[tag]:
            # Elements left open inside, such as <b> or <p>, end here too.
            at = self.places[tag][-1]
            if any(element.tag not in INLINE for element in self.open[at:]):
                self._finish()
            self._close(at)

    def handle_data(self, data: str) -> None:
        of = self.open[-1].of
        if not of & HIDDEN:
            self.parts.append(data)
            self.of = of
            if of & Of.LINK:
                self.linked += len(data.split())


def text_blocks(html: str) -> list[Block]:
    """All blocks of text that readers see, in page order, without what is plainly no part of the page's own text."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._finish()
    return parser.blocks


def features(blocks: Sequence[Block]) -> list[tuple[int, ...]]:
    """Per block the columns of the labelled table, without the label.

    ``named`` is, for blocks in parts named like page furniture, the share of
    the page's unlinked words in such parts: the more there are, the less the
    name says. ``article`` is 100 in an article and else minus the articles'
    share of these words.
    """
    text = [b.words * (100 - b.links) for b in blocks]
    share = lambda inside: 100 * sum(n for b, n in zip(blocks, text, strict=True) if inside(b)) // max(1, sum(text))
    named, article = share(lambda b: b.named), share(lambda b: b.article)
    around = [(0, 0), *((b.words, b.links) for b in blocks), (0, 0)]
    return [(b.words, b.links, *around[i], *around[i + 2], max(1, named) if b.named else 0, 100 if b.article else -article)
            for i, b in enumerate(blocks)]


def train_tree(rows: list[tuple[int, ...]], labels: list[int]):
    """A decision tree: a label, or (feature, limit, tree up to the limit, tree above it)."""
    if len(set(labels)) == 1:
        return labels[0]

    def impurity(split: tuple[int, int]) -> float:
        sides = [[y for row, y in zip(rows, labels, strict=True) if (row[split[0]] <= split[1]) == low] for low in (True, False)]
        return sum(len(s) - (sum(s) ** 2 + (len(s) - sum(s)) ** 2) / len(s) for s in sides if s)

    splits = [(f, limit) for f in range(len(rows[0])) for limit in sorted({row[f] for row in rows})[:-1]]
    if not splits:
        return int(2 * sum(labels) > len(labels))
    feature, limit = min(splits, key=impurity)
    parts = [[i for i, row in enumerate(rows) if (row[feature] <= limit) == low] for low in (True, False)]
    return feature, limit, *(train_tree([rows[i] for i in part], [labels[i] for i in part]) for part in parts)


@lru_cache(maxsize=1)
def content_tree():
    """The tree trained on the labelled blocks."""
    with files(__package__).joinpath("block_labels.csv").open() as table:
        rows = [tuple(map(int, row)) for row in list(csv.reader(table))[1:]]
    return train_tree([row[:-1] for row in rows], [row[-1] for row in rows])


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty if there are none."""
    def is_content(tree, row: tuple[int, ...]) -> bool:
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        return bool(tree)

    blocks, tree = text_blocks(html or ""), content_tree()
    return "\n\n".join(b.text for b, row in zip(blocks, features(blocks), strict=True) if is_content(tree, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages(page_id, url, html)``.

    NULL and empty html, and pages of furniture only, give an empty text.
    Broken markup is read as browsers do: what is left open ends with the
    element around it, or where the next paragraph, item, row or cell starts. Repeated rows are kept; other columns are ignored; an
    empty table gives no rows.
    """
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return (pages.select("page_id", "url", text_of(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of the stored ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages"))
