"""Stored-page parsing helper: one lenient HTML parse per page.

Spark has no HTML parser, so each stored page is parsed once in an
Arrow UDF with the standard library's ``html.parser``, and
the few things the jobs read are returned as a struct: listing-card links,
the heading, the price and typology texts, label/value rows and a few
phrase flags of the visible text. Everything after that runs on built-ins.

Tree rules follow a lenient parser: an end tag closes the most recent open
element of that name (a stray end tag is ignored), void elements never hold
children, entities are decoded, and text inside script, style and template
elements is not page text. A node's text is its text pieces, each stripped,
joined with nothing.
"""
from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
NOT_TEXT = frozenset(("script", "style", "template"))

PAGE_PARTS = StructType([
    StructField("card_hrefs", ArrayType(StringType())),
    StructField("title", StringType()),
    StructField("price", StringType()),
    StructField("typology", ArrayType(StringType())),
    StructField("labels", ArrayType(StructType([
        StructField("label", StringType()),
        StructField("value", StringType()),
    ]))),
    StructField("text_flags", ArrayType(BooleanType())),
])

PRICE_SELECTORS = ("property-price-tag", "price", "ant-typography>strong")

#: Pages whose parts are held as Python objects at once.
SLICE_PAGES = 256


class _Node:
    __slots__ = ("tag", "classes", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(attrs)
        self.classes = frozenset((self.attrs.get("class") or "").split())
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", (), None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, attrs, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _walk(node):
    """Elements below ``node`` in document order."""
    todo = list(reversed(node.children))
    while todo:
        item = todo.pop()
        if isinstance(item, _Node):
            yield item
            todo.extend(reversed(item.children))


def _pieces(node):
    """Text pieces below ``node`` in document order, skipping non-text elements."""
    todo = list(reversed(node.children))
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            yield item
        elif item.tag not in NOT_TEXT:
            todo.extend(reversed(item.children))


def node_text(node) -> str:
    return "".join(p.strip() for p in _pieces(node))


def full_text(node) -> str:
    return "".join(_pieces(node))


def _has_ancestor(node, cls=None, tag=None) -> bool:
    parent = node.parent
    while parent is not None:
        if (cls is None or cls in parent.classes) and (tag is None or parent.tag == tag):
            return True
        parent = parent.parent
    return False


def parse_page(html: str | None, phrases: tuple[tuple[str, ...], ...] = ()) -> dict | None:
    """Parts of one stored page that the extraction jobs read."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.root
    hrefs, typology, labels = [], [], []
    title = None
    first_match = {sel: None for sel in PRICE_SELECTORS}
    for node in _walk(root):
        if node.tag == "a" and "lc-data" in node.classes and _has_ancestor(node, "listingCard", "div"):
            href = node.attrs.get("href")
            if href:
                hrefs.append(href)
        if title is None and node.tag == "h1":
            title = node_text(node)
        if first_match["property-price-tag"] is None and "property-price-tag" in node.classes:
            first_match["property-price-tag"] = node
        if first_match["price"] is None and "price" in node.classes:
            first_match["price"] = node
        if first_match["ant-typography>strong"] is None and node.tag == "strong" and _has_ancestor(node, "ant-typography", "span"):
            first_match["ant-typography>strong"] = node
        if node.tag == "span" and _has_ancestor(node, "property-typology-tag-desktop"):
            typology.append(node_text(node))
        if node.tag == "div" and "ant-row" in node.classes and "ant-row-space-between" in node.classes:
            spans = [n for n in _walk(node) if n.tag == "span"]
            if len(spans) == 2:
                labels.append({"label": full_text(spans[0]).strip().lower(), "value": node_text(spans[1])})
    price = ""
    for sel in PRICE_SELECTORS:
        node = first_match[sel]
        if node is not None:
            text = node_text(node)
            if text:
                price = text
                break
    flags = []
    if phrases:
        page_text = " ".join(p.strip() for p in _pieces(root) if p.strip()).lower()
        flags = [any(p in page_text for p in group) for group in phrases]
    return {
        "card_hrefs": hrefs,
        "title": title if title is not None else "",
        "price": price,
        "typology": typology,
        "labels": labels,
        "text_flags": flags,
    }


def spread(df):
    """Spread rows over at least the cluster's default parallelism.

    The page parse is the one CPU-heavy Python step; when the stored pages
    arrive in fewer scan partitions than there are cores (a few large
    files), rows are dealt round-robin so every core parses. With enough
    partitions the frame is returned unchanged and nothing is shuffled.
    Meant for frames read straight from storage: asking a shuffled frame
    for its partition count would run its upstream stages.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parts_of_pages(pages: pa.Array, phrases: tuple[tuple[str, ...], ...] = ()) -> pa.Array:
    """:func:`parse_page` of a batch of pages; only a slice of them is held as Python objects."""
    parts = to_arrow_type(PAGE_PARTS)
    slices = (pages[at:at + SLICE_PAGES] for at in range(0, max(len(pages), 1), SLICE_PAGES))
    return pa.concat_arrays([pa.array([parse_page(h.as_py(), phrases) for h in some], parts) for some in slices])


def page_parts(html, phrases: tuple[tuple[str, ...], ...] = ()):
    """Column: :data:`PAGE_PARTS` of each page (NULL for a NULL page).

    ``phrases`` are groups of lowercase phrases; ``text_flags[i]`` tells
    whether any phrase of group ``i`` occurs in the page's visible text.
    """

    @F.arrow_udf(PAGE_PARTS)
    def parse(pages: pa.Array) -> pa.Array:
        return parts_of_pages(pages, phrases)

    return parse(html)
