"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's DOM tree is aligned with that
of the host's reference page by simple tree matching, so that equal places get
one slot.  A slot that holds the same text on every page is template; slots
whose text varies are content.  Copies of one page say nothing about a template,
so they count once, and hosts with few different pages have no wrapper.

Adverts, link lists and readers' comments vary from page to page as articles do.
They are told apart afterwards, by what their elements declare themselves to be.

A NULL or empty page gives an empty text; a NULL or odd address counts as a host
of its own; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zonelake.lake import materialize
from zonelake.sources.inputs import raw_table

INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't shown.
UNSEEN = set("head title script style noscript template svg iframe object select button textarea".split())
#: Elements that hold something other than the article.
ASIDE = set("form nav footer header aside dialog menu".split())
#: Elements of running text; their classes say how they look, not what they are.
TEXT = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr tbody figure figcaption html body article main".split())
CLOSED_BY_BLOCKS = "p"
ITEMS = {"li": "ul ol menu", "tr": "table", "td": "tr", "th": "tr", "dt": "dl", "dd": "dl", "option": "select"}
#: Words in a class, id or role that declare an element as something other than the article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|"
    r"footer|menu|modal|nav|navbar|navigation|navi|newsletter|notices?|pagination|popup|promo|promotion|"
    r"related|search|share|sharing|sidebar|signup|social|sponsored|sponsor|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: The same for elements outside an article; inside, such an element holds the article's own title.
HEADING = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
ARTICLE = {"article", "main"}
#: A host needs so many different pages for a wrapper, and a template slot must be on this share of them.
MIN_PAGES = 8
MIN_SHARE = 0.5
#: Reference trees and wrappers are broadcast up to this many bytes, and joined by a shuffle beyond.
MAX_BROADCAST_BYTES = 64_000_000


class PageReader(HTMLParser):
    """Collects the block elements of a page and its visible text blocks, both in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: (depth, label) of each block element in page order.
        self.nodes: list[tuple[int, str]] = []
        #: (element number, declared to be something other than the article, text).
        self.blocks: list[tuple[int, bool, str]] = []
        #: Open elements: tag, number, unseen, declared as something else, in an article.
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", -1, False, False, False)]
        self.parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            _, number, _, other, _ = self.open[-1]
            self.blocks.append((number, other, text))

    def close_tag(self, tag: str, within: str = "") -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in within.split():
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        declared = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if attrs else ""
        if tag in INLINE and not (declared and BOILERPLATE.search(declared)):
            if tag == "br":
                self.parts.append(" ")
            return
        self.flush()
        if self.open[-1][0] == CLOSED_BY_BLOCKS and tag not in INLINE:
            self.open.pop()
        if tag in ITEMS:
            self.close_tag(tag, ITEMS[tag])
        if tag in VOID:
            return
        _, _, unseen, other, in_article = self.open[-1]
        label = f"{tag}.{declared.split()[0]}" if declared.strip() else tag
        self.nodes.append((len(self.open), label))
        other = other or tag in ASIDE and not (tag == "header" and in_article) or bool(
            declared and tag not in TEXT and (BOILERPLATE.search(declared) or not in_article and HEADING.search(declared)))
        self.open.append((tag, len(self.nodes) - 1, unseen or tag in UNSEEN, other, in_article or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        if any(tag == o[0] for o in self.open):
            self.flush()
            self.close_tag(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)


def read_page(html: str | None) -> tuple[list[tuple[int, str]], list[tuple[int, bool, str]]]:
    """Block elements (depth, label), and text blocks (element number, declared as something else, text)."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.nodes, reader.blocks


def skeleton(nodes: list[tuple[int, str]]) -> str:
    return "\n".join(f"{depth} {label}" for depth, label in nodes)


def _tree(lines: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of each element; the last entry of the children holds the top ones."""
    labels, children, path = [], [], []
    top: list[int] = []
    for number, line in enumerate(lines.split("\n") if lines else []):
        depth, _, label = line.partition(" ")
        while path and path[-1][0] >= int(depth):
            path.pop()
        (children[path[-1][1]] if path else top).append(number)
        path.append((int(depth), number))
        labels.append(label)
        children.append([])
    return labels, [*children, top]


class _Matcher:
    """Simple tree matching of two trees, in memory that grows with the number of children, not its square."""

    def __init__(self, page: str, reference: str):
        (self.labels, self.children), (self.other_labels, self.other_children) = _tree(page), _tree(reference)
        numbers: dict[str, int] = {}
        self.own, self.other = (np.array([numbers.setdefault(x, len(numbers)) for x in labels], np.int64) for labels in (self.labels, self.other_labels))
        #: Matched elements below pairs of equal elements that both have children, themselves included.
        self.sizes: dict[tuple[int, int], int] = {}

    def _weights(self, a: int, others: np.ndarray) -> np.ndarray:
        """What matching one element with each of the others gains."""
        gains = (self.other[others] == self.own[a]).astype(np.int64)
        if self.children[a]:
            for k in np.flatnonzero(gains).tolist():
                gains[k] = self.sizes.get((a, int(others[k])), 1)
        return gains

    def _best(self, own: list[int], others: np.ndarray) -> np.ndarray:
        """The most that all of ``own`` can gain with the first 0, 1, ... others, order kept."""
        row = np.zeros(len(others) + 1, np.int64)
        for a in own:
            row[1:] = np.maximum(row[1:], row[:-1] + self._weights(a, others))
            np.maximum.accumulate(row, out=row)
        return row

    def _trimmed(self, own: list[int], others: list[int]) -> int:
        """How many of the first elements are childless and equal on both sides; matching those is always best."""
        same = 0
        while same < min(len(own), len(others)) and self.own[own[same]] == self.other[others[same]] and not (
                self.children[own[same]] or self.other_children[others[same]]):
            same += 1
        return same

    def measure(self, own: list[int], others: list[int]) -> None:
        """Fill ``sizes`` for all pairs that may match among these children and below, without recursion."""
        def pairs(own: list[int], others: list[int]) -> list[tuple[int, int]]:
            same = self._trimmed(own, others)
            parents: dict[int, list[int]] = {}
            for b in others[same:]:
                if self.other_children[b]:
                    parents.setdefault(int(self.other[b]), []).append(b)
            return [(a, b) for a in own[same:] if self.children[a] for b in parents.get(int(self.own[a]), ()) if (a, b) not in self.sizes]

        waiting = pairs(own, others)
        while waiting:
            a, b = waiting[-1]
            missing = [] if (a, b) in self.sizes else pairs(self.children[a], self.other_children[b])
            if missing:
                waiting += missing
                continue
            waiting.pop()
            if (a, b) not in self.sizes:
                same = self._trimmed(self.children[a], self.other_children[b])
                self.sizes[a, b] = 1 + same + int(self._best(self.children[a][same:], np.array(self.other_children[b][same:], np.int64))[-1])

    def matches(self, own: list[int], others: list[int]) -> Iterator[tuple[int, int]]:
        """The pairs of a best matching: the elements are halved, and the others cut where both halves gain most."""
        same = self._trimmed(own, others)
        yield from zip(own[:same], others[:same])
        waiting = [(own[same:], np.array(others[same:], np.int64))]
        while waiting:
            own, others = waiting.pop()
            if not own or not len(others):
                continue
            if len(own) == 1:
                gains = self._weights(own[0], others)
                if gains.max():
                    yield own[0], int(others[gains.argmax()])
                continue
            half = len(own) // 2
            cut = int((self._best(own[:half], others) + self._best(own[half:][::-1], others[::-1])[::-1]).argmax())
            waiting += [(own[:half], others[:cut]), (own[half:], others[cut:])]


@lru_cache(maxsize=4096)
def align(page: str, reference: str) -> tuple[int, ...]:
    """Simple tree matching: for each element of the page, its place in the reference tree, or -1.

    Elements match if their labels are equal and their parents match; among the
    children, order is kept and the number of matched elements is greatest.
    """
    if page == reference:
        return tuple(range(page.count("\n") + 1 if page else 0))
    matcher = _Matcher(page, reference)
    slots = [-1] * len(matcher.labels)
    waiting = [(matcher.children[-1], matcher.other_children[-1])]
    matcher.measure(*waiting[0])
    while waiting:
        for a, b in matcher.matches(*waiting.pop()):
            slots[a] = b
            if matcher.children[a] and matcher.other_children[b]:
                waiting.append((matcher.children[a], matcher.other_children[b]))
    return tuple(slots)


def _outlines(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Tree, block places and text hashes of each page, and one hash of all its text."""
    digest = lambda text: xxhash.xxh64_intdigest(text.encode()) - (1 << 63)
    for series in pages:
        rows = []
        for html in series:
            nodes, blocks = read_page(html)
            rows.append((skeleton(nodes), [n for n, _, _ in blocks], [digest(t) for *_, t in blocks], digest("\n".join(t for *_, t in blocks))))
        yield pd.DataFrame(rows, columns=["tree", "places", "hashes", "page"])


def _slots(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for trees, references, places in columns:
        yield pd.Series([[aligned[p] if p >= 0 else -1 for p in at] for aligned, at in zip(map(align, trees, references), places)], dtype=object)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


def _sent_if_small(hosts: DataFrame, size: Column) -> DataFrame:
    """A table of hosts, broadcast unless it is large, so that the pages of one host stay spread over all tasks."""
    total = hosts.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(hosts) if total <= MAX_BROADCAST_BYTES else hosts.hint("merge")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host with template slots among its text: host, reference tree, and those slots."""
    outline = pandas_udf(_outlines, "tree string, places array<int>, hashes array<bigint>, page bigint")
    outlines = materialize(pages.select(host_of(F.col("url")).alias("host"), outline(F.col("html")).alias("o")).select("host", "o.*")
                           .dropDuplicates(["host", "page"]), "outlines")
    hosts = _sent_if_small(materialize(outlines.groupBy("host").agg(F.count("*").alias("pages"), F.min_by("tree", "page").alias("reference"))
                                       .where(F.col("pages") >= MIN_PAGES), "hosts"), F.length("reference"))
    slots = pandas_udf(_slots, "array<int>")
    aligned = outlines.join(hosts, "host").select(
        "host", "pages", "reference", F.inline(F.arrays_zip(slots("tree", "reference", "places").alias("slot"), F.col("hashes").alias("hash"))))
    constant = (aligned.where("slot >= 0").groupBy("host", "slot")
                .agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.count("*").alias("n"), F.first("pages").alias("pages"))
                .where((F.col("low") == F.col("high")) & (F.col("n") >= MIN_SHARE * F.col("pages"))))
    template = constant.groupBy("host").agg(F.collect_set("slot").alias("template"))
    return template.join(hosts.select("host", "reference"), "host")


def _texts(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, references, templates in columns:
        texts = []
        for html, reference, template in zip(pages, references, templates):
            nodes, blocks = read_page(html)
            if reference is not None and template is not None and len(template):
                aligned, fixed = align(skeleton(nodes), reference), set(template)
                blocks = [b for b in blocks if b[0] < 0 or aligned[b[0]] not in fixed]
            texts.append("\n".join(text for _, other, text in blocks if not other))
        yield pd.Series(texts, dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` of the article (blocks joined by line feeds), and its length ``n_chars``."""
    wrappers = _sent_if_small(materialize(induce_wrappers(pages), "wrappers"), F.length("reference") + 8 * F.size("template"))
    wrapped = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(wrappers, "host", "left")
    text = pandas_udf(_texts, "string")("html", "reference", "template")
    return wrapped.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_text_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(raw_table(spark, root, "pages"))
