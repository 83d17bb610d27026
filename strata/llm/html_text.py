"""The main text of web pages, found where the pages of a host agree to keep it.

A page is read as blocks of text in nested elements. Each element gets a score by the text below
it, less for links and for distance. The best element's path, its tags and classes without digits,
is the page's vote. Spark counts the votes of each host, and every page is then read again: the
text is what stands below the path of its own that most pages of its host voted for. A page that has
none of the host's paths, or whose host is unknown, uses its own best element.

Menus, headers and footers of the page, sidebars, notices, adverts, forms and comments are left out
by their tag, class or id wherever they stand, like scripts and styles. Character references are
decoded, white space in a block becomes one space, and blocks are joined by one space in page order.
Nothing else is dropped, whatever a page's length. A form is left out even where it spans the page.

A null or empty page has an empty text. Text without any markup is one block. Tags that are not
closed end with the element around them. Repeated rows give equal texts and vote as often as they
occur. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.url_filter import host_and_path
from strata.sources.tables import read_table

#: Comments, declarations and tags. A tag's attributes may hold `>` in quotes; an open quote ends with the tag.
MARKUP = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is no markup; it ends only with their own end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp template".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text. All others start and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the main text.
ASIDE = frozenset("aside button datalist dialog fieldset footer form menu nav object select svg".split())
#: The same by the words of a class, an id or a role.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "form gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored sponsors subscribe subscription toolbar widget widgets".split())
#: Elements that end an open one of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: The page itself: these add nothing to a path.
WHOLE = frozenset(("html", "head", "body"))
#: Elements whose text speaks for the element around them.
PARAGRAPHS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
#: Elements that are nested deeper share the path of the last one.
DEEPEST = 200
#: Text counts for the element around its paragraph, and less for each one further out.
FURTHER = 0.8
#: Articles are more likely to hold the main text than others.
ARTICLES, ARTICLE_BONUS = frozenset(("article", "main")), 1.5
#: A host's path needs this share of its votes, so a host has at most 20 of them.
LEAST_SHARE = 0.05


@dataclass
class Element:
    tag: str
    path: str
    parent: Element | None
    left_out: bool
    depth: int = 0
    score: float = 0.0


@dataclass
class Page:
    """The blocks of a page in order, each with the element around it, and all elements that hold text."""

    blocks: list[tuple[Element, str]] = field(default_factory=list)
    elements: dict[int, Element] = field(default_factory=dict)


@functools.lru_cache(10_000)
def _named(attributes: str) -> tuple[str, frozenset[str]]:
    """An element's class without digits, and the words of its class, id and role."""
    found = {m[0].split("=")[0].strip().lower(): m[1] or m[2] or m[3] or "" for m in NAMES.finditer(attributes)}
    words = frozenset(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", " ".join(found.values())).lower()))
    classes = sorted({re.sub(r"\d+", "", name) for name in found.get("class", "").split()} - {""})
    return "".join(f".{name}" for name in classes), words


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    label, words = _named(attributes) if "=" in attributes else ("", frozenset())
    in_article = "/article" in parent.path or "/main" in parent.path
    header = tag == "header" or ("header" in words and tag not in ARTICLES)
    aside = tag in ASIDE or (header and not in_article) or (tag not in ARTICLES and not words.isdisjoint(ASIDE_NAMES))
    path = f"{parent.path}/{tag}{label}" if parent.depth < DEEPEST else parent.path
    return Element(tag, path, parent, parent.left_out or aside, parent.depth + 1)


class _Reader:
    """Follows the elements that are open at a place in a page, and collects their text."""

    def __init__(self) -> None:
        self.page = Page()
        self.element = Element("", "", None, False)
        self.open: Counter[str] = Counter()
        self.texts: list[str] = []
        self.linked = 0
        self.links: list[str] = []  # an open link within a line
        self.muted: list[str] = []  # open elements within a line that are left out

    def add(self, text: str) -> None:
        if text and not self.element.left_out and not self.muted:
            self.texts.append(text)
            self.linked += len(text) if self.links else 0

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.texts)).split())
        if text:
            self.page.blocks.append((self.element, text))
            weight, outer = float(max(len(text) - 2 * self.linked, 0)), self.element
            self.page.elements[id(outer)] = outer
            if outer.tag in PARAGRAPHS and outer.parent:
                outer = outer.parent
            while outer and (weight >= 0.01 or outer is self.element):
                self.page.elements[id(outer)] = outer
                outer.score += weight
                weight, outer = weight * FURTHER, outer.parent
        self.texts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.links = [tag]
            if self.muted or ("=" in attributes and not _named(attributes)[1].isdisjoint(ASIDE_NAMES)):
                self.muted.append(tag)
            return
        self.end_block()
        if tag in VOID or tag in WHOLE:
            return
        self.links, self.muted = [], []
        if self.element.tag == "p" or self.element.tag in SIBLINGS.get(tag, ()):
            self.leave()
        self.element = _opened(tag, attributes, self.element)
        self.open[tag] += 1

    def leave(self) -> None:
        self.open[self.element.tag] -= 1
        self.element = self.element.parent

    def end(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.links = []
            if tag in self.muted:
                while self.muted.pop() != tag:
                    pass
            return
        self.end_block()
        if self.open[tag]:
            self.links, self.muted = [], []
            while self.element.tag != tag:
                self.leave()
            self.leave()


def read_page(html: str) -> Page:
    """Cuts a page into its blocks, without those that are left out, and scores the elements around them."""
    reader, at = _Reader(), 0
    while found := MARKUP.search(html, at):
        reader.add(html[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if found[1]:
            reader.end(tag)
        elif tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag:
            reader.start(tag, found[3])
    reader.add(html[at:])
    reader.end_block()
    return reader.page


def best_path(page: Page) -> str | None:
    """The path of the element that most likely holds the main text; null for a page without text."""
    rate = lambda e: (e.score * (ARTICLE_BONUS if e.tag in ARTICLES else 1), -len(e.path), e.path)
    return max(page.elements.values(), key=rate).path if page.elements else None


def text_below(page: Page, paths: list[str]) -> str:
    """The text below the first of the paths that the page has, or else below its own best one."""
    own = {e.path for e in page.elements.values()}
    chosen = next((p for p in paths if p in own), None)
    chosen = best_path(page) if chosen is None else chosen
    if chosen is None:
        return ""
    inner = chosen + "/"
    return " ".join(text for element, text in page.blocks if element.path == chosen or element.path.startswith(inner))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Each host's paths to the main text, those with most votes first: host and paths."""

    @F.pandas_udf("string")
    def vote(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield some.map(lambda text: best_path(read_page(text)), na_action="ignore")

    host, _ = host_and_path(F.col(f"`{url}`"))
    votes = pages.select(host.alias("host"), F.col(f"`{html}`").alias("html")).where("host != ''").select("host", vote("html").alias("path"))
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("n"))
    counted = written(counted, "page-votes")
    totals = counted.groupBy("host").agg(F.sum("n").alias("votes"))
    enough = counted.join(totals, "host").where(F.col("n") >= F.col("votes") * LEAST_SHARE)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    return enough.groupBy("host").agg(ordered.alias("found")).select("host", F.col("found.path").alias("paths"))


def main_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Adds `main_text` to every page; a column of that name is replaced."""

    @F.pandas_udf("string")
    def extract(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in parts:
            yield pd.Series([text_below(read_page(text), [] if known is None else list(known)) if text else "" for text, known in zip(texts, paths)], dtype=object)

    known = written(host_paths(pages, url, html), "page-paths").select(F.col("host").alias("_host"), F.col("paths").alias("_paths"))
    host, _ = host_and_path(F.col(f"`{url}`"))
    found = pages.select(F.struct("*").alias("page"), host.alias("host")).join(known, F.col("host") == F.col("_host"), "left")
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c != "main_text"]
    return found.select(*kept, extract(F.col(f"page.`{html}`"), F.col("_paths")).alias("main_text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    found = main_texts(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
