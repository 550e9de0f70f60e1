"""Main text of web pages, with the help of a style tree for each site.

Pages of a site share templates. Merging the element trees of all pages of a host shows
which branches are template and which carry content: a branch with the same shape and
the same words on page after page tells a reader nothing. Each branch gets an importance
from two entropies over the host's pages, that of its presentation (the elements directly
inside it) and that of its content (its words), both scaled so that 1 means different on
every page. Pages of a host with the same main text count once, so that copies of a page
can't make its content look like template. In branches of low importance, text that several
of these pages have is removed, inside an article as well. So are branches whose element or
name says that they are menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.llm.common import store

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that flow inside a block; all others end the block before them.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements that never hold main text.
DROPPED = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript",
           "object", "script", "select", "style", "svg", "template", "textarea", "title"}
#: Words that name such parts of a page in a class, id or role.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice pagination popup promo related replies search share sharing "
    "sidebar skip social sponsored sponsor subscribe toolbar widget".split())
#: Words that may stand beside them. Any other makes the name tell of something else, as in ``market-share``.
PLAIN_NAMES = set(
    "area articles bar block bottom box button buttons container content footer form global header icons inner item items left "
    "link links list main page posts primary right secondary section signup site stories top wrap wrapper".split())
#: Names of a page's head, which inside an article hold its title.
HEADER_NAMES = {"header", "masthead"}
#: Names of parts whose article elements are no articles.
OTHER_STORIES = {"ad", "ads", "advert", "adverts", "comment", "comments", "disqus", "promo", "related", "replies", "sidebar", "sponsored"}
#: Elements whose name tells what they hold. Names of headings, paragraphs and words are about their text.
NAMED = {"article", "aside", "details", "div", "dl", "fieldset", "figure", "ol", "section", "table", "ul"}
ARTICLE = {"article", "main"}
#: Whole names that make an article element something else.
OTHER_ARTICLES = {"ad", "advert", "comment", "promo", "related", "reply", "sponsored", "teaser"}
#: Elements that may stand in the head of a page; any other ends it.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: An opened element of the first kind ends an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements told apart by their number among those of the same name beside them. Others, such as
#: paragraphs and list items, follow each other in any number and share a place.
BOXES = {"article", "div", "dl", "ol", "section", "table", "ul"}
DIGITS = re.compile(r"\d+")
SPACE = re.compile(r"\s+")
#: What is kept of a parsed page. ``above`` and ``branch`` are places in ``branches``, or -1.
BRANCHES = pa.list_(pa.struct([("place", pa.int64()), ("above", pa.int32()), ("shape", pa.int64()), ("words", pa.int64())]))
BLOCKS = pa.list_(pa.struct([("branch", pa.int32()), ("in_article", pa.bool_()), ("text", pa.string())]))
PARSED = ("branches array<struct<place: long, above: int, shape: long, words: long>>, "
          "blocks array<struct<branch: int, in_article: boolean, text: string>>, page long")
#: Pages that are handed on together.
LOT = 256


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    #: Hash of tags and names from the root down, the same for all elements that share a place in a template.
    place: int
    above: Element | None
    dropped: bool
    in_article: bool
    #: Whether an article inside this dropped element may still be the page's own.
    may_hold_article: bool = False
    #: Whether it lies in such an article.
    spare: bool = False
    children: list[str] = field(default_factory=list)
    boxes: Counter[str] = field(default_factory=Counter)


class Page(HTMLParser):
    """Elements and text blocks of one page. Missing end tags are supplied as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        #: Text of each block outside dropped elements, with the element that it lies in.
        self.blocks: list[tuple[Element, str]] = []
        self.open = [Element("", 0, None, False, False)]
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        # An article in a dropped element, such as a form around the whole page, counts if there is no other.
        spare = not any(e.in_article and not e.spare for e, _ in self.blocks)
        self.blocks = [(e, text) for e, text in self.blocks if spare or not e.spare]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if self.open[-1].tag == "head" and tag not in HEAD:
            self.open.pop()
        if tag not in INLINE:
            self.end_block()
            self.close_open({"p"} | CLOSES.get(tag, set()))
        above = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag in INLINE and not names:
            self.open.append(Element(tag, above.place, above.above, above.dropped, above.in_article, above.may_hold_article,
                                     above.spare, above.children, above.boxes))
            return
        # Names of a whole page or article often hold its number or topics.
        whole = tag in ("html", "body") or tag in ARTICLE
        name = tag if whole else ".".join([tag, *sorted(DIGITS.sub("0", names).split())])
        above.children.append(name)
        if tag in BOXES and not above.dropped:
            above.boxes[name] += 1
            name = f"{name} {above.boxes[name]}"
        # Inside an article, ids are anchors of its sections.
        told = [v.lower() for k, v in attrs if v and (k in ("class", "role") or k == "id" and not above.in_article)]
        words = {word for v in told for name in v.split() for word in self.telling_words(name)}
        dropped, spare = above.dropped or self.is_dropped(tag, words, above.in_article), above.spare
        may_hold = dropped and not words & OTHER_STORIES and (above.may_hold_article or not above.dropped)
        if tag in ARTICLE and above.may_hold_article and not words & OTHER_ARTICLES:
            dropped, may_hold, spare = False, False, True
        element = Element(tag, digest(name.encode("utf-8", "replace"), above.place), above, dropped,
                          above.in_article or tag in ARTICLE, may_hold, spare)
        self.open.append(element)
        self.elements.append(element)

    @staticmethod
    def telling_words(name: str) -> set[str]:
        """The words of a class name, or none if it has any that doesn't go with parts of a page."""
        words = set(re.split("[_-]+", name)) - {""}
        known = DROPPED_NAMES | HEADER_NAMES | OTHER_ARTICLES
        return words & known if words <= known | PLAIN_NAMES else set()

    @staticmethod
    def is_dropped(tag: str, words: set[str], in_article: bool) -> bool:
        if tag in ARTICLE:
            return bool(words & OTHER_ARTICLES)
        if tag in ("html", "body"):
            return False
        if tag in DROPPED and not (tag == "header" and in_article):
            return True
        return tag in NAMED and bool(words & DROPPED_NAMES or not in_article and words & HEADER_NAMES)

    def close_open(self, tags: set[str]) -> None:
        """Close the innermost block if its end tag was left out before one of its own kind."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.text.append(data)

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if text:
            self.blocks.append((self.open[-1], text))

    def main_text(self) -> str:
        """The text of the page by itself, without knowledge of its site."""
        return main_text([], self.kept_blocks({}))

    def kept_blocks(self, index: dict[int, int]) -> list[dict]:
        return [{"branch": index.get(e.place, -1), "in_article": e.in_article, "text": text} for e, text in self.blocks]

    def parsed(self) -> tuple[list[dict], list[dict]]:
        """The branches that hold text, each after the one above it, and the text blocks.

        A branch is all elements that share a place. ``shape`` is a hash of the elements
        directly inside it and ``words`` one of its place and all its text.
        """
        words: dict[int, list[int]] = {}
        for e, text in self.blocks:
            hashed = digest(text.encode("utf-8", "replace"))
            while e is not None:
                words.setdefault(e.place, []).append(hashed)
                e = e.above
        shapes: dict[int, list[str]] = {}
        above: dict[int, int] = {}
        for e in self.elements:
            if e.place in words and e.tag not in ("html", "body"):
                shapes.setdefault(e.place, []).extend(e.children)
                above[e.place] = e.above.place
        index = {place: i for i, place in enumerate(shapes)}
        return [{"place": place, "above": index.get(above[place], -1),
                 "shape": digest("\n".join(shape).encode("utf-8", "replace")),
                 "words": digest(np.array(words[place], np.int64).tobytes(), place)}
                for place, shape in shapes.items()], self.kept_blocks(index)


def digest(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(data, seed) >> 1


def main_text(branches: list[dict], blocks: list[dict], template: frozenset[int] | set[int] = frozenset()) -> str:
    """The article, or without one all blocks, outside branches whose ``words`` are in ``template``."""
    gone: list[bool] = []
    for b in branches:
        gone.append(b["words"] in template or b["above"] >= 0 and gone[b["above"]])
    left = [b for b in blocks if b["branch"] < 0 or not gone[b["branch"]]] if template else blocks
    return " ".join([b["text"] for b in left if b["in_article"]] or [b["text"] for b in left])


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``host`` of each page with its ``branches`` and ``blocks``, see
    :meth:`Page.parsed`, and ``page``, a hash of its main text by itself."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in (batch.slice(at, LOT) for at in range(0, batch.num_rows, LOT)):
                found = [Page(html.as_py()).parsed() for html in lot["html"]]
                yield pa.RecordBatch.from_arrays(
                    [lot["page_id"], lot["url"], lot["host"], pa.array([b for b, _ in found], BRANCHES),
                     pa.array([b for _, b in found], BLOCKS),
                     pa.array([digest(main_text(*p).encode("utf-8", "replace")) for p in found], pa.int64())],
                    ["page_id", "url", "host", "branches", "blocks", "page"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "host", "html").mapInArrow(
        parsed, f"page_id {kind}, url string, host string, {PARSED}")


def template_words(parsed: DataFrame, least_importance: float, least_pages: int, content_weight: float = 0.8) -> DataFrame:
    """``host`` and ``template``, the ``words`` that several pages have in branches of low importance.

    Entropies come from counts that are summed before each shuffle, so a host with a third
    of all pages is no burden for one task.
    """
    found = parsed.select("host", "page", F.explode("branches").alias("branch")).select("host", "page", "branch.*")

    def counts(feature: str) -> DataFrame:
        """The number of different pages that have each form of each branch."""
        return found.select("host", "place", feature, "page").distinct().groupBy("host", "place", feature).agg(
            F.count("*").alias("n"))

    def entropy(feature: str) -> DataFrame:
        n = F.sum("n")
        spread = F.log(n) - F.sum(F.col("n") * F.log("n")) / n
        return counts(feature).groupBy("host", "place").agg(
            n.alias("pages"), F.when(n > 1, spread / F.log(n)).otherwise(1.0).alias(f"{feature}_entropy"))

    importance = content_weight * F.col("words_entropy") + (1 - content_weight) * F.col("shape_entropy")
    low = (entropy("words").filter(F.col("pages") >= least_pages).join(entropy("shape").drop("pages"), ["host", "place"])
           .filter(importance < least_importance).select("host", "place"))
    return counts("words").filter("n > 1").join(low, ["host", "place"]).groupBy("host").agg(
        F.collect_set("words").alias("template"))


def extract_text(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space in page order. Null and empty pages have an empty text.
    A branch is judged by importance once ``least_pages`` different pages of its host have it. Pages
    with a null or odd ``url`` share the host ''. Repeated rows give repeated results.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    sites = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    parsed = store(parse_pages(sites), "parsed-pages")
    # Stored, so that its size is known and a small one goes to the pages, not they to it.
    template = store(template_words(parsed, least_importance, least_pages), "template-words")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in (batch.slice(at, LOT) for at in range(0, batch.num_rows, LOT)):
                texts = [main_text(branches.as_py(), blocks.as_py(), set(gone.as_py() or ()))
                         for branches, blocks, gone in zip(lot["branches"], lot["blocks"], lot["gone"])]
                yield pa.RecordBatch.from_arrays(
                    [lot["page_id"], lot["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    # A page takes along only those of its host's template words that it has.
    return parsed.join(template, "host", "left").select(
        "page_id", "url", "branches", "blocks", F.array_intersect("branches.words", "template").alias("gone")).mapInArrow(
        extracted, f"page_id {kind}, url string, text string, n_chars long")
