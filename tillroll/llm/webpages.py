"""Main text of web pages, with a style tree per site that tells repeated branches from content."""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.text import slices

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|template|noscript|iframe|svg|textarea|title|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)>
      | <[a-z/!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# elements without an end tag
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# elements whose text stands apart from what surrounds them
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
         "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
         "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
         "td", "tfoot", "th", "thead", "tr", "ul"}
# an opening tag ends these when they are still open
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
# elements that hold no main text
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"}
# words in an element's class, id or role that mark what is no main text
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
               "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
               "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar"}
# words that only say that an element holds something
HOLDER_WORDS = {"area", "bar", "block", "box", "button", "buttons", "container", "content", "div", "group", "inner", "item",
                "items", "link", "links", "list", "outer", "panel", "section", "widget", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Element:
    tag: str
    path: str
    aside: bool
    main: bool
    marks: tuple[str, ...] = ()
    hints: tuple[str, ...] = ()
    link: bool = False
    children: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A text with the path of its element.

    ``marks`` has the enclosing elements whose names speak of an aside, and
    ``hints`` those whose names speak of other things as well; ``linked`` counts
    the characters inside links.
    """

    path: str
    aside: bool
    main: bool
    marks: tuple[str, ...]
    hints: tuple[str, ...]
    text: str
    linked: int
    heading: bool


@dataclass
class Page:
    """Blocks of text, and each element's (path, child tags)."""

    blocks: list[Block] = field(default_factory=list)
    styles: list[tuple[str, str]] = field(default_factory=list)


def open_element(parent: Element, tag: str, attributes: str) -> Element:
    named = " ".join(x.strip("\"'") for x in NAMED.findall(attributes)) if attributes else ""
    words = {w.lower() for w in NAME_WORDS.findall(named)} if named else set()
    main = parent.main or tag in ("article", "main")
    aside = parent.aside or tag in ASIDE_TAGS or (tag == "header" and not parent.main)
    parent.children.append(tag)
    path = f"{parent.path}/{tag}{'.' + '.'.join(sorted(words)) if words else ''}"
    named_aside = words & ASIDE_WORDS and tag not in ("html", "body", "main")
    sure = named_aside and words <= ASIDE_WORDS | HOLDER_WORDS
    return Element(tag, path, aside, main, (*parent.marks, path) if sure else parent.marks,
                   (*parent.hints, path) if named_aside and not sure else parent.hints, parent.link or tag == "a")


def stands_apart(element: Element, outer: Element) -> bool:
    return (element.aside, element.marks, element.hints) != (outer.aside, outer.marks, outer.hints)


def parse(source: str) -> Page:
    """Blocks and styles of a page; markup may be broken or cut off."""
    page, text, at, linked = Page(), [], 0, []
    stack = [Element("", "", False, False)]

    def end_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                inner = next(e for e in reversed(stack) if e.tag in BLOCK or not e.tag)
                last = stack[-1]
                page.blocks.append(Block(inner.path, last.aside, last.main, last.marks, last.hints, words,
                                         min(len(words), sum(linked)), inner.tag in HEADINGS))
            text.clear()
            linked.clear()

    def close(tag: str) -> None:
        while True:
            element = stack.pop()
            page.styles.append((element.path, " ".join(element.children)))
            if element.tag == tag:
                return

    for found in MARKUP.finditer(source):
        if found.start() > at:
            text.append(source[at:found.start()])
            if stack[-1].link:
                linked.append(found.start() - at)
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
            continue
        block = tag in BLOCK
        if found["end"]:
            if block:
                end_block()
            if opened := next((i for i in reversed(range(len(stack))) if stack[i].tag == tag), 0):
                if stands_apart(stack[-1], stack[opened - 1]):
                    end_block()
                close(tag)
            continue
        if block:
            end_block()
            for ended in ("p", *ENDED_BY.get(tag, ())):
                for e in reversed(stack):
                    if e.tag == ended:
                        close(ended)
                        break
                    if e.tag in BLOCK:
                        break
        if tag in VOID:
            continue
        element = open_element(stack[-1], tag, found["attributes"])
        if stands_apart(element, stack[-1]):
            end_block()
        stack.append(element)
    if at < len(source):
        text.append(source[at:])
    end_block()
    while len(stack) > 1:
        close(stack[-1].tag)
    return page


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def mostly_links(blocks: list[Block]) -> set[str]:
    """The hinted elements of which at least half the text is links."""
    totals = {}
    for block in blocks:
        for path in block.hints:
            text, linked = totals.get(path, (0, 0))
            totals[path] = text + len(block.text), linked + block.linked
    return {path for path, (text, linked) in totals.items() if 2 * linked >= text}


def main_text(source: str | None, dull: dict[str, set[int]]) -> str:
    """The blocks of a page that are neither asides nor repeated by its site, of the article or main element where there is one.

    ``dull`` has the paths that matter little to the site and digests of the
    texts that several pages have there; other texts on such a path stay.  A
    repeated heading of an article stays with the text below it.
    """
    page = parse(source or "")
    lists, blocks, below = mostly_links(page.blocks), [], False
    for block in reversed(page.blocks):
        aside = block.aside or not lists.isdisjoint(block.hints)
        repeated = block.path in dull and digest(block.text) in dull[block.path]
        stays = not aside and (not repeated or (block.main and block.heading and below))
        if stays:
            blocks.append(block)
        below = stays
    blocks.reverse()
    main = [b for b in blocks if b.main]
    chosen = [b for b in main if not b.marks] or max(
        unmarked(blocks), unmarked(main), key=lambda some: sum(len(b.text) for b in some))
    return "\n\n".join(b.text for b in chosen)


def unmarked(blocks: list[Block]) -> list[Block]:
    """The blocks without marks; an element around all of them is a wrapper, whose name tells nothing about its content."""
    wrappers = set.intersection(*(set(b.marks) for b in blocks)) if blocks else set()
    return [b for b in blocks if wrappers.issuperset(b.marks)]


def site_contents(pages: DataFrame) -> DataFrame:
    """The merged tree of every host: how many different pages show each presentation, content and single text at a path.

    Rows have ``host``, ``path``, ``x`` (``kind``, ``value``), the number ``n`` of pages and of ``children``.  Copies of a page count once.
    """

    kinds = {"page": pa.int64(), "children": pa.int64(), "content": pa.list_(pa.int64())}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                rows = {"host": [], "page": [], "path": [], "style": [], "content": [], "children": []}
                part = batch.slice(start, end - start)
                for host, source, number in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    page, content, style, children = parse(source), {}, {}, {}
                    for block in page.blocks:
                        content.setdefault(block.path, []).append(digest(block.text))
                    for path, tags in page.styles:
                        if path in content:
                            style.setdefault(path, []).append(tags)
                            children[path] = max(children.get(path, 0), len(tags.split()))
                    for path, texts in content.items():
                        for column, value in zip(rows.values(), (
                                host, number, path, "|".join(style.get(path, ())), texts, children.get(path, 0)), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([
                    pa.array(values, kinds.get(name, pa.string()))
                    for name, values in rows.items()], list(rows))

    seen = pages.select("host", "html", F.xxhash64("html").alias("page")).dropna().mapInArrow(
        nodes, "host string, page long, path string, style string, content array<long>, children long")
    whole = F.array(F.struct(F.lit("style").alias("kind"), F.xxhash64("style").alias("value")),
                    F.struct(F.lit("content").alias("kind"), F.xxhash64(F.to_json("content")).alias("value")))
    single = F.transform("content", lambda text: F.struct(F.lit("text").alias("kind"), text.alias("value")))
    hashed = seen.select("host", "page", "path", "children", F.explode(F.concat(whole, single)).alias("x"))
    return (hashed.dropDuplicates(["host", "page", "path", "x"]).groupBy("host", "path", "x")
            .agg(F.count("*").alias("n"), F.max("children").alias("children")))


def site_nodes(counts: DataFrame, decay: float = 0.9) -> DataFrame:
    """A row per ``host`` and ``path`` with its number of pages and importance, from :func:`site_contents`.

    An element's presentation is the sequence of its child tags, its content
    the text of its own blocks.  The importance of each is the entropy of its
    distribution over the host's pages, as a share of the largest possible:
    0 if all pages agree, 1 if no two do.  Many children make the presentation
    count for more (``1 - decay ** children``).
    """

    spread = counts.where("x.kind <> 'text'").groupBy("host", "path", "x.kind").agg(
        F.sum("n").alias("pages"), F.max("children").alias("children"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("nlogn") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    weight = F.when(F.col("kind") == "style", 1 - F.pow(F.lit(decay), "children")).otherwise(F.pow(F.lit(decay), "children"))
    return spread.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.sum(weight * entropy).alias("importance"))


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    least_importance: float = 0.2,
    least_pages: int = 5,
) -> DataFrame:
    """Add ``main_text``, the article of each page without menus, adverts, forms, comments and other asides.

    Where the merged style tree of a page's host finds an element unimportant
    (below ``least_importance`` on at least ``least_pages`` different pages),
    texts that other pages repeat there are left out, also inside an article,
    but for headings with text of their own below.  Other asides are told by
    their element, class, id or role; a name that speaks of other things as
    well counts only if the element is mostly links, and those of an element
    around the whole text do not count.
    Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by an empty
    line.  A null or empty page gives an empty text; a null URL has no site.
    A column named ``main_text`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    counts = stored(site_contents(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "site-contents")
    unimportant = site_nodes(counts).where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    repeats = counts.where("x.kind = 'text' AND n > 1").select("host", "path", "x.value")
    # written, so that Spark knows its size: it broadcasts a small table and splits a large host in the join with a large one
    dull = stored(unimportant.select("host", "path").join(repeats, ["host", "path"]).groupBy("host")
                  .agg(F.collect_list(F.struct("path", "value")).alias("_dull")).withColumnRenamed("host", "_host"), "site-branches")

    @F.arrow_udf("string")
    def extract(source: pa.Array, paths: pa.Array) -> pa.Array:
        texts = []
        for page, repeated in zip(source.to_pylist(), paths.to_pylist(), strict=True):
            by_path = {}
            for entry in repeated or ():
                by_path.setdefault(entry["path"], set()).add(entry["value"])
            texts.append(main_text(page, by_path))
        return pa.array(texts, pa.string())

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() != "main_text"]
    joined = pages.withColumn("_host", host).join(dull, "_host", "left")
    return joined.select(*kept, extract.asNondeterministic()(F.col(html_col), F.col("_dull")).alias("main_text"))
