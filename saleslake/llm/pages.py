"""Main text of web pages, without what a site repeats on many of them.

Pages are cut into elements, and every element's subtree is hashed.  Spark counts on
how many pages of a host, and of each of its sections, a subtree occurs; those on at
least half of them are part of the template and are removed, together with elements
that are no main text by their tag or class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.staging import stage

TEMPLATE_SHARE = 0.5
MIN_PAGES = 10

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I | re.S)

# Elements without content, elements whose content is not markup, and those that start a new block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# An open paragraph or item ends where one of these begins.
CLOSES = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"])}
# Inside an article, many pages can have one of these in common by chance, such as the heading "References".
SINGLE = frozenset("h1 h2 h3 h4 h5 h6 li dt dd tr".split())
SCOPES = frozenset("ul ol dl table article section div main body".split())

# Elements that never belong to the main text, by tag and by the words of their class, id or role.
NO_TEXT = frozenset("script style noscript template head nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
NO_TEXT_WORDS = frozenset(
    "ad ads adverts advert advertisement advertising sponsored sponsor promo banner navigation nav navbar menu breadcrumb breadcrumbs "
    "sidebar footer header masthead comment comments disqus cookie cookies consent notice notices newsletter subscribe signup "
    "popup modal share sharing social related complementary contentinfo search".split()
)


@dataclass
class Element:
    """An element of a page: ``parts`` holds its texts and elements in order, ``wraps`` tells if main text is among them."""

    tag: str
    start: int
    attributes: str = ""
    end: int = 0
    wraps: bool = False
    parts: list[str | Element] = field(default_factory=list)

    def inside(self) -> Iterator[Element]:
        """All elements below this one."""
        waiting = [self]
        while waiting:
            for part in waiting.pop().parts:
                if isinstance(part, Element):
                    yield part
                    waiting.append(part)


def parse(page: str) -> Element:
    """Cut a page into elements; missing end tags are added where the next block or the page ends."""
    root = Element("", 0, end=len(page))
    opened, at = [root], 0

    def close(index: int, end: int) -> None:
        for element in opened[index:]:
            element.end = end
        del opened[index:]

    while found := MARKUP.search(page, at):
        if found.start() > at:
            opened[-1].parts.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            index = next((k for k in range(len(opened) - 1, 0, -1) if opened[k].tag == tag), 0)
            if index:
                close(index, at)
            continue
        for k in range(len(opened) - 1, 0, -1):
            if tag in CLOSES.get(opened[k].tag, ()):
                close(k, found.start())
                break
            if opened[k].tag in SCOPES:
                break
        element = Element(tag, found.start(), found[3], at)
        opened[-1].parts.append(element)
        if tag in ("main", "article") and not _no_main_text(element, False):
            for around in reversed(opened):
                if around.wraps:
                    break
                around.wraps = True
        if tag in RAW:
            finish = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            element.parts.append(page[at : finish.start() if finish else len(page)])
            element.end = at = finish.end() if finish else len(page)
        elif tag not in VOID:
            opened.append(element)
    opened[-1].parts.append(page[at:])
    close(1, len(page))
    return root


def _no_main_text(element: Element, in_article: bool) -> bool:
    if element.tag in NO_TEXT or element.tag == "header" and not in_article:
        return True
    if not element.attributes or element.wraps or element.tag in ("html", "body", "main"):
        return False
    if element.tag == "article" and "comment" not in element.attributes:
        return False
    named = " ".join(m[2] or m[3] or m[4] or "" for m in NAMES.finditer(element.attributes))
    words = set(re.split(r"[^a-z]+", named.lower()))
    return not NO_TEXT_WORDS.isdisjoint(words - {"header"} if in_article else words)


def main_elements(root: Element) -> list[Element]:
    """The page's main elements and the articles outside them, or the whole page if it has no main element with text."""
    found: list[Element] = []
    waiting = [root]
    while waiting:
        element = waiting.pop()
        if element.tag in ("main", "article"):
            found.append(element)
        else:
            waiting += [p for p in reversed(element.parts) if isinstance(p, Element) and not _no_main_text(p, False)]
    has_text = lambda e: any(isinstance(p, str) and p.strip() for x in (e, *e.inside()) for p in x.parts)
    return found if any(e.tag == "main" and has_text(e) for e in found) else [root]


def _subtree(page: str, element: Element) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(page[element.start : element.end].split())) - (1 << 63)


def page_subtrees(page: str) -> tuple[str, list[int]]:
    """The page's main text, and the hashes of its distinct block elements."""
    root = parse(page)
    kept_whole = ("html", "body", "main", "article")
    return _text(page, root), sorted({_subtree(page, e) for e in root.inside() if e.tag in BLOCKS and e.tag not in kept_whole})


def _in_template(page: str, element: Element, in_article: bool, template: frozenset[int]) -> bool:
    if not template or element.tag not in BLOCKS or in_article and element.tag in SINGLE:
        return False
    return _subtree(page, element) in template


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """Blocks of main text, one per line, without the subtrees of the site's template."""
    return _text(page, parse(page), template)


def _text(page: str, root: Element, template: frozenset[int] = frozenset()) -> str:
    blocks: list[list[str]] = [[]]

    def add(element: Element, in_article: bool) -> None:
        waiting: list[tuple[str | Element | None, bool]] = [(element, in_article)]
        while waiting:
            part, in_article = waiting.pop()
            inside = in_article or isinstance(part, Element) and part.tag in ("main", "article")
            if part is None:
                blocks.append([])
            elif isinstance(part, str):
                blocks[-1].append(part)
            elif part.tag == "br":
                blocks[-1].append(" ")
            elif part is element or not (_no_main_text(part, in_article) or _in_template(page, part, in_article, template)):
                edge = [(None, in_article)] if part.tag in BLOCKS else [(" ", in_article)] if part.tag in ("td", "th") else []
                waiting += [*edge, *((p, inside) for p in reversed(part.parts)), *edge]

    for element in main_elements(root):
        blocks.append([])
        add(element, element is not root)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _host(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def _section(url: Column) -> Column:
    """The host and the first folder of an address, or the host alone."""
    folder = F.regexp_extract(url, r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*/([^/?#]+)/", 1)
    return F.when(F.coalesce(folder, F.lit("")) != "", F.concat_ws("/", _host(url), folder)).otherwise(_host(url))


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The template of each host and of each section that has one.

    Returns ``site``, a host or a host and its first folder, and ``template``, the hashes of the subtrees on
    at least ``share`` of its pages and on ``min_pages``.  Pages with equal main texts count as one, so
    that a text published under many addresses is no template.  A site has at most as many
    template subtrees as its pages have on average, divided by ``share``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_subtrees(page.as_py() or "") for page in batch.column(2)]
            texts, subtrees = pa.array([t for t, _ in found], pa.string()), pa.array([s for _, s in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts, subtrees], ["host", "section", "text", "subtrees"])

    url = F.col("url")
    parsed = pages.select(_host(url).alias("host"), _section(url).alias("section"), F.col("html").cast("string"))
    parsed = parsed.mapInArrow(run, "host string, section string, text string, subtrees array<long>")
    parsed = stage(parsed.select(F.array_distinct(F.array("host", "section")).alias("sites"), F.xxhash64("text").alias("content"), "subtrees"), "subtrees")
    parsed = parsed.select(F.explode("sites").alias("site"), "content", "subtrees")
    totals = parsed.groupBy("site").agg(F.count_distinct("content").alias("pages")).where(F.col("pages") >= min_pages)
    counts = (
        parsed.select("site", "content", F.explode("subtrees").alias("subtree")).distinct()
        .groupBy("site", "subtree").agg(F.count("*").alias("found")).where(F.col("found") >= min_pages)
    )
    return counts.join(totals, "site").where(F.col("found") >= F.col("pages") * share).groupBy("site").agg(F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame, share: float = TEMPLATE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per page: ``page_id``, ``url``, its main ``text`` and the text's length ``n_chars``.

    Character references are decoded, and white space inside a block becomes one space.
    A page that is null, empty or without main text has an empty text.
    """
    templates = stage(site_templates(pages, share, min_pages), "templates")

    @F.arrow_udf("string")
    def text(documents: pa.Array, of_host: pa.Array, of_section: pa.Array) -> pa.Array:
        rows = zip(documents, of_host, of_section)
        return pa.array([main_text(page.as_py() or "", frozenset((a.as_py() or []) + (b.as_py() or []))) for page, a, b in rows], pa.string())

    of_host, of_section = (templates.select(F.col("site").alias(name), F.col("template").alias(f"of_{name}")) for name in ("host", "section"))
    joined = pages.join(of_host, _host(pages["url"]) == of_host["host"], "left").join(of_section, _section(pages["url"]) == of_section["section"], "left")
    found = text(pages["html"].cast("string"), of_host["of_host"], of_section["of_section"])
    texts = joined.select(pages["page_id"], pages["url"], found.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
