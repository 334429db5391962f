"""Lines that a site repeats on many of its pages.

For every site, the pages that contain a line are divided by the pages of the
site; lines above a given share are boilerplate (menus, slogans, notices) and are
taken out of the texts.

A text that a site publishes many times over, with a few words changed, must not
become boilerplate itself.  So only pages with lines of their own count one by one.  A
line is known by some of its three-word sequences; if other pages hold one of them,
it is not the page's own, even if a word has changed.  All pages of a site that have
hardly any text of their own count as one page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.staging import stage

MAX_SHARE = 0.02
MIN_PAGES = 3
SHARED_PAGES = 3  # a sequence of words on so many pages belongs to none of them
OWN_SHARE = 0.05  # of a page's text, for the page to count by itself


def _line_keys(lines: Column) -> Column:
    """Hashes of lines without the white space around them; null for blank lines."""
    bare = lambda line: F.btrim(line, F.lit(" \t\r"))
    return F.transform(lines, lambda line: F.when(bare(line) != "", F.xxhash64(bare(line))))


def _site_key(site: Column) -> Column:
    """Hash of a site; null is a site too."""
    return F.xxhash64(site.cast("string"), site.isNull())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression that computes it once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _marks(line: Column) -> Column:
    """The two smallest and two largest hashes of a line's three-word sequences.

    Lines that differ in a few words still share some of them, most likely.
    """
    hashes = lambda words: F.slice(
        F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2))), 1, F.greatest(F.size(words) - 2, F.lit(1))
    )
    ends = lambda ordered: F.array_distinct(F.concat(F.slice(ordered, 1, 2), F.slice(ordered, -2, 2)))
    return _once(F.sort_array(_once(F.split(line, " "), hashes)), ends)


def _pages_without_own_text(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """``site`` and ``page`` of the pages whose own lines make up less than ``OWN_SHARE`` of their text.

    ``lines`` has one row for each line of a site, with the number of its pages and the first and
    last of them.  Only lines on fewer than ``SHARED_PAGES`` pages can be a page's own.
    """
    frequent = F.col("pages") >= SHARED_PAGES
    marked = lines.select("site", "line", frequent.alias("frequent"), "on", F.size("marks").alias("all"), F.explode("marks").alias("mark"))
    held = marked.select("site", "mark", "frequent", F.explode("on").alias("page")).distinct()
    rare = held.groupBy("site", "mark").agg(F.count("*").alias("times"), F.max("frequent").alias("frequent"))
    rare = rare.where((F.col("times") < SHARED_PAGES) & ~F.col("frequent")).select("site", "mark")
    own = marked.where("not frequent").join(rare, ["site", "mark"], "left_semi").groupBy("site", "line").agg(
        F.count("*").alias("rare"), F.first("all").alias("all")
    ).where("rare = all")
    own_text = lines.join(own.select("site", "line"), ["site", "line"], "left_semi").select("site", "chars", F.explode("on").alias("page"))
    own_text = own_text.groupBy("site", "page").agg(F.sum("chars").alias("own"))
    joined = pages.join(own_text, ["site", "page"], "left")
    return joined.where(F.coalesce("own", F.lit(0)) < F.col("chars") * OWN_SHARE).select("site", "page")


def boilerplate_lines(
    docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site with boilerplate: ``site``, its hash, and the hashes of its boilerplate ``lines``.

    A line is boilerplate if it is on at least ``min_pages`` pages and on more than
    ``max_share`` of the site's pages.  A site therefore has fewer such lines than
    its pages have lines on average, divided by ``max_share``.  Null is a site too.

    Equal texts are one page, and so are all pages of a site that have hardly any text of their own.
    """
    bare = F.filter(F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))), lambda line: line != "")
    known = F.transform(F.array_distinct(bare), lambda line: F.struct(
        F.xxhash64(line).alias("line"), F.length(line).alias("chars"), _marks(line).alias("marks")
    ))
    page = F.xxhash64("text", F.length("text")).alias("page")
    texts = stage(docs.where(F.col("text").isNotNull()).select(_site_key(F.col(site)).alias("site"), page, known.alias("lines")), "page_lines")
    chars = F.aggregate("lines", F.lit(0), lambda total, x: total + x["chars"])
    pages = texts.select("site", "page", chars.alias("chars")).distinct()
    on_pages = texts.select("site", "page", F.explode("lines").alias("x")).select("site", "page", "x.*").distinct()
    lines = stage(on_pages.groupBy("site", "line").agg(
        F.count("*").alias("pages"), F.array_distinct(F.array(F.min("page"), F.max("page"))).alias("on"),
        F.first("chars").alias("chars"), F.first("marks").alias("marks"),
    ), "site_lines")

    without = stage(_pages_without_own_text(pages, lines), "pages_without_own_text")
    held = texts.join(without, ["site", "page"], "left_semi").select("site", "page", F.explode("lines.line").alias("line")).distinct()
    merged = (F.count("*") - 1).alias("merged")  # those pages count as one
    count = lambda pages: pages - F.coalesce("merged", F.lit(0))
    counts = lines.where(F.col("pages") >= min_pages).select("site", "line", "pages").join(
        held.groupBy("site", "line").agg(merged), ["site", "line"], "left"
    ).select("site", "line", count(F.col("pages")).alias("line_pages")).where(F.col("line_pages") >= min_pages)
    totals = pages.groupBy("site").agg(F.count("*").alias("pages")).join(without.groupBy("site").agg(merged), "site", "left")
    totals = totals.select("site", count(F.col("pages")).alias("site_pages"))
    frequent = counts.join(totals, "site").where(F.col("line_pages") > F.col("site_pages") * max_share)
    return frequent.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """The documents with each site's boilerplate lines taken out of ``text``.

    Every row and column stays; other lines keep their text and order.  A null text
    stays null, and a text made of boilerplate alone becomes empty.  An ``n_chars``
    column is brought up to date.
    """
    found = stage(boilerplate_lines(docs, site, max_share, min_pages), "boilerplate_lines")
    joined = docs.join(found, _site_key(docs[site]) == found["site"], "left")
    lines = F.split(docs["text"], "\n")
    marked = F.arrays_zip(lines.alias("line"), _line_keys(lines).alias("key"))
    kept = F.filter(marked, lambda x: ~F.coalesce(F.array_contains(found["lines"], x["key"]), F.lit(False)))
    text = F.when(found["lines"].isNull(), docs["text"]).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return joined.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
