"""Licence texts found by the digest of their canonical form.

Texts that differ only in case, punctuation, line breaks, copyright lines or
spelling have the same canonical form, and so the same digest as a known licence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.licence_texts import LICENCE_TEXTS, whole_licences

# Spellings that mean the same in a licence; the second is used.
SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("copyright owner", "copyright holder"),
    ("non-infringement", "noninfringement"),
    ("non-commercial", "noncommercial"),
    ("merchantibility", "merchantability"),
    ("acknowledgement", "acknowledgment"),
    ("organisation", "organization"),
    ("https:", "http:"),
    ("and/or", "and or"),
    ("&", " and "),
]

# Words after "copyright" in running text, where a line may begin with it.
RUNNING_TEXT = (
    r"holders?|owners?|ownership|notices?|licen[sc]es?|laws?|lines?|disclaimers?|interests?|statements?|doctrines|treaty|permission|patents?|"
    r"and|or|on|of|in|if|is|are|also|those|like|resulting|the\s+(?:software|library|program|work)"
)

# A line that says who holds the copyright, or that all rights are reserved.
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*(?:copyright\b(?![^\p{{L}}\p{{N}}\n]*(?:$|(?:{RUNNING_TEXT})\b))|(?:\(c\)|©)\s*(?:copyright|[0-9])|all rights reserved)[^\n]*$"


def canonical_lines(text: Column) -> Column:
    """The text in its canonical form, with its lines still apart."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, used in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(used))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(canonical: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical, r"\s+", " ")), 256)


def known_licences(spark: SparkSession, texts: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Digest of every known text, with its licence; by default of all texts in ``licence_texts``."""
    known = spark.createDataFrame([*LICENCE_TEXTS, *whole_licences()] if texts is None else list(texts), "licence string, text string")
    return known.select(_digest(canonical_lines(F.col("text"))).alias("digest"), "licence").distinct()


def scan_licences(docs: DataFrame, texts: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``text_digest``, its ``licence`` and the licences its lines name.

    ``licence`` is set if the entire text is a known licence or notice.  ``line_licences``
    lists, in order and once each, the licences of lines that are known texts by
    themselves.  A null text has no digest, no licence and no such lines.  The known
    texts are few and given by the caller, so their digests go to every task.
    """
    known = known_licences(docs.sparkSession, texts)
    of_line = F.create_map(*[F.lit(x) for row in known.collect() for x in (row["digest"], row["licence"])])
    canonical = docs.select("doc_id", canonical_lines(F.col("text")).alias("canonical"))
    lines = F.array_distinct(F.array_compact(F.transform(F.split("canonical", "\n"), lambda line: F.try_element_at(of_line, F.sha2(F.trim(line), 256)))))
    digests = canonical.select("doc_id", _digest(F.col("canonical")).alias("text_digest"), F.coalesce(lines, F.array().cast("array<string>")).alias("line_licences"))
    joined = digests.join(F.broadcast(known), F.col("text_digest") == known["digest"], "left")
    return joined.select("doc_id", "text_digest", "licence", "line_licences")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
