"""Samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def sample_per_value(rows: DataFrame, value: str, most: int) -> DataFrame:
    """At most ``most`` rows of each value of a column, chosen by the hash of ``doc_id``.

    The choice depends on the ids alone and is cut down before rows are shuffled.
    """
    order = Window.partitionBy(value).orderBy(F.xxhash64(F.lit("sample"), F.col("doc_id")), "doc_id")
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")
