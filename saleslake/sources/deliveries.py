"""Deliveries of files, and those that were taken back out of a lake.

Landed rows are never deleted, so a lake remembers which deliveries no longer
count; every load into it leaves their rows out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..operators.joins import sized_small_side
from . import layers
from .layers import LakeLayout

DELIVERIES_SCHEMA = StructType([StructField("source_file", StringType()), StructField("delivered_at", TimestampType())])


def _undone_path(lake: LakeLayout) -> str:
    return f"{lake.root}/_undone_deliveries"


def note_undone(spark: SparkSession, lake: LakeLayout, source_file: str, delivered_at: dt.datetime) -> None:
    """Remember that a delivery no longer counts in this lake."""
    spark.createDataFrame([(source_file, delivered_at)], DELIVERIES_SCHEMA).write.mode("append").parquet(_undone_path(lake))


def without_undone(spark: SparkSession, lake: LakeLayout, rows: DataFrame) -> DataFrame:
    """The rows whose delivery (``source_file``, ``delivered_at``) still counts in this lake."""
    if not layers.path_exists(spark, _undone_path(lake)):
        return rows
    undone = spark.read.schema(DELIVERIES_SCHEMA).parquet(_undone_path(lake)).distinct()
    return rows.join(sized_small_side(undone), ["source_file", "delivered_at"], "left_anti")
