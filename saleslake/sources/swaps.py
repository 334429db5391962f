"""Replacing partitions of a stored table without losing rows when a run stops.

Spark replaces a Parquet partition by deleting its files and moving the new ones in.
A stop in between would lose every row that only the old files held.  A swap therefore
first writes the whole new content of the partitions beside the table and notes when
that copy is complete; only then does it overwrite the table from the copy.
:func:`finish_swaps` repeats what a stopped run left unfinished.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import layers
from .storage import create_text, delete_own, exists, folders, make_folder, read_text


def _folder(path: str) -> str:
    return f"{path}_swaps"


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Swaps with a complete copy that may not be in the table yet, oldest first."""
    swaps = [f"{_folder(path)}/{name}" for name in folders(spark, _folder(path))]
    return [s for s in swaps if exists(spark, f"{s}/ready") and not exists(spark, f"{s}/done")]


def _apply(spark: SparkSession, swap: str, path: str, schema: StructType, by: tuple[str, ...]) -> None:
    plan = json.loads(read_text(spark, f"{swap}/ready"))
    layers.clear_partitions(spark, path, schema, by, [tuple(values) for values in plan["emptied"]])
    if plan["rows"]:
        copy = layers.read_layer(spark, f"{swap}/content", schema)
        if plan["whole_files"]:
            copy = copy.withColumn("_file", F.col("_metadata.file_path")).repartition("_file").drop("_file")
        layers.overwrite_partitions(copy.select(*schema.fieldNames()), path, by)


def swap_partitions(
    content: DataFrame,
    path: str,
    schema: StructType,
    by: tuple[str, ...],
    emptied: list[tuple[str, ...]],
    has_rows: bool = True,
    whole_files: bool = False,
) -> None:
    """Overwrite the partitions that ``content`` has rows for, and empty some others.

    ``emptied`` holds values of the partition columns; fewer values than columns
    stand for all partitions that start with them, also those that ``content`` then fills.
    ``has_rows`` says whether ``content`` has any rows.  With ``whole_files`` the content is already dealt to files of the right size.
    """
    spark = content.sparkSession
    swap = f"{_folder(path)}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    if has_rows:
        layers.overwrite_partitions(content if whole_files else content.hint("rebalance", *by), f"{swap}/content", by)
    create_text(spark, f"{swap}/ready", json.dumps({"emptied": emptied, "rows": has_rows, "whole_files": whole_files}))
    _apply(spark, swap, path, schema, by)
    delete_own(spark, f"{swap}/ready")  # first, so that no half-deleted copy looks complete
    delete_own(spark, swap)


def finish_swaps(spark: SparkSession, path: str, schema: StructType, by: tuple[str, ...]) -> None:
    """Bring swaps of stopped runs to their end; the copies of those runs stay until you remove them."""
    for swap in _unfinished(spark, path):
        _apply(spark, swap, path, schema, by)
        make_folder(spark, f"{swap}/done")


def finish_lake(spark: SparkSession, lake: layers.LakeLayout) -> None:
    """Finish what a stopped run left of bronze and silver; every job that reads them to change them calls this first."""
    finish_swaps(spark, lake.bronze, layers.BRONZE_STORAGE_SCHEMA, layers.BRONZE_PARTITIONS)
    finish_swaps(spark, lake.silver, layers.SILVER_STORAGE_SCHEMA, layers.SILVER_PARTITIONS)


def abandon_swaps(spark: SparkSession, path: str) -> None:
    """Forget unfinished swaps of a table that is about to be replaced as a whole."""
    for swap in _unfinished(spark, path):
        make_folder(spark, f"{swap}/done")
