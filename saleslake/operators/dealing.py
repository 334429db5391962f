"""Dealing rows to tasks once, both for removing repeated rows and for writing a stored layer.

A layer is stored in hash buckets of a key.  When each task holds a share of one
bucket, with all rows that may repeat each other, it can remove the repeats and
write the rest without moving the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import layer_buckets
from . import cleaning

ROWS_PER_TASK = 500_000
LEAST_ROWS = 100_000  # of a task, if there are more cores than full tasks
COMMON_ORDERS = 100  # order ids that are looked at for being on very many rows


def deal(df: DataFrame, bucket_key: str, together: list[str], rows: int) -> DataFrame:
    """Rows with the number of their task in ``_task``; rows equal in the columns ``together`` share it.

    ``bucket_key`` is the key of the layer's buckets and among those columns; ``rows`` is about the number of rows.
    """
    buckets, cores = layer_buckets(df.sparkSession), df.sparkSession.sparkContext.defaultParallelism
    shares = max(1, -(-rows // (buckets * ROWS_PER_TASK)), min(-(-cores // buckets), rows // (buckets * LEAST_ROWS)))
    task = F.pmod(F.xxhash64(bucket_key), F.lit(buckets)) * shares + F.pmod(F.hash(*together), F.lit(shares))
    return df.withColumn("_task", task.cast("int")).repartitionById(buckets * shares, "_task")


def distinct_lines(df: DataFrame, rows: int) -> DataFrame:
    """Each landed line once, dealt for bronze by file; a large file is spread over tasks by its lines."""
    key = ["source_file", "line_no", "delivered_at"]
    return deal(df, "source_file", key, rows).dropDuplicates(["_task", *key]).drop("_task")


def first_per_order(bronze: DataFrame, order: tuple[str, ...] = cleaning.SILVER_ORDER) -> DataFrame:
    """The first row of each order id in the given order, dealt for silver.

    An order id on more rows than a task should hold is cut to one row per task before it moves.
    """
    count, common = bronze.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(OrderID, {COMMON_ORDERS})")).first()
    crowded = [c["item"] for c in common or [] if c["count"] > ROWS_PER_TASK]
    others = bronze.filter(~F.col("OrderID").isin(crowded)) if crowded else bronze
    place = F.row_number().over(Window.partitionBy("_task", "OrderID").orderBy(*order))
    first = deal(others, "OrderID", ["OrderID"], count).withColumn("_place", place).filter("_place = 1").drop("_place", "_task")
    if not crowded:
        return first
    return first.unionByName(cleaning.dedup_keep_first(bronze.filter(F.col("OrderID").isin(crowded)), ["OrderID"], list(order)))
