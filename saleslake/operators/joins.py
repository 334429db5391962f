"""Joins against small per-file or per-delivery tables.

The feed is skewed by file: one file may hold a third of all rows, so a
shuffle join on the file key would send that third to one task.  The small
side (one row per file or delivery) is broadcast after its rows and their size
have been checked; beyond either limit the join falls back to a shuffle join whose skewed
partitions AQE splits (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import broadcast_max_bytes, broadcast_max_rows, materialize


def sized_small_side(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialise a small side once and mark it for broadcast when its size allows.

    The side is checkpointed to the shared checkpoint folder, which cuts its
    lineage and keeps the count check from recomputing it.
    """
    spark = small.sparkSession
    limit = broadcast_max_rows(spark) if max_rows is None else max_rows
    small = materialize(small)
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = small.limit(limit + 1).agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(small) if rows <= limit and size <= broadcast_max_bytes(spark) else small


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """Join a large DataFrame with a small side, broadcasting it when its size is proven small."""
    return big.join(sized_small_side(small, max_rows), on=on, how=how)
