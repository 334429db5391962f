"""What a re-delivery of a file really changed, whatever happened to its line numbers.

The lines of the two newest deliveries are aligned by content and order.  Lines that only
one of them holds are counted by groups; of the others, those that both files begin
and end with are paired by position.  Only the stretch in between goes to one task for each
file, as one number a line: it is empty unless lines changed places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import materialize
from ..schemas import ORDER_COLUMNS
from .joins import join_small


def longest_common_order(one: Iterable[int], other: Iterable[int]) -> int:
    """Length of the longest common subsequence; the work grows with the number of equal pairs."""
    places = defaultdict(list)
    for place, value in enumerate(other):
        places[value].append(place)
    ends: list[int] = []  # the smallest place at which a common subsequence of each length ends
    for value in one:
        for place in reversed(places.get(value, ())):
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
    return len(ends)


def _numbered(lines: DataFrame) -> DataFrame:
    """Number the lines of each file and side from 0 in the order of their line numbers, and count them in ``size``.

    Sorted ranges number their own lines and are then moved by what lies before them, so
    that a large file is spread over many tasks.
    """
    key = ["source_file", "latest"]
    ranges = lines.repartitionByRange(*key, "line_no").sortWithinPartitions(*key, "line_no")
    ranges = materialize(ranges.withColumn("place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)))
    parts = ranges.groupBy(*key, "range").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    of_file = Window.partitionBy(*key)
    before = F.sum("lines").over(of_file.orderBy("range")) - F.col("lines")
    parts = parts.select(*key, "range", (before - F.col("first")).alias("move"), F.sum("lines").over(of_file).alias("size"))
    numbered = join_small(ranges, parts, [*key, "range"])
    return numbered.select(*key, "digest", (F.col("place") + F.col("move")).alias("place"), "size")


def _alike(sides: DataFrame, place: str) -> DataFrame:
    """How many lines both sides of each file have in common from one end on: ``files`` with ``source_file`` and ``alike``."""
    pairs = sides.groupBy("source_file", place).agg(
        F.max(F.when(F.col("latest"), F.col("digest"))).alias("new"), F.max(F.when(~F.col("latest"), F.col("digest"))).alias("old")
    )
    differs = ~F.col("new").eqNullSafe(F.col("old"))
    return pairs.groupBy("source_file").agg(F.coalesce(F.min(F.when(differs, F.col(place))), F.max(place) + 1).alias("alike"))


def redelivery_row_moves(rows: DataFrame) -> DataFrame:
    """Lines kept, moved, added and removed by the latest delivery of each file that was delivered again.

    It is compared with the delivery just before it.  ``kept`` lines are the most that can be paired in the same
    order, ``moved`` ones are in both deliveries but out of order.  Lines are equal if all their raw cells are, null
    equal to null; they are compared by 64-bit digests.
    """
    deliveries = rows.select("source_file", "delivered_at").distinct().groupBy("source_file").agg(
        F.reverse(F.array_sort(F.collect_list("delivered_at"))).alias("at")
    )
    compared = materialize(deliveries.where(F.size("at") > 1).select("source_file", F.posexplode(F.slice("at", 1, 2)).alias("age", "delivered_at")))
    cells = F.xxhash64(*ORDER_COLUMNS, *[F.col(c).isNull() for c in ORDER_COLUMNS])
    lines = join_small(rows, compared, ["source_file", "delivered_at"]).select("source_file", (F.col("age") == 0).alias("latest"), "line_no", cells.alias("digest"))
    lines = materialize(lines.dropDuplicates(["source_file", "latest", "line_no"]))

    kinds = lines.groupBy("source_file", "digest").agg(F.count_if("latest").alias("new"), F.count_if(~F.col("latest")).alias("old"))
    totals = kinds.groupBy("source_file").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"), F.sum(F.least("new", "old")).alias("both")
    )
    shared = kinds.where("new > 0 and old > 0").select("source_file", "digest")
    sides = materialize(_numbered(lines.join(shared, ["source_file", "digest"], "left_semi")).withColumn("from_end", F.col("size") - F.col("place") - 1))
    shortest = sides.groupBy("source_file").agg(F.min("size").alias("shortest"))
    ends = _alike(sides, "place").withColumnRenamed("alike", "begin").join(_alike(sides, "from_end"), "source_file").join(shortest, "source_file")
    ends = materialize(ends.select("source_file", "begin", F.least("alike", F.col("shortest") - F.col("begin")).alias("end")))

    def align(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by("place")
        values, latest = stretch.column("digest").to_pylist(), stretch.column("latest").to_pylist()
        kept = longest_common_order([v for v, new in zip(values, latest) if new], [v for v, new in zip(values, latest) if not new])
        return pa.table({"source_file": stretch.column("source_file")[:1], "middle": [kept]})

    middle = join_small(sides, ends, ["source_file"]).where("place >= begin and from_end >= end")
    aligned = middle.select("source_file", "latest", "place", "digest").groupBy("source_file").applyInArrow(align, "source_file string, middle long")
    none = F.lit(0)
    kept = F.coalesce("begin", none) + F.coalesce("end", none) + F.coalesce("middle", none)
    times = compared.groupBy("source_file").agg(F.min("delivered_at").alias("previous_delivered_at"), F.max("delivered_at").alias("latest_delivered_at"))
    found = times.join(totals, "source_file").join(ends, "source_file", "left").join(aligned, "source_file", "left").withColumn("kept", kept)
    return found.select(
        "source_file", "previous_delivered_at", "latest_delivered_at", "kept", (F.col("both") - F.col("kept")).alias("moved"),
        (F.col("new") - F.col("both")).alias("added"), (F.col("old") - F.col("both")).alias("removed"),
    )
