"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.staging import stage


def _stars(edges: DataFrame, every_neighbour: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    ``edges`` has ``node`` > ``low``.  With ``every_neighbour`` a node looks at all
    its neighbours and moves the larger ones, otherwise it looks at the smaller
    ones and moves those and itself.
    """
    if every_neighbour:
        both = edges.select("node", F.col("low").alias("near")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("node").alias("near"))
        )
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        moved = both.join(least, "node").where("near > node").select(
            F.col("near").alias("node"), F.least("node", "least").alias("low")
        )
    else:
        least = edges.groupBy("node").agg(F.min("low").alias("least"))
        moved = edges.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        moved = moved.unionByName(least.select("node", F.col("least").alias("low")))
    return moved.where("node > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for nodes that are not smallest.

    ``edges`` has two columns of comparable ids; their order, repeats and loops do
    not matter, and edges with a null end are ignored.  Alternates two star
    operations until nothing changes: a number of rounds that grows with the
    logarithm of the graph, each of them joins and grouped minima over the edges,
    never over a whole component.
    """
    one, other = edges.columns
    edges = edges.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("low")
    )
    edges, before = stage(edges.distinct(), "edges"), None
    while True:
        checksum = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if checksum == before or not checksum[0]:
            return edges.select("node", F.col("low").alias("component"))
        before = checksum
        edges = stage(_stars(_stars(edges, True), False), "edges")
