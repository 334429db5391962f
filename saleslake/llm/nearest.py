"""Approximate nearest neighbours from stable random projections.

The vectors with the largest inner product are the nearest ones once every vector
is lengthened, by one more component, to the same norm.  All vectors are projected
to a few dimensions with normally distributed weights, and a kd-tree over the
projections tells which to verify first.  The upper levels of the tree are fitted on
a sample and deal each vector to one cell; the lower levels are built in the task that
searches the cell.

A query first searches the cell it falls into.  It then visits only those other cells,
and in them only those leaves, that the stopping test admits: a part is left out if the
chi-square distribution says that a vector as near as the worst one kept would hardly
be projected so far away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.staging import stage

PROJECTED = 8
LEAF_ROWS = 64
BLOCK_ROWS = 8_192  # vectors of one cell that are searched together
QUERY_ROWS = 4_096  # queries that one task puts to them
SAMPLE_ROWS = 65_536  # projections that the upper levels of the tree are fitted on
MOST_LEVELS = 11  # of the upper tree; larger cells are searched in several blocks
QUERIES_AT_ONCE = 256
CONFIDENCE = 0.98


def chi_square_below(value: np.ndarray | float, degrees: int = PROJECTED) -> np.ndarray | float:
    """Probability that a chi-square variable with an even number of degrees of freedom is below a value."""
    half = np.minimum(np.asarray(value, float) / 2, 700)
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(degrees // 2))


def _weights(width: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).standard_normal((width + 1, PROJECTED))


def project(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Projections of vectors that are lengthened to the norm ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([vectors, rest]) @ _weights(vectors.shape[1])


def project_queries(queries: np.ndarray, longest: float) -> np.ndarray:
    """Projections of queries scaled to the norm ``longest``, which sets near and far vectors apart best."""
    return queries * (longest / np.linalg.norm(queries, axis=1, keepdims=True)) @ _weights(queries.shape[1])[:-1]


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each box."""
    total = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        at = points[:, k, None]
        total += np.maximum(np.maximum(low[:, k] - at, at - high[:, k]), 0) ** 2
    return total


def admitted(distance: np.ndarray, worst: np.ndarray, length: np.ndarray, longest: float) -> np.ndarray:
    """Whether a part at this projected squared distance may hold a vector better than the ``worst`` inner product kept."""
    farthest = np.maximum(2 * longest * (longest - worst / length), 1e-300)
    with np.errstate(over="ignore"):
        return chi_square_below(distance / farthest) < CONFIDENCE


class Cells:
    """The upper levels of the kd-tree: medians of a sample that split the projections into ``2**levels`` cells."""

    def __init__(self, sample: np.ndarray, levels: int) -> None:
        self.levels, inner = levels, 2**levels - 1
        self.dimension, self.middle = np.zeros(inner, int), np.zeros(inner)
        low, high = np.full((2 * inner + 1, PROJECTED), -np.inf), np.full((2 * inner + 1, PROJECTED), np.inf)
        parts = [sample]
        for node in range(inner):
            part, left, right = parts[node], 2 * node + 1, 2 * node + 2
            if len(part):
                self.dimension[node] = k = np.ptp(part, axis=0).argmax()
                self.middle[node] = np.median(part[:, k])
            k, middle = self.dimension[node], self.middle[node]
            parts += [part[part[:, k] <= middle], part[part[:, k] > middle]]
            low[left], high[left], low[right], high[right] = low[node], high[node], low[node], high[node]
            high[left, k] = low[right, k] = middle
        self.low, self.high = low[inner:], high[inner:]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.dimension[node]] > self.middle[node])
        return node - (2**self.levels - 1)


def kd_leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split the rows at the median of their widest dimension until each part fits into a leaf."""
    if len(rows) <= LEAF_ROWS:
        yield rows
        return
    own = points[rows]
    order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
    yield from kd_leaves(points, rows[order[: len(rows) // 2]])
    yield from kd_leaves(points, rows[order[len(rows) // 2 :]])


class ProjectedTree:
    """The lower levels of the kd-tree, over the vectors of one block."""

    def __init__(self, vectors: np.ndarray, longest: float) -> None:
        points = project(vectors, longest)
        leaves = list(kd_leaves(points, np.arange(len(vectors))))
        self.longest, self.rows = longest, np.concatenate(leaves)
        self.vectors = vectors[self.rows]
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.low = np.stack([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.stack([points[leaf].max(axis=0) for leaf in leaves])

    def verify(self, queries: np.ndarray, worst: np.ndarray, most: int) -> np.ndarray:
        """Inner products of each query with the vectors verified until the test holds, minus infinity for all others.

        Columns follow ``rows``.  ``worst`` is the inner product that a vector must reach to be of use.
        """
        length = np.linalg.norm(queries, axis=1)
        distance = box_distances(project_queries(queries, self.longest), self.low, self.high)
        order = np.argsort(distance, axis=1)
        place = np.argsort(order, axis=1)
        scores = np.full((len(queries), len(self.rows)), -np.inf)
        done, step = 0, 4
        while done < len(self.low):
            going = admitted(distance[np.arange(len(queries)), order[:, done]], worst, length, self.longest)
            if not going.any():
                break
            now = going[:, None] & (place >= done) & (place < done + step)
            for leaf in np.flatnonzero(now.any(axis=0)):
                asking, part = np.flatnonzero(now[:, leaf]), slice(self.ends[leaf], self.ends[leaf + 1])
                scores[asking, part] = queries[asking] @ self.vectors[part].T
            done, step = done + step, 2 * step
            if len(self.rows) >= most:
                worst = np.maximum(worst, np.partition(scores, -most, axis=1)[:, -most])
        return scores


def search_block(block: pa.Table, asked: pa.Table, longest: float, most: int) -> pa.Table:
    """The best ``most`` of a block's vectors for each query, without the query's own id."""
    matrix = lambda t: np.stack(t.column("vector").combine_chunks().to_numpy(zero_copy_only=False))
    query_ids, ids, results = asked.column("query_id").to_numpy(), block.column("ids").combine_chunks(), []
    if len(block) and len(asked):
        tree, queries, least = ProjectedTree(matrix(block), longest), matrix(asked), asked.column("worst").to_numpy()
        copies, starts = np.diff(ids.offsets.to_numpy()), ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()
        each = ids.flatten().to_numpy()
        for begin in range(0, len(queries), QUERIES_AT_ONCE):
            some, worst = queries[begin : begin + QUERIES_AT_ONCE], least[begin : begin + QUERIES_AT_ONCE]
            scores = tree.verify(some, worst, most + 1)
            if scores.shape[1] > most:
                worst = np.maximum(worst, np.partition(scores, -most - 1, axis=1)[:, -most - 1])
            rounding = 1e-12 * longest * np.linalg.norm(some, axis=1)
            asking, near = np.nonzero((scores >= (worst - rounding)[:, None]) & (scores > -np.inf))
            exact = np.einsum("ij,ij->i", some[asking], tree.vectors[near])
            row = tree.rows[near]
            pair = np.repeat(np.arange(len(row)), copies[row])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(copies[row]) - copies[row], copies[row])
            query_id, vec_id, score = query_ids[begin + asking[pair]], each[starts[row[pair]] + nth], exact[pair]
            other = np.flatnonzero(query_id != vec_id)
            order = other[np.lexsort((vec_id[other], -score[other], asking[pair[other]]))]
            sizes = np.bincount(asking[pair[order]], minlength=len(some))
            best = order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < most]
            results.append(pa.table({"query_id": query_id[best], "vec_id": vec_id[best], "score": score[best]}))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    return pa.concat_tables([schema.empty_table(), *results])


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and the vector in double precision, without vectors that are null, zero or not finite throughout."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), values.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def _matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, the rows that have it and their vectors as a matrix."""
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def _sampled_points(index: DataFrame, rows: int, longest: float) -> np.ndarray:
    """Projections of about ``SAMPLE_ROWS`` vectors that a hash picks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in _matrices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(list(project(own, longest)))], ["point"])

    picked = index.where(F.pmod(F.xxhash64("vector"), F.lit(rows)) < SAMPLE_ROWS).select("vector")
    points = picked.mapInArrow(run, "point array<double>").toArrow().column("point").combine_chunks()
    return points.flatten().to_numpy().reshape(-1, PROJECTED)


def _dealt(index: DataFrame, cells: Cells, longest: float) -> DataFrame:
    """The vectors with the one ``cell`` that each belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.zeros(len(batch), np.int32)
            for rows, own in _matrices(batch.column(0)):
                cell[rows] = cells.of(project(own, longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["vector", "ids", "cell"])

    return index.select("vector", "ids").mapInArrow(run, "vector array<double>, ids array<long>, cell int")


def _visits(asked: DataFrame, cells: Cells, longest: float, beyond: bool) -> DataFrame:
    """The cells that each query visits: its own one, or with ``beyond`` all others that the test admits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = batch.column(2).to_numpy()
            for rows, own in _matrices(batch.column(0)):
                for begin in range(0, len(rows), QUERIES_AT_ONCE):
                    some, queries = rows[begin : begin + QUERIES_AT_ONCE], own[begin : begin + QUERIES_AT_ONCE]
                    points = project_queries(queries, longest)
                    visited = cells.of(points)[:, None] == np.arange(2**cells.levels)
                    if beyond:
                        length = np.linalg.norm(queries, axis=1)[:, None]
                        distance = box_distances(points, cells.low, cells.high)
                        visited = ~visited & admitted(distance, worst[some, None], length, longest)
                    asking, cell = np.nonzero(visited)
                    visits = batch.take(pa.array(some[asking]))
                    yield pa.RecordBatch.from_arrays(
                        [*visits.columns, pa.array(cell.astype(np.int32))], ["vector", "query_id", "worst", "cell"]
                    )

    return asked.select("vector", "query_id", "worst").mapInArrow(
        run, "vector array<double>, query_id long, worst double, cell int"
    )


def _searched(dealt: DataFrame, sizes: DataFrame, visits: DataFrame, longest: float, most: int) -> DataFrame:
    """Put the queries to the cells they visit.

    A cell with many vectors is searched in blocks, and one with many queries by several tasks,
    so that no task holds more than a block and its share of the queries.
    """
    width = F.size("vector").alias("width")
    visits = visits.withColumn("width", width)
    asked = visits.groupBy("width", "cell").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("shares"))
    shape = stage(sizes.join(asked, ["width", "cell"]), "searched_cells")
    keys = ["width", "cell", "block", "share"]
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    blocks = dealt.withColumn("width", width).join(shape, ["width", "cell"]).select(
        "width", "cell", F.pmod(F.xxhash64("vector"), "blocks").cast("int").alias("block"), numbers("shares").alias("share"),
        "vector", "ids",
    )
    queries = visits.join(shape, ["width", "cell"]).select(
        "width", "cell", numbers("blocks").alias("block"), F.pmod(F.xxhash64("query_id"), "shares").cast("int").alias("share"),
        "vector", "query_id", "worst",
    )
    return blocks.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda block, asked: search_block(block, asked, longest, most), "query_id long, vec_id long, score double"
    )


def _best(found: DataFrame, most: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``most`` vectors with the largest inner product for each query, found by approximate search.

    Both tables have ``vec_id`` and the vector; a query's own id is no result of it.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by
    ``vec_id``.  Vectors that are null, zero or hold null or non-finite components take
    no part, and only vectors of equal length are compared.  Equal vectors are indexed
    once, with as many of their smallest ids as any result can use.  An id with several
    different vectors is a candidate with each of them; as a query, it gets the best
    results of them all.
    """
    asked = _usable(queries, vector).distinct().withColumnRenamed("vec_id", "query_id")
    same = Window.partitionBy("vector").orderBy("vec_id")
    index = stage(
        _usable(vectors, vector).distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= most + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct_vectors",
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = index.agg(F.count("*"), F.max(norm)).first()
    if not rows:
        return _best(index.select(*[F.lit(0).cast(t).alias(c) for c, t in (("query_id", "long"), ("vec_id", "long"), ("score", "double"))]), most)
    longest *= 1 + 1e-12
    levels = min(max(math.ceil(math.log2(rows / BLOCK_ROWS)), 0), MOST_LEVELS)
    cells = Cells(_sampled_points(index, rows, longest), levels)
    dealt = _dealt(index, cells, longest)
    sizes = stage(
        dealt.groupBy(F.size("vector").alias("width"), "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")),
        "cell_sizes",
    )
    nothing = F.lit(float("-inf"))
    home = _visits(asked.withColumn("worst", nothing), cells, longest, beyond=False)
    near = stage(_best(_searched(dealt, sizes, home, longest, most), most), "nearest_at_home")
    worst = near.where(F.col("rank") == most).select("query_id", F.col("score").alias("worst"))
    going = asked.join(worst, "query_id", "left").withColumn("worst", F.coalesce("worst", nothing))
    others = _searched(dealt, sizes, _visits(going, cells, longest, beyond=True), longest, most)
    return _best(near.drop("rank").unionByName(others), most)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one (those whose id is divisible by 20)."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
